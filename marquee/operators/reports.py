"""Reports over enriched ratings: a cube with subtotals, daily trends and catalog coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import rated_day
from marquee.session import checked_broadcast

MASK_BITS = 63


def distinct_genres(genres: Column) -> Column:
    """The distinct non-empty parts of a genres field, without the no-genre marker."""
    parts = F.filter(F.split(genres, r"\|"), lambda g: (F.length(g) > 0) & (g != "-"))
    return F.coalesce(F.array_distinct(parts), F.array().cast("array<string>"))


def rating_cube(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """Ratings, their total and their distinct raters by year rated, genre and decade of
    release, with every subtotal; null marks a dimension that is totalled.

    A rating counts in the row of each of its movie's genres, but once where genres are
    totalled. Ratings are first added up per user and cell, so users are counted exactly
    without keeping sets of them, and subtotals are made from those far fewer rows. With
    ``parts``, users are dealt to that many tasks first, each of which does both steps for
    its own; what a task holds then depends on the ratings in a part, not on their total.
    """
    if parts:
        rows = rows.select("userId", "rating", "timestamp", "year", "genres").repartition(parts, "userId")
    genres = distinct_genres(F.col("genres"))
    named = F.when(F.size(genres) > 0, genres).otherwise(F.array(F.lit("-")))
    cells = rows.select(
        "userId",
        "rating",
        F.coalesce(F.year(rated_day(F.col("timestamp"))), F.lit(-1)).alias("rated_year"),
        (F.floor(F.coalesce(F.col("year").try_cast("int"), F.lit(-10)) / 10) * 10).cast("int").alias("decade"),
        F.explode(F.concat(named, F.array(F.lit(None).cast("string")))).alias("genre"),
    ).withColumn("decade", F.when(F.col("decade") < 0, -1).otherwise(F.col("decade")))
    total = F.sum(F.col("rating").cast("double"))
    per_user = cells.groupBy("userId", "rated_year", "genre", "decade").agg(F.count(F.lit(1)).alias("n"), total.alias("t"))
    years, decades = ([F.col(c), F.lit(None).cast("int")] for c in ("rated_year", "decade"))
    sets = F.array(*[F.struct(y.alias("rated_year"), d.alias("decade")) for y in years for d in decades])
    summed = per_user.select("userId", "genre", "n", "t", F.explode(sets).alias("s")).groupBy("userId", "genre", "s.rated_year", "s.decade")
    summed = summed.agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    return summed.groupBy("rated_year", "genre", "decade").agg(
        F.sum("n").alias("ratingCount"), F.sum("t").alias("ratingTotal"), F.count(F.lit(1)).alias("raters")
    )


def trending_movies(ratings: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """For every day, the ``n`` movies whose ratings of the last seven days exceed those of the
    seven days before by most. ``ratings`` have an arrival time ``ingest_ts``.

    A day's count enters the recent week on its own day, moves to the previous one after
    seven days and leaves after fourteen. So each count gives three changes, and their running
    sums hold from one change to the next, whether or not anything was rated in between.
    """
    counts = ratings.groupBy("movieId", F.to_date("ingest_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    last = counts.agg(F.max("day")).first()[0]
    steps = ((0, F.col("n"), F.lit(0)), (7, -F.col("n"), F.col("n")), (14, F.lit(0), -F.col("n")))
    changes = F.array(*[F.struct(F.date_add("day", d).alias("day"), a.cast("long").alias("recent"), b.cast("long").alias("previous")) for d, a, b in steps])
    changes = counts.select("movieId", F.explode(changes).alias("c")).groupBy("movieId", "c.day").agg(
        F.sum("c.recent").alias("recent"), F.sum("c.previous").alias("previous")
    )
    by_day = Window.partitionBy("movieId").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.select(
        "movieId",
        "day",
        F.sum("recent").over(running).alias("recent"),
        F.sum("previous").over(running).alias("previous"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
    ).withColumn("rise", F.col("recent") - F.col("previous"))
    held = held.withColumn("until", F.least("until", F.lit(last))).filter((F.col("rise") > 0) & (F.col("day") <= F.col("until")))
    daily = held.withColumn("day", F.explode(F.sequence("day", "until")))
    order = Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("recent"), "movieId")
    best = daily.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
    titled = best.join(checked_broadcast(catalog.select("movieId", "title")), "movieId", "left")
    return titled.select("day", "rank", "movieId", "title", "recent", "previous", "rise")


def user_movie_coverage(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per user, how many catalog movies they rated, their share of the catalog, and the
    genres of the catalog that none of those movies has.

    Each movie's genres are bits of a few whole numbers, so a user's genres are joined by
    "or" before the shuffle, and no task collects a user's movies.
    """
    listed = catalog.select("movieId", distinct_genres(F.col("genres")).alias("genres"))
    genres = [r[0] for r in listed.select(F.explode("genres").alias("g")).distinct().orderBy("g").collect()]
    size = listed.count()
    groups = [genres[i : i + MASK_BITS] for i in range(0, len(genres), MASK_BITS)]

    def mask(group: list[str]) -> Column:
        place = F.create_map(*[F.lit(x) for i, g in enumerate(group) for x in (g, 1 << i)]).cast("map<string,bigint>")
        return F.aggregate("genres", F.lit(0).cast("bigint"), lambda bits, g: bits.bitwiseOR(F.coalesce(F.try_element_at(place, g), F.lit(0))))

    masks = [f"m{i}" for i in range(len(groups))]
    movies = listed.select("movieId", F.lit(True).alias("known"), *[mask(g).alias(m) for g, m in zip(groups, masks)])
    seen = ratings.select("userId", "movieId").distinct().join(checked_broadcast(movies), "movieId", "left")
    users = seen.groupBy("userId").agg(
        F.count("known").alias("moviesRated"), *[F.coalesce(F.bit_or(m), F.lit(0)).alias(m) for m in masks]
    )
    unrated = [
        F.when(F.col(m).bitwiseAND(F.lit(1 << i)) == 0, F.lit(g)) for group, m in zip(groups, masks) for i, g in enumerate(group)
    ]
    missing = F.array_compact(F.array(*unrated)) if unrated else F.array().cast("array<string>")
    coverage = F.coalesce(F.try_divide(F.col("moviesRated"), F.lit(size)), F.lit(0.0))
    return users.select("userId", "moviesRated", coverage.alias("coverage"), missing.alias("unratedGenres"))
