"""Per-movie rating summaries: count and total, their history, merges of partial
summaries, folds of ratings and the current value of a summary changelog.

A summary has no average: ``ratingTotal`` is the sum of FLOAT ratings widened to
DOUBLE, and every rating record counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.codecs import bind_json, is_finite, key_to_long
from marquee.operators import Parsed, split_parsed
from marquee.operators.movies import latest_by_key
from marquee.operators.scan import running_by_key
from marquee.session import checked_broadcast

ENRICHED_FIELDS = [
    ("movieId", "bigint"),
    ("title", "string"),
    ("year", "string"),
    ("genres", "string"),
    ("userId", "bigint"),
    ("rating", "float"),
    ("timestamp", "bigint"),
]
SUMMARY_FIELDS = [
    ("movieId", "bigint"),
    ("year", "string"),
    ("title", "string"),
    ("ratingCount", "bigint"),
    ("ratingTotal", "double"),
]
SUMMARY_OUT = ["movieId", "year", "title", "ratingCount", "ratingTotal"]


def import_enriched(feed: DataFrame) -> Parsed:
    """Decode denormalized rating records (JSON values keyed by 8-byte movie ids).

    Records that do not bind, and records with a null or non-finite rating, go to the
    rejects with their offset and value. A null movie id is kept.
    """
    record, ok = bind_json(F.col("value"), ENRICHED_FIELDS)
    keep = [c for c in feed.columns if c not in ("key", "value")]
    decoded = feed.select("*", record.alias("_r"), ok.alias("_bound"))
    good = F.col("_bound") & F.col("_r.rating").isNotNull() & is_finite(F.col("_r.rating"))
    decoded = decoded.withColumn("_ok", good).withColumn("key_id", key_to_long(F.col("key")))
    out = ["key_id", *[F.col(f"_r.{n}").alias(n) for n, _ in ENRICHED_FIELDS]]
    return split_parsed(decoded, "_ok", keep, out)


def import_summaries(feed: DataFrame) -> Parsed:
    """Decode summary changelog records. A null value is a tombstone that deletes its
    key; records that do not bind go to the rejects."""
    record, ok = bind_json(F.col("value"), SUMMARY_FIELDS)
    keep = [c for c in feed.columns if c not in ("key", "value")]
    tombstone = F.col("value").isNull()
    decoded = feed.select("*", record.alias("_r"), (ok | tombstone).alias("_ok"), tombstone.alias("tombstone"))
    decoded = decoded.withColumn("key_id", key_to_long(F.col("key")))
    out = ["key_id", "tombstone", *[F.col(f"_r.{n}").alias(n) for n, _ in SUMMARY_FIELDS]]
    return split_parsed(decoded, "_ok", keep, out)


def _latest_non_null(c: str, order: str) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def summarize_by_key(rows: DataFrame, key: str = "key_id", order: str = "offset") -> DataFrame:
    """Count and total of ratings per key; title and year are the latest non-null
    values in ``order``. The aggregate combines partially before its shuffle, so a hot
    movie costs one row per map task."""
    return rows.groupBy(F.col(key).alias("movieId")).agg(
        _latest_non_null("year", order).alias("year"),
        _latest_non_null("title", order).alias("title"),
        F.count(F.lit(1)).alias("ratingCount"),
        F.sum(F.col("rating").cast("double")).alias("ratingTotal"),
    )


def movie_rating_summary(ratings: DataFrame, catalog: DataFrame, max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Count and total per movie of the ratings that match the catalog, with the
    catalog's title and year.

    Equal to summarizing the enriched ratings, but planned as aggregate-then-join: the
    ratings shrink to one row per movie before they meet the catalog, so the join moves
    movies, not ratings.
    """
    per_movie = ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratingCount"), F.sum(F.col("rating").cast("double")).alias("ratingTotal")
    )
    movies = checked_broadcast(catalog.select("movieId", "title", "year"), max_broadcast_bytes)
    return per_movie.join(movies, "movieId", "inner").select(*SUMMARY_OUT)


def summary_history(rows: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """The summary after every rating: per key in offset order, the running count,
    running total and latest non-null title and year, one row per input row."""
    running = running_by_key(
        rows,
        "key_id",
        "offset",
        F.floor(F.col("offset") / F.lit(chunk)),
        count_as="ratingCount",
        sums={"ratingTotal": F.col("rating").cast("double")},
        last_non_null={"_title": F.col("title"), "_year": F.col("year")},
    )
    return running.select(
        "offset",
        F.col("key_id").alias("movieId"),
        F.col("_year").alias("year"),
        F.col("_title").alias("title"),
        "ratingCount",
        "ratingTotal",
    )


def summary_as_of(rows: DataFrame, as_of: str) -> DataFrame:
    """The summary counting only the rows that arrived at or before ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    return summarize_by_key(rows.filter(F.col("ingest_ts") <= cutoff)).select(*SUMMARY_OUT)


def latest_summaries(changelog: DataFrame) -> DataFrame:
    """Compact a summary changelog: per key the highest-offset record; a key whose last
    record is a tombstone is absent."""
    last = latest_by_key(changelog.select("key_id", "offset", "tombstone", *SUMMARY_OUT[1:]), "key_id", "offset")
    return last.filter(~F.col("tombstone")).select(F.col("key_id").alias("movieId"), *SUMMARY_OUT[1:])


def delivered_once(rows: DataFrame) -> DataFrame:
    """Denormalized ratings without redelivered copies: of the records of one key with equal
    user, rating and timestamp (nulls are equal), the one with the highest offset."""
    last = F.max(F.struct("offset", "year", "title")).alias("_last")
    once = rows.groupBy("key_id", "userId", "rating", "timestamp").agg(last)
    return once.select("key_id", "userId", "rating", "timestamp", "_last.*")


def summary_corrections(published: DataFrame, true: DataFrame) -> DataFrame:
    """What to publish so that the ``published`` summaries become the ``true`` ones.

    One row per movie that differs: its true summary, or a ``tombstone`` without other fields
    when it has none. Totals are equal up to a relative 1e-9, since sums of the same ratings
    differ with their order. Summaries without a movie id are ignored.
    """
    p, t = (df.filter("movieId is not null").select(*SUMMARY_OUT).alias(name) for df, name in ((published, "p"), (true, "t")))
    same = [F.col(f"p.{name}").eqNullSafe(F.col(f"t.{name}")) for name in SUMMARY_OUT[:-1]]
    a, b = F.col("p.ratingTotal"), F.col("t.ratingTotal")
    close = a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    for one in same:
        close = close & one
    return p.join(t, F.col("p.movieId") == F.col("t.movieId"), "full").filter(~close).select(
        F.coalesce("t.movieId", "p.movieId").alias("movieId"),
        F.col("t.movieId").isNull().alias("tombstone"),
        *[F.col(f"t.{name}").alias(name) for name in SUMMARY_OUT[1:]],
    )


def seed_summaries(rows: DataFrame) -> DataFrame:
    """Each rating as a partial summary of its movie: count 1, total = the rating."""
    return rows.select(
        F.col("movieId"),
        "year",
        "title",
        F.lit(1).cast("bigint").alias("ratingCount"),
        F.col("rating").cast("double").alias("ratingTotal"),
    )


def merge_summaries(history: DataFrame, increments: DataFrame) -> DataFrame:
    """Merge stored summaries with new partial summaries over disjoint ratings.

    Counts and totals add (a missing side or a null counts 0); title and year take the
    increment's value when non-null, else the history's. A union and one grouped
    aggregate, with no join.
    """
    h = history.select(*SUMMARY_OUT, F.lit(0).alias("_side"))
    i = increments.select(*SUMMARY_OUT, F.lit(1).alias("_side"))

    def pick(c: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("_side") == 1, F.col(c))), F.max(F.when(F.col("_side") == 0, F.col(c))))

    return (
        h.unionByName(i)
        .groupBy("movieId")
        .agg(
            pick("year").alias("year"),
            pick("title").alias("title"),
            F.sum(F.coalesce(F.col("ratingCount"), F.lit(0))).alias("ratingCount"),
            F.sum(F.coalesce(F.col("ratingTotal"), F.lit(0.0))).alias("ratingTotal"),
        )
        .select(*SUMMARY_OUT)
    )


def fold_ratings(rows: DataFrame, take_latest: bool = True) -> DataFrame:
    """Fold each movie's ratings into one record: summed rating (as FLOAT), the latest
    or earliest timestamp, user 0, and the labels of the movie's lowest-offset row."""
    ts = F.max("timestamp") if take_latest else F.min("timestamp")
    return rows.groupBy("movieId").agg(
        F.min_by(F.struct("title", "year", "genres"), F.col("offset")).alias("_first"),
        F.lit(0).cast("bigint").alias("userId"),
        F.sum(F.col("rating").cast("double")).cast("float").alias("rating"),
        ts.alias("timestamp"),
    ).select("movieId", "_first.title", "_first.year", "_first.genres", "userId", "rating", "timestamp")
