"""Rankings and per-entity summaries: best movies, top genres, most active users.

A global top ``n`` is an ordered limit (each task keeps its own best ``n`` before one
small merge); the rank is numbered over those ``n`` rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1 to ``n``."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_movies(summary: DataFrame, n: int = 10, min_count: int = 20) -> DataFrame:
    """Best ``n`` movies by average rating among those with at least ``min_count``
    ratings; ties by count descending, then movie id."""
    rated = summary.filter(F.col("ratingCount") >= min_count).withColumn(
        "average", F.col("ratingTotal") / F.col("ratingCount")
    )
    order = [F.col("average").desc(), F.col("ratingCount").desc(), F.col("movieId").asc()]
    return ranked(rated, order, n).select(
        "rank", "movieId", "title", "year", "ratingCount", "ratingTotal", "average"
    )


def _genres(rows: DataFrame, *cols) -> DataFrame:
    genres = F.array_distinct(
        F.filter(F.split(F.col("genres"), r"\|"), lambda g: (F.length(g) > 0) & (g != F.lit("-")))
    )
    return rows.filter(F.col("genres").isNotNull()).select(F.explode(genres).alias("genre"), "rating", *cols)


def rating_week(ts: Column) -> Column:
    """The Monday starting the week of an epoch-seconds time, as a DATE, independent
    of the session time zone (1970-01-05 was a Monday)."""
    return F.date_from_unix_date((F.floor((ts - F.lit(345600)) / F.lit(604800)) * 7 + 4).cast("int"))


def genre_trend(rows: DataFrame) -> DataFrame:
    """Count, total and average rating per genre and week of the rating's own time."""
    weekly = _genres(rows.filter(F.col("timestamp").isNotNull()), rating_week(F.col("timestamp")).alias("week"))
    return weekly.groupBy("genre", "week").agg(
        F.count(F.lit(1)).alias("ratingCount"),
        F.sum(F.col("rating").cast("double")).alias("ratingTotal"),
        F.avg(F.col("rating").cast("double")).alias("average"),
    )


def genre_totals(rows: DataFrame) -> DataFrame:
    """Count and total of ratings per genre. A rating counts once for each distinct
    non-empty genre of its movie; ``-`` (no genres) and null genres count nowhere."""
    return _genres(rows).groupBy("genre").agg(
        F.count(F.lit(1)).alias("ratingCount"), F.sum(F.col("rating").cast("double")).alias("ratingTotal")
    )


def top_genres(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` genres with most ratings; ties by name."""
    order = [F.col("ratingCount").desc(), F.col("genre").asc()]
    return ranked(genre_totals(rows), order, n).select("rank", "genre", "ratingCount", "ratingTotal")


def genre_rating_summary(rows: DataFrame) -> DataFrame:
    """Count, total and average rating of every genre."""
    return genre_totals(rows).withColumn("average", F.col("ratingTotal") / F.col("ratingCount"))


def user_activity(ratings: DataFrame, since: int | None = None) -> DataFrame:
    """Per user: rating count, total and first and last rating time (epoch seconds),
    counting only ratings whose own timestamp is at least ``since`` when given."""
    rows = ratings if since is None else ratings.filter(F.col("timestamp") >= since)
    return rows.groupBy("userId").agg(
        F.count(F.lit(1)).alias("ratingCount"),
        F.sum(F.col("rating").cast("double")).alias("ratingTotal"),
        F.min("timestamp").alias("firstTimestamp"),
        F.max("timestamp").alias("lastTimestamp"),
    )


def active_users(ratings: DataFrame, since: int, n: int = 10) -> DataFrame:
    """The ``n`` users with most ratings since ``since``; ties by user id."""
    order = [F.col("ratingCount").desc(), F.col("userId").asc()]
    return ranked(user_activity(ratings, since), order, n).select("rank", "userId", "ratingCount", "lastTimestamp")
