"""Enrichment joins: ratings with the current catalog, the ratings that do not match,
and the deterministic replay that joins each rating to the catalog version current
when it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.scan import running_by_key
from marquee.session import checked_broadcast, fits_broadcast

ENRICHED_OUT = ["offset", "movieId", "title", "year", "genres", "userId", "rating", "timestamp"]


def enrich_ratings(ratings: DataFrame, catalog: DataFrame, max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Inner equi-join of ratings with a catalog holding one row per movie id.

    The catalog is broadcast only when its measured size is under the bound; a larger
    catalog takes a shuffled join, where adaptive execution splits a hot movie's
    partition. Each rating matches at most one catalog row; unknown movies drop out.
    """
    movies = checked_broadcast(catalog.select("movieId", "title", "year", "genres"), max_broadcast_bytes)
    return ratings.join(movies, "movieId", "inner")


def unmatched_ratings(ratings: DataFrame, catalog: DataFrame, max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Ratings whose movie id has no catalog row: what the enrichment join drops."""
    movies = checked_broadcast(catalog.select("movieId"), max_broadcast_bytes)
    return ratings.join(movies, "movieId", "left_anti")


def enrich_as_of(
    ratings: DataFrame,
    versions: DataFrame,
    time_col: str = "ingest_ts",
    chunk_seconds: int = 300,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """As-of join: each rating takes the latest catalog version of its movie that
    arrived at or before the rating (ties by higher offset). Ratings with no earlier
    version are dropped.

    Versions whose measured size is under the bound are broadcast with the time span in
    which each is current, so ratings are not shuffled. Larger ones go through a scan in
    time order.
    """
    following = F.lead(time_col).over(Window.partitionBy("movieId").orderBy(time_col, "offset"))
    spans = versions.select("movieId", "title", "year", "genres", F.col(time_col).alias("_from"), following.alias("_until"))
    if not fits_broadcast(spans, max_broadcast_bytes):
        return _scan_as_of(ratings, versions, time_col, chunk_seconds)
    arrived = F.col(time_col)
    current = (arrived >= F.col("_from")) & (F.col("_until").isNull() | (arrived < F.col("_until")))
    joined = ratings.join(F.broadcast(spans.withColumnRenamed("movieId", "_movie")), (F.col("movieId") == F.col("_movie")) & current)
    return joined.select(*ENRICHED_OUT)


def _scan_as_of(ratings: DataFrame, versions: DataFrame, time_col: str, chunk_seconds: int) -> DataFrame:
    """The as-of join for a catalog of any size.

    Ratings and versions are merged into one time-ordered log per movie and the latest
    version is carried forward; no rating is paired with more than its own version, and
    the scan is chunked by time so a hot movie is spread over many tasks.
    """
    v = versions.select(
        "movieId",
        F.col(time_col).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("offset").alias("_ord"),
        F.struct("title", "year", "genres").alias("_version"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("bigint").alias("userId"),
        F.lit(None).cast("float").alias("rating"),
        F.lit(None).cast("bigint").alias("timestamp"),
    )
    r = ratings.select(
        "movieId",
        F.col(time_col).alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("offset").alias("_ord"),
        F.lit(None).cast("struct<title:string,year:string,genres:string>").alias("_version"),
        "offset",
        "userId",
        "rating",
        "timestamp",
    )
    merged = v.unionByName(r)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    chunk = F.floor(F.timestamp_diff("SECOND", epoch, F.col("_t")) / F.lit(chunk_seconds))
    carried = running_by_key(
        merged, "movieId", ["_t", "_kind", "_ord"], chunk, last_non_null={"_current": F.col("_version")}
    )
    return carried.filter((F.col("_kind") == 1) & F.col("_current").isNotNull()).select(
        "offset", "movieId", "_current.title", "_current.year", "_current.genres", "userId", "rating", "timestamp"
    )
