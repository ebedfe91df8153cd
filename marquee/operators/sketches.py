"""Approximate per-movie statistics from mergeable sketches.

Both aggregates keep a bounded sketch per group and merge sketches across the shuffle,
so memory per group stays bounded however many ratings a movie has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_raters(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct users per movie (HyperLogLog sketches of up to
    ``2**precision`` places, small for movies with few ratings), with the exact record count. The estimate is clamped to
    [1, count], which can only bring it closer to the true value."""
    return (
        ratings.groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("ratingCount"), F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(precision))).alias("_est"))
        .select(
            "movieId",
            "ratingCount",
            F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("ratingCount")).cast("double").alias("raters"),
        )
    )


def median_rating(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median rating per movie: a rating whose rank is within
    ``count / accuracy`` of the middle rank."""
    return ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratingCount"),
        F.percentile_approx("rating", 0.5, accuracy).cast("float").alias("median"),
    )
