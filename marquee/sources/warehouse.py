"""Ratings in a warehouse table by month, updated in place.

Each load adds the ratings it has not seen, marks the newest one of every user and movie,
and rewrites only the months that change. A rating can replace an older one of any month, so
the months to rewrite follow from the users and movies of the load, not from its dates.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import rated_day, rated_time
from marquee.operators.movies import latest_by_key
from marquee.operators.ratings import parse_ratings_strict

COLUMNS = (
    "offset BIGINT, userId BIGINT, movieId BIGINT, rating FLOAT, timestamp BIGINT, rated_at TIMESTAMP_NTZ, is_current BOOLEAN, month STRING"
)
VALUES = ["offset", "userId", "movieId", "rating", "timestamp"]


def register_ratings(spark: SparkSession, table: str, location: str) -> None:
    """The external table ``table`` over ``location``, one folder for each month."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({COLUMNS}) USING parquet PARTITIONED BY (month) LOCATION '{location}'")


def marked(ratings: DataFrame) -> DataFrame:
    """One row per rating, sent once or more, with the newest of each user and movie marked."""
    once = ratings.groupBy("userId", "movieId", "rating", "timestamp").agg(F.min("offset").alias("offset"))
    newest = latest_by_key(once.select("userId", "movieId", "timestamp", "offset"), ["userId", "movieId"], ["timestamp", "offset"])
    newest = newest.select("offset", F.lit(True).alias("newest"))
    return once.join(newest, "offset", "left").select(
        *VALUES,
        rated_time(F.col("timestamp")).alias("rated_at"),
        F.coalesce("newest", F.lit(False)).alias("is_current"),
        F.date_format(rated_day(F.col("timestamp")), "yyyy-MM").alias("month"),
    )


def load_ratings(spark: SparkSession, feed: DataFrame, table: str, location: str, rejects: str, scratch: str) -> None:
    """Load rating records of ``offset`` and ``value`` into the warehouse table.

    Portions of a feed may come in any order and more than once; the table is then the same
    as after a single load. Records that do not parse are kept under ``rejects``. The new
    months are complete under ``scratch`` before the first old one is replaced, so a load that
    is cut off is repaired by running it again.
    """
    register_ratings(spark, table, location)
    parsed = parse_ratings_strict(feed)
    stage = os.path.join(scratch, f"months-{uuid.uuid4().hex[:12]}")
    new = parsed.rows.select(*VALUES)
    stored = spark.read.schema(COLUMNS).parquet(location) if _has_rows(spark, table) else None
    if stored is None:
        marked(new).write.parquet(stage)
    else:
        keys = ["userId", "movieId"]
        touched = stored.join(new.select(*keys).distinct(), keys, "left_semi")
        marked(touched.select(*VALUES).unionByName(new)).write.parquet(f"{stage}-marked")
        after = spark.read.parquet(f"{stage}-marked")
        names = after.columns
        changes = after.exceptAll(touched.select(*names)).select("month").union(touched.select(*names).exceptAll(after).select("month"))
        months = F.broadcast(changes.distinct())  # at most one row for each month there is
        same = F.col("month").eqNullSafe(F.col("changed"))
        changed = months.withColumnRenamed("month", "changed")
        others = stored.join(new.select(*keys).distinct(), keys, "left_anti").select(*names)
        others.unionByName(after).join(changed, same, "left_semi").write.parquet(stage)
    ready = spark.read.schema(COLUMNS).parquet(stage)
    ready = ready.repartition("month", F.pmod(F.xxhash64("userId"), F.lit(8)))
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(location)
    spark.sql(f"MSCK REPAIR TABLE {table}")
    spark.catalog.refreshTable(table)
    parsed.rejects.select("offset", "value").write.mode("append").parquet(rejects)


def _has_rows(spark: SparkSession, table: str) -> bool:
    return not spark.table(table).limit(1).isEmpty()


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """Every rejected record once, however often it was loaded."""
    return spark.read.schema("offset BIGINT, value STRING").parquet(rejects).distinct()
