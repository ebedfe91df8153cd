"""Tables replaced as a whole, one version after another.

A version is written to a folder of its own and counts once its number is recorded under
``versions``, which happens after the write. Readers follow the highest number, so they see
the old version or the new one, never a part. Each number can be recorded once: of two jobs
that both build on one version, the later gets an error instead of undoing the other's work.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import storage


def current(spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the latest complete version; 0 and None before the first."""
    log = os.path.join(table, "versions")
    for name in reversed(storage.names(spark, log)):
        folder = storage.text_of(spark, os.path.join(log, name))
        if folder:  # a record without text is still being written
            return int(name), spark.read.parquet(os.path.join(table, folder))
    return 0, None


def publish(rows: DataFrame, table: str, after: int) -> DataFrame:
    """Write ``rows`` as the version that follows number ``after``, and return it."""
    spark = rows.sparkSession
    folder = f"rows-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(os.path.join(table, folder))
    storage.write_new_text(spark, os.path.join(table, "versions", f"{after + 1:010d}"), folder)
    return spark.read.parquet(os.path.join(table, folder))
