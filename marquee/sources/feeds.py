"""Read the raw feed tables by name from a data folder, with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import FEEDS
from marquee.session import spread
from marquee.sources.storage import is_folder
from marquee.sources.topics import KAFKA, kafka_stream


def feed_path(data_dir: str, name: str) -> str:
    """The Parquet path of feed ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Batch read of one feed table with its fixed schema.

    With ``columns`` the scan reads only those columns and is spread over the cluster
    when the files arrive in fewer partitions than there are cores; filters written
    later still reach the Parquet scan.
    """
    df = spark.read.schema(FEEDS[name]).parquet(feed_path(data_dir, name))
    if columns is None:
        return df
    return spread(df.select(*columns))


def stream_feed(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one feed: new Parquet files of the feed arrive as micro-batches.

    A feed is either a folder of files, or one file named ``<name>.parquet`` inside
    ``data_dir``; the file source needs a folder, so a single file is selected with a
    glob filter on its folder. A missing feed is an error. With ``kafka:<host>:<port>`` for
    ``data_dir``, the feed is the broker's topic of that name, from its first record on.
    """
    if data_dir.startswith(KAFKA):
        return kafka_stream(spark, data_dir[len(KAFKA) :], name, "earliest")
    path = feed_path(data_dir, name)
    reader = spark.readStream.schema(FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
