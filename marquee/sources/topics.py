"""Keyed topic transport.

A topic is a folder of Parquet files with the columns ``key BINARY, value STRING,
seq BIGINT, header STRING`` under one ``batch_id=<n>`` folder per producing micro-batch. A batch id is
published once, so replaying it after a failure leaves the topic unchanged. ``seq`` carries the source record's position (its offset) when there
is one; within a key, ``(batch_id, seq)`` orders the records. ``header`` is a short text
beside the value that tells how to read it, or null.

A topic can also live on a Kafka broker: where a job takes the path of a topic, or of the
folder of its feeds, ``kafka:<host>:<port>/<topic>`` and ``kafka:<host>:<port>`` name those of
a broker. This needs Spark's Kafka connector.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.storage import ensure_dir, exists, move, text_of, write_new_text

TOPIC_FILE_SCHEMA = "key BINARY, value STRING, seq BIGINT, header STRING, batch_id BIGINT"


KAFKA = "kafka:"


def claim(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Make the query of ``checkpoint`` the only writer of a topic.

    A query counts its batches from 0. Under a new checkpoint the first ones would look as if
    they were published already and be skipped, so another query is an error.
    """
    query = json.loads(text_of(spark, os.path.join(checkpoint, "metadata")))["id"]
    owner = text_of(spark, os.path.join(path, "_writer"))
    if owner is None:
        write_new_text(spark, os.path.join(path, "_writer"), query)
    elif owner != query:
        raise ValueError(f"{path} is written by another query; go on from its checkpoint or name a new topic")


def write_batch(records: DataFrame, path: str, batch_id: int, checkpoint: str | None = None) -> None:
    """Publish one micro-batch of ``key, value, seq`` records, with a ``header`` if they have
    one, once per batch id.

    The batch is written to a hidden folder and moved into place in one step, so readers
    see all of it or nothing. A batch id that is already there was published before a
    restart and is left as it is: consumers may have read it. A streaming query names its
    ``checkpoint``, which keeps other queries from writing to the same topic.
    """
    spark = records.sparkSession
    if path.startswith(KAFKA):
        return write_kafka(records, *path[len(KAFKA) :].split("/", 1))
    if checkpoint:
        claim(spark, path, checkpoint)
    target = os.path.join(path, f"batch_id={batch_id}")
    if exists(spark, target):
        return
    staging = os.path.join(path, "_staging", uuid.uuid4().hex)
    header = F.col("header") if "header" in records.columns else F.lit(None).cast("string").alias("header")
    records.select("key", "value", F.col("seq").cast("bigint").alias("seq"), header).write.parquet(staging)
    if not move(spark, staging, target):
        raise OSError(f"could not publish batch {batch_id} to {path}")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Every record published so far, with its ``batch_id``."""
    return spark.read.schema(TOPIC_FILE_SCHEMA).parquet(ensure_dir(spark, path))


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a topic as a stream: each newly published batch arrives once."""
    if path.startswith(KAFKA):
        records = kafka_stream(spark, *path[len(KAFKA) :].split("/", 1), "earliest")
        no_header = F.lit(None).cast("string").alias("header")
        return records.select("key", "value", F.col("offset").alias("seq"), no_header)
    reader = spark.readStream.schema(TOPIC_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(ensure_dir(spark, path))


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A Kafka topic as a stream with the feed columns (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "offset",
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").cast("timestamp_ntz").alias("ingest_ts"),
        "key",
        F.col("value").cast("string").alias("value"),
    )


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publish one batch of ``key, value`` records to Kafka (needs the Kafka connector)."""
    (
        records.select("key", F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
