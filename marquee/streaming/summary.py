"""Running summaries from the denormalized rating stream, and the compacted summary
table kept current from the summary changelog.

The running summary is a stateful streaming aggregate per movie key in update mode:
each micro-batch emits only the summaries that changed, as keyed JSON. There is no
time window, so a late rating counts whenever it arrives; state grows with the number
of movies. Partial aggregation happens before the shuffle, so a hot movie costs one
row per task per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.codecs import long_to_key, to_json_with_nulls
from marquee.operators.movies import latest_by_key
from marquee.operators.summaries import SUMMARY_OUT, import_enriched, import_summaries, summarize_by_key
from marquee.schemas import SUMMARY
from marquee.session import spread
from marquee.sources import topics
from marquee.streaming import runner
from marquee.streaming.ingest import quarantine
from marquee.streaming.keyed_store import KeyedLog

SUMMARY_TABLE_SCHEMA = (
    "movieId BIGINT, year STRING, title STRING, ratingCount BIGINT, ratingTotal DOUBLE, tombstone BOOLEAN, seq BIGINT"
)


def summary_records(summaries: DataFrame) -> DataFrame:
    """Keyed JSON records of summaries, nulls written."""
    return summaries.select(
        long_to_key(F.col("movieId")).alias("key"),
        to_json_with_nulls(*SUMMARY_OUT).alias("value"),
        F.lit(None).cast("bigint").alias("seq"),
    )


def rating_summary_stream(
    spark: SparkSession,
    source: DataFrame,
    target_topic: str,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = None,
):
    """Maintain a running count and total per movie from a stream of keyed JSON
    rating records (``offset, key, value``) and publish each changed summary to
    ``target_topic``. Undecodable records go to the quarantine by a second query over
    the same source."""
    parsed = import_enriched(source)
    rows = parsed.rows.filter(F.col("key_id").isNotNull() & F.col("movieId").isNotNull())
    summaries = summarize_by_key(rows)

    def publish(batch: DataFrame, batch_id: int) -> None:
        topics.write_batch(summary_records(batch), target_topic, batch_id, checkpoint + "/summary")

    rejected = quarantine(rejects_path)
    summary_writer = summaries.writeStream.outputMode("update").foreachBatch(publish)
    reject_writer = parsed.rejects.writeStream.foreachBatch(lambda b, i: rejected.write(b, i))
    if interval is None:
        runner.run_bounded(summary_writer, checkpoint + "/summary")
        runner.run_bounded(reject_writer, checkpoint + "/rejects")
        return None
    return runner.start(summary_writer, checkpoint + "/summary", interval), runner.start(
        reject_writer, checkpoint + "/rejects", interval
    )


def current_summaries(spark: SparkSession, summary_topic: str) -> DataFrame:
    """The latest published summary per movie, decoded."""
    records = topics.read_topic(spark, summary_topic)
    last = latest_by_key(records.select("key", "batch_id", "value"), "key", "batch_id")
    return last.select(F.from_json("value", SUMMARY).alias("s")).select("s.*")


def summary_table(path: str) -> KeyedLog:
    """The compacted current-summary table as a keyed log with tombstones."""
    return KeyedLog(path, SUMMARY_TABLE_SCHEMA, "movieId", "seq", deleted="tombstone", batch_first=False)


def summary_table_stream(
    spark: SparkSession,
    source: DataFrame,
    table: KeyedLog,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = None,
):
    """Keep a compacted current-summary table from the summary changelog stream: each
    record replaces the row of its key and a tombstone deletes it."""
    rejected = quarantine(rejects_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        parsed = import_summaries(batch)
        rejected.write(parsed.rejects, batch_id)
        rows = parsed.rows.select(
            F.col("key_id").alias("movieId"), *SUMMARY_OUT[1:], "tombstone", F.col("offset").alias("seq")
        )
        table.write(rows, batch_id)
        batch.unpersist()

    writer = source.writeStream.foreachBatch(upsert)
    return runner.run(writer, checkpoint, interval)


def table_rows(spark: SparkSession, table: KeyedLog) -> DataFrame:
    """The current rows of a summary table."""
    return table.current(spark).select(*SUMMARY_OUT)


def summary_job(
    spark: SparkSession,
    source_topic: str,
    target_topic: str,
    work_dir: str,
    interval: str | None = None,
):
    """Entry point of the running summary: read the denormalized topic at
    ``source_topic`` (keyed JSON rating records) and publish changed summaries to
    ``target_topic``; state, progress and rejects live under ``work_dir``."""
    source = topics.stream_topic(spark, source_topic).select(F.col("seq").alias("offset"), "key", "value")
    return rating_summary_stream(
        spark, source, target_topic, os.path.join(work_dir, "rejects"), os.path.join(work_dir, "checkpoints"), interval
    )
