"""Running word count over the text stream: a stateful count per word in update mode,
publishing each batch's changed words keyed by the word with the new count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.movies import latest_by_key
from marquee.operators.words import count_words
from marquee.sources import topics
from marquee.sources.feeds import stream_feed
from marquee.streaming import runner


def word_count_stream(
    spark: SparkSession, source: DataFrame, target_topic: str, checkpoint: str, interval: str | None = None
):
    """Count words of a text stream and publish each batch's changed counts."""
    counts = count_words(source.select("value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        records = batch.select(
            F.col("word").cast("binary").alias("key"),
            F.col("count").cast("string").alias("value"),
            F.lit(None).cast("bigint").alias("seq"),
        )
        topics.write_batch(records, target_topic, batch_id, checkpoint)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return runner.run(writer, checkpoint, interval)


def current_counts(spark: SparkSession, topic: str) -> DataFrame:
    """The latest published count of every word."""
    records = topics.read_topic(spark, topic)
    last = latest_by_key(records.select("key", "batch_id", "value"), "key", "batch_id")
    return last.select(F.col("key").cast("string").alias("word"), F.col("value").cast("bigint").alias("count"))


def word_count_job(
    spark: SparkSession, source_dir: str, source_topic: str, target_topic: str, checkpoint: str, interval: str | None = None
):
    """Entry point of the running word count: text lines of ``source_topic`` in
    ``source_dir`` in, changed words keyed by the word with their new count out."""
    return word_count_stream(spark, stream_feed(spark, source_dir, source_topic), target_topic, checkpoint, interval)
