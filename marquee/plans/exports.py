"""Batch jobs that write tables, files or topic records and read them back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import store, summaries
from marquee.plans import batch
from marquee.plans.streams import Run
from marquee.session import shared_dir
from marquee.sources import files, topics, versions, warehouse
from marquee.sources.catalog import load_catalog
from marquee.sources.feeds import read_feed


def catalog_load_from_files(spark: SparkSession, raw_dir: str, database: str = "film_catalog") -> DataFrame:
    """Load the raw catalog files under ``raw_dir`` into a fresh curated table."""
    run = Run(spark, "catalog-load")
    location = os.path.join(shared_dir(spark), f"{database}.db")
    table, _ = load_catalog(spark, database, raw_dir, run.path("movie"), location)
    return table


def topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog line published to a topic with a null key, read back."""
    run = Run(spark, "backfill")
    lines = read_feed(spark, data_dir, "movie_feed").select("offset", "source_file", "value")
    files.backfill(lines, run.path("topic"))
    return files.read_backfill(spark, run.path("topic")).select("source_file", "value")


def catalog_delimited_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ratings written as ``##`` text and read back into typed columns."""
    run = Run(spark, "delimited")
    files.export_delimited(batch.enrich_ratings(spark, data_dir), run.path("text"))
    return files.import_delimited(spark, run.path("text"))


def enriched_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ratings written as JSON lines with nulls and read back by name."""
    run = Run(spark, "json-export")
    fields = ["movieId", "title", "year", "genres", "userId", "rating", "timestamp"]
    files.export_json_lines(batch.enrich_ratings(spark, data_dir), fields, run.path("json"))
    return files.import_enriched_json_lines(spark, run.path("json"))


def summary_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie summaries published as keyed JSON records, read back."""
    run = Run(spark, "summary-publish")
    files.publish_summaries(batch.rating_summary(spark, data_dir), run.path("topic"))
    return topics.read_topic(spark, run.path("topic")).select("key", "value")


def summary_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie recounted from the denormalized ratings, and the corrections that the
    summary topic needs published to it; returns these records, decoded."""
    topic = Run(spark, "summary-repair").path("topic")
    true = summaries.summarize_by_key(summaries.delivered_once(batch.keyed_enriched_rows(spark, data_dir)))
    files.publish_summaries(summaries.summary_corrections(batch.latest_summaries(spark, data_dir), true), topic)
    sent = summaries.import_summaries(topics.read_topic(spark, topic).select(F.col("seq").alias("offset"), "key", "value")).rows
    return sent.select(F.col("key_id").alias("movieId"), "tombstone", "year", "title", "ratingCount", "ratingTotal")


def rating_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's current rows written as a new table and read back."""
    run = Run(spark, "compaction")
    current = store.current_rows(read_feed(spark, data_dir, "rating_store"))
    current.write.mode("errorifexists").parquet(run.path("compacted"))
    return spark.read.parquet(run.path("compacted")).select(*store.STORE_COLUMNS)


def merge_into_store(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the store kept in versions under ``table``; the newest write of
    each row key wins. Readers keep the old version until the new one is complete."""
    number, existing = versions.current(spark, table)
    if existing is None:
        existing = updates.limit(0)
    return versions.publish(store.merge_rows(existing, updates), table, number)


def rating_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing store as a first version, and the freshly ingested rows merged into it."""
    table = Run(spark, "merge").path("store")
    versions.publish(store.current_rows(read_feed(spark, data_dir, "rating_store")), table, 0)
    return merge_into_store(spark, table, batch.ingested_store_rows(spark, data_dir))


def rating_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating feed loaded into a new warehouse table by month, and read by its name."""
    run = Run(spark, "warehouse")
    table = f"ratings_{os.path.basename(run.base).replace('-', '_')}"
    feed = read_feed(spark, data_dir, "rating_feed", ["offset", "value"])
    warehouse.load_ratings(spark, feed, table, run.path("ratings"), run.path("rejects"), run.path("scratch"))
    return spark.table(table).select(*warehouse.VALUES, "rated_at", "month", "is_current")
