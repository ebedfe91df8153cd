"""Streaming jobs run as bounded runs over the feed tables.

Each job gets a fresh folder under the session's shared checkpoint folder for its
topics, tables and checkpoints, runs its streaming queries until the available input
is consumed, and returns the resulting table as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.codecs import key_to_long
from marquee.operators import rankings
from marquee.operators.ratings import parse_ratings_strict
from marquee.operators.summaries import import_enriched, summarize_by_key
from marquee.session import run_dir
from marquee.sources import topics
from marquee.sources.feeds import stream_feed
from marquee.streaming import archive, denormalize, ingest, summary, waiting
from marquee.streaming import rankings as live_rankings
from marquee.streaming import words as live_words
from marquee.streaming.keyed_store import KeyedLog
from marquee.streaming.runner import run_bounded, stream_session

ACTIVE_SINCE = 1772323200  # 2026-03-01 00:00:00 UTC, epoch seconds
PART_ROWS = 200_000


class Run:
    """Folders of one job run."""

    def __init__(self, spark: SparkSession, name: str):
        self.base = run_dir(spark, name)

    def path(self, *parts: str) -> str:
        return os.path.join(self.base, *parts)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)


# --- keyed rating store ------------------------------------------------------------------


def size_shuffles(spark: SparkSession, log: KeyedLog) -> None:
    """Let the job's own session shuffle ``log`` in parts of bounded size. Its streams, now
    finished, had one part per core."""
    parts = -(-log.log(spark).count() // PART_ROWS)
    if parts > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))


def rating_stream_ingest(spark: SparkSession, data_dir: str, with_movie: bool = True) -> DataFrame:
    """The keyed store after streaming the whole rating feed through the ingest."""
    spark = stream_session(spark)
    run = Run(spark, "rating-ingest")
    ingest.rating_ingest(spark, data_dir, "rating_feed", None, run.path("store"), run.checkpoint("ingest"), with_movie)
    size_shuffles(spark, ingest.rating_store(run.path("store")))
    return ingest.store_rows(spark, run.path("store"))


def rating_stream_ingest_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ingest keyed by time and user only, so colliding writes overwrite."""
    return rating_stream_ingest(spark, data_dir, with_movie=False)


def _catalog(spark: SparkSession, data_dir: str, run: Run):
    """Publish the catalog lines and build the latest-value catalog table from them."""
    denormalize.catalog_publish(
        spark, data_dir, "movie_feed", run.path("movies-topic"), run.path("movie-rejects"), run.checkpoint("movies")
    )
    table = denormalize.catalog_table(run.path("catalog"))
    denormalize.maintain_catalog_table(spark, run.path("movies-topic"), table, run.checkpoint("catalog"))
    return table


def enriched_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings streamed into a keyed store with the catalog's labels added first."""
    spark = stream_session(spark)
    run = Run(spark, "enriched-ingest")
    table = _catalog(spark, data_dir, run)
    ingest.enriched_rating_ingest(
        spark, data_dir, "rating_feed", table, run.path("store"), run.path("rating-rejects"), run.checkpoint("ingest")
    )
    store = ingest.enriched_store(run.path("store"))
    size_shuffles(spark, store)
    return store.current(spark).select("row_key", "uid", "mid", "rt", "title", "year", "genres")


# --- denormalizing stream ----------------------------------------------------------------


def catalog_stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines streamed through the original parser and published as keyed records."""
    spark = stream_session(spark)
    run = Run(spark, "catalog-publish")
    denormalize.catalog_publish(
        spark, data_dir, "movie_feed", run.path("movies-topic"), run.path("movie-rejects"), run.checkpoint("movies")
    )
    records = topics.read_topic(spark, run.path("movies-topic"))
    return records.select(F.col("seq").alias("offset"), key_to_long(F.col("key")).alias("movieId"), "value")


def catalog_latest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-value catalog table kept from the keyed catalog stream."""
    spark = stream_session(spark)
    run = Run(spark, "catalog-table")
    return _catalog(spark, data_dir, run).current(spark).select("movieId", "title", "year", "genres")


def _denormalize(spark: SparkSession, data_dir: str, run: Run) -> str:
    """Drain the catalog, then the ratings; returns the denormalized topic."""
    return denormalize.denormalize_job(spark, data_dir, "movie_feed", "rating_feed", run.base)


def rating_denormalize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings streamed, parsed strictly, enriched from the live catalog and published."""
    spark = stream_session(spark)
    run = Run(spark, "denormalize")
    return denormalize.read_enriched_topic(spark, _denormalize(spark, data_dir, run))


def enrich_live_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog and rating lines in one stream; each batch updates the catalog, then
    enriches its ratings against it."""
    spark = stream_session(spark)
    run = Run(spark, "live-catalog")
    movie_lines = stream_feed(spark, data_dir, "movie_feed").select(F.lit("movie").alias("kind"), "offset", "value")
    rating_lines = stream_feed(spark, data_dir, "rating_feed").select(F.lit("rating").alias("kind"), "offset", "value")
    table = denormalize.catalog_table(run.path("catalog"))
    denormalize.live_enrichment(
        spark,
        movie_lines.unionByName(rating_lines),
        table,
        run.path("enriched-topic"),
        run.path("rejects"),
        run.checkpoint("live"),
    )
    return denormalize.read_enriched_topic(spark, run.path("enriched-topic"))


def arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog and rating lines as one stream, with their time of arrival."""
    feeds = {"movie": "movie_feed", "rating": "rating_feed"}
    lines = [
        stream_feed(spark, data_dir, feed).select(F.lit(kind).alias("kind"), "offset", "ingest_ts", "value")
        for kind, feed in feeds.items()
    ]
    return lines[0].unionByName(lines[1])


def waiting_rating_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that arrived before their movie, published with its fields once it arrived."""
    spark = stream_session(spark)
    run = Run(spark, "waiting")
    waiting.release_waiting(
        spark, arriving_lines(spark, data_dir), run.path("state"), run.path("released-topic"), run.checkpoint("waiting")
    )
    return waiting.read_released(spark, run.path("released-topic"))


# --- summaries ---------------------------------------------------------------------------


def rating_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rating count and total per movie from the denormalized stream."""
    spark = stream_session(spark)
    run = Run(spark, "summary")
    source = stream_feed(spark, data_dir, "enriched_feed").select("offset", "key", "value")
    summary.rating_summary_stream(spark, source, run.path("summary-topic"), run.path("rejects"), run.checkpoint("s"))
    return summary.current_summaries(spark, run.path("summary-topic"))


def live_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: catalog and ratings denormalized, then summarized from the
    denormalized topic."""
    spark = stream_session(spark)
    run = Run(spark, "live-summary")
    enriched_topic = _denormalize(spark, data_dir, run)
    summary.summary_job(spark, enriched_topic, run.path("summary-topic"), run.path("summary"))
    return summary.current_summaries(spark, run.path("summary-topic"))


def summary_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted current-summary table kept from the summary changelog stream."""
    spark = stream_session(spark)
    run = Run(spark, "summary-table")
    source = stream_feed(spark, data_dir, "summary_feed").select("offset", "key", "value")
    table = summary.summary_table(run.path("table"))
    summary.summary_table_stream(spark, source, table, run.path("rejects"), run.checkpoint("table"))
    return summary.table_rows(spark, table)


# --- words -------------------------------------------------------------------------------


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over the text stream."""
    spark = stream_session(spark)
    run = Run(spark, "word-count")
    live_words.word_count_job(spark, data_dir, "text_feed", run.path("words-topic"), run.checkpoint("words"))
    return live_words.current_counts(spark, run.path("words-topic"))


# --- rankings ----------------------------------------------------------------------------


def stream_top_movies(spark: SparkSession, data_dir: str, n: int = 10, min_count: int = 20) -> DataFrame:
    """The best-rated movies, re-ranked after every micro-batch."""
    spark = stream_session(spark)
    run = Run(spark, "top-movies")
    rows = import_enriched(stream_feed(spark, data_dir, "enriched_feed").select("offset", "key", "value")).rows
    keyed = rows.filter(F.col("key_id").isNotNull() & F.col("movieId").isNotNull())
    live_rankings.ranking_stream(
        spark,
        summarize_by_key(keyed),
        lambda s: rankings.top_movies(s, n, min_count),
        run.path("ranking"),
        run.checkpoint("rank"),
    )
    return live_rankings.current_ranking(spark, run.path("ranking"))


def stream_top_genres(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The genres with most ratings, re-ranked after every micro-batch."""
    spark = stream_session(spark)
    run = Run(spark, "top-genres")
    rows = import_enriched(stream_feed(spark, data_dir, "enriched_feed").select("offset", "key", "value")).rows
    totals = rankings.genre_totals(rows.filter(F.col("movieId").isNotNull()))
    order = [F.col("ratingCount").desc(), F.col("genre").asc()]
    live_rankings.growing_ranking_stream(spark, totals, "genre", order, n, run.path("ranking"), run.checkpoint("rank"))
    return live_rankings.current_ranking(spark, run.path("ranking"))


def stream_active_user_feed(spark: SparkSession, data_dir: str, since: int = ACTIVE_SINCE, n: int = 10) -> DataFrame:
    """The most active users since the cutoff, re-ranked after every micro-batch."""
    spark = stream_session(spark)
    run = Run(spark, "active-users")
    parsed = parse_ratings_strict(stream_feed(spark, data_dir, "rating_feed").select("offset", "value"))
    activity = rankings.user_activity(parsed.rows, since).select("userId", "ratingCount", "lastTimestamp")
    order = [F.col("ratingCount").desc(), F.col("userId").asc()]
    live_rankings.growing_ranking_stream(spark, activity, "userId", order, n, run.path("ranking"), run.checkpoint("rank"))
    rejected = ingest.quarantine(run.path("rejects"))
    run_bounded(parsed.rejects.writeStream.foreachBatch(lambda b, i: rejected.write(b, i)), run.checkpoint("rejects"))
    return live_rankings.current_ranking(spark, run.path("ranking"))


# --- archive -----------------------------------------------------------------------------


def enriched_archive_files(spark: SparkSession, data_dir: str, max_records: int = 3) -> DataFrame:
    """The denormalized stream archived as files of at most ``max_records`` records."""
    spark = stream_session(spark)
    run = Run(spark, "archive")
    source = stream_feed(spark, data_dir, "enriched_feed")
    archive.archive_stream(spark, source, run.path("archive"), run.checkpoint("archive"), max_records)
    return archive.read_archive(spark, run.path("archive"))
