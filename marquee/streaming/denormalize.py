"""Denormalizing rating stream.

Catalog lines stream through the original parser onto a keyed catalog topic
(``movieId##0##title##year##    0.00##0##genres``); a second query keeps a latest-value
catalog table current from that topic; a third streams rating records, parses them
strictly and joins each micro-batch to the catalog table as it stands at that batch,
publishing keyed JSON records. The join's only exchange is a size-checked broadcast of
the catalog.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.codecs import delimited_record, key_to_long, long_to_key, rating_text, to_json_with_nulls
from marquee.operators.movies import parse_movie_lines_compat
from marquee.operators.ratings import parse_ratings_strict
from marquee.schemas import ENRICHED
from marquee.session import checked_broadcast, spread
from marquee.sources import topics
from marquee.sources.feeds import stream_feed
from marquee.streaming import runner
from marquee.streaming.ingest import quarantine
from marquee.streaming.keyed_store import KeyedLog

CATALOG_SCHEMA = "movieId BIGINT, title STRING, year STRING, genres STRING, seq BIGINT"
# A catalog record: id, user 0, title and year (which may hold "##"), a zero rating
# as "%8.2f", timestamp 0 and the genres.
CATALOG_RECORD = r"(?s)^(-?[0-9]+)##(-?[0-9]+)##(.*)##( *-?[0-9]+\.[0-9]{2})##(-?[0-9]+)##(.*)\z"
TITLE_YEAR_FIELDS = r"(?s)^(.*)##(.*)\z"
CATALOG_IDS = r"^-?[0-9]+##-?[0-9]+##"
AFTER_YEAR = len("##    0.00##0##")


def catalog_table(path: str) -> KeyedLog:
    """The latest-value movie table: per movie id, the record with the highest offset."""
    return KeyedLog(path, CATALOG_SCHEMA, "movieId", "seq", batch_first=False)


def catalog_record(movies: DataFrame) -> Column:
    """The ``##`` catalog record of each parsed movie line."""
    zero = F.lit(0)
    return delimited_record(
        [F.col("movieId"), zero, F.col("title"), F.col("year"), rating_text(zero.cast("float")), zero, F.col("genres")]
    )


def field_lengths() -> Column:
    """The header of a catalog record: the lengths of its title and year, which tell where
    the fields end when they hold or touch a ``#``."""
    return F.concat_ws(",", F.length("title").cast("string"), F.length("year").cast("string"))


def decode_catalog_record(value: Column, header: Column) -> tuple[Column, Column, Column]:
    """Title, year and genres of a catalog record, exactly as they were parsed.

    Records of other producers have no header; a ``##`` inside a title is then kept in the
    title, and the year is the last field before the rating."""
    sizes = F.split(header, ",")
    size, year_size = (F.get(sizes, i).try_cast("int") for i in (0, 1))
    start = F.length(F.regexp_extract(value, CATALOG_IDS, 0)) + 1
    rest = F.lit(2**31 - 1)
    after = start + size + 2
    exact = (
        F.substring(value, start, size),
        F.substring(value, after, year_size),
        F.substring(value, after + year_size + AFTER_YEAR, rest),
    )
    return tuple(F.when(size.isNotNull(), a).otherwise(b) for a, b in zip(exact, _split_record(value)))


def _split_record(value: Column) -> tuple[Column, Column, Column]:
    title_year = F.regexp_extract(value, CATALOG_RECORD, 3)
    title = F.regexp_extract(title_year, TITLE_YEAR_FIELDS, 1)
    year = F.regexp_extract(title_year, TITLE_YEAR_FIELDS, 2)
    return title, year, F.regexp_extract(value, CATALOG_RECORD, 6)


def catalog_publish(
    spark: SparkSession,
    source_dir: str,
    movie_topic: str,
    out_topic: str,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = None,
):
    """Stream catalog lines, parse them with the original parser and publish each
    accepted line keyed by its 8-byte movie id; rejected lines go to the quarantine."""
    feed = stream_feed(spark, source_dir, movie_topic).select("offset", "value")
    rejected = quarantine(rejects_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        parsed = parse_movie_lines_compat(batch)
        rejected.write(parsed.rejects, batch_id)
        records = parsed.rows.select(
            long_to_key(F.col("movieId")).alias("key"), catalog_record(parsed.rows).alias("value"), F.col("offset").alias("seq"), field_lengths().alias("header")
        )
        topics.write_batch(records, out_topic, batch_id, checkpoint)
        batch.unpersist()

    writer = feed.writeStream.foreachBatch(publish)
    return runner.run(writer, checkpoint, interval)


def maintain_catalog_table(
    spark: SparkSession, catalog_topic: str, table: KeyedLog, checkpoint: str, interval: str | None = None
):
    """Keep the latest-value catalog table current from the keyed catalog topic."""
    stream = topics.stream_topic(spark, catalog_topic)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        title, year, genres = decode_catalog_record(F.col("value"), F.col("header"))
        rows = batch.select(
            key_to_long(F.col("key")).alias("movieId"), title.alias("title"), year.alias("year"), genres.alias("genres"), "seq"
        )
        table.write(rows, batch_id)

    writer = stream.writeStream.foreachBatch(upsert)
    return runner.run(writer, checkpoint, interval)


def enrich_batch(
    batch: DataFrame, catalog: KeyedLog, max_broadcast_bytes: int = 64 << 20
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Join one micro-batch of rating records to the catalog table as it stands now.

    Returns the enriched rows, the rejected records and the cached catalog rows, which
    the caller unpersists once the batch is written. Reading the table inside the batch
    is what lets catalog changes reach the join without a restart.
    """
    parsed = parse_ratings_strict(batch)
    spark = batch.sparkSession
    # Read once per batch: the size check and the join use the same catalog rows.
    current = catalog.current(spark).select("movieId", "title", "year", "genres").persist()
    joined = parsed.rows.join(checked_broadcast(current, max_broadcast_bytes), "movieId", "inner")
    return joined, parsed.rejects, current


def enriched_records(rows: DataFrame) -> DataFrame:
    """Keyed JSON records of enriched ratings, nulls written."""
    fields = ["movieId", "title", "year", "genres", "userId", "rating", "timestamp"]
    return rows.select(
        long_to_key(F.col("movieId")).alias("key"), to_json_with_nulls(*fields).alias("value"), F.col("offset").alias("seq")
    )


def rating_denormalize(
    spark: SparkSession,
    source_dir: str,
    rating_topic: str,
    catalog: KeyedLog,
    out_topic: str,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Stream rating records, parse them strictly (headers dropped first), join each
    batch to the current catalog and publish keyed JSON records."""
    feed = stream_feed(spark, source_dir, rating_topic, max_files_per_trigger).select("offset", "value")
    rejected = quarantine(rejects_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        joined, rejects, current = enrich_batch(batch, catalog)
        rejected.write(rejects, batch_id)
        topics.write_batch(enriched_records(joined), out_topic, batch_id, checkpoint)
        current.unpersist()
        batch.unpersist()

    writer = feed.writeStream.foreachBatch(publish)
    return runner.run(writer, checkpoint, interval)


def read_enriched_topic(spark: SparkSession, path: str) -> DataFrame:
    """Published enriched records decoded back into rows, with the source offset."""
    records = topics.read_topic(spark, path)
    return records.select(F.col("seq").alias("offset"), F.from_json("value", ENRICHED).alias("r")).select(
        "offset", "r.movieId", "r.title", "r.year", "r.genres", "r.userId", "r.rating", "r.timestamp"
    )


def live_enrichment(
    spark: SparkSession,
    lines: DataFrame,
    catalog: KeyedLog,
    out_topic: str,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = None,
):
    """Enrich ratings against a catalog that changes while they arrive.

    ``lines`` is one stream of ``kind`` (``"movie"`` or ``"rating"``), ``offset`` and
    ``value``. Each micro-batch first applies its catalog lines to the catalog table,
    then joins its ratings to the table as it now stands, so a rating sees every
    catalog change that arrived up to its own batch and none after.
    """
    rejected = quarantine(rejects_path)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        movies = parse_movie_lines_compat(batch.filter(F.col("kind") == "movie").select("offset", "value"))
        catalog.write(movies.rows.select("movieId", "title", "year", "genres", F.col("offset").alias("seq")), batch_id)
        ratings = batch.filter(F.col("kind") == "rating").select("offset", "value")
        joined, rejects, current = enrich_batch(ratings, catalog)
        rejected.write(rejects.unionByName(movies.rejects), batch_id)
        topics.write_batch(enriched_records(joined), out_topic, batch_id, checkpoint)
        current.unpersist()
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(step)
    return runner.run(writer, checkpoint, interval)


def denormalize_job(
    spark: SparkSession,
    source_dir: str,
    movie_topic: str,
    rating_topic: str,
    out_dir: str,
    interval: str | None = None,
    enriched_topic: str | None = None,
):
    """One entry point for the denormalizing flow: catalog publishing, the latest-value
    catalog table and the rating stream, all checkpointed under ``out_dir``.

    With an ``interval`` the three queries run continuously and are returned. Without
    one it is a bounded run, which returns the denormalized topic's path. Either way the
    catalog that has arrived by the start is drained before the first rating is read, so
    no rating misses a movie that arrived before the run. ``enriched_topic`` names another
    place for the result than a folder in ``out_dir``.
    """
    catalog_topic = os.path.join(out_dir, "movies-topic")
    enriched_topic = enriched_topic or os.path.join(out_dir, "enriched-topic")
    table = catalog_table(os.path.join(out_dir, "catalog"))

    def ck(name: str) -> str:
        return os.path.join(out_dir, "checkpoints", name)

    if interval is not None:
        catalog_publish(
            spark, source_dir, movie_topic, catalog_topic, os.path.join(out_dir, "movie-rejects"), ck("movies"), interval=None
        )
        maintain_catalog_table(spark, catalog_topic, table, ck("catalog"), interval=None)
    args = dict(interval=interval)
    first = catalog_publish(
        spark, source_dir, movie_topic, catalog_topic, os.path.join(out_dir, "movie-rejects"), ck("movies"), **args
    )
    second = maintain_catalog_table(spark, catalog_topic, table, ck("catalog"), **args)
    third = rating_denormalize(
        spark, source_dir, rating_topic, table, enriched_topic, os.path.join(out_dir, "rating-rejects"), ck("ratings"), **args
    )
    if interval is None:
        return enriched_topic
    return first, second, third
