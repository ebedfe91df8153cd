"""Ratings that arrive before their movie, held until the catalog names it.

The enrichment of a live stream drops a rating whose movie is not in the catalog yet. This
job keeps such ratings in a durable table and publishes each one, once, with the fields of
the movie's first version as soon as that arrives.

Every micro-batch reads the two tables as the batches before it left them and writes its own
changes under its own id. A batch that is run again after a failure therefore finds the same
state and writes the same changes, so that no rating is lost and none is published twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.codecs import long_to_key, to_json_with_nulls
from marquee.operators.movies import parse_movie_lines_compat
from marquee.operators.ratings import parse_ratings_strict
from marquee.session import checked_broadcast, spread
from marquee.sources import topics
from marquee.streaming import runner
from marquee.streaming.ingest import quarantine
from marquee.streaming.keyed_store import KeyedLog

RATING_FIELDS = ["offset", "movieId", "userId", "rating", "timestamp", "ingest_ts"]
WAITING_SCHEMA = (
    "offset BIGINT, movieId BIGINT, userId BIGINT, rating FLOAT, timestamp BIGINT, ingest_ts TIMESTAMP_NTZ, released BOOLEAN"
)
ARRIVALS_SCHEMA = "movieId BIGINT, title STRING, year STRING, genres STRING, arrived TIMESTAMP_NTZ, seq BIGINT"
RELEASED = "movieId BIGINT, title STRING, year STRING, genres STRING, userId BIGINT, rating FLOAT, timestamp BIGINT, released_at STRING"


def waiting_table(path: str) -> KeyedLog:
    """Ratings whose movie has not arrived. A released one is marked, not removed."""
    return KeyedLog(path, WAITING_SCHEMA, "offset", "released", deleted="released")


def arrivals_table(path: str) -> KeyedLog:
    """The first version of every movie, with the time it arrived."""
    return KeyedLog(path, ARRIVALS_SCHEMA, "movieId", "seq")


def first_versions(versions: DataFrame) -> DataFrame:
    """Per movie the version with the lowest ``ingest_ts``; of equal ones the highest offset."""
    row = F.struct(F.col("ingest_ts").alias("arrived"), (-F.col("offset")).alias("less"), "title", "year", "genres")
    first = versions.groupBy("movieId").agg(F.min(row).alias("v"))
    return first.select("movieId", "v.title", "v.year", "v.genres", "v.arrived", (-F.col("v.less")).alias("seq"))


def release_waiting(
    spark: SparkSession,
    lines: DataFrame,
    state_dir: str,
    out_topic: str,
    checkpoint: str,
    interval: str | None = None,
    max_broadcast_bytes: int = 64 << 20,
):
    """Publish ratings that had to wait for their movie.

    ``lines`` is one stream of ``kind`` (``"movie"`` or ``"rating"``), ``offset``,
    ``ingest_ts`` and ``value``, in batches that follow the time of arrival. Rejected lines of
    both kinds go to a quarantine in ``state_dir``, beside the tables of waiting ratings and
    of arrivals.
    """
    waiting = waiting_table(os.path.join(state_dir, "waiting"))
    arrivals = arrivals_table(os.path.join(state_dir, "arrivals"))
    rejected = quarantine(os.path.join(state_dir, "rejects"))

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = spread(batch).persist()
        movies = parse_movie_lines_compat(batch.filter(F.col("kind") == "movie").drop("kind"))
        ratings = parse_ratings_strict(batch.filter(F.col("kind") == "rating").drop("kind"))
        rejected.write(ratings.rejects.unionByName(movies.rejects), batch_id)

        known = arrivals.before(session, batch_id).drop("batch_id")
        new = first_versions(movies.rows).join(known.select("movieId"), "movieId", "left_anti").persist()
        arrivals.write(new, batch_id)

        # A rating of this batch may miss any movie; one that waits can only miss a new one.
        names = [*RATING_FIELDS, "title", "year", "genres", "arrived"]
        fresh = ratings.rows.select(*RATING_FIELDS).join(
            checked_broadcast(known.unionByName(new), max_broadcast_bytes), "movieId", "left"
        )
        fresh = fresh.filter(F.col("arrived").isNull() | (F.col("ingest_ts") < F.col("arrived"))).select(*names)
        older = waiting.before(session, batch_id).filter(~F.col("released")).select(*RATING_FIELDS)
        older = older.join(checked_broadcast(new, max_broadcast_bytes), "movieId").select(*names)
        changed = fresh.unionByName(older).persist()
        waiting.write(changed.withColumn("released", F.col("arrived").isNotNull()), batch_id)
        topics.write_batch(_records(changed.filter(F.col("arrived").isNotNull())), out_topic, batch_id, checkpoint)
        for table in (changed, new, batch):
            table.unpersist()

    return runner.run(lines.writeStream.foreachBatch(step), checkpoint, interval)


def _records(rows: DataFrame) -> DataFrame:
    """Keyed JSON records of released ratings; the time is text, so that no digit is lost."""
    fields = ["movieId", "title", "year", "genres", "userId", "rating", "timestamp"]
    value = to_json_with_nulls(*fields, F.col("arrived").cast("string").alias("released_at"))
    return rows.select(long_to_key(F.col("movieId")).alias("key"), value.alias("value"), F.col("offset").alias("seq"))


def read_released(spark: SparkSession, topic: str) -> DataFrame:
    """Published releases as rows, with the offset of each rating."""
    records = topics.read_topic(spark, topic).select(F.col("seq").alias("offset"), F.from_json("value", RELEASED).alias("r"))
    fields = ["movieId", "title", "year", "genres", "userId", "rating", "timestamp"]
    return records.select("offset", *[f"r.{f}" for f in fields], F.col("r.released_at").cast("timestamp_ntz").alias("released_at"))
