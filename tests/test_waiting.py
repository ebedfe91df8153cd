"""Ratings that wait for their movie: against reference SQL, in small batches, after a
restart and when a batch is run again. All lines are made up."""

from __future__ import annotations

import datetime
import os
import shutil

import duckdb
from pyspark.sql import functions as F

from marquee.plans import batch, streams
from marquee.plans.reference_sql import reference_sql
from marquee.sources.feeds import feed_path
from marquee.streaming import waiting
from tests.conftest import assert_same_rows

LINES = "kind STRING, offset BIGINT, ingest_ts TIMESTAMP_NTZ, value STRING"


def test_release_matches_reference_sql(spark, sf001):
    con = duckdb.connect()
    for feed in ("movie_feed", "rating_feed"):
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{feed_path(sf001, feed)}')")
    released = streams.waiting_rating_release(spark, sf001).cache()
    assert_same_rows(released.collect(), con.sql(reference_sql()["waiting_rating_release"]).fetchall())
    # With the as-of replay, every rating of a movie that ever arrives is enriched once.
    replayed = batch.enrich_asof_replay(spark, sf001).select("offset")
    known = batch.strict_ratings(spark, sf001).join(batch.compat_catalog(spark, sf001), "movieId", "left_semi")
    assert_same_rows(released.select("offset").union(replayed).collect(), known.select("offset").collect())


def add(spark, folder: str, *lines: tuple[str, int, int, str]) -> None:
    start = datetime.datetime(2026, 1, 1)
    rows = [(kind, offset, start + datetime.timedelta(minutes=minute), value) for kind, offset, minute, value in lines]
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(folder)


def test_ratings_wait_through_restarts(spark, scratch_dir):
    folder, state, topic = (os.path.join(scratch_dir, name) for name in ("lines", "state", "topic"))

    def run(checkpoint: str = "checkpoint") -> dict:
        stream = spark.readStream.schema(LINES).parquet(folder)
        waiting.release_waiting(spark, stream, state, topic, os.path.join(scratch_dir, checkpoint))
        rows = waiting.read_released(spark, topic).collect()
        assert len({r["offset"] for r in rows}) == len(rows)
        return {r["offset"]: (r["title"], r["released_at"].minute) for r in rows}

    add(spark, folder, ("rating", 1, 1, "7,50,4.0,9"), ("rating", 2, 1, "7,51,4.0,9"), ("rating", 3, 2, "junk"), ("movie", 1, 3, "52,Known (2001),Drama"))
    assert run() == {}
    add(spark, folder, ("rating", 4, 4, "8,50,3.0,9"), ("rating", 5, 4, "8,52,3.0,9"), ("movie", 2, 5, "50,First (#1) (2002),War"), ("movie", 3, 6, "50,Second (2002),War"))
    expected = {1: ("First ", 5), 4: ("First ", 5)}
    assert run() == expected
    still = waiting.waiting_table(os.path.join(state, "waiting")).current(spark)
    assert [r["offset"] for r in still.collect()] == [2]
    add(spark, folder, ("movie", 4, 7, "50,Third (2002),War"), ("movie", 5, 8, "51,Late (2003),War"), ("rating", 6, 9, "9,50,3.0,9"))
    assert run() == expected | {2: ("Late ", 8)}
    assert waiting.waiting_table(os.path.join(state, "waiting")).current(spark).isEmpty()


def test_a_batch_run_again_changes_nothing(spark, scratch_dir):
    folder, state, topic = (os.path.join(scratch_dir, name) for name in ("lines", "state", "topic"))
    add(spark, folder, ("rating", 1, 1, "7,50,4.0,9"), ("movie", 1, 3, "50,Found (2001),Drama"), ("rating", 2, 1, "7,51,4.0,9"))
    for checkpoint in ("first", "again"):
        if checkpoint == "again":  # as after a failure: batch 0 was planned, but not committed
            shutil.copytree(os.path.join(scratch_dir, "first"), os.path.join(scratch_dir, "again"), ignore=shutil.ignore_patterns("commits"))
        stream = spark.readStream.schema(LINES).parquet(folder)
        waiting.release_waiting(spark, stream, state, topic, os.path.join(scratch_dir, checkpoint))
        assert [r["offset"] for r in waiting.read_released(spark, topic).collect()] == [1]
        table = waiting.waiting_table(os.path.join(state, "waiting")).current(spark)
        assert table.select(F.sum("offset")).first()[0] == 2
