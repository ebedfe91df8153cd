"""The command-line runner lists every job and runs one into a new folder."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from marquee.__main__ import jobs, main
from marquee.plans import batch, live
from marquee.sources import topics
from marquee.streaming import ingest


def test_every_job_is_listed():
    names = jobs()
    for name in ("movie_rating_summary", "rating_stream_ingest", "als_scores", "topic_backfill"):
        assert name in names


def test_runs_a_job(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    assert main(["word_count", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_live_jobs_take_source_target_and_state(spark, sf0001, scratch_dir):
    place = lambda *parts: os.path.join(scratch_dir, *parts)
    for job in live.JOBS:
        source = place("live_denormalize") if job == "live_summary" else sf0001
        assert main([job, source, place(job), "--state", place("state", job)]) == 0
    assert ingest.store_rows(spark, place("live_ingest")).count() == batch.ingested_store_rows(spark, sf0001).count()
    for job in ("live_denormalize", "live_release", "live_summary", "live_word_count"):
        assert topics.read_topic(spark, place(job)).count() > 0


def test_a_broker_as_source_needs_its_connector(spark, scratch_dir):
    with pytest.raises(AnalysisException, match="kafka"):
        main(["live_word_count", "kafka:broker:9092", "kafka:broker:9092/words", "--state", scratch_dir])
