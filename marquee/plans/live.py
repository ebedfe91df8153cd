"""Streaming jobs started by name with a source, a target, a folder for their state and an
interval; without an interval they process what is there and stop.

The source is a folder of feeds or a broker (``kafka:<host>:<port>``). The target is a topic's
folder, a broker's topic (``kafka:<host>:<port>/<topic>``) or a table's folder.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from marquee.plans.streams import arriving_lines
from marquee.streaming import denormalize, ingest, summary, waiting, words


def live_ingest(spark: SparkSession, source: str, target: str, state: str, interval: str | None = None):
    """Ratings into the keyed rating store at ``target``."""
    return ingest.rating_ingest(spark, source, "rating_feed", interval, target, os.path.join(state, "checkpoint"))


def live_denormalize(spark: SparkSession, source: str, target: str, state: str, interval: str | None = None):
    """Ratings with their movie's fields as JSON records in the topic ``target``."""
    return denormalize.denormalize_job(spark, source, "movie_feed", "rating_feed", state, interval, target)


def live_release(spark: SparkSession, source: str, target: str, state: str, interval: str | None = None):
    """Ratings that waited for their movie, as JSON records in the topic ``target``."""
    lines = arriving_lines(spark, source)
    return waiting.release_waiting(spark, lines, state, target, os.path.join(state, "checkpoint"), interval)


def live_summary(spark: SparkSession, source: str, target: str, state: str, interval: str | None = None):
    """Changed rating summaries of the denormalized topic ``source`` in the topic ``target``."""
    return summary.summary_job(spark, source, target, state, interval)


def live_word_count(spark: SparkSession, source: str, target: str, state: str, interval: str | None = None):
    """Changed word counts in the topic ``target``."""
    return words.word_count_job(spark, source, "text_feed", target, os.path.join(state, "checkpoint"), interval)


JOBS = {
    "live_ingest": live_ingest,
    "live_denormalize": live_denormalize,
    "live_release": live_release,
    "live_summary": live_summary,
    "live_word_count": live_word_count,
}
