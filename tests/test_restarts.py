"""Feeds, topics and the denormalizing flow under restarts and continuous running."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from marquee.functions.codecs import bind_json
from marquee.operators.movies import parse_movie_lines_compat
from marquee.plans import streams
from marquee.schemas import FEEDS
from marquee.sources import topics
from marquee.sources.feeds import stream_feed
from marquee.streaming import denormalize, words


def test_missing_feed_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        stream_feed(spark, scratch_dir, "rating_feed")


def test_a_replayed_batch_is_published_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "topic")
    records = spark.createDataFrame([(b"k", "v", 1)], "key binary, value string, seq long")
    topics.write_batch(records, path, 0)
    before = sorted(os.listdir(os.path.join(path, "batch_id=0")))
    topics.write_batch(records, path, 0)
    assert sorted(os.listdir(os.path.join(path, "batch_id=0"))) == before
    assert topics.read_topic(spark, path).count() == 1


def test_json_must_be_strict(spark):
    two = ['{"movieId":1}{"movieId":2}', '{"movieId":1} , {"movieId":2}', '{"movieId":1,"note":"}{"}']
    values = ['{"movieId":1}', "{'movieId':1}", '{"movieId":NaN}', *two]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] for r in df.select(bind_json(df["value"], [("movieId", "bigint")])[1]).collect()] == [True, False, False, False, False, True]


def test_continuous_start_keeps_every_rating(spark, sf0001, scratch_dir):
    bounded = denormalize.denormalize_job(spark, sf0001, "movie_feed", "rating_feed", os.path.join(scratch_dir, "bounded"))
    out = os.path.join(scratch_dir, "continuous")
    queries = denormalize.denormalize_job(spark, sf0001, "movie_feed", "rating_feed", out, "1 second")
    try:
        queries[2].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    expected = topics.read_topic(spark, bounded).count()
    assert expected > 0
    assert topics.read_topic(spark, os.path.join(out, "enriched-topic")).count() == expected


def test_catalog_table_keeps_titles_exactly(spark, scratch_dir):
    """Titles and years that hold or touch the record's delimiter."""
    lines = ["9,Movie (#1) (2000),Drama", "10,A ## B (2001),Drama", "11,End# (#2#),War", "12,Plain (1999),##", "13,#,-"]
    feed = spark.createDataFrame([(i, None, "f", v) for i, v in enumerate(lines)], FEEDS["movie_feed"])
    feed.write.parquet(os.path.join(scratch_dir, "movie_feed.parquet"))
    rows = streams.catalog_latest_table(spark, scratch_dir).collect()
    parsed = parse_movie_lines_compat(feed).rows.select("movieId", "title", "year", "genres").collect()
    assert sorted(rows) == sorted(parsed) and len(rows) == len(lines)
    assert {r["movieId"]: (r["title"], r["year"]) for r in rows}[9] == ("Movie ", "#1 ")


def test_another_query_cannot_write_to_a_topic(spark, sf0001, scratch_dir):
    """Its first batches would be taken for published ones and lost."""
    topic = os.path.join(scratch_dir, "topic")
    words.word_count_job(spark, sf0001, "text_feed", topic, os.path.join(scratch_dir, "one"))
    words.word_count_job(spark, sf0001, "text_feed", topic, os.path.join(scratch_dir, "one"))
    with pytest.raises(StreamingQueryException, match="another query"):
        words.word_count_job(spark, sf0001, "text_feed", topic, os.path.join(scratch_dir, "two"))
