"""Streaming jobs over several micro-batches and restarts equal their batch results,
and replaying a batch leaves the keyed store unchanged."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from marquee.operators.movies import latest_by_key
from marquee.operators.ratings import parse_ratings_lenient
from marquee.operators.store import keyed_ratings
from marquee.operators.summaries import import_enriched, summarize_by_key
from marquee.sources.feeds import feed_path, read_feed, stream_feed
from marquee.streaming import archive, denormalize, ingest, summary
from tests.conftest import assert_same_rows


def stage_in_parts(spark, data_dir, name, folder, parts, upto=None):
    """Append the feed to ``folder/<name>.parquet`` as ``parts`` files in offset order,
    one file per write with increasing modification times."""
    feed = read_feed(spark, data_dir, name)
    bounds = feed.select(F.min("offset"), F.max("offset")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + parts - 1) // parts
    target = os.path.join(folder, f"{name}.parquet")
    for i in range(parts if upto is None else upto):
        part = feed.filter((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(target)
        time.sleep(0.05)
    return target


def test_rating_ingest_over_restarts_equals_batch(spark, sf0001, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    store_path, ck = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
    stage_in_parts(spark, sf0001, "rating_feed", feed_dir, 3, upto=2)
    ingest.rating_ingest(spark, feed_dir, "rating_feed", None, store_path, ck, max_files_per_trigger=1)
    log = ingest.rating_store(store_path)
    assert log.log(spark).select("batch_id").distinct().count() == 2

    # The third file arrives; the restarted run reads only it.
    feed = read_feed(spark, sf0001, "rating_feed")
    bounds = feed.select(F.min("offset"), F.max("offset")).first()
    step = (bounds[1] + 1 - bounds[0] + 2) // 3
    feed.filter(F.col("offset") >= bounds[0] + 2 * step).coalesce(1).write.mode("append").parquet(
        os.path.join(feed_dir, "rating_feed.parquet")
    )
    ingest.rating_ingest(spark, feed_dir, "rating_feed", None, store_path, ck, max_files_per_trigger=1)
    assert log.log(spark).select("batch_id").distinct().count() == 3

    expected = latest_by_key(
        keyed_ratings(parse_ratings_lenient(feed.select("offset", "ingest_ts", "value"))), "row_key", "write_seq"
    ).select("row_key", "uid", "mid", "rt")
    before = ingest.store_rows(spark, store_path).collect()
    assert_same_rows(before, expected.collect())

    # Replaying the last batch id rewrites the same rows: the store does not change.
    last = log.log(spark).filter("batch_id = 2").drop("batch_id")
    log.write(spark.createDataFrame(last.collect(), last.schema), 2)
    assert_same_rows(ingest.store_rows(spark, store_path).collect(), before)


def test_summary_stream_over_restart_equals_batch(spark, sf0001, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    topic, rejects, ck = (os.path.join(scratch_dir, n) for n in ("topic", "rejects", "ck"))
    stage_in_parts(spark, sf0001, "enriched_feed", feed_dir, 2, upto=1)

    def run():
        source = stream_feed(spark, feed_dir, "enriched_feed", 1).select("offset", "key", "value")
        summary.rating_summary_stream(spark, source, topic, rejects, ck)

    run()
    feed = read_feed(spark, sf0001, "enriched_feed")
    mid = feed.select(F.min("offset"), F.max("offset")).first()
    step = (mid[1] + 1 - mid[0] + 1) // 2
    feed.filter(F.col("offset") >= mid[0] + step).coalesce(1).write.mode("append").parquet(
        os.path.join(feed_dir, "enriched_feed.parquet")
    )
    run()
    rows = import_enriched(feed.select("offset", "key", "value")).rows
    expected = summarize_by_key(rows.filter(F.col("key_id").isNotNull() & F.col("movieId").isNotNull()))
    got = summary.current_summaries(spark, topic)
    cols = ["movieId", "year", "title", "ratingCount", "ratingTotal"]
    assert_same_rows(got.select(*cols).collect(), expected.select(*cols).collect())
    rejected = spark.read.parquet(rejects).count()
    assert rejected == import_enriched(feed.select("offset", "key", "value")).rejects.count()


def test_live_enrichment_sees_catalog_as_of_each_batch(spark, scratch_dir):
    # One line per micro-batch: the catalog changes between ratings.
    log = [
        (1, "movie", "10,Alpha (1995),Drama|Comedy"),
        (2, "rating", "1,10,4.0,100"),
        (3, "rating", "1,20,3.0,110"),
        (4, "rating", "2,10,2.5,90"),
        (5, "movie", "20,Beta,(no genres listed)"),
        (6, "rating", "2,20,5.0,120"),
        (7, "movie", "10,Alpha Redux (1995),Drama"),
        (8, "rating", "3,10,0.5,130"),
        (9, "rating", "3,99,1.0,140"),
    ]
    folder = os.path.join(scratch_dir, "lines")
    for offset, kind, value in log:
        spark.createDataFrame([(kind, offset, value)], "kind STRING, offset BIGINT, value STRING").coalesce(1).write.mode(
            "append"
        ).parquet(folder)
        time.sleep(0.05)
    lines = spark.readStream.schema("kind STRING, offset BIGINT, value STRING").option("maxFilesPerTrigger", 1).parquet(folder)
    table = denormalize.catalog_table(os.path.join(scratch_dir, "catalog"))
    topic = os.path.join(scratch_dir, "topic")
    denormalize.live_enrichment(spark, lines, table, topic, os.path.join(scratch_dir, "rejects"), os.path.join(scratch_dir, "ck"))
    got = {r["offset"]: r["title"] for r in denormalize.read_enriched_topic(spark, topic).collect()}
    assert got == {2: "Alpha ", 4: "Alpha ", 6: "Beta", 8: "Alpha Redux "}


def test_archive_files_are_bounded_and_complete(spark, sf0001, scratch_dir):
    out, ck = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "ck")
    source = stream_feed(spark, sf0001, "enriched_feed")
    archive.archive_stream(spark, source, out, ck, max_records=3)
    archive.archive_stream(spark, stream_feed(spark, sf0001, "enriched_feed"), out, ck, max_records=3)
    files = [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".json")]
    assert files and all(sum(1 for _ in open(f, encoding="utf-8")) <= 3 for f in files)
    expected = read_feed(spark, sf0001, "enriched_feed").filter("value IS NOT NULL").select("value")
    assert_same_rows(archive.read_archive(spark, out).collect(), expected.collect())


def test_feed_path_names_a_table_file(sf0001):
    assert feed_path(sf0001, "rating_feed").endswith("rating_feed.parquet")


def test_keyed_log_snapshots_keep_the_current_table(spark, scratch_dir):
    from marquee.streaming.keyed_store import KeyedLog

    def log(every):
        return KeyedLog(
            os.path.join(scratch_dir, f"log{every}"), "k BIGINT, v STRING, gone BOOLEAN, seq BIGINT", "k", "seq", "gone",
            snapshot_every=every,
        )

    batches = [
        [(1, "a", False, 0), (2, "b", False, 1)],
        [(1, "a2", False, 2), (3, "c", False, 3)],
        [(2, None, True, 4)],
        [(2, "b2", False, 5), (3, None, True, 6)],
        [(4, "d", False, 7), (1, "a3", False, 8), (1, "a4", False, 9)],
    ]
    with_snapshots, plain = log(2), log(0)
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k BIGINT, v STRING, gone BOOLEAN, seq BIGINT")
        with_snapshots.write(df, i)
        plain.write(df, i)
        expected = plain.current(spark).select("k", "v").collect()
        assert_same_rows(with_snapshots.current(spark).select("k", "v").collect(), expected)
    assert sorted(tuple(r) for r in plain.current(spark).select("k", "v").collect()) == [(1, "a4"), (2, "b2"), (4, "d")]
    assert os.path.isdir(os.path.join(with_snapshots.snapshots, "upto=3"))


def test_word_count_and_ranking_streams_over_batches(spark, sf0001, scratch_dir):
    from marquee.operators import rankings
    from marquee.operators.words import count_words
    from marquee.streaming import rankings as live_rankings
    from marquee.streaming import words as live_words

    feed_dir = os.path.join(scratch_dir, "feed")
    stage_in_parts(spark, sf0001, "text_feed", feed_dir, 3)
    topic = os.path.join(scratch_dir, "words")
    live_words.word_count_stream(spark, stream_feed(spark, feed_dir, "text_feed", 1), topic, os.path.join(scratch_dir, "ckw"))
    assert spark.read.parquet(topic).select("batch_id").distinct().count() == 3
    expected = count_words(read_feed(spark, sf0001, "text_feed").select("value"))
    assert_same_rows(live_words.current_counts(spark, topic).collect(), expected.collect())

    stage_in_parts(spark, sf0001, "enriched_feed", feed_dir, 2)
    rows = import_enriched(stream_feed(spark, feed_dir, "enriched_feed", 1).select("offset", "key", "value")).rows
    totals = rankings.genre_totals(rows.filter(F.col("movieId").isNotNull()))
    order = [F.col("ratingCount").desc(), F.col("genre").asc()]
    out = os.path.join(scratch_dir, "ranking")
    live_rankings.ranking_stream(spark, totals, lambda t: rankings.ranked(t, order, 5), out, os.path.join(scratch_dir, "ckr"))
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 2
    batch_rows = import_enriched(read_feed(spark, sf0001, "enriched_feed").select("offset", "key", "value")).rows
    expected_top = rankings.top_genres(batch_rows.filter(F.col("movieId").isNotNull()), 5)
    got = live_rankings.current_ranking(spark, out).select("rank", "genre", "ratingCount", "ratingTotal")
    assert_same_rows(got.collect(), expected_top.collect())
