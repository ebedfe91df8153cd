"""Laws the jobs promise, checked on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import store
from marquee.plans import batch
from marquee.sources.feeds import read_feed
from tests.conftest import assert_same_rows, data_root


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def test_enrichment_and_unmatched_cover_every_rating_once(spark, odd):
    strict = batch.rating_lines_strict(spark, odd)
    enriched = batch.enrich_ratings(spark, odd).select("offset")
    unmatched = batch.unmatched_ratings(spark, odd).select("offset")
    both = enriched.unionByName(unmatched)
    assert both.count() == strict.count()
    assert both.distinct().count() == strict.count()
    assert enriched.join(unmatched, "offset").count() == 0


def test_summary_counts_add_up_to_enriched_rows(spark, odd):
    total = batch.movie_rating_summary(spark, odd).agg(F.sum("ratingCount")).first()[0]
    assert total == batch.enrich_ratings(spark, odd).count()


def test_compaction_cells_equal_the_scan(spark, odd):
    compacted = store.current_rows(read_feed(spark, odd, "rating_store")).select("uid", "mid", "rt")
    assert_same_rows(compacted.collect(), batch.rating_store_scan(spark, odd).collect())


def test_time_and_user_keys_never_give_more_rows(spark, odd):
    with_movie = batch.ingested_store_rows(spark, odd, with_movie=True).count()
    without = batch.ingested_store_rows(spark, odd, with_movie=False).count()
    assert without <= with_movie


def test_merge_is_idempotent(spark, odd):
    existing = store.current_rows(read_feed(spark, odd, "rating_store"))
    updates = batch.ingested_store_rows(spark, odd)
    once = store.merge_rows(existing, updates)
    twice = store.merge_rows(once, updates)
    assert_same_rows(twice.collect(), once.collect())
    assert once.select("row_key").distinct().count() == once.count()


def test_catalog_versions_do_not_overlap(spark, odd):
    versions = batch.catalog_versions(spark, odd)
    open_ended = versions.groupBy("movieId").agg(F.sum(F.col("valid_to").isNull().cast("int")).alias("n"))
    assert open_ended.filter("n <> 1").count() == 0
    w = Window.partitionBy("movieId").orderBy("offset")
    nxt = versions.withColumn("_next_from", F.lead("valid_from").over(w))
    assert nxt.filter(F.col("_next_from").isNotNull() & (F.col("valid_to") != F.col("_next_from"))).count() == 0


def test_word_count_total_equals_token_count(spark, odd):
    counts = batch.word_count(spark, odd)
    lines = read_feed(spark, odd, "text_feed").filter("value IS NOT NULL").select("value").collect()
    import re

    tokens = sum(len([t for t in re.split(r"[^a-zA-Z0-9_]+", r["value"].lower()) if t]) for r in lines)
    assert counts.agg(F.sum("count")).first()[0] == tokens


def test_quality_report_agrees_with_the_parsers(spark, odd):
    report = batch.rating_quality_report(spark, odd).agg(
        F.sum("records").alias("records"),
        F.sum("nulls").alias("nulls"),
        F.sum("headers").alias("headers"),
        F.sum("accepted").alias("accepted"),
        F.sum("rejected").alias("rejected"),
        F.sum("lenient_kept").alias("kept"),
    ).first()
    assert report["records"] == read_feed(spark, odd, "rating_feed").count()
    assert report["accepted"] == batch.rating_lines_strict(spark, odd).count()
    assert report["kept"] == batch.rating_lines_lenient(spark, odd).count()
    assert report["records"] == report["nulls"] + report["headers"] + report["accepted"] + report["rejected"]
