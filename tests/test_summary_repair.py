"""Corrections to published summaries. The small tables are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import summaries
from marquee.plans import batch, exports
from tests.conftest import assert_same_rows

SUMMARY = "movieId BIGINT, year STRING, title STRING, ratingCount BIGINT, ratingTotal DOUBLE"


def test_only_differences_are_corrected(spark):
    published = [
        (1, "1999", "Same", 2, 7.0),
        (2, None, "Nearly", 3, 0.1 + 0.2),
        (3, None, "Count", 1, 4.0),
        (4, "2001", "Gone", 1, 4.0),
        (5, None, "Year", 1, 4.0),
        (6, None, "No total", 1, None),
        (None, None, "No id", 1, 1.0),
    ]
    true = [
        (1, "1999", "Same", 2, 7.0),
        (2, None, "Nearly", 3, 0.3),
        (3, None, "Count", 2, 4.0),
        (5, "2002", "Year", 1, 4.0),
        (6, None, "No total", 1, 0.0),
        (7, None, None, 1, 0.5),
    ]
    got = summaries.summary_corrections(spark.createDataFrame(published, SUMMARY), spark.createDataFrame(true, SUMMARY))
    expected = [(m, False, *rest) for m, *rest in true if m in (3, 5, 6, 7)] + [(4, True, None, None, None, None)]
    assert_same_rows(got.collect(), expected)


def test_redelivered_ratings_count_once(spark):
    rows = [(1, 5, 3.0, 10, 1, "1990", "Old"), (1, 5, 3.0, 10, 9, None, "New"), (1, None, 3.0, None, 2, "1991", "A"), (1, None, 3.0, None, 3, "1992", "B")]
    schema = "key_id BIGINT, userId BIGINT, rating FLOAT, timestamp BIGINT, offset BIGINT, year STRING, title STRING"
    got = summaries.summarize_by_key(summaries.delivered_once(spark.createDataFrame(rows, schema)))
    assert_same_rows(got.select(*summaries.SUMMARY_OUT).collect(), [(1, "1992", "New", 2, 6.0)])


def test_repaired_summaries_need_no_repair(spark, sf0001):
    before = batch.latest_summaries(spark, sf0001)
    sent = exports.summary_repair(spark, sf0001)
    kept = before.join(sent.select("movieId"), "movieId", "left_anti")
    after = kept.unionByName(sent.filter(~F.col("tombstone")).drop("tombstone"))
    true = summaries.summarize_by_key(summaries.delivered_once(batch.keyed_enriched_rows(spark, sf0001)))
    assert_same_rows(after.select(*summaries.SUMMARY_OUT).collect(), true.select(*summaries.SUMMARY_OUT).collect())
    assert summaries.summary_corrections(after, true).count() == 0
