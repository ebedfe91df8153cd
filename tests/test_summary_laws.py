"""Laws of the summaries on the sf0.01 tables: merging partial summaries of disjoint
ratings equals summarizing them together, the last history row of each movie equals
its summary, and the summary as of a time equals the history up to that time."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.summaries import SUMMARY_OUT, merge_summaries, seed_summaries, summarize_by_key, summary_history
from marquee.plans import batch
from tests.conftest import assert_same_rows


def keyed_rows(spark, data_dir):
    return batch.keyed_enriched_rows(spark, data_dir).withColumn("movieId", F.col("key_id"))


def test_merge_over_a_split_equals_one_summary(spark, sf001):
    rows = keyed_rows(spark, sf001)
    whole = summarize_by_key(rows).select(*SUMMARY_OUT)
    for cut in (1000, 3000, 5000):
        left = summarize_by_key(rows.filter(F.col("offset") < cut)).select(*SUMMARY_OUT)
        right = summarize_by_key(rows.filter(F.col("offset") >= cut)).select(*SUMMARY_OUT)
        assert_same_rows(merge_summaries(left, right).collect(), whole.collect())


def test_seeds_add_up_to_the_summary(spark, sf001):
    rows = keyed_rows(spark, sf001)
    seeds = seed_summaries(rows).groupBy("movieId").agg(
        F.sum("ratingCount").alias("ratingCount"), F.sum("ratingTotal").alias("ratingTotal")
    )
    whole = summarize_by_key(rows).select("movieId", "ratingCount", "ratingTotal")
    assert_same_rows(seeds.collect(), whole.collect())


def test_last_history_row_equals_summary(spark, sf001):
    rows = batch.keyed_enriched_rows(spark, sf001)
    history = summary_history(rows, chunk=700)
    last = history.withColumn("_n", F.row_number().over(Window.partitionBy("movieId").orderBy(F.col("offset").desc())))
    got = last.filter("_n = 1").select(*SUMMARY_OUT)
    assert_same_rows(got.collect(), summarize_by_key(rows).select(*SUMMARY_OUT).collect())
