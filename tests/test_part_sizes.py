"""What one task holds does not grow with the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import reports
from marquee.plans import streams
from tests.conftest import assert_same_rows


def test_cube_deals_users_to_parts(spark):
    rows = spark.range(3000).select(
        (F.col("id") % 40).alias("userId"),
        (F.col("id") % 10 / 2).cast("float").alias("rating"),
        (F.col("id") * 40_000).alias("timestamp"),
        (1980 + F.col("id") % 30).cast("string").alias("year"),
        F.when(F.col("id") % 7 > 0, F.concat_ws("|", F.lit("Drama"), F.col("id") % 3)).alias("genres"),
    )
    dealt = reports.rating_cube(rows, 13)
    assert_same_rows(dealt.collect(), reports.rating_cube(rows).collect())
    plan = dealt._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning(userId") == 1 and ", 13)" in plan


def test_larger_stores_are_read_in_more_parts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(streams, "PART_ROWS", 100)
    stored = streams.enriched_rating_ingest(spark, sf0001)
    rows = stored.count()
    assert int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= rows // 100 > 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
