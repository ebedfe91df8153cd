"""The batch jobs agree with their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from marquee.plans import batch, exports, models
from marquee.plans.reference_sql import reference_sql
from marquee.sources.feeds import feed_path
from tests.conftest import assert_same_rows

TABLES = ["movie_feed", "rating_feed", "enriched_feed", "summary_feed", "rating_store", "text_feed"]
JOBS = {name: getattr(batch, name) for name in reference_sql() if hasattr(batch, name)}
JOBS |= {"related_movies": models.related_movies, "rating_warehouse_load": exports.rating_warehouse_load}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_path(sf001, t)}')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    expected = duck.sql(reference_sql()[name]).fetchall()
    df = JOBS[name](spark, sf001)
    actual = df.collect()
    assert_same_rows(actual, expected)
