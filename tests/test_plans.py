"""Physical plans: the catalog join broadcasts, scans read only the needed columns, and
no plan evaluates Python per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from marquee.plans import batch


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_enrichment_broadcasts_the_catalog(spark, sf001):
    text = plan(batch.enrich_ratings(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_summary_aggregates_before_the_join(spark, sf001):
    text = plan(batch.movie_rating_summary(spark, sf001))
    assert "HashAggregate" in text and "BroadcastHashJoin" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(batch.word_count(spark, sf001))
    assert "ReadSchema: struct<value:string>" in text.replace("ReadSchema : ", "ReadSchema: ")


@pytest.mark.parametrize(
    "name",
    ["enrich_ratings", "movie_rating_summary", "summary_history", "enrich_asof_replay", "word_count", "top_genres", "rating_store_scan"],
)
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(batch, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("name", ["rating_lines_strict", "movie_lines_clean", "enriched_json_import"])
def test_parsing_runs_after_the_spread(spark, sf001, name):
    # explain() prints the tree top-down, so anything below the round-robin exchange
    # (the spread of an unsplittable input) is printed after it.
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(batch, name)(spark, sf001).explain()
    text = out.getvalue()
    assert "RoundRobinPartitioning" in text
    below = text.split("RoundRobinPartitioning", 1)[1]
    assert "RLIKE" not in below and "regexp" not in below and "from_json" not in below


def test_as_of_join_does_not_shuffle_ratings(spark, sf001):
    text = plan(batch.enrich_asof_replay(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "hashpartitioning(userId" not in text and text.count("hashpartitioning(movieId") <= 2
