"""Requests answered from score tables, and tables replaced version by version. All scores
and store rows are made up."""

from __future__ import annotations

import os
import random
import re

import pytest

from marquee.plans.exports import merge_into_store
from marquee.sources import scores, versions
from tests.conftest import assert_same_rows

K = 3


@pytest.fixture(scope="module")
def pairs():
    pick = random.Random(5)
    found = {(u, m): pick.choice([1.0, 2.5, 4.0]) for u in range(1, 40) for m in range(1, 12) if pick.random() < 0.3}
    return found | {(u, 1): 3.0 for u in range(40, 400)}  # a movie that most users rated


@pytest.fixture(scope="module")
def table(spark, pairs, tmp_path_factory):
    path = os.path.join(tmp_path_factory.mktemp("scores"), "table")
    rows = [(u, m, s) for (u, m), s in pairs.items()] + [(1, 99, None), (1, 98, float("nan"))]
    scores.write_scores(spark.createDataFrame(rows, "userId INT, movieId INT, score FLOAT"), path, parts=8)
    return path


def ask(spark, table, requests):
    movies = spark.createDataFrame([(m, f"Film {m}", "x") for m in range(1, 9)], "movieId BIGINT, title STRING, id STRING")
    return scores.answer_requests(spark.createDataFrame(requests, "kind STRING, id BIGINT"), table, K, movies, parts=8)


def test_answers_equal_a_plain_ranking(spark, pairs, table):
    asked = [("user", u) for u in range(1, 30)] + [("movie", m) for m in range(1, 12)]
    odd = [("user", 5), ("movie", 1), ("user", None), ("genre", 3), ("user", 10**12), (None, 1)]
    expected = []
    for kind, wanted in asked:
        side = 0 if kind == "user" else 1
        own = sorted((-s, pair[1 - side], pair) for pair, s in pairs.items() if pair[side] == wanted)
        for rank, (less, _, (u, m)) in enumerate(own[:K], 1):
            expected.append((kind, wanted, rank, u, m, -less, f"Film {m}" if m < 9 else None))
    assert_same_rows(ask(spark, table, asked + odd).collect(), expected)


def test_a_request_reads_only_the_folder_of_its_id(spark, table):
    plan = ask(spark, table, [("user", 5)])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+ = \d", plan)


def test_no_requests_and_no_scores(spark, table, scratch_dir):
    assert ask(spark, table, []).collect() == []
    empty = os.path.join(scratch_dir, "empty")
    scores.write_scores(spark.createDataFrame([], "userId INT, movieId INT, score FLOAT"), empty, parts=8)
    assert ask(spark, empty, [("user", 5), ("movie", 1)]).collect() == []


def store_rows(spark, *rows):
    return spark.createDataFrame(rows, "row_key STRING, uid STRING, mid STRING, rt FLOAT")


def test_readers_keep_the_old_version_during_a_merge(spark, scratch_dir):
    table = os.path.join(scratch_dir, "store")
    assert versions.current(spark, table) == (0, None)
    merge_into_store(spark, table, store_rows(spark, ("a", "1", "1", 1.0), ("b", "2", "1", 2.0)))
    before = versions.current(spark, table)[1]
    # What a merge leaves behind that was cut off: rows without a record.
    store_rows(spark, ("c", "9", "9", 5.0)).write.parquet(os.path.join(table, "rows-unfinished"))
    assert versions.current(spark, table)[0] == 1
    after = merge_into_store(spark, table, store_rows(spark, ("b", "2", "1", 4.0), ("d", "3", "1", 3.0)))
    assert_same_rows(before.collect(), [("a", "1", "1", 1.0), ("b", "2", "1", 2.0)])
    assert_same_rows(after.collect(), [("a", "1", "1", 1.0), ("b", "2", "1", 4.0), ("d", "3", "1", 3.0)])
    number, latest = versions.current(spark, table)
    assert number == 2
    assert_same_rows(latest.collect(), after.collect())


def test_two_merges_into_one_version_do_not_undo_each_other(spark, scratch_dir):
    table = os.path.join(scratch_dir, "store")
    versions.publish(store_rows(spark, ("a", "1", "1", 1.0)), table, 0)
    with pytest.raises(Exception, match="(?i)exist"):
        versions.publish(store_rows(spark, ("b", "1", "1", 1.0)), table, 0)
    assert [r["row_key"] for r in versions.current(spark, table)[1].collect()] == ["a"]
