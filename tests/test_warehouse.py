"""The warehouse table under loads in portions, and movies related through very active users.
All ratings are made up."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest

from marquee.operators import related
from marquee.sources import warehouse
from tests.conftest import assert_same_rows


def records(spark, rows):
    return spark.createDataFrame(rows, "offset BIGINT, value STRING")


@pytest.mark.parametrize("portions", [1, 3])
def test_loads_in_any_order_give_one_table(spark, scratch_dir, portions):
    pick = random.Random(3)
    times = [1_700_000_000, 1_703_000_000, 1_703_000_000, 1_650_000_000, -70_000_000_000, 0]
    rows = [(i, f"{pick.randint(1, 6)},{pick.randint(1, 5)},{pick.choice([3.0, 4.5])},{pick.choice(times)}") for i in range(150)]
    rows += [(150, "junk"), (151, "userId,movieId,rating,timestamp"), (152, None)]
    table, places = f"loads_{portions}", [os.path.join(scratch_dir, name) for name in ("ratings", "rejects", "scratch")]
    pick.shuffle(rows)
    parts = [rows[i::portions] for i in range(portions)]
    for part in [*parts, parts[0]]:  # the first portion comes again
        warehouse.load_ratings(spark, records(spark, part), table, *places)
    expected = warehouse.marked(warehouse.parse_ratings_strict(records(spark, rows)).rows)
    found = spark.table(table)
    assert_same_rows(found.select(*expected.columns).collect(), expected.collect())
    current = found.filter("is_current").groupBy("userId", "movieId").count()
    assert current.filter("count <> 1").isEmpty() and current.count() == found.select("userId", "movieId").distinct().count()
    assert [tuple(r) for r in warehouse.read_rejects(spark, places[1]).collect()] == [(150, "junk")]


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_shared_audience_counts_every_user(spark, min_shared):
    pick = random.Random(min_shared)
    likes = {u: set(pick.sample(range(40), 35 if u < 3 else pick.randint(1, 9))) for u in range(40)}
    expected = {}
    for own in likes.values():
        for pair in combinations(sorted(own), 2):
            expected[pair] = expected.get(pair, 0) + 1
    table = spark.createDataFrame([(u, m) for u, own in likes.items() for m in own], "userId long, movieId long")
    found = related.shared_audience(table, min_shared, block=4).collect()
    assert {(r["low"], r["high"]): r["shared"] for r in found} == {p: n for p, n in expected.items() if n >= min_shared}
    assert len(found) == len({(r["low"], r["high"]) for r in found})
