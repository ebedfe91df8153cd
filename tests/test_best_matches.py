"""The best-scored counterparts equal those of scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.operators import best_matches

FACTORS = "id int, features array<float>"


def factors(spark, vectors: np.ndarray, first_id: int = 0):
    return spark.createDataFrame([(first_id + i, v.tolist()) for i, v in enumerate(vectors)], FACTORS)


@pytest.mark.parametrize("group_rows", [40, 1000])
def test_equals_scoring_every_pair(spark, monkeypatch, group_rows):
    monkeypatch.setattr(best_matches, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(best_matches, "COMPARED_AT_ONCE", 16)
    made = np.random.default_rng(3)
    own, other = (made.normal(size=(n, 4)).astype(np.float32) * made.exponential(size=(n, 1)).astype(np.float32) for n in (70, 300))
    own[5] = 0
    found = best_matches.best_matches(factors(spark, own), factors(spark, other, 1000), 7).collect()
    scores = own @ other.T
    assert len(found) == 7 * len(own)
    for i in range(len(own)):
        rows = sorted((r for r in found if r["id"] == i), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 8)) and len({r["other"] for r in rows}) == 7
        assert np.allclose([r["score"] for r in rows], -np.sort(-scores[i])[:7], atol=1e-5)
        assert np.allclose([r["score"] for r in rows], [scores[i, r["other"] - 1000] for r in rows], atol=1e-5)


def test_fewer_counterparts_than_asked(spark):
    own, other = np.array([[1.0, 0.0], [-1.0, 0.0]]), np.array([[2.0, 0.0], [-3.0, 0.0], [0.0, 1.0]])
    found = best_matches.best_matches(factors(spark, own), factors(spark, other), 10).collect()
    best = {i: [r["other"] for r in sorted(found, key=lambda r: r["rank"]) if r["id"] == i] for i in (0, 1)}
    assert best == {0: [0, 2, 1], 1: [1, 2, 0]}


def test_short_vectors_are_not_scored():
    """Once a row's best scores are out of reach of the remaining vectors, none is scored."""
    targets = np.concatenate([np.full((600, 2), 3.0), np.full((5000, 2), 1.0)]).astype(np.float32)
    targets[1100:] = 0.5
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                seen.append(key.start)
            return np.asarray(self)[key]

    scores, others = np.full((1, 3), -np.inf, dtype=np.float32), np.full((1, 3), best_matches.NOBODY)
    best_matches._improve(np.ones((1, 2), dtype=np.float32), scores, others, np.arange(len(targets)), targets.view(Watched))
    assert scores.tolist() == [[6.0] * 3] and max(seen) < 1100
