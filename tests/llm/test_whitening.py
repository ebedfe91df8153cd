"""Whitened embeddings against a plain eigenvalue computation. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marquee.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def table(spark, vectors: list, ids: list | None = None):
    rows = [(i, v, "x", "y") for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_whitening_matches_a_plain_computation(spark):
    random = np.random.default_rng(3)
    base = (random.normal(size=(300, 20)) * np.linspace(0.2, 2, 20)).astype(np.float32)
    vectors = [*base.tolist(), *base[:1].tolist() * 100]
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] + [0.0] * 19, [1.0, 2.0]]
    ids = [*range(399), None, *range(1000, 1006)]
    rows = whitening.whiten_embeddings(table(spark, [*vectors, *odd], ids)).collect()
    assert len(rows) == 400 * 16 and {r["vec_id"] for r in rows} == {*range(399), None}

    x = np.floor(64 * base.astype(float)).astype(int) + whitening.SHIFT
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    found = np.zeros((300, 16))
    for r in rows:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / np.trace(centred.T @ centred / n), rel=1e-9)
        if r["vec_id"] is not None and r["vec_id"] < 300:
            found[r["vec_id"], r["component"] - 1] = r["whitened"]
            assert r["deviation"] == sum(int(n * a - b) ** 2 for a, b in zip(x[r["vec_id"]].tolist(), sums.tolist()))
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-7


def test_equal_variances_and_few_vectors(spark):
    square = [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]]
    rows = whitening.whiten_embeddings(table(spark, square)).collect()
    assert {r["component"] for r in rows} == {1, 2} and all(r["explained"] == 0.5 for r in rows)
    assert max(r["identity_error"] for r in rows) < 1e-12
    assert whitening.whiten_embeddings(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitening.whiten_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_large_entries(spark):
    rows = whitening.whiten_embeddings(table(spark, [[3e38, 1.0], [-3e38, 2.0], [0.0, 4.0]])).collect()
    assert len(rows) == 6 and max(r["identity_error"] for r in rows) < 1e-4


def test_polynomial_and_roots_are_exact(spark):
    matrix = np.diag([7, 7, 3, 0, 1]).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    for x in range(9):
        assert whitening._value(polynomial, x) == (x - 7) ** 2 * (x - 3) * x * (x - 1)
    assert [root / 2**128 for root in whitening.largest_roots(polynomial, 9)] == [7, 7, 3, 1]
