"""Whiten embeddings by the principal components of their exact covariance.

Entries are rounded down to a grid, so the scatter of all different vectors is a matrix of
whole numbers, and it is summed without any rounding. Its characteristic polynomial is then
exact as well: tasks bring the matrix to Hessenberg form modulo many primes, and the Chinese
remainder theorem joins their coefficients. All roots of that polynomial are real, so
counting the sign changes of its shifted coefficients tells how many lie above any number;
halving intervals isolates the largest ones to any precision. For each root, inverse
iteration in whole-number arithmetic gives the vector that the matrix less the root sends
to zero.

What reaches the driver depends on the number of dimensions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import stored

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
LIMIT = float(2**31 - 1)  # grid values stay within 32 bits
HALF = 16  # bits of the lower part of a grid value
MERGERS = 8
WIDTH = 40  # bytes of a packed whole number
ROOT_BITS = 128  # binary places of a root
SOLVE_BITS = 320  # binary places when solving for a component
BLOCK_ROWS = 1 << 16


# --- grid values ---------------------------------------------------------------------------


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the grid values of every usable vector, as 32-bit numbers in ``cells``.

    A vector is usable if it has entries, all of them finite, and as many as most vectors
    have (the longer length of equally common ones).
    """
    entries = F.col("embedding")
    usable = embeddings.select("vec_id", "embedding").filter(
        (F.size(entries) > 0) & F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    )
    lengths = usable.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            cells = np.clip(np.floor(SCALE * values), -LIMIT, LIMIT).astype("<i4")
            size = cells.nbytes // max(batch.num_rows, 1)
            fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), batch.num_rows, [None, pa.py_buffer(cells.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), fixed.cast(pa.binary())], names=["vec_id", "cells"])

    return usable.filter(F.size(entries) == (lengths["length"] if lengths else 0)).mapInArrow(pack, "vec_id long, cells binary")


def _matrix(cells: pa.Array) -> np.ndarray:
    """Grid values, one row a vector. Adding a constant to all entries changes no covariance
    and no difference to the mean, so they are taken without ``SHIFT``."""
    joined = b"".join(cells.to_pylist())
    return np.frombuffer(joined, dtype="<i4").reshape(len(cells), -1).astype(np.int64)


# --- exact sums ----------------------------------------------------------------------------


def _packed(values) -> bytes:
    return b"".join(int(v).to_bytes(WIDTH, "little", signed=True) for v in values)


def _unpacked(data: bytes) -> np.ndarray:
    return np.array([int.from_bytes(data[i : i + WIDTH], "little", signed=True) for i in range(0, len(data), WIDTH)], dtype=object)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, sum and sum of products of one task's vectors. Values are cut into two parts
    of 16 bits, so that products of a block add up exactly in floating point."""
    total = None
    for batch in batches:
        for lo in range(0, batch.num_rows, BLOCK_ROWS):
            x = _matrix(batch.column("cells").slice(lo, BLOCK_ROWS))
            high, low = (x >> HALF).astype(np.float64), (x & ((1 << HALF) - 1)).astype(np.float64)
            cross = (high.T @ low).astype(np.int64)
            parts = [(high.T @ high).astype(np.int64), cross + cross.T, (low.T @ low).astype(np.int64)]
            products = sum(p.astype(object) << (HALF * k) for p, k in zip(parts, (2, 1, 0)))
            block = np.concatenate([[len(x)], x.sum(axis=0).astype(object), products.ravel()])
            total = block if total is None else total + block
    if total is not None:
        yield pa.RecordBatch.from_pydict({"sums": [_packed(total)]})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for sums in batch.column("sums").to_pylist():
            total = _unpacked(sums) if total is None else total + _unpacked(sums)
    if total is not None:
        yield pa.RecordBatch.from_pydict({"sums": [_packed(total)]})


def _added(table: DataFrame, sums: Callable) -> np.ndarray | None:
    """The sums of all tasks, merged in a few of them before they reach the driver."""
    merged = table.mapInArrow(sums, "sums binary").repartition(MERGERS).mapInArrow(_merged, "sums binary")
    rows = [_unpacked(row["sums"]) for row in merged.collect()]
    return sum(rows[1:], rows[0]) if rows else None


# --- characteristic polynomial ---------------------------------------------------------------


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3.2 billion."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(bits: int) -> list[int]:
    """The largest 31-bit primes whose product has more than ``bits`` bits."""
    found, n, have = [], 2**31 - 1, 0.0
    while have <= bits:
        if _is_prime(n):
            found.append(n)
            have += math.log2(n)
        n -= 2
    return found


def _inverse(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Inverses modulo one prime each, by Fermat's theorem."""
    out, power, left = np.ones_like(x), x.copy(), p - 2
    while left.any():
        out = np.where(left & 1, out * power % p, out)
        power, left = power * power % p, left >> 1
    return out


def characteristic_residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of the matrix's characteristic polynomial modulo each prime, from the
    constant one up, through its Hessenberg form. All primes advance together."""
    d, p = len(matrix), np.array(primes, dtype=np.int64)
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    every, wide = np.arange(len(p)), p[:, None]
    for k in range(1, d - 1):
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        row = h[every, k].copy()
        h[every, k], h[every, pivot] = h[every, pivot], row
        column = h[every, :, k].copy()
        h[every, :, k], h[every, :, pivot] = h[every, :, pivot], column
        factor = h[:, k + 1 :, k - 1] * _inverse(h[:, k, k - 1], p)[:, None] % wide
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k, None, :] % p[:, None, None]) % p[:, None, None]
        for i in range(k + 1, d):
            h[:, :, k] = (h[:, :, k] + factor[:, i - k - 1, None] * h[:, :, i]) % wide
    last = np.zeros((d + 1, len(p), d + 1), dtype=np.int64)  # polynomials of the leading parts
    last[0, :, 0] = 1
    for k in range(1, d + 1):
        last[k, :, 1:] = last[k - 1, :, :-1]
        last[k] = (last[k] - h[:, k - 1, k - 1, None] * last[k - 1]) % wide
        below = np.ones_like(p)
        for i in range(k - 1, 0, -1):
            below = below * h[:, i, i - 1] % p
            last[k] = (last[k] - (below * h[:, i - 1, k - 1] % p)[:, None] * last[i - 1]) % wide
    return last[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact whole coefficients for a symmetric matrix without negative eigenvalues, from
    the constant one up. Each task takes some of the primes."""
    d, trace = len(matrix), int(np.trace(matrix))
    primes = _primes(int(d * math.log2(1 + trace / d)) + d + 2)
    shared = spark.sparkContext.broadcast(matrix)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_pylist()
            for lo in range(0, len(own), 16):
                rows = characteristic_residues(shared.value, own[lo : lo + 16])
                yield pa.RecordBatch.from_arrays([pa.array(own[lo : lo + 16]), pa.array(rows.tolist())], names=["prime", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    product, total = math.prod(primes), [0] * (d + 1)
    for row in table.mapInArrow(residues, "prime long, residues array<long>").collect():
        rest = product // row["prime"]
        weight = rest * pow(rest, -1, row["prime"])
        total = [t + weight * r for t, r in zip(total, row["residues"])]
    total = [t % product for t in total]
    return [t - product if 2 * t > product else t for t in total]


# --- roots and components --------------------------------------------------------------------


def _value(polynomial: list[int], x: int) -> int:
    out = 0
    for c in reversed(polynomial):
        out = out * x + c
    return out


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``: the sign changes of the polynomial shifted by it, which
    is exact when all roots are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += x * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest positive roots in falling order, each as often as it occurs, times
    ``2 ** bits`` and rounded up. All roots must be real and none negative."""
    d = len(polynomial) - 1
    scaled = [c << (bits * (d - i)) for i, c in enumerate(polynomial)]
    top = -scaled[d - 1] + 1 if d else 1
    found: list[int] = []
    waiting = [(0, top, _roots_above(scaled, 0), 0)]
    while waiting and len(found) < most:
        low, high, above_low, above_high = waiting.pop()
        inside = above_low - above_high
        if inside == 1:
            side = _value(scaled, high)
            if side == 0:
                low = high - 1
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                if value == 0:
                    low, high = middle - 1, middle
                elif (value > 0) == (side > 0):
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            found += [high] * inside
        elif inside:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:most]


def _solve(matrix: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Solve a system of fixed-point numbers by elimination with pivots."""
    a, b = matrix.copy(), wanted.copy()
    d = len(a)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        if not a[k, k]:
            a[k, k] = 1  # the smallest number there is, in place of an exact zero
        factor = (a[k + 1 :, k] << SOLVE_BITS) // a[k, k]
        a[k + 1 :, k:] -= (factor[:, None] * a[k, None, k:]) >> SOLVE_BITS
        b[k + 1 :] -= (factor * b[k]) >> SOLVE_BITS
    for k in range(d - 1, -1, -1):
        b[k] = ((b[k] - ((a[k, k + 1 :] * b[k + 1 :]).sum() >> SOLVE_BITS)) << SOLVE_BITS) // a[k, k]
    return b


def _unit(vector: np.ndarray) -> np.ndarray:
    size = math.isqrt(int((vector * vector).sum()))
    return (vector << SOLVE_BITS) // size


def null_vectors(matrix: np.ndarray, roots: list[int], bits: int = ROOT_BITS) -> np.ndarray:
    """A unit vector for each root, one a column, as doubles. Equal roots get vectors at right
    angles. The largest entry of each is positive."""
    d, size = len(matrix), int(np.trace(matrix)).bit_length()
    found: list[np.ndarray] = []
    for i, root in enumerate(roots):
        less = matrix << bits
        less[np.arange(d), np.arange(d)] -= root
        less = (less << SOLVE_BITS) >> (bits + size)
        start = np.random.default_rng(i).integers(1, 1 << 30, d).astype(object)
        vector = _unit(start)
        for _ in range(2):
            vector = _unit(_solve(less, vector))
            for k in range(i):
                if roots[k] == root:
                    vector = vector - ((found[k] * int((found[k] * vector).sum() >> SOLVE_BITS)) >> SOLVE_BITS)
            vector = _unit(vector)
        found.append(vector)
    out = np.array([[int(v) / (1 << SOLVE_BITS) for v in vector] for vector in found], dtype=np.float64).reshape(-1, d).T
    return out * np.where(np.take_along_axis(out, np.abs(out).argmax(axis=0)[None], 0) < 0, -1, 1) if found else out


# --- whitening -------------------------------------------------------------------------------


class Whitening(NamedTuple):
    """What turns a vector into whitened values."""

    n: int
    sums: np.ndarray  # of each dimension, without ``SHIFT``
    components: np.ndarray  # one a column
    variances: np.ndarray  # of each component
    explained: np.ndarray  # share of all variance

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each vector's difference to the mean, exactly."""
        small = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0) < 2**62
        return self.n * (x if small else x.astype(object)) - self.sums.astype(np.int64 if small else object)

    def apply(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations.astype(np.float64) / self.n) @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Components of the covariance of different ``cells``; none if the table is empty."""
    total = _added(vectors, _sums)
    if total is None:
        return None
    n, d = total[0], math.isqrt(len(total) - 1)
    sums = total[1 : d + 1]
    scatter = n * total[d + 1 :].reshape(d, d) - np.outer(sums, sums)  # n * n times the covariance
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), most) if trace else []
    variances = np.array([root / ((n * n) << ROOT_BITS) for root in roots])
    explained = np.array([root / (trace << ROOT_BITS) for root in roots])
    return Whitening(n, sums, null_vectors(scatter, roots), variances, explained)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry of the covariance of all whitened ``vectors`` less the identity."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    grain = 1 << 80  # sums are passed on as whole multiples of its inverse

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = shared.value.apply(shared.value.deviations(_matrix(batch.column("cells"))))
            values = np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])
            yield pa.RecordBatch.from_pydict({"sums": [_packed(int(v * grain) for v in values.tolist())]})

    total = np.array([int(v) / grain / model.n for v in _added(vectors, products)])
    k = len(model.variances)
    return float(np.abs(total[k:].reshape(k, k) - np.outer(total[:k], total[:k]) - np.eye(k)).max())


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten_embeddings(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whitened values of every usable row of ``vec_id`` and ``embedding``, one row for each
    of the first ``most`` components.

    Entries are multiplied by 64 and rounded down (values beyond 32 bits become the largest
    there is). Each different vector counts once in the covariance, so copies weigh no more
    than one, but every row gets its values. ``n`` is the number of different vectors,
    ``deviation`` the exact sum of squares of n times the difference to the mean (null beyond
    64 bits), ``explained`` the component's share of all variance, and ``identity_error`` how
    far the covariance of the whitened values is from the identity. Rows whose vector is
    null, holds a null or an infinite entry or differs in length from most are left out; a
    null id stays null; other columns are ignored. Components without variance have no rows,
    so an empty table or one of equal vectors gives an empty result.
    """
    cells = grid_vectors(embeddings)
    vectors = stored(cells.select("cells").distinct(), "vectors")
    model = fit_whitening(vectors, most)
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    error = identity_error(vectors, model)
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(shared.value.variances)
        for batch in batches:
            deviations = shared.value.deviations(_matrix(batch.column("cells")))
            exact = deviations if len(deviations.T) * float(np.abs(deviations).max(initial=0)) ** 2 < 2**62 else deviations.astype(object)
            squares = [int(s) if s < 2**63 else None for s in (exact * exact).sum(axis=1).tolist()]
            rows = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(len(rows), shared.value.n, dtype=np.int64)),
                    pa.array(squares, pa.int64()).take(pa.array(rows)),
                    pa.array(shared.value.apply(deviations).ravel()),
                    pa.array(np.tile(shared.value.explained, batch.num_rows)),
                    pa.array(np.full(len(rows), error)),
                ],
                names=[field.split()[0] for field in WHITENED.split(", ")],
            )

    return cells.mapInArrow(whiten, WHITENED)


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened values of all embeddings."""
    return whiten_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
