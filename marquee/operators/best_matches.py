"""The best-scored counterparts of every row of a factor model, found exactly.

The score of two rows is the product of their vectors, so it never exceeds the product of
their lengths. Each row is therefore compared with the longest vectors first, and only as
long as a longer list could still bring a better score. Both sides are packed into blocks
that Spark pairs, so no task and no driver holds a whole side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_dir

BLOCK_ROWS = 1 << 15
GROUP_ROWS = 1 << 18
ROWS_AT_ONCE = 2048
COMPARED_AT_ONCE = 512
ROUNDING = 1 + 1e-5  # lengths and scores are rounded differently
NOBODY = np.iinfo(np.int64).min

PACKED = "ids binary, vectors binary"
BEGUN = f"{PACKED}, scores binary, others binary"
MATCHES = "id long, other long, score float"


def _pack(rows: int):
    """Factor rows as blocks of at most ``rows`` ids and vectors, the longest first."""

    def block(ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        ids, vectors = np.concatenate(ids), np.concatenate(vectors)
        order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
        packed = (ids[order].astype(np.int64), vectors[order].astype(np.float32))
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed], names=["ids", "vectors"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                if held and held + part.num_rows > rows:
                    yield block(ids, vectors)
                    ids, vectors, held = [], [], 0
                ids.append(part.column("id").to_numpy())
                vectors.append(part.column("features").flatten().to_numpy().reshape(part.num_rows, -1))
                held += part.num_rows
        if held:
            yield block(ids, vectors)

    return pack


def _improve(vectors: np.ndarray, scores: np.ndarray, others: np.ndarray, ids: np.ndarray, targets: np.ndarray) -> None:
    """Put the best of ``targets``, longest first, into each row's ``scores`` and ``others``,
    which are kept from the best to the worst."""
    k = scores.shape[1]
    reach = np.linalg.norm(targets.astype(np.float64), axis=1) * ROUNDING
    for first in range(0, len(vectors), ROWS_AT_ONCE):
        own = slice(first, first + ROWS_AT_ONCE)
        rows, best, found = vectors[own], scores[own], others[own]
        lengths = np.linalg.norm(rows.astype(np.float64), axis=1)
        open_rows = np.arange(len(rows))
        for at in range(0, len(targets), COMPARED_AT_ONCE):
            open_rows = open_rows[lengths[open_rows] * reach[at] > best[open_rows, -1]]
            if not len(open_rows):
                break
            given = rows[open_rows] @ targets[at : at + COMPARED_AT_ONCE].T
            better = np.flatnonzero(given.max(axis=1) > best[open_rows, -1])
            changed = open_rows[better]
            joined = np.concatenate([best[changed], given[better]], axis=1)
            top = np.argpartition(-joined, k - 1, axis=1)[:, :k]
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(joined, top, 1), axis=1, kind="stable"), 1)
            new = ids[np.clip(at + top - k, 0, len(ids) - 1)]
            found[changed] = np.where(top < k, np.take_along_axis(found[changed], np.minimum(top, k - 1), 1), new)
            best[changed] = np.take_along_axis(joined, top, 1)


def _unpack(row: dict, ids: str, vectors: str) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(row[ids], dtype=np.int64)
    return own, np.frombuffer(row[vectors], dtype=np.float32).reshape(len(own), -1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _matches(ids: np.ndarray, scores: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    found = others != NOBODY
    columns = [np.repeat(ids, found.sum(axis=1)), others[found], scores[found]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "other", "score"])


def best_matches(sources: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """For every row of ``sources`` the ``k`` rows of ``targets`` with the highest product of
    vectors, as ``id``, ``rank`` from 1, ``other`` and ``score``.

    Both tables hold an ``id`` and its ``features``. All rows are first compared with the
    group of the longest target vectors. The other groups then only give what beats that.
    """
    shared_dir(sources.sparkSession)
    blocks = sources.select("id", "features").mapInArrow(_pack(BLOCK_ROWS), PACKED).checkpoint()
    blocks = blocks.repartition(max(blocks.count(), 1))
    squares = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    ordered = targets.select("id", "features").repartitionByRange(-(-targets.count() // GROUP_ROWS) or 1, squares.desc())
    groups = ordered.mapInArrow(_pack(GROUP_ROWS), PACKED).toDF("target_ids", "targets")
    groups = groups.withColumn("group", F.monotonically_increasing_id()).checkpoint()
    longest = groups.agg(F.min("group")).first()[0]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, vectors = _unpack(row, "ids", "vectors")
            scores = np.full((len(ids), k), -np.inf, dtype=np.float32)
            others = np.full((len(ids), k), NOBODY)
            _improve(vectors, scores, others, *_unpack(row, "target_ids", "targets"))
            packed = [row["ids"], row["vectors"], scores.tobytes(), others.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in packed], names=["ids", "vectors", "scores", "others"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            scores = np.frombuffer(row["scores"], dtype=np.float32).reshape(-1, k)
            yield _matches(np.frombuffer(row["ids"], dtype=np.int64), scores, np.frombuffer(row["others"], dtype=np.int64).reshape(-1, k))

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, vectors = _unpack(row, "ids", "vectors")
            scores = np.frombuffer(row["scores"], dtype=np.float32).reshape(-1, k).copy()
            others = np.full(scores.shape, NOBODY)
            _improve(vectors, scores, others, *_unpack(row, "target_ids", "targets"))
            yield _matches(ids, scores, others)

    begun = blocks.crossJoin(groups.filter(F.col("group") == longest)).mapInArrow(begin, BEGUN).checkpoint()
    later = begun.crossJoin(groups.filter(F.col("group") != longest)).mapInArrow(go_on, MATCHES)
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    ranked = begun.mapInArrow(listed, MATCHES).union(later).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("id", "rank", "other", "score")
