"""Remove passages that repeat across a collection, keeping their first occurrence.

A window of twenty consecutive words is removed where the same words also start earlier:
in a document with a smaller id, or earlier in the same document. Grouping every window
of a collection would move several times its size, so two steps narrow it down first:

1. Each window is represented by its anchor, the eight-word run inside it with the
   lowest hash. Equal windows have equal anchors, and neighbouring windows share one, so
   there are about seven times fewer anchors than windows.
2. Count-min sketches of the anchors, one per slice of a partition, are merged. A sketch
   never counts too low, so a window whose anchor is estimated to occur once is unique,
   and no repeated window is lost. The merged sketch has a fixed size; in a collection
   that overfills it more windows are grouped, with the same result.

A second pass groups only the windows that may repeat, exactly, by their anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text import find_words, mix, ngram_hashes, ngram_inside, read_documents, text_slices, word_hashes

WINDOW = 20
ANCHOR = 8
SKETCH_BITS = 26
BLOCK_BITS = 16
LAST_ID = 2**63 - 1

_ROWS = (np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB))


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    """The sketch cell of each anchor in one of the sketch's rows."""
    cells = mix(anchors * _ROWS[row]) >> np.uint64(64 - SKETCH_BITS)
    return cells.astype(np.int64) + (row << SKETCH_BITS)


def _lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For every place, where the lowest of the next ``reach`` values is (the first one of
    equals), found by doubling the distance."""
    best, size = np.arange(len(values)), 1
    while size < reach:
        step = min(size, reach - size)
        one, other = best[:-step], best[step:]
        best = np.where(values[one] <= values[other], one, other)
        size += step
    return best


def _windows(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of each text: the word each starts at, its hash, the place of its anchor,
    all anchors' hashes, and each document's first word."""
    words = find_words(text)
    hashes = word_hashes(words)
    starts = np.flatnonzero(ngram_inside(words, WINDOW))
    anchors = ngram_hashes(hashes, ANCHOR)
    places = _lowest_in_reach(anchors, WINDOW - ANCHOR + 1)[starts] if len(starts) else starts
    return starts, ngram_hashes(hashes, WINDOW)[starts], places, anchors, words.first


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells used by the anchors of a slice, by block of cells; a cell used more than once
    is listed twice."""
    for batch in batches:
        for part in text_slices(batch):
            _, _, places, anchors, _ = _windows(part.column("text"))
            anchors = anchors[np.unique(places)]
            cells = np.sort(np.concatenate([_cells(anchors, 0), _cells(anchors, 1)]))
            third = np.zeros(len(cells), dtype=bool)
            third[2:] = cells[2:] == cells[:-2]
            cells = cells[~third]
            blocks, first = np.unique(cells >> BLOCK_BITS, return_index=True)
            offsets = np.append(first, len(cells)).astype(np.int32) * 2
            low = (cells & ((1 << BLOCK_BITS) - 1)).astype(np.uint16)
            used = pa.Array.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(offsets), pa.py_buffer(low)])
            yield pa.RecordBatch.from_arrays([pa.array(blocks), used], names=["block", "used"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bitmap per block of the cells used at least twice; rows come sorted by block."""
    block, counts = None, None
    for batch in batches:
        for at, used in zip(batch.column("block").to_pylist(), batch.column("used")):
            if at != block:
                if block is not None:
                    yield _bitmap(block, counts)
                block, counts = at, np.zeros(1 << BLOCK_BITS, dtype=np.int64)
            counts += np.bincount(np.frombuffer(used.as_buffer(), dtype=np.uint16), minlength=len(counts))
    if block is not None:
        yield _bitmap(block, counts)


def _bitmap(block: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"block": [block], "bits": [np.packbits(counts > 1).tobytes()]})


def _repeated_cells(docs: DataFrame) -> np.ndarray:
    """One bit per cell of the merged sketch: whether it was used at least twice. Its size
    is fixed (16 MB), so it can be sent to every task."""
    used = docs.select("text").mapInArrow(_sketch, "block long, used binary")
    merged = used.repartition("block").sortWithinPartitions("block").mapInArrow(_merge, "block long, bits binary")
    bits = np.zeros(2 << (SKETCH_BITS - 3), dtype=np.uint8)
    size = 1 << (BLOCK_BITS - 3)
    for row in merged.toLocalIterator():
        bits[row["block"] * size :][:size] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def _estimated_repeated(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    flags = np.ones(len(anchors), dtype=bool)
    for row in range(len(_ROWS)):
        cells = _cells(anchors, row)
        flags &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
    return flags


def _packed(items: np.ndarray, first: np.ndarray) -> pa.Array:
    """A binary value for each run of ``items``."""
    offsets = (np.append(first, len(items)) * items.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(items)])


def _origins(ids: np.ndarray, text_keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each place in a text; equal rows have equal places."""
    rows = mix(ids.view(np.uint64)) ^ text_keys.view(np.uint64)
    return mix(rows) + starts.astype(np.uint64)


def _seen_before(keys: np.ndarray, origins: np.ndarray, seen: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which windows were seen at another place, in ``seen`` or earlier in ``keys``."""
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    earliest = origins[first][which]
    if len(seen[0]):
        at = np.minimum(np.searchsorted(seen[0], keys), len(seen[0]) - 1)
        earliest = np.where(seen[0][at] == keys, seen[1][at], earliest)
    return origins != earliest


SHIPPED = "anchor long, id long, text_key long, start int, windows binary, removed binary"


def _ship(starts, hashes, anchors, doc, part, first_word, removed: bool) -> pa.RecordBatch:
    """Rows for runs of neighbouring windows of one document and anchor: their hashes, or
    the places of their first and last window when they are known to be removed."""
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (starts[1:] != starts[:-1] + 1) | (doc[1:] != doc[:-1])
    if not removed:
        new[1:] |= anchors[1:] != anchors[:-1]
    first = np.flatnonzero(new)
    local = (starts - first_word[doc]).astype(np.int32)
    ids, keys = (part.column(c).to_numpy()[doc[first]] for c in ("id", "text_key"))
    nothing = pa.nulls(len(first), pa.binary())
    if removed:
        last = np.append(first[1:], len(starts)) - 1
        ranges = _packed(np.stack([local[first], local[last]], axis=1).ravel(), np.arange(len(first)) * 2)
    columns = [
        pa.array(keys if removed else anchors[first].view(np.int64)),
        pa.array(ids),
        pa.array(keys),
        pa.array(local[first]),
        nothing if removed else _packed(hashes, first),
        ranges if removed else nothing,
    ]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SHIPPED.split(", ")])


def _removed_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, document and start, the windows seen before. Only the
    windows of the anchor at hand are remembered."""
    anchor, seen = None, (np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint64))
    for batch in batches:
        known = batch.filter(batch.column("removed").is_valid())
        if known.num_rows:
            yield known.select(["id", "text_key", "removed"])
        batch = batch.filter(batch.column("windows").is_valid())
        if not batch.num_rows:
            continue
        windows = batch.column("windows")
        sizes = np.array([len(w.as_buffer()) // 8 for w in windows])
        hashes = np.concatenate([np.frombuffer(w.as_buffer(), dtype=np.uint64) for w in windows])
        run = np.repeat(np.arange(len(sizes)), sizes)
        anchors, ids, text_keys, start = (batch.column(c).to_numpy() for c in ("anchor", "id", "text_key", "start"))
        place = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys = hashes ^ mix(anchors.view(np.uint64))[run]
        origins = _origins(ids[run], text_keys[run], place)
        if anchors[0] != anchor:
            seen = (seen[0][:0], seen[1][:0])
        later = _seen_before(keys, origins, seen)
        same = anchors[run] == anchors[-1]
        earlier = seen if anchors[-1] == anchor else (seen[0][:0], seen[1][:0])
        held, first = np.unique(np.concatenate([earlier[0], keys[same]]), return_index=True)
        anchor, seen = anchors[-1], (held, np.concatenate([earlier[1], origins[same]])[first])
        if later.any():
            gone, owner = place[later].astype(np.int32), run[later]
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            pairs = np.stack([gone, gone], axis=1).ravel()
            rows = batch.select(["id", "text_key"]).take(pa.array(owner[heads]))
            yield pa.RecordBatch.from_arrays([*rows.columns, _packed(pairs, heads * 2)], names=["id", "text_key", "removed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply removed windows to texts; a document's windows come before its text."""
    key, removed = None, []
    for batch in batches:
        ids, ends, out = [], [], []
        columns = [batch.column(c) for c in ("id", "text_key", "removed", "doc_id", "text")]
        for id_, text_key, gone, doc_id, text in zip(*columns):
            if (here := (id_.as_py(), text_key.as_py())) != key:
                key, removed = here, []
            if gone.is_valid:
                removed.append(np.frombuffer(gone.as_buffer(), dtype=np.int32))
                continue
            words = (text.as_py() or "").encode().split()
            total = len(words)
            if removed:
                pairs = np.concatenate(removed)
                change = np.bincount(pairs[::2], minlength=total + 1) - np.bincount(pairs[1::2] + WINDOW, minlength=total + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:total]) == 0)]
            ids.append(doc_id.as_py())
            ends.append((total, total - len(words)))
            out.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array([n for n, _ in ends], pa.int64()),
                pa.array([n for _, n in ends], pa.int64()),
                pa.array(out, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and the ``text`` of its
    kept words, joined by single spaces.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts of fewer than
    twenty words have no window and stay whole; null and empty texts have no words. Rows
    without an id come after all others. Of different texts with one id, either may count
    as the earlier one; equal rows are treated alike.
    """
    keyed = docs.select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.xxhash64("text").alias("text_key"), "doc_id", "text"
    )
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_cells(docs))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.sort_by([("id", "ascending"), ("text_key", "ascending")])):
                starts, hashes, places, anchors, first_word = _windows(part.column("text"))
                used = np.unique(places)
                flags = np.zeros(len(anchors), dtype=bool)
                flags[used] = _estimated_repeated(shared.value, anchors[used])
                maybe = flags[places]
                starts, hashes, chosen = starts[maybe], hashes[maybe], anchors[places[maybe]]
                doc = np.searchsorted(first_word, starts, side="right") - 1
                # Equal windows of one slice are settled here, so a common passage sends
                # one row per slice, not one per document.
                ids, keys = (part.column(c).to_numpy()[doc] for c in ("id", "text_key"))
                origins = _origins(ids, keys, starts - first_word[doc])
                later = _seen_before(hashes, origins, (hashes[:0], hashes[:0]))
                for gone, rows in ((False, ~later), (True, later)):
                    if rows.any():
                        yield _ship(starts[rows], hashes[rows], chosen[rows], doc[rows], part, first_word, gone)

    shipped = keyed.select("id", "text_key", "text").mapInArrow(candidates, SHIPPED)
    ordered = shipped.repartition("anchor").sortWithinPartitions("anchor", "id", "text_key", "start")
    removed = ordered.mapInArrow(_removed_later, "id long, text_key long, removed binary")
    together = removed.unionByName(keyed, allowMissingColumns=True).repartition("id", "text_key")
    together = together.sortWithinPartitions("id", "text_key", F.col("removed").isNull())
    return together.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what is kept."""
    kept = remove_repeated_passages(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
