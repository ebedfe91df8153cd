"""MinHash fingerprints of documents; ``bands`` joins near copies through them.

A text's shingles (runs of five words) are hashed by many universal hash functions; the
smallest value of each makes the fingerprint. Two fingerprints agree in about the share
of places that their texts share of all their shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text import find_words, ngram_hashes, ngram_inside, word_hashes
from marquee.session import checked_broadcast

SHINGLE = 5
PERMUTATIONS = 128
ID_BLOCK = 256
SLICE = 1 << 20

_PICK = np.random.default_rng(20)
FACTORS = _PICK.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _PICK.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)


def shingle_sets(text: pa.Array, n: int = SHINGLE, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, and where each text's begin (one more at the end).

    A text with fewer than ``n`` words has its whole word sequence as its only shingle;
    one without words has none.
    """
    words = find_words(text, lower)
    hashes, total = word_hashes(words), len(words.start)
    grams = np.zeros(total, dtype=np.uint64)
    starts = np.zeros(total, dtype=bool)
    if total >= n:
        starts[: total - n + 1] = ngram_inside(words, n)
        grams[: total - n + 1] = ngram_hashes(hashes, n)
    for size in range(1, n):
        short = words.first[:-1][words.count == size]
        if len(short):
            starts[short] = True
            grams[short] = ngram_hashes(hashes, size)[short]
    places = np.flatnonzero(starts)
    return grams[places], np.searchsorted(places, words.first)


def signatures(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``PERMUTATIONS`` 16-bit values per shingle set, given all shingles and where
    each set begins; all ones for an empty set."""
    out = np.full((len(first) - 1, PERMUTATIONS), 0xFFFF, dtype=">u2")
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for p in range(PERMUTATIONS):
            lowest = np.minimum.reduceat(grams * FACTORS[p] + SHIFTS[p], first[full])
            # The smallest value's leading bits are nearly all zero; its trailing ones are not.
            out[full, p] = (lowest >> np.uint64(8)) & np.uint64(0xFFFF)
    return out


def _hex(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows]


@dataclass
class Row:
    doc_id: int | None
    text_key: int
    text: str
    block: int
    borrowed: bool


def _compare(rows: list[Row], last: bool) -> pa.RecordBatch:
    """Fingerprints of ordered rows and of their edited texts. The last row is only there
    to be compared with, unless it is the ``last`` of all."""
    mine = signatures(*shingle_sets(pa.array([r.text for r in rows], pa.large_string())))
    wanted = [i for i, r in enumerate(rows) if not r.borrowed and (last or i < len(rows) - 1)]
    follows = [i + 1 < len(rows) and rows[i].doc_id is not None and rows[i + 1].block == rows[i].block for i in wanted]
    own = [rows[i].text for i in wanted]
    after = [rows[i + 1].text if f else "" for i, f in zip(wanted, follows)]
    edited = [t[: len(t) - len(t) // 4] + a[: len(t) // 4] for t, a in zip(own, after)]
    changed = signatures(*shingle_sets(pa.array(edited, pa.large_string())))
    place = np.array(wanted, dtype=np.int64)
    near_next = (mine[place] == mine[np.minimum(place + 1, len(rows) - 1)]).mean(axis=1)
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([rows[i].doc_id for i in wanted], pa.int64()),
            "text_key": pa.array([rows[i].text_key for i in wanted], pa.int64()),
            "n_chars": pa.array([len(t) for t in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(_hex(mine[place]), pa.string()),
            "edited_fingerprint": pa.array(_hex(changed), pa.string()),
            "near_edited": (mine[place] == changed).mean(axis=1),
            "near_next": np.where(follows, near_next, 0.0),
        }
    )


def _compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``_compare`` to runs of about a megabyte, carrying each run's last row over."""
    run: list[Row] = []
    size = 0
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "block", "borrowed")]
        for doc_id, text_key, text, block, borrowed in zip(*columns):
            run.append(Row(doc_id, text_key, text or "", block, borrowed))
            size += len(run[-1].text)
            if size > SLICE and len(run) > 1:
                yield _compare(run, last=False)
                run = run[-1:]
                size = len(run[0].text)
    if run:
        yield _compare(run, last=True)


def with_next_document(docs: DataFrame) -> DataFrame:
    """``docs`` in blocks of ids, each followed by the first document of the next block.

    Adds ``block`` and ``borrowed`` (true for that follower) to ``doc_id`` and ``text``,
    and sorts each partition so that a document's successor by id is the next row; the
    last document is followed by the first. Only one document in a block travels twice.
    """
    in_order = Window.orderBy("block")
    block = F.floor(F.col("doc_id") / ID_BLOCK)
    firsts = docs.filter("doc_id IS NOT NULL").groupBy(block.alias("block")).agg(F.min("doc_id").alias("doc_id"))
    final_block = F.max("block").over(Window.partitionBy())
    heads = firsts.select("doc_id", F.coalesce(F.lag("block").over(in_order), final_block).alias("before"))
    own = F.struct(F.coalesce(block, -1 - F.pmod(F.xxhash64("text"), F.lit(2**40))).alias("block"), F.lit(False).alias("borrowed"))
    lent = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("block"), F.lit(True).alias("borrowed")))
    placed = docs.select("doc_id", "text").join(checked_broadcast(heads), "doc_id", "left")
    return (
        placed.select("doc_id", "text", F.explode(F.array_compact(F.array(own, lent))).alias("place"))
        .select("doc_id", "text", "place.*")
        .repartition("block")
        .sortWithinPartitions("block", "borrowed", "doc_id", "text")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare the two.

    The edited text replaces a text's last quarter (in characters) by as many characters
    from the start of the next document by ``doc_id``; after the last comes the first.
    ``near_edited`` is the likeness of the two fingerprints, ``near_next`` the likeness to
    the next document's own. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored. Null texts count as empty; texts without words all have one fingerprint. A
    row without an id has no next document: its last quarter is cut and ``near_next`` is
    zero. Of rows with equal ids, each but the last is followed by another of them.
    """
    return keyed_fingerprints(docs).drop("text_key")


def keyed_fingerprints(docs: DataFrame) -> DataFrame:
    """``fingerprint_documents`` with a hash of each text, ``text_key``."""
    schema = (
        "doc_id long, text_key long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    placed = with_next_document(docs.select("doc_id", "text"))
    return placed.withColumn("text_key", F.xxhash64("text")).mapInArrow(_compare_all, schema)
