"""Words, hashes and n-grams of whole Arrow batches as numpy arrays.

A word is a run of characters other than space and the control characters tab to
carriage return. UTF-8 never uses those bytes inside a longer character, so words are
found on the raw bytes of a batch without decoding it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 4 << 20
LONG_SPAN = 96

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_MUL = np.uint64(0x9E3779B97F4A7C15)
_MUL2 = np.uint64(0xC2B2AE3D27D4EB4F)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def with_ids(batch: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
    """Result rows, one for each row of ``batch``, headed by its ``doc_id``."""
    table = pa.RecordBatch.from_pylist(rows)
    ids = batch.column("doc_id").cast(pa.int64())
    return pa.RecordBatch.from_arrays([ids, *table.columns], names=["doc_id", *table.schema.names])


@dataclass
class Words:
    """Words of a run of documents: byte spans, and each document's first word."""

    buf: np.ndarray  # bytes of all documents, then eight zero bytes
    bounds: np.ndarray  # where each document starts, and where the last one ends
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each document's first word, and the number of words

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def text_slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch cut into runs of rows whose ``text`` holds about ``limit`` bytes, so that
    numpy temporaries stay small. A longer document makes a run of its own; null texts
    become empty ones."""
    text = batch.column("text").cast(pa.large_string()).fill_null("")
    columns = [text if name == "text" else batch.column(name) for name in batch.schema.names]
    batch = pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
    ends = np.cumsum(text_lengths(text))
    lo = 0
    while lo < batch.num_rows:
        done = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def text_lengths(text: pa.Array) -> np.ndarray:
    """Bytes of each text of a large string array without nulls."""
    return np.diff(_offsets(text))


def _offsets(text: pa.Array) -> np.ndarray:
    if not len(text):
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]


def find_words(text: pa.Array, lower: bool = False) -> Words:
    """Words of a large string array without nulls; ``lower`` folds A-Z first."""
    offsets = _offsets(text)
    size = int(offsets[-1] - offsets[0])
    buf = np.zeros(size + 8, dtype=np.uint8)
    if size:
        raw = np.frombuffer(text.buffers()[2], dtype=np.uint8, count=size, offset=int(offsets[0]))
        buf[:size] = LOWER[raw] if lower else raw
    bounds = offsets - offsets[0]
    inside = IS_WORD[buf[:size]]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < size)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return Words(buf, bounds, start, np.flatnonzero(closes) + 1, np.searchsorted(start, bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * _MUL
    h = (h ^ (h >> np.uint64(29))) * _MUL2
    return h ^ (h >> np.uint64(32))


def span_hashes(buf: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of byte spans, the same in every process: eight bytes at a time for
    all spans together, long spans one by one."""
    length = end - start
    h = mix(length.astype(np.uint64) + np.uint64(seed * 0x1000193 + 1))
    eight = np.ndarray((max(len(buf) - 7, 0),), dtype="<u8", buffer=buf, strides=(1,))
    live = np.flatnonzero(length <= LONG_SPAN)
    at = 0
    while len(live := live[length[live] > at]):
        left = np.minimum(length[live] - at, 8).astype(np.uint64)
        chunk = eight[start[live] + at] & (~np.uint64(0) >> ((np.uint64(8) - left) * np.uint64(8)))
        x = (h[live] ^ chunk) * _MUL
        h[live] = (x ^ (x >> np.uint64(31))) * _MUL2
        at += 8
    salt = seed.to_bytes(8, "little")
    for i in np.flatnonzero(length > LONG_SPAN):
        digest = hashlib.blake2b(buf[start[i] : end[i]].tobytes(), digest_size=8, salt=salt).digest()
        h[i] = int.from_bytes(digest, "little")
    return mix(h)


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    return span_hashes(words.buf, words.start, words.end, seed)


def ngram_hashes(word_hash: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive words, by joining runs of doubling
    length. Runs that cross documents are included; mask them with ``ngram_inside``."""
    if len(word_hash) < n:
        return np.empty(0, dtype=np.uint64)
    out, done, power, size = None, 0, word_hash, 1
    while True:
        if n & size:
            tail = power[done:]
            if out is None:
                out = tail
            else:
                m = min(len(out), len(tail))
                out = mix(out[:m] * _MUL + tail[:m])
            done += size
        if done == n:
            return out[: len(word_hash) - n + 1]
        power = mix(power[:-size] * _MUL2 + power[size:])
        size *= 2


def ngram_inside(words: Words, n: int) -> np.ndarray:
    """Which runs of ``n`` words starting at each word lie inside one document."""
    total = len(words.start)
    if total < n:
        return np.empty(0, dtype=bool)
    last = np.repeat(words.first[1:], words.count)[: total - n + 1]
    return np.arange(total - n + 1) + n <= last


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur twice or more in ``keys``."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    flags = np.zeros(len(keys), dtype=bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def spread_runs(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``n`` words that begins at ``starts``."""
    change = np.bincount(starts, minlength=total + 1)[: total + 1]
    change = change - np.bincount(starts + n, minlength=total + 1)[: total + 1]
    return np.cumsum(change[:total]) > 0


def per_document(words: Words, values: np.ndarray) -> np.ndarray:
    """Sums of one value per word over each document."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[words.first[1:]] - sums[words.first[:-1]]


def characters(words: Words) -> np.ndarray:
    """Running number of characters before each byte (one more than the bytes)."""
    size = len(words.buf) - 8
    return np.concatenate([[0], np.cumsum((words.buf[:size] & 0xC0) != 0x80)])
