"""Quality rules on repetition: how much of a text its own n-grams and lines repeat.

For several n-gram lengths, the characters of words that lie in an n-gram found twice
or more in the text are measured as a share of all word characters; so are the
characters of lines equal to an earlier line. Rolling hashes find the repeats, so the
work per text is linear in its length (plus one sort) whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.text import (
    Words,
    characters,
    find_words,
    mix,
    ngram_hashes,
    ngram_inside,
    per_document,
    read_documents,
    repeated,
    span_hashes,
    spread_runs,
    text_slices,
    word_hashes,
)

# Largest accepted share of characters in repeated n-grams, by n-gram length. Short
# n-grams of common words repeat in ordinary prose, so they are allowed more.
NGRAM_LIMITS = {4: 0.45, 6: 0.35, 8: 0.30, 10: 0.30}
# Largest accepted share of characters in lines equal to an earlier line.
LINE_LIMIT = 0.30
SLICE = 1 << 19
MIN_WORDS = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, line_share double, "
    + ", ".join(f"share_{n} double" for n in NGRAM_LIMITS)
)


def _repeated_words(words: Words, hashes: np.ndarray, salt: np.ndarray, n: int) -> np.ndarray:
    """Words that lie in an ``n``-gram found twice or more in their document."""
    inside = np.flatnonzero(ngram_inside(words, n))
    grams = ngram_hashes(hashes, n)[inside] ^ salt[inside]
    return spread_runs(inside[repeated(grams)], n, len(words.start))


def _lines(words: Words, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document, the lines equal to an earlier line and the characters in them.
    Lines without a word do not count."""
    n_docs, size = len(words.bounds) - 1, len(words.buf) - 8
    breaks = np.flatnonzero(words.buf[:size] == 0x0A)
    start = np.unique(np.concatenate([words.bounds[:-1], breaks + 1]))
    start = start[start < size]
    following = np.append(start[1:], size)
    end = following - (words.buf[following - 1] == 0x0A)
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[has_word], end[has_word]
    doc = np.searchsorted(words.bounds, start, side="right") - 1
    key = span_hashes(words.buf, start, end) ^ mix(doc.astype(np.uint64))
    _, firsts = np.unique(key, return_index=True)
    later = np.ones(len(key), dtype=bool)
    later[firsts] = False
    length = chars[end] - chars[start]
    return (
        np.bincount(doc[later], minlength=n_docs),
        np.bincount(doc[later], weights=length[later], minlength=n_docs),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, SLICE):
            words = find_words(part.column("text"))
            chars = characters(words)
            sizes = chars[words.end] - chars[words.start]
            hashes = word_hashes(words)
            salt = mix(words.doc.astype(np.uint64))
            n_words, word_chars = words.count, per_document(words, sizes)
            n_repeat = per_document(words, _repeated_words(words, hashes, salt, 3))
            marks = np.concatenate([[0], np.cumsum(SYMBOLS[words.buf[:-8]])])
            dup_lines, dup_line_chars = _lines(words, chars)
            failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
            base = np.maximum(word_chars, 1)
            line_share = np.minimum(dup_line_chars / base, 1.0)
            kept = ~failed & (line_share <= LINE_LIMIT)
            shares = []
            for n, limit in NGRAM_LIMITS.items():
                inside = _repeated_words(words, hashes, salt, n)
                shares.append(per_document(words, sizes * inside) / base)
                kept &= shares[-1] <= limit
            columns = [n_words, word_chars, marks[words.bounds[1:]] - marks[words.bounds[:-1]], dup_lines, n_repeat]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64())]
                + [pa.array(c.astype(np.int64)) for c in columns]
                + [pa.array(c) for c in (failed, kept, line_share, *shares)],
                names=[f.split()[0] for f in SCHEMA.split(", ")],
            )


def repetition_rules(docs: DataFrame) -> DataFrame:
    """One row per document with its word, symbol and repetition counts, the shares of
    repeated characters, and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document fails
    the base rule with fewer than 50 words or more than half of its words in repeated
    3-word runs, and is dropped as well when a share exceeds its limit. Null and empty
    texts have no words and fail. Repeated rows each get a row; a null id stays null.
    """
    return docs.select("doc_id", "text").mapInArrow(_measure, SCHEMA)


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``repetition_rules`` keeps, columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                measured = _measure(iter([batch.select(["doc_id", "text"])]))
                yield batch.filter(pa.concat_arrays([part.column("kept") for part in measured]))

    return docs.mapInArrow(keep, docs.schema)


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the keep decision for every document."""
    return repetition_rules(read_documents(spark, data_dir))
