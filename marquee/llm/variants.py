"""Group the spellings of a word: link each word to a more frequent one that differs by a
single inserted, deleted or replaced letter.

Words are arranged in a trie by how often they hold each group of letters, one group a
level. One edit adds at most one letter to one group and takes at most one from another, so
a depth-first search may spend one surplus and one deficit on its way down. The words at
the leaves it reaches are compared letter by letter.

The top levels spread the trie over tasks. A word goes to the subtree of its own counts
there, and to those with one letter less: any two words within one edit of each other meet
in exactly one subtree. The number of top levels grows with the vocabulary, so that
subtrees stay small.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import stored
from marquee.llm.text import LOWER, read_documents, span_hashes, text_slices

LEAST_LETTERS = 5
LEAST_COUNT = 3
NOISE = 97  # one in so many document and word pairs loses a letter
# Letters counted together, the most frequent first; a last group takes all others.
LETTER_GROUPS = ("e", "a", "i", "o", "n", "r", "t", "s", "l", "u", "d", "c", "m", "p", "gq", "bx", "hz", "fvj", "kwy")
TOP_LEVELS = 8
SUBTREE_WORDS = 1 << 18
BLOCK = 1 << 16

_GROUP = np.full(256, len(LETTER_GROUPS))
for _i, _letters in enumerate(LETTER_GROUPS):
    _GROUP[[ord(c) for c in _letters]] = _i
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = (_CRC >> np.uint32(1)) ^ np.where(_CRC & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))


# --- counting words ------------------------------------------------------------------------


def _letter_runs(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, where each run of letters starts and ends, and its
    text. Letters are A to Z and U+00C0 to U+00FF, which UTF-8 writes as C3 and one byte."""
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    size = int(offsets[-1] - offsets[0])
    buf = np.zeros(size + 8, dtype=np.uint8)
    if size:
        buf[:size] = LOWER[np.frombuffer(text.buffers()[2], dtype=np.uint8, count=size, offset=int(offsets[0]))]
    raw, bounds = buf[:size], offsets - offsets[0]
    inside = (raw >= ord("a")) & (raw <= ord("z")) | (raw == 0xC3)
    inside[1:] |= raw[:-1] == 0xC3
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < size)]
    opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
    start = np.flatnonzero(opens)
    return buf, start, np.flatnonzero(closes) + 1, np.searchsorted(bounds, start, side="right") - 1


def _checksums(buf: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of every run, continued from the checksum of what stands ``before`` it."""
    crc = ~before
    live, at = np.arange(len(start)), 0
    while len(live := live[start[live] + at < end[live]]):
        now = crc[live]
        crc[live] = _CRC[(now ^ buf[start[live] + at]) & np.uint32(0xFF)] ^ (now >> np.uint32(8))
        at += 1
    return ~crc


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each slice of documents with their number."""
    for batch in batches:
        for part in text_slices(batch):
            buf, start, end, doc = _letter_runs(part.column("text"))
            ids = part.column("doc_id").to_pylist()
            before = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in ids], dtype=np.uint32)
            crc = _checksums(buf, start, end, before[doc])
            noisy = crc % np.uint32(NOISE) == 0
            words, numbers = [], []
            for a, b, h in zip(start[noisy].tolist(), end[noisy].tolist(), crc[noisy].tolist()):
                word = buf[a:b].tobytes().decode()
                at = h % len(word)
                words.append(word[:at] + word[at + 1 :])
                numbers.append(1)
            start, end = start[~noisy], end[~noisy]
            _, first, n = np.unique(span_hashes(buf, start, end), return_index=True, return_counts=True)
            words += [buf[a:b].tobytes().decode() for a, b in zip(start[first].tolist(), end[first].tolist())]
            word = pa.array(words, pa.string())
            rows = pa.RecordBatch.from_arrays([word, pa.array(np.concatenate([numbers, n]).astype(np.int64))], names=["word", "n"])
            yield rows.filter(pc.greater_equal(pc.utf8_length(word), LEAST_LETTERS))


def noisy_word_counts(docs: DataFrame) -> DataFrame:
    """Every ``word`` of at least five letters and its number ``n`` of at least three.

    Words are runs of letters in whole texts, with A to Z in lower case. In one of 97 pairs
    of document and word, chosen by checksum, the word loses a letter wherever it occurs in
    that document. Null texts have no words, a null id counts as an empty one, repeated rows
    count each time, and other columns are ignored.
    """
    counted = docs.select("doc_id", "text").mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


# --- the trie ------------------------------------------------------------------------------


class Words:
    """Words as one byte per letter, one after another."""

    def __init__(self, words: pa.Array):
        spelled = [w.encode("latin-1") for w in words.to_pylist()]
        self.length = np.array([len(w) for w in spelled], dtype=np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)

    def counts(self) -> np.ndarray:
        """How often each word holds each group of letters: one row a word."""
        groups = len(LETTER_GROUPS) + 1
        word = np.repeat(np.arange(len(self.length)), self.length)
        return np.bincount(word * groups + _GROUP[self.letters], minlength=len(self.length) * groups).reshape(-1, groups)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs differ by one edit: all letters but one agree, from the two ends."""
        most, least = np.maximum(self.length[a], self.length[b]), np.minimum(self.length[a], self.length[b])
        same = np.zeros(len(a), dtype=np.int64)
        for from_end in (False, True):
            live, k = np.arange(len(a)), 0
            while len(live := live[k < least[live]]):
                x, y = (self.first[w[live]] + (self.length[w[live]] - 1 - k if from_end else k) for w in (a, b))
                live = live[self.letters[x] == self.letters[y]]
                same[live] += 1
                k += 1
        return (same >= most - 1) & (most - least <= 1)


def _subtrees(top: int):
    """Copies of each word for the subtree of its own counts on the ``top`` levels, and for
    each one with a letter less; ``less`` is the level of that letter, or 0."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.ascontiguousarray(Words(batch.column("word")).counts()[:, :top])
            for less in range(top + 1):
                rows = np.flatnonzero(counts[:, less - 1]) if less else np.arange(len(counts))
                key = counts[rows]
                if less:
                    key[:, less - 1] -= 1
                flat = np.append(key.astype("<i8").view(np.uint8).ravel(), np.zeros(8, dtype=np.uint8))
                start = np.arange(len(key)) * 8 * top
                subtree = span_hashes(flat, start, start + 8 * top).view(np.int64)
                columns = [pa.array(subtree), pa.array(np.full(len(rows), less)), *(batch.column(c).take(pa.array(rows)) for c in ("word", "n"))]
                yield pa.RecordBatch.from_arrays(columns, names=["subtree", "less", "word", "n"])

    return copy


def _near_pairs(subtree: np.ndarray, less: np.ndarray, words: Words, top: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All ordered pairs of rows within one edit, from a depth-first search in blocks."""
    counts = words.counts()[:, top:]
    wide = int(counts.max(initial=0)) + 3
    _, tree = np.unique(subtree, return_inverse=True)
    levels, node = [], np.zeros(len(tree), dtype=np.int64)
    for key in (tree * (top + 1) + less, *(counts.T + 1)):
        children, node = np.unique(node * wide + key if levels else key, return_inverse=True)
        levels.append(children)
    order = np.argsort(node, kind="stable")
    leaf = np.searchsorted(node[order], np.arange(len(levels[-1]) + 1))

    def child(level: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(levels[level], wanted), len(levels[level]) - 1)
        return at, levels[level][at] == wanted

    stack = []  # level, then for each search: its word, the node, and what it may still spend
    for other in range(top + 1):
        for lo in range(0, len(tree), BLOCK):
            word = np.arange(lo, min(lo + BLOCK, len(tree)))
            word = word[(less[word] == 0) | (less[word] != other)]
            at, found = child(0, tree[word] * (top + 1) + other)
            word, at = word[found], at[found]
            stack.append((1, word, at, less[word] == 0, np.full(len(word), other == 0)))
    while stack:
        level, word, at, surplus, deficit = stack.pop()
        if level == len(levels):
            size = leaf[at + 1] - leaf[at]
            ends = np.cumsum(size)
            for lo in range(0, int(ends[-1]) if len(ends) else 0, 16 * BLOCK):
                place = np.arange(lo, min(lo + 16 * BLOCK, int(ends[-1])))
                search = np.searchsorted(ends, place, side="right")
                a, b = word[search], order[leaf[at[search]] + place - ends[search] + size[search]]
                good = (a != b) & words.near(a, b)
                yield a[good], b[good]
            continue
        own = counts[word, level - 1] + 1
        steps = []
        for change, allowed in ((0, slice(None)), (1, np.flatnonzero(deficit)), (-1, np.flatnonzero(surplus))):
            went, found = child(level, at[allowed] * wide + own[allowed] + change)
            steps.append([x[allowed][found] for x in (word, surplus, deficit)] + [went[found]])
            if change:
                steps[-1][2 if change > 0 else 1] = np.zeros(int(found.sum()), dtype=bool)
        word, surplus, deficit, at = (np.concatenate(x) for x in zip(*steps))
        for lo in range(0, len(word), BLOCK):
            block = slice(lo, lo + BLOCK)
            stack.append((level + 1, word[block], at[block], surplus[block], deficit[block]))


def _search(top: int):
    """For every row of one task's subtrees: its near words, and the most frequent of them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, SEARCHED).combine_chunks()
        if not len(table):
            return
        word, n = table["word"].combine_chunks(), table["n"].to_numpy()
        place = np.empty(len(n), dtype=np.int64)
        place[pc.array_sort_indices(word).to_numpy()] = np.arange(len(n))
        rank = np.empty(len(n), dtype=np.int64)  # by falling count, then by spelling
        rank[np.lexsort((place, -n))] = np.arange(len(n))
        named = np.argsort(rank)
        near, best = np.zeros(len(n), dtype=np.int64), np.full(len(n), len(n))
        for a, b in _near_pairs(table["subtree"].to_numpy(), table["less"].to_numpy(), Words(word), top):
            near += np.bincount(a, minlength=len(n))
            np.minimum.at(best, a, rank[b])
        rows = np.flatnonzero(near)
        form = named[best[rows]]
        for lo in range(0, len(rows), BLOCK):
            own, other = (pa.array(x[lo : lo + BLOCK]) for x in (rows, form))
            columns = [word.take(own), pa.array(near[rows[lo : lo + BLOCK]]), word.take(other), pa.array(n[form[lo : lo + BLOCK]])]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form", "form_n"])

    return search


SEARCHED = pa.schema([("subtree", pa.int64()), ("less", pa.int64()), ("word", pa.string()), ("n", pa.int64())])


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each ``word`` with its count ``n``, the number ``n_near`` of words one edit away, its
    ``form`` and the ``root`` of its forms.

    ``words`` holds each word once with its count; words are made of letters up to U+00FF. A
    word's form is the most frequent near word (the first in code-point order among equals)
    if that is at least twice as frequent, else null, as is its count ``form_n``. The root is
    where following the forms ends, the word itself if it has none. An empty table gives an
    empty result, and a word of any length is compared as a whole.
    """
    words = stored(words.select("word", "n"), "words")
    size = words.count()
    top = min(TOP_LEVELS + int(math.log(max(size / (16 * SUBTREE_WORDS), 1), 1.5)), len(LETTER_GROUPS))
    copies = words.mapInArrow(_subtrees(top), "subtree long, less long, word string, n long")
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, math.ceil((top + 1) * size / SUBTREE_WORDS))
    found = copies.repartition(tasks, "subtree").mapInArrow(_search(top), "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    follows = -F.col("best.less") >= 2 * F.col("n")
    linked = words.join(near, "word", "left").select(
        "word",
        F.when(follows, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, -F.col("best.less")).alias("form_n"),
    )
    linked = stored(linked, "variants")
    return linked.join(_roots(linked), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(linked: DataFrame) -> DataFrame:
    """Where the forms of each ``word`` with a form end. Every step at least doubles the count,
    and every round the length of the steps, so a few rounds are enough."""
    links = linked.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(links.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        links = further.drop("next")
        if further.filter("next is not null").isEmpty():
            return links


def variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(noisy_word_counts(read_documents(spark, data_dir)))
