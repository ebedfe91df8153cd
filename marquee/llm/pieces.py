"""Encode texts with a SentencePiece byte-pair model, and decode them, in numpy batches.

A byte-pair model merges the best-scored neighbours first, so the sum of piece scores
does not decide its result, and a plain Viterbi search over scores finds other pieces.
But a sequence is what merging produces exactly when each two neighbours in it are what
merging produces from their joined text. That makes the search a shortest-path one after
all: for every prefix of a word there is exactly one last piece that fits the last piece
of the prefix before it, and following those pieces back from the end gives the word's
encoding.

A word is encoded once and then kept in a table of bounded size. Words of about equal
length advance together: at each position the hashes of all substrings that end there probe the
sorted piece keys, and the largest fitting candidate is stored as the backpointer.

A very long word, such as a page written without spaces, is cut into windows of one length
that overlap. What follows a position depends only on the pieces that end at the last few
ones, so a window is right as soon as it agrees with the one before it on that many; where
it does not, the window is searched again from what is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marquee.llm.text import mix, read_documents, span_hashes, text_lengths, text_slices
from marquee.llm.vocabulary import read_vocabulary

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
WINDOW = 48
TOGETHER = (6, 10, 16, WINDOW)  # words up to each length advance together
CACHE_BITS = 18
FILTER_BITS = 20
SLICE = 1 << 20
KEPT_WORDS = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _gather(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``values`` one after another, and where each one starts."""
    starts = np.concatenate([[0], np.cumsum(size)])
    return values[np.arange(starts[-1]) + np.repeat(begin - starts[:-1], size)], starts


class PieceModel:
    """The pieces of a byte-pair model with byte fallback, ready for batched look-ups."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(self.size)]
        is_byte = [processor.is_byte(i) for i in range(self.size)]
        plain = [
            i for i in range(self.size)
            if not (is_byte[i] or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))
        ]
        self.names = names
        self.ids = {names[i]: i for i in plain}
        self.longest = max(len(names[i]) for i in plain)
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for i in np.flatnonzero(is_byte):
            self.byte_ids[int(names[i][3:5], 16)] = i
        keys = np.array([self._key(names[i]) for i in plain], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(plain, dtype=np.int32)[order]
        self.lengths = np.array([len(n) for n in names])
        self.used = np.zeros(1 << FILTER_BITS, dtype=bool)  # passes over most strings that are no piece
        self.used[keys >> np.uint64(64 - FILTER_BITS)] = True
        written = [
            bytes([int(n[3:5], 16)]) if b else n.replace(SPACE, " ").encode() if n in self.ids else b""
            for n, b in zip(names, is_byte)
        ]
        self.bytes = np.frombuffer(b"".join(written), dtype=np.uint8)
        self.byte_size = np.array([len(w) for w in written])
        self.byte_first = np.cumsum(self.byte_size) - self.byte_size
        self.pairs = np.full(1 << CACHE_BITS, -1, dtype=np.int64)
        self.pair_fits = np.zeros(1 << CACHE_BITS, dtype=bool)
        self.rank = np.array([-processor.get_score(i) for i in range(self.size)])
        self.key_of = np.zeros(self.size, dtype=np.uint64)
        self.key_of[plain] = keys
        self.powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(self.longest, _BASE))])
        self._split_pieces()
        self.fits = lru_cache(1 << 16)(lambda left, right: bool(self._apart(np.array([left]), np.array([right]))[0]))
        self._forget()

    def _forget(self) -> None:
        """Empty the table of encoded words: hashes in order, and each word's run of ``flat``."""
        self.known = np.array([2**64 - 1], dtype=np.uint64)
        self.begin, self.size_of = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        self.flat = np.empty(0, dtype=np.int32)

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return key

    def _split_pieces(self) -> None:
        """The two parts that merging joins last in each piece, shorter pieces first."""
        self.left, self.right = np.full((2, self.size), -1, dtype=np.int32)
        pieces = self.key_ids[np.argsort(self.lengths[self.key_ids], kind="stable")]
        for length in range(2, self.longest + 1):
            whole = pieces[self.lengths[pieces] == length]
            for at in range(1, length):
                parts = [(self.ids.get(self.names[i][:at], -1), self.ids.get(self.names[i][at:], -1)) for i in whole]
                left, right = np.array(parts, dtype=np.int32).reshape(-1, 2).T
                there = np.flatnonzero((left >= 0) & (right >= 0))
                there = there[self._apart(left[there], right[there], self.rank[whole[there]])]
                self.left[whole[there]], self.right[whole[there]] = left[there], right[there]

    def _apart(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | float = np.inf) -> np.ndarray:
        """Whether merging the joined text of two pieces gives the two pieces, before any merge
        of rank ``limit``.

        The merges are undone from the last one back. While two parts stand side by side at
        the border, joining them must not come before the merge that ends one of them; of
        equal merges the left one comes first.
        """
        left, right = left.copy(), right.copy()
        limit, on_tie = np.broadcast_to(limit, left.shape).astype(float), np.zeros(len(left), dtype=bool)
        good, live = np.ones(len(left), dtype=bool), np.arange(len(left))
        while len(live):
            a, b = left[live], right[live]
            key = self.key_of[a] * self.powers[self.lengths[b]] + self.key_of[b]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            joined = np.where(self.keys[at] == key, self.rank[self.key_ids[at]], np.inf)
            crossed = (joined < limit[live]) | ((joined == limit[live]) & on_tie[live] & (joined < np.inf))
            good[live[crossed]] = False
            live = live[~crossed & ((self.left[a] >= 0) | (self.left[b] >= 0))]
            a, b = left[live], right[live]
            rank_a, rank_b = (np.where(self.left[x] >= 0, self.rank[x], -np.inf) for x in (a, b))
            later = rank_b >= rank_a
            limit[live], on_tie[live] = np.maximum(rank_a, rank_b), later
            left[live[~later]], right[live[later]] = self.right[a[~later]], self.left[b[later]]
        return good

    def _all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_apart`` for many pairs, through a cache of fixed size."""
        pairs = left.astype(np.int64) * self.size + right
        slots = (mix(pairs.view(np.uint64)) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        out = self.pair_fits[slots]
        missing = np.flatnonzero(self.pairs[slots] != pairs)
        if len(missing):
            new, first, which = np.unique(pairs[missing], return_index=True, return_inverse=True)
            answers = self._apart(new // self.size, new % self.size)
            out[missing] = answers[which]
            place = slots[missing][first]
            self.pairs[place], self.pair_fits[place] = new, answers
        return out

    def _encode_equal(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For words given as a row of characters each, the last piece of every prefix (-1: an
        unknown character). Every prefix has exactly one. Words drop out at their end."""
        n, length = codes.shape
        prefix = np.zeros((length + 1, n), dtype=np.uint64)
        for i in range(length):
            prefix[i + 1] = prefix[i] * _BASE + codes[:, i] + np.uint64(1)
        last = np.full((length + 1, n), -1, dtype=np.int32)
        for end in range(1, length + 1):
            open_ = np.flatnonzero(lengths >= end)
            for size in range(min(end, self.longest), 0, -1):
                start = end - size
                key = prefix[end, open_] - prefix[start, open_] * self.powers[size]
                hit = np.flatnonzero(self.used[key >> np.uint64(64 - FILTER_BITS)])
                at = np.minimum(np.searchsorted(self.keys, key[hit]), len(self.keys) - 1)
                found = self.keys[at] == key[hit]
                hit, at = hit[found], at[found]
                piece, before = self.key_ids[at], last[start, open_[hit]]
                good = np.ones(len(hit), dtype=bool)
                known = np.flatnonzero(before >= 0)
                good[known] = self._all_fit(before[known], piece[known])
                last[end, open_[hit[good]]] = piece[good]
                open_ = np.delete(open_, hit[good])
                if not len(open_):
                    break
        return last

    def _encode_long(self, word: str) -> np.ndarray:
        """Pieces of one long word, from overlapping windows."""
        length, back = len(word), self.longest
        codes = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)
        n = -(-length // WINDOW)
        padded = np.concatenate([np.zeros(WINDOW, dtype=np.uint32), codes, np.zeros(n * WINDOW - length, dtype=np.uint32)])
        found = self._encode_equal(np.lib.stride_tricks.sliding_window_view(padded, 2 * WINDOW)[::WINDOW], np.full(n, 2 * WINDOW))
        agree = (found[2 * WINDOW - back + 1 :, :-1] == found[WINDOW - back + 1 : WINDOW + 1, 1:]).all(axis=0)
        last = [-1, *found[WINDOW + 1 :].T.ravel()[:length].tolist()]
        sure = True  # whether the last positions of the window before are as they were found
        for k in range(1, n):
            if sure and agree[k - 1]:
                continue
            same = 0
            for end in range(k * WINDOW + 1, min((k + 1) * WINDOW, length) + 1):
                piece = self._last_piece(word, last, end)
                same = same + 1 if piece == last[end] else 0
                last[end] = piece
                if same == back:
                    break
            sure = same == back
        ids, end = [], length
        while end:
            piece = last[end]
            ids += [piece] if piece >= 0 else self.byte_ids[list(word[end - 1].encode())][::-1].tolist()
            end -= self.lengths[piece] if piece >= 0 else 1
        return np.array(ids[::-1], dtype=np.int32)

    def _last_piece(self, word: str, last: list[int], end: int) -> int:
        """The one piece that ends a prefix and fits the last piece of the prefix before it."""
        for start in range(max(0, end - self.longest), end):
            piece = self.ids.get(word[start:end])
            if piece is not None and (last[start] < 0 or self.fits(last[start], piece)):
                return piece
        return -1

    def _follow_back(self, words: list[str], lengths: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words, followed from their ends: all pieces in order, and their
        number in each word. Unknown characters become bytes."""
        n, length = len(words), int(lengths.max())
        steps = np.full((n, 4 * length), -1, dtype=np.int32)
        every, end, free = np.arange(n), lengths.copy(), np.full(n, 4 * length)
        while len(every):
            piece = last[end[every], every]
            for i in every[piece < 0]:
                pieces = self.byte_ids[list(words[i][end[i] - 1].encode())]
                steps[i, free[i] - len(pieces) : free[i]] = pieces
                free[i] -= len(pieces)
            known = every[piece >= 0]
            free[known] -= 1
            steps[known, free[known]] = piece[piece >= 0]
            end[every] -= np.where(piece < 0, 1, self.lengths[piece])
            every = every[end[every] > 0]
        filled = steps >= 0
        return steps[filled], filled.sum(axis=1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all words, spaces included, by word length; where each word's begin;
        and each word's place in that order."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        place = np.empty(len(words), dtype=np.int64)
        place[order] = np.arange(len(words))
        flats, counts = [np.empty(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
        for group in np.split(order, np.searchsorted(lengths[order], np.array(TOGETHER) + 1)):
            same, own = [words[i] for i in group], lengths[group]
            if len(same) and own[0] > WINDOW:
                long = [self._encode_long(w) for w in same]
                flats += long
                counts.append(np.array([len(ids) for ids in long]))
            elif len(same):
                codes = np.array(same, dtype=f"U{own[-1]}").view(np.uint32).reshape(len(same), -1)
                flat, count = self._follow_back(same, own, self._encode_equal(codes, own))
                flats.append(flat)
                counts.append(count)
        return np.concatenate(flats), np.cumsum(np.concatenate(counts)), place

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's begin. Spaces stay with the word after
        them, and no piece crosses a line end or the start of a space."""
        filled = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), text, pa.scalar("", pa.large_string()))
        text = pc.if_else(pc.equal(text, ""), text, filled)
        bounds = np.concatenate([[0], np.cumsum(text_lengths(text))])
        size = int(bounds[-1])
        buf = np.zeros(size + 8, dtype=np.uint8)
        if size:
            buf[:size] = np.frombuffer(text.buffers()[2], dtype=np.uint8, count=size)
        raw = buf[:size]
        opens = raw == 0x20
        opens[1:] &= raw[:-1] != 0x20
        opens |= raw == 0x0A
        opens[1:] |= raw[:-1] == 0x0A
        opens[bounds[:-1][bounds[:-1] < size]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], size)
        keys, first, which = np.unique(span_hashes(buf, start, end), return_index=True, return_inverse=True)
        new = np.flatnonzero(self.known[np.searchsorted(self.known, keys)] != keys)
        if len(self.known) + len(new) > KEPT_WORDS:
            self._forget()
            new = np.arange(len(keys))
        whole = raw.tobytes()
        spans = zip(start[first[new]].tolist(), end[first[new]].tolist())
        self._keep(keys[new], [whole[a:b].decode().replace(" ", SPACE) for a, b in spans])
        at = np.searchsorted(self.known, keys)[which]
        ids, word_first = _gather(self.flat, self.begin[at], self.size_of[at])
        return ids, word_first[np.searchsorted(start, bounds)]

    def _keep(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode words and add them to the table by their hashes, which are in order."""
        flat, first, place = self.encode_words(words)
        at = np.searchsorted(self.known, keys)
        self.known = np.insert(self.known, at, keys)
        self.begin = np.insert(self.begin, at, first[place] + len(self.flat))
        self.size_of = np.insert(self.size_of, at, np.diff(first)[place])
        self.flat = np.concatenate([self.flat, flat])

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """Texts of runs of ids, without the space that encoding puts in front."""
        flat, piece_first = _gather(self.bytes, self.byte_first[ids], self.byte_size[ids])
        whole, bounds = flat.tobytes(), piece_first[first].tolist()
        return [whole[a + (whole[a : a + 1] == b" " and b > a) : b].decode(errors="replace") for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _encoded(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, SLICE):
            ids, first = piece_model(model).encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
            columns = [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(first)), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids"])


def _decoded(model: bytes, lists: pa.Array) -> list[str]:
    first = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(), dtype=np.int64)])
    return piece_model(model).decode(lists.flatten().to_numpy(), first)


def encode_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, its piece ``ids`` and their number ``n_tokens``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Ids equal those of
    the SentencePiece library for the same model, for texts and words of any length. Null and
    empty texts have no pieces. Repeated rows each get a row; a null id stays null.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(MODEL_FILE, tokenizer_dir))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded(model.value, batches), "doc_id long, n_tokens long, ids array<int>"
    )


def decode_pieces(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``text`` of every row's ``ids``, with its ``doc_id``.

    Decoding gives back the encoded text exactly, but for the character U+2581, which the
    model uses for a space. Null and empty lists give an empty text.
    """
    model = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(MODEL_FILE, tokenizer_dir))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _decoded(model.value, batch.column("ids"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encode_pieces`` with ``decoded_sha256``, the digest of the text that the ids decode to,
    in one pass over the documents."""
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(MODEL_FILE, tokenizer_dir))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _encoded(model.value, batches):
            digests = [hashlib.sha256(t.encode()).hexdigest() for t in _decoded(model.value, rows.column("ids"))]
            yield rows.append_column("decoded_sha256", pa.array(digests, pa.string()))

    schema = "doc_id long, n_tokens long, ids array<int>, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and a digest of the text that they decode to."""
    return encode_and_decode(read_documents(spark, data_dir))
