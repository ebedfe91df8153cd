"""Packed sequences against the token ids of each document. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.vocabulary import MERGE_FILE, read_vocabulary

SCHEMA = "doc_id long, text string, length string, ids string, sequence_id string"


def padding(sizes) -> int:
    return sum(0 if n & (n - 1) == 0 else packing.LENGTH - n for n in sizes)


def check(pieces: list, expected: list[tuple[int | None, list[int]]]) -> list[int]:
    """Every token lies in one piece, and every sequence has no gap; returns their lengths."""
    sequences, documents = {}, {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert p["length"] == len(ids) > 0
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], len(ids)))
        documents.setdefault(p["doc_id"], []).append((p["start"], p["doc_tokens"], ids))
    sizes = []
    for runs in sequences.values():
        runs.sort()
        assert [a for a, _ in runs] == [sum(n for _, n in runs[:i]) for i in range(len(runs))]
        sizes.append(sum(n for _, n in runs))
    assert max(sizes, default=0) <= packing.LENGTH
    whole = {}
    for doc_id, ids in expected:
        whole.setdefault(doc_id, []).append(ids)
    assert documents.keys() == whole.keys()
    for doc_id, texts in whole.items():
        if len(texts) == 1:
            runs = sorted(documents[doc_id])
            assert [i for _, _, ids in runs for i in ids] == texts[0]
            assert all(total == len(texts[0]) for _, total, _ in runs)
            assert [start for start, _, _ in runs] == [sum(len(ids) for _, _, ids in runs[:i]) for i in range(len(runs))]
        else:
            assert sum(len(ids) for _, _, ids in documents[doc_id]) == sum(map(len, texts))
    return sizes


def test_every_token_is_packed_once(spark):
    pick = random.Random(8)
    texts = [" ".join(pick.choices(["plain", "words", "Straße", "漢字", "x1", "😀", "\n\n", "  "], k=pick.randint(1, 900))) for _ in range(150)]
    texts += ["", None, " " * 30_000 + "end", "a" * 50_000, "before <|endoftext|> after", "long text " * 9000]
    rows = [*enumerate(texts), (3, texts[3]), (None, "without an id"), (None, "")]
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    library = Tokenizer.from_str(read_vocabulary(MERGE_FILE).decode())
    expected = [(i, [*library.encode(t or "", add_special_tokens=False).ids, packing.END_OF_TEXT]) for i, t in rows]
    sizes = check(packing.pack_documents(table).collect(), expected)
    assert padding(sizes) < 0.001 * sum(sizes)


def test_runs_of_a_million_characters(spark):
    texts = [" " * 1_000_000, "\n" * 1_000_000, "\t" * 1_000_000, "b" * 1_000_000]
    pieces = packing.pack_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    library = Tokenizer.from_str(read_vocabulary(MERGE_FILE).decode())
    check(pieces, [(i, [*library.encode(t, add_special_tokens=False).ids, 1]) for i, t in enumerate(texts)])


@pytest.mark.parametrize("size", [1100, 2047, 3, 700])
def test_awkward_lengths_leave_little_padding(size):
    packer = packing.Packer(0)
    for i in range(5000):
        packer.add(packing.Piece(i, 0, bytes(4 * size), size))
        assert len(packer.room) <= packing.OPEN_WINDOWS
    packer.finish()
    sizes = [sum(p.length for p in pieces) for _, pieces in packer.closed]
    assert sum(sizes) == 5000 * size and padding(sizes) < 0.005 * sum(sizes)


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
