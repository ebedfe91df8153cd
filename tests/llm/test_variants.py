"""Spelling variants against a comparison of all pairs of words. All words are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from marquee.llm import variants

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None)
    return out


def found(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def made_words(pick: random.Random) -> dict[str, int]:
    letters = "aeinorstlßéÿÀ×"
    words = {"".join(pick.choices(letters, k=pick.randint(5, 9))) for _ in range(250)}
    for word in sorted(words)[:200]:
        for _ in range(4):
            at = pick.randrange(len(word))
            words.add(word[:at] + pick.choice(["", pick.choice(letters), word[at] + pick.choice(letters)]) + word[at + 1 :])
            word = pick.choice(sorted(words)) if pick.random() < 0.3 else word
    return {w: pick.choice([3, 4, 5, 8, 17, 40, 90]) for w in sorted(words) if len(w) >= 5}


def test_variants_match_all_pairs(spark):
    counts = made_words(random.Random(4))
    counts |= {"a" * 3000: 9, "a" * 3001: 3, "a" * 2999 + "b": 4, "aaaaa": 3}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found(variants.spelling_variants(table)) == expected_variants(counts)


def test_deeper_subtrees_give_the_same(spark, monkeypatch):
    counts = made_words(random.Random(5))
    monkeypatch.setattr(variants, "SUBTREE_WORDS", 8)
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found(variants.spelling_variants(table)) == expected_variants(counts)


def test_words_are_counted_as_read(spark):
    pick = random.Random(6)
    vocabulary = ["there", "Where", "straße", "Éclair", "naïve", "abc", "x", "house", "mouse", "ça", "über", "a×b÷c", "Ünïcode"]
    texts = [pick.choice([" ", "-", "1", "漢"]).join(pick.choices(vocabulary, k=60)) for _ in range(300)]
    rows = [*((100 + i, t) for i, t in enumerate(texts)), (1, None), (2, ""), (None, "there there there"), (100, texts[0]), (3, "lōng" + "z" * 100_000)]
    expected = Counter()
    for doc_id, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            expected[word if h % 97 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    expected = {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    assert {r["word"]: r["n"] for r in variants.noisy_word_counts(table).collect()} == expected


def test_empty_table(spark):
    assert variants.spelling_variants(variants.noisy_word_counts(spark.createDataFrame([], SCHEMA))).count() == 0
