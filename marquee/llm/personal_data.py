"""Personal data in text: fixed formats, plus boosted trees over high-recall candidates.

Strict formats (e-mail addresses, IP addresses, payment cards, international phone
numbers) are always reported. People also write the same data loosely: ``ann (at)
mail (dot) org``, a phone number without its plus sign, a card number with dots. Loose
patterns propose such spans, overlapping ones included; boosted trees score each one by
its format and the characters around it; and a threshold per kind, set on held-out
candidates so that nearly all accepted ones are right, selects what is added.

The trees learn from the table itself: a bounded sample of the strict spans of each kind,
drawn from all documents, is rewritten into loose forms (to be found) and into look-alikes
such as versions, decimals and numbers with a wrong check digit (to be left alone). Loose
spans that the table already holds are no examples, since nobody has said what they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.boosting import BoostedTrees, fit_trees
from marquee.llm.spans import Cover
from marquee.llm.text import read_documents, with_ids

KINDS = ("email", "ip", "card", "phone")
SAMPLE_SPANS = 1000
MERGERS = 8
PRECISION = 0.99

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
QUAD = re.compile(r"[0-9]++(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE_EMAIL = re.compile(
    r"(?<![\w.%+-])([\w.%+-]++)( ?[(\[{<] ?at ?[)\]}>] ?| at |@)[\w-]++"
    r"(?:(?: ?[(\[{<] ?dot ?[)\]}>] ?| (dot) |\.)[\w-]++)+",
    re.I | re.A,
)
LOOSE_QUAD = re.compile(r"(?<![0-9])[0-9]{1,4}(?:(?: ?[.:,-] ?)[0-9]{1,4}){3,}+(?![0-9])")
LOOSE_NUMBER = re.compile(r"(?<![0-9])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+(?![0-9])")
NAME_MARK = re.compile(r"[0-9._%+-]")  # what account names have and ordinary words do not

Span = tuple[int, int, int]  # kind, start, end
Example = tuple[int, str, str, str]  # kind, text before, strict span, text after
EXAMPLE = pa.schema([("kind", pa.int32()), ("before", pa.string()), ("piece", pa.string()), ("after", pa.string())])


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses found from each ``@`` outwards, which takes linear time in any text."""
    free, at = 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            start = at
            while start > free and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                yield 0, start, domain.end()
                free = domain.end()
        at = text.find("@", max(at + 1, free))


def strict_spans(text: str) -> list[Span]:
    """Spans of the fixed formats, by kind and then start."""
    spans = list(_emails(text))
    if DIGIT.search(text) is None:
        return spans
    for m in QUAD.finditer(text):
        if m[1] and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            spans.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(map(m[0].count, "0123456789")) <= 15:
                spans.append((3, m.start(), m.end()))
    return spans


def loose_spans(text: str) -> list[Span]:
    """Candidates of every kind; they may overlap each other and the strict spans.

    In "dinner at mario.com" nothing tells an address from a sentence, so a bare "at" needs
    a spelled-out "dot" or an account name's digit or mark."""
    spans = [
        (0, m.start(), m.end())
        for m in LOOSE_EMAIL.finditer(text)
        if m[2].lower() != " at " or m[3] or NAME_MARK.search(m[1])
    ]
    if DIGIT.search(text):
        spans += [(1, m.start(), m.end()) for m in LOOSE_QUAD.finditer(text)]
        for m in LOOSE_NUMBER.finditer(text):
            digits = sum(map(m[0].count, "0123456789"))
            spans.append((2 if digits >= 13 else 3, m.start(), m.end()))
    return spans


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and the characters next to it, as numbers."""
    kind, start, end = span
    piece = text[start:end]
    groups = re.findall(r"[0-9]+", piece)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    before, after = text[max(0, start - 12) : start], text[end : end + 4]
    marks = re.findall(r"[^0-9A-Za-z]+", piece)
    return [
        kind,
        len(digits),
        len(groups),
        max(sizes),
        min(sizes),
        sizes[0],
        sizes[-1],
        len(set(marks)),
        piece.startswith("+") or digits.startswith("00"),
        "(" in piece,
        "." in piece,
        ":" in piece or "," in piece,
        len(digits) >= 13 and _luhn(digits),
        max((int(g[:9]) for g in groups), default=0) <= 255,
        len(set(digits)),
        bool(re.search(r"\bdot\b", piece, re.I)),
        bool(re.search(r"[(\[{<] ?(?:at|dot)", piece, re.I)) + ("@" in piece),
        sum(c.isalpha() for c in piece),
        before[-1:].isalnum() or after[:1].isalnum(),
        before[-1:] in ("=", "#", "$", "/", ".", "_", "v"),
        bool(re.search(r"[a-z] $", before)),
        after[:1] in ("%", ".", ":", "/", "-", "_") and after[1:2].isalnum(),
        NAME_MARK.search(piece.split(" ")[0]) is not None,
        piece[-2:].isalpha(),
    ]


def _rewrites(kind: int, before: str, piece: str, pick: np.random.Generator) -> list[tuple[str, bool]]:
    """Loose forms of a strict span (True) and look-alikes that are not personal data. A word
    that stands ``before`` it in the text takes the place of a name."""
    digits = re.sub(r"[^0-9]", "", piece)
    if kind == 0:
        name, _, host = piece.partition("@")
        spoken = host.replace(".", " dot ")
        word = (re.findall("[A-Za-z]+", before) or ["look"])[-1]
        letters, site = re.sub("[0-9]", "", name) or "ann", re.sub("[0-9]", "", host)
        return [
            (f"{name} (at) {host}", True),
            (f"{name}[at]{host.replace('.', '[dot]')}", True),
            (f"{name} at {spoken}", True),
            (f"{name} (at) {host.replace('.', ' (dot) ')}", True),
            (f"{name} at {host}", True),
            (f"{letters} (at) {site}", True),
            (f"{letters} [at] {site.replace('.', ' [dot] ')}", True),
            (f"{word} at {spoken}", False),
            (f"{name} at {pick.integers(1, 13)}.{pick.integers(10, 60)}", False),
            (f"look at {spoken.split()[0]} dot", False),
            (f"{host.split('.')[0]} dot {name}", False),
        ]
    if kind == 1:
        parts = piece.split(".")
        big = [str(int(p[-3:]) + 256) for p in parts]
        return [
            (" . ".join(parts), True),
            ("-".join(parts), True),
            (".".join(big), False),
            (f"{parts[0]}.{parts[1]}.{parts[2]}.{parts[3]}.{parts[0]}", False),
            (", ".join(parts), False),
            (f"{parts[0]}:{parts[1]}:{parts[2]}:{parts[3]}", False),
        ]
    if kind == 2:
        fours = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        wrong = digits[:-1] + str((int(digits[-1]) + int(pick.integers(1, 10))) % 10)
        return [
            (".".join(fours), True),
            ("/".join(fours), True),
            (wrong, False),
            (".".join(wrong[i : i + 4] for i in range(0, len(wrong), 4)), False),
            (f"{digits[:8]}.{digits[8:]}", False),
        ]
    local = digits[-10:]
    year = 1900 + int(pick.integers(0, 140))
    return [
        (f"({local[:3]}) {local[3:6]}-{local[6:]}", True),
        (f"1-{local[:3]}-{local[3:6]}-{local[6:]}", True),
        (f"00{digits[: len(digits) - 10]} {local[:3]} {local[3:6]} {local[6:]}", True),
        (f"{year}-{int(pick.integers(1, 13)):02d}-{int(pick.integers(1, 29)):02d}", False),
        (f"{year}-{year + 5}", False),
        (local, False),
        (f"{local[:6]}.{local[6:]}", False),
        (f"978-{local[0]}-{local[1:3]}-{local[3:9]}-{local[9:]}", False),
    ]


@dataclass
class SpanModel:
    """Trees and, per kind, the lowest score that is accepted."""

    trees: BoostedTrees
    threshold: tuple[float, ...]

    def accepted(self, text: str, taken: list[Span]) -> list[Span]:
        """Candidates worth adding: the best-scored first, none overlapping another one
        or a span in ``taken``."""
        cover = Cover(s[1:] for s in taken)
        free = [s for s in loose_spans(text) if not cover.overlaps(*s[1:])]
        if not free:
            return []
        scores = self.trees.score(np.array([features(text, s) for s in free], dtype=float))
        ranked = sorted((-score, span) for score, span in zip(scores, free) if score >= self.threshold[span[0]])
        return [span for _, span in ranked if cover.add(*span[1:])]


def examples(text: str) -> Iterator[Example]:
    """The strict spans of a text with the characters around them."""
    for kind, start, end in strict_spans(text):
        yield kind, text[max(0, start - 20) : start], text[start:end], text[end : end + 20]


def drawn(found: Iterable[Example], limit: int) -> list[Example]:
    """At most ``limit`` different examples of each kind, those with the lowest hashes."""
    kinds: list[dict[bytes, Example]] = [{} for _ in KINDS]
    for example in found:
        own = kinds[example[0]]
        own[hashlib.blake2b("\0".join(example[1:]).encode(), digest_size=8).digest()] = example
        if len(own) > 4 * limit:
            kinds[example[0]] = dict(sorted(own.items())[:limit])
    return [example for own in kinds for _, example in sorted(own.items())[:limit]]


def sample_examples(docs: DataFrame, limit: int) -> list[Example]:
    """``drawn`` over the texts of a whole table."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (t for batch in batches for t in batch.column("text").to_pylist() if t)
        yield _as_batch(drawn((e for t in texts for e in examples(t)), limit))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _as_batch(drawn((tuple(r.values()) for batch in batches for r in batch.to_pylist()), limit))

    schema = "kind int, before string, piece string, after string"
    merged = docs.select("text").mapInArrow(draw, schema).repartition(MERGERS).mapInArrow(merge, schema)
    return drawn(map(tuple, merged.collect()), limit)


def _as_batch(found: list[Example]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(EXAMPLE.names, e)) for e in found], schema=EXAMPLE)


def fit_span_model(texts: list[str]) -> SpanModel | None:
    """Fit trees on rewritten strict spans of ``texts``; None when they hold none."""
    return fit_on_examples([e for text in texts for e in examples(text)])


def fit_on_examples(sample: list[Example]) -> SpanModel | None:
    """Fit trees on loose forms and look-alikes of strict spans; None without any."""
    pick = np.random.default_rng(7)
    rows, labels = [], []
    for kind, before, strict, after in sample:
        for piece, private in _rewrites(kind, before, strict, pick):
            changed = before + piece + after
            place = Cover([(len(before), len(before) + len(piece))])
            for span in loose_spans(changed):
                if place.overlaps(*span[1:]) and (not private or span[0] == kind):
                    rows.append(features(changed, span))
                    labels.append(private)
    x, y = np.array(rows, dtype=float), np.array(labels, dtype=float)
    if not y.any():
        return None
    held_out = pick.random(len(y)) < 0.3
    trees = fit_trees(x[~held_out], y[~held_out])
    scores = trees.score(x)
    return SpanModel(trees, tuple(_threshold(scores, y, held_out & (x[:, 0] == k)) for k in range(len(KINDS))))


def _threshold(scores: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> float:
    """The lowest score above which held-out candidates reach the wanted precision."""
    order = np.argsort(-scores[rows], kind="stable")
    if not len(order):
        return 2.0
    precision = np.cumsum(labels[rows][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(precision >= PRECISION)
    return max(0.5, float(scores[rows][order][good[-1]])) if len(good) else 2.0


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, sample_spans: int = SAMPLE_SPANS) -> DataFrame:
    """One row per document: strict spans counted and hashed, and all spans listed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Spans are
    ``kind:start:end`` in characters, end exclusive, by kind and then start. The trees
    are fitted on at most ``sample_spans`` strict spans of each kind, drawn from the whole
    table; every document is then searched whole. Null and empty texts have no spans. Repeated
    rows each get a row; a null id stays null.
    """
    docs = docs.select("doc_id", "text")
    model = fit_on_examples(sample_examples(docs, sample_spans))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in filter(len, batches):
            rows = []
            for text in batch.column("text").to_pylist():
                base = strict_spans(text or "")
                found = sorted(base + (model.accepted(text, base) if model and text else []))
                counts = {f"n_{name}": sum(s[0] == k for s in base) for k, name in enumerate(KINDS)}
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                rows.append(counts | {"base_sha256": digest, "spans": _joined(found)})
            yield with_ids(batch, rows)

    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return docs.mapInArrow(search, schema)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(read_documents(spark, data_dir))
