"""Credentials in text: fixed formats, plus random strings found by token efficiency.

Assignments to names such as ``password``, access keys and long hexadecimal strings are
always reported. Other credentials are random strings, which a byte-pair vocabulary
cannot compress: words and names cost about one token per three to five characters,
random letters and digits one per one to two. Strings below a threshold of characters
per token are reported as ``random``, unless they have the form of a known digest or
identifier (checksums, UUIDs, plain numbers, dates).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.spans import Cover
from marquee.llm.text import read_documents, with_ids
from marquee.llm.vocabulary import RANK_FILE, rank_encoder, read_vocabulary

KINDS = ("assign", "access", "hex", "random")
CHARS_PER_TOKEN = 1.9
MARK = "[secret]"

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
IDENTIFIER = re.compile(
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"  # UUID
    r"|[0-9+/_=-]+"  # numbers, dates, rules
)
# Names of words joined by marks, which cost no more than the words with spaces between them.
NAME = re.compile(r"(?:[A-Za-z]+[0-9]{0,4}[+/_=-]+)+[A-Za-z]*[0-9]*")
MARKS = re.compile(r"[+/_=-]+")
DIGEST_SIZES = {32, 40, 56, 64, 96, 128}

Span = tuple[int, int, int]  # start, kind, end


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed formats, by start and then kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def random_spans(text: str, taken: list[Span], n_tokens: Callable[[str], int]) -> list[Span]:
    """Strings outside ``taken`` with few characters per token."""
    found, cover = [], None
    for m in CANDIDATE.finditer(text):
        piece = m[0]
        if IDENTIFIER.fullmatch(piece) or (len(piece) in DIGEST_SIZES and DIGEST.fullmatch(piece)):
            continue
        cover = cover or Cover((a, b) for a, _, b in taken)
        if NAME.fullmatch(piece):
            piece = MARKS.sub(" ", piece)
        if not cover.overlaps(*m.span()) and len(piece) < CHARS_PER_TOKEN * n_tokens(piece):
            found.append((m.start(), 3, m.end()))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def _scanner(docs: DataFrame, tokenizer_dir: str | None) -> Callable[[str | None], tuple[list[Span], list[Span]]]:
    """A function from a text to its fixed spans and all its spans."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(RANK_FILE, tokenizer_dir))

    def scan(text: str | None) -> tuple[list[Span], list[Span]]:
        encoder = rank_encoder(ranks.value)
        base = fixed_spans(text or "")
        return base, sorted(base + random_spans(text or "", base, lambda s: len(encoder.encode_ordinary(s))))

    return scan


def find_secrets(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: fixed-format spans counted and hashed, and all spans listed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Spans are
    ``kind:start:end`` in characters, end exclusive, by start and then kind. Null and
    empty texts have no spans. Repeated rows each get a row; a null id stays null.
    """
    scan = _scanner(docs, tokenizer_dir)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for text in batch.column("text").to_pylist():
                base, found = scan(text)
                counts = {f"n_{KINDS[k]}": sum(s[1] == k for s in base) for k in range(3)}
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                rows.append(counts | {"base_sha256": digest, "spans": _joined(found)})
            yield with_ids(batch, rows)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def redact_secrets(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; all columns and
    rows stay, and null texts stay null."""
    scan = _scanner(docs, tokenizer_dir)

    def clean(text: str | None) -> str | None:
        found = scan(text)[1] if text else []
        return Cover((a, b) for a, _, b in found).replaced(text, MARK) if found else text

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(rewrite, docs.schema)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return find_secrets(read_documents(spark, data_dir))
