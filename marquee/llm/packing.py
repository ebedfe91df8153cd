"""Pack documents into training sequences of one length, with almost no padding.

Every task keeps a fixed number of windows open and puts each document into the one that
it fills best. A document that fits nowhere closes the fullest window, after filling a
larger gap in it with its own first tokens. What is still open at the end of a task is
packed once more together with that of other tasks, and only the very last window of such
a group is short: it is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import stored
from marquee.llm.text import read_documents, text_slices
from marquee.llm.vocabulary import TokenFiles

LENGTH = 2048
OPEN_WINDOWS = 64
LARGEST_GAP = 8
GROUP_TOKENS = 1 << 22
END_OF_TEXT = 1

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
MERGED = 1 << 62  # ids of sequences made of what the first tasks left open


class Piece(NamedTuple):
    """A run of one document's ids, as little-endian 32-bit numbers."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


class Packer:
    """The open windows of one task, and the sequences closed since the last ``take``."""

    def __init__(self, first_id: int, length: int = LENGTH, open_windows: int = OPEN_WINDOWS):
        self.next_id, self.length, self.most = first_id, length, open_windows
        self.room: list[tuple[int, int]] = []  # free places and id of every open window, in order
        self.windows: dict[int, list[Piece]] = {}
        self.closed: list[tuple[int, list[Piece]]] = []

    def _new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def add(self, piece: Piece) -> None:
        while piece.length >= self.length:
            whole, piece = piece.cut(self.length)
            self.closed.append((self._new_id(), [whole]))
        while piece.length:
            at = bisect_left(self.room, (piece.length, -1))
            if at < len(self.room):
                free, window = self.room.pop(at)
            elif len(self.room) < self.most:
                free, window = self.length, self._new_id()
                self.windows[window] = []
            else:
                free, window = self.room.pop(0)
                if free > LARGEST_GAP:
                    head, piece = piece.cut(free)
                    self.windows[window].append(head)
                self.closed.append((window, self.windows.pop(window)))
                continue
            self.windows[window].append(piece)
            if free > piece.length:
                insort(self.room, (free - piece.length, window))
            else:
                self.closed.append((window, self.windows.pop(window)))
            return

    def finish(self) -> None:
        """Close all windows: their pieces in a row, the fullest first, are cut at every full
        length, and the rest at powers of two."""
        rest = [piece for _, window in self.room for piece in self.windows[window]]
        left = sum(piece.length for piece in rest)
        self.room, self.windows = [], {}
        while left:
            size = min(self.length, 1 << (left.bit_length() - 1)) if left < self.length else self.length
            filled, row = 0, []
            while filled < size:
                piece = rest.pop(0)
                if piece.length > size - filled:
                    piece, after = piece.cut(size - filled)
                    rest.insert(0, after)
                row.append(piece)
                filled += piece.length
            self.closed.append((self._new_id(), row))
            left -= size

    def take(self) -> pa.RecordBatch:
        closed, self.closed = self.closed, []
        return _rows(closed)


def _rows(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    columns: list[list] = [[] for _ in names]
    for sequence, pieces in sequences:
        offset = 0
        for piece in pieces:
            values = (piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, sequence, offset)
            for column, value in zip(columns, values):
                column.append(value)
            offset += piece.length
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def pack_documents(
    docs: DataFrame, length: int = LENGTH, open_windows: int = OPEN_WINDOWS, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``length`` tokens.

    Each row is a run of one document's token ``ids`` (little-endian 32-bit numbers, as
    ``numpy.frombuffer(ids, "<u4")`` reads them) with its ``start`` in the document of
    ``doc_tokens`` tokens and its ``offset`` in the sequence ``sequence_id``. A document's
    tokens are those of its text and one that ends it, so null and empty texts give one
    token. Texts longer than a sequence fill whole ones. Repeated rows are packed each for
    itself, a null id stays null, and other columns are ignored. An empty table gives no
    sequence.
    """
    files = docs.sparkSession.sparkContext.broadcast(TokenFiles.read(tokenizer_dir))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 32, length, open_windows)
        encode = files.value.encode
        for batch in batches:
            for part in text_slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array([*encode(text), END_OF_TEXT], dtype="<u4")
                    packer.add(Piece(doc_id, 0, ids.tobytes(), len(ids)))
                yield _marked(packer.take(), False)
        yield _marked(_rows(list(packer.windows.items())), True)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(MERGED + (TaskContext.get().partitionId() << 32), length, open_windows)
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in Piece._fields)):
                packer.add(Piece(*row))
            yield packer.take()
        packer.finish()
        yield packer.take()

    pieces = stored(docs.select("doc_id", "text").mapInArrow(pack, f"{PIECES}, is_open boolean"), "pieces")
    left = pieces.filter("is_open").drop("is_open")
    groups = math.ceil((left.agg(F.sum("length")).first()[0] or 1) / GROUP_TOKENS)
    left = left.repartition(groups, "sequence_id").sortWithinPartitions("sequence_id", "offset")
    return pieces.filter("not is_open").drop("is_open").unionByName(left.mapInArrow(merge, PIECES))


def _marked(rows: pa.RecordBatch, is_open: bool) -> pa.RecordBatch:
    return rows.append_column("is_open", pa.array(np.full(rows.num_rows, is_open)))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    pieces = pack_documents(read_documents(spark, data_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
