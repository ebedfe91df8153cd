"""Near copies found through the bands of their MinHash fingerprints.

A fingerprint is cut into bands of a few values. Texts that share four fifths of their
shingles agree in at least one of 32 bands of four values in all but one of ten million
cases; texts with little in common hardly ever do. Spark joins the documents on their
bands, and each candidate pair is verified on its whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.fingerprints import PERMUTATIONS, SHINGLE, keyed_fingerprints, signatures
from marquee.llm.overlap_join import POSTING, distinct_sets, groups_in_lists, lowest_ids, name_sets
from marquee.llm.store import stored
from marquee.llm.text import mix, read_documents, text_slices
from marquee.session import checked_broadcast

PERCENT = 80
BAND = 4
BANDS = PERMUTATIONS // BAND


def _bands(n: int):
    """A row per different shingle set and band of its fingerprint."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            for part in text_slices(batch):
                grams, first, names = distinct_sets(part.column("text"), n)
                _, once = np.unique(names, return_index=True)
                once = once[names[once] != 0]
                # Four 16-bit values make one 64-bit number.
                tokens = mix(mix(signatures(grams, first)[once].view(">u8").astype(np.uint64)) + place)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(tokens.ravel().view(np.int64)),
                        pa.array(np.repeat(names[once], BANDS)),
                        pa.array(np.repeat(np.diff(first)[once], BANDS).astype(np.int32)),
                    ],
                    names=["token", "name", "n"],
                )

    return cut


def near_copies(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, its number of distinct shingles ``n_shingles``, and
    ``component_id``, the smallest id among the near copies that lead to one another.

    Near copies share at least ``percent`` per cent of all their shingles; letters A-Z
    count as lower case. Null texts and texts without words resemble nothing. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored.
    """
    return lowest_ids(_members(docs, shingle, percent))


def _members(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Every document with its component, as ``groups_in_lists`` returns them."""
    docs = docs.select("doc_id", "text")
    postings = docs.select("text").mapInArrow(_bands(shingle), POSTING)
    return groups_in_lists(docs, name_sets(docs, shingle), postings, shingle, percent)


def fingerprints_with_copies(docs: DataFrame) -> DataFrame:
    """``fingerprint_documents`` with the ``component_id`` that ``near_copies`` finds."""
    found = keyed_fingerprints(docs)
    copies = lowest_ids(_members(docs, SHINGLE, PERCENT), "text_key").filter("NOT doc_id <=> component_id")
    copies = stored(copies.select(F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key"), "component_id").distinct(), "copies")
    same = found["doc_id"].eqNullSafe(copies["copy_id"]) & (found["text_key"] == copies["copy_key"])
    joined = found.join(checked_broadcast(copies), same, "left")
    component = F.coalesce("component_id", "doc_id").alias("component_id")
    return joined.select(*(c for c in found.columns if c != "text_key"), component)


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and its near copies."""
    return fingerprints_with_copies(read_documents(spark, data_dir))
