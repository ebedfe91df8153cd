"""From raw documents to encoded training data, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that the next stage
reads from Parquet. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.mixing import mixed_documents
from marquee.llm.overlap_join import one_of_each
from marquee.llm.pieces import encode_pieces
from marquee.llm.repetition import kept_documents
from marquee.llm.secret_scan import redact_secrets
from marquee.llm.store import stored
from marquee.llm.text import read_documents


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return kept_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share four fifths of their five-word runs."""
    return one_of_each(docs, shingle=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced and ``n_chars`` brought up to date."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(docs)


STAGES = [
    ("quality", drop_repetitive),
    ("near copies", drop_near_copies),
    ("secrets", redact),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded documents after all stages."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
