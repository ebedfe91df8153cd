"""Exact token counts of a collection for every context limit, from one histogram.

Documents are encoded once and counted by encoded length. Running sums over that
histogram then answer, for each length taken as a limit: how many documents fit, how
many tokens they hold, and how many tokens remain when longer documents are truncated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.store import stored
from marquee.llm.text import read_documents
from marquee.llm.vocabulary import TokenFiles

BLOCK = 4096


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``n_tokens`` of every row's ``text``, however long; null and empty texts have none.
    Repeated rows each get a row, and other columns are ignored."""
    files = docs.sparkSession.sparkContext.broadcast(TokenFiles.read(tokenizer_dir))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = files.value.encode
        for frame in frames:
            yield pd.DataFrame({"n_tokens": [len(encode(text or "")) for text in frame["text"]]})

    return docs.select("text").mapInPandas(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, with what holds when it is the context limit.

    ``documents`` have exactly that length; ``documents_within`` and ``tokens_within``
    count those that fit; ``quantile`` is their share of all documents; and
    ``truncated_tokens`` is the total when every document is cut at the limit. Sums run
    within blocks of lengths and over the blocks' totals, so that no task holds more than
    one block. An empty table gives an empty histogram.
    """
    block = F.floor(F.col("n_tokens") / BLOCK)
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    counts = stored(counts, "lengths").withColumn("block", block)  # texts are encoded once
    tokens = F.col("n_tokens") * F.col("documents")
    totals = counts.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum(tokens).alias("block_tokens"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = totals.select(
        "block",
        F.coalesce(F.sum("block_documents").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0)).alias("tokens_before"),
        F.sum("block_documents").over(everything).alias("all_documents"),
    )
    upto = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = F.col("documents_before") + F.sum("documents").over(upto)
    return (
        counts.join(totals, "block")
        .withColumn("documents_within", within)
        .withColumn("tokens_within", F.col("tokens_before") + F.sum(tokens).over(upto))
        .select(
            "n_tokens",
            "documents",
            "documents_within",
            "tokens_within",
            (F.col("documents_within") / F.col("all_documents")).alias("quantile"),
            (
                F.col("tokens_within") + F.col("n_tokens") * (F.col("all_documents") - F.col("documents_within"))
            ).alias("truncated_tokens"),
        )
    )


def token_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document and token totals for every context limit."""
    return length_histogram(token_counts(read_documents(spark, data_dir)))
