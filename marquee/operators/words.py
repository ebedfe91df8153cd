"""Word counts over text lines.

Lines are lower-cased with Unicode rules, then split at every run of characters other
than ASCII letters, digits and ``_``, so accented and non-Latin letters always split
words. Counting is an explode and a grouped count, combined partially before the
shuffle, so a very frequent word moves one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


NON_WORD = "[^a-zA-Z0-9_]+"


def tokens(line: Column) -> Column:
    """Non-empty tokens of a line."""
    return F.filter(F.split(F.lower(line), NON_WORD), lambda t: F.length(t) > 0)


def tokens_compat(line: Column) -> Column:
    """Tokens as the original topology splits them: only empty tokens at the end of a
    line are dropped, so a leading delimiter or an empty line yields ``""``."""
    lowered = F.lower(line)
    stripped = F.regexp_replace(lowered, NON_WORD + r"\z", "")
    only_delims = (F.length(stripped) == 0) & (F.length(lowered) > 0)
    return F.when(only_delims, F.array().cast("array<string>")).otherwise(F.split(stripped, NON_WORD))


def count_words(lines: DataFrame, compat: bool = False) -> DataFrame:
    """Occurrences of every token over the lines' ``value``."""
    split = tokens_compat if compat else tokens
    words = lines.filter(F.col("value").isNotNull()).select(F.explode(split(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def heavy_hitters(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Words whose count is at least ``support`` of all tokens, with their counts.

    The counts come from the same single grouped pass as ``count_words`` and are exact,
    which meets any error bound an approximate sketch would be held to; the total is a
    scalar subquery over the same counts, so no row is broadcast or cross-joined.
    """
    counts = count_words(lines)
    total = counts.select(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total * F.lit(support)).select(
        "word", F.col("count").cast("double").alias("count_estimate")
    )
