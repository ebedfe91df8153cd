"""DataFrame → DataFrame operators over the movie and rating records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Parsed(NamedTuple):
    """Accepted rows and quarantined rejects of one parse, both lazy views of one scan."""

    rows: DataFrame
    rejects: DataFrame


def where_packed(df: DataFrame, ok: Column, cols: list) -> DataFrame:
    """The rows where ``ok`` holds, projected to ``cols``, with each row parsed once.

    The columns are packed in a struct and emitted through ``inline`` of a zero- or
    one-element array instead of a filter. A filter on parsed columns would be pushed
    below an exchange (such as the spread of an unsplittable input) as a second copy of
    the whole parse; here there is no filter to push, so the parse runs once, after the
    exchange, on every core.
    """
    packed = df.select(F.struct(*cols).alias("_row"), F.coalesce(ok, F.lit(False)).alias("_ok"))
    return packed.select(F.inline(F.when(F.col("_ok"), F.array(F.col("_row")))))


def split_parsed(parsed: DataFrame, ok: str, keep: list, out: list, reject_cols: tuple = ("offset", "value")) -> Parsed:
    """Accepted rows (``keep`` and ``out`` columns) and rejects of an annotated parse."""
    rows = where_packed(parsed, F.col(ok), [*keep, *out])
    rejects = where_packed(parsed, ~F.coalesce(F.col(ok), F.lit(False)), list(reject_cols))
    return Parsed(rows, rejects)
