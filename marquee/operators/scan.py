"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A window partitioned by a key alone puts every row of a hot key (say, the most rated
movie) into one task. These helpers split each key's rows into chunks that are
contiguous in the scan order (for example ``offset // 2**20``), run the window per
(key, chunk), and carry what the earlier chunks contribute through a small table of
per-chunk totals, read off the last row of each chunk. The rows of one window
partition are then bounded by the chunk size, the input is shuffled once, and the
carried totals join back on the same (key, chunk) partitioning.

Keys must not be null; callers drop rows without a key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _as_list(x: str | list[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with a key and a chunk. Stating this once, before the window, keeps both
    uses of the windowed rows identical, so they share one shuffle."""
    cond = F.col(_CHUNK).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def running_by_key(
    df: DataFrame,
    key: str | list[str],
    order: str | list[str],
    chunk: Column,
    count_as: str | None = None,
    sums: dict[str, Column] | None = None,
    last_non_null: dict[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative aggregates over each key's rows in ``order``, current row included.

    ``count_as`` names a running row count; ``sums`` maps output names to values to
    sum; ``last_non_null`` maps output names to values whose latest non-null value so
    far is carried forward. ``chunk`` must not decrease along ``order`` within a key.
    """
    keys, orders = _as_list(key), _as_list(order)
    sums, last_non_null = sums or {}, last_non_null or {}
    base = _keyed(df.withColumn(_CHUNK, chunk), keys)
    for name, value in {**sums, **last_non_null}.items():
        base = base.withColumn(f"_v_{name}", value)

    w1 = Window.partitionBy(*keys, _CHUNK).orderBy(*orders)
    running = w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = base.withColumn("_c1", F.count(F.lit(1)).over(running))
    for name in sums:
        inner = inner.withColumn(f"_s1_{name}", F.sum(f"_v_{name}").over(running))
    for name in last_non_null:
        inner = inner.withColumn(f"_l1_{name}", F.last(f"_v_{name}", ignorenulls=True).over(running))
    inner = inner.withColumn("_last_in_chunk", F.lead(F.lit(1)).over(w1).isNull())

    # The last row of a chunk holds the chunk's totals; prefix them over earlier chunks.
    w2 = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.col(k) for k in keys] + [F.col(_CHUNK), F.sum("_c1").over(w2).alias("_cb")]
    carried += [F.sum(f"_s1_{n}").over(w2).alias(f"_sb_{n}") for n in sums]
    carried += [F.last(f"_l1_{n}", ignorenulls=True).over(w2).alias(f"_lb_{n}") for n in last_non_null]
    chunks = inner.filter(F.col("_last_in_chunk")).select(*carried)
    out = inner.join(chunks, [*keys, _CHUNK], "left")

    if count_as:
        out = out.withColumn(count_as, F.coalesce(F.col("_cb"), F.lit(0)) + F.col("_c1"))
    for name in sums:
        out = out.withColumn(name, F.coalesce(F.col(f"_sb_{name}"), F.lit(0)) + F.col(f"_s1_{name}"))
    for name in last_non_null:
        out = out.withColumn(name, F.coalesce(F.col(f"_l1_{name}"), F.col(f"_lb_{name}")))
    wanted = set(df.columns) | set(sums) | set(last_non_null) | ({count_as} if count_as else set())
    return out.drop(*[c for c in out.columns if c not in wanted])


def next_value_by_key(df: DataFrame, key: str, order: str, value: str, alias: str, chunk: int) -> DataFrame:
    """Add ``alias`` = ``value`` of the next row of the same key in ``order`` (null for
    the last row), with rows chunked by ``order // chunk``."""
    base = _keyed(df.withColumn(_CHUNK, F.floor(F.col(order) / F.lit(chunk))), [key])
    w1 = Window.partitionBy(key, _CHUNK).orderBy(order)
    inner = base.withColumn("_next", F.lead(F.struct(F.col(value).alias("v"))).over(w1)).withColumn(
        "_first_in_chunk", F.lag(F.lit(1)).over(w1).isNull()
    )
    w2 = Window.partitionBy(key).orderBy(_CHUNK)
    firsts = inner.filter(F.col("_first_in_chunk")).select(key, _CHUNK, F.col(value).alias("_first"))
    following = firsts.select(key, _CHUNK, F.lead("_first").over(w2).alias("_next_chunk_first"))
    joined = inner.join(following, [key, _CHUNK], "left")
    out = joined.withColumn(
        alias, F.when(F.col("_next").isNotNull(), F.col("_next.v")).otherwise(F.col("_next_chunk_first"))
    )
    return out.drop("_next", "_next_chunk_first", "_first_in_chunk", _CHUNK)
