"""Rankings kept current while a stream runs.

Each batch publishes its ranking under its batch id; the latest batch holds the current one.

A count only grows. A key outside the top ``n`` can therefore enter it only in a batch that
changes the key, and ``growing_ranking_stream`` makes the next ranking from the one before and
the changed keys. An average can also fall and let any other key move up, so ``ranking_stream``
ranks the whole running aggregate, one row per movie, after every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.movies import latest_by_key
from marquee.operators.rankings import ranked
from marquee.sources.storage import ensure_dir
from marquee.streaming import runner


def ranking_stream(
    spark: SparkSession,
    aggregate: DataFrame,
    rank: Callable[[DataFrame], DataFrame],
    out_path: str,
    checkpoint: str,
    interval: str | None = None,
):
    """Republish ``rank(aggregate)`` after every micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        rank(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_path}/batch_id={batch_id}"
        )

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(publish)
    return runner.run(writer, checkpoint, interval)


def next_ranking(changed: DataFrame, last: DataFrame | None, key: str, order: list[Column], n: int) -> DataFrame:
    """The top ``n`` after a batch, from the ``last`` top ``n`` and the keys the batch changed.

    Only the best ``n`` changed keys matter: where an old row is out of date and its new one is
    not among them, they all stand before both."""
    rows = changed.orderBy(*order).limit(n)
    if last is not None:
        old = last.select(*changed.columns, F.lit(0).alias("_new"))
        rows = latest_by_key(rows.withColumn("_new", F.lit(1)).unionByName(old), key, "_new")
    return ranked(rows, order, n).select("rank", *changed.columns)


def growing_ranking_stream(
    spark: SparkSession,
    aggregate: DataFrame,
    key: str,
    order: list[Column],
    n: int,
    out_path: str,
    checkpoint: str,
    interval: str | None = None,
):
    """Republish the first ``n`` rows of ``aggregate`` in ``order`` after every micro-batch.

    ``aggregate`` has one row per ``key``, and a row only ever moves up in ``order``. A batch
    that is run again starts from the same earlier ranking and publishes the same one."""

    def publish(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        last = session.read.parquet(f"{out_path}/batch_id={batch_id - 1}") if batch_id else None
        ranking = next_ranking(changed, last, key, order, n)
        ranking.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return runner.run(aggregate.writeStream.outputMode("update").foreachBatch(publish), checkpoint, interval)


def current_ranking(spark: SparkSession, out_path: str) -> DataFrame:
    """The ranking published by the latest batch."""
    published = spark.read.parquet(ensure_dir(spark, out_path))
    latest = published.select(F.max("batch_id")).scalar()
    return published.filter(F.col("batch_id") == latest).drop("batch_id")
