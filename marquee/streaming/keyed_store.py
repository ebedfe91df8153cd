"""A keyed table kept as a log of upsert batches.

Each micro-batch writes its rows into its own ``batch_id=<n>`` folder (overwriting it,
so a replayed batch changes nothing). The current table is the latest write per key by
``(batch_id, order)``. Every ``snapshot_every`` batches the current table is also
written as a snapshot under ``_snapshots/upto=<n>``; reading the table then costs the
latest snapshot plus the batches after it, however long the log grows. Batches only
append, so a write never rewrites the whole table, and readers that open the table
after a batch commits see that batch completely.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.movies import latest_by_key
from marquee.sources.storage import ensure_dir


class KeyedLog:
    def __init__(
        self,
        path: str,
        schema: str,
        key: str,
        order: str,
        deleted: str | None = None,
        batch_first: bool = True,
        snapshot_every: int = 100,
    ):
        """``schema`` is the DDL of the rows without ``batch_id``; ``order`` breaks
        ties within a batch (or alone decides, with ``batch_first=False``);
        ``deleted`` names a boolean column marking deletions. Snapshots suit tables of
        bounded size that are read while streaming (a catalog, a summary per movie);
        ``snapshot_every=0`` turns them off for logs that grow with the data."""
        self.path = path
        self.schema = schema
        self.key = key
        self.order = order
        self.deleted = deleted
        self.batch_first = batch_first
        self.snapshot_every = snapshot_every
        self.names = [part.strip().split(" ")[0].strip("`") for part in schema.split(",")]

    @property
    def snapshots(self) -> str:
        return os.path.join(self.path, "_snapshots")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.names).write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            spark = rows.sparkSession
            latest = self._latest(spark, upto=batch_id)
            latest.write.mode("overwrite").parquet(os.path.join(self.snapshots, f"upto={batch_id}"))

    def log(self, spark: SparkSession) -> DataFrame:
        ensure_dir(spark, self.path)
        return spark.read.schema(f"{self.schema}, batch_id BIGINT").parquet(self.path)

    def _snapshot(self, spark: SparkSession, upto: int | None) -> tuple[DataFrame | None, int]:
        try:
            snaps = spark.read.schema(f"{self.schema}, batch_id BIGINT, upto BIGINT").parquet(self.snapshots)
            bound = snaps if upto is None else snaps.filter(F.col("upto") < upto)
            last = bound.select(F.max("upto")).first()[0]
        except AnalysisException:
            return None, -1
        if last is None:
            return None, -1
        return snaps.filter(F.col("upto") == last).drop("upto"), last

    def _latest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Latest write per key, deletions included, from the newest snapshot and the
        batches after it (up to ``upto`` when given)."""
        base, last = self._snapshot(spark, upto)
        rows = self.log(spark).filter(F.col("batch_id") > last)
        if upto is not None:
            rows = rows.filter(F.col("batch_id") <= upto)
        if base is not None:
            rows = base.unionByName(rows)
        order = ["batch_id", self.order] if self.batch_first else [self.order, "batch_id"]
        return latest_by_key(rows, self.key, order)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The latest write per key of all earlier batches, deletions included: what a batch
        finds, also when it is run again."""
        return self._latest(spark, upto=batch_id - 1)

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per key: its latest write, deletions removed."""
        last = self._latest(spark)
        if self.deleted:
            last = last.filter(~F.col(self.deleted)).drop(self.deleted)
        return last

    def compact(self, spark: SparkSession, target: str) -> DataFrame:
        """Write the current table to ``target`` as one new table and return it."""
        self.current(spark).write.mode("errorifexists").parquet(target)
        return spark.read.parquet(target)
