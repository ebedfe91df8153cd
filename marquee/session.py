"""Session-level helpers: where jobs keep state, and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. Only a
    local-mode session without one gets a fresh folder of its own (set as the
    context's checkpoint directory); a cluster session without a shared folder is an
    error, because a machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        path = tempfile.mkdtemp(prefix="marquee-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return local_path(path)


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def string_bytes(df: DataFrame) -> Column:
    """Approximate in-memory bytes of a row: fixed 8 per column plus string lengths."""
    parts = [F.lit(8 * len(df.columns))]
    for field in df.schema.fields:
        if field.dataType.typeName() in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def fits_broadcast(df: DataFrame, max_bytes: int = 64 << 20) -> bool:
    """Whether the measured size of ``df`` (a dimension-sized side) is under ``max_bytes``."""
    return (df.select(F.sum(string_bytes(df)).alias("b")).first()["b"] or 0) <= max_bytes


def checked_broadcast(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Hint a broadcast of ``df`` only when its measured size is under ``max_bytes``.

    A catalog that outgrows the bound falls back to a shuffled join chosen by Catalyst.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the input came in fewer partitions than there
    are cores (an unsplittable file), so per-row parsing does not run on one core.

    Inputs that already arrive in enough partitions (any large table) are returned as
    they are, without a shuffle. Counting partitions plans the scan but runs no job.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the input as is
        return df
    if partitions >= cores:
        return df
    return df.repartition(cores)
