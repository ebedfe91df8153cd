"""Intermediate results kept on the shared folder that ``spark.checkpoint.dir`` names.

A stored table cuts the lineage: a lost executor rereads its part instead of running
the earlier steps again. Like checkpoints, the tables stay until that folder is cleared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from marquee.session import CHECKPOINT_CONF, shared_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as a new Parquet table in the shared folder, and read back."""
    spark = df.sparkSession
    folder = shared_dir(spark)
    path = f"{spark.conf.get(CHECKPOINT_CONF, None) or folder}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
