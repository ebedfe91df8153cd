"""The keyed rating store: a log of writes in which the latest write per row key is
the current row (highest ``batch_id``, then highest ``write_seq``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.movies import latest_by_key
from marquee.operators.ratings import epoch_millis, row_key

STORE_COLUMNS = ["row_key", "uid", "mid", "rt", "batch_id", "write_seq"]


def current_rows(store: DataFrame) -> DataFrame:
    """One row per row key: the latest write, all columns unchanged."""
    return latest_by_key(store, "row_key", ["batch_id", "write_seq"]).select(*store.columns)


def scan_cells(store: DataFrame) -> DataFrame:
    """The user, movie and rating cells of every current row, unchecked."""
    return current_rows(store).select("uid", "mid", "rt")


def keyed_ratings(parsed: DataFrame, with_movie: bool = True) -> DataFrame:
    """Key lenient-parsed ratings for the store by arrival time: ``-<ms>-<uid>-<mid>``,
    or ``-<ms>-<uid>`` as the original ingest keys them. ``write_seq`` is the record's
    offset, so of records sharing a key the latest offset is current."""
    millis = epoch_millis(F.col("ingest_ts"))
    key = row_key(millis, F.col("uid"), F.col("mid") if with_movie else None)
    return parsed.select(key.alias("row_key"), "uid", "mid", "rt", F.col("offset").alias("write_seq"))


def merge_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: every row key of either side; an update replaces the existing row.
    Merging the same updates again gives the same rows."""
    e = existing.select("row_key", "uid", "mid", "rt", F.lit(0).alias("_side"))
    u = updates.select("row_key", "uid", "mid", "rt", F.lit(1).alias("_side"))
    return latest_by_key(e.unionByName(u), "row_key", "_side").select("row_key", "uid", "mid", "rt")
