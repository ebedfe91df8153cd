"""Rating ingest into the keyed store.

The micro-batch ingest parses each rating record leniently, keys it by arrival time,
user and movie, and appends it to the store's write log. The write path has no
shuffle: de-duplication of keys happens when the store is read or compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings as rating_ops
from marquee.operators.store import keyed_ratings
from marquee.session import checked_broadcast, spread
from marquee.sources.feeds import stream_feed
from marquee.streaming import runner
from marquee.streaming.keyed_store import KeyedLog

STORE_SCHEMA = "row_key STRING, uid STRING, mid STRING, rt FLOAT, write_seq BIGINT"
ENRICHED_STORE_SCHEMA = (
    "row_key STRING, uid STRING, mid STRING, rt FLOAT, title STRING, year STRING, genres STRING, write_seq BIGINT"
)
REJECTS_SCHEMA = "offset BIGINT, value STRING"


def rating_store(path: str) -> KeyedLog:
    """The keyed rating store written by the ingest. Each write carries its record's
    offset, and of writes to one key the highest offset is current, whatever order the
    batches arrived in. The store grows with the ratings, so it is not snapshotted
    while streaming; a compaction job rewrites it when wanted."""
    return KeyedLog(path, STORE_SCHEMA, "row_key", "write_seq", snapshot_every=0, batch_first=False)


def enriched_store(path: str) -> KeyedLog:
    """The keyed rating store with the catalog's labels (not snapshotted, as above)."""
    return KeyedLog(path, ENRICHED_STORE_SCHEMA, "row_key", "write_seq", snapshot_every=0, batch_first=False)


def quarantine(path: str) -> KeyedLog:
    """Rejected records, kept with their offset and value."""
    return KeyedLog(path, REJECTS_SCHEMA, "offset", "offset", snapshot_every=0)


def rating_ingest(
    spark: SparkSession,
    source_dir: str,
    topic: str,
    interval: str | None,
    store_path: str,
    checkpoint: str,
    with_movie: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream ``topic`` from ``source_dir`` into the keyed store at ``store_path``.

    ``interval`` is the micro-batch interval (such as ``"250 milliseconds"``), or None
    for a bounded run over what is available. ``with_movie=False`` keys rows by time
    and user only, as the original ingest did, so colliding writes replace each other.
    """
    feed = stream_feed(spark, source_dir, topic, max_files_per_trigger).select("offset", "ingest_ts", "value")
    keyed = keyed_ratings(rating_ops.parse_ratings_lenient(feed), with_movie)
    store = rating_store(store_path)
    writer = keyed.writeStream.foreachBatch(lambda batch, batch_id: store.write(spread(batch), batch_id))
    return runner.run(writer, checkpoint, interval)


def enriched_rating_ingest(
    spark: SparkSession,
    source_dir: str,
    topic: str,
    catalog: KeyedLog,
    store_path: str,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    max_broadcast_bytes: int = 64 << 20,
):
    """Strictly parsed ratings with the movie's title, year and genres added before
    storing. The catalog table is read again in every batch, so catalog changes are
    picked up without a restart; rejected records go to the quarantine."""
    feed = stream_feed(spark, source_dir, topic, max_files_per_trigger).select("offset", "ingest_ts", "value")
    store, rejected = enriched_store(store_path), quarantine(rejects_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        parsed = rating_ops.parse_ratings_strict(batch)
        rejected.write(parsed.rejects, batch_id)
        current = catalog.current(spark).select("movieId", "title", "year", "genres").persist()
        joined = parsed.rows.join(checked_broadcast(current, max_broadcast_bytes), "movieId", "inner")
        millis = rating_ops.epoch_millis(F.col("ingest_ts"))
        uid, mid = F.col("userId").cast("string"), F.col("movieId").cast("string")
        rows = joined.select(
            rating_ops.row_key(millis, uid, mid).alias("row_key"),
            uid.alias("uid"),
            mid.alias("mid"),
            F.col("rating").alias("rt"),
            "title",
            "year",
            "genres",
            F.col("offset").alias("write_seq"),
        )
        store.write(rows, batch_id)
        current.unpersist()
        batch.unpersist()

    writer = feed.writeStream.foreachBatch(upsert)
    return runner.run(writer, checkpoint, interval)


def store_rows(spark: SparkSession, store_path: str) -> DataFrame:
    """Current ``row_key, uid, mid, rt`` of a store written by the ingest."""
    return rating_store(store_path).current(spark).select("row_key", "uid", "mid", "rt")
