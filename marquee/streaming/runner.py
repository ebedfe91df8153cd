"""Starting and finishing streaming queries.

A job runs either continuously on a processing-time interval or as a bounded run that
processes everything available and stops (``availableNow``). Progress and state live
in the checkpoint folder, so a later run continues where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.session import shared_dir


def start(writer: DataStreamWriter, checkpoint: str, interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query; ``interval=None`` means a bounded run over what is available."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run(writer: DataStreamWriter, checkpoint: str, interval: str | None = None):
    """A bounded run when ``interval`` is None (returns None once done), else the
    started continuous query."""
    if interval is None:
        return run_bounded(writer, checkpoint)
    return start(writer, checkpoint, interval)


def run_bounded(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available, then stop; errors of the query are raised."""
    query = start(writer, checkpoint, None, name)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for streaming jobs with a chosen number of shuffle partitions.

    A stateful query keeps the number of shuffle partitions of its first run for ever
    (it is stored in the checkpoint), and each partition commits its own state store
    every micro-batch; the jobs run inside ``foreachBatch`` shuffle with the same
    setting. The count is therefore chosen here, per job, defaulting to the cluster's
    cores, instead of inheriting whatever the caller's session holds. The caller's
    session is not changed; the new one shares its SparkContext.
    """
    shared_dir(spark)  # resolve the shared folder on the context the new session shares
    session = spark.newSession()
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session
