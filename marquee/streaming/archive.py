"""Archive sink: the denormalized stream written as files of at most ``max_records``
records each.

Records are written as JSON lines of one field, so any value text, however malformed,
reads back unchanged. On a shared disk, where Hadoop's client starts a process for every
file it creates, tasks write the files themselves. Each batch then commits the names of its
files in one table, which a repeated batch replaces. So a restart never archives a record
twice, and readers see committed files only. Other storage gets Spark's file sink, which
keeps such a log too.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import spread
from marquee.sources.storage import ensure_dir, exists, local_folder
from marquee.streaming import runner

COMMITTED = "_committed"
WRITTEN = "name STRING, files BIGINT"
FILES_AT_ONCE = 1000
LINES_AT_ONCE = 10_000


def _file(folder: str, name: str, number: int) -> str:
    """A task's first files lie in the archive's folder. The others have a folder of their own,
    because tasks that fill the same folder wait for each other."""
    return f"{folder}/{name}-{number}.json" if number < FILES_AT_ONCE else f"{folder}/{name}/{number}.json"


def _write_files(folder: str, max_records: int):
    """Lines as numbered files of ``folder``; a row tells their common name and number."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line + b"\n" for batch in batches for line in batch.column("line").to_pylist())
        name, files = f"part-{uuid.uuid4().hex}", 0
        for line in lines:
            if files == FILES_AT_ONCE:
                os.mkdir(f"{folder}/{name}")
            with open(_file(folder, name, files), "xb") as out:
                out.writelines(chain((line,), islice(lines, max_records - 1)))
            files += 1
        yield pa.RecordBatch.from_pydict({"name": [name], "files": [files]})

    return write


def _read_files(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            for number in range(row["first"], min(row["first"] + FILES_AT_ONCE, row["files"])):
                with open(_file(folder, row["name"], number), "rb") as file:
                    for line in file:
                        lines.append(line)
                        if len(lines) == LINES_AT_ONCE:
                            yield pa.RecordBatch.from_pydict({"line": pa.array(lines, pa.binary())})
                            lines = []
        yield pa.RecordBatch.from_pydict({"line": pa.array(lines, pa.binary())})

    return read


def archive_stream(
    spark: SparkSession,
    source: DataFrame,
    out_path: str,
    checkpoint: str,
    max_records: int = 100_000,
    interval: str | None = None,
):
    """Archive the non-null values of ``source`` under ``out_path``."""
    values = source.filter(F.col("value").isNotNull()).select("value")
    folder = local_folder(spark, out_path)
    if folder is None:
        writer = values.writeStream.format("json").option("path", out_path).option("maxRecordsPerFile", max_records)
        return runner.run(writer, checkpoint, interval)
    ensure_dir(spark, out_path)

    def archive(batch: DataFrame, batch_id: int) -> None:
        lines = spread(batch).select(F.to_json(F.struct("value")).cast("binary").alias("line"))
        written = lines.mapInArrow(_write_files(folder, max_records), WRITTEN)
        written.write.mode("overwrite").parquet(f"{out_path}/{COMMITTED}/batch_id={batch_id}")

    return runner.run(values.writeStream.foreachBatch(archive), checkpoint, interval)


def read_archive(spark: SparkSession, out_path: str) -> DataFrame:
    """The archived values of committed batches."""
    folder = local_folder(spark, out_path)
    by_sink = None
    if folder is None or exists(spark, f"{out_path}/_spark_metadata"):
        by_sink = spark.read.schema("value STRING").json(out_path)
        if folder is None:
            return by_sink
    written = spark.read.schema(WRITTEN).parquet(ensure_dir(spark, f"{out_path}/{COMMITTED}")).filter("files > 0")
    runs = written.select("name", "files", F.explode(F.sequence(F.lit(0), F.col("files") - 1, F.lit(FILES_AT_ONCE))).alias("first"))
    lines = spread(runs).mapInArrow(_read_files(folder), "line BINARY")
    values = lines.select(F.from_json(F.col("line").cast("string"), "value STRING")["value"].alias("value"))
    return values if by_sink is None else values.union(by_sink)
