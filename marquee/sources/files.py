"""File and topic exports: the bulk replay of catalog files to a topic, ``##``
delimited text, JSON lines and keyed summary records."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.codecs import bind_json, long_to_key, rating_text, to_json_with_nulls
from marquee.functions.parsing import drop_trailing_cr
from marquee.operators.summaries import ENRICHED_FIELDS, SUMMARY_OUT
from marquee.sources import topics

DELIMITED_FIELDS = ["movieId", "userId", "title", "year", "rating", "timestamp", "genres"]
DELIMITED_READ_SCHEMA = (
    "movieId BIGINT, userId BIGINT, title STRING, year STRING, rating STRING, timestamp BIGINT, genres STRING"
)
_DELIMITED_OPTIONS = {
    "sep": "##",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}
# Lines that are already delimited and quoted are written as they are.
_WHOLE_LINE = {"sep": "\u0001", "quote": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def backfill(lines: DataFrame, topic_path: str, partitions: int = 0) -> None:
    """Publish every line of the catalog files to a topic with a null key.

    Lines are range-partitioned by (file, offset), so one large file is split over
    many tasks while each task writes a contiguous, ordered run of one file; ``seq``
    keeps each line's position.
    """
    n = partitions or lines.sparkSession.sparkContext.defaultParallelism
    records = lines.select(
        F.lit(None).cast("binary").alias("key"),
        drop_trailing_cr(F.col("value")).alias("value"),
        F.col("offset").alias("seq"),
        "source_file",
    )
    ordered = records.repartitionByRange(n, "source_file", "seq").sortWithinPartitions("source_file", "seq")
    ordered.write.mode("errorifexists").parquet(os.path.join(topic_path, "batch_id=0"))


def read_backfill(spark: SparkSession, topic_path: str) -> DataFrame:
    """The records of a backfill topic with their file and position."""
    return spark.read.schema("key BINARY, value STRING, seq BIGINT, source_file STRING, batch_id BIGINT").parquet(
        topic_path
    )


def export_delimited(rows: DataFrame, path: str) -> None:
    """Write enriched ratings as ``##``-delimited text; the rating is printed
    right-aligned in 8 characters with 2 decimals. A field that holds ``##`` or a quote,
    or ends in ``#``, is quoted, so that the delimiter after it stays clear."""

    def field(name: str) -> Column:
        text = F.coalesce(rating_text(F.col(name)) if name == "rating" else F.col(name).cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('##|"|#\\z'), quoted).otherwise(text)

    lines = rows.select(F.concat_ws("##", *map(field, DELIMITED_FIELDS)).alias("line"))
    lines.write.options(**_WHOLE_LINE).mode("errorifexists").csv(path)


def import_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read ``##``-delimited enriched ratings back into typed columns."""
    raw = spark.read.schema(DELIMITED_READ_SCHEMA).options(**_DELIMITED_OPTIONS).csv(path)
    return raw.select(
        "movieId",
        "userId",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("year"), F.lit("")).alias("year"),
        F.trim(F.col("rating")).try_cast("float").alias("rating"),
        "timestamp",
        F.coalesce(F.col("genres"), F.lit("")).alias("genres"),
    )


def export_json_lines(rows: DataFrame, fields: list[str], path: str) -> None:
    """One JSON object per row and line, every field written, nulls as ``null``."""
    rows.select(to_json_with_nulls(*fields).alias("value")).write.mode("errorifexists").text(path)


def import_enriched_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines of enriched ratings bound by field name; failing lines are skipped."""
    record, ok = bind_json(F.col("value"), ENRICHED_FIELDS)
    lines = spark.read.text(path)
    return lines.filter(ok).select(*[record.getField(n).alias(n) for n, _ in ENRICHED_FIELDS])


def publish_summaries(summaries: DataFrame, topic_path: str, batch_id: int = 0) -> None:
    """Keyed summary records: 8-byte big-endian movie id, JSON value with nulls. A row marked
    as ``tombstone``, where there is such a column, is published without a value."""
    value = to_json_with_nulls(*SUMMARY_OUT)
    if "tombstone" in summaries.columns:
        value = F.when(~F.col("tombstone"), value)
    records = summaries.select(
        long_to_key(F.col("movieId")).alias("key"),
        value.alias("value"),
        F.lit(None).cast("bigint").alias("seq"),
    )
    topics.write_batch(records, topic_path, batch_id)
