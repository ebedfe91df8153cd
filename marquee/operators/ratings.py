"""Rating record parsers: the strict typed parser of the denormalizing stream and the
lenient parser of the micro-batch ingest, plus the keyed store's row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import finite_float, strict_long
from marquee.operators import Parsed, split_parsed, where_packed


def parse_ratings_strict(feed: DataFrame) -> Parsed:
    """Parse ``userId,movieId,rating,timestamp`` records into typed ratings.

    Null records and headers (anything containing ``userId``) are dropped before
    parsing. Quotes are removed, the record is split on commas and needs at least four
    fields: ids and timestamp sign-and-digits fitting BIGINT, the rating a finite
    decimal. Later fields are ignored. Every other record is a reject.
    """
    value = F.col("value")
    records = feed.filter(value.isNotNull() & ~value.contains("userId"))
    fields = F.split(F.regexp_replace(value, '"', ""), ",")
    keep = [c for c in feed.columns if c != "value"]
    parsed = records.select(
        "*",
        strict_long(F.get(fields, 0)).alias("userId"),
        strict_long(F.get(fields, 1)).alias("movieId"),
        finite_float(F.get(fields, 2)).alias("rating"),
        strict_long(F.get(fields, 3)).alias("timestamp"),
    )
    ok = (
        F.col("userId").isNotNull()
        & F.col("movieId").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    return split_parsed(parsed.withColumn("_ok", ok), "_ok", keep, ["userId", "movieId", "rating", "timestamp"])


def rating_quality(feed: DataFrame) -> DataFrame:
    """Per arrival day: records, null records, headers, records the strict parser
    accepts and rejects, and records the lenient parser keeps. One pass, one grouped
    aggregate; the parse flags are computed per record without splitting the stream."""
    value = F.col("value")
    strict = F.split(F.regexp_replace(value, '"', ""), ",")
    strict_ok = (
        strict_long(F.get(strict, 0)).isNotNull()
        & strict_long(F.get(strict, 1)).isNotNull()
        & finite_float(F.get(strict, 2)).isNotNull()
        & strict_long(F.get(strict, 3)).isNotNull()
    )
    lenient = F.split(value, ",")
    lenient_ok = finite_float(F.get(lenient, 2)).isNotNull() & F.get(lenient, 1).isNotNull()
    header = value.contains("userId")
    flags = feed.select(
        F.to_date(F.col("ingest_ts")).alias("day"),
        value.isNull().alias("is_null"),
        F.coalesce(header, F.lit(False)).alias("is_header"),
        F.coalesce(value.isNotNull() & ~header & strict_ok, F.lit(False)).alias("accepted"),
        F.coalesce(lenient_ok, F.lit(False)).alias("kept"),
    )
    def n(c: str) -> Column:
        return F.sum(F.col(c).cast("long"))

    return flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        n("is_null").alias("nulls"),
        n("is_header").alias("headers"),
        n("accepted").alias("accepted"),
        (F.count(F.lit(1)) - n("is_null") - n("is_header") - n("accepted")).alias("rejected"),
        n("kept").alias("lenient_kept"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of ratings of each value per movie."""
    return ratings.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("count"))


def parse_ratings_lenient(feed: DataFrame) -> DataFrame:
    """Parse records the way the micro-batch ingest does.

    Split on commas with quotes left in place: the first two fields are the user and
    movie ids as unchecked text, the third a finite decimal rating. Records with fewer
    than three fields or no valid rating are dropped, which also drops headers, quoted
    records and empty lines. The timestamp is not read.
    """
    fields = F.split(F.col("value"), ",")
    keep = [c for c in feed.columns if c != "value"]
    parsed = feed.filter(F.col("value").isNotNull()).select(
        *keep,
        F.get(fields, 0).alias("uid"),
        F.get(fields, 1).alias("mid"),
        finite_float(F.get(fields, 2)).alias("rt"),
    )
    return where_packed(parsed, F.col("rt").isNotNull() & F.col("mid").isNotNull(), [*keep, "uid", "mid", "rt"])


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ holding UTC wall-clock time, independent
    of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", epoch, ts)


def row_key(millis: Column, uid: Column, mid: Column | None = None) -> Column:
    """Keyed-store row key ``-<ms>-<uid>[-<mid>]``.

    The negated time sorts newest rows first as text. Without the movie id two ratings
    by one user in one millisecond share a key and the later write replaces the
    earlier, which is how the original ingest keys rows.
    """
    parts = [(-millis).cast("string"), uid]
    if mid is not None:
        parts.append(mid)
    return F.concat_ws("-", *parts)
