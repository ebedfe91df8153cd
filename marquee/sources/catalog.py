"""Catalog tables: a database with external tables over the raw catalog files, their
three columns as read, and the curated movies.

Loading overwrites the two Parquet tables, so a rerun over the same files gives the same
tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.movies import scan_movie_csv

log = logging.getLogger(__name__)


def register_catalog(
    spark: SparkSession, database: str, raw_dir: str, curated_dir: str, location: str | None = None
) -> None:
    """Create the database (at ``location`` when given) and its external tables:
    ``movie_lines`` over the raw catalog files, ``movie_raw`` for their three columns, in
    a folder beside the curated one, and ``movie`` in the curated folder."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    # All tables are external: re-registering them points the names at this load's
    # folders and leaves every data file in place.
    for table in ("movie_lines", "movie_raw", "movie"):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    spark.sql(
        f"CREATE TABLE {database}.movie_lines (value STRING) USING text "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{raw_dir}'"
    )
    spark.sql(
        f"CREATE TABLE {database}.movie_raw (movieId BIGINT, title STRING, genre STRING) "
        f"USING parquet LOCATION '{curated_dir.rstrip('/')}_raw'"
    )
    spark.sql(
        f"CREATE TABLE {database}.movie (movieId BIGINT, title STRING, genre ARRAY<STRING>) "
        f"USING parquet LOCATION '{curated_dir}'"
    )


def load_catalog(
    spark: SparkSession, database: str, raw_dir: str, curated_dir: str, location: str | None = None
) -> tuple[DataFrame, int]:
    """Load the raw catalog files into the curated movie table and report its size.

    Headers (rows whose title is ``title``) are dropped; nothing else is cleaned.
    Genres become an array split on every ``|``.
    """
    register_catalog(spark, database, raw_dir, curated_dir, location)
    raw = scan_movie_csv(spark.table(f"{database}.movie_lines")).select("movieId", "title", "genre")
    raw.write.insertInto(f"{database}.movie_raw", overwrite=True)
    spark.sql(
        f"INSERT OVERWRITE TABLE {database}.movie "
        f"SELECT movieId, title, split(genre, '[|]') FROM {database}.movie_raw WHERE title <> 'title'"
    )
    table = spark.table(f"{database}.movie")
    count = table.select(F.count(F.lit(1))).first()[0]
    log.info("catalog table %s.movie holds %d rows", database, count)
    return table, count
