"""Batch jobs over the raw feed tables.

Each job reads only the feeds it needs, through the operators, and returns a lazy
DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import enrich, movies, rankings, ratings, reports, sketches, store, summaries, words
from marquee.session import run_dir
from marquee.sources.feeds import read_feed

ACTIVE_SINCE = 1772323200  # 2026-03-01 00:00:00 UTC, epoch seconds
SUMMARY_AS_OF = "2026-02-15 00:00:00"
CUBE_PART_RATINGS = 100_000


# --- parsing ---------------------------------------------------------------------------


def movie_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines read as the warehouse's raw three-column CSV table, headers and junk included."""
    return movies.scan_movie_csv(read_feed(spark, data_dir, "movie_feed", ["offset", "value"]))


def movie_lines_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines parsed exactly as the original stream parser parses them, quirks included."""
    feed = read_feed(spark, data_dir, "movie_feed", ["offset", "value"])
    return movies.parse_movie_lines_compat(feed).rows


def movie_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines parsed as standard CSV, with a clean title and a four-digit year."""
    feed = read_feed(spark, data_dir, "movie_feed", ["offset", "value"])
    return movies.parse_movie_lines_clean(feed).rows


def rating_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating records parsed into typed ratings; records without four numeric fields are rejected."""
    feed = read_feed(spark, data_dir, "rating_feed", ["offset", "value"])
    return ratings.parse_ratings_strict(feed).rows


def rating_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating records parsed the way the micro-batch ingest does: text ids, a float rating."""
    feed = read_feed(spark, data_dir, "rating_feed", ["offset", "value"])
    return ratings.parse_ratings_lenient(feed)


def enriched_json_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalized rating records bound from JSON by field name; failing records are rejected."""
    feed = read_feed(spark, data_dir, "enriched_feed", ["offset", "key", "value"])
    return summaries.import_enriched(feed).rows


def summary_json_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary changelog records bound from JSON, tombstones kept, failing records rejected."""
    feed = read_feed(spark, data_dir, "summary_feed", ["offset", "key", "value"])
    return summaries.import_summaries(feed).rows


# --- shared inputs ------------------------------------------------------------------


def strict_ratings(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    """Strictly parsed ratings, optionally with their arrival time."""
    cols = ["offset", "value"] + (["ingest_ts"] if with_arrival else [])
    return ratings.parse_ratings_strict(read_feed(spark, data_dir, "rating_feed", [*cols])).rows


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned current catalog: per movie, its highest-offset standard-CSV line."""
    feed = read_feed(spark, data_dir, "movie_feed", ["offset", "value"])
    return movies.current_catalog(movies.parse_movie_lines_clean(feed).rows)


def compat_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup catalog of the stream jobs: per movie, its highest-offset line as the
    original parser reads it."""
    feed = read_feed(spark, data_dir, "movie_feed", ["offset", "value"])
    return movies.current_catalog(movies.parse_movie_lines_compat(feed).rows)


def enriched_rows(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    """Decodable denormalized rating records, optionally with their arrival time."""
    cols = ["offset", "key", "value"] + (["ingest_ts"] if with_arrival else [])
    return summaries.import_enriched(read_feed(spark, data_dir, "enriched_feed", [*cols])).rows


def keyed_enriched_rows(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    """Decodable denormalized records that carry both a key and a movie id."""
    rows = enriched_rows(spark, data_dir, with_arrival)
    return rows.filter(F.col("key_id").isNotNull() & F.col("movieId").isNotNull())


# --- enrichment -------------------------------------------------------------------------


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with title, year and genres from the cleaned current catalog."""
    joined = enrich.enrich_ratings(strict_ratings(spark, data_dir), clean_catalog(spark, data_dir))
    return joined.select(*enrich.ENRICHED_OUT)


def unmatched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings of movies missing from the cleaned catalog: what enrichment drops."""
    return enrich.unmatched_ratings(strict_ratings(spark, data_dir), clean_catalog(spark, data_dir)).select(
        "offset", "userId", "movieId", "rating", "timestamp"
    )


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: rating count and total per movie, from raw rating and catalog lines."""
    return summaries.movie_rating_summary(strict_ratings(spark, data_dir), clean_catalog(spark, data_dir))


def catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity ranges of every cleaned catalog line, to match ratings to versions by time."""
    feed = read_feed(spark, data_dir, "movie_feed", ["offset", "ingest_ts", "value"])
    return movies.catalog_versions(movies.parse_movie_lines_clean(feed).rows)


def enrich_asof_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating joined to the catalog version current when it arrived, replayed deterministically."""
    feed = read_feed(spark, data_dir, "movie_feed", ["offset", "ingest_ts", "value"])
    versions = movies.parse_movie_lines_compat(feed).rows
    return enrich.enrich_as_of(strict_ratings(spark, data_dir, with_arrival=True), versions)


# --- summaries --------------------------------------------------------------------------


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total per movie of the decodable denormalized records."""
    return summaries.summarize_by_key(keyed_enriched_rows(spark, data_dir)).select(*summaries.SUMMARY_OUT)


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-movie summary after every rating, in offset order."""
    return summaries.summary_history(keyed_enriched_rows(spark, data_dir))


def summary_as_of(spark: SparkSession, data_dir: str, as_of: str = SUMMARY_AS_OF) -> DataFrame:
    """The per-movie summary counting only records that arrived by ``as_of``."""
    return summaries.summary_as_of(keyed_enriched_rows(spark, data_dir, with_arrival=True), as_of)


def latest_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current summary per movie from the summary changelog (lazy)."""
    return summaries.latest_summaries(summary_json_import(spark, data_dir))


def summary_changelog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the summary changelog into a new table of current summaries."""
    target = run_dir(spark, "summary-compacted")
    latest_summaries(spark, data_dir).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def merge_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored current summaries merged with the summaries of the denormalized feed."""
    return summaries.merge_summaries(latest_summaries(spark, data_dir), rating_summary(spark, data_dir))


def fold_ratings(spark: SparkSession, data_dir: str, take_latest: bool = True) -> DataFrame:
    """Each movie's ratings folded into one record with the latest (or earliest) timestamp."""
    rows = enriched_rows(spark, data_dir).filter(F.col("movieId").isNotNull())
    return summaries.fold_ratings(rows, take_latest)


# --- rankings -------------------------------------------------------------------------


def top_movies(spark: SparkSession, data_dir: str, n: int = 10, min_count: int = 20) -> DataFrame:
    """The best movies by average rating among those with at least ``min_count`` ratings."""
    return rankings.top_movies(rating_summary(spark, data_dir), n, min_count)


def top_genres(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The genres with most ratings, a rating counting once per distinct genre of its movie."""
    return rankings.top_genres(enriched_rows(spark, data_dir).filter(F.col("movieId").isNotNull()), n)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, total and average of every genre."""
    return rankings.genre_rating_summary(enriched_rows(spark, data_dir).filter(F.col("movieId").isNotNull()))


def active_user_feed(spark: SparkSession, data_dir: str, since: int = ACTIVE_SINCE, n: int = 10) -> DataFrame:
    """The users with most ratings since ``since``, with their latest rating time."""
    return rankings.active_users(strict_ratings(spark, data_dir), since, n)


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, total and first and last rating time of every user."""
    return rankings.user_activity(strict_ratings(spark, data_dir))


def movie_distinct_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct users per movie, with the exact record count."""
    return sketches.distinct_raters(strict_ratings(spark, data_dir))


def movie_rating_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating per movie, with the exact record count."""
    return sketches.median_rating(strict_ratings(spark, data_dir))


# --- words ------------------------------------------------------------------------------


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all text lines, empty tokens dropped."""
    return words.count_words(read_feed(spark, data_dir, "text_feed", ["value"]))


def word_count_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with the original topology's split, empty tokens included."""
    return words.count_words(read_feed(spark, data_dir, "text_feed", ["value"]), compat=True)


def word_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1 % of all tokens, with their counts."""
    return words.heavy_hitters(read_feed(spark, data_dir, "text_feed", ["value"]))


# --- rating store -----------------------------------------------------------------------


def rating_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, movie and rating cells of the keyed store's current rows, for model building."""
    return store.scan_cells(read_feed(spark, data_dir, "rating_store"))


def ingested_store_rows(spark: SparkSession, data_dir: str, with_movie: bool = True) -> DataFrame:
    """What the streaming ingest leaves in the store after the whole rating feed, in
    one batch: lenient parse, row key, latest offset per key."""
    feed = read_feed(spark, data_dir, "rating_feed", ["offset", "ingest_ts", "value"])
    keyed = store.keyed_ratings(ratings.parse_ratings_lenient(feed), with_movie)
    return movies.latest_by_key(keyed, "row_key", "write_seq").select("row_key", "uid", "mid", "rt")


# --- data quality and catalog history ------------------------------------------------------


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day of the rating feed: records, nulls, headers, strict accepts and
    rejects, and lenient keeps."""
    return ratings.rating_quality(read_feed(spark, data_dir, "rating_feed", ["ingest_ts", "value"]))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalog lines that change a movie's title, year or genres."""
    feed = read_feed(spark, data_dir, "movie_feed", ["offset", "ingest_ts", "value"])
    return movies.catalog_changes(movies.parse_movie_lines_clean(feed).rows)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, the number of ratings of each value."""
    return ratings.rating_histogram(strict_ratings(spark, data_dir))


def genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, total and average per genre and week of rating time."""
    return rankings.genre_trend(enriched_rows(spark, data_dir).filter(F.col("movieId").isNotNull()))


# --- reports --------------------------------------------------------------------------------


def rating_cube_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and distinct raters by year rated, genre and release decade, with every subtotal."""
    parts = -(-read_feed(spark, data_dir, "rating_feed").count() // CUBE_PART_RATINGS)
    return reports.rating_cube(enrich_ratings(spark, data_dir), max(parts, spark.sparkContext.defaultParallelism))


def trending_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every day, the movies whose ratings rose most against the week before."""
    return reports.trending_movies(strict_ratings(spark, data_dir, with_arrival=True), clean_catalog(spark, data_dir), n)


def user_movie_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the share of the catalog rated and the genres never rated."""
    return reports.user_movie_coverage(strict_ratings(spark, data_dir), clean_catalog(spark, data_dir))
