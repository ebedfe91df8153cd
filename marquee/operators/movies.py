"""Catalog line parsers and catalog views: raw CSV scan, the original stream parser
("compat"), a standard CSV parser ("clean"), latest-per-movie and version ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import drop_trailing_cr, split_keep_inner, strict_long
from marquee.operators import Parsed, split_parsed
from marquee.operators.scan import next_value_by_key

# --- shared -----------------------------------------------------------------------


def normalize_genres(genres: Column) -> Column:
    """Any genres value mentioning ``listed`` (the no-genre marker) becomes ``-``."""
    return F.when(genres.contains("listed"), F.lit("-")).otherwise(genres)


def _catalog_lines(feed: DataFrame) -> tuple[DataFrame, Column]:
    """Catalog lines with the trailing CR removed; header lines starting with ``movie``
    are skipped before any parsing. Removing a trailing CR cannot change a line's first
    characters, so the header test reads the raw value and reaches the Parquet scan."""
    line = drop_trailing_cr(F.col("value"))
    lines = feed.filter(F.col("value").isNotNull() & ~F.col("value").startswith("movie"))
    return lines, line


def _split(parsed: DataFrame, ok: str, keep: list[str], out: list[str]) -> Parsed:
    return split_parsed(parsed, ok, keep, out)


def _keep(feed: DataFrame) -> list[str]:
    return [c for c in feed.columns if c not in ("value",)]


# --- compat: the original stream parser ----------------------------------------------


def compat_title_year(title_text: Column) -> tuple[Column, Column]:
    """Title and year as the original parser derives them: ``)`` deleted, ``(`` read as
    a separator, first piece the title and second the year (trailing empty pieces
    dropped). ``Harbor (Le Port) (1995)`` gives ``Harbor `` and ``Le Port ``."""
    pieces = split_keep_inner(F.translate(title_text, "()", "@"), "@")
    return F.coalesce(F.get(pieces, 0), F.lit("")), F.coalesce(F.get(pieces, 1), F.lit(""))


def parse_movie_lines_compat(feed: DataFrame) -> Parsed:
    """Parse catalog lines exactly like the original stream parser, quirks included.

    Every double quote is removed, the line is split on commas (trailing empty fields
    dropped), the first field is the id, the last the genres and the fields between are
    the title, each prefixed with ``", "`` when there are more than three fields.
    Lines with fewer than three fields or a non-numeric id are rejected.
    """
    lines, line = _catalog_lines(feed)
    fields = split_keep_inner(F.regexp_replace(line, '"', ""), ",")
    n = F.size(fields)
    middle = F.slice(fields, 2, F.greatest(n - 2, F.lit(1)))
    title_text = F.when(n == 3, F.get(fields, 1)).otherwise(F.concat(F.lit(", "), F.array_join(middle, ", ")))
    title, year = compat_title_year(title_text)
    parsed = lines.select(
        "*",
        strict_long(F.get(fields, 0)).alias("movieId"),
        title.alias("title"),
        year.alias("year"),
        normalize_genres(F.get(fields, n - 1)).alias("genres"),
        (n >= 3).alias("_fields_ok"),
    ).withColumn("_ok", F.col("_fields_ok") & F.col("movieId").isNotNull())
    return _split(parsed, "_ok", _keep(feed), ["movieId", "title", "year", "genres"])


# --- clean: standard CSV -------------------------------------------------------------

# A standard CSV field: quoted (a doubled quote inside is one quote) or bare.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_BARE = r'([^",]*+)'
_FIELD = rf"(?:{_QUOTED}|{_BARE})"
CSV3_LINE = rf"(?s)^{_FIELD},{_FIELD},{_FIELD}\z"
# A title ending in a bracketed four-digit year, then optional blanks.
TITLE_YEAR = r"(?s)^(.*)\(([0-9]{4})\)[ \t]*\z"


def _csv_field(line: Column, i: int) -> Column:
    quoted = F.regexp_replace(F.regexp_extract(line, CSV3_LINE, 2 * i + 1), '""', '"')
    return F.concat(quoted, F.regexp_extract(line, CSV3_LINE, 2 * i + 2))


def parse_movie_lines_clean(feed: DataFrame) -> Parsed:
    """Parse catalog lines as standard CSV with exactly three fields.

    The year is a bracketed four-digit year at the end of the title; the title is the
    text before it, trimmed. Lines with another field count, broken quoting or a
    non-numeric id are rejected.
    """
    lines, line = _catalog_lines(feed)
    well_formed = line.rlike(CSV3_LINE)
    raw_title = _csv_field(line, 1)
    has_year = raw_title.rlike(TITLE_YEAR)
    parsed = lines.select(
        "*",
        strict_long(_csv_field(line, 0)).alias("movieId"),
        F.trim(F.when(has_year, F.regexp_extract(raw_title, TITLE_YEAR, 1)).otherwise(raw_title)).alias("title"),
        F.when(has_year, F.regexp_extract(raw_title, TITLE_YEAR, 2)).otherwise(F.lit("")).alias("year"),
        normalize_genres(_csv_field(line, 2)).alias("genres"),
        well_formed.alias("_well_formed"),
    ).withColumn("_ok", F.col("_well_formed") & F.col("movieId").isNotNull())
    return _split(parsed, "_ok", _keep(feed), ["movieId", "title", "year", "genres"])


# --- raw scan: the warehouse's three-column CSV table ----------------------------------

# A field of the warehouse CSV dialect: quoted sections (where a backslash escapes the
# next character and a doubled quote is one quote), backslash escapes and bare text.
_SCAN_FIELD = r'(?:"(?:[^"\\]++|\\.|"")*+(?:"|\z)|\\.|[^",\\]++|\\\z)*+'
SCAN_LINE = rf"(?s)^({_SCAN_FIELD})(,({_SCAN_FIELD}))?(,({_SCAN_FIELD}))?"


# One segment of a raw field: a quoted section (group 1 holds its content), an escaped
# character (group 2), bare text (group 3) or a lone backslash at the end.
_SEGMENT = r'"((?:[^"\\]++|\\.|"")*+)(?:"|\z)|\\(.)|([^"\\]++)|(\\)\z'


def _unescape_quoted(content: Column) -> Column:
    # Escaped characters are marked with \u0000 first, so that an escaped quote is
    # never read as half of a doubled quote.
    marked = F.regexp_replace(content, r"\\(.)", "\u0000$1")
    doubled = F.regexp_replace(marked, '(?<!\u0000)""', '"')
    return F.regexp_replace(doubled, "\u0000", "")


def unquote_scan_field(raw: Column) -> Column:
    """Decode one raw field of the warehouse dialect into its text."""
    quoted = F.transform(F.regexp_extract_all(raw, F.lit(_SEGMENT), 1), _unescape_quoted)
    escaped = F.regexp_extract_all(raw, F.lit(_SEGMENT), 2)
    bare = F.regexp_extract_all(raw, F.lit(_SEGMENT), 3)
    lone = F.regexp_extract_all(raw, F.lit(_SEGMENT), 4)
    def join(a: Column, b: Column) -> Column:
        return F.concat(a, b)

    parts = F.zip_with(F.zip_with(quoted, escaped, join), F.zip_with(bare, lone, join), join)
    return F.array_join(parts, "")


def scan_movie_csv(feed: DataFrame) -> DataFrame:
    """Read catalog lines as the warehouse's raw three-column CSV table.

    Comma separator, double-quote quoting and backslash escape. The id is null unless
    it is sign and digits; a missing or empty title is ``""``; a missing genre field is
    null. Headers, repeats and junk stay; empty lines give no row.
    """
    line = drop_trailing_cr(F.col("value"))
    lines = feed.filter(F.col("value").isNotNull() & (F.length(line) > 0))
    f1 = F.regexp_extract(line, SCAN_LINE, 1)
    f2 = F.regexp_extract(line, SCAN_LINE, 3)
    has_f3 = F.length(F.regexp_extract(line, SCAN_LINE, 4)) > 0
    f3 = F.regexp_extract(line, SCAN_LINE, 5)
    return lines.select(
        *_keep(feed),
        strict_long(unquote_scan_field(f1)).alias("movieId"),
        unquote_scan_field(f2).alias("title"),
        F.when(has_f3, unquote_scan_field(f3)).alias("genre"),
    )


# --- catalog views --------------------------------------------------------------------


def latest_by_key(df: DataFrame, key: str | list[str], order: str | list[str]) -> DataFrame:
    """Keep the row with the highest ``order`` per key (the current value of a changelog).

    Written as an aggregate of ``max(struct(order, row))`` so Spark combines partially
    before the shuffle: a key holding a third of the rows still moves one row per map
    task, not all of its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(orders)], F.struct(*rest).alias("_row"))
    return df.groupBy(*keys).agg(F.max(packed).alias("_m")).select(*keys, "_m._row.*")


def current_catalog(movies: DataFrame) -> DataFrame:
    """The current catalog: per movie id, the parsed line with the highest offset."""
    return latest_by_key(movies.select("movieId", "offset", "title", "year", "genres"), "movieId", "offset").select(
        "movieId", "title", "year", "genres"
    )


def catalog_versions(movies: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Validity ranges of every catalog version: each accepted line is valid from its
    arrival until the next line of the same movie (in offset order) arrives."""
    ranged = next_value_by_key(movies, "movieId", "offset", "ingest_ts", "valid_to", chunk)
    return ranged.select(
        "offset", "movieId", "title", "year", "genres", F.col("ingest_ts").alias("valid_from"), "valid_to"
    )


def catalog_changes(versions: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Catalog lines that change a movie's title, year or genres, with the values they
    replace. A movie's first line and unchanged re-sends are not changes."""
    fields = F.struct("title", "year", "genres")
    reversed_order = versions.withColumn("_desc", -F.col("offset")).withColumn("_fields", fields)
    with_previous = next_value_by_key(reversed_order, "movieId", "_desc", "_fields", "_before", chunk)
    changed = with_previous.filter(F.col("_before").isNotNull() & (F.col("_before") != F.col("_fields")))
    return changed.select(
        "offset",
        "movieId",
        F.col("ingest_ts").alias("changed_at"),
        F.col("_before.title").alias("title_before"),
        "title",
        F.col("_before.year").alias("year_before"),
        "year",
        F.col("_before.genres").alias("genres_before"),
        "genres",
    )
