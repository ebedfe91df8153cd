"""Parsing of text fields into typed values, safe on headers and junk lines.

Catalyst may evaluate a projection before a filter, so every expression here returns
null instead of failing on bad input (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A finite decimal number such as 4, 4.5, .5 or 4.5e0, with blanks around it.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
FLOAT_MAX = 3.4028234663852886e38
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799  # years 1 to 9999 in epoch seconds


def strict_long(text: Column) -> Column:
    """Sign-and-digits text that fits a BIGINT, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def finite_float(text: Column) -> Column:
    """A finite decimal number as FLOAT, else null (NaN, infinities and junk give null)."""
    number = F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("float")
    return F.when(number.between(-FLOAT_MAX, FLOAT_MAX), number)


def drop_trailing_cr(text: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(text, r"\r\z", "")


def split_keep_inner(text: Column, sep: str) -> Column:
    """Split on a literal one-character separator, dropping trailing empty pieces.

    This is the behaviour of Java's ``String.split``: ``"a,b,,"`` gives two pieces,
    ``""`` gives one empty piece and ``",,"`` gives none.
    """
    stripped = F.regexp_replace(text, rf"\{sep}+\z", "")
    return F.when((F.length(stripped) == 0) & (F.length(text) > 0), F.array().cast("array<string>")).otherwise(
        F.split(stripped, rf"\{sep}")
    )


def rated_day(timestamp: Column) -> Column:
    """The UTC date of epoch seconds, whatever the session's time zone; null outside the
    years 1 to 9999."""
    seconds = F.when(timestamp.between(FIRST_SECOND, LAST_SECOND), timestamp)
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))


def rated_time(timestamp: Column) -> Column:
    """The UTC wall-clock time of epoch seconds; null as in ``rated_day``."""
    return rated_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(secs=F.pmod(timestamp, F.lit(86400)))
