"""Record codecs: JSON binding by field name, JSON export with nulls, 8-byte long keys
and the ``##``-delimited record format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.parsing import FLOAT_MAX

# JSON value types (as reported for a variant) that each declared type accepts.
_ACCEPTS = {
    "bigint": ("BIGINT",),
    "float": ("BIGINT", "DOUBLE", "DECIMAL"),
    "double": ("BIGINT", "DOUBLE", "DECIMAL"),
    "string": ("STRING",),
}
_CORRUPT = "_corrupt"
# A value that is one JSON object starts with "{" and ends with "}", blanks aside;
# Spark's reader would otherwise accept text after a complete object.
ONE_OBJECT = r"(?s)^\s*\{.*\}\s*\z"
# Where a second object may begin. It may also stand inside a string, so such values are
# parsed once more, as the only element of an array.
SECOND_OBJECT = r"\}\s*,?\s*\{"


def _is_one_object(value: Column) -> Column:
    """Whether a value that parses as JSON holds nothing but one object."""
    elements = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    alone = elements.isNotNull() & F.try_variant_get(elements, "$[1]", "variant").isNull()
    return value.rlike(ONE_OBJECT) & F.when(value.rlike(SECOND_OBJECT), alone).otherwise(True)


def bind_json(value: Column, fields: list[tuple[str, str]]) -> tuple[Column, Column]:
    """Bind a JSON object to typed fields by name, all or nothing.

    Returns ``(record, ok)``. Absent fields and JSON nulls are null and unknown fields
    are ignored. ``ok`` is false when the value is not one JSON object or when any field
    holds a JSON type its declared type cannot hold, such as a string for a number or a
    number for a string; such records bind nothing. Each field is first read as a
    variant so its JSON type can be checked without parsing the text twice.
    """
    ddl = ", ".join(f"`{name}` VARIANT" for name, _ in fields) + f", {_CORRUPT} STRING"
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(value, ddl, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", **strict})
    ok = value.isNotNull() & _is_one_object(value) & parsed.isNotNull() & parsed.getField(_CORRUPT).isNull()
    typed = []
    for name, dtype in fields:
        raw = parsed.getField(name)
        jtype = F.schema_of_variant(raw)
        allowed = F.lit(False)
        for t in _ACCEPTS[dtype]:
            allowed = allowed | jtype.startswith(t)
        ok = ok & (jtype.isNull() | (jtype == "VOID") | allowed)
        typed.append((name, raw.try_cast(dtype)))
    record = F.when(ok, F.struct(*[c.alias(n) for n, c in typed]))
    return record, F.coalesce(ok, F.lit(False))


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return x.between(-FLOAT_MAX, FLOAT_MAX)


def to_json_with_nulls(*cols: str | Column) -> Column:
    """One JSON object per row with every field written, nulls as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def long_to_key(x: Column) -> Column:
    """A BIGINT as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(x), 16, "0"))


def key_to_long(key: Column) -> Column:
    """An 8-byte big-endian key back to BIGINT; null for a null or mis-sized key."""
    return F.when(F.octet_length(key) == 8, F.conv(F.hex(key), 16, -10).cast("bigint"))


def rating_text(rating: Column) -> Column:
    """A rating right-aligned in 8 characters with 2 decimals, such as ``    4.50``."""
    return F.format_string("%8.2f", rating)


def delimited_record(cols: list[Column], sep: str = "##") -> Column:
    """Fields joined by ``sep`` with no quoting: a separator inside a field is written
    as is, the way the catalog topic carries movie records."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
