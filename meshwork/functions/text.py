"""Column expressions for comma-separated text lines.

All of these are built-in Spark expressions (no Python UDF), so they stay
inside whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted as numbers: base-10 integers with an optional sign, and
# decimal numbers with optional sign, fraction and exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, trim: bool = True) -> Column:
    """Split a line at commas and drop trailing empty fields.

    With ``trim`` every field loses surrounding white space (spaces, tabs,
    carriage returns) first. A line with no field left gives an empty array.
    """
    parts = F.split(_col(line), ",", -1)
    if trim:
        parts = F.transform(parts, lambda f: F.regexp_replace(f, _EDGE_SPACE, ""))
    joined = F.regexp_replace(F.array_join(parts, ","), ",+$", "")
    return F.when(joined == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(joined, ",", -1)
    )


def is_integer(text: Column, dtype: str = "bigint") -> Column:
    """True when ``text`` is a base-10 integer that fits ``dtype``."""
    return F.coalesce(
        text.rlike(INTEGER_PATTERN) & text.try_cast(dtype).isNotNull(), F.lit(False)
    )


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a finite decimal number."""
    value = text.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.coalesce(text.rlike(DECIMAL_PATTERN) & finite, F.lit(False))


def parse_number(text: Column | str, dtype: str, strict: bool = True) -> Column:
    """Convert text to ``dtype`` ('int', 'bigint' or 'double').

    Strict mode uses an ANSI cast, so a malformed value fails the task;
    lenient mode gives null instead.
    """
    c = _col(text)
    return c.cast(dtype) if strict else c.try_cast(dtype)


def lenient_number(text: Column | str, dtype: str) -> Column:
    """Value of ``text`` as ``dtype`` when it is a well-formed number, else null."""
    c = _col(text)
    ok = is_decimal(c) if dtype == "double" else is_integer(c, dtype)
    return F.when(ok, c.try_cast(dtype))


def field(fields: Column | str, position: int) -> Column:
    """Field at 0-based ``position``, null when the line is shorter."""
    return F.get(_col(fields), position)


def head_tail(values: Column | str) -> Column:
    """First element, the rest, and the length of the rest (an out-degree)."""
    arr = _col(values)
    return F.struct(
        F.get(arr, 0).alias("head"),
        F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0))).alias("tail"),
        F.greatest(F.size(arr) - 1, F.lit(0)).alias("size"),
    )


def integer_prefix(values: Column | str) -> tuple[Column, Column]:
    """Leading run of integer fields of a string array, and whether it was cut.

    Returns ``(ids, truncated)``: ids are the fields up to, not including, the
    first field that is not a 64-bit integer; ``truncated`` says such a field
    was met.
    """
    arr = _col(values)
    ok = F.transform(arr, lambda x: is_integer(x))
    first_bad = F.array_position(ok, False)
    kept = F.when(first_bad == 0, arr).otherwise(F.slice(arr, 1, first_bad - 1))
    ids = F.transform(kept, lambda x: x.try_cast("bigint"))
    return ids, first_bad > 0


def format_record(keys: Sequence[Column | str], values: Sequence[Column | str]) -> Column:
    """Key parts joined by commas, value parts by spaces, the two by a tab."""
    key = F.concat_ws(",", *[_col(k).cast("string") for k in keys])
    value = F.concat_ws(" ", *[_col(v).cast("string") for v in values])
    return F.concat(key, F.lit("\t"), value)


def format_tuple(parts: Sequence[Column | str]) -> Column:
    """A ``(a,b,...)`` line; array parts print as ``List(x, y)``."""
    rendered = [_col(p).cast("string") for p in parts]
    return F.concat(F.lit("("), F.concat_ws(",", *rendered), F.lit(")"))


def list_text(values: Column | str) -> Column:
    """``List(n1, n2, ...)`` rendering of an array, ``List()`` when empty."""
    arr = _col(values)
    return F.concat(
        F.lit("List("), F.array_join(F.transform(arr, lambda x: x.cast("string")), ", "), F.lit(")")
    )
