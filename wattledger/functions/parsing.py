"""Strict parsing of raw text. Malformed values that Spark's lenient casts would accept become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, ltrim, replace, try_url_decode, when
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_TYPE_PATTERNS = (
    (IntegralType, _INTEGER_PATTERN),
    (FractionalType, _DECIMAL_PATTERN),
    (DateType, _ISO_DATE_PATTERN),
)


def strict_cast(text: Column, target_type: DataType) -> Column:
    """Cast text to `target_type`, returning null if it is malformed or out of range.

    A regular cast would also accept `NaN` or `1d` as a number, and `2019-1` as a date.
    """
    for base_type, pattern in _TYPE_PATTERNS:
        if isinstance(target_type, base_type):
            return when(text.rlike(pattern), text.try_cast(target_type))
    return text.try_cast(target_type)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return ltrim(line) == ""


def unescape_path(path: Column) -> Column:
    """Percent-decode a URI or partition name, preserving `+`. Paths with malformed escapes are returned unchanged."""
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)


def quoted(name: str) -> str:
    """Quote an identifier with backticks so dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"
