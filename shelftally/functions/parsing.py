"""Strict string parsers that return null for unparseable values instead of raising.

Spark's casts are too permissive for dirty data. They accept ``2026`` as a timestamp, ``yes`` as
true and ``nan`` as a number, so each cast here is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    octet_length,
    regexp_replace,
    rint,
    try_make_timestamp_ntz,
    when,
)

# Whitespace as defined by Java, in code point order. Excludes non-breaking spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)

# Accepted formats for numbers, true flags and snapshot timestamps.
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
TRUE_FLAG_PATTERN = r"(?i:true|1)"
SNAPSHOT_TIME_PATTERN = (
    r"(?!0000)(\d{4})(?:(\d\d)(\d\d)|-(\d\d)-(\d\d)( \d\d:\d\d:\d\d(?:\.\d{1,6})?)?)"
)

_LONG_LIMIT = float(2**63)


def _full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing surrounding whitespace."""
    return rf"\A\p{{javaWhitespace}}*{pattern}\p{{javaWhitespace}}*\z"


def _trim(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def clean_text(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    # Trimming a set of characters decodes the entire string. Most values can skip it: their first
    # character sorts before the first non-ASCII space and their last byte is printable ASCII.
    is_trimmed = text.between("!", "\u167f") & text.cast("binary").substr(
        -1, 1
    ).between(b"!", b"~")
    trimmed = when(is_trimmed, text).otherwise(_trim(text))
    return when(trimmed.isNotNull() & (trimmed != ""), trimmed)


def is_integer(text: Column) -> Column:
    """Check whether the text represents an integer of any size."""
    return text.rlike(_full_match_pattern(INTEGER_PATTERN))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed digits as ``data_type``; overflow, ``12.0`` and ``1,250`` yield null."""
    return when(is_integer(text), _trim(text).try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent as a double."""
    number = _trim(text).try_cast("double")
    return when(
        text.rlike(_full_match_pattern(DECIMAL_PATTERN))
        & (F.abs(number) < float("inf")),
        number,
    )


def parse_flag(text: Column) -> Column:
    """Parse ``true`` (case-insensitive) and ``1`` as true, and any other text as false."""
    return text.rlike(_full_match_pattern(TRUE_FLAG_PATTERN))


def parse_snapshot_time(text: Column) -> Column:
    """Parse a valid ``yyyyMMdd`` or ``yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]`` value as ``timestamp_ntz``."""
    # Fast path: nearly all values are eight digits, which arithmetic parses faster than a regex.
    digits, zero = text.try_cast("int"), lit(0)
    is_compact_date = (octet_length(text) == 8) & (digits >= 10_000_000)
    year = (digits / 10_000).cast("int")
    month = (digits / 100).cast("int") % 100
    day = digits % 100
    normalized = regexp_replace(
        text, _full_match_pattern(SNAPSHOT_TIME_PATTERN), "$1-$2$4-$3$5$6"
    )
    return when(
        is_compact_date, try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    ).when(
        text.rlike(_full_match_pattern(SNAPSHOT_TIME_PATTERN)),
        normalized.try_cast("timestamp_ntz"),
    )


def nearest_long(number: Column) -> Column:
    """Round to the nearest bigint, with ties away from zero; return null for NaN or overflow."""
    in_range = (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT)
    rounded = when(number == rint(number), number).otherwise(F.round(number))
    return when(in_range, rounded.cast("long"))
