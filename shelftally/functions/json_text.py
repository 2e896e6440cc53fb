"""Strict JSON handling for cases where Spark's parser is too permissive."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Sentinel token, generated randomly on each run to avoid collisions with input data.
_MARK = f"m{uuid.uuid4().hex}"


def parse_strict_json(text: Column, schema: StructType) -> Column:
    """Parse ``text``, returning null unless it is one complete JSON object that matches ``schema``."""
    # The parser stops after the first value. Wrapping the input in an array that must end with the
    # sentinel forces a full parse and detects input that closes the array or adds elements to it.
    item_schema = StructType([*schema.fields, StructField(_MARK, BooleanType())])
    envelope_schema = (
        StructType().add(_MARK, ArrayType(item_schema)).add("error", "string")
    )
    wrapped_json = concat(lit(f'{{"{_MARK}":['), text, lit(f',{{"{_MARK}":true}}]}}'))

    def is_valid(parsed: Column) -> Column:
        items = parsed[_MARK]
        return (
            parsed["error"].isNull() & (array_size(items) == 2) & get(items, 1)[_MARK]
        )

    def extract_payload(parsed: Column) -> Column:
        return parsed[_MARK][0].dropFields(_MARK)

    valid_envelopes = F.filter(
        array(from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)), is_valid
    )
    return get(transform(valid_envelopes, extract_payload), 0)


def blank_strings(text: Column) -> Column:
    """Replace JSON string values with empty strings, preserving keys. See ``infer_json_type``."""
    return regexp_replace(
        text, rf'("{_STRING_BODY_PATTERN}"\s*:)|("){_STRING_BODY_PATTERN}"', "$1$2$2"
    )


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value extracted as a string from the output of ``blank_strings``.

    Read as strings, ``3`` and ``"3"`` are identical. After blanking, only JSON strings are empty.
    """
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def mark_backslashes(text: Column) -> Column:
    """Insert a sentinel after each escaped backslash in JSON strings.

    After parsing, this distinguishes literal text that looks like an escape sequence from a real
    escape in nested JSON. ``unescape_wide_characters`` removes the sentinels.
    """
    marked = regexp_replace(text, r"\\(?:\\|u005[cC])", f"$0{_MARK}")
    return when(text.contains("\\\\") | text.contains("\\u005"), marked).otherwise(text)


def unescape_wide_characters(text: Column) -> Column:
    """Decode the surrogate pairs (e.g. emoji) that Spark escapes in nested JSON text.

    All other backslashes and quotes are escaped again, then the result is parsed as a JSON string.
    """
    needs_unescape = text.contains("\\uD") & text.rlike(r"\A[\[{]")
    escaped = regexp_replace(text, r'(\\)\\|(\\(?!uD[89A-F])|")', r"\\$2$1$1$1")
    decoded = from_json(format_string('["%s"]', escaped), "array<string>")[0]
    return replace(
        when(needs_unescape, coalesce(decoded, text)).otherwise(text), lit(_MARK)
    )
