"""Extract values from nested payloads stored as strings.

Older raw files contain Python literals (single quotes, ``None``), which are not valid JSON, while
newer files contain JSON. These patterns accept both quote styles at any nesting depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_extract_all, transform

from shelftally.functions.parsing import parse_integer

# Captures a non-empty quoted value, up to the next occurrence of its opening quote character.
_QUOTED_VALUE_PATTERN = r"""['"]((?<=')[^']++(?=')|(?<=")[^"]++(?="))"""


def _key_pattern(key: str) -> str:
    """Build a regex for an exact quoted key and its colon. The literal prefix speeds up matching."""
    return rf"""{key}(?:(?<='{key})'|(?<="{key})"):\s*"""


def _extract_matches(payload: Column, pattern: str) -> Column:
    return regexp_extract_all(payload, lit(pattern), 1)


def extract_text_value(payload: Column, key: str) -> Column:
    """Return the first non-empty quoted value of ``key``, or null."""
    return get(_extract_matches(payload, _key_pattern(key) + _QUOTED_VALUE_PATTERN), 0)


def extract_badge_text(badges: Column, code: str) -> Column:
    """Return the first non-empty ``text`` that follows a badge with the given ``code``, or null."""
    code_pattern = rf"""{_key_pattern("code")}(?:'{code}'|"{code}")"""
    return get(
        _extract_matches(
            badges,
            code_pattern + "(?s:.*?)" + _key_pattern("text") + _QUOTED_VALUE_PATTERN,
        ),
        0,
    )


def sold_counter(payload: Column) -> Column:
    """Parse an integer from the ``value`` key, falling back to the entire payload, then to null."""
    # The lambda also keeps the staging projection out of whole-stage code generation, where all
    # its columns would share one method that is too long for the JVM to compile.
    counts = transform(
        _extract_matches(payload, _key_pattern("value") + r"(\d+)"),
        lambda n: n.try_cast("int"),
    )
    return coalesce(get(counts, 0), parse_integer(payload, "int"))
