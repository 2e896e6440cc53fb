"""Helpers for category paths: slash-separated ids, starting at the root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import split, substring_index

CATEGORY_LEVELS = 4


def path_levels(path: Column | str) -> Column:
    """Return up to the first ``CATEGORY_LEVELS`` path segments as an array."""
    return F.slice(split(path, "/"), 1, CATEGORY_LEVELS)


def top_level(path: Column | str) -> Column:
    """Return the first path segment."""
    return substring_index(path, "/", 1)


def last_level(path: Column | str) -> Column:
    """Return the last path segment, regardless of depth."""
    return substring_index(path, "/", -1)
