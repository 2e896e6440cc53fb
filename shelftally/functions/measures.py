"""Expressions for sales measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_subtract, when

# Counter readings older than this many days are too stale to use as a sales baseline.
LOOKBACK_DAYS = 30


def counter_increment(current: Column, previous: Column) -> Column:
    """Return a cumulative counter's increase, or 0 if it decreased or has no previous value."""
    return greatest(try_subtract(current, previous), lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def is_below_percent(value: Column, percent: int, baseline: Column) -> Column:
    """Check whether ``value`` is strictly below ``percent`` of ``baseline``, using exact arithmetic."""
    return value.cast("decimal(20)") * 100 < baseline.cast("decimal(20)") * percent
