"""Expressions for the reporting calendar and audit timestamps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    localtimestamp,
    map_from_arrays,
    month,
    weekday,
    when,
    year,
)

# Inclusive bounds of the calendar dimension. Facts outside this range are kept with a null date.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)


def calendar_date(timestamp: Column) -> Column:
    """Return the date of ``timestamp``, or null if it is outside the calendar range."""
    day = timestamp.cast("date")
    return when(day.between(CALENDAR_START, CALENDAR_END), day)


def date_key(day: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def is_weekend(day: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(day) >= 5


def next_date_in(day: Column, days: list[date]) -> Column:
    """Return the date after ``day`` in the sorted list ``days``, or null if there is none."""
    from_dates, to_dates = (
        lit(dates).cast("array<date>") for dates in (days[:-1], days[1:])
    )
    return map_from_arrays(from_dates, to_dates)[day]


def audit_timestamp(run_at: datetime | None = None) -> Column:
    """Return the audit timestamp: ``run_at``, or the current time in the session time zone."""
    if run_at is None:
        return localtimestamp()
    return lit(run_at.isoformat(" ")).cast("timestamp_ntz")
