"""Operators for short time series, such as one product's daily snapshots.

Each key's distinct observations are collected into a sorted array. Duplicates are removed by
map-side aggregation, so one shuffle both deduplicates and orders the data, and array length depends
on the number of crawls rather than the number of duplicates. Don't use these operators with keys
whose distinct row count grows with the catalogue, such as sellers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    log2,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)


def with_previous_row(
    df: DataFrame,
    key: str,
    time_col: str,
    is_eligible: Callable[[Column, Column], Column] | None = None,
    min_time: Callable[[Column], Column] | None = None,
    with_least: bool = False,
) -> DataFrame:
    """Deduplicate by ``key`` and ``time_col``, adding the preceding row as the struct ``previous``.

    Also adds a zero-based ``position`` and ``series_length``. Timestamp ties keep the greatest row,
    comparing columns from left to right. With ``is_eligible(row, earlier)``, ``previous`` is the
    latest earlier row that satisfies the predicate. ``min_time(row)`` is a lower bound on eligible
    timestamps, which limits the search regardless of series length. ``with_least`` adds the struct
    ``least``, the smallest row with the same key and timestamp.
    """
    value_cols = [name for name in df.columns if name not in (key, time_col)]
    observations = col("_seen")
    series = col("_series")
    last_per_time = F.filter(
        observations,
        lambda x, i: ~x[time_col].eqNullSafe(get(observations, i + 1)[time_col]),
    )

    def is_first_at_time(row: Column, position: Column) -> Column:
        return (position == 0) | ~row[time_col].eqNullSafe(
            get(observations, position - 1)[time_col]
        )

    def find_latest_eligible(row: Column, position: Column) -> Column:
        offset = lit(0)
        if min_time is not None:
            offset = _find_partition_point(
                series, position, lambda item: item[time_col] < min_time(row)
            )
        candidates = F.slice(series, offset + 1, position - offset)
        latest_match = try_element_at(
            F.filter(candidates, lambda item: is_eligible(row, item)), lit(-1)
        )
        adjacent = get(series, position - 1)
        return when(is_eligible(row, adjacent), adjacent).otherwise(latest_match)

    if is_eligible is None:
        previous = F.slice(array_prepend(series, get(series, -1)), 1, size(series))
    else:
        previous = transform(series, find_latest_eligible)
    # Zip the arrays before exploding to avoid copying the full series into every row.
    extra_arrays = {"previous": previous}
    array_cols = [last_per_time.alias("_series")]
    if with_least:
        extra_arrays["least"] = F.slice("_firsts", 1, size(series))
        array_cols.append(F.filter(observations, is_first_at_time).alias("_firsts"))
    pairs = arrays_zip(
        series, *(array.alias(name) for name, array in extra_arrays.items())
    )
    extra_cols = (f"_pair.{name}" for name in extra_arrays)
    return (
        df.groupBy(key)
        .agg(sort_array(collect_set(struct(time_col, *value_cols))).alias("_seen"))
        .select(key, *array_cols)
        .select(key, size(series).alias("series_length"), pairs.alias("_pairs"))
        .select(
            key, "series_length", posexplode_outer("_pairs").alias("position", "_pair")
        )
        .select(key, "_pair._series.*", *extra_cols, "position", "series_length")
    )


def _find_partition_point(
    items: Column, limit: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count matches in the first ``limit`` items by binary search. Matches must form a prefix."""

    def step(count: Column, power: Column) -> Column:
        probe = count + F.pow(2, power).cast("int")
        return when(
            (probe <= limit) & predicate(get(items, probe - 1)), probe
        ).otherwise(count)

    return aggregate(sequence(log2(limit + 1).cast("int"), lit(0)), lit(0), step)


def asof_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``: the key's latest ``history_df`` row with a strictly earlier ``time_col``.

    Ties are broken by the greatest ``value_cols``, and null timestamps never match. The history is
    aggregated to one row per key first to avoid join fan-out.
    """
    history_by_key = history_df.groupBy(key).agg(
        collect_set(struct(time_col, *value_cols)).alias("_earlier")
    )
    latest = array_max(
        F.filter("_earlier", lambda item: item[time_col] < col(time_col))
    )
    return (
        df.join(history_by_key, key, "left")
        .withColumn("previous", latest)
        .drop("_earlier")
    )


def rolling_sum_by_day(
    value: Column | str, key: str, date_col: str, start: int, end: int
) -> Column:
    """Sum ``value`` per key from ``start`` to ``end`` calendar days after ``date_col``, inclusive.

    Computed as the difference of two running sums, so the cost is independent of the window size.
    """
    window = Window.partitionBy(key).orderBy(unix_date(date_col))

    def running_sum(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(value).over(frame), lit(0))

    return running_sum(end) - running_sum(start - 1)
