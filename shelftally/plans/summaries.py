"""Job summaries computed from the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from shelftally.functions import keys
from shelftally.models import facts
from shelftally.models.dimensions import DIMENSIONS
from shelftally.operators.days import collect_distinct_days
from shelftally.operators.dedup import deduplicate_by_key
from shelftally.operators.merge import union_all
from shelftally.plans import build
from shelftally.session import materialize
from shelftally.sources.raw import RawSource
from shelftally.sources.warehouse import CALENDAR, FACT, STAGING, Warehouse

# Key column by table name, for the daily merge targets and for all marts respectively.
_MERGE_KEYS = {dimension.table: dimension.key for dimension in DIMENSIONS} | {
    FACT: "snapshot_id"
}
_MART_KEYS = {STAGING: "product_id", CALENDAR: "date_id"} | _MERGE_KEYS


def summarize_mart_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct key count and key range of each mart."""
    return (
        _read_stored_keys(warehouse, _MART_KEYS)
        .groupBy("table_name")
        .agg(
            count("stored").alias("row_count"),
            count_distinct("key").alias("distinct_keys"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )


def build_day_with_changes(
    warehouse: Warehouse, run_day: date, raw: RawSource | None = None
) -> DataFrame:
    """Run the daily build and return key counts per table: before, inserted, matched and after.

    Only fact partitions affected by the load are compared before and after. Keys in the other
    partitions are counted once for the totals, an extra scan that ``build.build_day`` avoids.
    """
    build.stage_day(warehouse, run_day, raw)
    fact_table = warehouse.table(FACT)
    staged_df = warehouse.read(STAGING)
    staged_dates_df = staged_df.select(col("extracted_at").cast("date").alias("day"))
    affected_days = sorted(
        {
            *collect_distinct_days(staged_dates_df, "day"),
            *fact_table.days_of_load(run_day),
        }
    )
    in_target = col("stored")
    in_batch = col("batch")
    pre_load_counts_df = materialize(
        union_all(
            [
                _read_stored_keys(warehouse, _MERGE_KEYS, affected_days),
                _extract_batch_keys(staged_df),
            ]
        )
        .groupBy("table_name", "key")
        .agg(
            (count(in_target) > 0).alias("stored"), (count(in_batch) > 0).alias("batch")
        )
        .groupBy("table_name")
        .agg(
            count_if(in_target).alias("keys_before"),
            count_if(in_batch & ~in_target).alias("keys_inserted"),
            count_if(in_batch & in_target).alias("keys_matched"),
        )
    )
    build.load_and_commit_day(warehouse, run_day)
    post_load_keys = _read_stored_keys(warehouse, _MERGE_KEYS, affected_days).groupBy(
        "table_name"
    )
    counts_df = pre_load_counts_df.join(
        post_load_keys.agg(count_distinct("key").alias("keys_after")), "table_name"
    )
    unaffected_df = fact_table.read_days(
        sorted(set(fact_table.days()).difference(affected_days))
    )
    unaffected_key_count = unaffected_df.agg(count_distinct("snapshot_id")).scalar()
    offset = when(col("table_name") == FACT, unaffected_key_count).otherwise(0)
    return counts_df.withColumns(
        {name: col(name) + offset for name in ("keys_before", "keys_after")}
    )


def with_merge_action(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Add ``merge_action`` to a merged dimension by comparing ``updated_at`` before and after."""
    previous_updated_at = col("earlier_stamp")
    action = (
        when(previous_updated_at.isNull(), "inserted")
        .when(previous_updated_at == col("updated_at"), "kept")
        .otherwise("updated")
    )
    timestamps_df = before_df.groupBy(key).agg(
        F.max("updated_at").alias("earlier_stamp")
    )
    labeled_df = after_df.join(timestamps_df, key, "left").withColumn(
        "merge_action", action
    )
    return labeled_df.drop("earlier_stamp")


def summarize_daily_loads(warehouse: Warehouse) -> DataFrame:
    """Summarize staged rows, new products, facts and sales per file loaded by ``load_pending``."""
    stage_entries_df = warehouse.ledger.read().filter(col("staged_rows").isNotNull())
    loads_df = deduplicate_by_key(
        stage_entries_df, ["run_day"], [desc("entry")]
    ).select(col("run_day").alias("file_day"), "staged_rows", "new_products")
    fact_table = warehouse.table(FACT)
    units = col(facts.INCREMENT_COLUMN)
    fact_days = {
        day
        for run_day in collect_distinct_days(stage_entries_df, "run_day")
        for day in fact_table.days_of_load(run_day)
    }
    fact_totals_df = (
        fact_table.read_days(sorted(fact_days))
        .groupBy("file_day")
        .agg(
            count("*").alias("fact_rows"),
            F.sum(units).alias("units"),
            F.sum(units * col("price")).alias("revenue"),
        )
    )
    return loads_df.join(fact_totals_df, "file_day", "left").fillna(0)


def _read_stored_keys(
    warehouse: Warehouse,
    table_keys: dict[str, str],
    fact_days: list[date] | None = None,
) -> DataFrame:
    """Read the stored keys, adding a null-key row per table so that empty tables are reported."""

    def read_table(name: str) -> DataFrame:
        full_scan = name != FACT or fact_days is None
        return (
            warehouse.read(name)
            if full_scan
            else warehouse.table(FACT).read_days(fact_days)
        )

    table_names = explode(lit(list(table_keys))).alias("table_name")
    key_dfs = (
        read_table(name).select(
            lit(name).alias("table_name"),
            col(key).cast("long").alias("key"),
            lit(True).alias("stored"),
        )
        for name, key in table_keys.items()
        if warehouse.table(name).exists()
    )
    return union_all(
        [warehouse.spark.range(0, 1, numPartitions=1).select(table_names), *key_dfs]
    )


def _extract_batch_keys(staged_df: DataFrame) -> DataFrame:
    keyed_df = staged_df.withColumns(
        {
            "category_id": keys.category_key(),
            "delivery_id": keys.delivery_key(),
            "snapshot_id": when(facts.is_priced(), keys.snapshot_key()),
        }
    )
    keys_by_table_df = keyed_df.select(
        *(col(key).alias(name) for name, key in _MERGE_KEYS.items())
    )
    return (
        keys_by_table_df.unpivot([], None, "table_name", "key")
        .dropna()
        .withColumn("batch", lit(True))
    )
