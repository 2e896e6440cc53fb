"""Fact table repairs: restate increments for late-arriving rows and deduplicate after reruns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, xxhash64

from shelftally.functions.keys import snapshot_key
from shelftally.models import facts
from shelftally.models.staging import SNAPSHOT_KEY
from shelftally.operators.days import collect_distinct_days
from shelftally.operators.dedup import deduplicate_by_key
from shelftally.quality.checks import find_duplicate_keys
from shelftally.session import materialize
from shelftally.sources.warehouse import FACT, Warehouse


class DuplicateSnapshotsError(ValueError):
    """Raised when a snapshot key is not unique after a merge."""


def restate_increments(warehouse: Warehouse) -> DataFrame:
    """Recompute the stored increments from the full snapshot history and return the corrections.

    A late-arriving row invalidates two increments: its own and the next snapshot's. Only
    partitions with a correction are rewritten, and only the increment column changes.
    """
    fact_table = warehouse.table(FACT)
    fact_table.follow(facts.STORED_FACT_SCHEMA)
    loaded = col(facts.INCREMENT_COLUMN)
    restated = col("restated_increment")
    # An initial load keeps duplicate snapshots, so identify rows by file name and row index.
    row_id = xxhash64("_metadata.file_name", "_metadata.row_index")
    join_keys = [*SNAPSHOT_KEY, "place"]
    corrections_df = materialize(
        facts.with_previous_stored_snapshot(
            fact_table.read().withColumn("place", row_id)
        )
        .withColumn("restated_increment", facts.increment_within_lookback())
        .filter(col("full_date").isNotNull() & ~loaded.eqNullSafe(restated))
        .select(
            *join_keys,
            "full_date",
            "file_day",
            loaded.alias("loaded_increment"),
            restated,
            ((restated - coalesce(loaded, lit(0))) * col("price")).alias(
                "revenue_change"
            ),
        )
    )
    affected_df = fact_table.read_days(
        collect_distinct_days(corrections_df, "full_date")
    )
    fact_table.replace_days(
        affected_df.withColumn("place", row_id)
        .join(corrections_df.select(*join_keys, restated), join_keys, "left")
        .withColumn(facts.INCREMENT_COLUMN, coalesce(restated, loaded))
        .select(*affected_df.columns)
    )
    return corrections_df.drop("extracted_at", "place")


def deduplicate_facts(warehouse: Warehouse) -> list[date]:
    """Deduplicate the fact table on the snapshot key and return the rewritten days.

    From each snapshot's latest load, keep the row that carries the sales increment.
    """
    fact_table = warehouse.table(FACT)
    fact_table.follow(facts.STORED_FACT_SCHEMA)
    duplicates_df = find_duplicate_keys(
        fact_table.read(), [*SNAPSHOT_KEY, "snapshot_date"]
    )
    affected_days = collect_distinct_days(duplicates_df, "snapshot_date")
    order_by = [
        desc("loaded_at"),
        "copy_number",
        *map(desc, [facts.INCREMENT_COLUMN, "quantity_sold"]),
    ]
    fact_table.replace_days(
        deduplicate_by_key(fact_table.read_days(affected_days), SNAPSHOT_KEY, order_by)
    )
    return affected_days


def merge_loads(warehouse: Warehouse, loads_df: DataFrame) -> None:
    """Upsert loads into the fact table on the snapshot key so that reruns are idempotent.

    For each key in ``loads_df``, keep the row with the latest ``loaded_at``. All input columns
    are preserved.
    """
    fact_table = warehouse.table(FACT)
    latest_df = deduplicate_by_key(
        loads_df, SNAPSHOT_KEY, [desc("loaded_at")]
    ).withColumns(
        {
            "snapshot_id": snapshot_key(),
            "snapshot_date": col("extracted_at").cast("date"),
        }
    )
    affected_days = fact_table.upsert_days(latest_df, SNAPSHOT_KEY)
    if not find_duplicate_keys(
        fact_table.read_days(affected_days), ["snapshot_id"]
    ).isEmpty():
        raise DuplicateSnapshotsError(
            f"snapshot_id is not unique in {fact_table.path}."
        )
