"""Build the marts with daily incremental loads or a full backfill."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelftally.functions.dates import audit_timestamp
from shelftally.functions.measures import LOOKBACK_DAYS
from shelftally.models import facts
from shelftally.models.dimensions import (
    DIMENSIONS,
    LAST_FILE_DAY,
    PRODUCT,
    Dimension,
    build_date_dimension,
)
from shelftally.models.staging import STAGED_COLUMNS, stage
from shelftally.operators.merge import conform_to_schema, upsert_if_newer
from shelftally.plans.publishing import refresh_catalog
from shelftally.session import materialize, run_concurrently, scratch_scope
from shelftally.sources.ledger import FINISHED
from shelftally.sources.raw import RawSource
from shelftally.sources.warehouse import CALENDAR, FACT, STAGING, Warehouse


def stage_day(
    warehouse: Warehouse, run_day: date, source: RawSource | None = None
) -> None:
    """Overwrite the staging table with the run day's file, read from the raw folder by default."""
    # This entry tells an interrupted run for another day that its staged rows were overwritten.
    warehouse.ledger.record(run_day, "claim_staging")
    warehouse.table(STAGING).replace(stage((source or warehouse.raw).read([run_day])))


def read_staged_batch(warehouse: Warehouse, run_day: date) -> DataFrame:
    """Read the staging table with ``file_day`` set to ``run_day``."""
    return warehouse.read(STAGING).withColumn("file_day", lit(run_day))


def merge_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    staged: DataFrame,
    run_at: datetime | None = None,
) -> None:
    """Upsert a dimension, setting ``updated_at`` only on inserted or updated members.

    Late-arriving or reprocessed older files don't overwrite data from newer files.
    """
    table = warehouse.table(dimension.table)
    members_df = dimension.build(staged).withColumn(
        "updated_at", audit_timestamp(run_at)
    )
    if table.exists():
        members_df = upsert_if_newer(
            table.read(), members_df, dimension.identity, LAST_FILE_DAY
        )
    table.replace(members_df)


def ensure_calendar(warehouse: Warehouse, run_at: datetime | None = None) -> None:
    """Create the date dimension if it doesn't exist."""
    table = warehouse.table(CALENDAR)
    if not table.exists():
        table.replace(
            build_date_dimension(warehouse.spark).withColumn(
                "updated_at", audit_timestamp(run_at)
            )
        )


def overwrite_facts(
    warehouse: Warehouse, facts_df: DataFrame, run_at: datetime | None = None
) -> None:
    """Overwrite the entire fact table with ``facts_df``."""
    warehouse.table(FACT).replace(
        facts_df.withColumn("loaded_at", audit_timestamp(run_at))
    )


def append_facts(
    warehouse: Warehouse,
    staged: DataFrame,
    run_day: date,
    run_at: datetime | None = None,
    whole_date: bool = False,
) -> None:
    """Append one file's facts, computing increments against the stored history.

    Replaces facts from earlier loads of the same file or, with ``whole_date``, all facts dated
    ``run_day``. Only the affected date partitions and those in the lookback window are read. A
    table with an older schema is migrated first.
    """
    table = warehouse.table(FACT)
    table.follow(facts.STORED_FACT_SCHEMA)
    is_stale = col("snapshot_date" if whole_date else "file_day") == run_day
    stale_days = [run_day] if whole_date else table.days_of_load(run_day)

    latest_day = (
        staged.agg(F.max(col("extracted_at").cast("date"))).first()[0] or date.min
    )
    lookback_days = [
        day
        for day in table.days()
        if run_day - timedelta(LOOKBACK_DAYS) <= day < latest_day
    ]
    history_df = table.read_days(lookback_days).filter(~is_stale.eqNullSafe(True))
    batch = facts.build_incremental_facts(staged, history_df, run_day).withColumn(
        "loaded_at", audit_timestamp(run_at)
    )
    table.replace_where(batch, is_stale, stale_days)


def load_facts(
    warehouse: Warehouse,
    staged: DataFrame,
    run_day: date,
    run_at: datetime | None = None,
) -> None:
    """Append facts, or run an initial load if the table is missing or contains only this file."""
    table = warehouse.table(FACT)
    if table.exists() and not table.was_built_from(run_day):
        append_facts(warehouse, staged, run_day, run_at)
    else:
        facts_df = facts.build_initial_facts(staged).withColumn(
            "loaded_at", audit_timestamp(run_at)
        )
        table.replace_as_arranged(facts_df)


def load_staged(
    warehouse: Warehouse,
    run_day: date,
    run_at: datetime | None = None,
    write_facts: Callable[..., None] = load_facts,
) -> None:
    """Load the staging table into the dimension and fact tables.

    The marts don't depend on each other, so all seven are written concurrently.
    """
    staged = read_staged_batch(warehouse, run_day)
    run_concurrently(
        warehouse.spark,
        partial(write_facts, warehouse, staged, run_day, run_at),
        partial(ensure_calendar, warehouse, run_at),
        *(
            partial(merge_dimension, warehouse, dim, staged, run_at)
            for dim in DIMENSIONS
        ),
    )
    refresh_catalog(warehouse)


def build_day(
    warehouse: Warehouse,
    run_day: date,
    source: RawSource | None = None,
    run_at: datetime | None = None,
) -> None:
    """Build all eight marts from the run day's file, creating those that don't exist."""
    stage_day(warehouse, run_day, source)
    load_and_commit_day(warehouse, run_day, run_at)


def load_and_commit_day(
    warehouse: Warehouse, run_day: date, run_at: datetime | None = None
) -> None:
    """Load the staged day and mark it finished. Empty days stay pending, as files may be late."""
    load_staged(warehouse, run_day, run_at)
    if not warehouse.read(STAGING).isEmpty():
        warehouse.ledger.record(run_day, FINISHED)


def backfill(
    warehouse: Warehouse,
    source: RawSource | None = None,
    days: Sequence[date] | None = None,
    run_at: datetime | None = None,
) -> None:
    """Rebuild the fact table from the files for ``days`` (default: all) and upsert the dimensions.

    Files are staged once for all tables, except that long product text columns go directly to the
    product dimension, their only consumer. Stored facts with no raw file to rebuild from, such as
    migrated legacy facts, are retained and used as previous snapshots.
    """
    source = source or warehouse.raw
    days = source.days() if days is None else days
    table = warehouse.table(FACT)
    loads_without_file = (
        table.loads().difference(source.days()) if table.exists() else set()
    )
    retained_days = [day for day in loads_without_file if day]

    def write_facts(staged: DataFrame) -> None:
        if not loads_without_file:
            overwrite_facts(warehouse, facts.build_backfill_facts(staged), run_at)
            return
        is_retained = col("file_day").isNull() | col("file_day").isin(retained_days)
        retained_df = conform_to_schema(table.read(), facts.STORED_FACT_SCHEMA).filter(
            is_retained
        )
        facts_df = facts.backfill_with_stored_facts(retained_df, staged)
        table.replace(
            facts_df.withColumn(
                "loaded_at", coalesce("loaded_at", audit_timestamp(run_at))
            )
        )

    raw_df = source.read(days)
    narrow_dims = [dim for dim in DIMENSIONS if dim is not PRODUCT]
    shared_cols = [
        *facts.INPUT_COLUMNS,
        *(name for dim in narrow_dims for name in dim.input_columns),
    ]
    with scratch_scope():
        staged = materialize(stage(raw_df, shared_cols))
        inputs = {dim: dim.versions(staged) for dim in narrow_dims}
        inputs[PRODUCT] = stage(raw_df, PRODUCT.input_columns)
        run_concurrently(
            warehouse.spark,
            partial(write_facts, staged),
            partial(ensure_calendar, warehouse, run_at),
            *(
                partial(merge_dimension, warehouse, dim, inputs[dim], run_at)
                for dim in inputs
            ),
        )
    warehouse.ledger.record_rebuild([*retained_days, *days])
    refresh_catalog(warehouse)


def migrate_legacy_marts(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Initialize the warehouse by migrating a legacy deployment's marts to the current schema.

    Facts are deduplicated across repeated loads and given snapshot keys and increments. Marts
    missing from the deployment are created empty, so every report and test can run immediately.
    """
    if existing_tables := [name for name in tables if warehouse.table(name).exists()]:
        raise ValueError(f"The warehouse already has {', '.join(existing_tables)}.")
    target = Warehouse(warehouse.spark, warehouse.root, tables)
    empty_df = stage(target.raw.read([]), [*STAGED_COLUMNS, "file_day"])
    writes = [partial(merge_dimension, target, dim, empty_df) for dim in DIMENSIONS]
    if FACT in tables:
        writes.append(
            partial(
                target.table(FACT).replace,
                facts.backfill_with_stored_facts(tables[FACT], empty_df),
            )
        )
    if not target.table(STAGING).exists():
        writes.append(partial(target.table(STAGING).replace, empty_df.drop("file_day")))
    run_concurrently(target.spark, partial(ensure_calendar, target), *writes)
    refresh_catalog(warehouse)
