"""Warehouse jobs, each run against a data directory in its own temporary warehouse.

The run day is the date of the latest file. Each function returns the stored output of its job.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shelftally.models import facts
from shelftally.models.dimensions import (
    BRAND,
    CATEGORY,
    DELIVERY,
    PRODUCT,
    SELLER,
    Dimension,
)
from shelftally.models.staging import SNAPSHOT_KEY, combine_feeds, rejected_rows, stage
from shelftally.models.star import StoredStarSchema
from shelftally.plans import build, daily, repairs, summaries
from shelftally.quality.suite import check_marts
from shelftally.sources import catalog
from shelftally.sources.inputs import Crawl, read_input
from shelftally.sources.raw import RawTable
from shelftally.sources.warehouse import CALENDAR, FACT, STAGING, Warehouse

_AUDIT_COLUMNS = ("last_file_day", "updated_at")


def register_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows partitioned by day, register the table and summarize each partition."""
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.write(read_input(spark, data_dir, "raw_products"))
    return catalog.summarize_raw_table(catalog.register_raw_table(warehouse))


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with the cleaned, typed rows from the run day's file."""
    warehouse = Warehouse.temporary(spark)
    raw = RawTable.open(spark, data_dir)
    build.stage_day(warehouse, raw.newest_day(), raw)
    return warehouse.read(STAGING)


def stage_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the text feed (all string columns), replacing malformed values with defaults."""
    raw_df = read_input(spark, data_dir, "raw_products_text")
    return Warehouse.temporary(spark).store(STAGING, stage(raw_df))


def text_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine text feed rows that fail staging; return them with failed column and reason."""
    raw_df = read_input(spark, data_dir, "raw_products_text")
    rejected_df = Warehouse.temporary(spark).store(
        "rejected_products", rejected_rows(raw_df)
    )
    return rejected_df.select(
        "file_day", "id", "seller_id", "extracted_at", "failed_column", "reason"
    )


def union_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the typed and text feeds into one history table; typed rows take precedence."""
    feeds = {
        "typed": read_input(spark, data_dir, "raw_products"),
        "text": read_input(spark, data_dir, "raw_products_text"),
    }
    return Warehouse.temporary(spark).store("product_history", combine_feeds(feeds))


def resolve_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's brand, origin and brand name source (column or payload)."""
    columns = [*SNAPSHOT_KEY, "brand_id", "brand_name", "brand_source", "origin"]
    return stage(read_input(spark, data_dir, "raw_products"), columns).distinct()


def dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all files into the stored product dimension, keeping the latest attributes."""
    return _merge_into_stored(spark, data_dir, PRODUCT, "stored_products")


def dim_brand_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all files into the stored brand dimension, keyed by source or synthetic ID."""
    return _merge_into_stored(spark, data_dir, BRAND, "stored_brands")


def dim_seller_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all files into the stored seller dimension."""
    return _merge_into_stored(spark, data_dir, SELLER, "stored_sellers")


def dim_category_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the run day's file into the category dimension built from earlier files."""
    return _merge_run_day(spark, data_dir, CATEGORY)


def dim_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the run day's file into the delivery dimension built from earlier files."""
    return _merge_run_day(spark, data_dir, DELIVERY)


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and count the staged rows for each date."""
    warehouse = Warehouse.temporary(spark)
    build.ensure_calendar(warehouse)
    dates_df = warehouse.read(CALENDAR).drop("updated_at")
    staged_df = stage(read_input(spark, data_dir, "raw_products"), ["extracted_at"])
    counts_df = staged_df.groupBy(
        col("extracted_at").cast("date").alias("full_date")
    ).count()
    staged_row_count = coalesce("count", lit(0)).alias("staged_rows")
    return dates_df.join(counts_df, "full_date", "left").select(
        *dates_df.columns, staged_row_count
    )


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all files, converting cumulative counters to daily increments."""
    warehouse = Warehouse.temporary(spark)
    staged_df = stage(read_input(spark, data_dir, "raw_products"), facts.INPUT_COLUMNS)
    build.overwrite_facts(warehouse, facts.build_backfill_facts(staged_df))
    return warehouse.read(FACT).select(*facts.FACT_COLUMNS)


def fact_first_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial fact table load, with all files in a single batch."""
    warehouse = Warehouse.temporary(spark)
    raw = RawTable.open(spark, data_dir)
    build.load_facts(
        warehouse, stage(raw.read(), facts.INPUT_COLUMNS), raw.newest_day()
    )
    return warehouse.read(FACT).select(*facts.FACT_COLUMNS)


def fact_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table from earlier files, append the run day and return the new rows."""
    warehouse = Warehouse.temporary(spark)
    raw = RawTable.open(spark, data_dir)
    run_day = raw.newest_day()
    staged_df = stage(raw.read(), facts.INPUT_COLUMNS)
    file_day = col("file_day")
    build.overwrite_facts(
        warehouse, facts.build_backfill_facts(staged_df.filter(file_day < run_day))
    )
    build.append_facts(warehouse, staged_df.filter(file_day == run_day), run_day)
    return warehouse.read(FACT).filter(file_day == run_day).select(*facts.FACT_COLUMNS)


def fact_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the oldest file to a legacy fact table, migrating the table to the current schema."""
    warehouse = Warehouse.temporary(
        spark, {FACT: read_input(spark, data_dir, "stored_snapshots")}
    )
    raw = RawTable.open(spark, data_dir)
    first_day = min(raw.days(), default=date.today())
    build.load_facts(
        warehouse, stage(raw.read([first_day]), facts.INPUT_COLUMNS), first_day
    )
    return warehouse.read(FACT).select(*facts.FACT_COLUMNS)


def fact_rerun_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an append-only fact table's loads on the snapshot key and count copies per key."""
    warehouse = Warehouse.temporary(spark)
    loads_df = read_input(spark, data_dir, "stored_snapshots")
    latest_loaded_at = loads_df.agg(F.max("loaded_at").cast("string")).first()[0]
    is_latest_load = col("loaded_at") == lit(latest_loaded_at).cast("timestamp_ntz")
    repairs.merge_loads(warehouse, loads_df.filter(~is_latest_load))
    repairs.merge_loads(warehouse, loads_df.filter(is_latest_load))
    copy_counts_df = loads_df.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("copies"))
    output_columns = (
        "seller_id",
        "brand_id",
        "date_id",
        "price",
        "quantity_sold",
        "loaded_at",
        "copies",
    )
    merged_df = warehouse.read(FACT).join(copy_counts_df, list(SNAPSHOT_KEY))
    return merged_df.select("snapshot_id", *SNAPSHOT_KEY, *output_columns)


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily fact loads, restate them for late-arriving rows and return the corrections."""
    warehouse = Warehouse.temporary(spark)
    staged_df = stage(read_input(spark, data_dir, "raw_products"), facts.INPUT_COLUMNS)
    build.overwrite_facts(warehouse, facts.simulate_daily_loads(staged_df))
    return repairs.restate_increments(warehouse)


def marts_first_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all eight marts from the run day's file and report their sizes."""
    warehouse = Warehouse.temporary(spark)
    raw = RawTable.open(spark, data_dir)
    build.build_day(warehouse, raw.newest_day(), raw)
    return summaries.summarize_mart_sizes(warehouse)


def marts_daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the marts from earlier files, load the run day and report how their keys changed."""
    warehouse = Warehouse.temporary(spark)
    raw = RawTable.open(spark, data_dir)
    (run_day,) = _backfill_except_latest(1, warehouse, raw)
    return summaries.build_day_with_changes(warehouse, run_day, raw)


def mart_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the marts from earlier files, load the run day and run the declared data tests."""
    warehouse = Warehouse.temporary(spark)
    raw = RawTable.open(spark, data_dir)
    (run_day,) = _backfill_except_latest(1, warehouse, raw)
    build.build_day(warehouse, run_day, raw)
    return check_marts(warehouse, run_day).report


def marts_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: load the last three files, fail during the second and resume."""
    warehouse = Warehouse.temporary(spark)
    raw = RawTable.open(spark, data_dir)
    pending_days = _backfill_except_latest(3, warehouse, raw)

    def interrupt_second_load(day: date, step: str) -> None:
        if day in pending_days[1:2] and step == "load":
            raise InterruptedError(
                f"Stopped with the facts of {day} written but not recorded."
            )

    with suppress(InterruptedError):
        daily.load_pending(warehouse, raw, on_step=interrupt_second_load)
    daily.load_pending(warehouse, raw)
    return summaries.summarize_daily_loads(warehouse)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all files, run the daily job for each crawled day and return its facts."""
    warehouse = Warehouse.temporary(spark)
    crawl = Crawl.read(spark, data_dir)
    build.backfill(warehouse, RawTable.open(spark, data_dir))
    for day in crawl.days:
        daily.run_day(warehouse, day, crawl)

    star = StoredStarSchema(warehouse)
    snapshots_df = star.sightings("primary_category_path")
    snapshots_df = snapshots_df.filter(col("snapshot_date").isin(*warehouse.raw.days()))
    for dimension, attribute in (
        (PRODUCT, "name"),
        (SELLER, "seller_name"),
        (BRAND, "brand_name"),
    ):
        snapshots_df = star.describe(snapshots_df, dimension, attribute)
    return snapshots_df.select(
        col("snapshot_date").alias("full_date"),
        "product_id",
        "seller_id",
        "brand_id",
        col("name").alias("product_name"),
        "seller_name",
        "brand_name",
        "primary_category_path",
        "price",
        "quantity_sold",
        facts.INCREMENT_COLUMN,
    )


def _backfill_except_latest(
    num_days: int, warehouse: Warehouse, raw: RawTable
) -> list[date]:
    """Backfill all but the latest ``num_days`` daily files and return the skipped days."""
    days = raw.days() or [date.today()]
    build.backfill(warehouse, raw, days[:-num_days])
    return days[-num_days:]


def _merge_into_stored(
    spark: SparkSession, data_dir: str, dimension: Dimension, input_name: str
) -> DataFrame:
    stored_df = read_input(spark, data_dir, input_name)
    warehouse = Warehouse.temporary(spark, {dimension.table: stored_df})
    staged_df = stage(
        read_input(spark, data_dir, "raw_products"), dimension.input_columns
    )
    build.merge_dimension(warehouse, dimension, staged_df)
    merged_df = summaries.with_merge_action(
        stored_df, warehouse.read(dimension.table), dimension.key
    )
    return merged_df.drop(*_AUDIT_COLUMNS)


def _merge_run_day(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    raw = RawTable.open(spark, data_dir)
    run_day = raw.newest_day()
    staged_df = stage(raw.read(), dimension.input_columns)
    build.merge_dimension(
        warehouse, dimension, staged_df.filter(col("file_day") < run_day)
    )
    build.merge_dimension(
        warehouse, dimension, staged_df.filter(col("file_day") == run_day)
    )
    return warehouse.read(dimension.table).drop(*_AUDIT_COLUMNS)
