"""Tests for warehouse job reruns, interruption recovery, resets and repairs."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from shelftally.models import facts
from shelftally.models.dimensions import PRODUCT
from shelftally.plans import build, daily, publishing, repairs, summaries
from shelftally.plans.daily import RunStatus
from shelftally.quality.suite import check_marts_incrementally, check_marts
from shelftally.reports import report
from shelftally.sources.raw import RawTable
from shelftally.sources.warehouse import FACT, MARTS, Warehouse
from tests.support import (
    make_crawl,
    day,
    make_df,
    midnight,
    make_raw_df,
    make_response,
    collect_sorted_rows,
    make_raw_row,
    make_staged_df,
)

RAW_FILE_ROWS = [
    make_raw_row(1, 0, 10),
    make_raw_row(2, 0, 5),
    make_raw_row(2, 1, 6),
    make_raw_row(1, 2, 17, name="renamed"),
    make_raw_row(3, 2, 1),
    make_raw_row(1, 1, 12, filed=3),
    make_raw_row(2, 3, 9),
    make_raw_row(2, 3, 9),
]


def collect_marts(warehouse):
    return {
        name: collect_sorted_rows(warehouse.read(name).drop("updated_at", "loaded_at"))
        for name in MARTS
    }


def make_stop_listener(stop_day, stop_step):
    def listener(run_day, step):
        if (run_day, step) == (stop_day, stop_step):
            raise InterruptedError

    return listener


def record(product_id, quantity_sold, **fields):
    return dict(
        id=product_id,
        seller_id=1,
        price=10,
        quantity_sold={"value": quantity_sold},
        **fields,
    )


def test_merge_dimension_sets_updated_at_only_on_upserted_rows(spark, warehouse):
    first_merge_at = datetime(2026, 3, 8, 0, 30)
    second_merge_at = datetime(2026, 3, 9)
    build.merge_dimension(
        warehouse, PRODUCT, make_staged_df(spark, RAW_FILE_ROWS[:2]), first_merge_at
    )
    build.merge_dimension(
        warehouse, PRODUCT, make_staged_df(spark, RAW_FILE_ROWS[3:5]), second_merge_at
    )
    timestamps = collect_sorted_rows(
        warehouse.read(PRODUCT.table), "product_id", "updated_at"
    )
    assert timestamps == [
        (1, second_merge_at),
        (2, first_merge_at),
        (3, second_merge_at),
    ]


def test_merge_dimension_applies_corrected_file_and_ignores_older_file(
    spark, warehouse
):
    for offset, name in ((5, "first"), (5, "second"), (4, "older")):
        build.merge_dimension(
            warehouse,
            PRODUCT,
            make_staged_df(spark, [make_raw_row(1, offset, name=name)]),
        )
    assert collect_sorted_rows(warehouse.read(PRODUCT.table), "name") == [("second",)]


def test_load_pending_loads_late_arriving_file_for_already_built_day(spark, warehouse):
    build.build_day(warehouse, day(0))
    warehouse.raw.write(make_raw_df(spark, RAW_FILE_ROWS[:2]))
    assert daily.load_pending(warehouse) == [day(0)]
    assert warehouse.read(FACT).count() == 2


def test_build_day_is_idempotent_and_corrected_file_replaces_previous_load(
    spark, warehouse
):
    warehouse.raw.write(make_raw_df(spark, RAW_FILE_ROWS))
    build.backfill(warehouse, days=[day(0), day(1), day(2)])
    build.build_day(warehouse, day(3))
    marts_before_rerun = collect_marts(warehouse)
    assert len(marts_before_rerun[FACT]) == 7
    build.build_day(warehouse, day(3))
    assert collect_marts(warehouse) == marts_before_rerun

    warehouse.raw.write(make_raw_df(spark, [make_raw_row(2, 3, 8)]))
    build.build_day(warehouse, day(3))
    fact_df = warehouse.read(FACT)
    reloaded_df = fact_df.filter(col("file_day") == day(3))
    assert collect_sorted_rows(reloaded_df, "product_id", facts.INCREMENT_COLUMN) == [
        (2, 2)
    ]
    assert fact_df.count() == 6


def test_reset_marts_preserves_raw_files_and_triggers_initial_build(spark, warehouse):
    warehouse.raw.write(make_raw_df(spark, RAW_FILE_ROWS))
    build.backfill(warehouse)
    warehouse.reset_marts()
    assert warehouse.raw.read().count() == len(RAW_FILE_ROWS)
    assert not warehouse.ledger.finished_days()
    build.build_day(warehouse, day(3))
    row_counts = dict(
        collect_sorted_rows(
            summaries.summarize_mart_sizes(warehouse), "table_name", "row_count"
        )
    )
    assert (row_counts["dim_product"], row_counts["dim_date"], row_counts[FACT]) == (
        2,
        4018,
        3,
    )


def test_resumed_load_pending_matches_uninterrupted_run(spark, warehouse, tmp_path):
    raw_table = RawTable(make_raw_df(spark, RAW_FILE_ROWS[2:]))
    baseline_warehouse = Warehouse(spark, str(tmp_path / "undisturbed"))
    daily.load_pending(baseline_warehouse, raw_table)
    for stop_listener in (
        make_stop_listener(day(2), "load"),
        make_stop_listener(day(3), "stage"),
    ):
        with pytest.raises(InterruptedError):
            daily.load_pending(warehouse, raw_table, stop_listener)
    assert daily.load_pending(warehouse, raw_table) == [day(3)]
    assert daily.load_pending(warehouse, raw_table) == []
    assert collect_marts(warehouse) == collect_marts(baseline_warehouse)
    assert collect_sorted_rows(summaries.summarize_daily_loads(warehouse)) == [
        (day(1), 1, 1, 1, 0, 0),
        (day(2), 2, 2, 2, 0, 0),
        (day(3), 3, 0, 2, 3, 300),
    ]


def test_interrupted_day_is_restaged_if_staging_was_overwritten(spark, warehouse):
    raw_table = RawTable(make_raw_df(spark, RAW_FILE_ROWS[:2]))
    with pytest.raises(InterruptedError):
        daily.load_pending(warehouse, raw_table, make_stop_listener(day(0), "load"))
    build.stage_day(warehouse, day(9), raw_table)
    daily.load_pending(warehouse, raw_table)
    assert warehouse.read(FACT).count() == 2


def test_daily_job_resumes_reports_failed_checks_and_is_idempotent(spark, warehouse):
    colliding_records = [
        record(1, 8, order_route="ab", freeship_campaign="c"),
        record(2, 1, order_route="a", freeship_campaign="bc"),
    ]
    pages = [[record(1, 5)], colliding_records, []]
    crawl = make_crawl(
        spark, [make_response(n, 1, 1, page, on=n) for n, page in enumerate(pages)]
    )
    assert daily.run_day(warehouse, day(0), crawl) is RunStatus.PASSED

    with pytest.raises(InterruptedError):
        daily.run_day(warehouse, day(1), crawl, make_stop_listener(day(1), "load"))
    steps = []
    status = daily.run_day(warehouse, day(1), crawl, lambda _, step: steps.append(step))
    assert (status, steps) == (RunStatus.FAILED_TESTS, ["load", "finished"])
    assert collect_sorted_rows(
        warehouse.read(FACT), "product_id", facts.INCREMENT_COLUMN
    ) == [(1, 0), (1, 3), (2, 0)]
    failed_checks_df = warehouse.read("test_results").filter("NOT passed")
    assert collect_sorted_rows(failed_checks_df) == [
        ("dim_delivery", "delivery_id", "unique", 1, False, day(1))
    ]
    run_statuses = collect_sorted_rows(
        warehouse.ledger.read().dropna(subset="status"), "run_day", "status"
    )
    assert run_statuses == [(day(0), "passed"), (day(1), "failed_tests")]

    marts_before_rerun = collect_marts(warehouse)
    daily.run_day(warehouse, day(1), crawl)
    assert daily.run_day(warehouse, day(2), crawl) is RunStatus.NO_RECORDS
    assert collect_marts(warehouse) == marts_before_rerun


def test_restated_daily_loads_match_backfill(spark, warehouse):
    staged_df = make_staged_df(spark, RAW_FILE_ROWS)
    for offset in range(4):
        build.append_facts(
            warehouse, staged_df.filter(col("file_day") == day(offset)), day(offset)
        )

    def collect_stored_facts():
        return collect_sorted_rows(warehouse.read(FACT), *facts.FACT_COLUMNS)

    assert collect_stored_facts() == collect_sorted_rows(
        facts.simulate_daily_loads(staged_df), *facts.FACT_COLUMNS
    )
    load_timestamps = collect_sorted_rows(
        warehouse.read(FACT), "snapshot_id", "loaded_at"
    )
    assert collect_sorted_rows(repairs.restate_increments(warehouse)) == [
        (1, day(2), day(2), 7, 5, -200)
    ]
    assert collect_stored_facts() == collect_sorted_rows(
        facts.build_backfill_facts(staged_df), *facts.FACT_COLUMNS
    )
    assert (
        collect_sorted_rows(warehouse.read(FACT), "snapshot_id", "loaded_at")
        == load_timestamps
    )
    assert repairs.restate_increments(warehouse).isEmpty()


def test_restating_duplicate_facts_assigns_increment_once_and_preserves_row_count(
    spark, warehouse
):
    rows = [
        make_raw_row(1, 0, 1),
        *[make_raw_row(1, 1, 5)] * 3,
        *[make_raw_row(1, 40, 9)] * 2,
    ]
    fact_df = facts.build_initial_facts(make_staged_df(spark, rows))
    build.overwrite_facts(
        warehouse, fact_df.withColumn(facts.INCREMENT_COLUMN, lit(None).cast("int"))
    )
    repairs.restate_increments(warehouse)
    assert collect_sorted_rows(warehouse.read(FACT), facts.INCREMENT_COLUMN) == [
        (0,)
    ] * 5 + [(4,)]
    assert repairs.restate_increments(warehouse).isEmpty()


def test_merge_loads_is_idempotent(spark, warehouse):
    fact_df = facts.build_backfill_facts(make_staged_df(spark, RAW_FILE_ROWS[:2]))
    repairs.merge_loads(warehouse, fact_df.withColumn("loaded_at", lit(1)))
    rerun_df = fact_df.filter("product_id = 2").withColumn("loaded_at", lit(2))
    for _ in range(2):
        repairs.merge_loads(warehouse, rerun_df)
        assert collect_sorted_rows(warehouse.read(FACT), "product_id", "loaded_at") == [
            (1, 1),
            (2, 2),
        ]


def test_initial_build_is_idempotent(spark, warehouse):
    first_file_rows = [
        make_raw_row(1, 0, 10, filed=1),
        make_raw_row(1, 1, 17),
        make_raw_row(1, 1, 17),
    ]
    warehouse.raw.write(make_raw_df(spark, first_file_rows))
    for _ in range(2):
        build.build_day(warehouse, day(1))
        assert collect_sorted_rows(warehouse.read(FACT), facts.INCREMENT_COLUMN) == [
            (0,),
            (0,),
            (7,),
        ]
    assert repairs.deduplicate_facts(warehouse) == [day(1)]
    assert collect_sorted_rows(warehouse.read(FACT), facts.INCREMENT_COLUMN) == [
        (0,),
        (7,),
    ]


def test_heavily_duplicated_row_is_written_by_multiple_tasks(spark, warehouse):
    single_row_df = make_staged_df(spark, [make_raw_row(1, 0)]).select(
        *facts.INPUT_COLUMNS
    )
    duplicates_df = single_row_df.withColumn(
        "n", explode(sequence(lit(1), lit(1_000_000)))
    ).drop("n")
    build.load_facts(warehouse, duplicates_df, day(0))
    rows_per_file = [
        n
        for _, n in collect_sorted_rows(
            warehouse.read(FACT).groupBy("_metadata.file_name").count()
        )
    ]
    assert sum(rows_per_file) == 1_000_000 and max(rows_per_file) <= 500_000


def test_daily_jobs_and_reruns_do_not_read_old_partitions(spark, warehouse):
    history_rows = [make_raw_row(1, offset, offset) for offset in (0, 5, 40, 59)]
    warehouse.raw.write(make_raw_df(spark, history_rows))
    build.backfill(warehouse)
    build.stage_day(warehouse, day(59))
    check_marts_incrementally(warehouse, day(59))
    # Corrupt the old partitions' files so that reading one would fail the job.
    for old_day in (day(0), day(5)):
        [parquet_file] = Path(warehouse.root).glob(
            f"facts/*/*/snapshot_date={old_day}/*.parquet"
        )
        parquet_file.write_bytes(b"not parquet")

    warehouse.raw.write(
        make_raw_df(spark, [make_raw_row(1, 60, 62), make_raw_row(2, 20, filed=60)])
    )
    crawl = make_crawl(spark, [make_response(1, 1, 1, [record(1, 70)], on=61)])
    for _ in range(2):
        build.build_day(warehouse, day(60))
        assert daily.run_day(warehouse, day(61), crawl) is RunStatus.PASSED
    loaded_df = warehouse.table(FACT).read_days([day(20), day(60), day(61)])
    assert collect_sorted_rows(loaded_df, "product_id", facts.INCREMENT_COLUMN) == [
        (1, 3),
        (1, 8),
        (2, 0),
    ]


def test_incremental_checks_match_full_checks(spark, warehouse):
    def verify_and_get_fact_failures():
        incremental_report = collect_sorted_rows(
            check_marts_incrementally(warehouse, day(0)).report
        )
        assert incremental_report == collect_sorted_rows(
            check_marts(warehouse, day(1)).report
        )
        return {
            row[1:3]: row[3] for row in incremental_report if row[0] == FACT and row[3]
        }

    raw_table = RawTable(
        make_raw_df(spark, [make_raw_row(1, 0), make_raw_row(1, 0), make_raw_row(7, 2)])
    )
    build.build_day(warehouse, day(0), raw_table)
    build.append_facts(
        warehouse,
        make_staged_df(spark, [make_raw_row(7, 1), make_raw_row(8, 1)]),
        day(1),
    )
    unique_check = ("snapshot_id", "unique")
    foreign_key_check = ("product_id", "relationships")
    assert verify_and_get_fact_failures() == {unique_check: 1, foreign_key_check: 2}
    build.build_day(warehouse, day(2), raw_table)
    assert verify_and_get_fact_failures() == {unique_check: 1, foreign_key_check: 1}
    repairs.deduplicate_facts(warehouse)
    build.append_facts(warehouse, make_staged_df(spark, []), day(1))
    assert verify_and_get_fact_failures() == {}


def test_migrated_facts_are_merged_reported_and_preserved_by_backfill(spark, warehouse):
    loads = [(-2, 3, -2), (-1, 5, -1), (-1, 6, 0), (-1, 6, 0)]
    rows = [
        (1, 100, quantity, midnight(offset), midnight(load_offset))
        for offset, quantity, load_offset in loads
    ]
    columns = "product_id long, price long, quantity_sold int"
    legacy_df = make_df(
        spark, rows, f"{columns}, extracted_at timestamp_ntz, loaded_at timestamp_ntz"
    )
    build.migrate_legacy_marts(warehouse, {FACT: legacy_df})
    migrated_sales = [(day(-2), 0, 0), (day(-1), 3, 300)]
    assert collect_sorted_rows(report(warehouse, "daily_sales")) == migrated_sales
    assert collect_sorted_rows(report(warehouse, "top_categories"), "category") == [
        ("unknown",)
    ]
    check_results_df = check_marts(warehouse, day(0)).report.filter(
        "column_name = 'snapshot_id'"
    )
    assert collect_sorted_rows(check_results_df, "passed") == [(True,), (True,)]

    warehouse.raw.write(make_raw_df(spark, RAW_FILE_ROWS[:2]))
    build.backfill(warehouse)
    assert collect_sorted_rows(report(warehouse, "daily_sales")) == [
        *migrated_sales,
        (day(0), 4, 400),
    ]


def test_registered_tables_and_views_reflect_each_daily_load(spark, warehouse):
    pages = [[record(1, 5, name="old")], [record(1, 8, name="new")]]
    crawl = make_crawl(
        spark, [make_response(n, 1, 1, page, on=n) for n, page in enumerate(pages)]
    )
    publishing.register_warehouse(warehouse)
    for offset in (0, 1):
        daily.run_day(warehouse, day(offset), crawl)
    new_session = spark.newSession()
    assert collect_sorted_rows(new_session.table("dimensions.dim_product"), "name") == [
        ("new",)
    ]
    assert new_session.table("raw.products").count() == 2
    for view in publishing.DATASET_VIEWS:
        assert collect_sorted_rows(new_session.table(view), "revenue_estimate") == [
            (0,),
            (30,),
        ]
