"""Test that data quality checks pass on clean marts and detect injected faults."""

import pytest
from pyspark.sql.functions import lit

from shelftally.plans import build
from shelftally.quality import checks
from shelftally.quality.suite import (
    MART_TESTS,
    STRICT_MART_TESTS,
    check_marts_incrementally,
    check_marts,
    evaluate_expectations,
)
from shelftally.sources.raw import RawTable
from shelftally.sources.warehouse import FACT, Warehouse
from tests.support import (
    day,
    make_df,
    capture_executed_plans,
    make_raw_df,
    collect_sorted_rows,
    make_raw_row,
)


@pytest.fixture(scope="module")
def marts(spark):
    warehouse = Warehouse.temporary(spark)
    build.build_day(
        warehouse,
        day(0),
        RawTable(make_raw_df(spark, [make_raw_row(1, 0), make_raw_row(2, 0)])),
    )
    return warehouse


def test_checks_find_null_duplicate_and_orphan_keys(spark):
    child_df = make_df(spark, [(1,), (1,), (2,), (None,), (None,)], "k int")
    assert checks.find_null_rows(child_df, "k").count() == 2
    assert collect_sorted_rows(checks.find_duplicate_keys(child_df, ["k"])) == [(1, 2)]
    parent_df = make_df(spark, [(2,), (None,)], "k long")
    assert collect_sorted_rows(checks.find_orphan_keys(child_df, parent_df, "k")) == [
        (1, 2)
    ]


def test_clean_marts_pass_all_26_checks(marts):
    result = check_marts(marts, day(0))
    assert (
        result.passed and collect_sorted_rows(result.report, "failures") == [(0,)] * 26
    )


def test_empty_tables_are_still_reported(marts):
    report_df = evaluate_expectations(
        lambda table_name: marts.read(table_name).limit(0), MART_TESTS
    )
    assert collect_sorted_rows(report_df, "passed") == [(True,)] * 26


FAULT_INJECTORS = {
    "not_null": lambda _, df: df.union(df.select([lit(None) for _ in df.columns])),
    "unique": lambda _, df: df.union(df),
    "relationships": lambda table_name, df: df if table_name == FACT else df.limit(0),
}


@pytest.mark.parametrize("kind", FAULT_INJECTORS)
def test_injected_fault_fails_exactly_the_checks_of_matching_type(marts, kind):
    report_df = evaluate_expectations(
        lambda table_name: FAULT_INJECTORS[kind](table_name, marts.read(table_name)),
        STRICT_MART_TESTS,
    )
    check_results = collect_sorted_rows(report_df, "test_name", "passed")
    assert len(check_results) == 29
    assert all(passed == (check_name != kind) for check_name, passed in check_results)


def test_only_violations_spanning_multiple_days_are_counted_per_day(spark, warehouse):
    raw_table = RawTable(
        make_raw_df(spark, [make_raw_row(1, 0), make_raw_row(1, 1), make_raw_row(2, 1)])
    )
    build.backfill(warehouse, raw_table)
    build.stage_day(warehouse, day(1), raw_table)
    plans = capture_executed_plans(
        spark, lambda: check_marts_incrementally(warehouse, day(1))
    )
    assert plans and not any("Window" in plan for plan in plans)

    warehouse.store("dim_product", warehouse.read("dim_product").limit(0))
    assert not check_marts_incrementally(warehouse, day(1), STRICT_MART_TESTS).passed
    orphan_counts = collect_sorted_rows(
        warehouse.read("test_findings"), "number", "day", "rows"
    )
    assert orphan_counts == [(1, day(0), 1), (1, day(1), 1), (2, day(1), 1)]
