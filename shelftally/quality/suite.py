"""Declarative data tests for the marts and the runner that evaluates them."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import IntegralType

from shelftally.functions.measures import total
from shelftally.models.dimensions import (
    BRAND,
    CATEGORY,
    DELIVERY,
    DIMENSIONS,
    PRODUCT,
    SELLER,
)
from shelftally.operators.joins import filter_by_keys
from shelftally.operators.merge import union_all
from shelftally.session import materialize, scratch_scope
from shelftally.sources.files import Folder
from shelftally.sources.warehouse import CALENDAR, FACT, STAGING, Warehouse

_VALUE_COLUMNS = ("expectation", "number", "text")
_BASELINE_FILE = "_basis.json"


@dataclass(frozen=True)
class Expectation:
    """Constraints on a column. The ``parent`` table must contain all of its non-null values."""

    table: str
    column: str
    not_null: bool = False
    unique: bool = False
    parent: str | None = None

    @property
    def test_names(self) -> list[str]:
        """Names of the tests enabled by this expectation."""
        tests = {
            "not_null": self.not_null,
            "unique": self.unique,
            "relationships": self.parent,
        }
        return [name for name, enabled in tests.items() if enabled]


def _expect_primary_key(table: str, column: str) -> Expectation:
    return Expectation(table, column, not_null=True, unique=True)


MART_TESTS = (
    _expect_primary_key(STAGING, "product_id"),
    Expectation(STAGING, "price", not_null=True),
    Expectation(STAGING, "seller_id", not_null=True),
    Expectation(STAGING, "extracted_at", not_null=True),
    *(_expect_primary_key(dimension.table, dimension.key) for dimension in DIMENSIONS),
    _expect_primary_key(CALENDAR, "date_id"),
    _expect_primary_key(CALENDAR, "full_date"),
    _expect_primary_key(FACT, "snapshot_id"),
    Expectation(FACT, "product_id", not_null=True, parent=PRODUCT.table),
    Expectation(FACT, "seller_id", parent=SELLER.table),
    Expectation(FACT, "brand_id", parent=BRAND.table),
    Expectation(FACT, "date_id", parent=CALENDAR),
)

# The strict suite also catches facts outside the date dimension's range and orphan hashed keys.
STRICT_MART_TESTS = (
    *MART_TESTS,
    Expectation(FACT, "date_id", not_null=True),
    Expectation(FACT, "category_id", parent=CATEGORY.table),
    Expectation(FACT, "delivery_id", parent=DELIVERY.table),
)


@dataclass(frozen=True)
class SuiteResult:
    """The saved report, with one row per test, and the overall pass/fail status."""

    report: DataFrame
    passed: bool


def evaluate_expectations(
    read_table: Callable[[str], DataFrame], expectations: Sequence[Expectation]
) -> DataFrame:
    """Return one row per test with its ``failures`` count; ``read_table`` reads a table by name.

    Each table is scanned once. All tested columns and their parent columns are stacked and counted
    by value, so any number of tests takes two shuffles. Hot values are partially aggregated before
    each shuffle.
    """
    return _build_report(_stack_tested_values(read_table, expectations), expectations)


def check_marts(
    warehouse: Warehouse,
    run_day: date,
    expectations: Sequence[Expectation] = MART_TESTS,
) -> SuiteResult:
    """Validate the marts with a read-only full scan and save the report under ``run_day``."""
    return _save_report(
        warehouse, run_day, evaluate_expectations(warehouse.read, expectations)
    )


def check_marts_incrementally(
    warehouse: Warehouse,
    run_day: date,
    expectations: Sequence[Expectation] = MART_TESTS,
) -> SuiteResult:
    """Like ``check_marts``, but read only the fact partitions changed since the last call.

    For unchanged partitions, the saved violations are re-evaluated instead, since an orphan key
    may now have a parent. Values that passed remain valid, because dimension keys are never
    deleted and a snapshot key is derived from its date. Only hash collisions across dates require
    a full scan to detect.
    """
    fact_table = warehouse.table(FACT)
    violations_table = warehouse.table("test_findings")
    baseline, changed_days = {
        "tests": repr(list(expectations)),
        "fact": fact_table.position(),
    }, None
    previous_folder = Folder(
        warehouse.spark, violations_table.location() or violations_table.path
    )
    if previous_folder.has(_BASELINE_FILE):
        previous_baseline = json.loads(previous_folder.read_text(_BASELINE_FILE))
        if previous_baseline["tests"] == baseline["tests"]:
            changed_days = fact_table.days_changed_since(*previous_baseline["fact"])

    def read_table(name: str) -> DataFrame:
        full_scan = name != FACT or changed_days is None
        return warehouse.read(name) if full_scan else fact_table.read_days(changed_days)

    values_df = _stack_tested_values(read_table, expectations)
    if changed_days is not None:
        is_unchanged_day = col("day").isNotNull() & ~col("day").isin(changed_days)
        previous_violations_df = (
            violations_table.read()
            .filter(is_unchanged_day)
            .withColumn("has_parent", lit(False))
        )
        values_df = values_df.unionByName(previous_violations_df)
    with scratch_scope():
        violations_table.replace(_find_violations(values_df, expectations))
    Folder(warehouse.spark, violations_table.location()).write_text(
        _BASELINE_FILE, json.dumps(baseline)
    )
    return _save_report(
        warehouse, run_day, _build_report(violations_table.read(), expectations)
    )


def _stack_tested_values(
    read_table: Callable[[str], DataFrame], expectations: Sequence[Expectation]
) -> DataFrame:
    """Unpivot the tested and parent columns, adding a ``rows`` count and, for facts, the day."""
    columns_by_table = defaultdict(list)
    for index, expectation in enumerate(expectations):
        columns_by_table[expectation.table].append((index, expectation.column, False))
        if expectation.parent:
            columns_by_table[expectation.parent].append(
                (index, expectation.column, True)
            )

    def unpivot_table(name: str) -> DataFrame:
        df, structs = read_table(name), []
        for expectation_id, column, is_parent in columns_by_table[name]:
            is_integral = isinstance(df.schema[column].dataType, IntegralType)
            number_expr, text_expr = (
                (f"`{column}`", "NULL") if is_integral else ("NULL", f"`{column}`")
            )
            structs.append(
                f"struct({expectation_id} AS expectation, CAST({number_expr} AS BIGINT) AS number,"
                f" CAST({text_expr} AS STRING) AS text, {int(not is_parent)}L AS rows,"
                f" {is_parent} AS has_parent)"
            )
        day_expr = "snapshot_date" if name == FACT else "CAST(NULL AS DATE)"
        return df.selectExpr(
            f"inline(array({', '.join(structs)}))", f"{day_expr} AS day"
        )

    # Columns without a uniqueness or relationship test only need their null values.
    needs_all_values = _has_test(expectations, "unique") | _has_test(
        expectations, "relationships"
    )
    return union_all(map(unpivot_table, columns_by_table)).filter(
        needs_all_values | _is_null()
    )


def _find_violations(
    values_df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return the stacked values that fail a test, with row counts per day.

    Tests are evaluated on each value's totals. Only violations that span multiple days are
    re-aggregated by day.
    """
    day = when(col("rows") > 0, col("day"))
    totals_df = values_df.groupBy(*_VALUE_COLUMNS).agg(
        F.min(day).alias("day"),
        *_value_aggregations(),
        F.min(day).eqNullSafe(F.max(day)).alias("one_day"),
    )
    is_duplicate = _has_test(expectations, "unique") & (col("rows") > 1)
    is_orphan = _has_test(expectations, "relationships") & ~col("has_parent")
    violations_df = materialize(
        totals_df.filter((col("rows") > 0) & (_is_null() | is_duplicate | is_orphan))
    )
    single_day_df = violations_df.filter("one_day").drop("one_day")
    multi_day_keys_df = violations_df.filter(~col("one_day")).select(*_VALUE_COLUMNS)
    if multi_day_keys_df.isEmpty():
        return single_day_df
    has_parent = F.max("has_parent").over(Window.partitionBy(*_VALUE_COLUMNS))
    daily_counts_df = filter_by_keys(
        _aggregate_values(values_df, "day"), multi_day_keys_df
    ).withColumn("has_parent", has_parent)
    return single_day_df.unionByName(daily_counts_df.filter(col("rows") > 0))


def _build_report(
    values_df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    is_null = _is_null()
    failures_df = (
        _aggregate_values(values_df)
        .groupBy("expectation")
        .agg(
            total("rows", where=is_null).alias("not_null"),
            count_if(~is_null & (col("rows") > 1)).alias("unique"),
            total("rows", where=~is_null & ~col("has_parent")).alias("relationships"),
        )
        .unpivot("expectation", None, "test_name", "failures")
    )
    tests = [
        {
            "expectation": index,
            "table_name": expectation.table,
            "column_name": expectation.column,
            "test_name": name,
        }
        for index, expectation in enumerate(expectations)
        for name in expectation.test_names
    ]
    return (
        failures_df.sparkSession.createDataFrame(pa.Table.from_pylist(tests))
        .join(failures_df, ["expectation", "test_name"], "left")
        .select("table_name", "column_name", "test_name", "failures")
        .fillna(0)
        .withColumn("passed", col("failures") == 0)
    )


def _save_report(
    warehouse: Warehouse, run_day: date, report_df: DataFrame
) -> SuiteResult:
    results_table = warehouse.table("test_results")
    results_table.replace_days(report_df.withColumn("run_day", lit(run_day)))
    saved_report_df = results_table.read_days([run_day]).drop("run_day")
    return SuiteResult(
        saved_report_df, passed=saved_report_df.filter(~col("passed")).isEmpty()
    )


def _aggregate_values(values_df: DataFrame, *group_columns: str) -> DataFrame:
    return values_df.groupBy(*_VALUE_COLUMNS, *group_columns).agg(
        *_value_aggregations()
    )


def _value_aggregations() -> tuple[Column, Column]:
    return F.sum("rows").alias("rows"), F.max("has_parent").alias("has_parent")


def _has_test(expectations: Sequence[Expectation], test_name: str) -> Column:
    expectation_ids = [
        index
        for index, expectation in enumerate(expectations)
        if test_name in expectation.test_names
    ]
    return col("expectation").isin(expectation_ids)


def _is_null() -> Column:
    return col("number").isNull() & col("text").isNull()
