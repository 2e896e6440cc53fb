"""Helpers for building small test inputs and comparing results. All values are synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftally.models.staging import STAGED_COLUMNS, stage
from shelftally.sources.inputs import Crawl
from shelftally.sources.schemas import (
    INPUT_SCHEMAS,
    PAGE_RESPONSE_SCHEMA,
    RAW_ROW_SCHEMA,
)


def day(offset):
    return date(2026, 3, 2) + timedelta(offset)


def midnight(offset):
    return datetime.combine(day(offset), time())


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_row(product_id, on, sold_count=0, filed=None, **fields):
    """Build a raw row for day offset ``on``. The file's day offset ``filed`` defaults to ``on``."""
    return {
        "id": product_id,
        "seller_id": 1,
        "price": 100,
        "quantity_sold": None if sold_count is None else str(sold_count),
        "extracted_at": f"{day(on):%Y%m%d}",
        "file_day": day(on if filed is None else filed),
        **fields,
    }


def make_raw_df(spark, rows):
    return make_df(spark, rows, RAW_ROW_SCHEMA)


def make_staged_df(spark, rows):
    return stage(make_raw_df(spark, rows), [*STAGED_COLUMNS, "file_day"])


def make_response(response_id, category_id, page, body, status=200, on=0, minute=0):
    """Build a listing response. A list ``body`` is serialized as the JSON ``data`` field."""
    return {
        "response_id": response_id,
        "crawl_day": day(on),
        "category_id": category_id,
        "page": page,
        "status": status,
        "body": json.dumps({"data": body}) if isinstance(body, list) else body,
        "fetched_at": midnight(on) + timedelta(minutes=minute),
    }


def make_crawl(spark, responses, roots=(1,), edges=(), failed=()):
    """Build a crawl with ``edges`` and ``failed`` category lookups dated day 0."""
    return Crawl(
        roots=make_df(
            spark, [(root, None) for root in roots], INPUT_SCHEMAS["crawl_roots"]
        ),
        edges=make_df(
            spark, [(*edge, day(0)) for edge in edges], INPUT_SCHEMAS["category_edges"]
        ),
        failed=make_df(
            spark,
            [(node, day(0)) for node in failed],
            INPUT_SCHEMAS["failed_categories"],
        ),
        responses=make_df(spark, responses, PAGE_RESPONSE_SCHEMA),
    )


def apply_column_function(spark, column_fn, values, data_type="string"):
    """Apply ``column_fn`` to ``values`` and return a dict mapping each input to its result."""
    input_df = make_df(
        spark, list(enumerate(values)), f"position int, value {data_type}"
    )
    results = dict(input_df.select("position", column_fn(col("value"))).collect())
    return {value: results[position] for position, value in enumerate(values)}


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    return _sorted_rows(df.select(*(columns or df.columns)).toArrow())


def run_sql(sql, data_dir):
    """Run DuckDB SQL with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring order."""
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    expected = expected.select(actual.column_names)
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_close, row, expected_row)
        ), f"{actual.column_names}: {row} != {expected_row}"


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_executed_plans(spark, action):
    """Call ``action`` and return the final physical plan of each query that it ran, in order."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().reverseIterator()

    spark.range(1).collect()
    baseline_id = iter_executions().next().executionId()
    plans = []
    action()
    executions_desc = iter_executions()
    while (execution := executions_desc.next()).executionId() > baseline_id:
        plan_tree = execution.physicalPlanDescription().split("\n\n")[0]
        plans.append(plan_tree.split("== Initial Plan ==")[0])
    return plans[::-1]


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sorted_rows(table):
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=lambda i: is_float[i])

    def sort_key(row):
        return [(row[i] is not None, row[i]) for i in column_order]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
