"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from shelftally.analytics import rankings, sales
from shelftally.models import facts
from shelftally.models.staging import stage
from shelftally.models.star import RawStarSchema, StoredStarSchema
from shelftally.operators.joins import lookup_join
from shelftally.plans import build
from shelftally.sources.raw import RawTable
from shelftally.sources.warehouse import FACT, Warehouse
from tests.support import configured, get_executed_plan


@pytest.fixture(scope="module")
def raw(spark, samples):
    return RawTable.open(spark, str(samples / "sf0.001"))


@pytest.fixture(scope="module")
def marts(spark, raw):
    warehouse = Warehouse.temporary(spark)
    build.backfill(warehouse, raw)
    return warehouse


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_daily_staging_pushes_down_filter_without_shuffle_or_python_udfs(raw):
    plan = get_executed_plan(stage(raw.read([raw.newest_day()])))
    assert "Exchange" not in plan and "Python" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(file_day", plan)


def test_backfill_shuffles_once_after_map_side_deduplication(raw):
    plan = get_executed_plan(
        facts.build_backfill_facts(stage(raw.read(), facts.INPUT_COLUMNS))
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_collect_set")


def test_initial_build_scans_input_once(spark, raw):
    # The sample has no heavily duplicated rows, so AQE would prune that empty branch from the plan.
    empty_relation_rule = (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
    staged_df = stage(raw.read(), facts.INPUT_COLUMNS)
    with configured(
        spark, {"spark.sql.adaptive.optimizer.excludedRules": empty_relation_rule}
    ):
        plan = get_executed_plan(facts.build_initial_facts(staged_df))
    assert "ReusedExchange" in plan and plan.count("FileScan") == 1


@pytest.mark.parametrize("query", [sales.sales_breakdown, rankings.top_brands])
def test_brand_reports_do_not_reparse_raw_payload(raw, query):
    assert "badges_new" not in get_executed_plan(query(RawStarSchema(raw.read())))


def test_series_array_is_pruned_from_exploded_rows(raw):
    plan = get_executed_plan(
        facts.simulate_daily_loads(stage(raw.read(), facts.INPUT_COLUMNS))
    )
    [passthrough_columns] = re.findall(r"Generate posexplode\(.*\), (\[.*?\])", plan)
    assert "_series" not in passthrough_columns


def test_lookup_join_forces_skew_join_optimization_in_new_session(spark):
    new_session = spark.newSession()
    lookup_join(new_session.range(1), new_session.range(1), "id")
    assert new_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_report_prunes_unused_raw_columns(raw):
    plan = get_executed_plan(sales.daily_sales(RawStarSchema(raw.read())))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["id", "seller_id", "price", "quantity_sold", "extracted_at"]


def test_incremental_lookback_prunes_history_partitions(raw, marts):
    staged_df = stage(raw.read([raw.newest_day()]), facts.INPUT_COLUMNS)
    plan = get_executed_plan(
        facts.build_incremental_facts(staged_df, marts.read(FACT), raw.newest_day())
    )
    assert re.search(r"PartitionFilters: \[[^\]]*snapshot_date#\d+ >= ", plan)


def test_today_totals_from_marts_prunes_partitions_and_avoids_window(marts):
    plan = get_executed_plan(sales.today_totals(StoredStarSchema(marts)))
    assert "Window" not in plan
    assert re.search(r"PartitionFilters: \[[^\]]*snapshot_date", plan)


def test_top_categories_applies_partial_limit_before_shuffle(raw):
    assert "20, Partial" in get_executed_plan(
        rankings.top_categories(RawStarSchema(raw.read()))
    )


def test_lookup_join_broadcasts_small_table_and_uses_skew_join_otherwise(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    skewed_df = spark.range(0, 300_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(2000).groupBy((col("id") % 1000).alias("key")).count()

    def get_join_plan():
        return get_executed_plan(
            lookup_join(skewed_df, lookup_df, "key").agg(
                F.max("payload"), F.sum("count")
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" in get_join_plan()
