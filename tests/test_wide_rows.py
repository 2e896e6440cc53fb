"""Test that wide rows are written and deduplicated without a full sort or shuffle."""

import pytest
from pyspark.sql.functions import col

from shelftally.models.dimensions import SELLER
from shelftally.operators.dedup import deduplicate_new_keys
from shelftally.sources.wide import write_wide
from tests.support import (
    day,
    make_df,
    capture_executed_plans,
    collect_sorted_rows,
    make_raw_row,
    make_staged_df,
)


def test_write_wide_plans_no_sort_and_preserves_rows_beyond_writer_limit(
    spark, tmp_path
):
    df = spark.range(0, 330, numPartitions=1).withColumn("part", col("id") % 110)
    path = str(tmp_path / "rows")
    (plan,) = capture_executed_plans(spark, lambda: write_wide(df, path, ["part"]))
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_keeps_first_row_per_new_key_regardless_of_broadcast_limit(
    spark, max_broadcast
):
    pairs = [(1, 1), (2, 2), (2, 1), (3, 5), (4, 1), (4, 2), (None, 8), (None, 7)]
    df = make_df(spark, pairs, "k int, v int")
    existing_keys_df = make_df(spark, [(1,), (4,), (9,)], "k int")
    deduplicated_df = deduplicate_new_keys(
        df, existing_keys_df, ["k"], ["v"], max_broadcast
    )
    assert collect_sorted_rows(deduplicated_df) == [(None, 7), (2, 1), (3, 5)]


def test_versions_drop_superseded_rows_and_keep_late_arrivals_separate(spark):
    on_time = [make_raw_row(1, day_offset, seller_name="a") for day_offset in range(6)]
    late = [
        make_raw_row(2, 1, filed=9, seller_name="a"),
        make_raw_row(3, 2, filed=9, seller_name="b"),
    ]
    versions = SELLER.versions(make_staged_df(spark, on_time + late))
    assert versions.count() == 3
    assert collect_sorted_rows(SELLER.build(versions)) == [(1, "b", False, day(9))]
