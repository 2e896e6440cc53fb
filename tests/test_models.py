"""Tests for staging, dimensions and fact builders using synthetic rows."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelftally.analytics import coverage, sales
from shelftally.models import facts
from shelftally.models.dimensions import (
    CATEGORY,
    DELIVERY,
    PRODUCT,
    SELLER,
    build_date_dimension,
)
from shelftally.models.staging import DEFAULTS, STAGED_COLUMNS, rejected_rows, stage
from shelftally.models.star import RawStarSchema
from tests.support import (
    day,
    make_df,
    midnight,
    make_raw_df,
    collect_sorted_rows,
    make_raw_row,
    make_staged_df,
)

# Each product exercises one rule: product_id -> (price, {day offset: cumulative quantity sold}).
TIMELINES = {
    1: (100, {0: 10, 1: 15, 2: 15}),
    2: (200, {0: 50, 1: 40, 2: 45}),
    3: (300, {0: 5, 2: 12}),
    4: (10, {0: 100, 1: None, 2: 103}),
    5: (50, {0: 7, 2: 11}),
    6: (20, {0: 1, 30: 9}),
    7: (20, {0: 1, 31: 9}),
}
SNAPSHOT_ROWS = [
    make_raw_row(product_id, offset, quantity, price=price)
    for product_id, (price, quantity_by_day) in TIMELINES.items()
    for offset, quantity in quantity_by_day.items()
] + [make_raw_row(5, 1, 9, price=0)]


def get_increments_by_product(fact_df):
    increments = {}
    for product_id, _, units in collect_sorted_rows(
        fact_df, "product_id", "extracted_at", facts.INCREMENT_COLUMN
    ):
        increments.setdefault(product_id, []).append(units)
    return increments


def test_stage_fills_missing_optional_columns_with_defaults(spark):
    raw_df = make_df(
        spark, [(1, 2, "20260302")], "id long, seller_id long, extracted_at string"
    )
    staged_df = stage(raw_df)
    assert tuple(staged_df.columns) == STAGED_COLUMNS and len(STAGED_COLUMNS) == 35
    required_values = {"product_id": 1, "seller_id": 2, "extracted_at": midnight(0)}
    assert staged_df.first().asDict() == DEFAULTS | required_values


def test_every_input_row_is_either_staged_or_rejected(spark):
    rows = [
        ("1", "1", "20260302"),
        ("x", None, "20260302"),
        ("2", " ", "20260302"),
        ("3", "3000000000", "20260302"),
        ("4", "1", "20260230"),
    ]
    raw_df = make_df(spark, rows, "id string, seller_id string, extracted_at string")
    assert collect_sorted_rows(stage(raw_df), "product_id") == [(1,)]
    assert collect_sorted_rows(
        rejected_rows(raw_df), "id", "failed_column", "reason"
    ) == [
        ("2", "seller_id", "missing"),
        ("3", "seller_id", "out_of_range"),
        ("4", "extracted_at", "malformed"),
        ("x", "id", "malformed"),
    ]


def test_brand_name_falls_back_from_column_to_impression_to_badge(spark):
    badge = {"badges_new": "[{'code': 'brand_name', 'text': 'ACME'}]"}
    impression = {"visible_impression_info": "{'brand_name': 'acme'}"} | badge
    rows = [
        make_raw_row(1, 0, brand_id=42.0, brand_name=" Own ", **impression),
        make_raw_row(2, 0, brand_name=" ", **impression),
        make_raw_row(3, 0, **badge),
        make_raw_row(4, 0),
    ]
    columns = ["product_id", "brand_id", "brand_name", "brand_source"]
    assert collect_sorted_rows(stage(make_raw_df(spark, rows), columns)) == [
        (1, 42, "Own", "column"),
        (2, -254649356, "acme", "impression"),
        (3, -254649356, "ACME", "badge"),
        (4, -1, "unknown", "none"),
    ]


def test_dimension_uses_latest_file_even_for_late_arriving_row(spark):
    staged_df = make_staged_df(
        spark, [make_raw_row(1, 5, name="on time"), make_raw_row(1, 0, filed=6)]
    )
    assert collect_sorted_rows(PRODUCT.build(staged_df), "name") == [("unknown",)]


def test_seller_tie_break_takes_all_attributes_from_one_row(spark):
    rows = [
        make_raw_row(1, 0, seller_name="A", is_from_official_store=True),
        make_raw_row(2, 0, seller_name="B", is_from_official_store=False),
    ]
    assert collect_sorted_rows(SELLER.build(make_staged_df(spark, rows))) == [
        (1, "A", True, day(0))
    ]


def test_default_category_and_delivery_keys(spark):
    staged_df = make_staged_df(spark, [make_raw_row(1, 0)])
    category_names = ("unknown", "unknown", "unknown", None, None, None)
    assert collect_sorted_rows(CATEGORY.build(staged_df)) == [
        (-7775506722156024039, *category_names, day(0))
    ]
    assert collect_sorted_rows(DELIVERY.build(staged_df), "delivery_id") == [
        (-493528179062816096,)
    ]


def test_build_date_dimension(spark):
    date_rows = collect_sorted_rows(build_date_dimension(spark))
    assert len(date_rows) == 4018
    assert (
        20260607,
        date(2026, 6, 7),
        2026,
        6,
        7,
        2,
        "Sunday",
        "June",
        True,
    ) in date_rows


def test_backfill_increments(spark):
    assert get_increments_by_product(
        facts.build_backfill_facts(make_staged_df(spark, SNAPSHOT_ROWS * 2))
    ) == {
        1: [0, 5, 0],
        2: [0, 0, 5],
        3: [0, 7],
        4: [0, 0, 103],
        5: [0, 4],
        6: [0, 8],
        7: [0, 0],
    }


def test_daily_aggregates_from_snapshots(spark):
    star = RawStarSchema(make_raw_df(spark, SNAPSHOT_ROWS))
    days = [day(offset) for offset in (0, 1, 2, 30, 31)]
    units = [0, 5, 119, 8, 0]
    revenue = [0, 500, 4330, 160, 0]
    assert sales.daily_sales(star).collect() == list(zip(days, units, revenue))
    assert coverage.observed_products(star).collect() == list(
        zip(days, [7, 3, 5, 1, 1])
    )
    assert collect_sorted_rows(sales.active_products(star)) == list(
        zip(days, [0, 1, 4, 1, 0], [0, 1, 5, 6, 6])
    )


def test_facts_outside_date_dimension_are_retained_but_excluded_from_increments(spark):
    rows = [
        make_raw_row(1, 0, n, extracted_at=t)
        for n, t in enumerate(["20191231", "20200101"])
    ]
    rows += [
        make_raw_row(2, 0, n, extracted_at=t)
        for n, t in enumerate(["20301231", "20310101"])
    ]
    fact_df = facts.build_backfill_facts(make_staged_df(spark, rows))
    assert collect_sorted_rows(
        fact_df, "product_id", "date_id", facts.INCREMENT_COLUMN
    ) == [
        (1, None, 0),
        (1, 20200101, 0),
        (2, None, 0),
        (2, 20301231, 0),
    ]


def test_initial_build_keeps_duplicates_and_has_no_lookback_limit(spark):
    out_of_range_row = make_raw_row(1, 0, 12, extracted_at="19700101")
    rows = [make_raw_row(1, 0, 1), *[make_raw_row(1, 90, 9)] * 3, out_of_range_row]
    assert get_increments_by_product(
        facts.build_initial_facts(make_staged_df(spark, rows))
    ) == {1: [3, 0, 0, 0, 8]}


def test_incremental_lookback_is_relative_to_run_day(spark):
    history_rows = [
        make_raw_row(1, 0, 1),
        make_raw_row(2, 1, 1),
        make_raw_row(2, 20, 50),
    ]
    history_df = facts.build_backfill_facts(
        make_staged_df(spark, history_rows)
    ).withColumn("loaded_at", lit(0))
    batch_rows = [
        make_raw_row(1, 5, 4, filed=31),
        make_raw_row(2, 5, 4, filed=31),
        make_raw_row(1, 31, 9),
    ]
    fact_df = facts.build_incremental_facts(
        make_staged_df(spark, batch_rows * 2), history_df, day(31)
    )
    assert get_increments_by_product(fact_df) == {1: [0, 0], 2: [3]}


def test_backfill_and_incremental_builds_resolve_snapshot_conflicts_identically(spark):
    staged_df = make_staged_df(
        spark, [make_raw_row(1, 0, 3, price=9), make_raw_row(1, 0, 5, price=7)]
    )
    empty_history_df = make_df(spark, [], facts.STORED_FACT_SCHEMA)
    assert collect_sorted_rows(
        facts.build_backfill_facts(staged_df), "quantity_sold", "price"
    ) == [(5, 7)]
    assert collect_sorted_rows(
        facts.build_incremental_facts(staged_df, empty_history_df, day(0))
    ) == collect_sorted_rows(facts.build_backfill_facts(staged_df))


timeline_strategy = st.dictionaries(
    st.tuples(st.integers(0, 7), st.integers(0, 80)),
    st.tuples(st.integers(0, 30), st.sampled_from([0, 0, 0, 1, 5, 35, -2])),
    min_size=30,
    max_size=80,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(timeline_strategy)
def test_single_pass_builders_match_row_by_row_reference(spark, snapshots):
    def compute_expected_increments(is_valid_predecessor):
        increments = {}
        for (product_id, offset), (quantity, delay) in sorted(snapshots.items()):
            predecessors = [
                (prev_offset, prev_quantity)
                for (other_id, prev_offset), (
                    prev_quantity,
                    prev_delay,
                ) in snapshots.items()
                if other_id == product_id
                and prev_offset < offset
                and is_valid_predecessor(offset, delay, prev_offset, prev_delay)
            ]
            increments.setdefault(product_id, []).append(
                max(quantity - max(predecessors)[1], 0) if predecessors else 0
            )
        return increments

    rows = [
        make_raw_row(*key, quantity, filed=key[1] + delay)
        for key, (quantity, delay) in snapshots.items()
    ]
    staged_df = make_staged_df(spark, rows)
    assert get_increments_by_product(
        facts.build_backfill_facts(staged_df)
    ) == compute_expected_increments(
        lambda offset, _, prev_offset, __: offset - prev_offset <= 30
    )
    assert get_increments_by_product(
        facts.simulate_daily_loads(staged_df)
    ) == compute_expected_increments(
        lambda offset, delay, prev_offset, prev_delay: prev_offset + prev_delay
        < offset + delay
        <= prev_offset + 30
    )
