"""Test sketch error bounds on sample data and on inputs too large for the sketches to be exact."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from shelftally.analytics import queries, sketches
from shelftally.models.star import RawStarSchema
from shelftally.session import materialize
from shelftally.sql_definitions import load_definition
from tests.support import day, make_df, collect_sorted_rows, run_sql, make_raw_row

INPUT_SCHEMA = (
    "id long, seller_id long, price long, brand_id double, primary_category_path string, "
    "extracted_at string, file_day date"
)


@pytest.fixture
def sample(samples):
    return str(samples / "sf0.01")


def assert_quantiles_within_tolerance(summary, sorted_prices):
    count, min_price, *quantiles, max_price = summary
    assert (count, min_price, max_price) == (
        len(sorted_prices),
        sorted_prices[0],
        sorted_prices[-1],
    )
    rank_tolerance = 0.01 * count + 1
    for probability, price in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
        assert price in sorted_prices
        assert (
            bisect_left(sorted_prices, price) + 1 - rank_tolerance
            <= probability * count
        )
        assert (
            probability * count <= bisect_right(sorted_prices, price) + rank_tolerance
        )


def test_rolling_coverage_is_within_five_percent_and_ignores_duplicates(spark):
    ids_by_day = {
        0: range(30_000),
        1: range(20_000, 60_000),
        30: range(3),
        31: range(2, 5),
    }
    rows = [
        make_raw_row(product_id, offset)
        for offset, product_ids in ids_by_day.items()
        for product_id in product_ids
    ]
    raw_df = materialize(
        make_df(
            spark,
            [*rows, make_raw_row(1, 5, price=0), make_raw_row(1, 9000)],
            INPUT_SCHEMA,
        )
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            sketches.rolling_coverage(sketches.coverage_sketches(RawStarSchema(df)))
        )
        for df in (raw_df, raw_df.union(raw_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert [row[0] for row in baseline] == list(map(day, ids_by_day))
    for offset, (*_, daily_estimate, monthly_estimate) in zip(ids_by_day, baseline):
        exact_count = len(
            set().union(
                *(ids for d, ids in ids_by_day.items() if offset - 30 < d <= offset)
            )
        )
        assert abs(daily_estimate - len(ids_by_day[offset])) <= 0.05 * len(
            ids_by_day[offset]
        )
        assert abs(monthly_estimate - exact_count) <= 0.05 * exact_count


def test_price_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(4)
    prices_by_category = {
        "big": [int(rng.lognormvariate(9, 2)) + 1 for _ in range(20_000)],
        "tiny": [5, 5, 9],
    }
    products = enumerate(
        (path, price) for path, prices in prices_by_category.items() for price in prices
    )
    rows = [
        make_raw_row(product_id, 0, price=price, primary_category_path=path)
        for product_id, (path, price) in products
    ]
    star = RawStarSchema(
        make_df(
            spark,
            rows + rows[:1] * 9000 + [make_raw_row(-1, 0, price=None)],
            INPUT_SCHEMA,
        )
    )
    result = collect_sorted_rows(sketches.price_quantiles(star))
    assert [row[1] for row in result] == list(prices_by_category)
    for _, category, *summary in result:
        assert_quantiles_within_tolerance(summary, sorted(prices_by_category[category]))


def test_heavy_hitter_brands_are_detected_in_long_tail_distribution(spark):
    brand_counts = Counter(
        {1: 9000, 2: 700, 3: 290} | dict.fromkeys(range(100, 20_000), 1)
    )
    brand_ids = [*brand_counts.elements(), *[None] * 5000]
    random.Random(5).shuffle(brand_ids)
    rows = [
        make_raw_row(1, 0, brand_id=brand_id, primary_category_path="a/b")
        for brand_id in brand_ids
    ]
    result = collect_sorted_rows(
        sketches.heavy_brands(make_df(spark, [*rows, make_raw_row(2, 0)], INPUT_SCHEMA))
    )
    assert [row[:2] for row in result] == [("a", 1), ("a", 2)]
    for _, brand_id, estimate, category_count in result:
        assert category_count == brand_counts.total()
        assert abs(estimate - brand_counts[brand_id]) <= 0.005 * category_count


def test_daily_estimates_are_within_error_bounds_on_sample_data(spark, sample):
    facts = run_sql(load_definition("dated_facts"), sample).to_pandas()
    groups = dict(list(facts.groupby(["full_date", "category_level_1"])))
    quantiles = collect_sorted_rows(queries.approx_price_quantiles(spark, sample))
    coverage = collect_sorted_rows(queries.approx_rolling_coverage(spark, sample))
    assert (
        [row[:2] for row in quantiles]
        == [row[:2] for row in coverage]
        == sorted(groups)
    )
    for (full_date, category, *summary), (*_, daily_estimate, monthly_estimate) in zip(
        quantiles, coverage
    ):
        assert_quantiles_within_tolerance(
            summary, sorted(groups[full_date, category].price)
        )
        window_facts = facts[
            facts.full_date.between(full_date - timedelta(29), full_date)
        ]
        monthly_count = window_facts.product_id[
            window_facts.category_level_1 == category
        ].nunique()
        for estimate, exact_count in (
            (daily_estimate, len(groups[full_date, category])),
            (monthly_estimate, monthly_count),
        ):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_heavy_hitter_brands_are_within_error_bounds_on_sample_data(spark, sample):
    staged = (
        run_sql(load_definition("staged_rows"), sample)
        .to_pandas()
        .query("brand_id != -1")
    )
    categories = staged.primary_category_path.str.split("/").str[0]
    exact_counts = Counter(zip(categories, staged.brand_id))
    category_counts = Counter(categories)
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_heavy_brands(spark, sample))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.02 * category_counts[key[0]]
    } <= heavy_hitters.keys()
    for key, (estimate, category_count) in heavy_hitters.items():
        assert (
            category_count == category_counts[key[0]]
            and exact_counts[key] >= 0.01 * category_count
        )
        assert abs(estimate - exact_counts[key]) <= 0.005 * category_count
