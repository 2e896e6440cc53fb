"""Tests for the ML models: held-out accuracy on sample data and behaviour on synthetic rows."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from shelftally.learning import absences, categories, demand, queries, sellers
from shelftally.models.star import RawStarSchema
from tests.support import day, make_raw_df, collect_sorted_rows, make_raw_row


@pytest.fixture
def large_sample(samples):
    return str(samples / "sf0.1")


def test_forecast_outperforms_naive_baseline(spark, large_sample):
    result = queries.forecast_product_units(spark, large_sample).toPandas()
    errors = (
        result[["predicted_units", "naive_units"]]
        .sub(result.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert len(result) > 10_000 and (result.predicted_units >= 0).all()
    assert errors.predicted_units <= 0.85 * errors.naive_units


def test_forecast_does_not_leak_data_after_cutoff(spark):
    def collect_forecast(future_rate):
        cumulative_units = accumulate([1, *[4] * 9, future_rate, future_rate])
        rows = [
            make_raw_row(1, offset, quantity)
            for offset, quantity in enumerate(cumulative_units)
        ]
        new_product_rows = [
            make_raw_row(2, 10, 1),
            make_raw_row(2, 11, 1 + future_rate),
        ]
        dirty_rows = [
            make_raw_row(3, 9, None),
            make_raw_row(3, 10, 50),
            make_raw_row(3, 11, 2),
        ]
        star = RawStarSchema(make_raw_df(spark, rows + new_product_rows + dirty_rows))
        return collect_sorted_rows(demand.forecast_units(star, day(9)))

    for rate in (0, 90):
        assert collect_forecast(rate) == [
            (1, day(10), rate, 4, 4.0),
            (1, day(11), rate, 4, 4.0),
            (2, day(11), rate, 0, 4.0),
        ]


def test_forecast_is_zero_without_history(spark):
    star = RawStarSchema(
        make_raw_df(spark, [make_raw_row(1, 5, 1), make_raw_row(1, 6, 3)])
    )
    assert collect_sorted_rows(demand.forecast_units(star, day(0))) == [
        (1, day(6), 2, 0, 0.0)
    ]


def test_category_classifier_accuracy_on_held_out_products(spark, large_sample):
    result = queries.classify_product_category(spark, large_sample).toPandas()
    held_out = result[result.split_name == "test"]
    accuracy = (held_out.predicted_category == held_out.known_category).mean()
    assert result.product_id.is_unique and result.predicted_category.notna().all()
    assert accuracy > max(
        0.8, held_out.known_category.value_counts(normalize=True).max()
    )


def test_category_classifier_uses_only_name_and_is_case_insensitive(spark):
    products = {
        1: ("red lamp", "home/1"),
        2: ("blue lamp", "home/2"),
        3: ("größe novel", "books"),
        5: ("GRÖSSE NOVEL", "garden"),
        6: ("never seen", None),
        7: ("!!!", None),
    }
    rows = [
        make_raw_row(key, 0, name=name, primary_category_path=path)
        for key, (name, path) in products.items()
    ]

    def predict_categories(raw_rows):
        labelled_df = categories.labelled_products(make_raw_df(spark, raw_rows))
        return [
            row[-1]
            for row in collect_sorted_rows(categories.classify_products(labelled_df))
        ]

    assert predict_categories(rows) == [
        "home",
        "home",
        "books",
        "books",
        "home",
        "home",
    ]
    assert predict_categories(rows[3:]) == [None] * 3


def test_return_probability_outperforms_constant_baseline(spark, large_sample):
    result = queries.missing_product_return_odds(spark, large_sample).toPandas()
    labels = result.returned.astype(float)
    assert len(result) >= 200 and result.return_probability.between(0, 1).all()
    assert ((result.return_probability - labels) ** 2).mean() <= 0.6 * labels.var(
        ddof=0
    )


def test_return_probability_does_not_leak_data_after_cutoff(spark):
    observed_days = {1: [30, 33, 36, 39], 2: [10], 3: [9], 4: [40], 5: [38]}
    past_rows = [
        make_raw_row(product_id, offset)
        for product_id, offsets in observed_days.items()
        for offset in offsets
    ]
    future_rows = [
        make_raw_row(1, 54),
        make_raw_row(2, 55),
        make_raw_row(5, 41, price=0),
    ]
    past_only_df = absences.predict_return_probability(
        make_raw_df(spark, past_rows), day(40)
    )
    with_future_df = absences.predict_return_probability(
        make_raw_df(spark, past_rows + future_rows), day(40)
    )
    assert collect_sorted_rows(past_only_df.drop("returned")) == collect_sorted_rows(
        with_future_df.drop("returned")
    )
    outcomes = collect_sorted_rows(with_future_df.drop("return_probability"))
    assert outcomes == [(1, 1, True), (2, 30, False), (5, 2, False)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_seller_segments_meet_explained_variance_threshold(spark, samples, size):
    result = queries.seller_segments(spark, str(samples / size)).toPandas()
    features = result[list(sellers.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(result.segment).transform("mean")
    assert set(result.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.6 * (scaled**2).sum().sum()


def test_sellers_with_identical_features_share_a_segment(spark):
    identical_sellers = [
        make_raw_row(seller_id, 0, seller_id=seller_id) for seller_id in range(3)
    ]
    low_price_seller = make_raw_row(9, 0, seller_id=9, price=5)
    for rows, expected_sizes in (
        ([], []),
        (identical_sellers, [3]),
        ([*identical_sellers, low_price_seller], [1, 3]),
    ):
        result = collect_sorted_rows(
            sellers.segments(RawStarSchema(make_raw_df(spark, rows))), "segment"
        )
        assert sorted(Counter(result).values()) == expected_sizes


def test_revenue_anomalies_flag_only_true_sales_drops(spark):
    (
        sales_drop_seller,
        partial_crawl_seller,
        null_quantity_seller,
        closed_sundays_seller,
    ) = range(4)
    rng, rows = np.random.default_rng(6), []
    for product_id in range(80):
        seller_id = product_id // 20
        cumulative_units = 100
        for offset in range(45):
            rate = 12 if day(offset).weekday() == 5 else 4
            rate *= 0.1 if (seller_id, offset) == (sales_drop_seller, 30) else 1
            rate *= (
                0.05
                if (seller_id, day(offset).weekday()) == (closed_sundays_seller, 6)
                else 1
            )
            cumulative_units += int(rng.poisson(rate))
            reported_units = (
                None
                if (seller_id, offset) == (null_quantity_seller, 30)
                else cumulative_units
            )
            if (seller_id, offset) != (partial_crawl_seller, 30) or product_id % 20 < 4:
                rows.append(
                    make_raw_row(
                        product_id, offset, reported_units, seller_id=seller_id
                    )
                )
    anomalies_df = sellers.revenue_anomalies(RawStarSchema(make_raw_df(spark, rows)))
    assert collect_sorted_rows(
        anomalies_df.where("is_drop"), "seller_id", "full_date"
    ) == [(sales_drop_seller, day(30))]


def test_revenue_anomalies_cover_all_seller_days_and_distinguish_drops_from_partial_crawls(
    spark, large_sample
):
    seller_days = queries.seller_revenue_anomalies(spark, large_sample).toPandas()
    fact_df = RawStarSchema.read(spark, large_sample).dated_facts("seller_id")
    booked_revenue = collect_sorted_rows(
        fact_df.groupBy("seller_id", "full_date").sum("revenue")
    )
    assert (
        sorted(
            zip(
                seller_days.seller_id, seller_days.full_date, seller_days.booked_revenue
            )
        )
        == booked_revenue
    )
    assert (
        seller_days.drop_score.isna() == (seller_days.comparable_products == 0)
    ).all()
    assert (
        seller_days.drop_score.isna() == (seller_days.status == "not_comparable")
    ).all()

    scored_by_date = seller_days.dropna().groupby("full_date")
    sales_drop_date = (
        scored_by_date.comparable_revenue.sum()
        / scored_by_date.comparable_products.sum()
    ).idxmin()
    partial_crawl_date = scored_by_date.products.sum().idxmin()
    anomaly_rate = scored_by_date.is_drop.mean()
    assert anomaly_rate[sales_drop_date] > 0.9
    assert (
        anomaly_rate[partial_crawl_date]
        <= anomaly_rate.drop(sales_drop_date).max()
        < 0.02
    )


def test_forecast_captures_positive_price_elasticity(spark):
    prices = [100 * (1 + offset // 7 % 2) for offset in range(45)]
    prices[-1] = 200
    cumulative_units = accumulate(price // 10 for price in prices)
    rows = [
        make_raw_row(1, offset, n, price=price)
        for offset, (n, price) in enumerate(zip(cumulative_units, prices))
    ]
    forecast_df = demand.forecast_units(
        RawStarSchema(make_raw_df(spark, rows)), day(42)
    )
    (_, low_price_units), (_, high_price_units) = collect_sorted_rows(
        forecast_df, "full_date", "predicted_units"
    )
    assert high_price_units > 1.5 * low_price_units
