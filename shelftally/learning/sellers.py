"""Seller segmentation and revenue anomaly detection."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    ln,
    log1p,
    median,
    signum,
    sqrt,
    stddev_pop,
    weekday,
    when,
)

from shelftally.functions.measures import total
from shelftally.learning.demand import is_clean, fit_weekday_factor
from shelftally.models.star import StarSchema
from shelftally.operators.joins import lookup_join
from shelftally.operators.series import rolling_sum_by_day
from shelftally.session import materialize

FEATURES = ("log_products", "log_revenue", "mean_log_price", "mean_discount_rate")

# A feature with a standard deviation below this is constant up to floating-point noise.
_EPSILON = 1e-9

# Length of the trailing window used to estimate a product's baseline sales rate.
_HISTORY_DAYS = 28

# Prior strength, in units sold, for shrinking a product's rate towards its seller's rate and a
# seller's rate towards the market rate.
_PRIOR_SALES = 0.5

# Cap on a seller's weight (its expected sales) in the daily market ratio.
_MAX_SELLER_WEIGHT = 5

# Number of sales at which a seller's own weekday seasonality has the same weight as the market's.
_PATTERN_SALES = 5

# The median of a squared standard normal variable.
_MEDIAN_SQUARED_SCORE = 0.455


def build_seller_features(star: StarSchema) -> DataFrame:
    """Compute catalogue size, revenue, price level and discount features for each seller."""
    by_seller = star.facts("seller_id", "discount_rate").groupBy("seller_id")
    return by_seller.agg(
        log1p(count_distinct("product_id")).alias("log_products"),
        log1p(F.sum("revenue")).alias("log_revenue"),
        avg(ln("price")).alias("mean_log_price"),
        avg("discount_rate").alias("mean_discount_rate"),
    )


def segments(star: StarSchema, k: int = 5, seed: int = 1) -> DataFrame:
    """Return seller features with a ``segment`` from k-means on their standardized values."""
    sellers = materialize(build_seller_features(star))
    moments = sellers.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
        if stddev is not None and stddev > _EPSILON
    ]
    if not scaled_features:
        return sellers.withColumn("segment", lit(0))
    seller_vectors = sellers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=k, seed=seed, tol=0.01, predictionCol="segment").fit(
        seller_vectors
    )
    return model.transform(seller_vectors).drop("features")


def revenue_anomalies(
    star: StarSchema, max_ratio: float = 0.5, max_score: float = -3.0
) -> DataFrame:
    """Return actual and expected revenue per seller and date with facts, flagging anomalous drops.

    ``booked_revenue`` is total revenue. ``comparable_revenue`` covers only clean facts, and
    ``expected_revenue`` sums the baseline rates of the same products, at that day's prices and
    weekday, so missed crawls and counter errors are not mistaken for drops. ``drop_score`` is the
    quasi-Poisson deviance residual, standardized using the seller's own dispersion.

    ``is_drop`` is true if revenue is at most ``max_ratio`` of the expected value and the drop is
    significant. ``status`` gives the reason: the seller's own score is at most ``max_score``
    (``seller_drop``), or the market as a whole meets both thresholds (``market_drop``), which
    catches drops for sellers too small to reach significance alone. Other days are ``usual``, or
    ``not_comparable`` with a null score if there are no clean facts.
    """
    actual = col("comparable_revenue")
    expected = col("expected_revenue")
    ratio = col("revenue_ratio")
    score = col("drop_score")
    log_term = when(actual > 0, actual * ln(actual / expected)).otherwise(0)
    deviance = greatest(2 * (log_term - (actual - expected)), lit(0))
    # Window partitions stay small: a seller has at most one row per day, regardless of product count.
    median_deviance = median("deviance").over(Window.partitionBy("seller_id"))
    dispersion = greatest(median_deviance / _MEDIAN_SQUARED_SCORE, lit(1))
    seller_days = materialize(
        _apply_weekday_seasonality(_expected_revenue(star))
        .withColumn("deviance", deviance * expected / col("variance"))
        .withColumn("revenue_ratio", actual / expected)
        .withColumn(
            "drop_score", signum(actual - expected) * sqrt(col("deviance") / dispersion)
        )
    )

    weight = least(expected * expected / col("variance"), lit(_MAX_SELLER_WEIGHT))
    market_stats = (
        seller_days.filter(score.isNotNull())
        .groupBy("full_date")
        .agg(
            (F.sum(weight * ratio) / F.sum(weight)).alias("market_ratio"),
            (F.sum(score) / sqrt(count("*"))).alias("market_score"),
        )
    )
    is_market_drop = (col("market_ratio") <= max_ratio) & (
        col("market_score") <= max_score
    )
    status = (
        when(score.isNull(), "not_comparable")
        .when((ratio <= max_ratio) & is_market_drop, "market_drop")
        .when((ratio <= max_ratio) & (score <= max_score), "seller_drop")
        .otherwise("usual")
    )
    status_columns = {"status": status, "is_drop": status.endswith("_drop")}
    classified = lookup_join(seller_days, market_stats, "full_date").withColumns(
        status_columns
    )
    return classified.select(
        *seller_days.drop("variance", "deviance").columns,
        "market_ratio",
        *status_columns,
    )


def _expected_revenue(star: StarSchema) -> DataFrame:
    """Estimate the mean and variance of clean revenue per seller-day with a gamma-Poisson model.

    A product with little history is shrunk towards its seller's rate and has a higher variance.
    """
    columns = ("seller_id", "product_id", "full_date", "price", "units", "revenue")
    facts = materialize(
        star.dated_facts("seller_id").select(*columns, is_clean().alias("clean"))
    )
    clean = col("clean")
    seasonality = col("season")
    facts = facts.withColumn(
        "season", when(clean, fit_weekday_factor(facts.filter(clean)))
    )

    def estimate_rate(
        units_sold: Column, exposure: Column, prior_rate: Column
    ) -> Column:
        return (units_sold + _PRIOR_SALES) / (exposure + _PRIOR_SALES / prior_rate)

    units_sold = total("units", where=clean)
    exposure = F.sum(seasonality)
    market_rate = (
        facts.agg(estimate_rate(units_sold, exposure, lit(1))).first()[0] or 1.0
    )
    seller_rate = estimate_rate(units_sold, exposure, lit(market_rate)).alias(
        "seller_rate"
    )

    window_args = ("product_id", "full_date", -_HISTORY_DAYS, -1)
    rolling_sums = {
        "sold": rolling_sum_by_day(when(clean, col("units")), *window_args),
        "exposure": rolling_sum_by_day(seasonality, *window_args),
    }
    seller_rates = facts.groupBy("seller_id").agg(seller_rate)
    enriched_facts = lookup_join(
        facts.withColumns(rolling_sums), seller_rates, "seller_id"
    )
    units_mean = seasonality * estimate_rate(
        col("sold"), col("exposure"), col("seller_rate")
    )
    units_variance = units_mean + units_mean * units_mean / (col("sold") + _PRIOR_SALES)
    return enriched_facts.groupBy("seller_id", "full_date").agg(
        count("*").alias("products"),
        count_if(clean).alias("comparable_products"),
        total("revenue").alias("booked_revenue"),
        total("revenue", where=clean).alias("comparable_revenue"),
        F.sum(units_mean * col("price")).alias("expected_revenue"),
        F.sum(units_variance * col("price") * col("price")).alias("variance"),
    )


def _apply_weekday_seasonality(seller_days: DataFrame) -> DataFrame:
    """Scale expected revenue and variance by the seller's leave-one-out weekday factor.

    Revenue is converted to an effective sales count, so high-variance days get less weight.
    """
    weekday_window = Window.partitionBy("seller_id", weekday("full_date"))

    def leave_one_out_sum(name: str) -> Column:
        effective_sales = col(name) * col("expected_revenue") / col("variance")
        return (
            F.sum(effective_sales).over(weekday_window)
            - effective_sales
            + _PATTERN_SALES
        )

    scaled = {
        name: col(name) * col("habit") for name in ("expected_revenue", "variance")
    }
    weekday_factor = leave_one_out_sum("comparable_revenue") / leave_one_out_sum(
        "expected_revenue"
    )
    return (
        seller_days.withColumn("habit", weekday_factor)
        .withColumns(scaled)
        .drop("habit")
    )
