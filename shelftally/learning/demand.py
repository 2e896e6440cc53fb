"""Daily demand models: weekday seasonality, price elasticity, and a forecast that uses both."""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    get,
    greatest,
    lit,
    ln,
    log1p,
    max_by,
    median,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from shelftally.models.star import StarSchema
from shelftally.session import materialize

# Half-life of the exponential decay applied to observation weights.
_HALF_LIFE_DAYS = 21

# Weight of the prior (the median product's sales rate), in days of a product's own history.
_PRIOR_DAYS = 0.2

# Precision of the zero-mean elasticity prior. It only matters when few prices have changed.
_ELASTICITY_PRIOR = 1.0


def is_clean() -> Column:
    """Return whether a fact's units are a reliable measure of a single day's sales.

    The product must have been seen the previous day, with a positive counter that did not decrease.
    """
    is_consecutive = datediff("full_date", "previous_date") == 1
    has_valid_counter = col("previous_counter").between(1, col("quantity_sold"))
    return (is_consecutive & has_valid_counter).eqNullSafe(True)


def clean_facts(star: StarSchema, *columns: str) -> DataFrame:
    """Return the facts that satisfy ``is_clean``."""
    facts = star.dated_facts(*columns).filter(is_clean())
    return facts.select("product_id", "full_date", "price", "units", *columns)


def fit_weekday_factor(facts: DataFrame) -> Column:
    """Fit weekday seasonality on clean facts and return the factor for a row's ``full_date``.

    Taking medians across days makes the factors robust to one-off spikes and dips.
    """
    daily_means = facts.groupBy("full_date").agg(avg("units").alias("level"))
    weekday_medians = (
        daily_means.groupBy(F.weekday("full_date")).agg(median("level")).collect()
    )
    levels = {weekday: level for weekday, level in weekday_medians if level > 0}
    factors = [
        levels[day] / fmean(levels.values()) if day in levels else 1.0
        for day in range(7)
    ]
    return get(lit(factors), F.weekday("full_date"))


def price_elasticity(star: StarSchema) -> DataFrame:
    """Estimate the within-product slope of ln(1 + units) on ln(price) per top-level category.

    The least-squares slope with product fixed effects equals the products' summed covariances
    divided by their summed variances, so no design matrix is needed.
    """
    x, y = ln("price"), log1p("units")
    price_varies = F.min("price") < F.max("price")
    product_stats = (
        clean_facts(star, "category_level_1")
        .groupBy("category_level_1", "product_id")
        .agg(
            count("*").alias("days"),
            when(price_varies, regr_sxy(y, x)).alias("sxy"),
            when(price_varies, regr_sxx(y, x)).alias("sxx"),
        )
    )
    return product_stats.groupBy("category_level_1").agg(
        F.sum("days").alias("observations"),
        count("*").alias("products"),
        try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
    )


def forecast_units(star: StarSchema, cutoff: date) -> DataFrame:
    """Fit on the clean facts up to ``cutoff`` and predict units for the clean facts after it.

    Daily units are modelled as Poisson, with a mean of the product's recent rate times a weekday
    factor times a price effect. The prediction is the median, which minimizes absolute error.
    ``naive_units``, the last value known at the cutoff, is the baseline forecast.
    """
    facts = materialize(clean_facts(star))
    train = facts.filter(col("full_date") <= cutoff)
    seasonality = fit_weekday_factor(train)
    product_stats = materialize(_estimate_product_demand(train, seasonality, cutoff))
    median_rate, elasticity = product_stats.agg(
        percentile_approx(col("sold") / col("exposure"), 0.5),
        F.sum("price_score") / (F.sum("price_information") + _ELASTICITY_PRIOR),
    ).first()

    rate = (col("sold") + _PRIOR_DAYS * (median_rate or 0.0)) / (
        col("exposure") + _PRIOR_DAYS
    )
    price_effect = exp((ln("price") - col("usual_log_price")) * (elasticity or 0.0))
    mean = rate * seasonality * coalesce(price_effect, lit(1.0))
    return (
        facts.filter(col("full_date") > cutoff)
        .join(product_stats, "product_id", "left")
        .fillna(0, ["sold", "exposure", "naive_units"])
        .select(
            "product_id",
            "full_date",
            col("units").alias("actual_units"),
            "naive_units",
            _poisson_median(mean).alias("predicted_units"),
        )
    )


def _estimate_product_demand(
    train: DataFrame, seasonality: Column, cutoff: date
) -> DataFrame:
    """Compute each product's time-decayed sales and Newton-step terms for the pooled elasticity."""
    weight = F.pow(lit(0.5), datediff(lit(cutoff), "full_date") / _HALF_LIFE_DAYS)
    log_price = ln("price")
    adjusted_units = col("units") / seasonality
    return train.groupBy("product_id").agg(
        max_by("units", "full_date").alias("naive_units"),
        F.sum(weight * col("units")).alias("sold"),
        F.sum(weight * seasonality).alias("exposure"),
        (F.sum(weight * log_price) / F.sum(weight)).alias("usual_log_price"),
        regr_sxy(adjusted_units, log_price).alias("price_score"),
        (regr_sxx(adjusted_units, log_price) * avg(adjusted_units)).alias(
            "price_information"
        ),
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median as floor(mean + 1/3 - 0.02 / mean)."""
    estimate = floor(mean + 1 / 3 - try_divide(lit(0.02), mean))
    return greatest(estimate, lit(0)).cast("double")
