"""Queries that train the models on a data directory's raw files and test them on held-out data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelftally.learning import absences, categories, demand, sellers
from shelftally.models.star import RawStarSchema
from shelftally.sources.raw import RawTable


def forecast_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's daily units in the latest week from the days before it."""
    star = RawStarSchema.read(spark, data_dir)
    return demand.forecast_units(star, cutoff=star.run_day - timedelta(7))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of daily units for each top-level category."""
    return demand.price_elasticity(RawStarSchema.read(spark, data_dir))


def classify_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's top-level category from its name, to fill in unknown categories."""
    return categories.classify_products(
        categories.labelled_products(RawTable.open(spark, data_dir).read())
    )


def missing_product_return_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest return probabilities for products missing two weeks ago, with their outcomes."""
    return absences.past_return_odds(RawTable.open(spark, data_dir).read())


def current_return_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the two-week return probability of each product missing from the latest file."""
    return absences.current_return_odds(RawTable.open(spark, data_dir).read())


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five segments by catalogue size, revenue, price and discounting."""
    return sellers.segments(RawStarSchema.read(spark, data_dir))


def seller_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's daily revenue with its baseline and flag significant drops."""
    return sellers.revenue_anomalies(RawStarSchema.read(spark, data_dir))
