"""Data quality checks and profiles for the raw files and legacy marts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelftally.models.dimensions import build_date_dimension
from shelftally.models.staging import stage
from shelftally.operators.merge import union_all
from shelftally.quality import checks, profiles
from shelftally.sources.inputs import read_input


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per load day in the key columns of the raw files and the stored fact table."""
    columns_by_table = {
        "raw_products": ("file_day", ["id", "seller_id", "price", "extracted_at"]),
        "stored_snapshots": (
            "loaded_at",
            ["product_id", "seller_id", "brand_id", "date_id"],
        ),
    }
    reports = []
    for name, (load_column, columns) in columns_by_table.items():
        df = read_input(spark, data_dir, name).withColumn(
            "load_day", col(load_column).cast("date")
        )
        counts_df = checks.count_nulls(df, columns, by="load_day")
        reports.append(counts_df.select(lit(name).alias("table_name"), "*"))
    return union_all(reports)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate products within a staged file and duplicate stored snapshots."""
    staged_df = stage(
        read_input(spark, data_dir, "raw_products"), ["product_id", "file_day"]
    )
    stored_df = read_input(spark, data_dir, "stored_snapshots")
    inputs_by_test = {
        "staged_product": staged_df.withColumn(
            "scope_at", col("file_day").cast("timestamp_ntz")
        ),
        "stored_snapshot": stored_df.withColumnRenamed("extracted_at", "scope_at"),
    }
    keys_df = union_all(
        df.select(lit(name).alias("test_name"), "scope_at", "product_id")
        for name, df in inputs_by_test.items()
    )
    return checks.find_duplicate_keys(keys_df, keys_df.columns)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in the stored fact table, with their first and last load times."""
    fact_df = read_input(spark, data_dir, "stored_snapshots")
    parents_by_key = {
        "product_id": read_input(spark, data_dir, "stored_products"),
        "seller_id": read_input(spark, data_dir, "stored_sellers"),
        "brand_id": read_input(spark, data_dir, "stored_brands"),
        "date_id": build_date_dimension(spark),
    }
    load_time_range = (
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return union_all(
        checks.find_orphan_keys(fact_df, parent_df, key, *load_time_range)
        .select(
            lit(key).alias("column_name"), col(key).cast("long").alias("key_value"), "*"
        )
        .drop(key)
        for key, parent_df in parents_by_key.items()
    )


def staging_default_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the share of default values per file and staged column to detect a broken feed."""
    return profiles.default_shares(read_input(spark, data_dir, "raw_products"))


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate key collisions, which would merge rows or fan out joins in the star schema."""
    return profiles.key_collisions(read_input(spark, data_dir, "raw_products"))
