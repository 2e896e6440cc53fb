"""Sales rollups over category subtrees, and entity resolution for brands with multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lower, when

from shelftally.analytics.sales import sales_totals
from shelftally.functions.categories import last_level
from shelftally.functions.keys import NO_BRAND
from shelftally.ingest.tree import build_category_closure
from shelftally.models.staging import UNKNOWN, stage
from shelftally.models.star import StarSchema
from shelftally.operators.graph import connected_components
from shelftally.operators.joins import lookup_join
from shelftally.session import materialize


def subtree_sales(star: StarSchema, edges: DataFrame) -> DataFrame:
    """Roll up sales per category in the latest tree, counting it and each descendant once."""
    latest_crawl_day = edges.agg(F.max("crawl_day")).first()[0]
    subtrees = build_category_closure(
        edges.filter(col("crawl_day") == latest_crawl_day)
    ).select(
        col("ancestor_id").alias("category_id"),
        col("descendant_id").cast("string").alias("listed_in"),
    )
    product_sales = (
        star.facts("primary_category_path")
        .groupBy(last_level("primary_category_path").alias("listed_in"), "product_id")
        .agg(*sales_totals("units"))
    )
    category_sales = (
        product_sales.join(subtrees, "listed_in")
        .groupBy("category_id")
        .agg(count_distinct("product_id").alias("products"), *sales_totals())
    )
    subtree_sizes = subtrees.groupBy("category_id").agg(
        count("*").alias("subtree_categories")
    )
    return subtree_sizes.join(category_sales, "category_id", "left").fillna(0)


def brand_groups(raw: DataFrame) -> DataFrame:
    """Group brand ids that are transitively connected by shared names.

    A group's canonical id is its smallest real id, or its smallest id if all are synthetic. Each
    id is linked only to the smallest id with the same name, which yields the same connected
    components as linking all pairs.
    """
    brand_id = col("brand_id")
    normalized_name = lower("brand_name")
    brands = materialize(stage(raw, ["brand_id", "brand_name"]).distinct())
    names = brands.filter(brand_id != NO_BRAND).select(
        brand_id, normalized_name.alias("name")
    )
    min_ids = (
        names.filter(col("name") != UNKNOWN)
        .groupBy("name")
        .agg(F.min(brand_id).alias("hub"))
    )
    edges = lookup_join(names, min_ids, "name").select(
        brand_id, coalesce("hub", brand_id).alias("hub")
    )
    components = connected_components(edges).withColumnRenamed("node", "brand_id")
    canonical_id = coalesce(F.min(when(brand_id >= 0, brand_id)), F.min(brand_id))
    groups = components.groupBy("component").agg(
        canonical_id.alias("canonical_brand_id"), count("*").alias("group_size")
    )
    return lookup_join(components, groups, "component", "inner").drop("component")
