"""Crawl statistics by category and day, and root cause analysis for missing products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from shelftally.functions.dates import next_date_in
from shelftally.functions.measures import total
from shelftally.ingest import pages, tree
from shelftally.ingest.pages import LISTING_KEYS, MAX_PAGES
from shelftally.operators.joins import lookup_join
from shelftally.operators.merge import union_all
from shelftally.session import materialize
from shelftally.sources.inputs import Crawl


def crawl_stats_by_category(crawl: Crawl) -> DataFrame:
    """Return page, record and product counts and the pagination stop reason per leaf category."""
    audit_df, leaves = _get_audit_and_leaves(crawl)
    listed_products = _get_listed_products(audit_df)
    product_counts = listed_products.groupBy(*LISTING_KEYS).agg(
        count("id").alias("products")
    )
    deduplicated_counts = (
        listed_products.groupBy("crawl_day", "id")
        .agg(F.min("category_id").alias("category_id"))
        .groupBy(*LISTING_KEYS)
        .agg(count("*").alias("surviving_records"))
    )
    return (
        _pagination_stats(audit_df, leaves)
        .join(product_counts, LISTING_KEYS, "left")
        .join(deduplicated_counts, LISTING_KEYS, "left")
        .select(
            *LISTING_KEYS,
            "pages",
            "records",
            "products",
            "surviving_records",
            "stop_reason",
        )
        .fillna(0)
    )


def crawl_stats_by_day(crawl: Crawl) -> DataFrame:
    """Count each crawl's leaf categories and its records before and after deduplication."""
    audit_df, leaves = _get_audit_and_leaves(crawl)
    grouped_products = _get_listed_products(audit_df).groupBy("crawl_day", "id")
    combined_df = union_all(
        [
            leaves.select("crawl_day", "reason"),
            audit_df.select("crawl_day", "page", "kept", "records"),
            grouped_products.agg(count("*").alias("places")),
        ]
    )
    non_empty_leaf_count = count_if(col("kept") & (col("page") == 1))
    return combined_df.groupBy("crawl_day").agg(
        count("reason").alias("leaves"),
        count_if(col("reason") == "failed").alias("failed_lookups"),
        (count("reason") - non_empty_leaf_count).alias("empty_leaves"),
        _count_kept_records().alias("records_before"),
        count("places").alias("records_after"),
        count_if(col("id").isNotNull() & (col("places") > 1)).alias("cross_listed"),
    )


def find_missing_products(crawl: Crawl) -> DataFrame:
    """Return products present in one snapshot but missing from the next, with the likely ``cause``.

    ``discarded`` means the product appeared on a valid page that was not kept. Otherwise the cause
    comes from the product's previous category: it is no longer a leaf (``not_a_leaf``), pagination
    stopped early (``timeout``, ``http_error``, ``malformed``, ``missing``, ``page_limit``), or
    pagination completed without finding the product (``not_in_listing``).

    The last case can mean either that pages shifted during the crawl or that the product was
    delisted, so ``afterwards`` records whether a later crawl listed it (``returned``), none did
    (``still_absent``) or there is no later crawl yet (``unknown``).
    """
    audit_df, leaves = _get_audit_and_leaves(crawl)
    source_category = F.min(when(col("kept"), col("category_id")))
    fetched_df = (
        audit_df.select(*LISTING_KEYS, "kept", explode("items.id").alias("product_id"))
        .filter(col("product_id").isNotNull())
        .groupBy("crawl_day", "product_id")
        .agg(source_category.alias("category_id"))
        .withColumn(
            "last_listed", F.max("crawl_day").over(Window.partitionBy("product_id"))
        )
    )
    expected_df = fetched_df.withColumn(
        "crawl_day", next_date_in(col("crawl_day"), crawl.days)
    ).dropna()
    actual_df = fetched_df.select(
        "crawl_day", "product_id", isnull("category_id").alias("discarded")
    )
    joined_df = expected_df.join(actual_df, ["crawl_day", "product_id"], "left")
    stop_reason = col("stop_reason")
    cause = (
        when(col("discarded"), "discarded")
        .when(stop_reason.isNull(), "not_a_leaf")
        .when(stop_reason == "empty", "not_in_listing")
        .otherwise(stop_reason)
    )
    missed_df = lookup_join(
        joined_df.filter("discarded IS NOT FALSE"),
        _pagination_stats(audit_df, leaves),
        LISTING_KEYS,
    )
    later_status = (
        when(col("last_listed") > col("crawl_day"), "returned")
        .when(col("crawl_day").isin(crawl.days[-1:]), "unknown")
        .otherwise("still_absent")
    )
    diagnostic_cols = cause.alias("cause"), later_status.alias("afterwards")
    return missed_df.select("crawl_day", "product_id", "category_id", *diagnostic_cols)


def _get_audit_and_leaves(crawl: Crawl) -> tuple[DataFrame, DataFrame]:
    """Return the page audit and leaf categories. The audit keeps product ids to avoid reparsing."""
    leaves = tree.find_leaf_categories(crawl)
    return (
        materialize(pages.audit_pages(pages.parse_responses(crawl.responses), leaves)),
        leaves,
    )


def _pagination_stats(audit_df: DataFrame, leaves: DataFrame) -> DataFrame:
    stop_outcome = when(col("reached") & ~col("kept"), col("outcome"))
    listing_stats = audit_df.groupBy(*LISTING_KEYS).agg(
        count_if("kept").alias("pages"),
        _count_kept_records().alias("records"),
        F.max(stop_outcome).alias("stopper"),
    )
    page_limit_reason = when(col("pages") == MAX_PAGES, "page_limit")
    stop_reason = coalesce(page_limit_reason, "stopper", lit("missing")).alias(
        "stop_reason"
    )
    return leaves.join(listing_stats, LISTING_KEYS, "left").select(
        *LISTING_KEYS, "pages", "records", stop_reason
    )


def _count_kept_records() -> Column:
    return total("records", where=col("kept"))


def _get_listed_products(audit_df: DataFrame) -> DataFrame:
    return (
        audit_df.filter("kept")
        .select(*LISTING_KEYS, explode("items.id").alias("id"))
        .distinct()
    )
