"""Ingestion jobs and reports over the crawl tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftally.ingest import drift, pages, snapshot, stats, tree
from shelftally.sources.inputs import Crawl, read_input
from shelftally.sources.warehouse import Warehouse


def leaf_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's leaf categories, with their depth and the reason each is a leaf."""
    return tree.find_leaf_categories(Crawl.read(spark, data_dir))


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table of categories and their descendants, for drill-down at any depth."""
    return tree.build_category_closure(read_input(spark, data_dir, "category_edges"))


def category_tree_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories added, removed or moved between crawls, a possible cause of missed products."""
    return tree.detect_parent_changes(read_input(spark, data_dir, "category_edges"))


def listing_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each listing page's outcome and whether it is included in the snapshot."""
    audit_df = snapshot.write_page_audit(
        Warehouse.temporary(spark), Crawl.read(spark, data_dir)
    )
    return audit_df.select(pages.PAGE_AUDIT_COLUMNS)


def crawl_to_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every crawled day in a raw folder and return the snapshots as written."""
    warehouse = Warehouse.temporary(spark)
    snapshot.land_crawl(warehouse, Crawl.read(spark, data_dir))
    return warehouse.raw.read().drop("file_day")


def listing_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's record fields and types with the previous day and the raw schema."""
    return drift.detect_schema_drift(Crawl.read(spark, data_dir))


def ingest_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and the pagination stop reason for each leaf category, including empty ones."""
    return stats.crawl_stats_by_category(Crawl.read(spark, data_dir))


def ingest_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's leaves, records before and after deduplication, and cross-listed products."""
    return stats.crawl_stats_by_day(Crawl.read(spark, data_dir))


def missed_product_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why products in one crawl are missing from the next, and whether they reappeared."""
    return stats.find_missing_products(Crawl.read(spark, data_dir))
