"""Write a crawl to the raw folder as one timestamped record per product and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_format, get, posexplode, transform

from shelftally.functions.json_text import unescape_wide_characters
from shelftally.ingest import pages, tree
from shelftally.operators.days import collect_distinct_days
from shelftally.operators.dedup import deduplicate_by_key
from shelftally.session import default_settings, materialize, run_concurrently
from shelftally.sources.inputs import Crawl
from shelftally.sources.schemas import LISTING_RECORD_SCHEMA, TEXT
from shelftally.sources.warehouse import Warehouse

# One day is a small fraction of the responses but slow to parse. Small splits keep all cores busy.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "4m"}


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into records with page keys, ``response_id`` and ``page_position``."""
    key_cols = (*pages.PAGE_KEYS, "response_id")
    items = parsed_df.select(*key_cols, posexplode("items").alias("offset", "item"))
    records = items.select(
        *key_cols, (col("offset") + 1).alias("page_position"), "item.*"
    )
    string_cols = [field.name for field in records.schema if field.dataType == TEXT]
    unescaped = transform(
        array(*string_cols).cast("array<string>"), unescape_wide_characters
    )
    unescaped_cols = {
        name: get("_texts", index) for index, name in enumerate(string_cols)
    }
    return (
        records.withColumn("_texts", unescaped)
        .withColumns(unescaped_cols)
        .drop("_texts")
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first record per product and day, ordered by category, page and position.

    ``records`` is the output of ``explode_records`` for kept pages. The ordering columns are
    preserved, and records with a null id are treated as a single product.
    """
    return deduplicate_by_key(
        records, ["crawl_day", "id"], ["category_id", "page", "page_position"]
    )


def to_raw_rows(records: DataFrame) -> DataFrame:
    """Project records onto the raw file schema, using the crawl day as the extraction date."""
    return records.select(
        *LISTING_RECORD_SCHEMA.names,
        date_format("crawl_day", "yyyyMMdd").alias("extracted_at"),
        col("crawl_day").alias("file_day"),
    )


def write_page_audit(warehouse: Warehouse, crawl: Crawl) -> DataFrame:
    """Write and return the page audit, overwriting only the partitions for the crawl's days."""
    return _overwrite_audit_partitions(warehouse, pages.audit_crawl(crawl), crawl.days)


def land_crawl(warehouse: Warehouse, crawl: Crawl) -> list[date]:
    """Audit the crawl, write a raw snapshot for each day with records, and return those days.

    Each body is parsed once, concurrently with the category tree traversal. The audit reads only
    the outcomes.
    """
    with default_settings(crawl.responses.sparkSession, _SMALL_SPLIT_CONF):
        parsed_df, leaves = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                pages.parse_responses(crawl.responses, LISTING_RECORD_SCHEMA)
            ),
            lambda: tree.find_leaf_categories(crawl),
        )
    audit_df = _overwrite_audit_partitions(
        warehouse, pages.audit_pages(parsed_df.drop("items"), leaves), crawl.days
    )
    days = collect_distinct_days(audit_df.filter("kept"), "crawl_day")
    if days:
        records = explode_records(pages.filter_kept_responses(parsed_df, audit_df))
        warehouse.raw.write(to_raw_rows(deduplicate_records(records)))
    return days


def _overwrite_audit_partitions(
    warehouse: Warehouse, audit_df: DataFrame, days: list[date]
) -> DataFrame:
    table = warehouse.table("listing_pages")
    table.replace_days(audit_df)
    return table.read_days(days)
