"""Parse listing responses and determine which pages to include in the snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    from_json,
    get,
    lit,
    max_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from shelftally.functions.json_text import mark_backslashes, parse_strict_json
from shelftally.ingest import tree
from shelftally.operators.joins import lookup_join
from shelftally.sources.inputs import Crawl
from shelftally.sources.schemas import LONG, TEXT, make_schema

# The marketplace's pagination limit per category.
MAX_PAGES = 50
HTTP_OK = 200

LISTING_KEYS = ["crawl_day", "category_id"]
PAGE_KEYS = [*LISTING_KEYS, "page"]
PAGE_AUDIT_COLUMNS = [
    *PAGE_KEYS,
    "attempts",
    "status",
    "outcome",
    "records",
    "is_leaf",
    "kept",
]

ID_ONLY_SCHEMA = make_schema(id=LONG)


def page_schema(item_type: DataType) -> StructType:
    """Return the schema of a page body whose ``data`` field is an array of ``item_type``."""
    return make_schema(data=ArrayType(item_type))


def parse_responses(
    responses: DataFrame, record_schema: StructType = ID_ONLY_SCHEMA
) -> DataFrame:
    """Parse each response body into an ``outcome``, its ``items`` and a record count.

    Fields not in ``record_schema`` are pruned before any shuffle. String fields must still be
    post-processed with ``unescape_wide_characters``.
    """
    status = col("status")
    content = col("content")
    items = col("content.data")
    outcome = (
        when(status.isNull(), "timeout")
        .when(status != HTTP_OK, "http_error")
        .when(content.isNull(), "malformed")
        .when(array_size(items) > 0, "ok")
        .otherwise("empty")
    )
    parsed_body = when(status == HTTP_OK, _parse_body(col("body"), record_schema))
    marked_df = responses.withColumn("body", mark_backslashes(col("body")))
    return marked_df.withColumn("content", parsed_body).select(
        *PAGE_KEYS,
        "response_id",
        status,
        outcome.alias("outcome"),
        coalesce(array_size(items), lit(0)).alias("records"),
        items.alias("items"),
    )


def audit_pages(
    parsed_df: DataFrame, leaves: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the latest attempt for each page, flagged for inclusion in the snapshot.

    A page is ``reached`` if all preceding pages exist and have outcome ``ok``. It is ``kept`` if
    its own outcome is also ``ok`` and it belongs to a leaf category.
    """
    attempt = struct(*(name for name in parsed_df.columns if name not in PAGE_KEYS))
    latest_attempts = (
        parsed_df.groupBy(*PAGE_KEYS)
        .agg(
            count_distinct("response_id").alias("attempts"),
            max_by(attempt, "response_id").alias("last"),
        )
        .select(*PAGE_KEYS, "attempts", "last.*")
    )
    page = col("page")
    is_ok = col("outcome") == "ok"
    in_range = page.between(1, max_pages)
    # Each out-of-range page gets its own window partition, so no partition exceeds max_pages rows.
    preceding_window = (
        Window.partitionBy(*LISTING_KEYS, when(~in_range, page))
        .orderBy(page)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup_join(
            latest_attempts,
            leaves.select(*LISTING_KEYS, lit(True).alias("is_leaf")),
            LISTING_KEYS,
        )
        .withColumn("is_leaf", col("is_leaf").isNotNull())
        .withColumn(
            "reached", in_range & (count_if(is_ok).over(preceding_window) + 1 == page)
        )
        .withColumn("kept", col("is_leaf") & col("reached") & is_ok)
    )


def audit_crawl(crawl: Crawl) -> DataFrame:
    """Return the page audit for an entire crawl, without the listing records."""
    return audit_pages(
        parse_responses(crawl.responses).drop("items"), tree.find_leaf_categories(crawl)
    )


def filter_kept_responses(responses: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Filter raw or parsed responses to the latest attempt for each kept page."""
    kept_response_ids = audit_df.filter("kept").select("response_id")
    return lookup_join(responses, kept_response_ids, "response_id", "left_semi")


def _parse_body(body: Column, record_schema: StructType) -> Column:
    """Parse a page body, returning null if it is malformed.

    Nearly all pages match the schema and are parsed once. The rest fall back to per-record
    parsing, so an invalid value nulls one field instead of the entire page.
    """
    untyped = array_compact(array(parse_strict_json(body, page_schema(TEXT))))
    options = {"allowNonNumericNumbers": "false"}

    def parse_items(page: Column) -> Column:
        items = transform(
            page["data"], lambda text: from_json(text, record_schema, options)
        )
        return struct(items.alias("data"))

    return coalesce(
        parse_strict_json(body, page_schema(record_schema)),
        get(transform(untyped, parse_items), 0),
    )
