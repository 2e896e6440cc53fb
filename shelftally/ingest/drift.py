"""Detect day-to-day schema drift in the fields and types of listing records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from shelftally.functions.json_text import blank_strings, infer_json_type
from shelftally.ingest import pages
from shelftally.operators.days import collect_distinct_days
from shelftally.session import materialize
from shelftally.sources.inputs import Crawl
from shelftally.sources.schemas import RAW_FILE_SCHEMA, TEXT


def count_fields(responses: DataFrame) -> DataFrame:
    """Count records by crawl day, top-level field and JSON type."""
    items = from_json(blank_strings(col("body")), pages.page_schema(TEXT))["data"]
    fields = from_json("item", "map<string,string>")
    return (
        responses.select("response_id", "crawl_day", "body")
        .distinct()
        .select("crawl_day", explode(items).alias("item"))
        .select("crawl_day", explode(fields).alias("field_name", "value"))
        .groupBy(
            "crawl_day", "field_name", infer_json_type(col("value")).alias("json_type")
        )
        .agg(count("*").alias("records"))
    )


def detect_schema_drift(crawl: Crawl) -> DataFrame:
    """Report daily counts for each field and type in kept pages, flagging additions and removals."""
    audit_df = materialize(pages.audit_crawl(crawl))
    days = lit(collect_distinct_days(audit_df.filter("kept"), "crawl_day")).cast(
        "array<date>"
    )
    counts_by_day = map_from_entries(collect_list(struct("crawl_day", "records")))
    timeline_df = (
        count_fields(pages.filter_kept_responses(crawl.responses, audit_df))
        .groupBy("field_name", "json_type")
        .agg(counts_by_day.alias("per_day"))
        .select("*", posexplode(days).alias("position", "crawl_day"))
    )

    def get_record_count(day: Column) -> Column:
        return when(day.isNotNull(), coalesce(col("per_day")[day], lit(0)))

    current = get_record_count(col("crawl_day"))
    previous = get_record_count(get(days, col("position") - 1))
    drift = when((current > 0) & (previous == 0), "new").when(
        (current == 0) & (previous > 0), "gone"
    )
    return timeline_df.select(
        "crawl_day",
        "field_name",
        "json_type",
        current.alias("records"),
        col("field_name").isin(RAW_FILE_SCHEMA.names).alias("declared"),
        drift.alias("drift"),
    )
