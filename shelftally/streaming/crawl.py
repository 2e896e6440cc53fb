"""Streaming jobs that derive crawl health metrics and product snapshots from listing responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, window
from pyspark.sql.types import StructType

from shelftally.ingest import pages, tree
from shelftally.ingest.snapshot import deduplicate_records, explode_records
from shelftally.operators.joins import filter_by_keys
from shelftally.session import materialize
from shelftally.sources.inputs import Crawl
from shelftally.sources.schemas import LISTING_RECORD_SCHEMA, PAGE_RESPONSE_SCHEMA
from shelftally.sources.tables import DailyTable
from shelftally.streaming.job import DEFAULT_BUCKETS, StreamJob, SummaryJob

_HTTP_TOO_MANY_REQUESTS = 429


class CrawlHealthJob(SummaryJob):
    """Counts timeouts, rate limiting and other errors in ten-minute windows."""

    schema = PAGE_RESPONSE_SCHEMA
    event_key = ("response_id",)
    event_day = "fetch_day"

    def prepare(self, df: DataFrame) -> DataFrame:
        fetch_day = col("fetched_at").cast("date").alias(self.event_day)
        return df.select("response_id", "status", "fetched_at", fetch_day)

    def count(self, events: DataFrame) -> DataFrame:
        status = col("status")
        grouped = events.groupBy(
            window("fetched_at", "10 minutes")["start"].alias("window_start")
        )
        return grouped.agg(
            F.count("*").alias("responses"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(status == _HTTP_TOO_MANY_REQUESTS).alias("rate_limited"),
            count_if(~status.isin(pages.HTTP_OK, _HTTP_TOO_MANY_REQUESTS)).alias(
                "other_errors"
            ),
        )

    def summarize(self, counts: DataFrame) -> DataFrame:
        error_cols = ("timeouts", "rate_limited", "other_errors")
        sums = (F.sum(name).alias(name) for name in ("responses", *error_cols))
        totals = counts.groupBy("window_start").agg(*sums)
        return totals.withColumn(
            "failure_rate", sum(map(col, error_cols)) / col("responses")
        )


class ListingIngestJob(StreamJob):
    """Maintains a deduplicated daily snapshot as responses and their retries arrive.

    Each response body is parsed once, and its outcome and records are stored. A retry can change
    whether later pages are accepted too, so each batch re-audits its listings and deduplicates the
    product ids on their pages again. ``crawl`` supplies the category tables, and ``record_schema``
    defines the fields to keep, which must include ``id``.
    """

    schema = PAGE_RESPONSE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        crawl: Crawl,
        record_schema: StructType = LISTING_RECORD_SCHEMA,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, root, buckets)
        self._crawl, self._record = crawl, record_schema
        # Responses and accepted pages are bucketed by category; records and snapshots by product.
        self._responses = self._table("responses", "crawl_day", "bucket")
        self._kept_pages = self._table("kept_pages", "crawl_day", "bucket")
        self._records = self._table("records", "crawl_day", "bucket")
        self._snapshot = self._table("snapshot", "crawl_day", "bucket")
        self._leaves = DailyTable(spark, f"{self.root}/leaves", "crawl_day")
        self._walked: set[date] = set()

    def prepare(self, df: DataFrame) -> DataFrame:
        return pages.parse_responses(df, self._record)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.dropDuplicates(["response_id"]))
        records = explode_records(batch).select("*", self._bucket_of("id"))
        self._records.insert_new(records, ["response_id", "page_position"])
        responses, days = self._audit_listings(batch)

        product_ids = responses.select(
            "crawl_day", explode("ids").alias("id")
        ).distinct()
        keys_df = materialize(product_ids.select("*", self._bucket_of("id")))
        candidates = filter_by_keys(
            self._records.read_parts(self._records.parts_of(keys_df)), keys_df
        )
        partitions = [(day, bucket) for day in days for bucket in range(self._buckets)]
        accepted = candidates.join(
            self._kept_pages.read_parts(partitions), "response_id", "left_semi"
        )
        self._snapshot.replace_matching(deduplicate_records(accepted), keys_df)

    def result(self) -> DataFrame:
        base_cols = ("crawl_day", "id", "category_id", "page", "page_position")
        return self._snapshot.read().select(
            *dict.fromkeys([*base_cols, *self._record.names])
        )

    def _audit_listings(self, batch: DataFrame) -> tuple[DataFrame, list[date]]:
        """Store the batch's responses and update the accepted pages of the affected listings.

        Returns all stored responses for those listings, and their crawl dates.
        """
        outcomes = batch.withColumn("ids", col("items.id")).drop("items")
        outcomes = outcomes.select("*", self._bucket_of("category_id"))
        partitions = self._responses.insert_new(outcomes, ["response_id"])
        listings = outcomes.select(*pages.LISTING_KEYS, "bucket")
        responses = materialize(
            filter_by_keys(self._responses.read_parts(partitions), listings)
        )
        days = sorted({day for day, _ in partitions})
        accepted = pages.audit_pages(
            responses.drop("ids"), self._leaves_on(days)
        ).filter("kept")
        self._kept_pages.replace_matching(
            accepted.select(*listings.columns, "response_id"), listings
        )
        return responses, days

    def _leaves_on(self, days: list[date]) -> DataFrame:
        """Return the leaf categories for ``days``.

        The category tables are static, so each day's tree is traversed once per job instance.
        """
        new_days = sorted(set(days) - self._walked)
        if new_days or not self._leaves.exists():
            self._leaves.replace_days(tree.find_leaf_categories(self._crawl, new_days))
            self._walked.update(new_days)
        return self._leaves.read_days(days)
