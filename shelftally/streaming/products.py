"""Streaming jobs that update the staged history, product dimension and coverage from raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, desc

from shelftally.functions.dates import audit_timestamp
from shelftally.models.dimensions import PRODUCT, RECENCY_COLUMNS
from shelftally.models.facts import TIEBREAK_COLUMNS
from shelftally.models.staging import SNAPSHOT_KEY, stage
from shelftally.models.star import RawStarSchema
from shelftally.operators.dedup import deduplicate_by_key
from shelftally.sources.schemas import RAW_ROW_SCHEMA
from shelftally.sources.tables import PartitionedTable, WideDailyTable
from shelftally.streaming.job import DEFAULT_BUCKETS, StreamJob, SummaryJob

_STORED_RECENCY_COLUMNS = {name: f"last_{name}" for name in RECENCY_COLUMNS}


class StagedHistoryJob(StreamJob):
    """Appends each cleaned product snapshot to a history table exactly once.

    The rows are wide, so they are written without a shuffle, partitioned by date and not bucketed.
    """

    schema = RAW_ROW_SCHEMA

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root, buckets)
        self._history = WideDailyTable(spark, f"{self.root}/staged", "snapshot_date")

    def prepare(self, df: DataFrame) -> DataFrame:
        return stage(df).withColumn("snapshot_date", col("extracted_at").cast("date"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._history.insert_new(
            batch, SNAPSHOT_KEY, first_by=[*map(desc, TIEBREAK_COLUMNS)]
        )

    def result(self) -> DataFrame:
        # A previously bucketed history table keeps its bucket column until the next batch.
        return self._history.read().drop("snapshot_date", "bucket")


class ProductDimensionJob(StreamJob):
    """Upserts each batch into the product dimension, optionally seeded from ``initial``.

    Each dimension row stores recency columns, so older data never overwrites newer attributes.
    """

    schema = RAW_ROW_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: DataFrame | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, root, buckets)
        if initial is not None:
            products = deduplicate_by_key(initial, PRODUCT.identity, PRODUCT.attributes)
            initial = products.select("*", self._bucket_of(PRODUCT.key))
        path = f"{self.root}/{PRODUCT.table}"
        self._dimension = PartitionedTable(spark, path, ["bucket"], initial)

    def prepare(self, df: DataFrame) -> DataFrame:
        return stage(df, PRODUCT.input_columns).withColumnsRenamed(
            _STORED_RECENCY_COLUMNS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Break remaining ties by the earliest updated_at, so replaying a batch is idempotent.
        order_by = [
            *map(desc, _STORED_RECENCY_COLUMNS.values()),
            *PRODUCT.attributes,
            "updated_at",
        ]
        updates = batch.select(
            "*", audit_timestamp().alias("updated_at"), self._bucket_of(PRODUCT.key)
        )
        self._dimension.follow(updates.schema)
        if buckets := self._dimension.parts_of(updates):
            # Deduplicate existing and incoming rows together in one shuffle to avoid a join.
            combined = updates.unionByName(self._dimension.read_parts(buckets))
            self._dimension.replace_parts(
                deduplicate_by_key(combined, PRODUCT.identity, order_by)
            )

    def result(self) -> DataFrame:
        return self._dimension.read().select(
            PRODUCT.key, *PRODUCT.attributes, "last_file_day"
        )


class DailyCoverageJob(SummaryJob):
    """Counts observed and late-arriving products per date and top-level category."""

    schema = RAW_ROW_SCHEMA
    event_key = ("product_id", "full_date", "category_level_1")
    event_day = "full_date"

    def prepare(self, df: DataFrame) -> DataFrame:
        observations = RawStarSchema(df).sightings("category_level_1", "file_day")
        event_date = col("extracted_at").cast("date")
        return observations.withColumn("full_date", event_date).select(
            *self.event_key, "file_day"
        )

    def count(self, events: DataFrame) -> DataFrame:
        delay_days = datediff("file_day", "full_date")
        return events.groupBy("full_date", "category_level_1").agg(
            F.count("*").alias("observed_products"),
            count_if(delay_days > 0).alias("late_products"),
            F.max(delay_days).alias("max_delay_days"),
        )

    def summarize(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("full_date", "category_level_1").agg(
            *(
                F.sum(name).alias(name)
                for name in ("observed_products", "late_products")
            ),
            F.max("max_delay_days").alias("max_delay_days"),
        )
