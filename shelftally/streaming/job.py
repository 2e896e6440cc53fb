"""Base classes for streaming jobs: file source, checkpointing and micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelftally.operators.dedup import deduplicate_by_key
from shelftally.operators.merge import union_all
from shelftally.session import materialize, scratch_scope
from shelftally.sources.files import Folder
from shelftally.sources.tables import PartitionedTable

DEFAULT_BUCKETS = 8

_BUCKETS_FILE = "_buckets"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    After a restart, Spark replays the unfinished batch through ``process``. Processing is
    idempotent by key, even after a partial write, so every row takes effect exactly once.

    Tables are hash-partitioned by key into ``buckets``, and a batch reads only the buckets that
    contain its keys. For a large catalogue, use enough buckets to keep each down to a few files.
    The bucket count is fixed on the first run.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        folder = Folder(spark, self.root)
        if not folder.has(_BUCKETS_FILE):
            folder.write_text(_BUCKETS_FILE, str(buckets))
        self._buckets = int(folder.read_text(_BUCKETS_FILE))

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream. These determine what Spark scans."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output, which is available only after the first batch."""

    def arrivals(
        self, input_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet files in ``input_path`` as a stream with the declared schema."""
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_path)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        It triggers every ``interval`` if given, and otherwise processes available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch, batch_id)

    def _bucket_of(self, key: str) -> Column:
        return pmod(xxhash64(key), lit(self._buckets)).cast("int").alias("bucket")

    def _table(self, name: str, *partition_by: str) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/{name}", partition_by)


class BatchTotals:
    """Per-batch deltas that sum to running totals. No batch overwrites another's delta.

    A delta is computed against the job's tables, so it must be recorded before they are updated.
    A replayed batch would compute an incomplete delta, so the original is kept.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._shares = PartitionedTable(spark, path, ["batch_id"])

    def record(self, delta: DataFrame, batch_id: int) -> None:
        """Store the batch's delta, unless an earlier attempt already did."""
        if not self._shares.has_part((batch_id,)):
            self._shares.replace_parts(
                delta.withColumn("batch_id", lit(batch_id).cast("long"))
            )

    def read(self) -> DataFrame:
        """Read the deltas of all batches."""
        return self._shares.read()


class SummaryJob(StreamJob):
    """Maintains exact aggregates over events that may be late or duplicated.

    Processed event keys are logged, and each batch counts only the events not yet in the log.
    """

    event_key: tuple[str, ...]
    event_day: str

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root, buckets)
        self._log = self._table("events", self.event_day, "bucket")
        self._counts = BatchTotals(spark, f"{self.root}/counts")

    @abstractmethod
    def count(self, events: DataFrame) -> DataFrame:
        """Compute partial counts from deduplicated events."""

    @abstractmethod
    def summarize(self, counts: DataFrame) -> DataFrame:
        """Merge partial counts into the final summary."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        keys = list(self.event_key)
        events = materialize(batch.select("*", self._bucket_of(keys[0])))
        log_cols = list(dict.fromkeys([*keys, self.event_day, "bucket"]))
        self._log.follow(events.select(log_cols).schema)
        logged_events = self._log.read_parts(self._log.parts_of(events))
        # Logged keys sort first, so one shuffle drops processed events and in-batch duplicates.
        combined = union_all([events, logged_events.withColumn("_logged", lit(True))])
        deduplicated = deduplicate_by_key(combined, keys, [desc("_logged")])
        new_events = materialize(
            deduplicated.filter(col("_logged").isNull()).drop("_logged")
        )
        self._counts.record(self.count(new_events), batch_id)
        self._log.append(new_events.select(log_cols))

    def result(self) -> DataFrame:
        return self.summarize(self._counts.read())
