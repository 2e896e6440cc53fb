"""Streaming jobs that derive sales from cumulative counters and correct them for late data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, datediff, lit, struct, when

from shelftally.functions.measures import LOOKBACK_DAYS, counter_increment, total
from shelftally.models.facts import INCREMENT_COLUMN
from shelftally.models.star import RawStarSchema
from shelftally.operators.joins import MAX_BROADCAST_KEYS
from shelftally.operators.merge import union_all
from shelftally.operators.series import with_previous_row
from shelftally.session import materialize
from shelftally.sources.schemas import DATE, INT, RAW_ROW_SCHEMA, extend_schema
from shelftally.streaming.job import DEFAULT_BUCKETS, BatchTotals, StreamJob

_KEY_COLUMNS = ("product_id", "full_date")
_SNAPSHOT_COLUMNS = ("quantity_sold", "price", "seller_id")
_VALUE_COLUMNS = (*_SNAPSHOT_COLUMNS, "previous_date", INCREMENT_COLUMN)


class FactIncrementsJob(StreamJob):
    """Keeps each daily snapshot's sales increment consistent with a full backfill."""

    schema = RAW_ROW_SCHEMA

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root, buckets)
        self._facts = self._table("facts", "full_date", "bucket")

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            RawStarSchema(df)
            .dated_sightings(*_SNAPSHOT_COLUMNS)
            .select(*_KEY_COLUMNS, *_SNAPSHOT_COLUMNS)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._apply(self._changes(batch))

    def result(self) -> DataFrame:
        return self._facts.read().select(
            *_KEY_COLUMNS, "previous_date", "quantity_sold", INCREMENT_COLUMN
        )

    def _changes(self, batch: DataFrame) -> DataFrame:
        """Return the facts to insert or update, with their ``new`` and any ``old`` values."""
        bucket = self._bucket_of("product_id")
        batch = materialize(batch.select("*", bucket))
        self._facts.follow(
            extend_schema(batch.schema, previous_date=DATE, **{INCREMENT_COLUMN: INT})
        )
        offsets = [timedelta(days) for days in range(-LOOKBACK_DAYS, LOOKBACK_DAYS + 1)]
        partitions = {
            (day + offset, bucket_id)
            for day, bucket_id in self._facts.parts_of(batch)
            for offset in offsets
        }
        existing_df = self._facts.read_parts(sorted(partitions))
        # Without a broadcast, filtering to the batch's products would need an extra shuffle.
        if batch.count() <= MAX_BROADCAST_KEYS:
            existing_df = existing_df.join(
                broadcast(batch.select("product_id")), "product_id", "left_semi"
            )

        combined = union_all(
            [
                _with_arrival_flag(batch, _SNAPSHOT_COLUMNS, True),
                _with_arrival_flag(existing_df, _VALUE_COLUMNS, False),
            ]
        )
        within_lookback = datediff("full_date", "previous.full_date") <= LOOKBACK_DAYS
        previous = when(within_lookback, col("previous"))
        new = struct(
            *_SNAPSHOT_COLUMNS,
            previous["full_date"].alias("previous_date"),
            counter_increment(col("quantity_sold"), previous["quantity_sold"]).alias(
                INCREMENT_COLUMN
            ),
        )
        old = when(
            ~col("least.arrived"), struct(*(f"least.{name}" for name in _VALUE_COLUMNS))
        )
        series = with_previous_row(combined, *_KEY_COLUMNS, with_least=True)
        affected = series.filter(col("arrived") | previous["arrived"])
        candidates = affected.select(
            *_KEY_COLUMNS, bucket, new.alias("new"), old.alias("old")
        )
        return materialize(candidates.filter(~col("new").eqNullSafe(col("old"))))

    def _apply(self, changes: DataFrame) -> None:
        # Materialize the updated keys so their size is known, and broadcast them if small enough.
        updated_keys = materialize(
            changes.filter(col("old").isNotNull()).select(*_KEY_COLUMNS, "bucket")
        )
        if updated_keys.count() <= MAX_BROADCAST_KEYS:
            updated_keys = broadcast(updated_keys)
        self._facts.replace_matching(
            changes.select(*_KEY_COLUMNS, "bucket", "new.*"), updated_keys
        )


class SellerSalesJob(FactIncrementsJob):
    """Maintains daily totals per seller. A late row can move sales to another day or seller."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root, buckets)
        self._totals = BatchTotals(spark, f"{self.root}/seller_sales")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = self._changes(batch)
        # Retract the previous contribution of each updated fact.
        unpivoted = changes.selectExpr(
            "full_date", "stack(2, 1L, new, -1L, old) AS (sign, fact)"
        )
        signed_facts = unpivoted.filter(col("fact").isNotNull()).select(
            "full_date", "sign", "fact.*"
        )
        units = col("sign") * col(INCREMENT_COLUMN)
        deltas = {
            "products": col("sign"),
            "units_sold": units,
            "revenue": units * col("price"),
        }
        self._totals.record(
            _aggregate_by_seller(signed_facts.withColumns(deltas)), batch_id
        )
        self._apply(changes)

    def result(self) -> DataFrame:
        return _aggregate_by_seller(self._totals.read()).filter(col("products") > 0)


def _aggregate_by_seller(df: DataFrame) -> DataFrame:
    sums = (total(name).alias(name) for name in ("products", "units_sold", "revenue"))
    return df.groupBy("full_date", "seller_id").agg(*sums)


def _with_arrival_flag(
    df: DataFrame, value_cols: tuple[str, ...], is_incoming: bool
) -> DataFrame:
    """Add the ``arrived`` flag, which marks rows from the current batch.

    The flag precedes the value columns, so a redelivered snapshot takes priority over its stored
    copy and counts as incoming.
    """
    return df.select(*_KEY_COLUMNS, lit(is_incoming).alias("arrived"), *value_cols)
