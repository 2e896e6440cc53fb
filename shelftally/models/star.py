"""Star schema interface for reports, backed by stored marts or derived directly from raw files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelftally.functions.categories import top_level
from shelftally.functions.dates import calendar_date
from shelftally.functions.keys import delivery_attributes_key
from shelftally.functions.measures import LOOKBACK_DAYS
from shelftally.models.dimensions import CATEGORY, DELIVERY, RECENCY_COLUMNS, Dimension
from shelftally.models.facts import (
    TIEBREAK_COLUMNS,
    INCREMENT_COLUMN,
    STORED_FACT_SCHEMA,
    increment_within_lookback,
    is_priced,
    with_previous_snapshot,
    with_previous_stored_snapshot,
)
from shelftally.models.staging import DEFAULTS, SNAPSHOT_KEY, UNKNOWN, stage
from shelftally.operators.dedup import deduplicate_by_key
from shelftally.operators.joins import lookup_join
from shelftally.operators.merge import conform_to_schema
from shelftally.session import materialize
from shelftally.sources.inputs import read_input
from shelftally.sources.raw import RawTable
from shelftally.sources.warehouse import FACT, Warehouse

Attributes = Mapping[Dimension, Sequence[str]]


class StarSchema(ABC):
    """Provides access to facts and current dimension members.

    Reports request any additional ``columns`` they need: fact keys, measures and flags,
    ``file_day``, delivery attributes, ``primary_category_path`` or ``category_level_1``. Nothing
    else is parsed, joined or shuffled.
    """

    @property
    @abstractmethod
    def run_day(self) -> date:
        """The as-of date for reports: the latest file date, or today if there are no files."""

    @abstractmethod
    def sightings(self, *columns: str) -> DataFrame:
        """Return priced snapshots with ``product_id``, ``extracted_at`` and ``full_date``.

        May contain duplicates. This is a cheaper input for reports that don't need sales measures.
        """

    @abstractmethod
    def facts(self, *columns: str, since: date | None = None) -> DataFrame:
        """Return one row per fact, optionally limited to dates on or after ``since``.

        Includes the columns of ``sightings`` plus ``price``, ``quantity_sold``, ``units``,
        ``revenue``, and the ``previous_date`` and ``previous_counter`` of the product's previous
        fact. The last two may be null if that fact predates ``since``.
        """

    @abstractmethod
    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return one row per dimension member, with its natural key and current ``attributes``."""

    def dated_facts(self, *columns: str, since: date | None = None) -> DataFrame:
        """Return the facts within the date dimension's range."""
        return self.facts(*columns, since=since).filter(col("full_date").isNotNull())

    def dated_sightings(self, *columns: str) -> DataFrame:
        """Return the priced snapshots within the date dimension's range."""
        return self.sightings(*columns).filter(col("full_date").isNotNull())

    def describe(
        self, df: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        """Left join a dimension's current ``attributes`` to ``df``, preserving the row count."""
        return lookup_join(
            df, self.members(dimension, *attributes), list(dimension.identity)
        )

    def prepared(self, columns: Sequence[str], attributes: Attributes) -> StarSchema:
        """Return a star schema ready to serve fact ``columns`` and dimension ``attributes``."""
        return self

    def described_facts(
        self, columns: Sequence[str], attributes: Attributes
    ) -> DataFrame:
        """Return facts with ``columns``, enriched with each dimension's current ``attributes``."""
        star = self.prepared(columns, attributes)
        df = star.facts(
            *columns, *(name for dim in attributes for name in dim.identity)
        )
        for dimension, names in attributes.items():
            df = star.describe(df, dimension, *names)
        return df


class RawStarSchema(StarSchema):
    """Star schema computed on demand from raw rows, matching what a backfill would store."""

    def __init__(self, raw: DataFrame):
        self._raw = raw

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawStarSchema:
        """Create a star schema from the ``raw_products`` input in ``data_dir``."""
        return cls(read_input(spark, data_dir, "raw_products"))

    @cached_property
    def run_day(self) -> date:
        return RawTable(self._raw).newest_day()

    def sightings(self, *columns: str) -> DataFrame:
        return self._priced(columns).withColumn(
            "full_date", calendar_date(col("extracted_at"))
        )

    def facts(self, *columns: str, since: date | None = None) -> DataFrame:
        df = self._priced((*TIEBREAK_COLUMNS, *columns))
        if since is None:
            df = with_previous_snapshot(df)
        else:
            snapshot_date = col("extracted_at").cast("date")
            recent_df = df.filter(snapshot_date >= since - timedelta(LOOKBACK_DAYS))
            df = with_previous_snapshot(recent_df).filter(snapshot_date >= since)
        return _with_sales(df, increment_within_lookback())

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        staged = self._staged([*dimension.identity, *attributes, *RECENCY_COLUMNS])
        return dimension.latest(staged, attributes).select(
            *dimension.identity, *attributes
        )

    def prepared(self, columns: Sequence[str], attributes: Attributes) -> StarSchema:
        dim_cols = [
            c for dim, names in attributes.items() for c in (*dim.identity, *names)
        ]
        required_cols = [
            *SNAPSHOT_KEY,
            *RECENCY_COLUMNS,
            *TIEBREAK_COLUMNS,
            *columns,
            *dim_cols,
        ]
        return _StagedStarSchema(materialize(self._staged(required_cols)))

    def _priced(self, columns: tuple[str, ...]) -> DataFrame:
        return self._staged([*SNAPSHOT_KEY, *columns, "price"]).filter(is_priced())

    def _staged(self, columns: Sequence[str]) -> DataFrame:
        source_cols = [
            "primary_category_path" if c == "category_level_1" else c for c in columns
        ]
        df = stage(self._raw, source_cols)
        if "category_level_1" in columns:
            df = df.withColumn("category_level_1", top_level("primary_category_path"))
        return df.select(*dict.fromkeys(columns))


class _StagedStarSchema(RawStarSchema):
    """Raw star schema over materialized staged rows, which avoids parsing payloads again."""

    def _staged(self, columns: Sequence[str]) -> DataFrame:
        return self._raw.select(*dict.fromkeys(columns))


class StoredStarSchema(StarSchema):
    """Star schema backed by the warehouse marts, using the increments stored at load time."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @cached_property
    def run_day(self) -> date:
        days = (
            self._warehouse.ledger.finished_days() or self._warehouse.table(FACT).days()
        )
        return max(days, default=date.today())

    def sightings(self, *columns: str) -> DataFrame:
        df = self._with_attributes(self._stored_facts(), columns)
        return df.withColumn("full_date", calendar_date(col("snapshot_date")))

    def facts(self, *columns: str, since: date | None = None) -> DataFrame:
        df = self._stored_facts()
        if since is not None:
            df = df.filter(col("snapshot_date") >= since)
        # Spark prunes the window and its shuffle for reports that don't use the previous snapshot.
        df = self._with_attributes(with_previous_stored_snapshot(df), columns)
        return _with_sales(df, coalesce(INCREMENT_COLUMN, lit(0)))

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        return self._warehouse.read(dimension.table).select(
            *dimension.identity, *attributes
        )

    def _stored_facts(self) -> DataFrame:
        return conform_to_schema(self._warehouse.read(FACT), STORED_FACT_SCHEMA)

    def _with_attributes(self, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        """Look up the requested columns that the fact table references only by a hashed key.

        Migrated legacy facts have no such keys and fall back to the staging defaults.
        """
        missing_cols = [
            name for name in dict.fromkeys(columns) if name not in df.columns
        ]
        delivery_cols = [name for name in missing_cols if name in DELIVERY.identity]
        if category_cols := [
            name for name in missing_cols if name not in delivery_cols
        ]:
            category_df = self._warehouse.read(CATEGORY.table).select(
                CATEGORY.key, *category_cols
            )
            df = lookup_join(df, category_df, CATEGORY.key)
        if delivery_cols:
            # Facts written with an older schema have only the non-unique delivery key.
            delivery_df = self._warehouse.read(DELIVERY.table)
            exact_df = delivery_df.select(
                delivery_attributes_key().alias("terms_key"), *delivery_cols
            )
            fallback_df = deduplicate_by_key(
                delivery_df, [DELIVERY.key], DELIVERY.identity
            )
            keyed_df = df.withColumn(
                "terms_key", coalesce("delivery_terms_id", DELIVERY.key)
            )
            df = lookup_join(
                keyed_df,
                exact_df.union(fallback_df.select(DELIVERY.key, *delivery_cols)),
                "terms_key",
            )
        filled_cols = {
            name: coalesce(name, lit(DEFAULTS.get(name, UNKNOWN)))
            for name in missing_cols
        }
        return df.withColumns(filled_cols).drop("terms_key")


def _with_sales(df: DataFrame, units: Column) -> DataFrame:
    return df.withColumn("units", units).withColumn(
        "revenue", col("units") * col("price")
    )
