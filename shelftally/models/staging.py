"""Staging: convert raw rows to typed, non-null rows using projections and filters, with no shuffle.

A raw column may have its declared type, be a string, or be missing. Typed values are used as is;
only strings are parsed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from shelftally.functions import parsing, payloads
from shelftally.functions.keys import NO_BRAND, brand_key
from shelftally.operators.merge import union_all
from shelftally.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, TIME

UNKNOWN = "unknown"

# Staged columns in output order, each with its type and the default for a missing or unparseable
# value. Columns without a default are required: rows where they are null are dropped.
_COLUMN_SPECS = {
    "product_id": (LONG, None),
    "seller_id": (INT, None),
    "brand_id": (LONG, NO_BRAND),
    "price": (LONG, 0),
    "original_price": (LONG, 0),
    "discount": (LONG, 0),
    "discount_rate": (DOUBLE, 0.0),
    "rating_average": (DOUBLE, 0.0),
    "review_count": (INT, 0),
    "quantity_sold": (INT, 0),
    "is_high_price_penalty": (BOOLEAN, False),
    "is_top_brand": (BOOLEAN, False),
    "is_verified": (BOOLEAN, False),
    "is_authentic": (BOOLEAN, False),
    "is_hero": (BOOLEAN, False),
    "sku": (TEXT, UNKNOWN),
    "name": (TEXT, UNKNOWN),
    "url_key": (TEXT, UNKNOWN),
    "url_path": (TEXT, UNKNOWN),
    "thumbnail_url": (TEXT, UNKNOWN),
    "imported": (BOOLEAN, False),
    "origin": (TEXT, UNKNOWN),
    "shippable": (BOOLEAN, False),
    "seller_name": (TEXT, UNKNOWN),
    "is_from_official_store": (BOOLEAN, False),
    "brand_name": (TEXT, UNKNOWN),
    "primary_category_path": (TEXT, UNKNOWN),
    "primary_category_name": (TEXT, UNKNOWN),
    "is_express_delivery": (BOOLEAN, False),
    "is_nextday_delivery": (BOOLEAN, False),
    "is_normal_delivery": (BOOLEAN, False),
    "order_route": (TEXT, UNKNOWN),
    "freeship_campaign": (TEXT, "none"),
    "fastest_delivery_time": (TEXT, UNKNOWN),
    "extracted_at": (TIME, None),
}

STAGED_COLUMNS = tuple(_COLUMN_SPECS)
DEFAULTS = {
    name: default for name, (_, default) in _COLUMN_SPECS.items() if default is not None
}

# Required columns, mapped from staged name to raw name.
_REQUIRED_COLUMNS = {
    "product_id": "id",
    "seller_id": "seller_id",
    "extracted_at": "extracted_at",
}

SNAPSHOT_KEY = ("product_id", "extracted_at")


class _RawColumnReader:
    """Reads raw columns, choosing each conversion based on the column's source type."""

    def __init__(self, schema: StructType):
        self._types = {field.name: field.dataType for field in schema}
        self._staged: dict[str, Column] = {}

    def text(self, name: str) -> Column:
        """Return a raw column as a string, or null if it is missing from the feed."""
        if self._types.get(name) == TEXT:
            return col(name)
        return (col(name) if name in self._types else lit(None)).cast("string")

    def value(self, name: str, target_type: DataType) -> Column:
        """Convert a raw column to ``target_type``. Missing or unparseable values become null."""
        source_type = self._types.get(name)
        if target_type == TEXT:
            return parsing.clean_text(self.text(name))
        if target_type == source_type:
            return col(name)
        if target_type == TIME:
            return parsing.parse_snapshot_time(self.text(name))
        if target_type == BOOLEAN:
            is_integral = isinstance(source_type, IntegralType)
            return (
                col(name) == 1 if is_integral else parsing.parse_flag(self.text(name))
            )
        if isinstance(source_type, NumericType):
            return col(name).try_cast(target_type.simpleString())
        if target_type == DOUBLE:
            return parsing.parse_decimal(self.text(name))
        return parsing.parse_integer(self.text(name), target_type.simpleString())

    @cached_property
    def brand_names(self) -> dict[str, Column]:
        """Candidate brand name expressions keyed by source, in priority order."""
        return {
            "column": self.value("brand_name", TEXT),
            "impression": payloads.extract_text_value(
                self.text("visible_impression_info"), "brand_name"
            ),
            "badge": payloads.extract_badge_text(self.text("badges_new"), "brand_name"),
        }

    def staged(self, name: str) -> Column:
        """Return a staged column, filling nulls with its default if it has one."""
        if name not in self._staged:
            column = self._find(name)
            filled = (
                coalesce(column, lit(DEFAULTS[name])) if name in DEFAULTS else column
            )
            self._staged[name] = filled
        return self._staged[name]

    def _find(self, name: str) -> Column:
        match name:
            case "product_id":
                return self.value("id", LONG)
            case "brand_id":
                source_id = parsing.nearest_long(self.value("brand_id", DOUBLE))
                return brand_key(source_id, col("_brand_name"))
            case "brand_name":
                return col("_brand_name")
            case "brand_source":
                sources = self.brand_names.items()
                source_labels = (
                    when(value.isNotNull(), source) for source, value in sources
                )
                return coalesce(*source_labels, lit("none"))
            case "origin":
                nested = payloads.extract_text_value(
                    self.text("visible_impression_info"), "origin"
                )
                return coalesce(self.value("origin", TEXT), nested)
            case "quantity_sold":
                return payloads.sold_counter(self.text("quantity_sold"))
            case "is_normal_delivery":
                # No feed provides this column, but it is part of the delivery key.
                return lit(False)
            case _:
                return self.value(name, _COLUMN_SPECS[name][0])


@lru_cache(maxsize=8)
def _get_raw_column_reader(
    _session: SparkSession, schema: StructType
) -> _RawColumnReader:
    """Return a cached reader, since jobs reuse schemas and building expressions needs JVM calls."""
    return _RawColumnReader(schema)


def stage(raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS) -> DataFrame:
    """Clean, fill and cast raw rows, dropping those without a product ID, seller ID or timestamp.

    Duplicates are kept. Besides staged columns, ``columns`` may include ``brand_source``, which
    records where the brand name came from, and raw pass-through columns such as ``file_day``.
    """
    reader = _get_raw_column_reader(raw.sparkSession, raw.schema)
    keyed_df = raw.filter(
        reader.staged("product_id").isNotNull() & reader.staged("seller_id").isNotNull()
    )
    # Spark inlines a computed column into every downstream filter on it, but not generator output.
    # Exploding a one-element array ensures the timestamp is parsed only once per row.
    parsed_df = keyed_df.withColumn(
        "extracted_at", explode(array(reader.staged("extracted_at")))
    )
    valid_df = parsed_df.filter(col("extracted_at").isNotNull())
    if "brand_id" in columns or "brand_name" in columns:
        valid_df = valid_df.withColumn(
            "_brand_name", coalesce(*reader.brand_names.values())
        )
    computed_cols = {*_COLUMN_SPECS, "brand_source"} - {"extracted_at"}
    output_cols = dict.fromkeys(columns)
    return valid_df.select(
        *(reader.staged(c).alias(c) if c in computed_cols else c for c in output_cols)
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the full raw rows staging drops, with the first ``failed_column`` and a ``reason``."""
    reader = _get_raw_column_reader(raw.sparkSession, raw.schema)
    errors = []
    for staged_name, raw_name in _REQUIRED_COLUMNS.items():
        reason = when(parsing.clean_text(reader.text(raw_name)).isNull(), "missing")
        if _COLUMN_SPECS[staged_name][0] != TIME:
            reason = reason.when(
                parsing.is_integer(reader.text(raw_name)), "out_of_range"
            )
        error = struct(
            lit(raw_name).alias("failed_column"),
            reason.otherwise("malformed").alias("reason"),
        )
        errors.append(when(reader.staged(staged_name).isNull(), error))
    rejected_df = raw.filter(
        reduce(or_, (reader.staged(name).isNull() for name in _REQUIRED_COLUMNS))
    )
    first_error = get(array_compact(array(*errors)), 0)
    return (
        rejected_df.withColumn("_fault", first_error)
        .select("*", "_fault.*")
        .drop("_fault")
    )


def combine_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Stage each named raw feed separately, then deduplicate to one row per product and date.

    Feeds listed earlier take priority. Within a feed, the latest row is kept, with ties broken by
    the highest sales counter, price and seller ID. ``candidates`` counts rows before deduplication.
    """
    order_cols = ("extracted_at", "quantity_sold", "price", "seller_id")
    combined_df = union_all(
        stage(raw, ["product_id", *order_cols]).withColumn("priority", lit(-position))
        for position, raw in enumerate(feeds.values())
    )
    return (
        combined_df.groupBy(
            "product_id", col("extracted_at").cast("date").alias("snapshot_date")
        )
        .agg(
            F.max(struct("priority", *order_cols)).alias("won"),
            count("*").alias("candidates"),
        )
        .select(
            "product_id",
            "snapshot_date",
            get(lit(list(feeds)), -col("won.priority")).alias("feed"),
            "won.extracted_at",
            "won.seller_id",
            "won.price",
            "won.quantity_sold",
            "candidates",
        )
    )
