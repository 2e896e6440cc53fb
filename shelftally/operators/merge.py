"""Upserts, unions and schema evolution."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from shelftally.operators.dedup import deduplicate_by_key


@dataclass(frozen=True)
class SchemaChanges:
    """Differences between a current and a target schema. Falsy if there are none."""

    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def diff_schemas(
    current_schema: StructType, target_schema: StructType
) -> SchemaChanges:
    """Compare two schemas by column name and type, ignoring column order and nullability."""
    old = {field.name: field.dataType.simpleString() for field in current_schema}
    new = {field.name: field.dataType.simpleString() for field in target_schema}
    return SchemaChanges(
        added=tuple(name for name in new if name not in old),
        removed=tuple(name for name in old if name not in new),
        retyped=tuple(name for name in new if name in old and old[name] != new[name]),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``. Missing columns and values that fail to cast become null."""
    changes = diff_schemas(df.schema, schema)
    columns = {name: lit(None).cast(schema[name].dataType) for name in changes.added}
    columns |= {
        name: col(name).try_cast(schema[name].dataType) for name in changes.retyped
    }
    return df.withColumns(columns).select(*schema.names)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows in full, insert new keys and keep unmatched target rows.

    The result has the batch's schema, except that key types are never narrowed, to avoid data loss.
    """
    unmatched_df = target.join(batch.select(*keys), list(keys), "left_anti")
    return _align_to_batch_schema(unmatched_df, batch, keys).unionByName(batch)


def upsert_if_newer(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Like ``upsert``, but keep target rows whose ``version_col`` is greater than the batch's."""
    existing_df = _align_to_batch_schema(target, batch, keys).withColumn(
        "_stored", lit(True)
    )
    combined_df = existing_df.unionByName(batch.withColumn("_stored", lit(False)))
    return deduplicate_by_key(combined_df, keys, [desc(version_col), "_stored"]).drop(
        "_stored"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _align_to_batch_schema(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    fields = [
        target.schema[field.name] if field.name in keys else field
        for field in batch.schema
    ]
    return conform_to_schema(target, StructType(fields))
