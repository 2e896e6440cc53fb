"""Helpers for sanitizing document text and filtering documents by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build a null-safe join key that distinguishes documents even with null or reused ids."""
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``key`` appears in ``keys``."""
    return (
        to_keyed_rows(docs).join(keys.select("key"), "key", "left_anti").select("row.*")
    )


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Select one row of ``docs`` per ``key`` in ``keys``, taking the first when sorted as JSON."""
    rows = to_keyed_rows(docs).join(keys.select("key"), "key", "left_semi")
    return (
        rows.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
