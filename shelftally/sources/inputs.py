"""Readers for input tables, each stored at ``<data_dir>/<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelftally.operators.days import collect_distinct_days
from shelftally.sources.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class Crawl:
    """Crawler output tables: category lookups and listing responses."""

    roots: DataFrame
    edges: DataFrame
    failed: DataFrame
    responses: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Crawl:
        """Read the four crawl tables from ``data_dir``."""
        return cls(
            roots=read_input(spark, data_dir, "crawl_roots"),
            edges=read_input(spark, data_dir, "category_edges"),
            failed=read_input(spark, data_dir, "failed_categories"),
            responses=read_input(spark, data_dir, "page_responses"),
        )

    @cached_property
    def days(self) -> list[date]:
        """The distinct crawl days that have responses, in ascending order."""
        return collect_distinct_days(self.responses, "crawl_day")

    def on(self, *days: date) -> Crawl:
        """Return the crawl filtered to the given days."""
        day_filter = col("crawl_day").isin(*days)
        return Crawl(
            roots=self.roots,
            edges=self.edges.filter(day_filter),
            failed=self.failed.filter(day_filter),
            responses=self.responses.filter(day_filter),
        )
