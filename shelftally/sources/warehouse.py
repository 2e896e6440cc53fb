"""The tables under one storage root, laid out as ``<root>/<namespace>/<table>``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelftally.session import create_scratch_folder
from shelftally.sources.ledger import RunLedger
from shelftally.sources.raw import RawFolder
from shelftally.sources.tables import DailyTable, JournaledTable, Table

STAGING = "stg_products"
CALENDAR = "dim_date"
FACT = "fact_product_snapshot"

# Table name -> (namespace, date partition column or None).
MARTS = {
    STAGING: ("staging", None),
    "dim_product": ("dimensions", None),
    "dim_brand": ("dimensions", None),
    "dim_seller": ("dimensions", None),
    "dim_category": ("dimensions", None),
    "dim_delivery": ("dimensions", None),
    CALENDAR: ("dimensions", None),
    FACT: ("facts", "snapshot_date"),
}
TABLES = MARTS | {
    "rejected_products": ("staging", None),
    "product_history": ("staging", "snapshot_date"),
    "fact_product_daily": ("facts", "full_date"),
    "sales_cube": ("summaries", None),
    "coverage_sketches": ("summaries", None),
    "listing_pages": ("audit", "crawl_day"),
    "test_results": ("audit", "run_day"),
    "test_findings": ("audit", None),
}


class Warehouse:
    """A storage root containing the raw folder, marts, derived tables and run ledger.

    ``inherited`` maps table names to initial data from an earlier deployment. ``raw_names`` maps
    the column names of externally supplied raw files to those in the declared schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherited: Mapping[str, DataFrame] | None = None,
        raw_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawFolder(spark, f"{self.root}/raw/products", raw_names)
        self.ledger = RunLedger(spark, f"{self.root}/audit/runs")
        self._inherited = dict(inherited or {})
        if FACT in self._inherited:
            snapshot_date = col("extracted_at").cast("date")
            self._inherited[FACT] = self._inherited[FACT].withColumn(
                "snapshot_date", snapshot_date
            )

    @classmethod
    def temporary(
        cls, spark: SparkSession, inherited: Mapping[str, DataFrame] | None = None
    ) -> Warehouse:
        """Create a warehouse in shared scratch space that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark), inherited)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        namespace, date_column = TABLES[name]
        path = f"{self.root}/{namespace}/{name}"
        inherited = self._inherited.get(name)
        if date_column is None:
            return Table(self.spark, path, inherited)
        if name == FACT:
            return JournaledTable(self.spark, path, date_column, "file_day", inherited)
        return DailyTable(self.spark, path, date_column, inherited)

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        self.table(name).replace(df)
        return self.read(name).select(*df.columns)

    def reset_marts(self) -> None:
        """Drop the marts so that the next build starts from scratch. Raw files are retained."""
        self.ledger.record_rebuild([])
        for name in MARTS:
            self.table(name).drop()

    def superseded_folders(self) -> list[str]:
        """List the version folders no longer in use, across all tables."""
        return [
            folder
            for name in TABLES
            for folder in self.table(name).superseded_folders()
        ]
