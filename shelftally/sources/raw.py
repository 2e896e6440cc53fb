"""Raw snapshot storage. Rows are dated by their source file, regardless of their own timestamp."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    regexp_extract,
    substring_index,
    try_to_date,
)
from pyspark.sql.types import StructField, StructType

from shelftally.operators.days import collect_distinct_days
from shelftally.operators.merge import conform_to_schema, union_all
from shelftally.sources.files import Folder
from shelftally.sources.inputs import read_input
from shelftally.sources.schemas import (
    DOUBLE,
    RAW_FILE_SCHEMA,
    RAW_ROW_SCHEMA,
    TEXT,
    extend_schema,
)
from shelftally.sources.wide import write_wide

# The two layouts of a raw folder: ``day=20260605/<parts>`` and ``<any name>_20260605.parquet``.
_DAY_FOLDER_PATTERN = re.compile(r"day=(\d{8})")
_DAY_FILE_PATTERN = re.compile(r"(?:.*\D)?(\d{8})\.parquet")
_DAY_PATH_PATTERN = r"(\d{8})(?:/[^/]+|\.parquet)$"
_DAY_FORMAT = "yyyyMMdd"


class RawSource(Protocol):
    """A source of raw rows, each tagged with the ``file_day`` of its source file."""

    def days(self) -> list[date]:
        """Return the days that have a file, in ascending order."""

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the rows for the given file days (default: all)."""


class RawTable:
    """A raw source backed by a single table with a ``file_day`` column."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> RawTable:
        """Open the ``raw_products`` table in ``data_dir``."""
        return cls(read_input(spark, data_dir, "raw_products"))

    def newest_day(self) -> date:
        """Return the latest ``file_day``, or today's date if there is none."""
        return self._rows.agg(F.max("file_day")).first()[0] or date.today()

    def days(self) -> list[date]:
        """Return the days that have rows, in ascending order."""
        return collect_distinct_days(self._rows, "file_day")

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the rows for ``days`` (default: all). The filter is pushed down to the scan."""
        return (
            self._rows
            if days is None
            else self._rows.filter(col("file_day").isin(*days))
        )


class RawFolder:
    """A raw source backed by a folder of daily snapshots, with the day encoded in each path.

    Snapshots written by this class are partitioned by day. Standalone files from other tools are
    also read, unless a partition exists for the same day. ``names`` maps the column names in those
    files to the declared column names.
    """

    def __init__(
        self, spark: SparkSession, path: str, names: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._names = dict(names or {})
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def days(self) -> list[date]:
        """Return the days that have a snapshot, in ascending order, without reading any data."""
        return sorted(
            {
                *self._list(_DAY_FOLDER_PATTERN).values(),
                *self._list(_DAY_FILE_PATTERN).values(),
            }
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the snapshots for ``days`` (default: all). Files for other days are not opened."""
        selected_days = set(self.days() if days is None else days)
        partitions = {
            path: day
            for path, day in self._list(_DAY_FOLDER_PATTERN).items()
            if day in selected_days
        }
        file_day = parse_day(extract_day_from_path())
        standalone_dfs = [
            self._spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("file_day", file_day)
            for schema, paths in self._dropped_in(selected_days).items()
        ]
        return union_feeds(
            [self._read_written(list(partitions)), *standalone_dfs], self._names
        )

    def union_sql(self, snapshot_table: str) -> str | None:
        """Build SQL to union ``snapshot_table`` with standalone files, or None if none apply."""
        paths_by_schema = self._dropped_in(set(self.days()))
        sources = {snapshot_table: RAW_FILE_SCHEMA}
        sources |= {
            f"parquet.`{path}`": schema
            for schema in paths_by_schema
            for path in paths_by_schema[schema]
        }
        projections = _build_conform_exprs(
            list(sources.values()), RAW_FILE_SCHEMA, self._names
        )
        queries = [
            f"SELECT {', '.join(exprs)} FROM {name}"
            for name, exprs in zip(sources, projections)
        ]
        return " UNION ALL ".join(queries) if paths_by_schema else None

    def write(self, rows: DataFrame) -> None:
        """Overwrite only the partitions for the ``file_day`` values in ``rows``.

        Raw rows are wide and arrive a day at a time, so they are written without a shuffle or sort.
        """
        output_df = (
            conform_to_schema(rows.withColumnsRenamed(self._names), RAW_ROW_SCHEMA)
            .withColumn("day", date_format("file_day", _DAY_FORMAT))
            .drop("file_day")
        )
        write_wide(
            output_df, self.path, ["day"], "overwrite", partitionOverwriteMode="dynamic"
        )

    def _list(self, pattern: re.Pattern) -> dict[str, date]:
        matches = filter(None, map(pattern.fullmatch, self._folder.names()))
        return {
            f"{self.path}/{m[0]}": datetime.strptime(m[1], "%Y%m%d").date()
            for m in matches
        }

    def _read_written(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(extend_schema(RAW_FILE_SCHEMA, day=TEXT))
        df = (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        return df.withColumn("file_day", parse_day("day")).drop("day")

    def _dropped_in(self, days: set[date]) -> dict[StructType, list[str]]:
        """Group the standalone files for ``days`` by schema, skipping days that have a partition.

        The upstream tool may infer a different schema each day.
        """
        days = days.difference(self._list(_DAY_FOLDER_PATTERN).values())
        paths_by_schema = defaultdict(list)
        for path, day in self._list(_DAY_FILE_PATTERN).items():
            if day in days:
                paths_by_schema[self._spark.read.parquet(path).schema].append(path)
        return paths_by_schema


def extract_day_from_path() -> Column:
    """Extract the day from each row's source file path as a yyyyMMdd string."""
    return regexp_extract(
        substring_index("_metadata.file_path", "/", -2), _DAY_PATH_PATTERN, 1
    )


def parse_day(column: Column | str) -> Column:
    """Parse a yyyyMMdd string column as a date, returning null for invalid values."""
    return try_to_date(column, _DAY_FORMAT)


def union_feeds(
    feeds: Sequence[DataFrame], names: Mapping[str, str] | None = None
) -> DataFrame:
    """Union raw feeds whose schemas may differ, mapping columns to declared names via ``names``.

    A column that does not match its declared type in any one feed is cast to string in all feeds.
    This preserves every value and defers parsing to staging.
    """
    if len(feeds) == 1 and not names:
        return feeds[0]
    projections = _build_conform_exprs(
        [feed.schema for feed in feeds], RAW_ROW_SCHEMA, names or {}
    )
    return union_all(feed.selectExpr(*exprs) for feed, exprs in zip(feeds, projections))


def _build_conform_exprs(
    schemas: Sequence[StructType], target_schema: StructType, names: Mapping[str, str]
) -> list[list[str]]:
    """Build the SQL expressions that conform each source schema to a union-compatible one."""
    field_maps = [
        {names.get(field.name, field.name): field for field in schema}
        for schema in schemas
    ]

    def build_cast_expr(field_map: dict[str, StructField], target: StructField) -> str:
        has_type_mismatch = any(
            fields.get(target.name, target).dataType != target.dataType
            for fields in field_maps
        )
        source = field_map.get(target.name)
        expr = "NULL" if source is None else f"`{source.name}`"
        if has_type_mismatch and source is not None and source.dataType == DOUBLE:
            # Strip ".0" from whole numbers: some tools upcast integer columns with nulls to float.
            bigint_expr = f"try_cast({expr} AS BIGINT)"
            expr = f"if({expr} = {bigint_expr}, string({bigint_expr}), string({expr}))"
        data_type = TEXT if has_type_mismatch else target.dataType
        return f"CAST({expr} AS {data_type.simpleString()}) AS {target.name}"

    return [
        [build_cast_expr(field_map, target) for target in target_schema]
        for field_map in field_maps
    ]
