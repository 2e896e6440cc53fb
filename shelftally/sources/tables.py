"""Versioned tables stored as plain Parquet.

Spark can't overwrite a Parquet folder that it is reading, and a failed overwrite loses the existing
data. Each rebuild therefore writes a new numbered version folder. The schema file is written last
as a commit marker, and the latest version that has one is current. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, concat_ws
from pyspark.sql.types import StructType

from shelftally.operators.dedup import deduplicate_new_keys
from shelftally.operators.joins import filter_by_keys
from shelftally.operators.merge import diff_schemas, conform_to_schema, upsert
from shelftally.session import materialize
from shelftally.sources.files import Folder, ManagedFolder
from shelftally.sources.wide import WIDE_COMPRESSION, write_wide

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v\d{8}")
_SCHEMA_FILE = "_schema.json"
_JOURNAL_FOLDER = "_journal"

# The partition column values that identify one partition.
PartitionKey = tuple


class TableNotFoundError(LookupError):
    """Raised when a table has not been built yet or has been dropped."""


class Table:
    """A table that is fully rewritten on every write.

    Until the first write, reads fall back to ``inherited``, if given. This reuses a table from an
    earlier deployment without copying or modifying it.
    """

    day: str | None = None

    def __init__(
        self, spark: SparkSession, path: str, inherited: DataFrame | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._inherited = inherited
        self._written: list[ManagedFolder] = []
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether a stored or inherited table is available to read."""
        version, schema = self._newest()
        return schema is not None if version else self._inherited is not None

    def location(self) -> str | None:
        """Return the current version's path, or None if the table is unwritten or dropped."""
        version, schema = self._newest()
        return None if schema is None else f"{self.path}/{version}"

    def read(self) -> DataFrame:
        """Read the current version, or the inherited table if no version has been committed."""
        version, schema = self._newest()
        if schema is not None:
            return self._spark.read.schema(schema).parquet(f"{self.path}/{version}")
        if version is None and self._inherited is not None:
            return self._inherited
        raise TableNotFoundError(f"There is no table at {self.path}.")

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the table."""
        self._write_version(self._writer(df), df.schema)

    def discard_own_history(self, keep: int = 3) -> None:
        """Delete the versions written by this instance, except for the latest ``keep``."""
        while len(self._written) > max(keep, 1):
            self._written.pop(0).remove()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Update rows with matching keys and insert the rest, adopting the schema of ``df``."""
        self.replace(upsert(self.read(), df, keys) if self.exists() else df)

    def drop(self) -> None:
        """Mark the table as dropped. Its files are retained and listed as superseded."""
        self._publish(self._next_version(), None)

    def superseded_folders(self) -> list[str]:
        """List the version folders no longer in use. Deleting them is left to the operator."""
        latest_version, _ = self._newest()
        return [
            f"{self.path}/{name}"
            for name in self._versions()
            if name < (latest_version or "")
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _write_version(self, writer: DataFrameWriter, schema: StructType) -> None:
        version = self._next_version()
        folder = self._folder.make(version)
        writer.parquet(folder.path, mode="append")
        self._publish(version, schema)
        self._written.append(folder)

    def _versions(self) -> list[str]:
        return [
            name for name in self._folder.names() if _VERSION_PATTERN.fullmatch(name)
        ]

    def _next_version(self) -> str:
        return (
            f"v{max((int(name[1:]) for name in self._versions()), default=0) + 1:08d}"
        )

    def _publish(self, version: str, schema: StructType | None) -> None:
        schema_json = "null" if schema is None else schema.json()
        self._folder.write_text(f"{version}/{_SCHEMA_FILE}", schema_json)

    def _newest(self) -> tuple[str | None, StructType | None]:
        """Return the latest committed version and its schema. The schema is None after a drop."""
        for version in reversed(self._versions()):
            if self._folder.has(f"{version}/{_SCHEMA_FILE}"):
                schema_dict = json.loads(
                    self._folder.read_text(f"{version}/{_SCHEMA_FILE}")
                )
                return version, (
                    None if schema_dict is None else StructType.fromJson(schema_dict)
                )
        return None, None


class PartitionedTable(Table):
    """A table partitioned by non-null columns. Writes touch only the affected partitions."""

    _scratch_compression: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Sequence[str],
        inherited: DataFrame | None = None,
    ):
        super().__init__(spark, path, inherited)
        self._by = list(by)

    def has_part(self, partition: PartitionKey) -> bool:
        """Return whether the partition has been written."""
        version, _ = self._newest()
        return self._folder.has(f"{version}/{self._name(partition)}")

    def read_parts(self, partitions: Sequence[PartitionKey]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        version, schema = self._newest()
        if schema is None:
            return self.read().filter(self._is_in(partitions))
        names = (f"{version}/{self._name(partition)}" for partition in partitions)
        paths = [f"{self.path}/{name}" for name in names if self._folder.has(name)]
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self.path}/{version}"
        )
        return reader.parquet(*paths)

    def parts_of(self, df: DataFrame) -> list[PartitionKey]:
        """Return the sorted, distinct partition keys in ``df``."""
        return sorted(map(tuple, df.select(self._by).distinct().collect()))

    def follow(self, target_schema: StructType) -> str:
        """Create the table, or rewrite it if its schema differs, and return its current path."""
        version, schema = self._newest()
        if schema is not None and not diff_schemas(schema, target_schema):
            return f"{self.path}/{version}"
        if self.exists():
            existing_df = self.read()
            log.info(
                "Rewriting %s: %s",
                self.path,
                diff_schemas(existing_df.schema, target_schema),
            )
            self.replace(conform_to_schema(existing_df, target_schema))
        else:
            self._publish(self._next_version(), target_schema)
        return self.location()

    def replace_as_arranged(self, df: DataFrame) -> None:
        """Like ``replace``, but skip rebalancing as ``df`` is already partitioned for writing."""
        self._write_version(df.write.partitionBy(self._by), df.schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Unlike the other writes, this is not idempotent."""
        self._write_in_place(df, "append")

    def replace_parts(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df``, deleting old files only after writing new ones."""
        self._write_in_place(df, "overwrite")

    def replace_matching(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Delete the stored rows that match ``keys_df`` on all its columns, and insert ``df``.

        ``keys_df`` must include the partition columns. Other partitions are only appended to.
        """
        self.follow(df.schema)
        stale = self.parts_of(keys_df)
        self._rewrite(
            stale, filter_by_keys(self.read_parts(stale), keys_df, "left_anti"), df
        )

    def insert_new(
        self, df: DataFrame, keys: Sequence[str], first_by: Sequence[Column | str] = ()
    ) -> list[PartitionKey]:
        """Append rows whose keys are new to their partition, and return all partitions in ``df``.

        If ``first_by`` is given, deduplicate by key, keeping the first row in that order.
        """
        df, partitions = self._settle(df)
        if partitions and first_by:
            self.append(
                deduplicate_new_keys(df, self.read_parts(partitions), keys, first_by)
            )
        elif partitions:
            self.append(df.join(self.read_parts(partitions), list(keys), "left_anti"))
        return partitions

    def _settle(self, df: DataFrame) -> tuple[DataFrame, list[PartitionKey]]:
        """Materialize ``df`` before its source files can change. Return it and its partitions."""
        df = materialize(df, self._scratch_compression)
        self.follow(df.schema)
        return df, self.parts_of(df)

    def _rewrite(
        self, stale: Sequence[PartitionKey], retained_df: DataFrame, df: DataFrame
    ) -> None:
        """Overwrite the ``stale`` partitions with ``retained_df``, and insert ``df``.

        The retained rows may be most of the table, so they are not materialized. They go in the
        first write, while their source files are still unchanged.
        """
        if not stale:
            self.append(df)
            return
        df, partitions = self._settle(df)
        emptied = set(stale).difference(partitions)
        if emptied:
            emptied.difference_update(
                self.parts_of(retained_df.filter(self._is_in(sorted(emptied))))
            )
        self.replace_parts(df.filter(self._is_in(stale)).unionByName(retained_df))
        if set(partitions).difference(stale):
            self.append(df.filter(~self._is_in(stale)))
        for partition in emptied:
            self._empty(partition, df.drop(*self._by).limit(0))

    def _empty(self, partition: PartitionKey, empty_df: DataFrame) -> None:
        empty_df.write.parquet(
            f"{self.location()}/{self._name(partition)}", mode="overwrite"
        )

    def _write_in_place(self, df: DataFrame, mode: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.follow(df.schema), mode=mode)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return df.hint("rebalance", *self._by).write.partitionBy(self._by)

    def _name(self, key: PartitionKey) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self._by, key, strict=True)
        )

    def _is_in(self, partitions: Sequence[PartitionKey]) -> Column:
        return concat_ws("/", *self._by).isin(
            ["/".join(map(str, key)) for key in partitions]
        )


class DailyTable(PartitionedTable):
    """A table partitioned by a single date column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: str,
        inherited: DataFrame | None = None,
    ):
        super().__init__(spark, path, [day], inherited)
        self.day = day

    def days(self) -> list[date]:
        """Return the partition dates, oldest first, using a single directory listing."""
        location = self.location()
        names = Folder(self._spark, location).names() if location else []
        return [date.fromisoformat(name.removeprefix(f"{self.day}=")) for name in names]

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        return self.read_parts([(day,) for day in days])

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``."""
        self.replace_parts(df)

    def replace_where(
        self, df: DataFrame, condition: Column, days: Sequence[date] | None = None
    ) -> None:
        """Delete the rows matching ``condition``, only in ``days`` if given, and insert ``df``.

        Only partitions with matching rows are rewritten, so an initial load is a plain append.
        """
        self.follow(df.schema)
        days = self.days() if days is None else days
        stale = self.parts_of(self.read_days(days).filter(condition)) if days else []
        self._rewrite(
            stale, self.read_parts(stale).filter(~condition.eqNullSafe(True)), df
        )

    def upsert_days(self, df: DataFrame, keys: Sequence[str]) -> list[date]:
        """Upsert ``df`` by ``keys``, assuming that a key never moves between date partitions.

        Returns the dates in ``df``, which are the only partitions rewritten.
        """
        df, partitions = self._settle(df)
        if partitions:
            self.replace_parts(upsert(self.read_parts(partitions), df, keys))
        return [day for (day,) in partitions]


class WideDailyTable(DailyTable):
    """A daily table for rows too wide to shuffle. Each task writes a file per date in its input."""

    _scratch_compression = WIDE_COMPRESSION

    def _write_in_place(self, df: DataFrame, mode: str) -> None:
        write_wide(
            df, self.follow(df.schema), self._by, mode, partitionOverwriteMode="dynamic"
        )


class JournaledTable(DailyTable):
    """A daily table that tracks its loads, each identified by the date in ``load_column``.

    Before each write, a journal entry records the date partitions that each load affects. This
    locates earlier loads and changed partitions without scanning the rest of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: str,
        load_column: str,
        inherited: DataFrame | None = None,
    ):
        super().__init__(spark, path, day, inherited)
        self._load = load_column

    def loads(self) -> set[date | None]:
        """Return the load dates that may be in the table, with None for rows that have none."""
        if not self._entries():
            loads_df = conform_to_schema(
                self.read(), StructType().add(self._load, "date")
            )
            return {load_date for (load_date,) in loads_df.distinct().collect()}
        load_dates = set(chain.from_iterable(map(self._read_entry, self._entries())))
        return {
            date.fromisoformat(load_date) if load_date else None
            for load_date in load_dates
        }

    def days_of_load(self, load_date: date) -> list[date]:
        """Return the partition dates that may contain rows from the given load."""
        ranges = {
            name: name.removesuffix(".json").split("_")[1:] for name in self._entries()
        }
        entries = [
            name
            for name, (start, end) in ranges.items()
            if start <= str(load_date) <= end
        ]
        return _parse_distinct_dates(
            self._read_entry(name).get(str(load_date), []) for name in entries
        )

    def was_built_from(self, load_date: date) -> bool:
        """Return whether the table was last rebuilt from this load alone and is unchanged since."""
        return self._entries() == [_format_entry_name(0, [str(load_date)])]

    def position(self) -> tuple[str | None, int]:
        """Return the current version path and journal offset, for ``days_changed_since``."""
        return self.location(), len(self._entries())

    def days_changed_since(
        self, location: str | None, offset: int
    ) -> list[date] | None:
        """Return the dates written since a ``position``, or None if the table was rebuilt."""
        if location is None or location != self.location():
            return None
        entries = map(self._read_entry, self._entries()[offset:])
        return _parse_distinct_dates(
            days for entry in entries for days in entry.values()
        )

    def _publish(self, version: str, schema: StructType | None) -> None:
        if schema is not None:
            self._start_journal(f"{self.path}/{version}", schema)
        super()._publish(version, schema)

    def _write_in_place(self, df: DataFrame, mode: str) -> None:
        location = self.follow(df.schema)
        self._note(location, len(self._entries()), self._days_by_load(df))
        super()._write_in_place(df, mode)

    def _empty(self, partition: PartitionKey, empty_df: DataFrame) -> None:
        self._note(
            self.location(), len(self._entries()), {"": [str(day) for day in partition]}
        )
        super()._empty(partition, empty_df)

    def _start_journal(self, location: str, schema: StructType) -> None:
        paths = [location] if Folder(self._spark, location).names() else []
        self._note(
            location,
            0,
            self._days_by_load(self._spark.read.schema(schema).parquet(*paths)),
        )

    def _days_by_load(self, df: DataFrame) -> dict[str, list[str]]:
        schema = StructType().add(self._load, "string").add(self.day, "string")
        loads_df = (
            conform_to_schema(df, schema).groupBy(self._load).agg(collect_set(self.day))
        )
        return {load_date or "": sorted(days) for load_date, days in loads_df.collect()}

    def _note(
        self, location: str, offset: int, days_by_load: dict[str, list[str]]
    ) -> None:
        journal = Folder(self._spark, f"{location}/{_JOURNAL_FOLDER}")
        journal.write_text(
            _format_entry_name(offset, list(days_by_load)), json.dumps(days_by_load)
        )

    def _entries(self) -> list[str]:
        """List the journal entries, scanning the table once to initialize a missing journal."""
        version, schema = self._newest()
        if schema is None:
            return []
        journal = Folder(self._spark, f"{self.path}/{version}/{_JOURNAL_FOLDER}")
        if not journal.names():
            self._start_journal(f"{self.path}/{version}", schema)
        return journal.names()

    def _read_entry(self, name: str) -> dict[str, list[str]]:
        return json.loads(
            Folder(self._spark, self.location()).read_text(f"{_JOURNAL_FOLDER}/{name}")
        )


def _format_entry_name(offset: int, load_dates: list[str]) -> str:
    """Build a file name that includes the load date range, so lookups can skip most entries."""
    return (
        f"{offset:08d}_{min(load_dates, default='')}_{max(load_dates, default='')}.json"
    )


def _parse_distinct_dates(date_lists: Iterable[list[str]]) -> list[date]:
    return sorted(set(map(date.fromisoformat, chain.from_iterable(date_lists))))
