"""Persistent run log for the daily jobs, with one small JSON file per completed step."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftally.sources.files import Folder
from shelftally.sources.schemas import DATE, LONG, TEXT, make_schema

FINISHED = "finished"
_REBUILT = "rebuilt"

_ENTRY_SCHEMA = make_schema(
    entry=LONG,
    run_day=DATE,
    step=TEXT,
    status=TEXT,
    staged_rows=LONG,
    new_products=LONG,
)


class RunLedger:
    """An append-only run log. File names encode the day and step, so one listing shows progress."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def record(self, run_day: date, step: str, **details: int | str) -> None:
        """Record a completed step. The ``FINISHED`` step marks the day's run as complete."""
        self._add(
            f"{run_day}_{step}", {"run_day": str(run_day), "step": step, **details}
        )

    def record_rebuild(self, days: Sequence[date]) -> None:
        """Record a rebuild of the marts with exactly ``days``, superseding all earlier entries."""
        self._add(_REBUILT, {"step": _REBUILT, "days": [str(day) for day in days]})

    def finished_days(self) -> set[date]:
        """Return the days whose runs completed."""
        return {day for day, step in self._latest_first() if step == FINISHED}

    def steps_done(self, run_day: date) -> set[str]:
        """Return the steps completed by an interrupted run of ``run_day``.

        An intervening run for another day invalidates them, as it overwrites the staging table.
        """
        completed_steps = set()
        for day, step in self._latest_first():
            if day != run_day or step == FINISHED:
                break
            completed_steps.add(step)
        return completed_steps

    def read(self) -> DataFrame:
        """Read all ledger entries. The ``entry`` column holds the sequence number."""
        paths = [self._folder.path] if self._folder.names() else []
        return self._spark.read.schema(_ENTRY_SCHEMA).json(paths)

    def _add(self, label: str, fields: dict) -> None:
        sequence_number = len(self._folder.names()) + 1
        payload = json.dumps({"entry": sequence_number, **fields})
        self._folder.write_text(f"{sequence_number:08d}_{label}.json", payload)

    def _latest_first(self) -> list[tuple[date, str]]:
        entries = []
        for file_name in reversed(self._folder.names()):
            label_parts = file_name.removesuffix(".json").split("_", 2)[1:]
            if label_parts == [_REBUILT]:
                days = json.loads(self._folder.read_text(file_name))["days"]
                entries += [(day, FINISHED) for day in days]
                break
            entries.append(label_parts)
        return [(date.fromisoformat(day), step) for day, step in entries]
