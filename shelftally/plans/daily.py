"""Scheduled jobs that record each step in the run ledger and resume after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from enum import StrEnum
from functools import partial

from shelftally.ingest.snapshot import land_crawl
from shelftally.models.dimensions import PRODUCT
from shelftally.plans import build
from shelftally.plans.publishing import refresh_catalog
from shelftally.quality.suite import check_marts_incrementally
from shelftally.sources.inputs import Crawl
from shelftally.sources.ledger import FINISHED, RunLedger
from shelftally.sources.raw import RawSource
from shelftally.sources.warehouse import STAGING, Warehouse

log = logging.getLogger(__name__)

# Called after a step writes its output but before it is recorded in the ledger.
# Raising an exception aborts the job at that point.
StepListener = Callable[[date, str], None]


class RunStatus(StrEnum):
    """Final status of a daily run."""

    PASSED = "passed"
    FAILED_TESTS = "failed_tests"
    NO_RECORDS = "no_records"


def log_step(run_day: date, step: str) -> None:
    """Log a completed step. This is the default step listener."""
    log.info("%s: passed step '%s'", run_day, step)


class _StepTracker:
    """Tracks the completed steps of a daily run."""

    def __init__(self, ledger: RunLedger, run_day: date, on_step: StepListener):
        self._ledger = ledger
        self._run_day = run_day
        self._on_step = on_step
        self._done = ledger.steps_done(run_day)

    def needs(self, step: str) -> bool:
        return step not in self._done

    def finish(self, step: str, **details: int | str) -> None:
        self._on_step(self._run_day, step)
        self._ledger.record(self._run_day, step, **details)


def run_day(
    warehouse: Warehouse, day: date, crawl: Crawl, on_step: StepListener = log_step
) -> RunStatus:
    """Run the daily pipeline: land the crawl, stage it, load the marts and run the data tests.

    The day's facts overwrite any existing facts for that date. Tests run after the writes, so a
    failure sets the run status but rolls nothing back. An empty crawl leaves the marts unchanged.
    Fact table reads are limited to the lookback window and the dates changed since the last run.
    """
    tracker = _StepTracker(warehouse.ledger, day, on_step)
    if tracker.needs("land"):
        if not land_crawl(warehouse, crawl.on(day)):
            return RunStatus.NO_RECORDS
        tracker.finish("land")
    if tracker.needs("stage"):
        build.stage_day(warehouse, day)
        tracker.finish("stage")
    if tracker.needs("load"):
        overwrite_date = partial(build.append_facts, whole_date=True)
        build.load_staged(warehouse, day, write_facts=overwrite_date)
        tracker.finish("load")
    status = (
        RunStatus.PASSED
        if check_marts_incrementally(warehouse, day).passed
        else RunStatus.FAILED_TESTS
    )
    refresh_catalog(warehouse)
    tracker.finish(FINISHED, status=status)
    return status


def load_pending(
    warehouse: Warehouse, raw: RawSource | None = None, on_step: StepListener = log_step
) -> list[date]:
    """Load the raw file for each unfinished day, oldest first, and return those days."""
    raw = raw or warehouse.raw
    pending_days = sorted(set(raw.days()) - warehouse.ledger.finished_days())
    for day in pending_days:
        tracker = _StepTracker(warehouse.ledger, day, on_step)
        if tracker.needs("stage"):
            build.stage_day(warehouse, day, raw)
            tracker.finish("stage", **_count_staged_rows(warehouse))
        if tracker.needs("load"):
            build.load_staged(warehouse, day, write_facts=build.append_facts)
            tracker.finish("load")
        tracker.finish(FINISHED)
    return pending_days


def _count_staged_rows(warehouse: Warehouse) -> dict[str, int]:
    """Count staged rows and new products.

    Must run before the load, which adds every staged product to the product dimension.
    """
    staged_df = warehouse.read(STAGING)
    product_table = warehouse.table(PRODUCT.table)
    new_products_df = staged_df.select("product_id").distinct()
    if product_table.exists():
        new_products_df = new_products_df.join(
            product_table.read(), "product_id", "left_anti"
        )
    return {"staged_rows": staged_df.count(), "new_products": new_products_df.count()}
