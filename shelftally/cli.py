"""Command-line interface with one subcommand per job, callable from any scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftally.analytics.datasets import register_dataset_views
from shelftally.ingest.snapshot import land_crawl
from shelftally.models.star import StoredStarSchema
from shelftally.plans import build, daily, derived, publishing, repairs
from shelftally.quality.suite import MART_TESTS, STRICT_MART_TESTS, check_marts
from shelftally.reports import REPORT_NAMES, report
from shelftally.session import build_session
from shelftally.sources.inputs import Crawl, read_input
from shelftally.sources.tables import TableNotFoundError
from shelftally.sources.warehouse import FACT, Warehouse
from shelftally.streaming.crawl import CrawlHealthJob, ListingIngestJob
from shelftally.streaming.job import DEFAULT_BUCKETS
from shelftally.streaming.products import (
    DailyCoverageJob,
    ProductDimensionJob,
    StagedHistoryJob,
)
from shelftally.streaming.sales import FactIncrementsJob, SellerSalesJob

# Distinct from the exit code for a crash (1), where a retry may help.
EXIT_TESTS_FAILED = 3

_MIGRATION_SOURCE_TABLES = {
    FACT: "stored_snapshots",
    "dim_product": "stored_products",
    "dim_seller": "stored_sellers",
    "dim_brand": "stored_brands",
}

_STREAMING_JOBS = {
    "staged_history": StagedHistoryJob,
    "product_dimension": ProductDimensionJob,
    "daily_coverage": DailyCoverageJob,
    "fact_increments": FactIncrementsJob,
    "seller_sales": SellerSalesJob,
    "crawl_health": CrawlHealthJob,
    "listing_ingest": ListingIngestJob,
}

_OPTIONS = {
    "--root": {"required": True, "help": "the warehouse's storage root"},
    "--rename": {
        "action": "append",
        "default": [],
        "type": lambda pair: pair.partition("=")[::2],
        "metavar": "THEIRS=OURS",
        "help": "what imported or dropped-in raw files call a column; may be repeated",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "the run day as YYYY-MM-DD (default: today)",
    },
    "--input": {"required": True, "help": "a data folder with <table>.parquet inputs"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 100,
        "help": "how many rows to show (default: 100)",
    },
    "--strict": {
        "action": "store_true",
        "help": "also test dates and hashed foreign keys",
    },
    "--yes": {"action": "store_true", "required": True, "help": "confirm the reset"},
    "--inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--interval": {"help": "keep running at this interval, such as '5 minutes'"},
    "--files-per-batch": {"type": int, "help": "the most files to take in one batch"},
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "key buckets of a new stream",
    },
    "--crawl": {"help": "the data folder with the crawl tables, for what reads them"},
    "report": {
        "choices": REPORT_NAMES,
        "metavar": "REPORT",
        "help": "one of: %(choices)s",
    },
    "job": {
        "choices": list(_STREAMING_JOBS),
        "metavar": "JOB",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a Spark SQL statement"},
}


def _import_raw(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Import a raw_products table into the raw folder, one snapshot per day."""
    warehouse.raw.write(
        warehouse.spark.read.parquet(f"{args.input}/raw_products.parquet")
    )
    publishing.refresh_catalog(warehouse)


def _adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Migrate the stored_* marts of an earlier deployment into an empty warehouse."""
    marts = {
        name: read_input(warehouse.spark, args.input, source)
        for name, source in _MIGRATION_SOURCE_TABLES.items()
    }
    build.migrate_legacy_marts(warehouse, marts)


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest the day's crawl as a raw snapshot."""
    landed_days = land_crawl(
        warehouse, Crawl.read(warehouse.spark, args.input).on(args.day)
    )
    publishing.refresh_catalog(warehouse)
    print(f"{args.day}: {'landed' if landed_days else 'no records'}")


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build all marts from the day's raw snapshot."""
    build.build_day(warehouse, args.day)


def _test(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run the data tests on the marts; exit with 3 if any fails."""
    result = check_marts(
        warehouse, args.day, STRICT_MART_TESTS if args.strict else MART_TESTS
    )
    _write_or_show(
        result.report.orderBy("passed", "table_name", "column_name", "test_name"), args
    )
    return 0 if result.passed else EXIT_TESTS_FAILED


def _run_day(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Ingest, build and test one day, resuming an interrupted run; exit with 3 if a test fails."""
    status = daily.run_day(warehouse, args.day, Crawl.read(warehouse.spark, args.input))
    print(f"{args.day}: {status}")
    return EXIT_TESTS_FAILED if status is daily.RunStatus.FAILED_TESTS else 0


def _load_pending(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Build every day that has a raw snapshot but no completed load."""
    for day in daily.load_pending(warehouse):
        print(f"{day}: loaded")


def _backfill(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rebuild the marts from all raw snapshots in one pass."""
    build.backfill(warehouse)


def _restate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Restate stored increments invalidated by late-arriving snapshots."""
    _write_or_show(repairs.restate_increments(warehouse), args)
    publishing.refresh_catalog(warehouse)


def _deduplicate(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Deduplicate the fact table, keeping one row per snapshot."""
    for day in repairs.deduplicate_facts(warehouse):
        print(f"{day}: rewritten")
    publishing.refresh_catalog(warehouse)


def _refresh(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rebuild the dense daily fact, the sales cube, the coverage sketches and the quarantine."""
    derived.refresh_derived(warehouse)
    publishing.refresh_catalog(warehouse)


def _reset(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Drop the marts and keep the raw files."""
    warehouse.reset_marts()
    publishing.refresh_catalog(warehouse)


def _list_superseded(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List the folders that are no longer referenced by any table."""
    for folder in warehouse.superseded_folders():
        print(folder)


def _register(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Register the stored tables and datasets in the catalog. Later jobs keep them up to date."""
    for name in publishing.register_warehouse(warehouse):
        print(name)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a report."""
    crawl = Crawl.read(warehouse.spark, args.crawl) if args.crawl else None
    _write_or_show(report(warehouse, args.report, crawl), args)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run SQL on the stored tables and the views ds_daily_sales and ds_product_detail."""
    publishing.register_warehouse(warehouse)
    if warehouse.table(FACT).exists():
        register_dataset_views(StoredStarSchema(warehouse))
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job once on the available files, or keep it running at an interval."""
    spark, job_args = warehouse.spark, []
    if args.job == "listing_ingest":
        if not args.crawl:
            raise SystemExit("listing_ingest needs --crawl")
        job_args.append(Crawl.read(spark, args.crawl))
    job_root = f"{warehouse.root}/streams/{args.job}"
    job = _STREAMING_JOBS[args.job](spark, job_root, *job_args, buckets=args.buckets)
    job.start(
        job.arrivals(args.inbox, args.files_per_batch), args.interval
    ).awaitTermination()
    _write_or_show(job.result(), args)


_OUTPUT_OPTIONS = ("--output", "--rows")
_STREAM_OPTIONS = ("--interval", "--files-per-batch", "--buckets")

_COMMANDS = {
    "import-raw": (_import_raw, "--input"),
    "adopt": (_adopt, "--input"),
    "ingest": (_ingest, "--input", "--day"),
    "build": (_build, "--day"),
    "test": (_test, "--day", "--strict", *_OUTPUT_OPTIONS),
    "run-day": (_run_day, "--input", "--day"),
    "load-pending": (_load_pending,),
    "backfill": (_backfill,),
    "restate": (_restate, *_OUTPUT_OPTIONS),
    "deduplicate": (_deduplicate,),
    "refresh": (_refresh,),
    "reset": (_reset, "--yes"),
    "superseded": (_list_superseded,),
    "register": (_register,),
    "report": (_report, "report", "--crawl", *_OUTPUT_OPTIONS),
    "sql": (_sql, "statement", *_OUTPUT_OPTIONS),
    "stream": (
        _stream,
        "job",
        "--inbox",
        *_STREAM_OPTIONS,
        "--crawl",
        *_OUTPUT_OPTIONS,
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="shelftally", description="Catalogue sales analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in ("--root", "--rename", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelftally").setLevel(logging.INFO)
    spark = spark or build_session()
    if "day" in args and args.day is None:
        args.day = spark.sql("SELECT current_date()").first()[0]
    try:
        return (
            args.action(Warehouse(spark, args.root, raw_names=dict(args.rename)), args)
            or 0
        )
    except TableNotFoundError as exc:
        raise SystemExit(f"{exc} Nothing has been loaded into it yet.") from exc


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)
