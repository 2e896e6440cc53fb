"""SparkSession setup and shared scratch storage for truncating lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelftally.sources.files import ManagedFolder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The marketplace's local time zone, used for the current date and for audit columns.
MARKET_TIME_ZONE = "Asia/Bangkok"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark caches 100 generated classes by default; a daily build or micro-batch reuses more.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A small batch may span hundreds of output partitions, which one task would write serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

_TIME_ZONE_SETTING = "spark.sql.session.timeZone"
_SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("scoped_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    config = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("shelftally").config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    cluster_sets_time_zone = spark.sparkContext.getConf().contains(_TIME_ZONE_SETTING)
    if _TIME_ZONE_SETTING not in config and not cluster_sets_time_zone:
        spark.conf.set(_TIME_ZONE_SETTING, MARKET_TIME_ZONE)
    if _is_local(spark) and spark.conf.get(_LISTING_SETTING, None) is None:
        # One task per folder costs more than the listing itself and has no benefit in local mode.
        spark.conf.set(_LISTING_SETTING, spark.sparkContext.defaultParallelism)
    enable_skew_join_optimization(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a shuffle, unless already configured."""
    if spark.conf.get(_SKEW_SETTING, None) is None:
        spark.conf.set(_SKEW_SETTING, "true")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for the config keys that the session has not set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to the system temp directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in shared storage. It is removed when the application exits."""
    folder = ManagedFolder(
        spark, f"{get_shared_folder(spark)}/shelftally-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders that the current thread created inside the block."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back.

    This truncates lineage, and the result survives executor loss. Spark also gets accurate size
    statistics, so the result is broadcast in joins only if it really is small.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all and raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
