"""Run NumPy kernels in Spark tasks on size-limited batches of text."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelftally.llm.arrays import slices_by_size
from shelftally.session import get_shared_folder, enable_skew_join_optimization
from shelftally.sources.files import Folder

# Maximum text per kernel call, unless a single text is larger. Kernel arrays use about 30x this.
SLICE_BYTES = 2 << 20

# Both the JVM and the Python worker hold each batch off-heap. Spark's default limit is 64 MiB.
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 19

Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel(texts, *other_columns)`` on size-limited batches."""
    _prepare_session(SparkSession.active())

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays(
            [kernel(*sub_batch.columns) for sub_batch in rebatch_by_bytes([batch], "0")]
        )

    return arrow_udf(apply_kernel, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``df.mapInArrow`` after preparing the session to run this library on executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_bytes(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in batches of at most ``max_bytes`` of text.

    A single text that exceeds the limit gets its own batch.
    """
    for batch in _coalesce_batches(batches, max_bytes):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slices_by_size(sizes, max_bytes):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def _coalesce_batches(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if buffer and sum(b.nbytes for b in [*buffer, batch]) > max_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    enable_skew_join_optimization(spark)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source once per SparkContext so executors don't need it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}"
        folder = Folder(spark, get_shared_folder(spark)).make(name)
        folder.remove_at_exit()
        folder.write_bytes(f"{name}.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{name}.zip")
        _shipped_contexts.add(spark.sparkContext)
