"""Writer for wide rows, whose text takes several times its on-disk size in a sort or shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelftally.session import default_settings

WIDE_COMPRESSION = "zstd"

# Each open file buffers one row group, so these two settings limit memory use per task.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}
_ROW_GROUP_BYTES = 4 * 2**20


def write_wide(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str | None = None,
    **options: str | int,
) -> None:
    """Write ``df`` as partitioned Parquet without a shuffle.

    Each task keeps one file open per output partition to avoid Spark's default sort and spill.
    A task sorts its remaining rows only if it exceeds the concurrent writer limit.
    """
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES).options(**options)
    with default_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        writer.parquet(
            path, mode, partitionBy=list(partition_by), compression=WIDE_COMPRESSION
        )
