"""Sharded token storage that supports reads, counts and searches without a separate index.

A shard is the wavelet matrix of consecutive whole documents. Each is stored as a single-row,
Zstandard-compressed Parquet file, so Spark's commit protocol covers the write on any file system.
The columns are:

- ``part`` and ``offset``: the partition that wrote the shard, and its token offset within it;
- ``length``: the number of tokens;
- ``alphabet``: the distinct token ids, as little-endian unsigned 32-bit integers;
- ``planes``: the matrix's bit planes, packed least significant bit first;
- ``doc_ids`` and ``doc_starts``: the document ids and their start offsets within the shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from shelftally.llm.documents import sanitize_text
from shelftally.llm.tasks import Batches, map_batches, rebatch_by_bytes
from shelftally.llm.tokenizer import TokenizerFile
from shelftally.llm.wavelet import BitPlane, WaveletMatrix

_SHARD_SCHEMA = (
    "offset long, length long, alphabet binary, planes array<binary>,"
    " doc_ids array<long>, doc_starts array<long>"
)
_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class Shard:
    """An in-memory shard. ``start`` is the corpus position of its first token."""

    start: int
    tokens: WaveletMatrix
    doc_ids: pa.Array
    doc_starts: np.ndarray

    @classmethod
    def from_row(cls, row: dict, partition_start: int = 0) -> Shard:
        """Load a shard from its Parquet row, given the token count of all earlier partitions."""
        planes = [BitPlane(packed, row["length"]) for packed in row["planes"]]
        tokens = WaveletMatrix(
            row["length"], np.frombuffer(row["alphabet"], "<u4"), planes
        )
        doc_ids = pa.array(row["doc_ids"], pa.int64())
        return cls(
            partition_start + row["offset"],
            tokens,
            doc_ids,
            np.array(row["doc_starts"]),
        )


class TokenStore:
    """A directory of shards. Positions are token offsets across all documents, ordered by id."""

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.schema(f"part int, {_SHARD_SCHEMA}").parquet(path)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer: TokenizerFile,
        end_id: int,
        shard_tokens: int = 1 << 22,
    ) -> TokenStore:
        """Tokenize ``docs``, append ``end_id`` to each and write to ``path``, which must not exist.

        A shard is flushed once it reaches ``shard_tokens``; documents are never split, however
        long. Null or empty text encodes to just ``end_id``. Null ids sort first, rows with the same
        id are ordered by text hash, and duplicate rows are preserved. Empty input yields no shards.
        """
        texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        # Duplicate rows are interchangeable, so salt with the input partition id to reduce skew.
        sort_keys = ["doc_id", xxhash64("text")]
        texts = texts.withColumn("origin", spark_partition_id())
        sorted_texts = texts.repartitionByRange(
            *sort_keys, "origin"
        ).sortWithinPartitions(*sort_keys)
        build = partial(
            _build_shards, tokenizer=tokenizer, end_id=end_id, limit=shard_tokens
        )
        shards = map_batches(sorted_texts, build, _SHARD_SCHEMA).withColumn(
            "part", spark_partition_id()
        )
        shards.write.options(**_WRITE_OPTIONS).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``ids`` holds the token ids as little-endian uint32.
        """
        return self._map(
            _read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each given ``token``, using only rank queries."""
        counts = self._map(
            partial(_counts, tokens=sorted(set(tokens))), "token long, n long"
        )
        return counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of ``token`` with its ``doc_id`` and in-document ``offset``."""
        schema = "position long, doc_id long, offset long"
        return self._map(partial(_find_occurrences, token=token), schema)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return each ``position`` and ``token`` in a range; only overlapping partitions are read."""
        partition_ids = [
            p
            for p, positions in self._parts.items()
            if positions.start < stop and start < positions.stop
        ]
        shards = self._shards.filter(col("part").isin(partition_ids))
        read = partial(_read_token_range, start=start, stop=stop)
        return self._map(read, "position long, token long", shards)

    @cached_property
    def _parts(self) -> dict[int, range]:
        """The range of token positions in each write partition."""
        lengths = dict(sorted(self._shards.groupBy("part").sum("length").collect()))
        ends = accumulate(lengths.values())
        return {
            part: range(end - lengths[part], end) for part, end in zip(lengths, ends)
        }

    def _map(
        self,
        func: Callable[[Shard], dict],
        schema: str,
        shards: DataFrame | None = None,
    ) -> DataFrame:
        partition_ranges = self._parts

        def map_shards(batches: Batches) -> Batches:
            for batch in batches:
                for index in range(len(batch)):
                    [row] = batch.slice(index, 1).to_pylist()
                    yield pa.record_batch(
                        func(Shard.from_row(row, partition_ranges[row["part"]].start))
                    )

        return map_batches(
            self._shards if shards is None else shards, map_shards, schema
        )


def _build_shards(
    batches: Batches, tokenizer: TokenizerFile, end_id: int, limit: int
) -> Batches:
    offset, length, documents = 0, 0, []
    for doc_id, ids in _encode_documents(batches, tokenizer, end_id):
        documents.append((doc_id, length, ids))
        length += len(ids)
        if length >= limit:
            yield _build_shard_row(offset, documents)
            offset, length, documents = offset + length, 0, []
    if documents:
        yield _build_shard_row(offset, documents)


def _encode_documents(
    batches: Batches, tokenizer: TokenizerFile, end_id: int
) -> Iterator[tuple]:
    for batch in rebatch_by_bytes(batches):
        ids, offsets = tokenizer.encoder().encode(batch["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        starts = offsets + np.arange(len(offsets))
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(terminated_ids, starts[1:-1])
        )


def _build_shard_row(offset: int, documents: list[tuple]) -> pa.RecordBatch:
    doc_ids, doc_starts, ids = zip(*documents)
    matrix = WaveletMatrix.build(np.concatenate(ids))
    return pa.record_batch(
        {
            "offset": [offset],
            "length": [matrix.length],
            "alphabet": [matrix.alphabet.tobytes()],
            "planes": pa.array(
                [[plane.packed for plane in matrix.planes]], pa.list_(pa.binary())
            ),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_starts": pa.array([doc_starts], pa.list_(pa.int64())),
        }
    )


def _read_documents(shard: Shard) -> dict:
    offsets = np.append(shard.doc_starts, shard.tokens.length)
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(shard.tokens.decode())]
    ids = pa.Array.from_buffers(pa.large_binary(), len(shard.doc_ids), buffers)
    return {
        "doc_id": shard.doc_ids,
        "start": shard.start + shard.doc_starts,
        "n_tokens": np.diff(offsets),
        "ids": ids.cast(pa.binary()),
    }


def _counts(shard: Shard, tokens: list[int]) -> dict:
    counts = [shard.tokens.count(token) for token in tokens]
    return {"token": pa.array(tokens, pa.int64()), "n": pa.array(counts, pa.int64())}


def _find_occurrences(shard: Shard, token: int) -> dict:
    positions = shard.tokens.occurrences(token)
    doc_indices = np.searchsorted(shard.doc_starts, positions, "right") - 1
    return {
        "position": shard.start + positions,
        "doc_id": shard.doc_ids.take(doc_indices),
        "offset": positions - shard.doc_starts[doc_indices],
    }


def _read_token_range(shard: Shard, start: int, stop: int) -> dict:
    positions = np.arange(
        max(start, shard.start), min(stop, shard.start + shard.tokens.length)
    )
    tokens = shard.tokens.access(positions - shard.start)
    return {"position": positions, "token": tokens.astype(np.int64)}
