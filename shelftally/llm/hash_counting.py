"""Distributed duplicate detection for 64-bit hashes, shuffling about ten bytes per hash.

Shuffling one row per hash would cost several times more. Instead, each sender holds a few hundred
thousand hashes and emits one packet per bucket, containing hashes and delta-encoded positions.
Senders detect local duplicates first and send each hash once, so even a hot key adds only one entry
per sender to its bucket. Spark groups the packets by bucket, and each bucket replies with the
positions of its duplicates.

If there were more buckets than hashes per sender, packets would degenerate to single hashes. In
that case the shuffle runs in multiple steps: a bounded subset of a coarse bucket's packets acts as
a new sender, repartitions its hashes into finer buckets, and forwards their replies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from shelftally.llm import arrays

PACKET_SCHEMA = "bucket long, sender long, hashes binary, positions binary, note binary"

# Sentinel bucket for the packet that passes local duplicates and metadata back to its sender.
_METADATA_BUCKET = -1


@dataclass(frozen=True)
class ShufflePlan:
    """A sequence of ``steps`` shuffles, each splitting a bucket into ``fan_out`` sub-buckets."""

    fan_out: int
    steps: int

    @classmethod
    def to(cls, n_buckets: int, max_fan_out: int) -> ShufflePlan:
        """Return the plan that produces at least ``n_buckets`` buckets in the fewest steps."""
        steps = max(math.ceil(math.log(n_buckets, max_fan_out)), 1)
        return cls(math.ceil(n_buckets ** (1 / steps)), steps)


def partition_hashes(
    sender: int,
    hashes: np.ndarray,
    positions: np.ndarray,
    routing_keys: np.ndarray,
    buckets: range,
    metadata: pa.Table,
) -> pa.RecordBatch:
    """Partition a sender's ``hashes`` into per-bucket packets. ``positions`` must be ascending.

    ``routing_keys`` are random 64-bit values that determine the bucket; equal hashes must have
    equal keys. ``metadata`` is returned with the replies. A retried task must produce identical
    packets.
    """
    duplicates = arrays.duplicate_indices(hashes)
    send_mask = np.ones(len(hashes), bool)
    send_mask[duplicates] = False
    send_mask[duplicates[np.unique(hashes[duplicates], return_index=True)[1]]] = True
    bucket_indices = ((routing_keys >> 32) * len(buckets) >> 32).astype(
        np.min_scalar_type(len(buckets))
    )
    send_indices = np.flatnonzero(send_mask)
    send_indices = send_indices[np.argsort(bucket_indices[send_indices], kind="stable")]

    packets = [
        (
            _METADATA_BUCKET,
            sender,
            b"",
            _delta_encode(positions[duplicates]),
            _serialize(metadata),
        )
    ]
    for start, end in pairwise(arrays.run_offsets(bucket_indices[send_indices])):
        group = send_indices[start:end]
        bucket = buckets[bucket_indices[group[0]]]
        packets.append(
            (
                bucket,
                sender,
                hashes[group].tobytes(),
                _delta_encode(positions[group]),
                None,
            )
        )
    return _to_record_batch(packets)


def find_duplicate_hashes(packets: DataFrame, plan: ShufflePlan) -> DataFrame:
    """Return reply packets, to be grouped by ``sender`` and decoded with ``merge_replies``."""
    n_salts = plan.fan_out ** (plan.steps - 1)
    sender_salt = pmod(xxhash64("sender"), lit(n_salts))
    salt = when(col("bucket") == _METADATA_BUCKET, col("sender")).otherwise(sender_salt)
    # With few, equally sized buckets, round-robin assignment causes less skew than hashing.
    n_partitions = int(packets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(col("bucket") + F.hash(salt), lit(n_partitions)).cast("int")
    partitioned = packets.withColumns(
        {"task": partition_id, "lane": salt}
    ).repartitionById(n_partitions, "task")
    groups = partitioned.groupBy("task", "bucket", "lane")
    if plan.steps == 1:
        return groups.applyInArrow(_find_bucket_duplicates, PACKET_SCHEMA)
    next_packets = groups.applyInArrow(
        lambda group: _repartition_packets(group, plan, n_salts), PACKET_SCHEMA
    )
    replies = find_duplicate_hashes(
        next_packets, ShufflePlan(plan.fan_out, plan.steps - 1)
    )
    return replies.groupBy("sender").applyInArrow(_forward_replies, PACKET_SCHEMA)


def merge_replies(answers: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return the sorted positions of a sender's duplicate hashes, along with its metadata."""
    positions = np.concatenate(
        [_delta_decode(encoded) for encoded in answers["positions"].to_pylist()]
    )
    [metadata] = answers["note"].drop_null().to_pylist()
    return np.sort(positions), pa.ipc.open_stream(metadata).read_all()


def _find_bucket_duplicates(packets: pa.Table) -> pa.Table:
    hashes, headers = _open(packets)
    return _build_replies(arrays.duplicate_indices(hashes), headers)


def _repartition_packets(
    packets: pa.Table, plan: ShufflePlan, n_salts: int
) -> pa.Table:
    bucket = packets["bucket"][0].as_py()
    salt = packets["lane"][0].as_py()
    sender = (
        2 * salt + 1 if bucket == _METADATA_BUCKET else 2 * (bucket * n_salts + salt)
    )
    hashes, headers = _open(packets.sort_by("sender"))
    routing_keys = arrays.mix64(hashes + plan.steps)
    sub_buckets = range(bucket * plan.fan_out, (bucket + 1) * plan.fan_out)
    return pa.table(
        partition_hashes(
            sender, hashes, np.arange(len(hashes)), routing_keys, sub_buckets, headers
        )
    )


def _forward_replies(answers: pa.Table) -> pa.Table:
    return _build_replies(*merge_replies(answers))


def _open(packets: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return the concatenated hashes and the headers (packets with ``size`` replacing hashes)."""
    parts = [
        np.frombuffer(encoded, np.uint64) for encoded in packets["hashes"].to_pylist()
    ]
    sizes = pa.array(map(len, parts), pa.int64())
    return np.concatenate(parts), packets.drop_columns("hashes").append_column(
        "size", sizes
    )


def _build_replies(duplicates: np.ndarray, headers: pa.Table) -> pa.Table:
    """Build reply packets from the indices of the duplicates in the concatenated hash array."""
    offsets = arrays.sizes_to_offsets(headers["size"].to_numpy())
    duplicates_by_packet = np.split(
        duplicates, np.searchsorted(duplicates, offsets[1:-1])
    )
    columns = (
        headers[name].to_pylist() for name in ("bucket", "sender", "positions", "note")
    )
    replies = []
    for bucket, sender, positions, metadata, indices, start in zip(
        *columns, duplicates_by_packet, offsets
    ):
        if bucket == _METADATA_BUCKET:
            replies.append((bucket, sender, b"", positions, metadata))
        elif len(indices):
            replies.append(
                (
                    bucket,
                    sender,
                    b"",
                    _delta_encode(_delta_decode(positions)[indices - start]),
                    None,
                )
            )
    return pa.table(_to_record_batch(replies))


def _to_record_batch(packets: list[tuple]) -> pa.RecordBatch:
    int_fields = [(name, pa.int64()) for name in ("bucket", "sender")]
    binary_fields = [(name, pa.binary()) for name in ("hashes", "positions", "note")]
    return pa.RecordBatch.from_struct_array(
        pa.array(packets, pa.struct(int_fields + binary_fields))
    )


def _serialize(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _delta_encode(positions: np.ndarray) -> bytes:
    """Delta-encode ascending positions. The first byte stores the byte width of each delta."""
    deltas = positions.copy()
    deltas[1:] -= positions[:-1]
    width = np.min_scalar_type(deltas.max(initial=0)).itemsize
    return bytes([width]) + deltas.astype(f"<u{width}").tobytes()


def _delta_decode(encoded: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(encoded[1:], f"<u{encoded[0]}"), dtype=np.int64)
