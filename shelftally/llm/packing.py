"""Bucket sequences by length to minimize padding, and batch them within a token budget."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from shelftally.llm import arrays
from shelftally.llm.token_counts import count_tokens
from shelftally.llm.tokenizer import TokenizerFile
from shelftally.operators.joins import lookup_join
from shelftally.session import materialize

_SEQUENCES_PER_LANE = 500_000
_LANES_PER_PARTITION = 4
# Token counts don't depend on chunk size, so only split texts large enough to overload a task.
_CHUNK_CHARS = 1 << 20


def pack_documents(
    docs: DataFrame, tokenizer: TokenizerFile, **limits: int
) -> DataFrame:
    """Count each text's tokens (null counts as empty) and call ``pack_batches`` with ``limits``."""
    return pack_batches(count_tokens(docs, tokenizer, _CHUNK_CHARS), **limits)


def pack_batches(
    lengths: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Assign every token of every document to a batch. ``lengths`` has ``doc_id`` and ``n_tokens``.

    A document longer than ``max_length`` is split into sequences, never truncated. The result has
    one row per sequence: ``doc_id``, ``first_token``, ``n_tokens``, ``bucket``, ``padded_length``,
    ``batch_id`` and ``slot``. Each batch contains sequences from one bucket and at most
    ``batch_tokens`` tokens including padding. Only a bucket's last batch may be partial. Sequences
    are ordered by a hash of their id, so batches do not depend on input order or partitioning.

    A null, zero or negative length produces one empty sequence in the shortest bucket. Duplicate
    rows and rows with null ids each get their own slots.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and a batch must fit the longest sequence."
        )
    sequences = materialize(_split_into_sequences(lengths, max_length))
    length = greatest("n_tokens", lit(1))
    # Safe to collect: the histogram has at most max_length rows.
    histogram = dict(sequences.groupBy(length).count().collect())
    boundaries = np.array(optimal_boundaries(histogram, n_buckets) or [max_length])

    sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        sizes, np.searchsorted(boundaries, list(histogram)), list(histogram.values())
    )
    capacities = batch_tokens // boundaries
    batch_offsets = arrays.sizes_to_offsets(-(-sizes // capacities))

    def lookup_by_bucket(values: np.ndarray):
        return lit(values.tolist()).cast("array<long>")[col("bucket")]

    bucket = size(
        F.filter(lit(boundaries.tolist()), lambda boundary: boundary < length)
    )
    ranked = _rank_in_bucket(sequences.withColumn("bucket", bucket), int(sizes.max()))
    slot = col("rank") % lookup_by_bucket(capacities)
    batch_id = lookup_by_bucket(batch_offsets) + floor(
        col("rank") / lookup_by_bucket(capacities)
    )
    return ranked.select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        batch_id.alias("batch_id"),
        slot.alias("slot"),
    )


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``n_buckets`` buckets that minimize padding.

    ``histogram`` maps each length to its sequence count. Uses dynamic programming: the optimal
    solution for the ``j`` shortest lengths in ``k`` buckets extends the optimal solution for a
    shorter prefix in ``k - 1`` buckets. Ties are broken in favour of lower boundaries.
    """
    lengths = np.array([0, *sorted(histogram)])
    cum_counts = arrays.sizes_to_offsets(
        [histogram[length] for length in lengths[1:].tolist()]
    )
    padded_tokens = lengths * cum_counts
    backpointers = []
    for _ in range(min(n_buckets, len(histogram)) - 1):
        padded_tokens, best_starts = _add_bucket(padded_tokens, lengths, cum_counts)
        backpointers.append(best_starts)
    ends = [len(histogram)]
    for best_starts in reversed(backpointers):
        ends.append(best_starts[ends[-1]])
    return sorted({int(lengths[end]) for end in ends if end})


def _add_bucket(prev_costs: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray):
    """Run one DP step, returning the new cost and the last bucket's start for each end index.

    Uses divide-and-conquer optimization: the optimal start is non-decreasing in the end index, so
    solving the midpoint first splits the search range for the remaining ends.
    """
    costs = np.zeros_like(prev_costs)
    best_starts = np.zeros(len(prev_costs), int)
    stack = [(1, len(prev_costs) - 1, 0, len(prev_costs) - 2)]
    while stack:
        first_end, last_end, low, high = stack.pop()
        if first_end <= last_end:
            end = (first_end + last_end) // 2
            starts = slice(low, min(high, end - 1) + 1)
            candidates = prev_costs[starts] + lengths[end] * (
                cum_counts[end] - cum_counts[starts]
            )
            best = int(candidates.argmin())
            costs[end], best_starts[end] = candidates[best], low + best
            stack.append((first_end, end - 1, low, low + best))
            stack.append((end + 1, last_end, low + best, high))
    return costs, best_starts


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    total = greatest(col("n_tokens").cast("long"), lit(0))
    starts = sequence(lit(0), greatest(total - 1, lit(0)), lit(max_length))
    rows = lengths.select(
        "doc_id", total.alias("total"), explode(starts).alias("first_token")
    )
    n_tokens = least(col("total") - col("first_token"), lit(max_length))
    return rows.select("doc_id", "first_token", n_tokens.alias("n_tokens"))


def _rank_in_bucket(sequences: DataFrame, max_bucket_size: int) -> DataFrame:
    """Assign each sequence a zero-based ``rank`` within its bucket, ordered by hash.

    To avoid moving a whole bucket into one partition, each bucket is split into shards (``lane``)
    by the leading bits of the hash. The rank is the position within the shard plus the total size
    of the preceding shards, so it does not depend on the number of shards.
    """
    n_partitions = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        max_bucket_size // _SEQUENCES_PER_LANE, _LANES_PER_PARTITION * n_partitions
    )
    row_hash = xxhash64("doc_id", "first_token", "n_tokens")
    sharded = sequences.withColumn(
        "lane", shiftright(row_hash, 64 - n_shards.bit_length())
    )
    # Duplicate rows hash to the same shard, so aggregate them into one counted row to avoid skew.
    row_counts = sharded.groupBy(sharded.columns).agg(count("*").alias("n"))

    def count_preceding(window: Window):
        return F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
            "n"
        )

    shard_sizes = sharded.groupBy("bucket", "lane").agg(count("*").alias("n"))
    shard_offset = count_preceding(Window.partitionBy("bucket").orderBy("lane")).alias(
        "lane_start"
    )
    shard_window = Window.partitionBy("bucket", "lane").orderBy(
        row_hash, *sequences.columns
    )
    ranked = row_counts.withColumn("place", count_preceding(shard_window))
    ranked = lookup_join(
        ranked, shard_sizes.select("bucket", "lane", shard_offset), ["bucket", "lane"]
    )
    first_rank = col("lane_start") + col("place")
    last_rank = first_rank + col("n") - 1
    blocks = ranked.withColumn(
        "block", explode(sequence(first_rank, last_rank, lit(1 << 16)))
    )
    block_end = least(col("block") + (1 << 16) - 1, last_rank)
    return blocks.withColumn("rank", explode(sequence("block", block_end)))
