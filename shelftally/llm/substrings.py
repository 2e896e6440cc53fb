"""Substring deduplication: remove passages that occur more than once in a corpus.

1. Tasks compute the Rabin-Karp hash of every word window, one slice of documents at a time.
2. Spark shuffles the hashes into buckets and counts them there (``hash_counting``).
3. The positions of repeated windows are grouped by source slice and merged into maximal intervals.

Windows are considered equal if they share both a 64-bit hash and a first-level bucket, which comes
from a second hash. The false positive rate is about one window in 10**12 for a corpus of gigabytes,
and one in 10**9 at 100 TB.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, octet_length

from shelftally.llm import arrays, hash_counting
from shelftally.llm.documents import KEY_TYPE, document_key, sanitize_text
from shelftally.llm.tasks import Batches, map_batches, make_text_udf, rebatch_by_bytes
from shelftally.llm.words import Words, to_string_array
from shelftally.session import materialize

# A word takes at least two bytes, so a bucket holds at most 8M windows, usually a third of that.
_TEXT_BYTES_PER_BUCKET = 16 << 20
_BUCKETS_PER_PARTITION = 4
# Larger slices put more hashes in each shuffle packet.
_SLICE_BYTES = 5 << 20

_INTERVALS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return each row's ``doc_id``, cleaned ``text``, ``n_words``, ``n_removed`` and ``intervals``.

    A word is removed if it is part of a sequence of ``window`` words that also occurs at another
    position in any document, including its own. All occurrences are removed. Words are split on
    ASCII whitespace, which is preserved between the remaining words. Null text becomes empty, text
    shorter than the window is unchanged, and a duplicate row counts as another occurrence of all
    its windows.
    """
    intervals = materialize(find_repeated_intervals(docs, window))
    df = docs.select(document_key(), sanitize_text().alias("text")).join(
        intervals, "key", "left"
    )
    doc_intervals = coalesce("intervals", array().cast(_INTERVALS_TYPE))
    remove_udf = make_text_udf(
        _remove_intervals, "struct<text: string, n_words: bigint, n_removed: bigint>"
    )
    df = df.select(
        "key.doc_id",
        remove_udf("text", doc_intervals).alias("cut"),
        doc_intervals.alias("intervals"),
    )
    return df.select("doc_id", "cut.*", "intervals")


def find_repeated_intervals(
    docs: DataFrame, window: int = 35, max_fan_out: int = 4096
) -> DataFrame:
    """Return the maximal repeated word ``intervals`` (end exclusive) for each document ``key``.

    Documents without repeats are omitted. A corpus that needs more than ``max_fan_out`` buckets is
    partitioned over multiple shuffles.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        n_bytes // _TEXT_BYTES_PER_BUCKET + 1, _BUCKETS_PER_PARTITION * n_partitions
    )
    shuffle_plan = hash_counting.ShufflePlan.to(n_buckets, max_fan_out)
    # Sort so that slices are deterministic across task retries and duplicates share a slice.
    texts = docs.select(document_key(), sanitize_text().alias("text"))
    texts = texts.sortWithinPartitions("key.text_hash", "key.doc_id")
    hash_windows = partial(_hash_windows, window=window, fan_out=shuffle_plan.fan_out)
    replies = hash_counting.find_duplicate_hashes(
        map_batches(texts, hash_windows, hash_counting.PACKET_SCHEMA), shuffle_plan
    )
    intervals = replies.groupBy("sender").applyInArrow(
        lambda slice_replies: _merge_windows(slice_replies, window),
        f"key {KEY_TYPE}, intervals {_INTERVALS_TYPE}",
    )
    return intervals.distinct()


def _hash_windows(batches: Batches, window: int, fan_out: int) -> Batches:
    slices = rebatch_by_bytes(batches, max_bytes=_SLICE_BYTES)
    for slice_id, batch in enumerate(slices, TaskContext.get().partitionId() << 24):
        words = Words.between_spaces(batch["text"])
        digests = map(
            xxhash.xxh3_128_digest, np.asarray(words.vocabulary.cast(pa.large_binary()))
        )
        digest_halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T
        starts = words.window_starts(window)
        hashes, routing_hashes = (
            arrays.rolling_hashes(h[words.codes], window)[starts] for h in digest_halves
        )
        doc_lookup = pa.table({"key": batch["key"], "first_word": words.bounds[:-1]})
        yield hash_counting.partition_hashes(
            slice_id, hashes, starts, routing_hashes, range(fan_out), doc_lookup
        )


def _merge_windows(replies: pa.Table, window: int) -> pa.Table:
    """Merge a slice's overlapping or adjacent repeated windows within each document."""
    starts, doc_lookup = hash_counting.merge_replies(replies)
    doc_starts = doc_lookup["first_word"].to_numpy()
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    group_ids = np.cumsum(np.diff(starts, prepend=0) > window)
    run_offsets = arrays.run_offsets(doc_indices, group_ids)
    starts -= doc_starts[doc_indices]
    intervals = arrays.struct_array(
        start=starts[run_offsets[:-1]], end=starts[run_offsets[1:] - 1] + window
    )
    doc_indices = doc_indices[run_offsets[:-1]]
    offsets = arrays.run_offsets(doc_indices)
    keys = doc_lookup["key"].take(doc_indices[offsets[:-1]])
    return pa.table({"key": keys, "intervals": arrays.list_array(offsets, intervals)})


def _remove_intervals(texts: pa.Array, intervals: pa.ListArray) -> pa.StructArray:
    """Remove the word intervals and their trailing whitespace from the texts."""
    words = Words.between_spaces(texts)
    offsets = arrays.sizes_to_offsets(np.asarray(intervals.value_lengths()))
    doc_indices = arrays.row_indices(offsets)
    start, end = (
        np.asarray(field) + words.bounds[doc_indices]
        for field in intervals.flatten().flatten()
    )
    next_word_starts = np.append(words.starts, len(words.data))[end]
    sizes = (
        np.minimum(next_word_starts, words.text_bounds[doc_indices + 1])
        - words.starts[start]
    )
    remaining_bytes = np.delete(
        words.data, arrays.concat_ranges(words.starts[start], sizes)
    )
    remaining_offsets = words.text_bounds - arrays.sizes_to_offsets(sizes)[offsets]
    return arrays.struct_array(
        text=to_string_array(remaining_bytes, remaining_offsets).cast(texts.type),
        n_words=np.diff(words.bounds),
        n_removed=arrays.row_sums(end - start, offsets),
    )
