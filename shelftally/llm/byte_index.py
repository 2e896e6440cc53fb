"""Link near-duplicate fingerprints using an inverted index on byte position and value.

Each differing bit affects one byte, so fingerprints within Hamming distance ``d`` match in at least
``8 - d`` of their eight bytes. Pairs in the same posting list that reach this minimum become
candidates, which are then verified by their exact Hamming distance.

The posting list of a single ``(position, byte)`` holds 1/256 of a corpus, so the index uses
composite keys of several positions, equivalent to intersecting their lists. The position sets are
chosen so that any ``8 - d`` positions contain one of them, which rules out false negatives.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from shelftally.llm import arrays
from shelftally.llm.tasks import Batches, map_batches
from shelftally.session import materialize

_BYTE_POSITIONS = range(8)
_KEY_BYTES = 4
_ENTRIES_PER_CHUNK = 1 << 17


def key_positions(min_shared: int) -> list[tuple[int, ...]]:
    """Greedily choose byte position sets so any ``min_shared`` positions contain at least one."""
    candidates = list(combinations(_BYTE_POSITIONS, min(_KEY_BYTES, min_shared)))
    uncovered = [set(shared) for shared in combinations(_BYTE_POSITIONS, min_shared)]
    selected = []
    while uncovered:
        best = max(
            candidates,
            key=lambda key: sum(shared.issuperset(key) for shared in uncovered),
        )
        uncovered = [shared for shared in uncovered if not shared.issuperset(best)]
        selected.append(best)
    return selected


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 512
) -> DataFrame:
    """Return ``(fingerprint, root)`` edges spanning each connected component of near-duplicates.

    Near-duplicates are pairs within ``max_distance`` bits. ``fingerprints`` must be unique on
    ``fingerprint``. Pairs are never materialized as rows: each task reduces its verified pairs to
    one edge per fingerprint. Posting lists longer than ``bucket_size`` are hashed into buckets, and
    each pair of buckets forms a tile, so a dense cluster is spread across tasks and still compared
    exhaustively.
    """
    if not 0 <= max_distance < len(_BYTE_POSITIONS):
        raise ValueError(
            "max_distance must be between 0 and 7, or no byte need be shared."
        )
    index_keys = [
        struct(
            lit(key_id).alias("positions"),
            col("fingerprint").bitwiseAND(_byte_mask(positions)).alias("bytes"),
        )
        for key_id, positions in enumerate(
            key_positions(len(_BYTE_POSITIONS) - max_distance)
        )
    ]
    join_keys = ["positions", "bytes"]
    postings = fingerprints.select("fingerprint", inline(array(*index_keys)))
    posting_counts = postings.groupBy(*join_keys).agg(F.count("*").alias("size"))
    shared_keys = materialize(posting_counts.filter(col("size") > 1))

    num_buckets = greatest(ceil(col("size") / bucket_size), lit(2))
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    other_buckets = array_remove(sequence(lit(0), num_buckets - 1), bucket)
    tiles = transform(
        other_buckets, lambda k: least(bucket, k) * num_buckets + greatest(bucket, k)
    )
    tiled = postings.join(shared_keys, join_keys).select(
        "*", explode(tiles).alias("tile")
    )
    members = tiled.groupBy(*join_keys, "tile").agg(
        collect_list("fingerprint").alias("members")
    )
    link_tiles = partial(_link_tiles, max_distance=max_distance)
    return map_batches(
        members.select("members"), link_tiles, "fingerprint bigint, root bigint"
    )


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(0xFF * (i in positions) for i in _BYTE_POSITIONS), signed=True
    )


def _link_tiles(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        sizes = np.asarray(batch["members"].value_lengths())
        for chunk in arrays.slices_by_size(sizes, _ENTRIES_PER_CHUNK):
            entries = np.asarray(batch["members"][chunk].flatten())
            yield _link_entries(entries, sizes[chunk], max_distance)


def _link_entries(
    entries: np.ndarray, sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each tile, vectorized across tiles, and return spanning edges."""
    nodes, node_ids = np.unique(entries, return_inverse=True)
    roots = np.arange(len(nodes))
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    left = np.arange(len(entries))
    for step in count(1):
        left = left[left + step < tile_end[left]]
        if not len(left):
            break
        diff_bits = (entries[left] ^ entries[left + step]).view(np.uint64)
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= len(_BYTE_POSITIONS) - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        roots = _union_sets(roots, node_ids[verified], node_ids[verified + step])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"fingerprint": nodes[non_roots], "root": nodes[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets, compressing paths so every node points to its set's smallest node."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
