"""NumPy helpers for ragged arrays, stored as flat values and row ``offsets``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Any odd number has an inverse modulo 2**64. This is the multiplier of the SplitMix64 finaliser.
_HASH_BASE = 0x94D049BB133111EB
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values of each row. Empty rows sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``. An oversized item is yielded alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def duplicate_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all rows that occur more than once."""
    order = np.lexsort(columns) if len(columns) > 1 else np.argsort(columns[0])
    counts = np.diff(run_offsets(*(column[order] for column in columns)))
    return np.sort(order[np.repeat(counts > 1, counts)])


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of each sliding window of ``width`` 64-bit values.

    A window's polynomial is the difference of two prefix sums times a power of the base, so the
    cost does not depend on ``width``.
    """
    if len(values) < width:
        return np.zeros(0, np.uint64)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_INVERSE_HASH_BASE, len(values)), out=prefix[1:])
    return (prefix[width:] - prefix[:-width]) * _powers(_HASH_BASE, len(values))[
        width - 1 :
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values with full avalanche."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * _HASH_BASE
    return mixed ^ (mixed >> 31)


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    return pa.record_batch(fields).to_struct_array()


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
