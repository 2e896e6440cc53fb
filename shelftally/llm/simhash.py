"""SimHash fingerprints (Charikar, 2002): each bit is a majority vote over the shingle hashes."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from shelftally.llm import arrays
from shelftally.llm.tasks import make_text_udf
from shelftally.llm.words import Words

BITS = 64

# Match the seed of Spark's xxhash64 so that a shingle has the same hash here and in SQL.
_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def text_fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash fingerprint of a whole text as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z are lowercased. Each shingle of ``shingle_words``
    consecutive words is joined with spaces and hashed with XXH64; a shorter text is one shingle.
    Tied bits are 0, and a text with no words has fingerprint 0.
    """
    return make_text_udf(partial(_text_fingerprints, width=shingle_words), "bigint")(
        text
    )


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute a weighted fingerprint for each shingle window defined by ``starts`` and ``sizes``.

    Votes are differences of prefix sums, which avoids recomputation for overlapping windows.
    """
    covered_indices = np.unique(arrays.concat_ranges(starts, sizes))
    hashes = hashes[covered_indices].view(np.int64)
    weights = weights[covered_indices]
    starts = np.searchsorted(covered_indices, starts)
    fingerprints = np.zeros(len(starts), np.int64)
    for bit in range(BITS):
        votes = arrays.sizes_to_offsets(np.where(hashes >> bit & 1, weights, -weights))
        fingerprints |= (votes[starts + sizes] > votes[starts]).astype(np.int64) << bit
    return fingerprints


def _text_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    shingles, doc_indices = _build_shingles(
        Words.between_spaces(pc.ascii_lower(texts)), width
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(doc_indices)
    )
    bin_offsets = 256 * doc_indices
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(votes) > np.bincount(doc_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _build_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles as bytes, along with the document index of each."""
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    doc_indices = np.repeat(np.arange(len(n_words)), n_shingles)
    starts = arrays.concat_ranges(words.bounds[:-1], n_shingles)
    doc_lengths = n_words[doc_indices]
    strings = words.strings.cast(pa.large_binary())
    parts = [
        strings.take(pa.array(starts + i, mask=doc_lengths <= i)) for i in range(width)
    ]
    space = pa.scalar(b" ", pa.large_binary())
    return (
        np.asarray(pc.binary_join_element_wise(*parts, space, null_handling="skip")),
        doc_indices,
    )
