"""Benchmark decontamination: detect benchmark items that have leaked into documents.

Documents are scanned with sliding windows of shingles, one window size per distinct item size. A
document shorter than the window size forms a single window. Windows and items are fingerprinted
with SimHash, and multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012) finds all candidate pairs within a Hamming radius. Candidates are then
verified using the exact weighted Jaccard similarity of their shingles.

Most windows have no overlap with the benchmark. A bounded-size bitmap of benchmark shingles gives
an upper bound on each window's similarity, so the scan emits only windows that can still reach the
threshold. This prefilter is purely an optimization and never changes the result.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_union,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    lit,
    min_by,
    posexplode,
    shiftright,
    shiftrightunsigned,
    struct,
)

from shelftally.llm import arrays, simhash
from shelftally.llm.documents import (
    KEY_TYPE,
    document_key,
    drop_documents,
    sanitize_text,
)
from shelftally.llm.tasks import Batches, map_batches, make_text_udf, rebatch_by_bytes
from shelftally.llm.words import Words
from shelftally.operators.joins import lookup_join
from shelftally.session import materialize

_BLOCKS = 4
_BLOCK_BITS = simhash.BITS // _BLOCKS
_MAX_WORD_WEIGHT = 12
# Each element of a shingle bag stores its weight in these bits.
_WEIGHT_MASK = 0xFF
# Cap the bitmap at 32 MiB. Larger benchmarks increase the prefilter's false positive rate.
_MAX_BITMAP_BITS = 1 << 28
_BITMAP_BITS_PER_KEY = 128
_SHINGLES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: Hamming distance <= ``radius`` and similarity >= ``min_similarity``.

    Matching ignores case and punctuation. Shingles are weighted by the length of their words, so
    long, rare words contribute more. Every occurrence of a repeated shingle is counted.
    """

    shingle_words: int = 5
    radius: int = 15
    min_similarity: float = 0.8

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"{self} has a value out of range.")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match for each document ``key`` and leaked ``item_id``.

    ``similarity``, ``start`` and ``end`` describe the most similar window, with offsets in code
    points. Ties go to the earliest window. ``benchmark`` must have ``item_id`` and ``text``
    columns. Null items and items shorter than one shingle never match. A document shorter than an
    item is compared with it as a whole.
    """
    profile_udf = make_text_udf(
        partial(_build_item_profiles, width=matching.shingle_words),
        "struct<size: bigint, fingerprint: bigint, bag: array<bigint>, marks: array<bigint>>",
    )
    profiles = benchmark.select("item_id", profile_udf(sanitize_text()).alias("item"))
    items = materialize(profiles.select("item_id", "item.*")).filter(col("size") > 0)
    prefilter = docs.sparkSession.sparkContext.broadcast(_BitmapPrefilter.of(items))
    windows = materialize(
        map_batches(
            docs.select(document_key(), sanitize_text().alias("text")),
            partial(_scan_candidate_windows, screen=prefilter, matching=matching),
            f"key {KEY_TYPE}, start long, end long, size long, fingerprint long, bag array<long>",
        )
    )

    # Deduplicate so that a passage shared by many documents is looked up and verified only once.
    probes = windows.select("size", "fingerprint").distinct()
    neighbours = find_hamming_neighbours(
        probes, items.select("size", "fingerprint"), matching.radius
    )
    passages = windows.select("size", "fingerprint", "bag").distinct()
    item_bags = items.select(
        "item_id",
        "size",
        col("fingerprint").alias("neighbour"),
        col("bag").alias("item_bag"),
    )
    candidates = passages.join(neighbours, ["size", "fingerprint"]).join(
        item_bags, ["size", "neighbour"]
    )
    intersection = array_intersect("bag", "item_bag")
    union = array_union("bag", "item_bag")
    scored = candidates.select(
        "bag",
        "item_id",
        (_total_weight(intersection) / _total_weight(union)).alias("similarity"),
    )
    verified = materialize(scored.filter(col("similarity") >= matching.min_similarity))

    best = min_by(
        struct("similarity", "start", "end"), struct(-col("similarity"), "start")
    )
    matches = (
        windows.join(verified, "bag").groupBy("key", "item_id").agg(best.alias("best"))
    )
    return matches.select("key", "item_id", "best.*")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``similarity`` for each row.

    Uncontaminated rows have similarity 0. Null and empty texts are never flagged, and an empty
    benchmark flags nothing. Duplicate rows get the same result, and duplicate items count once.
    """
    match_stats = (
        find_benchmark_matches(docs, benchmark, matching)
        .groupBy("key")
        .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    return lookup_join(docs.select(document_key()), match_stats, "key").select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, preserving all columns."""
    contaminated_keys = find_benchmark_matches(docs, benchmark, matching).select("key")
    return drop_documents(docs, materialize(contaminated_keys))


def find_hamming_neighbours(
    probes: DataFrame, targets: DataFrame, radius: int
) -> DataFrame:
    """Pair each probe's ``size`` and ``fingerprint`` with every ``neighbour`` within ``radius``.

    Neighbours are fingerprints in ``targets`` with the same size. In any pair within the Hamming
    radius, at least one of the four blocks differs by at most ``radius // 4`` bits. Each target is
    indexed under all block values within that distance, so a probe needs only four exact lookups.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_bits)
    ]
    flip_mask = explode(from_json(lit(str(flip_masks)), "array<bigint>")).alias("flip")
    index = (
        _blocks(targets.distinct())
        .select("*", flip_mask)
        .select(
            "size",
            "block",
            col("value").bitwiseXOR(col("flip")).alias("value"),
            col("fingerprint").alias("neighbour"),
        )
    )
    pairs = _blocks(probes).join(index.hint("merge"), ["size", "block", "value"])
    distance = bit_count(col("fingerprint").bitwiseXOR(col("neighbour")))
    return (
        pairs.filter(distance <= radius)
        .select("size", "fingerprint", "neighbour")
        .distinct()
    )


def _blocks(df: DataFrame) -> DataFrame:
    values = [
        shiftrightunsigned("fingerprint", block * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        for block in range(_BLOCKS)
    ]
    return df.select("*", posexplode(array(*values)).alias("block", "value"))


def _total_weight(bag: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(bag, zero, lambda acc, x: acc + x.bitwiseAND(_WEIGHT_MASK))


class _Shingles:
    """Hashed, weighted shingles for a batch of texts. Text ``t`` starts at offset ``bounds[t]``."""

    def __init__(self, texts: pa.Array, width: int):
        self._words = Words.between_punctuation(texts)
        self._width = width
        terms = [_normalize_word(word) for word in np.asarray(self._words.vocabulary)]
        lengths = np.fromiter(map(len, terms), np.int64, len(terms))
        term_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, terms)), np.uint64
        )
        self._kept = np.flatnonzero(lengths[self._words.codes])
        codes = self._words.codes[self._kept]

        word_offsets = np.searchsorted(self._kept, self._words.bounds)
        counts = np.maximum(np.diff(word_offsets) - width + 1, 0)
        self.bounds = arrays.sizes_to_offsets(counts)
        self._first = arrays.concat_ranges(word_offsets[:-1], counts)
        self.hashes = arrays.mix64(
            arrays.rolling_hashes(term_hashes[codes], width)[self._first]
        )
        cum_weights = arrays.sizes_to_offsets(
            np.minimum(lengths, _MAX_WORD_WEIGHT)[codes]
        )
        self.weights = np.minimum(
            cum_weights[self._first + width] - cum_weights[self._first], _WEIGHT_MASK
        )

    def text_of(self, shingle_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, shingle_indices, "right") - 1

    def clipped(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Clip ``sizes`` so that the windows at ``starts`` do not cross a text boundary."""
        return np.minimum(sizes, self.bounds[self.text_of(starts) + 1] - starts)

    def char_spans(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first = self._first[starts]
        last = self._first[starts + sizes - 1] + self._width - 1
        return self._words.char_spans(self._kept[first], self._kept[last])

    def profiles(self, starts: np.ndarray, sizes: np.ndarray) -> dict:
        """Compute the fingerprint and shingle bag of each window.

        Each occurrence of a repeated shingle is encoded as a distinct element, so the set
        intersection of two bags equals their multiset intersection.
        """
        offsets = arrays.sizes_to_offsets(sizes)
        indices = arrays.concat_ranges(starts, sizes)
        window_ids = arrays.row_indices(offsets)
        indices = indices[np.lexsort((self.hashes[indices], window_ids))]
        hashes = self.hashes[indices].view(np.int64)
        counts = np.diff(arrays.run_offsets(hashes, window_ids))
        salted_hashes = arrays.mix64(
            hashes + arrays.concat_ranges(np.zeros_like(counts), counts)
        )
        elements = salted_hashes.view(np.int64) & ~_WEIGHT_MASK | self.weights[indices]
        return {
            "fingerprint": simhash.window_fingerprints(
                self.hashes, self.weights, starts, sizes
            ),
            "bag": arrays.list_array(offsets, elements),
        }


def _normalize_word(word: str) -> str:
    if word.isascii():
        return word.lower()
    normalized = unicodedata.normalize("NFKC", word).casefold()
    return (
        normalized if normalized.isalnum() else "".join(filter(str.isalnum, normalized))
    )


def _size_salted_hashes(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Salt shingle hashes with item sizes to produce size-specific bitmap keys."""
    return arrays.mix64(hashes.view(np.int64) + sizes)


def _build_item_profiles(texts: pa.Array, width: int) -> pa.StructArray:
    shingles = _Shingles(texts, width)
    sizes = np.diff(shingles.bounds)
    salted_hashes = _size_salted_hashes(shingles.hashes, np.repeat(sizes, sizes))
    bitmap_keys = (
        np.column_stack([shingles.hashes, salted_hashes]).ravel().view(np.int64)
    )
    return arrays.struct_array(
        size=sizes,
        **shingles.profiles(shingles.bounds[:-1], sizes),
        marks=arrays.list_array(2 * shingles.bounds, bitmap_keys),
    )


@dataclass(frozen=True)
class _BitmapPrefilter:
    """Distinct item sizes and a bitmap of the items' unsalted and size-salted shingle hashes."""

    sizes: list[int]
    bitmap: np.ndarray

    @classmethod
    def of(cls, items: DataFrame) -> _BitmapPrefilter:
        sizes, n_shingles = items.agg(collect_set("size"), F.sum("size")).first()
        target_bits = 2 * (n_shingles or 1) * _BITMAP_BITS_PER_KEY
        n_bits = min(1 << target_bits.bit_length(), _MAX_BITMAP_BITS)
        bitmap_keys = items.select(explode("marks").alias("mark"))
        word_index = shiftright(col("mark").bitwiseAND(n_bits - 1), 6).alias("word")
        bits = expr("bit_or(shiftleft(1L, int(mark & 63)))").alias("bits")
        nonzero_words = bitmap_keys.groupBy(word_index).agg(bits).toArrow()
        bitmap = np.zeros(n_bits // 64, np.int64)
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(sorted(sizes), bitmap)

    def windows(
        self, shingles: _Shingles, min_hit_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and item sizes of windows whose weighted hits reach ``min_hit_ratio``."""
        candidates = np.flatnonzero(self._holds(shingles.hashes))
        cum_weights = arrays.sizes_to_offsets(shingles.weights)
        results = [np.zeros((2, 0), np.int64)]
        for size in self.sizes:
            hits = candidates[
                self._holds(_size_salted_hashes(shingles.hashes[candidates], size))
            ]
            text_ids = shingles.text_of(hits)
            text_start = shingles.bounds[text_ids]
            text_end = shingles.bounds[text_ids + 1]
            # Generate each window only from its first hit to avoid duplicates.
            after_prev_hit = np.concatenate([[0], hits + 1])[:-1]
            low = np.maximum.reduce([hits - size + 1, after_prev_hit, text_start])
            high = np.minimum(hits, np.maximum(text_end - size, text_start))
            starts = arrays.concat_ranges(low, np.maximum(high - low + 1, 0))
            bounds = np.stack([starts, starts + shingles.clipped(starts, size)])
            cum_hit_weights = arrays.sizes_to_offsets(shingles.weights[hits])[
                np.searchsorted(hits, bounds)
            ]
            hit_ratio = (
                np.diff(cum_hit_weights, axis=0)[0]
                / np.diff(cum_weights[bounds], axis=0)[0]
            )
            starts = starts[hit_ratio >= min_hit_ratio]
            results.append(np.stack([starts, np.full_like(starts, size)]))
        return tuple(np.hstack(results))

    def _holds(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & (64 * len(self.bitmap) - 1)
        return (self.bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


def _scan_candidate_windows(
    batches: Batches, screen: Broadcast, matching: MatchConfig
) -> Batches:
    for batch in rebatch_by_bytes(batches):
        shingles = _Shingles(batch["text"], matching.shingle_words)
        all_starts, all_sizes = screen.value.windows(shingles, matching.min_similarity)
        for chunk in arrays.slices_by_size(all_sizes, _SHINGLES_PER_CHUNK):
            starts = all_starts[chunk]
            sizes = all_sizes[chunk]
            lengths = shingles.clipped(starts, sizes)
            start, end = shingles.char_spans(starts, lengths)
            keys = batch["key"].take(shingles.text_of(starts))
            span_columns = {"key": keys, "start": start, "end": end, "size": sizes}
            yield pa.record_batch(span_columns | shingles.profiles(starts, lengths))
