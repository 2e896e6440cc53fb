"""Tests for sequence length bucketing and batch packing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from shelftally.llm.packing import optimal_boundaries, pack_batches
from tests.support import configured, make_df, collect_sorted_rows


def total_padding(histogram, boundaries):
    return sum(
        n * (min(x for x in boundaries if x >= length) - length)
        for length, n in histogram.items()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11
    ),
    n_buckets=st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, [*c, max_length]) for c in candidates
    )


def test_packs_every_token_once_within_batch_budget(spark):
    rng = random.Random(0)
    rows = [(i, int(rng.lognormvariate(3, 1))) for i in range(600)] + [(900, 17)] * 300
    rows += [
        (None, 5),
        (None, 5),
        (901, None),
        (902, 0),
        (903, 64),
        (904, 65),
        (905, 10_000),
    ]
    lengths_df = make_df(spark, rows, "doc_id long, n_tokens long")
    packed_df = pack_batches(lengths_df, max_length=64, n_buckets=4, batch_tokens=256)

    actual_counts = Counter()
    expected_counts = Counter()
    batches = defaultdict(list)
    for doc_id, n_tokens in rows:
        expected_counts[doc_id] += n_tokens or 0
    for row in packed_df.collect():
        actual_counts[row.doc_id] += row.n_tokens
        batches[row.batch_id].append(row)
    assert dict(actual_counts) == dict(expected_counts)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch in batches.values():
        [padded_length] = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert (
            max(row.n_tokens for row in batch) <= padded_length
            and padded_length * len(batch) <= 256
        )
        partial_batch_counts[padded_length] += len(batch) < 256 // padded_length
    histogram = Counter(
        max(row.n_tokens, 1) for batch in batches.values() for row in batch
    )
    assert (
        sorted(partial_batch_counts) == optimal_boundaries(histogram, 4)
        and max(partial_batch_counts.values()) <= 1
    )

    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(
            pack_batches(lengths_df.repartition(5), 64, 4, 256)
        ) == collect_sorted_rows(packed_df)
