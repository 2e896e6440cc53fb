"""Tests for substring deduplication."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from shelftally.llm import queries
from shelftally.llm.substrings import remove_repeated_passages, find_repeated_intervals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows


def reference_substring_dedup(texts, width):
    words_by_doc = [split_on_whitespace(text) for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        repeated_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(width)
        }
        yield [word for i, word in enumerate(words) if i not in repeated_positions]


@pytest.mark.parametrize("width", [1, 7])
def test_random_text_dedup_matches_brute_force_across_slices(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abcdé", k=rng.randrange(120))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, prose(1, 100_000), prose(1, 50)]
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts).repartition(20), width)
    )
    for doc_id, expected_words in enumerate(reference_substring_dedup(texts, width)):
        row = actual[doc_id]
        n_words = len(split_on_whitespace(texts[doc_id]))
        assert split_on_whitespace(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            n_words,
            n_words - len(expected_words),
        )


@pytest.mark.parametrize("max_fan_out", [4, 8])
def test_multi_stage_shuffle_matches_direct_shuffle(spark, max_fan_out):
    rng = random.Random(0)
    docs = documents(spark, [" ".join(rng.choices("abcde", k=n)) for n in range(150)])
    expected = collect_sorted_rows(
        find_repeated_intervals(docs, 7), "key.doc_id", "intervals"
    )
    multi_stage_df = find_repeated_intervals(docs.repartition(20), 7, max_fan_out)
    assert (
        expected
        and collect_sorted_rows(multi_stage_df, "key.doc_id", "intervals") == expected
    )


def test_intervals_are_maximal_and_whitespace_is_preserved(spark):
    texts = ["keep\tthis a b c d e f\nand\n\nthis x y z", "a b c", "d e f x y z"]
    texts += ["A b c", "q q q q"]
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts), 3))
    assert actual[0]["intervals"] == [{"start": 2, "end": 8}, {"start": 10, "end": 13}]
    assert [actual[i]["text"] for i in range(5)] == [
        "keep\tthis and\n\nthis ",
        "",
        "",
        "A b c",
        "",
    ]


def test_duplicate_rows_count_as_repeats_and_rows_sharing_an_id_are_not_merged(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (None, "g a b c"),
        (None, "h i j"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), 3)
    expected = [(None, "g "), (None, "h i j"), (1, ""), (1, ""), (1, "d e f")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_sample_dedup_matches_brute_force(spark, sample_dir, sample_texts):
    expected = []
    for (doc_id, text), expected_words in zip(
        sample_texts.items(), reference_substring_dedup(sample_texts.values(), 35)
    ):
        n_words = len(split_on_whitespace(text))
        digest = sha256(" ".join(expected_words).encode()).hexdigest()
        expected.append((doc_id, n_words, n_words - len(expected_words), digest))
    assert collect_sorted_rows(queries.substring_dedup(spark, sample_dir)) == sorted(
        expected
    )
