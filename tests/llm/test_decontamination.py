"""Tests for benchmark decontamination."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from shelftally.llm import queries
from shelftally.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    contamination_report,
    find_hamming_neighbours,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import make_df, collect_sorted_rows


def make_benchmark(spark, texts):
    return make_df(spark, list(enumerate(texts)), "item_id long, text string")


def make_shingles(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def reference_max_similarity(text, item):
    def total_weight(shingle_counts):
        return sum(
            n * sum(min(len(word), 12) for word in shingle)
            for shingle, n in shingle_counts.items()
        )

    doc_shingles = make_shingles(text)
    item_counts = Counter(make_shingles(item))
    window_size = item_counts.total()
    windows = [
        Counter(doc_shingles[i : i + window_size])
        for i in range(max(len(doc_shingles) - window_size, 0) + 1)
    ]
    return max(
        (
            total_weight(w & item_counts) / total_weight(w | item_counts)
            for w in windows
        ),
        default=0,
    )


def test_matching_ignores_case_and_punctuation(spark):
    item = prose("item", 40, "de")
    chinese_item = prose("item", 8, "zh").replace(" ", "")
    words = item.split()
    contaminated_texts = [
        item,
        f"😀 {prose(1)} {item} {prose(2)}",
        f"{prose(3)} “{'!! '.join(words).upper()}”",
        " ".join([*words[:-1], "changed"]),
        f"{prose(4, 100_000)} {item}",
        f"前面的话{chinese_item}，后面的话",
    ]
    clean_texts = [
        prose(5),
        f"{' '.join(words[:20])} {prose(6)}",
        " ".join(sorted(words)),
        "too short",
    ]
    docs = documents(spark, contaminated_texts + clean_texts + EDGE_CASE_TEXTS)
    benchmark = make_benchmark(spark, [item, chinese_item, None, "", "too short"])
    matches = find_benchmark_matches(docs, benchmark.union(benchmark))
    matches = collect_sorted_rows(matches, "key.doc_id", "item_id", "start", "end")
    assert [row[:2] for row in matches] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
    ]
    assert [
        contaminated_texts[i][matches[i][2] : matches[i][3]] for i in (1, 4, 5)
    ] == [item, item, chinese_item]


def test_matches_document_covering_most_of_an_item(spark):
    item = prose("item", 60)
    words = item.split()
    excerpts = words[:-1], words[2:-2], words[:30], words[30:], words[:5]
    texts = [" ".join(excerpt) for excerpt in excerpts]
    matches = find_benchmark_matches(
        documents(spark, texts).coalesce(1), make_benchmark(spark, [item])
    )
    assert collect_sorted_rows(matches, "key.doc_id", "start", "end", "similarity") == [
        (i, 0, len(texts[i]), pytest.approx(reference_max_similarity(texts[i], item)))
        for i in (0, 1)
    ]


def test_prefilter_recall_against_brute_force(spark):
    rng = random.Random(0)
    items = [prose(i, rng.randint(25, 70)) for i in range(8)] + ["tick tock " * 15]
    texts = []
    for doc_id in range(70):
        words = rng.choice(items).split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(2)
        texts.append(
            f"{prose(-doc_id - 1, 20)} {' '.join(words)} {prose(doc_id + 100, 20)}"
        )
    pairs = product(enumerate(texts), enumerate(items))
    exact_similarities = {
        (d, i): reference_max_similarity(text, item) for (d, text), (i, item) in pairs
    }
    expected = {
        pair: similarity
        for pair, similarity in exact_similarities.items()
        if similarity >= 0.8
    }

    def collect_similarities(config):
        matches = find_benchmark_matches(
            documents(spark, texts), make_benchmark(spark, items), config
        )
        return {
            (d, i): s
            for d, i, s in collect_sorted_rows(
                matches, "key.doc_id", "item_id", "similarity"
            )
        }

    assert collect_similarities(MatchConfig(radius=23)) == pytest.approx(expected)
    assert len(collect_similarities(MatchConfig())) >= 0.95 * len(expected)


@pytest.mark.parametrize("radius", [3, 15])
def test_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(20)]
    probes = {
        target ^ sum(1 << bit for bit in flipped_bits)
        for target in targets
        for n in (radius, radius + 1)
        for flipped_bits in (
            rng.sample(range(64), n),
            [16 * (i % 4) + i // 4 for i in range(n)],
        )
    }

    def make_fingerprint_df(values):
        return make_df(
            spark,
            [(1, value - 2**63) for value in values],
            "size long, fingerprint long",
        )

    expected_pairs = [
        (p, t) for p in probes for t in targets if (p ^ t).bit_count() <= radius
    ]
    neighbours_df = find_hamming_neighbours(
        make_fingerprint_df(probes), make_fingerprint_df(targets), radius
    )
    assert collect_sorted_rows(neighbours_df) == sorted(
        (1, p - 2**63, t - 2**63) for p, t in expected_pairs
    )


def test_empty_benchmark_reports_no_contamination(spark):
    report = contamination_report(
        documents(spark, [prose(1)]), make_benchmark(spark, [])
    )
    assert collect_sorted_rows(report) == [(0, False, 0, 0.0)]


def test_sample_contamination_matches_substring_search(spark, sample_dir, sample_texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    benchmark = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    items = [normalize(row.text) for row in benchmark.collect()]
    normalized_texts = {
        doc_id: normalize(text) for doc_id, text in sample_texts.items()
    }
    expected_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }
    report = collect_by_id(queries.benchmark_contamination(spark, sample_dir))
    assert expected_ids and expected_ids == {
        doc_id for doc_id, row in report.items() if row["contaminated"]
    }
