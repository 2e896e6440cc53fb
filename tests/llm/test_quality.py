"""Tests for the quality rules and their quantile sketch."""

import math
import random
from collections import Counter

import pytest

from shelftally.llm import quantiles, queries
from shelftally.llm.quality import keep_good_documents, quality_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split_on_whitespace,
)
from tests.support import make_df, collect_sorted_rows


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def inject_symbols(text, interval):
    return " ".join(
        word + "#" * (i % interval == 0) for i, word in enumerate(text.split())
    )


def test_counts_match_reference_implementation(spark):
    at_limit = f"a b c d e {prose(1, 40)} a b c d e"
    over_limit = f"a b c d e {prose(1, 39)} a b c d e"
    texts = [
        at_limit,
        over_limit,
        "x\n\nx\n \n \nx\r\nx",
        "la " * 12,
        prose(2, 200_000),
    ]
    texts += EDGE_CASE_TEXTS
    report = collect_by_id(quality_report(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= report[doc_id].items()
    assert [report[i]["base_failed"] for i in (0, 1)] == [False, True]
    assert not any(row["kept"] for row in report.values() if row["base_failed"])


def test_thresholds_are_per_source_with_fallback_for_small_sources(spark):
    news_rows = [(i, prose(i), "en", "news") for i in range(200)]
    code_rows = [
        (1000 + i, inject_symbols(prose(i, lang="de"), 2), "de", "code")
        for i in range(60)
    ]
    symbol_heavy_text = inject_symbols(prose("marked"), 2)
    groups = [
        ("en", "news"),
        ("de", "code"),
        ("de", "rare"),
        ("en", None),
        (None, None),
    ]
    probe_rows = [
        (2000 + i, symbol_heavy_text, *group) for i, group in enumerate(groups)
    ]
    report = collect_by_id(
        quality_report(documents(spark, news_rows + code_rows + probe_rows))
    )
    assert [report[row[0]]["kept"] for row in probe_rows] == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert report[2000]["broken_rules"] == ["symbols"]
    assert all(report[row[0]]["kept"] for row in news_rows + code_rows)


def test_duplicates_do_not_skew_thresholds(spark):
    texts = [prose(i) for i in range(60)] + [inject_symbols(prose("junk"), 1)] * 300
    filtered_df = keep_good_documents(documents(spark, texts))
    assert collect_sorted_rows(filtered_df, "doc_id") == [(i,) for i in range(60)]


def test_sketches_merge_exactly_and_have_bounded_error(spark):
    rng = random.Random(0)
    values = sorted([0.0] * 500 + [rng.lognormvariate(0, 2) for _ in range(4500)])
    values_df = make_df(
        spark, [(i % 7, v) for i, v in enumerate([*values, None])], "part int, v double"
    )
    merged_sketch = quantiles.merge_sketches(
        quantiles.build_sketches(values_df, ["part"], "v"), []
    )
    assert collect_sorted_rows(merged_sketch) == collect_sorted_rows(
        quantiles.build_sketches(values_df, [], "v")
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    estimates = quantiles.estimate_quantiles(merged_sketch, [], probabilities).first()
    assert estimates["n"] == len(values)
    for name, probability in probabilities.items():
        exact_quantile = values[math.ceil(probability * len(values)) - 1]
        assert estimates[name] == pytest.approx(
            exact_quantile, rel=quantiles.RELATIVE_ERROR
        )


def test_sample_report_agrees_with_quality_labels(spark, sample_dir, sample_texts):
    report = collect_by_id(queries.quality_rules(spark, sample_dir))
    assert all(
        reference_counts(text).items() <= report[i].items()
        for i, text in sample_texts.items()
    )
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    labelled_rows = [(row.quality, report[row.doc_id]) for row in labels]
    confusion_matrix = Counter(
        (label, row["kept"]) for label, row in labelled_rows if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
