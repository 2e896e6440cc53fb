"""Tests for secret scanning and redaction. All credentials here are fake."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest

from shelftally.llm import queries
from shelftally.llm.secret_scan import (
    EntropyRules,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import apply_column_function, get_executed_plan

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
RANDOM_KEY = "q7Zp2Lx9Vb4Nk8Rt1Yw6Hs3Jd5Fg0Mc"


def reference_spans(text, with_names=False):
    spans = [
        (match.start(0 if with_names else group), pattern_index, kind, match.end(group))
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(spans)
    ]


def test_pattern_spans_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        " : ",
        "AKIA",
        "QW3RTY78",
        "0a1b2c3d",
        *'=" 😀é\n',
    ]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += ["token=token: abcdefgh", "a" * 23, "a" * 24, "é passwd=hunter22\n" * 5000]
    findings = collect_by_id(scan_secrets(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            s for s in findings[doc_id]["spans"] if s["kind"] != "entropy"
        ] == reference_spans(text)


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = random.Random(1)
    alphabet = "+/_-=" + string.digits + string.ascii_letters
    candidates = [
        "".join(rng.choices(alphabet[:size], k=rng.randint(20, 90)))
        for size in range(1, 68)
    ]
    expected = {
        c: max(entropy(c[i : i + 20]) for i in range(len(c) - 19)) for c in candidates
    }
    assert apply_column_function(
        spark, lambda col: peak_entropy(col, 20), candidates
    ) == pytest.approx(expected)


def test_flags_high_entropy_secrets_and_ignores_benign_strings(spark):
    secrets = [
        RANDOM_KEY,
        "9233A8ECF7C5B09FE5949719B6B82BC4",
        "x" * 200 + RANDOM_KEY + "==",
    ]
    benign_strings = [
        "3f2a9c1e-7b4d-4e8a-9c6f-1d2e3b4a5c6d",
        f"sha256-{RANDOM_KEY}",
        "Donaudampfschifffahrtsgesellschaft",
        "quickBrownFoxJumpsOverLazyDog",
        "/usr/local/share/quick-brown_fox/2024/jumps",
        "com/questions/98765/how-to-parse-json-in-python3",
        "4111111111111111424242",
        "A1" * 30,
    ]
    docs = documents(
        spark, [f"é {candidate} ." for candidate in secrets + benign_strings]
    )
    findings = collect_by_id(scan_secrets(docs))
    expected = [
        [{"kind": "entropy", "start": 2, "end": 2 + len(secret)}] for secret in secrets
    ]
    assert [findings[i]["spans"] for i in sorted(findings)] == expected + [[]] * len(
        benign_strings
    )
    assert (
        collect_by_id(scan_secrets(docs, EntropyRules(allow_list=["^q7Z"])))[0]["spans"]
        == []
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f'😀 token = "{"0f9e8d7c6b5a" * 3}" and {RANDOM_KEY}!',
        RANDOM_KEY,
        "clean",
        "",
        None,
    ]
    redacted = collect_by_id(redact_secrets(documents(spark, texts)))
    expected = ['😀 token = "[SECRET]" and [SECRET]!', "[SECRET]", "clean", "", None]
    assert [redacted[i]["text"] for i in range(5)] == expected


def test_sample_scan_matches_reference_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_texts
):
    findings = queries.secret_findings(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(findings))
    for doc_id, row in collect_by_id(findings).items():
        spans = reference_spans(sample_texts[doc_id], with_names=True)
        serialized_spans = ["{kind}:{start}:{end}".format(**span) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{k}"] == sum(s["kind"] == k for s in spans) for k, *_ in PATTERNS
        )


def test_findings_span_whole_assignment_but_min_length_applies_to_value(
    spark, tmp_path
):
    texts = ["😀 Password = 'hunter22'", f"token={'ab' * 12}", "password = short", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings = collect_by_id(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, expected_spans in enumerate(
        ["assign:2:22", "assign:0:30,hex:6:30", "", ""]
    ):
        assert findings[doc_id]["spans"] == expected_spans
        assert (
            findings[doc_id]["base_sha256"]
            == sha256(expected_spans.encode()).hexdigest()
        )


def test_redacts_many_secrets_and_preserves_special_characters(spark):
    separators = [f"\ufeff😀 é{i}\x00\n" for i in range(20_000)]
    text = "".join(f"{i:032x}{separator}" for i, separator in enumerate(separators))
    redacted = collect_by_id(redact_secrets(documents(spark, [text])))[0]["text"]
    assert redacted.split("[SECRET]") == ["", *separators]
