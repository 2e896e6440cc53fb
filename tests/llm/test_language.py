"""Tests for language identification."""

from itertools import pairwise, product

import numpy as np
import pytest

from shelftally.llm import queries
from shelftally.llm.arrays import sizes_to_offsets
from shelftally.llm.language import LanguageModel, identify_languages
from shelftally.llm.viterbi import viterbi_decode
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import collect_sorted_rows

LANGUAGES = ["de", "en", "es", "ru", "uk", "zh"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(i, 300, lang), lang) for lang in LANGUAGES for i in range(5)]
    rows += [
        (90, prose(90, 300, "de"), None),
        (91, None, "en"),
        (92, "123 !", "digits"),
    ]
    return LanguageModel.fit(documents(spark, rows))


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets(rng.integers(7, size=40))
    scores = rng.integers(-6, 1, size=(3, offsets[-1])).astype(np.float32)
    labels = viterbi_decode(scores, offsets, 2.0)
    for start, stop in pairwise(offsets):

        def score_path(path):
            emission_score = sum(
                scores[label, start + i] for i, label in enumerate(path)
            )
            return emission_score - 2 * sum(a != b for a, b in pairwise(path))

        assert score_path(labels[start:stop]) == max(
            map(score_path, product(range(3), repeat=stop - start))
        )


def test_segments_mixed_text_into_language_spans(spark, model):
    segments = [
        (lang, prose("mixed", n, lang))
        for lang, n in [("en", 30), ("de", 90), ("uk", 20)]
    ]
    segments += [("zh", "我在中国"), ("es", prose("mixed", 25, "es"))]
    mixed_text = "😀 " + " — 42 ".join(text for _, text in segments)
    loanword_text = f"{prose(7)} schungkeit {prose(8)}"
    predictions = collect_by_id(
        identify_languages(documents(spark, [mixed_text, loanword_text]), model)
    )
    assert [
        (s["lang"], mixed_text[s["start"] : s["end"]]) for s in predictions[0]["spans"]
    ] == segments
    assert predictions[0]["lang_pred"] == "de" and 0.4 < predictions[0]["score"] < 0.7
    assert predictions[1]["spans"] == [
        {"start": 0, "end": len(loanword_text), "lang": "en"}
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = ["αβγ δεζ", prose(1, 50_000, "ru"), *EDGE_CASE_TEXTS]
    predictions = collect_by_id(identify_languages(documents(spark, texts), model))
    assert model.languages == LANGUAGES
    assert (predictions[0]["lang_pred"], predictions[0]["score"]) == (
        "de",
        pytest.approx(1 / 6),
    )
    assert predictions[1]["lang_pred"] == "ru"
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert predictions[doc_id]["lang_pred"] in (
            LANGUAGES if has_letter else ["und"]
        )
        assert 0 <= predictions[doc_id]["score"] <= has_letter


def test_model_fit_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some words", None)])
    assert collect_sorted_rows(identify_languages(docs, LanguageModel.fit(docs))) == [
        (1, "und", 0.0, [])
    ]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(
            documents(spark, [(1, "a", lang) for lang in "xyz"]), max_languages=2
        )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    ground_truth = collect_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    held_out = queries.language_id(spark, sample_dir).filter("held_out").collect()
    assert 0.2 < len(held_out) / len(ground_truth) < 0.3
    assert (
        np.mean([row.lang_pred == ground_truth[row.doc_id]["lang"] for row in held_out])
        > 0.97
    )
