"""Language identification for whole texts and for spans within mixed-language texts.

Each word's script determines its candidate languages, which are scored with naive Bayes over
character n-grams. Viterbi decoding then labels the words of a text, applying a penalty for each
language switch.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, lit, struct

from shelftally.llm import arrays
from shelftally.llm.documents import sanitize_text
from shelftally.llm.tasks import Batches, map_batches, make_text_udf, rebatch_by_bytes
from shelftally.llm.viterbi import viterbi_decode
from shelftally.llm.words import Words

UNDETERMINED = "und"

# The main Unicode blocks of each script. Letters from all other blocks share a catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_NO_LETTER, _OTHER_SCRIPT = 0, 1
_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 17
# Slot 0 is reserved for missing n-grams and does not contribute to the score.
_N_SLOTS = (1 << _SLOT_BITS) + 1
_SMOOTHING = 0.01
# Cap the penalty that one word (e.g. a name or loanword) can give a language that uses its script.
_MAX_WORD_EVIDENCE = 8.0
_EXCLUDED_SCORE = -1e6
_SCORES_PER_CHUNK = 1 << 24

_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<start: bigint, end: bigint, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and script usage for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, min_script_share: float = 0.02, max_languages: int = 256
    ) -> LanguageModel:
        """Train on the full ``text`` of every row with a non-null ``lang``.

        A language uses a script if at least ``min_script_share`` of its letters belong to it.
        Languages whose texts contain no letters are skipped. The model takes about 0.5 MB per
        language, regardless of corpus size. Raises ``ValueError`` if there are more than
        ``max_languages`` labels.
        """
        labelled = docs.filter(col("lang").isNotNull())
        texts = labelled.select(
            col("lang").cast("string"), sanitize_text().alias("text")
        )
        partial_counts = map_batches(
            texts, _count_features, "lang string, feature long, n double"
        )
        features = partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        entry = struct(col("feature").cast("int"), col("n").cast("float"))
        per_language = features.groupBy("lang").agg(
            collect_list(entry).alias("features")
        )
        table = per_language.orderBy("lang").limit(max_languages + 1).toArrow()
        if len(table) > max_languages:
            raise ValueError(f"The lang column has more than {max_languages} values.")

        languages = table["lang"].to_pylist()
        counts = np.zeros((len(languages), _N_SLOTS + _N_SCRIPTS), np.float32)
        for row, entries in zip(counts, table["features"]):
            feature_ids, n = map(np.asarray, entries.values.flatten())
            row[feature_ids] = n
        ngram_counts, script_counts = np.split(counts, [_N_SLOTS], axis=1)
        frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
        log_probabilities = np.log(
            (1 - _SMOOTHING) * frequencies + _SMOOTHING / _N_SLOTS
        )
        log_probabilities[:, 0] = 0
        uses_script = script_counts >= min_script_share * script_counts.sum(
            axis=1, keepdims=True
        )
        return cls(languages, log_probabilities, uses_script)

    def predict(self, text: Column, switch_penalty: float = 12.0) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``spans`` (``start``, ``end``, ``lang``).

        ``lang_pred`` is the language assigned to the most letters, with ties broken alphabetically.
        ``score`` is the fraction of letters assigned to it times its posterior probability on those
        letters. Span offsets are in code points, with exclusive ends. Words in a script that no
        language uses score equally for all languages. If the text has no letters or the model has
        no languages, the result is ``und`` with score 0 and no spans.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            n_scores = np.asarray(pc.binary_length(texts), np.int64) * len(
                model.languages
            )
            chunks = arrays.slices_by_size(n_scores, _SCORES_PER_CHUNK)
            return pa.concat_arrays(
                [model._label(texts[chunk], switch_penalty) for chunk in chunks]
            )

        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_PREDICTION_TYPE)
        return make_text_udf(predict_batch, _PREDICTION_TYPE)(coalesce(text, lit("")))

    def _label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        words = Words.between_punctuation(texts)
        ngrams = _CharNgrams(words.vocabulary)
        word_indices = np.flatnonzero(ngrams.n_letters[words.codes])
        codes = words.codes[word_indices]
        offsets = np.searchsorted(word_indices, words.bounds)
        scores = self._word_scores(ngrams).take(codes, axis=1)
        labels = viterbi_decode(scores, offsets, switch_penalty)

        span_offsets = arrays.run_offsets(labels, arrays.row_indices(offsets))
        first = span_offsets[:-1]
        last = span_offsets[1:] - 1
        text_ids = words.text_of(word_indices[first])
        span_labels = labels[first]
        letter_counts, text_scores = np.zeros((2, len(texts), len(self.languages)))
        np.add.at(
            letter_counts,
            (text_ids, span_labels),
            arrays.row_sums(ngrams.n_letters[codes], span_offsets),
        )
        top_labels = letter_counts.argmax(axis=1)
        has_top_label = span_labels == top_labels[text_ids]
        np.add.at(
            text_scores,
            text_ids[has_top_label],
            np.add.reduceat(scores, first, axis=1).T[has_top_label],
        )
        odds = np.exp(text_scores - text_scores.max(axis=1, keepdims=True))
        posterior = odds[np.arange(len(texts)), top_labels] / odds.sum(axis=1)

        names = pa.array([*self.languages, UNDETERMINED])
        start, end = words.char_spans(word_indices[first], word_indices[last])
        spans = arrays.struct_array(start=start, end=end, lang=names.take(span_labels))
        return arrays.struct_array(
            lang_pred=names.take(
                np.where(letter_counts.any(axis=1), top_labels, len(self.languages))
            ),
            score=posterior
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1),
            spans=arrays.list_array(np.searchsorted(first, offsets), spans),
        )

    def _word_scores(self, ngrams: _CharNgrams) -> np.ndarray:
        """Return log-likelihoods per language and word, relative to the word's best candidate."""
        candidates = self.uses_script[:, ngrams.scripts]
        scores = np.full(candidates.shape, _EXCLUDED_SCORE, np.float32)
        for language in np.flatnonzero(candidates.any(axis=1)):
            char_scores = (
                self.log_probabilities[language].take(ngrams.slots).sum(axis=0)
            )
            # Normalize because each character is counted once per n-gram length.
            scores[language] = (
                np.add.reduceat(char_scores, ngrams.starts) / _MAX_NGRAM_LENGTH
            )
        best = scores.max(axis=0, where=candidates, initial=-np.inf)
        margins = np.maximum(scores - best, -_MAX_WORD_EVIDENCE)
        return np.where(
            candidates, margins, np.float32(_EXCLUDED_SCORE) * candidates.any(axis=0)
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id`` and the ``model.predict`` fields for each row. Null text yields ``und``."""
    prediction = model.predict(sanitize_text(), switch_penalty).alias("predicted")
    return docs.select("doc_id", prediction).select("doc_id", "predicted.*")


class _CharNgrams:
    """Hashed character n-grams of lowercased words, each padded with a trailing space.

    ``slots[n]`` holds the hash of the ``n + 1`` characters ending at each position. An n-gram may
    include the space before its word, but never extends into the previous word.
    """

    def __init__(self, words: pa.Array):
        lowercased = pc.utf8_lower(words)
        joined = " ".join([*np.asarray(lowercased), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.sizes = np.asarray(pc.utf8_length(lowercased)) + 1
        offsets = arrays.sizes_to_offsets(self.sizes)
        self.starts = offsets[:-1]
        self.character_scripts = _script_table()[code_points]
        self.n_letters = arrays.row_sums(self.character_scripts != _NO_LETTER, offsets)
        self.scripts = np.maximum.reduceat(self.character_scripts, self.starts)

        padded = np.concatenate(
            [np.full(_MAX_NGRAM_LENGTH, ord(" "), np.uint32), code_points]
        )
        pos_in_word = arrays.concat_ranges(np.zeros_like(self.starts), self.sizes)
        hashes = np.ones(len(code_points), np.uint32)
        self.slots = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), np.intp)
        for lag in range(_MAX_NGRAM_LENGTH):
            shifted = padded[_MAX_NGRAM_LENGTH - lag : len(padded) - lag]
            hashes = (hashes ^ (hashes >> 15) ^ shifted) * np.uint32(0x9E3779B1)
            self.slots[lag] = ((hashes >> (32 - _SLOT_BITS)) + 1) * (
                pos_in_word + 1 >= lag
            )

    def feature_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return n-gram slot counts followed by script counts, ignoring words with no letters."""
        weights = np.repeat(word_counts * (self.n_letters > 0), self.sizes).astype(
            float
        )
        ngram_counts = sum(
            np.bincount(slots, weights, _N_SLOTS) for slots in self.slots
        )
        script_counts = np.bincount(self.character_scripts, weights, _N_SCRIPTS)
        ngram_counts[0] = script_counts[_NO_LETTER] = 0
        return np.concatenate([ngram_counts, script_counts])


@cache
def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    table = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in blocks:
            table[first : last + 1] = script
    table[~np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        _NO_LETTER
    )
    return table


def _count_features(batches: Batches) -> Batches:
    totals = defaultdict(int)
    for batch in rebatch_by_bytes(batches):
        for lang in batch["lang"].unique():
            words = Words.between_punctuation(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            counts = _CharNgrams(words.vocabulary).feature_counts(
                np.bincount(words.codes)
            )
            totals[lang.as_py()] += counts.astype(float)
    for lang, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        langs = pa.repeat(lang, len(feature_ids))
        yield pa.record_batch(
            {"lang": langs, "feature": feature_ids, "n": counts[feature_ids]}
        )
