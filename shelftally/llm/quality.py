"""Document quality rules with adaptive thresholds per language and source.

Metrics are computed once per document and aggregated into quantile sketches by language and source.
Tukey's outer fences are derived from each sketch's quartiles and joined back to flag outliers.
Unlike a percentile cutoff, a fence rejects nothing in a group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    when,
    xxhash64,
)

from shelftally.llm import arrays, quantiles
from shelftally.llm.documents import sanitize_text
from shelftally.llm.tasks import make_text_udf
from shelftally.llm.words import Words
from shelftally.operators.joins import lookup_join
from shelftally.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
    "n_doubled_words",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityRule:
    """A metric, as a SQL expression over ``COUNT_COLUMNS``, and which tails to reject outliers in.

    ``least_spread`` is a floor on the interquartile range. Without it, a single ampersand would
    reject a document from a group in which most documents have none.
    """

    name: str
    measure: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = True


RULES = (
    QualityRule("length", "log2(n_words)", 2.0, rejects_low=True, rejects_high=False),
    QualityRule(
        "word_length", "try_divide(word_chars, n_words)", 1.2, rejects_low=True
    ),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.035),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.15),
    QualityRule("capitals", "try_divide(n_capital_words, n_words)", 0.12),
    QualityRule("letterless_words", "try_divide(n_letterless_words, n_words)", 0.12),
    QualityRule("doubled_words", "try_divide(n_doubled_words, n_words)", 0.08),
)


@dataclass(frozen=True)
class OutlierPolicy:
    """Outlier detection settings. Fences lie ``reach`` interquartile ranges outside the quartiles.

    A group with fewer than ``min_documents`` distinct texts falls back to its language's fences,
    or to the corpus-wide fences if the language is also too small.
    """

    rules: Sequence[QualityRule] = RULES
    reach: float = 3.0
    min_documents: int = 50


def quality_report(
    docs: DataFrame, policy: OutlierPolicy = OutlierPolicy()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``broken_rules`` per row.

    ``base_failed`` flags documents that fail regardless of group: fewer than 10 words, or over 20%
    of words in repeated 5-grams. Null and empty texts have all-zero counts and fail this check. A
    null ``lang`` or ``source`` forms its own group. A metric exactly on a fence passes, and
    duplicate rows get the same result.
    """
    evaluated_df = _evaluate_rules(docs, col("doc_id"), policy)
    return evaluated_df.select(
        col("row").alias("doc_id"),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "broken_rules",
    )


def keep_good_documents(
    docs: DataFrame, policy: OutlierPolicy = OutlierPolicy()
) -> DataFrame:
    """Return the rows that ``quality_report`` marks as ``kept``, with all input columns."""
    return _evaluate_rules(docs, struct("*"), policy).filter("kept").select("row.*")


def text_counts(text: Column) -> Column:
    """Compute the ``COUNT_COLUMNS`` for a text column and return them as a struct."""
    fields = ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    return make_text_udf(_compute_text_counts, f"struct<{fields}>")(text)


def sketch_metrics(
    counts: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule`` over all documents.

    ``counts`` must contain ``lang``, ``source``, ``text_hash`` and the ``COUNT_COLUMNS``. Texts are
    deduplicated within each group so that a heavily duplicated page cannot skew the distribution.
    """
    distinct_df = counts.select(
        "lang", "source", "text_hash", *COUNT_COLUMNS
    ).distinct()
    metrics = [expr(rule.measure).cast("double").alias(rule.name) for rule in rules]
    values_df = distinct_df.unpivot(["lang", "source"], metrics, "rule", "value")
    return quantiles.build_sketches(values_df, ["lang", "source", "rule"], "value")


def adaptive_thresholds(
    sketches: DataFrame, policy: OutlierPolicy = OutlierPolicy()
) -> DataFrame:
    """Compute ``fences``, a map from rule to ``low`` and ``high``, per ``lang`` and ``source``."""
    eligible_fences = when(col("n") >= policy.min_documents, col("fences"))
    language_key = struct("lang").alias("language")
    group_fences_df = _compute_fences(sketches, ["lang", "source"], policy)
    language_fences_df = _compute_fences(sketches, ["lang"], policy).select(
        language_key, eligible_fences.alias("of_language")
    )
    corpus_fences = _compute_fences(sketches, [], policy).select("fences").scalar()
    joined_df = lookup_join(
        group_fences_df.select("*", language_key), language_fences_df, "language"
    )
    fences = coalesce(eligible_fences, col("of_language"), corpus_fences)
    return joined_df.select("lang", "source", fences.alias("fences"))


def _compute_fences(
    sketches: DataFrame, keys: list[str], policy: OutlierPolicy
) -> DataFrame:
    merged_df = quantiles.merge_sketches(sketches, [*keys, "rule"])
    quartiles_df = quantiles.estimate_quantiles(
        merged_df, [*keys, "rule"], {"q1": 0.25, "q3": 0.75}
    )
    min_iqr_by_rule = create_map(
        *(lit(x) for r in policy.rules for x in (r.name, r.least_spread))
    )
    margin = policy.reach * greatest(
        col("q3") - col("q1"), min_iqr_by_rule[col("rule")]
    )
    fence = struct(
        (col("q1") - margin).alias("low"), (col("q3") + margin).alias("high")
    )
    fences = map_from_entries(collect_list(struct("rule", fence)))
    return quartiles_df.groupBy(*keys).agg(
        F.max("n").alias("n"), fences.alias("fences")
    )


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, policy: OutlierPolicy
) -> DataFrame:
    nested_counts_df = docs.select(
        passthrough_col.alias("row"),
        col("lang").cast("string"),
        col("source").cast("string"),
        xxhash64("text").alias("text_hash"),
        text_counts(sanitize_text()).alias("counts"),
    )
    counts_df = materialize(
        nested_counts_df.select("row", "lang", "source", "text_hash", "counts.*")
    )
    sketches_df = materialize(sketch_metrics(counts_df, policy.rules))
    group_key = struct("lang", "source").alias("group")
    thresholds_df = materialize(
        adaptive_thresholds(sketches_df, policy).select(group_key, "fences")
    )

    violations = array_compact(
        array(*(when(_violates_rule(r), r.name) for r in policy.rules))
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    is_valid = ~base_failed & (size(violations) == 0)
    joined_df = counts_df.select("row", group_key, *COUNT_COLUMNS).join(
        thresholds_df, "group", "left"
    )
    return joined_df.withColumns(
        {"base_failed": base_failed, "kept": is_valid, "broken_rules": violations}
    )


def _violates_rule(rule: QualityRule) -> Column:
    value = expr(rule.measure)
    fence = col("fences")[rule.name]
    too_low = value < fence["low"]
    too_high = value > fence["high"]
    return (too_low & lit(rule.rejects_low)) | (too_high & lit(rule.rejects_high))


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.between_spaces(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return arrays.row_sums(np.asarray(vocab_values)[words.codes], words.bounds)

    lengths = pc.utf8_length(words.vocabulary)
    is_all_caps = pc.and_(pc.utf8_is_upper(words.vocabulary), pc.greater(lengths, 1))
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
    symbol_offsets = np.flatnonzero(_IS_SYMBOL[words.data])
    bigram_starts = words.window_starts(2)
    doubled_starts = bigram_starts[
        words.codes[bigram_starts] == words.codes[bigram_starts + 1]
    ]
    n_lines, n_distinct_lines = _count_lines(texts)
    return arrays.struct_array(
        n_words=np.diff(words.bounds),
        word_chars=sum_per_text(lengths),
        n_symbols=np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_capital_words=sum_per_text(is_all_caps),
        n_letterless_words=sum_per_text(pc.invert(has_letter)),
        n_doubled_words=np.diff(np.searchsorted(doubled_starts, words.bounds)),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = np.asarray(pc.binary_length(lines)) > 0
    is_non_blank &= ~np.asarray(pc.ascii_is_space(lines))
    row_indices = np.asarray(lines_per_text.value_parent_indices())[is_non_blank]
    codes = np.asarray(lines.dictionary_encode().indices)[is_non_blank]
    _, first_indices = np.unique(row_indices << 32 | codes, return_index=True)
    n_texts = len(texts)
    return np.bincount(row_indices, minlength=n_texts), np.bincount(
        row_indices[first_indices], minlength=n_texts
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text.

    Candidates are found by rolling hash, then compared word by word to rule out collisions.
    """
    starts = words.window_starts(REPEAT_WINDOW)
    row_word_keys = arrays.row_indices(words.bounds) << 32 | words.codes
    hashes = arrays.rolling_hashes(arrays.mix64(row_word_keys), REPEAT_WINDOW)
    starts = starts[arrays.duplicate_indices(hashes[starts])]
    starts = starts[
        arrays.duplicate_indices(
            *(row_word_keys[starts + i] for i in range(REPEAT_WINDOW))
        )
    ]
    newly_covered = np.minimum(np.diff(starts, append=len(words)), REPEAT_WINDOW)
    return arrays.row_sums(newly_covered, np.searchsorted(starts, words.bounds))
