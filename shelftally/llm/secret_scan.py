"""Detect and redact credentials using only built-in Spark expressions, without a shuffle.

Regex patterns detect secrets with a known format. Any other long run of key-like characters is a
candidate, scored with a sliding window whose character counts and Shannon entropy are updated
incrementally. A candidate is a secret if any window reaches the entropy threshold for its
character class, unless it matches the allow-list.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    char,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shelftally.llm.documents import sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_RUN_PATTERN = "[0-9a-f]{24,}"
_KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
_FIRST_CODE, _LAST_CODE = ord("+"), ord("z")
_MAX_WINDOW = 255
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class EntropyRules:
    """Rules for classifying runs of at least ``window`` key-like characters as secrets.

    A candidate uses the first entry in ``classes`` whose pattern fully matches it, and must reach
    that entropy threshold (bits per character) in at least one window. It is ignored if it matches
    no class or contains a match for an ``allow_list`` pattern. The allow-list does not apply to
    pattern-based secrets.
    """

    window: int = 20
    classes: Sequence[tuple[str, float]] = (
        ("[0-9_/+-]+", 3.3),
        ("[0-9a-fA-F]+", 2.9),
        ("[A-Za-z_/-]+", 3.9),
        ("[A-Z0-9=]+|[a-z0-9]+", 3.6),
        (".+", 3.8),
    )
    allow_list: Sequence[str] = (
        r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        r"^sha(1|256|384|512)-",
        r"(?i)example|placeholder|changeme|abcdefgh|01234567|12345678",
        # A single word, words in camel case, and paths or names made of words and numbers.
        r"^([A-Z]?[a-z]+|[A-Z]+)$",
        r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++$",
        r"^[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9])[0-9]*+(?:[/_+-]++|$))++$",
    )


def scan_secrets(
    docs: DataFrame, rules: EntropyRules = EntropyRules(), with_names: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` from ``find_secret_spans``.

    Null or empty text has no spans.
    """
    return docs.select(
        "doc_id", find_secret_spans(sanitize_text(), rules, with_names).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: EntropyRules = EntropyRules(), placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping or adjacent secrets share one placeholder. Null or secret-free text is unchanged.
    """
    text = col("text").cast("string")

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, _replace_spans(sanitize_text(), spans, placeholder)
        ).otherwise(text)

    return docs.withColumn(
        "text", _let(find_secret_spans(sanitize_text(), rules), redact)
    )


def find_secret_spans(
    text: Column, rules: EntropyRules = EntropyRules(), with_names: bool = False
) -> Column:
    """Return the secrets in ``text`` as ``(kind, start, end)``, in code points, end exclusive.

    Spans are sorted by start, then in ``KINDS`` order; spans of the same kind do not overlap.
    ``assign`` is a value of six or more characters assigned to a name such as ``password``,
    ``access`` is an access key id, and ``hex`` is a run of 24 or more lowercase hex digits.
    ``entropy`` is any other high-entropy run, reported in full so that no part of a key survives
    redaction. With ``with_names``, an ``assign`` span covers the whole assignment, from the name to
    the end of the value.
    """

    def meets_min_length(value: Column) -> Column:
        return length(value) >= _MIN_ASSIGNED_LENGTH

    def find_spans(text: Column) -> Column:
        pattern_spans = concat(
            _find_pattern_spans(
                text,
                "assign",
                _ASSIGNMENT_PATTERN,
                2,
                meets_min_length,
                whole_match=with_names,
            ),
            _find_pattern_spans(text, "access", _ACCESS_KEY_PATTERN),
            _find_pattern_spans(text, "hex", _HEX_RUN_PATTERN),
        )
        candidate_pattern = f"(?<!{_KEY_CHARACTER_PATTERN}){_KEY_CHARACTER_PATTERN}{{{rules.window},}}={{0,2}}"
        entropy_spans = _find_pattern_spans(
            text,
            "entropy",
            candidate_pattern,
            0,
            lambda candidate: _is_high_entropy(candidate, rules),
        )
        return _let(
            sort_array(concat(pattern_spans, entropy_spans)),
            _drop_covered_entropy_spans,
        )

    def with_kind_name(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(_let(text, find_spans), with_kind_name)


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return a key-like string's maximum entropy (bits per character) over ``window`` characters.

    A window's entropy is ``log2(window) - mass / window``, where ``mass`` sums ``n * log2(n)`` over
    its character counts. Each step updates two counts and adjusts the mass by two precomputed
    deltas. Counts are stored as the characters of a string, which Spark updates far faster than an
    array.
    """
    if not 0 < window <= _MAX_WINDOW:
        raise ValueError(f"A window has between 1 and {_MAX_WINDOW} characters.")
    masses = [n * math.log2(max(n, 1)) for n in range(window + 2)]
    mass_deltas = lit([curr - prev for prev, curr in zip(masses, masses[1:])])

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = acc["counts"]
        removed_mass = when(
            outgoing >= 0, mass_deltas[_get_count(counts, outgoing) - 1]
        ).otherwise(0.0)

        def add_incoming(remaining_counts: Column) -> Column:
            mass = acc["mass"] + (
                mass_deltas[_get_count(remaining_counts, incoming)] - removed_mass
            )
            min_mass = least(acc["least"], when(step["is_full"], mass))
            return make_state(
                _update_count(remaining_counts, incoming, 1), mass, min_mass
            )

        return _let(
            when(outgoing >= 0, _update_count(counts, outgoing, -1)).otherwise(counts),
            add_incoming,
        )

    def compute_min_mass(codes: Column) -> Column:
        steps = transform(
            codes,
            lambda code, i: struct(
                code.alias("enters"),
                coalesce(get(codes, i - window), lit(-1)).alias("leaves"),
                (i >= window - 1).alias("is_full"),
            ),
        )
        zero_counts = repeat(char(lit(0)), _LAST_CODE - _FIRST_CODE + 1)
        initial_state = make_state(zero_counts, lit(0.0), lit(None).cast("double"))
        return aggregate(steps, initial_state, slide_window, lambda acc: acc["least"])

    codes = transform(
        split(candidate, ""), lambda character: F.ascii(character) - _FIRST_CODE
    )
    return math.log2(window) - _let(codes, compute_min_mass) / window


def _get_count(counts: Column, code: Column) -> Column:
    return F.ascii(substring(counts, code + 1, 1))


def _update_count(counts: Column, code: Column, delta: int) -> Column:
    return overlay(counts, char(_get_count(counts, code) + delta), code + 1, 1)


def _is_high_entropy(candidate: Column, rules: EntropyRules) -> Column:
    is_allowed = lit(False)
    for pattern in rules.allow_list:
        is_allowed |= candidate.rlike(pattern)
    threshold = coalesce(
        *(
            when(candidate.rlike(f"^(?:{class_pattern})$"), bits)
            for class_pattern, bits in rules.classes
        )
    )
    return ~is_allowed & (peak_entropy(candidate, rules.window) >= threshold)


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int = 0,
    predicate: Callable[[Column], Column] = lambda _: lit(True),
    whole_match: bool = False,
) -> Column:
    """Return the spans in ``text`` of the values captured by ``group`` that satisfy ``predicate``.

    The group must be at the end of ``pattern``. With ``whole_match``, a span covers the full match.
    Spark returns matches without their positions, so end offsets are computed as a cumulative sum
    of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        value = regexp_extract(match, pattern, group) if group else match
        start = (end - length(match if whole_match else value)).alias("start")
        span = struct(start, lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return when(predicate(value), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(
            zip_with(matches, _prefix_scan(segment_lengths, operator.add), build_span)
        )
        return when(size(matches) > 0, spans).otherwise(F.array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _drop_covered_entropy_spans(spans: Column) -> Column:
    """Drop entropy spans contained in a pattern-based span. ``spans`` must be sorted."""

    def drop_covered(max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            is_covered = coalesce(get(max_ends, i - 1), lit(0)) >= span["end"]
            return (span["kind"] != KINDS.index("entropy")) | ~is_covered

        return F.filter(spans, should_keep)

    return when(size(spans) > 1, _let(_running_max_end(spans), drop_covered)).otherwise(
        spans
    )


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace the sorted ``spans`` in ``text`` with ``placeholder``.

    The text is sliced as fixed-width UTF-32 to avoid scanning from the start for each offset.
    """

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any in the segment.
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            starts_group = (i == 0) | (span["start"] > prev_end)
            return when(
                starts_group,
                concat(slice_text(prev_end, span["start"]), lit(placeholder)),
            )

        suffix = text.substr(element_at(max_ends, -1) + 1, length(text))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    encoded = encode(text, "UTF-32")
    return _let(
        encoded,
        lambda utf32: _let(
            _running_max_end(spans), lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the sorted spans' end offsets."""
    return _prefix_scan(transform(spans, lambda span: span["end"]), greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of a non-empty array of non-negative numbers.

    Each pass doubles the range that an element covers, so the scan takes O(n log n) steps.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, scan_step
        )

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(F.array(value), body)[0]
