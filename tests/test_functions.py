"""Tests for column expressions on individual values. The malformed values are synthetic."""

from datetime import datetime

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelftally.functions import categories, json_text, keys, parsing, payloads
from shelftally.functions.measures import counter_increment
from tests.support import apply_column_function, make_df


def assert_column_results(spark, column_fn, cases, data_type="string"):
    assert apply_column_function(spark, column_fn, list(cases), data_type) == cases


def test_clean_text_strips_unicode_spaces_except_non_breaking(spark):
    cases = {
        "  a b ": "a b",
        "\ta\r\n": "a",
        "\u3000é\u2003": "é",
        "\xa0a\u202f": "\xa0a\u202f",
    }
    assert_column_results(
        spark,
        parsing.clean_text,
        cases | {" \t ": None, "": None, None: None, "\x00": "\x00"},
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(parsing.WHITESPACE + "a~!é\xa0\x85\u2007😀", max_size=5), min_size=40
    )
)
def test_clean_text_matches_python_strip(spark, texts):
    assert_column_results(
        spark,
        parsing.clean_text,
        {t: t.strip(parsing.WHITESPACE) or None for t in texts},
    )


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    valid = {"1200": 1200, "+7": 7, "\u3000-5\n": -5, "007": 7, "2147483647": 2**31 - 1}
    invalid = ["12.0", "1e3", "1,250", "abc", "٣", "2147483648", "+", "1\x85", "", None]
    assert_column_results(
        spark, lambda c: parsing.parse_integer(c, "int"), valid | dict.fromkeys(invalid)
    )


def test_parse_decimal_accepts_only_finite_numbers(spark):
    valid = {"4.5": 4.5, " 4 ": 4.0, "-.5": -0.5, "1e2": 100.0}
    invalid = ["nan", "Infinity", "1e999", "4,5", "1d", "0x10", "5%", None]
    assert_column_results(spark, parsing.parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_flag_treats_only_true_and_one_as_true(spark):
    cases = {
        "True": True,
        " 1 ": True,
        "1.0": False,
        "yes": False,
        "t": False,
        "true1": False,
    }
    assert_column_results(spark, parsing.parse_flag, cases)


def test_parse_snapshot_time_requires_complete_valid_date(spark):
    valid = {
        "20260605": datetime(2026, 6, 5),
        " 20260308\t": datetime(2026, 3, 8),
        "20240229": datetime(2024, 2, 29),
        "2026-06-05": datetime(2026, 6, 5),
        "2026-03-08 00:03:04.25": datetime(2026, 3, 8, 0, 3, 4, 250_000),
    }
    out_of_range = ["20261345", "20260229", "00000101"]
    invalid = [*out_of_range, "+2026065", "2026", "202606", "2026-6-5", None]
    assert_column_results(
        spark, parsing.parse_snapshot_time, valid | dict.fromkeys(invalid)
    )


def test_nearest_long_rounds_half_away_from_zero(spark):
    cases = {
        42.0: 42,
        2.5: 3,
        -2.5: -3,
        2.4: 2,
        2.0**63: None,
        float("inf"): None,
        None: None,
    }
    assert_column_results(spark, parsing.nearest_long, cases, "double")


def test_sold_counter(spark):
    cases = {
        "{'text': 'sold 99', 'value': 12}": 12,
        '{"value":13}': 13,
        "{'value': None, 'x': {'value': 14}}": 14,
        " 34 ": 34,
    }
    invalid = ["{}", "{'value': 3000000000}", "{'value': -1}", "{'old_value': 5}", None]
    assert_column_results(spark, payloads.sold_counter, cases | dict.fromkeys(invalid))


def test_extract_text_value_matches_exact_key_and_preserves_value(spark):
    cases = {
        "{'x': {'origin': 'VN'}}": "VN",
        "{'ship_origin': 'no', \"origin\":\" L'Or\"}": " L'Or",
        "{'origin': '', 'y': {'origin': 'second'}}": "second",
        "{'pad': '" + "x" * 100_000 + "', 'origin': 'far'}": "far",
        "{'Origin': 'no', 'origin': None}": None,
    }
    assert_column_results(
        spark, lambda c: payloads.extract_text_value(c, "origin"), cases
    )


def test_extract_badge_text_returns_text_after_matching_code(spark):
    cases = {
        "[{'code': 'brand_name', 'icon': None, 'text': 'Acme'}]": "Acme",
        "[{'code': 'brand_name', 'text': \"L'Or\"}, {'code': 'x', 'text': 'Fast'}]": "L'Or",
        "[{'code': 'x', 'text': 'Fast'}, {'code': 'brand_name'}]": None,
    }
    assert_column_results(
        spark, lambda c: payloads.extract_badge_text(c, "brand_name"), cases
    )


def test_text_hash_is_standard_xxh64(spark):
    texts = ["é" * (length // 3) + "x" * length for length in range(80)]
    digests = (
        int.from_bytes(xxhash.xxh64(text.encode()).digest(), signed=True)
        for text in texts
    )
    assert_column_results(spark, keys.text_hash, dict(zip(texts, digests)))


def test_synthetic_brand_ids_ignore_case(spark):
    cases = {"ACME": -254649356, "acme": -254649356, "Nhã Nam": -1420509135, None: -1}
    assert_column_results(
        spark, lambda name: keys.brand_key(lit(None).cast("long"), name), cases
    )


def test_snapshot_key_formats_timestamp_with_six_fractional_digits(spark):
    timestamps = [datetime(2026, 6, 5), datetime(2026, 3, 8, 0, 30, 0, 250_000)]
    df = make_df(
        spark,
        [(101, t) for t in timestamps],
        "product_id long, extracted_at timestamp_ntz",
    )
    expected_digest = xxhash.xxh64(b"1012026-03-08 00:30:00.250000").digest()
    snapshot_keys = [row[0] for row in df.select(keys.snapshot_key()).collect()]
    assert snapshot_keys == [
        9169385471014806584,
        int.from_bytes(expected_digest, signed=True),
    ]


def test_path_levels(spark):
    cases = {"1/2/3/4/5": list("1234"), "1/2": ["1", "2"], "1//": ["1", "", ""]}
    assert_column_results(spark, categories.path_levels, cases)


def test_counter_increment_is_never_negative_or_null(spark):
    cases = {4: 6, 10: 0, 11: 0, None: 0, -(2**31): 0}
    assert_column_results(
        spark, lambda previous: counter_increment(lit(10), previous), cases, "int"
    )


def test_surrogate_pairs_are_unescaped_only_in_nested_json(spark):
    surrogate_pair = "\\uD83D\\uDE00"
    other_escapes = r"\"q\" \n \\uD83D"
    cases = {
        f'["{surrogate_pair} {other_escapes}"]': f'["😀 {other_escapes}"]',
        f"plain {surrogate_pair}": f"plain {surrogate_pair}",
        None: None,
    }
    assert_column_results(spark, json_text.unescape_wide_characters, cases)


def test_blank_strings_preserves_keys(spark):
    cases = {r'{"a\":": "x\"", "b" : ["y:", 1]}': r'{"a\":": "", "b" : ["", 1]}'}
    assert_column_results(spark, json_text.blank_strings, cases)
