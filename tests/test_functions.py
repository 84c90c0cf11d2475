"""Edge case tests for column expressions."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, explode, lit

from trackloom.functions import dates, durations, links, numbers, text
from trackloom.functions.bands import band_label
from trackloom.functions.documents import is_well_formed, parse_document, parse_variant


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``x``, mapping inputs to results."""

    def evaluate_expression(expression, data_type, inputs):
        input_col = explode(lit(list(inputs)).cast(f"array<{data_type}>")).alias("x")
        return dict(spark.range(1).select(input_col).select("x", expression).collect())

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_results(expression, data_type, expected):
        assert evaluate(expression, data_type, expected) == expected

    return assert_results


def test_ratios_round_half_up(check):
    check(
        numbers.rounded_ratio(col("x"), 40, 2),
        "long",
        {41: 1.03, 43: 1.08, 0: 0, None: None},
    )
    check(numbers.percentage(lit(1), col("x")), "long", {16: 6.3, 3: 33.3, 0: None})


def test_ratios_do_not_overflow(check):
    check(numbers.rounded_ratio(col("x"), 8 * 10**18, 2), "long", {9 * 10**18: 1.13})


def test_round_half_up_tolerates_floating_point_error(check):
    check(
        numbers.round_half_up(col("x"), 1),
        "double",
        {0.34999999999999992: 0.4, 0.3499: 0.3},
    )


def test_duration_formatting_truncates_and_does_not_wrap_at_24_hours(check):
    expected = {
        0: "0:00",
        59_999: "0:59",
        3_600_000: "1:00:00",
        90_123_999: "25:02:03",
        None: None,
    }
    check(durations.format_duration(col("x")), "long", expected)
    check(
        durations.format_hours_minutes(col("x")),
        "long",
        {468_239_999: "130h 3m", None: None},
    )


def test_release_year_requires_four_ascii_digits(check):
    invalid_years = dict.fromkeys(
        ["0000-01", "199", "+199", " 199", "19??", "١٩٩٠", "", None]
    )
    check(
        dates.release_year("x"), "string", {"1990": 1990, "0007x": 7, **invalid_years}
    )


def test_service_timestamps_parse_as_utc_regardless_of_session_timezone(check):
    expected = {
        "2021-03-14T02:30:00Z": "2021-03-14 02:30:00",
        "2021-02-30T00:00:00Z": None,
        "2021": None,
        "now": None,
    }
    check(dates.parse_service_timestamp(col("x")).cast("string"), "string", expected)


def test_timestamp_literal_converts_aware_datetime_to_utc(check):
    aware_datetime = datetime(2026, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    check(
        dates.timestamp_literal(aware_datetime).cast("string"),
        "int",
        {0: "2025-12-31 23:00:00"},
    )


def test_links_are_built_from_ids_and_preserve_existing_uris(check):
    check(
        links.track_uri("x"),
        "string",
        {"a": "music:track:a", "music:local:a": "music:local:a"},
    )
    check(
        links.artist_url("x"),
        "string",
        {"a": "https://music.example/artist/a", None: None},
    )


def test_strip_whitespace_handles_unicode(check):
    expected = {"\t\u00a0a b\r\n\u3000": "a b", "\u200ba": "\u200ba", " \n": ""}
    check(text.strip_whitespace("x"), "string", expected)


def test_truncate_text_counts_code_points(check):
    emoji = "\U0001f3b5"
    expected = {emoji * 2: emoji * 2, emoji * 3: emoji * 2 + "...", None: None}
    check(text.truncate_text("x", 2), "string", expected)


@pytest.mark.parametrize(
    ("term", "expected"),
    [
        ("LOVE", {"Glove": True, "l ove": False, None: None}),
        ("a_c", {"ABC": True, "ac": False}),
        ("a%c", {"a\nlong c": True, "ca": False}),
        ("it's", {"It's": True, "its": False}),
        ("a\\", {"a\\b": True, "a%": False}),
    ],
)
def test_search_terms(check, term, expected):
    check(text.contains_term("x", term), "string", expected)


def test_band_lower_bound_is_inclusive(check):
    expected = {-1.0: None, 99.5: "slow", 100.0: "fast", None: None}
    check(band_label(col("x"), {"slow": 0, "fast": 100}), "double", expected)


# Synthetic, intentionally malformed inputs: none is a single valid JSON value.
MALFORMED = [
    '{"a":1',
    '{"a":1}}',
    '{"a":1} x',
    '{"a":1}{"a":2}',
    "{'a':1}",
    '{"a":1,"b":NaN}',
    "",
]
MALFORMED += ['{"a":1},"total":5', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1},']


def test_malformed_json_is_never_partially_parsed(check):
    well_formed = dict.fromkeys([' {"a": 1} ', "null", "[]"], True)
    check(
        is_well_formed("x"),
        "string",
        {**dict.fromkeys(MALFORMED, False), **well_formed},
    )
    expected_nulls = dict.fromkeys(MALFORMED)
    check(
        parse_document("x", "STRUCT<a: INT>"),
        "string",
        {**expected_nulls, '{"a":1}': (1,), "[]": None},
    )
    check(parse_variant("x"), "string", expected_nulls)


def test_mutated_json_parses_if_and_only_if_well_formed(evaluate):
    # Corrupt a synthetic document at every offset by truncation, deletion and insertion.
    document = (
        '{"a":1,"b":{"c":false,"d":[{"e":"x"},null],"f":{"g":2.5}},"h":"y","i":[true]}'
    )
    offsets = range(len(document))
    inputs = [document[:n] for n in offsets] + [
        document[:n] + document[n + 1 :] for n in offsets
    ]
    inputs += [
        document[:n] + char + document[n:] for n in offsets for char in '{}[],:"x'
    ]

    def is_json(candidate):
        try:
            return bool(json.loads(candidate))
        except ValueError:
            return False

    schema = "STRUCT<a: INT, b: STRUCT<c: BOOLEAN, d: ARRAY<STRING>, f: MAP<STRING, STRING>>>"
    for parsed_col in (parse_document("x", schema), parse_variant("x")):
        results = evaluate(parsed_col, "string", inputs)
        assert [raw for raw in inputs if results[raw] is not None] == list(
            filter(is_json, inputs)
        )


def test_type_mismatch_nulls_only_the_affected_field(check):
    parsed_col = parse_document("x", "STRUCT<a: INT, b: INT>")
    check(
        parsed_col,
        "string",
        {'{"a": {"c": [1]}, "b": 2}': (None, 2), '{"a":"1","b":2}': (None, 2)},
    )
