"""Edge-case tests for column expressions. The malformed strings are synthetic."""

from __future__ import annotations

import json
import random
import statistics
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.support import evaluate
from wattshed.functions import numbers, times
from wattshed.functions.json import is_json_object, parse_json_object, json_text
from wattshed.functions.sql import literal, quote
from wattshed.functions.text import parse_message_time, strict_cast
from wattshed.session import create_literal_df

# This hour doesn't exist in the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 15)


def assert_evaluates_to(spark, expression, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def test_literals_and_identifiers_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "ГЭС\n",
        "",
        7,
        0.1,
        date(2024, 2, 29),
        DST_GAP_TIME,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(f"1 AS {quote('a`b.c')}").columns == ["a`b.c"]


def test_literal_converts_aware_datetime_to_utc():
    moscow_time = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=3)))
    assert literal(moscow_time) == literal(datetime(2024, 12, 31, 23))


def test_percentages_round_half_to_even(spark):
    cases = {(1, 32): 3.12, (3, 32): 9.38, (1, 3): 33.33, (0, 0): None}
    assert_evaluates_to(
        spark, numbers.percent("part", "total"), "part bigint, total bigint", cases
    )


def test_tolerance_check_uses_unrounded_percentage(spark):
    cases = {(5, 100): "PASS", (50_001, 1_000_000): "FAIL", (0, 0): "FAIL"}
    assert_evaluates_to(
        spark,
        numbers.check_tolerance("bad", "total", 5),
        "bad bigint, total bigint",
        cases,
    )


def test_rating_bounds_are_inclusive_despite_floating_point_error(spark):
    rating = numbers.rate_by_lower_bound(
        "mean", {"excellent": 0.95, "good": 0.9}, "poor"
    )
    assert_evaluates_to(
        spark,
        rating,
        "mean double",
        {0.95 - 1e-13: "excellent", 0.9499: "good", 0.1: "poor", None: "poor"},
    )


def test_format_bytes_uses_binary_units(spark):
    cases = {
        0: "0 B",
        1023: "1023 B",
        1024: "1.00 KiB",
        3 * 2**19: "1.50 MiB",
        2**50: "1024.00 TiB",
    }
    assert_evaluates_to(spark, numbers.format_bytes("size"), "size bigint", cases)


@pytest.mark.parametrize(
    "pairs",
    [[(1e9 + 0.5, 3), (1e9, 1), (1e9 + 2, 2)], [(91.14, 2), (91.14, 5)], [(4.0, 2)]],
)
def test_weighted_stddev_matches_stddev_of_repeated_values(spark, pairs):
    df = create_literal_df(spark, pairs, "value double, weight bigint")
    expected = statistics.stdev(value for value, weight in pairs for _ in range(weight))
    assert df.agg(numbers.weighted_stddev("value", "weight")).first()[
        0
    ] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("unit", "start"),
    [
        ("hour", datetime(2025, 3, 9, 2)),
        ("day", datetime(2025, 3, 9)),
        ("month", datetime(2025, 3, 1)),
    ],
)
def test_bucket_start_ignores_session_time_zone(spark, unit, start):
    assert_evaluates_to(
        spark,
        times.bucket_start("t", unit),
        "t timestamp_ntz",
        {DST_GAP_TIME: start, start: start},
    )


@pytest.mark.parametrize(
    ("period", "key"),
    [("year", 2025), ("month", 202503), ("day", 20250309), ("hour", 2025030902)],
)
def test_period_keys(spark, period, key):
    assert_evaluates_to(
        spark,
        times.period_key("t", period),
        "t timestamp_ntz",
        {DST_GAP_TIME: key, None: None},
    )


@pytest.mark.parametrize("function", [times.bucket_start, times.period_key])
def test_unknown_time_units_are_rejected(function):
    with pytest.raises(ValueError, match="fortnight"):
        function("t", "fortnight")


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    cases = {
        DST_GAP_TIME + timedelta(seconds=offset): expected
        for offset, expected in ((1.9, 1), (-0.1, -1), (7200, 7200))
    }
    assert_evaluates_to(
        spark,
        times.seconds_between(literal(DST_GAP_TIME), "t"),
        "t timestamp_ntz",
        cases,
    )


@pytest.mark.parametrize(
    ("type_name", "accepted", "refused"),
    [
        ("bigint", {"007": 7, "-4": -4}, ["+1", " 1", "1\n", "1.0", "9" * 20, "١"]),
        ("double", {"-0.25": -0.25, "7": 7.0}, [".5", "1.", "1e3", "NaN"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:15": DST_GAP_TIME},
            ["2025-03-09T02:30:15", "2025-03-09 24:00:00"],
        ),
    ],
)
def test_strict_cast_accepts_only_plain_formats(spark, type_name, accepted, refused):
    assert_evaluates_to(
        spark,
        strict_cast("text", type_name),
        "text string",
        {**accepted, **dict.fromkeys(refused)},
    )


def test_parse_message_time_accepts_only_supported_formats(spark):
    equivalent_timestamps = [
        "2025-03-09T02:30:15",
        "2025-03-09 02:30:15.999999999",
        "2025-03-09T02:30:15Z",
        "1741487415",
        "2025-03-09T05:30:15.5+03:00",
        "2025-03-09T02:00:15-00:30",
    ]
    invalid_timestamps = [
        "2025-02-30T00:00:00",
        "2025-03-09",
        "2025-03-09T02:30:15+0300",
        "174148741",
        "1741487415000",
        "",
    ]
    cases = {
        **dict.fromkeys(equivalent_timestamps, DST_GAP_TIME),
        **dict.fromkeys(invalid_timestamps),
    }
    assert_evaluates_to(spark, parse_message_time("text"), "text string", cases)


def parses_as_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_is_json_object_matches_strict_parser(spark):
    rng = random.Random(0)
    samples = [
        "{}",
        '{"a": "b","c":"d"}',
        '{"a": [1, {"b": null}], "c": -1.5e3, "d": "\\u0416\\n"}',
    ]
    for _ in range(1500):
        text = rng.choice(samples[:3])
        position = rng.randrange(len(text) + 1)
        samples.append(
            text[:position]
            + rng.choice(["", *'{}[]",:\\ \n0e'])
            + text[position + rng.randrange(2) :]
        )
    samples += [
        "{} {}",
        "{},{}",
        "{}]} x",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1, "a": 2}',
        "null",
        "",
    ]
    cases = {None: None, **{text: parses_as_json_object(text) for text in samples}}
    assert_evaluates_to(spark, is_json_object("text"), "text string", cases)


def test_numeric_fields_accept_only_json_numbers(spark):
    cases = {
        "1": 1.0,
        "-2.5e1": -25.0,
        **dict.fromkeys(['"1"', '"NaN"', '"Infinity"', '""', "true", "[1]"]),
    }
    json_expr = """concat('{"a":', value, '}')"""
    assert_evaluates_to(
        spark,
        f"{parse_json_object(json_expr, {'a': 'double'})}.a",
        "value string",
        cases,
    )


def test_json_text_extracts_only_strings(spark):
    cases = {
        '"1"': "1",
        '""': "",
        '"\\u0416"': "Ж",
        **dict.fromkeys(["1", "1.5", "1e9", "true", "null", "[]", "{}"]),
    }
    assert_evaluates_to(spark, json_text("parse_json(value)"), "value string", cases)
