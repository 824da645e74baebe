"""Test column expressions against hand-computed cases and Python's built-in parsers."""

import math
import re
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from kerbside.functions import numbers, times
from kerbside.functions.geometry import great_circle_metres, is_within_degrees
from kerbside.functions.statistics import correlation
from kerbside.functions.text import fold_name
from tests.builders import table

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply(spark, expression, values, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_cases(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, expression, cases, data_type))) == cases


def test_timestamps_are_parsed_as_wall_clock_time(spark):
    cases = {
        "2025-12-06T10:15:00Z": datetime(2025, 12, 6, 10, 15),
        "2025-12-06T10:15:00+02:00": datetime(2025, 12, 6, 10, 15),
        "2025-12-06 10:15-23:00": datetime(2025, 12, 6, 10, 15),
        "2025-12-06T10:15:00.000001": datetime(2025, 12, 6, 10, 15, 0, 1),
        "2025-03-30T02:30:00Z": datetime(2025, 3, 30, 2, 30),
        "20Z25-12-06": datetime(2025, 12, 6),
    }
    invalid = [
        "2025",
        "2025-9-8",
        "2025-02-30",
        "2025-12-06T24:00",
        "2025-12-06\n",
        "",
        None,
    ]
    assert_cases(spark, times.parse_time, cases | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("order", "ambiguous", "thirteenth"),
    [
        (times.DateOrder.DAY_FIRST, datetime(2025, 9, 8, 7), datetime(2025, 9, 13, 1)),
        (times.DateOrder.MONTH_FIRST, datetime(2025, 8, 9, 7), None),
    ],
)
def test_parse_dotted_time_respects_date_order(spark, order, ambiguous, thirteenth):
    cases = {
        "8.9.2025 7:00": ambiguous,
        "13.09.2025 01:00": thirteenth,
        "8.9.25 7:00": None,
    }
    assert_cases(spark, lambda text: times.parse_dotted_time(text, order), cases)


@few_large_examples
@given(st.lists(st.datetimes(), min_size=50), st.sampled_from([10, 900, 3600, 86400]))
def test_floor_time_rounds_down_in_any_century(spark, timestamps, seconds):
    step = timedelta(seconds=seconds)
    floored = apply(
        spark, lambda time: times.floor_time(time, step), timestamps, "timestamp_ntz"
    )
    assert floored == [ts - (ts - datetime.min) % step for ts in timestamps]


def test_measure_parsing_matches_grammar_on_all_short_strings(spark):
    alphabet = ["", "1", "0", ".", "-", "+", "e", "x", "p", "d", " ", "\x00"]
    texts = sorted(
        {
            a + b + c + d
            for a in alphabet
            for b in alphabet
            for c in alphabet
            for d in alphabet
        }
    )
    texts += ["0x1p3", "1e999", "-1e999", "Infinity", "9" * 400, "1" * 5000 + "?"]
    decimal_pattern = re.compile(
        r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)? *"
    )
    expected = [
        (
            float(text)
            if decimal_pattern.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in texts
    ]
    assert apply(spark, numbers.parse_measure, texts) == expected
    with_commas = [text.replace(".", ",") for text in texts]
    assert apply(spark, numbers.parse_decimal_comma, [*with_commas, "1.5"]) == [
        *expected,
        None,
    ]


def test_parse_measure_preserves_nan(spark):
    assert all(
        map(math.isnan, apply(spark, numbers.parse_measure, ["NaN", "nan", " NAN\t"]))
    )


def test_parse_counter_respects_json_type(spark):
    cases = {
        "12.7": 12,
        "-12.7": -12,
        '"12"': 12,
        ' " +12 " ': 12,
        "1e3": 1000,
        "5000000000": 5e9,
    }
    cases |= {
        "12.99999999999999999": 12,
        "-0." + "9" * 60: 0,
        "1299999999999999999e-17": 12,
    }
    cases |= {"999999999999999.99": 10**15 - 1, "0.00000000000001e-999999": 0}
    invalid = ['"12.7"', '"1e3"', '""', '"12', "1e15", str(10**15), "true", "NaN", None]
    assert_cases(spark, numbers.parse_counter, cases | dict.fromkeys(invalid))


@few_large_examples
@given(st.lists(st.floats(), min_size=100))
def test_decimal_comma_round_trip_preserves_precision(spark, values):
    def round_trip(number):
        return numbers.parse_decimal_comma(numbers.format_decimal_comma(number))

    expected = [value if math.isfinite(value) else None for value in values]
    assert apply(spark, round_trip, values, "double") == expected


def test_ties_round_to_even_despite_floating_point_error(spark):
    tie = 30.0078125
    cases = dict.fromkeys(
        [tie, math.nextafter(tie, 0), math.nextafter(tie, 99)], 30.007812
    )
    cases |= {30.0234375: 30.023438, 500 / 15: 33.333333}
    assert_cases(spark, lambda mean: numbers.round_half_even(mean, 6), cases, "double")


def test_bounding_box_edge_check_uses_absolute_difference(spark):
    cases = {50.365245: True, 50.365845: False, math.inf: False, None: None}
    assert_cases(
        spark,
        lambda lat: is_within_degrees(lat, lit(50.365545), 0.0003),
        cases,
        "double",
    )


def test_great_circle_distance_crosses_antimeridian(spark):
    def distance_to(lon):
        return great_circle_metres(lit(0.0), lit(179.5), lit(0.0), lon)

    assert apply(spark, distance_to, [-179.5], "double") == [pytest.approx(111194.93)]


def test_name_variants_normalise_to_same_form(spark):
    names = ["Große Brücke", "GROSSE\tBRÜCKE "]
    assert apply(spark, fold_name, names) == ["grossebrücke"] * 2


def test_correlation_with_a_constant_is_null(spark):
    df = table(spark, "x double, y double", [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)])
    assert tuple(df.agg(correlation("x", "y"), correlation("y", "y")).first()) == (
        None,
        1.0,
    )
