"""Tests for column functions against hand-computed results."""

import math
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from foldwise.functions import categories, dates, geo, numeric, text, vectors
from foldwise.runtime import create_small_dataframe


def apply(spark, column, sql_type, values):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.select(column).collect()]


def test_bucket_lower_bound_is_inclusive(spark):
    bins = numeric.bucket("x", (10, 30, 50, 100))
    assert apply(spark, bins, "DOUBLE", [9.99, 10, 30, 50, 100, None]) == [
        0,
        1,
        2,
        3,
        4,
        None,
    ]
    assert apply(spark, numeric.bucket("x", (10,), missing=0), "DOUBLE", [None]) == [0]


def test_non_finite_values_become_null(spark):
    values = [0.0, math.nan, math.inf, -math.inf, None]
    assert apply(spark, numeric.finite_or_null("x"), "DOUBLE", values) == [
        0.0,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("base", [math.e, 2])
def test_log_count_round_trips(spark, base):
    round_trip = numeric.count_from_log(numeric.log_count("x", base), base)
    assert apply(spark, round_trip, "INT", [0, 1, 2**31 - 1]) == approx(
        [0, 1, 2**31 - 1]
    )
    assert apply(spark, numeric.count_from_log("x", base), "DOUBLE", [-3.0, None]) == [
        0,
        None,
    ]


def test_recode_distinguishes_unknown_and_null_categories(spark):
    codes = categories.recode("x", {"a": 1, "b": 1}, default=99, missing=0)
    assert apply(spark, codes, "STRING", ["a", "b", "A", "", None]) == [1, 1, 99, 99, 0]


def test_first_matching_rule_applies_regardless_of_substring_position(spark):
    deck = categories.recode_by_substring("x", [(4, ["E"]), (5, ["F"]), (6, ["G"])])
    assert apply(spark, deck, "STRING", ["F E46", "F G63", "T", None]) == [
        4,
        5,
        None,
        None,
    ]


def test_names_are_split_on_commas_and_periods(spark):
    # These names are synthetic test data.
    names = ["Doe, Mrs. Jane A. Roe", "\tSolo ", ", Mr."]
    assert apply(spark, text.surname("x"), "STRING", names) == ["Doe", "Solo", None]
    assert apply(spark, text.given_name("x"), "STRING", names) == ["Jane A", None, None]


def test_only_ascii_whitespace_separates_words(spark):
    texts = ["a\xa0b\x0bc", " ", None]
    assert apply(spark, text.word_count("x"), "STRING", texts) == [2, 0, 0]
    assert apply(spark, text.byte_count("x"), "STRING", texts) == [6, 1, 0]


TIMESTAMPS = st.datetimes(datetime(1700, 1, 1), datetime(2200, 1, 1))


@settings(max_examples=15, deadline=None)
@given(TIMESTAMPS, st.lists(TIMESTAMPS, max_size=20))
def test_days_before_floors_to_whole_days(spark, anchor, timestamps):
    timestamps += [
        anchor + timedelta(days, microseconds=us)
        for days in (-1, 0)
        for us in (-1, 0, 1)
    ]
    days = apply(spark, dates.days_before("x", anchor), "TIMESTAMP_NTZ", timestamps)
    assert days == [(anchor - timestamp).days for timestamp in timestamps]


def test_weekday_flag_supports_custom_days(spark):
    saturday_to_monday = [datetime(2013, 9, day, 23, 30) for day in (28, 29, 30)]
    is_monday = dates.weekday_flag("x")
    is_weekend = dates.weekday_flag("x", (5, 6))
    for flag, expected in (is_monday, [0, 0, 1]), (is_weekend, [1, 1, 0]):
        assert apply(spark, flag, "TIMESTAMP_NTZ", saturday_to_monday) == expected


def test_nearest_centre_breaks_ties_by_lowest_index(spark):
    nearest = geo.nearest_centre("x", "x", [(4, 5), (-2, -3), (9, 9)])
    assert apply(spark, nearest, "DOUBLE", [1.0, 9.0, math.nan]) == [
        (5.0, 0),
        (0.0, 2),
        None,
    ]


def test_unit_length_handles_zero_and_extreme_vectors(spark):
    input_vectors = [[3.0, 4.0], [3e200, 4e200], [3e-200, 4e-200], [0.0, 0.0]]
    normalised = apply(spark, vectors.unit_length("x"), "ARRAY<DOUBLE>", input_vectors)
    assert normalised == [approx([0.6, 0.8])] * 3 + [[0, 0]]
