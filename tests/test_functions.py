"""Reading rules of the dirty columns, and exact rounding, checked row by row."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tavola.functions.lists import is_empty_list, list_ids, token_count
from tavola.functions.numeric import exact_ratio, period_number
from tavola.functions.parsing import parse_distance_km, parse_duration_min, parse_pickup


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize("text, expected", [
    (None, True), ("", True), ("null", True), ("NULL", True), (" null ", True), ("Null", True),
    ("none", False), ("0", False), ("4, 7", False),
])
def test_empty_list_spellings(spark, text, expected):
    assert one(spark, is_empty_list, text) is expected


# Junk tokens below are made up for the test, in the shapes the source systems export.
@pytest.mark.parametrize("text, expected", [
    ("4, 7", [4, 7]), ("4,7", [4, 7]), ("4 , 7", [4, 7]), ("12,", [12, None]),
    ("4, , 7", [4, None, 7]), ("x", [None]), ("3a", [None]), ("-", [None]), ("5;6", [None]),
    ("1.5", [None]), ("٣", [None]), ("99999999999", [None]), ("007", [7]),
    ("2, 2, 2", [2, 2, 2]), ("", []), (None, []), (" null ", []),
])
def test_list_tokens(spark, text, expected):
    assert one(spark, list_ids, text) == expected


def test_long_lists_are_not_capped(spark):
    text = ", ".join(str(i % 20 + 1) for i in range(30))
    assert one(spark, list_ids, text) == [i % 20 + 1 for i in range(30)]
    assert one(spark, token_count, text) == 30


@pytest.mark.parametrize("text, expected", [
    ("", 0), (None, 0), ("null", 0), ("x", 1), ("12,", 2), ("4, , 7", 3), ("1, 2, 3", 3),
])
def test_token_count(spark, text, expected):
    assert one(spark, token_count, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("12km", Decimal("12.00")), ("7.5 km", Decimal("7.50")), ("4", Decimal("4.00")),
    (" 10.25km ", Decimal("10.25")), ("3.4KM", None), ("n/a", None), ("?", None), ("", None),
    ("null", None), (None, None), ("7.555", Decimal("7.56")),
])
def test_distance(spark, text, expected):
    assert one(spark, parse_distance_km, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("30 minutes", 30), ("18mins", 18), ("25 minute", 25), ("40", 40), ("12 min", 12),
    ("approx 20 mins", 20), ("0", 0), ("unknown", None), ("null", None), ("", None), (None, None),
])
def test_duration(spark, text, expected):
    assert one(spark, parse_duration_min, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("2021-02-01 18:10:10", dt.datetime(2021, 2, 1, 18, 10, 10)),
    (" 2021-02-01 18:10:10 ", dt.datetime(2021, 2, 1, 18, 10, 10)),
    ("2021-02-30 10:00:00", None), ("2021-2-1 10:00:00", None), ("null", None), ("", None),
    (None, None), ("2021-02-01", None),
])
def test_pickup(spark, text, expected):
    assert one(spark, parse_pickup, text) == expected


def _half_away(num, den, places):
    scaled = Fraction(abs(num), den) * 10 ** places
    units = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    return (units if num >= 0 else -units) / 10 ** places


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1,
                max_size=40))
def test_exact_ratio_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(exact_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()]
    assert got == [_half_away(n, d, 2) for n, d in pairs]


def test_exact_ratio_known_values(spark):
    df = spark.createDataFrame([(41, 40), (-41, 40), (2, 3), (1, 0)], "n long, d long")
    got = [r.r for r in df.select(exact_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()]
    assert got == [1.03, -1.03, 0.67, None]
    assert Decimal("1.025").quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("1.03")


@pytest.mark.parametrize("day, week", [
    ("2021-01-01", 1), ("2021-01-07", 1), ("2021-01-08", 2), ("2020-12-31", 0), ("2020-12-25", 0),
    ("2020-12-24", -1),
])
def test_period_number(spark, day, week):
    assert one(spark, lambda c: period_number(c), dt.date.fromisoformat(day), "date") == week
