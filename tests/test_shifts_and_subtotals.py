"""Courier shifts, subtotals, cancelled orders and guests' return on hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tavola.plans import retention, service

RUNS = "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string"
LINES = "order_id long, pizza_id int, extras string, order_time timestamp_ntz"
NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]


def at(text):
    return dt.datetime.fromisoformat(f"2021-03-{text}")


def day(number, month=3):
    return dt.date(2021, month, number)


def test_a_long_gap_between_pickups_starts_a_shift(spark):
    rows = [(1, "01 18:00:00", "2km", "30", None), (1, "01 21:59:59", "1.5", None, "Late cancel"), (1, "02 01:00:00", None, "10", None),
            (1, "02 01:00:00", "1", "20", None), (1, "02 05:00:00", "n/a", "5", None), (2, "01 18:00:00", "1", "400", None), (2, "01 20:00:00", "1", "5", "")]
    runs = spark.createDataFrame([(k, c, f"2021-03-{t}", km, d, x) for k, (c, t, km, d, x) in enumerate(rows)] + [(99, 1, "null", "5", "5", None)], RUNS)
    assert {tuple(r) for r in service.courier_shifts(runs).collect()} == {
        (1, at("01 18:00:00"), at("02 01:20:00"), 4, 3, Decimal("4.50")), (1, at("02 05:00:00"), at("02 05:05:00"), 1, 1, Decimal("0.00")),
        (2, at("01 18:00:00"), at("02 00:40:00"), 2, 2, Decimal("2.00"))}


def test_guests_who_may_still_return_stay_at_risk(spark):
    bought = [("A", day(1)), ("A", day(1)), ("A", day(3)), ("A", day(8)), ("B", day(2)), ("B", day(4)), ("C", day(10)), ("C", None), ("D", day(9))]
    members = spark.createDataFrame([("A", day(3)), ("E", day(1))], "customer_id string, join_date date")
    found = retention.next_visit_curve(spark.createDataFrame(bought, "customer_id string, order_date date"), members).collect()
    # Others: two waits of 2 days; open visits watched for 6, 0 and 1 days.  Members: a wait of 5 days; one visit watched for 2.
    assert {tuple(r)[:4]: r["away_share"] for r in found} == {("N", 2, 3, 2): pytest.approx(1 / 3), ("Y", 5, 1, 1): 0.0}


def test_members_are_set_against_guests_of_the_same_days(spark):
    menu = spark.createDataFrame([(1, 10), (2, 4), (3, None)], "product_id int, price int")
    members = spark.createDataFrame([("A", day(5)), ("B", day(6)), ("L", day(29)), ("N", None)], "customer_id string, join_date date")
    bought = [("X", day(1), 3), ("Y", day(10), 3), ("A", day(4), 1), ("A", day(5), 1), ("A", day(6), 2), ("A", day(9), 1), ("B", day(5), 2),
              ("X", day(4), 1), ("X", day(5), 2), ("X", day(7), 1), ("Y", None, 1), ("Y", day(5), 99)]
    purchases = spark.createDataFrame(bought, "customer_id string, order_date date, product_id int")
    found, = retention.membership_effect(purchases, menu, members, span_days=2).collect()
    # A: 10 before, 14 after; others 10 and 4.  B: 4 before, 0 after; others 14 and 10.  There are two other guests.
    assert tuple(found) == (day(1), 2, 7.0, 7.0, 6.0, 3.5, 2.5)
    alone, = retention.membership_effect(purchases.filter("customer_id = 'A'"), menu, members, span_days=1).collect()
    # A spends 10 the day before joining and 10 on that day, B nothing; nobody else is left to compare with.
    assert tuple(alone) == (day(1), 2, 5.0, 5.0, None, None, None)
