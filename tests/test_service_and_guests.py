"""Rated deliveries, busy hours, guest scores and misspelt guest codes on hand-made rows."""

import datetime as dt
import random

import numpy as np
import pytest

from tavola.plans import guests, service

RUNS = "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string"
LINES = "order_id long, customer_id long, order_time timestamp_ntz"


def at(clock):
    return dt.datetime.fromisoformat(f"2021-03-01 {clock}")


def test_a_delivery_is_out_until_its_duration_has_passed(spark):
    rows = [("09:50:00", "20"), ("10:00:00", "10 mins"), ("10:10:00", "5"), ("10:10:00", "5"), ("12:30:00", "0"), ("12:00:00", "1")]
    runs = spark.createDataFrame([(k, 1, f"2021-03-01 {t}", "1", d, None) for k, (t, d) in enumerate(rows)], RUNS)
    found = {tuple(r) for r in service.peak_deliveries_by_hour(runs).collect()}
    assert found == {(at("09:00:00"), 1, 1), (at("10:00:00"), 3, 2), (at("12:00:00"), 1, 1)}


def test_ratings_without_a_star_do_not_count(spark):
    runs = spark.createDataFrame([(k, 5, "2021-03-01 10:30:30", "5km", "20 mins", c) for k, c in [(1, None), (2, ""), (3, "Late cancel"), (4, None)]], RUNS)
    lines = spark.createDataFrame([(1, 9, at("10:10:00")), (1, 8, at("10:00:00")), (2, None, None), (3, 9, at("10:00:00"))], LINES)
    ratings = spark.createDataFrame([(1, 4), (2, 0), (3, 5), (4, 5)], "order_id long, rating int")
    found = {tuple(r) for r in service.rated_deliveries(lines, runs, ratings).collect()}
    picked = at("10:30:30")
    assert found == {(1, 8, 5, 4, at("10:00:00"), picked, 30, 20, 15.0, 2), (2, None, 5, None, None, picked, None, 20, 15.0, 1)}


def test_rating_fit_is_that_of_least_squares(spark):
    rng = random.Random(5)
    orders = [(k, rng.randint(1, 5), rng.randint(0, 40), rng.randint(5, 50), rng.randint(1, 4)) for k in range(60)]
    runs = spark.createDataFrame([(k, 1, "2021-03-01 10:00:00", "1", str(d), None) for k, _, _, d, _ in orders], RUNS)
    lines = spark.createDataFrame([(k, 1, at("10:00:00") - dt.timedelta(minutes=w)) for k, _, w, _, n in orders for _ in range(n)], LINES)
    ratings = spark.createDataFrame([(k, r) for k, r, *_ in orders], "order_id long, rating int")
    found = {r["factor"]: r for r in service.rating_drivers(lines, runs, ratings).collect()}
    want = np.linalg.lstsq(np.array([[1, *o[2:]] for o in orders], float), np.array([o[1] for o in orders], float))[0]
    assert [found[f]["coefficient"] for f in ("intercept", *service.FACTORS)] == pytest.approx(want)
    few = service.rating_drivers(lines.where("order_id < 3"), runs, ratings).collect()
    assert [(r["coefficient"], r["orders"]) for r in few] == [(None, 3)] * 4


def test_scores_count_guests_who_do_worse(spark):
    menu = spark.createDataFrame([(1, 10), (2, None)], "product_id int, price int")
    day = lambda k: dt.date(2021, 1, k)
    bought = [("A", day(1), 1), ("B", day(2), 1), ("B", day(3), 1), ("C", day(3), 2), ("D", day(3), 1), ("D", None, 1), ("E", day(1), 9)]
    found = {r["customer_id"]: tuple(r)[1:] for r in guests.guest_segments(
        spark.createDataFrame(bought, "customer_id string, order_date date, product_id int"), menu).collect()}
    assert found == {"A": (day(1), 1, 10, 1, 1, 2), "B": (day(3), 2, 20, 2, 4, 4), "C": (day(3), 1, 0, 2, 1, 1), "D": (day(3), 1, 10, 2, 1, 2)}


def test_only_codes_of_one_member_are_recovered(spark):
    members = spark.createDataFrame([("C1",), ("C2",), ("c2",), ("C3",)], "customer_id string")
    menu = spark.createDataFrame([(1, 10), (2, 3), (3, None)], "product_id int, price int")
    bought = [("c1 ", 1), ("c1", 2), ("c1", 99), ("C1", 1), (" C2", 1), ("c2", 1), ("c3", 3), ("x", 1), (None, 1)]
    purchases = spark.createDataFrame(bought, "customer_id string, product_id int")
    found = {tuple(r) for r in guests.recover_guest_codes(purchases, menu, members).collect()}
    assert found == {("C1", 2, 13, 230), ("C3", 1, 0, 0)}
    fixed = [tuple(r) for r in guests.corrected_purchases(purchases, members).collect()]
    want = [("C1", 1), ("C1", 2), ("C1", 99), ("C1", 1), (" C2", 1), ("c2", 1), ("C3", 3), ("x", 1), (None, 1)]
    assert sorted(fixed, key=repr) == sorted(want, key=repr)
