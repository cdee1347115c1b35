"""Waits to the second, and repeat rates of guests whose days are over, on hand-made rows."""

import datetime as dt

from tavola.plans.delivery import courier_on_time_share
from tavola.plans.loyalty import guest_repeat_rate


def test_a_wait_of_thirty_minutes_and_a_second_is_late(spark):
    start = dt.datetime(2021, 1, 5, 12, 0, 0)
    lines = spark.createDataFrame([(k, 1, 7, 1, None, None, start) for k in (1, 2, 3)], """order_id long, line_id int,
        customer_id long, pizza_id int, exclusions string, extras string, order_time timestamp_ntz""")
    pickups = ["2021-01-05 12:30:00", "2021-01-05 12:30:01", "2021-01-05 12:30:59"]
    runs = spark.createDataFrame([(k + 1, 9, at, "5km", "10 mins", None) for k, at in enumerate(pickups)], """order_id long,
        runner_id long, pickup_time string, distance string, duration string, cancellation string""")
    row = courier_on_time_share(lines, runs).first()
    assert (row.timed_orders, row.on_time_orders) == (3, 1)


def test_only_guests_whose_days_are_over_count(spark):
    day = lambda month, number: dt.date(2021, month, number)
    bought = [("a", day(1, 1)), ("a", day(1, 20)), ("b", day(1, 2)), ("c", day(3, 1)), ("c", day(3, 5)), ("d", day(4, 20)), ("b", day(4, 25))]
    rows = {r.cohort_month.month: r for r in guest_repeat_rate(
        spark.createDataFrame([(g, d, 1) for g, d in bought], "customer_id string, order_date date, product_id int")).collect()}
    assert (rows[1].observed_30, rows[1].returned_30, rows[1].observed_90, rows[1].returned_90) == (2, 1, 2, 1)
    assert (rows[3].observed_30, rows[3].returned_30, rows[3].observed_90, rows[3].repeat_90_percent) == (1, 1, 0, None)
    assert (rows[4].guests, rows[4].observed_30, rows[4].repeat_30_percent) == (1, 0, None)
