"""Purchases priced by the day on hand-made rows."""

import datetime as dt

from tavola.plans.loyalty import menu_price_changes


def test_each_purchase_takes_the_price_of_its_day(spark):
    day = lambda d: dt.date(2021, 3, d)
    prices = [(1, day(5), 10), (1, day(9), None), (1, day(12), 11), (1, day(5), 10), (2, day(1), 7)]
    bought = [("A", day(4), 1), ("A", day(5), 1), ("A", day(8), 1), ("A", day(9), 1), ("A", day(20), 1), ("A", day(20), 1),
              ("A", day(2), 2), ("A", None, 2), ("A", day(2), 3), ("B", day(3), 1), ("C", day(3), 99)]
    found = menu_price_changes(spark.createDataFrame(bought, "customer_id string, order_date date, product_id int"),
                               spark.createDataFrame(prices, "product_id int, valid_from date, price int"))
    assert {tuple(r) for r in found.collect()} == {("A", 49, 20 * 42 + 70, 3), ("B", None, None, 1)}
