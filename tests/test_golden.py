"""Hand-made rows covering the edge cases of every analysis, with their expected answers."""

import datetime as dt
from decimal import Decimal

import pytest
from tavola.plans import delivery, loyalty, orders
from tavola.sources.tables import SCHEMAS
from tests.helpers import bag

D = dt.date.fromisoformat


def T(text):
    return dt.datetime.fromisoformat(text)


MENU = [(1, "sushi", 9), (2, "soup", 6), (3, "noodles", 14), (4, "tea", 3)]
MEMBERS = [("A", D("2021-01-10")), ("B", D("2021-01-28")), ("D", D("2021-01-05"))]
PURCHASES = [
    ("A", D("2021-01-03"), 2), ("A", D("2021-01-08"), 1), ("A", D("2021-01-08"), 3),
    ("A", D("2021-01-10"), 3), ("A", D("2021-01-10"), 2), ("A", D("2021-01-17"), 3),
    ("A", D("2021-01-18"), 1), ("B", D("2021-01-04"), 1), ("B", D("2021-01-04"), 1),
    ("B", D("2021-01-30"), 2), ("B", D("2021-02-02"), 2), ("C", D("2021-01-06"), 3),
    ("C", D("2021-01-09"), 99),
]
RUNNERS = [(1, D("2021-01-01")), (2, D("2021-01-07")), (3, D("2021-01-08")), (4, D("2020-12-31"))]
NAMES = [(1, "Meatlovers"), (2, "Vegetarian"), (3, "Special")]
RECIPES = [(1, "2, 3, 5"), (2, "1, 4, 5"), (3, "11,5")]
TOPPINGS = [(1, "Basil"), (2, "BBQ Glaze"), (3, "Ham"), (4, "Olives"), (5, "Ricotta"), (11, "Tuna")]
LINES = [
    (1, 1, 501, 1, "", "", T("2021-02-01 18:00:50")),
    (2, 1, 502, 1, "5", "3, 1", T("2021-02-02 23:55:00")),
    (2, 2, 502, 1, "null", None, T("2021-02-02 23:55:00")),
    (2, 3, 502, 2, "", "null", T("2021-02-02 23:55:00")),
    (3, 1, 501, 2, None, "", T("2021-02-03 12:00:00")),
    (4, 1, 502, 3, "5", "5", T("2021-02-03 12:30:00")),
    (5, 1, 503, 2, "4, 1", "3", T("2021-02-06 18:10:00")),
    (6, 1, 502, 1, "", "3", T("2021-02-06 20:00:00")),
]
RUNS = [
    (1, 1, "2021-02-01 18:10:10", "12km", "30 minutes", ""),
    (2, 1, "2021-02-03 00:20:30", "7.5 km", "18mins", None),
    (3, 2, "2021-02-03 12:08:00", "4", "0", " NULL "),
    (4, 2, "2021-02-03 12:45:59", "10.25km", "25 minute", "null"),
    (5, 3, None, "null", "null", "Customer cancelled"),
    (6, 2, "2021-02-06 20:12:00", "null", None, "Late cancel"),
]


@pytest.fixture(scope="module")
def t(spark):
    rows = {"menu": MENU, "members": MEMBERS, "purchases": PURCHASES, "runners": RUNNERS,
            "pizza_names": NAMES, "pizza_recipes": RECIPES, "pizza_toppings": TOPPINGS,
            "customer_orders": LINES, "runner_orders": RUNS}
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}


def check(df, expected):
    assert bag(tuple(r) for r in df.collect()) == bag(expected)


def test_loyalty(t):
    p, m, b = t["purchases"], t["menu"], t["members"]
    check(loyalty.customer_spend(p, m), [("A", 72), ("B", 30), ("C", 14)])
    check(loyalty.customer_visit_days(p), [("A", 5), ("B", 3), ("C", 2)])
    check(loyalty.first_purchases(p, m), [
        ("A", D("2021-01-03"), "soup"), ("B", D("2021-01-04"), "sushi"),
        ("B", D("2021-01-04"), "sushi"), ("C", D("2021-01-06"), "noodles")])
    check(loyalty.best_selling_product(p, m), [("noodles", 4)])
    check(loyalty.favourite_products(p, m), [
        ("A", "noodles", 3), ("B", "soup", 2), ("B", "sushi", 2), ("C", "noodles", 1)])
    check(loyalty.first_member_purchase(p, b, m), [("A", "soup"), ("B", "soup")])
    check(loyalty.last_premember_purchases(p, b, m), [
        ("A", "noodles"), ("A", "sushi"), ("B", "sushi"), ("B", "sushi")])
    check(loyalty.premember_spend(p, b, m), [("A", 3, 29), ("B", 2, 18)])
    check(loyalty.loyalty_points(p, m), [("A", 900), ("B", 480), ("C", 140)])
    check(loyalty.promo_points(p, m, b, customers=["A", "B"]), [("A", 106), ("B", 30)])
    check(loyalty.promo_points_intended(p, m, b, customers=["A", "B"]), [("A", 1100), ("B", 480)])


MEMBERSHIP = [
    ("A", D("2021-01-03"), "soup", 6, "N", None), ("A", D("2021-01-08"), "noodles", 14, "N", None),
    ("A", D("2021-01-08"), "sushi", 9, "N", None), ("A", D("2021-01-10"), "noodles", 14, "Y", 1),
    ("A", D("2021-01-10"), "soup", 6, "Y", 1), ("A", D("2021-01-17"), "noodles", 14, "Y", 2),
    ("A", D("2021-01-18"), "sushi", 9, "Y", 3), ("B", D("2021-01-04"), "sushi", 9, "N", None),
    ("B", D("2021-01-04"), "sushi", 9, "N", None), ("B", D("2021-01-30"), "soup", 6, "Y", 1),
    ("B", D("2021-02-02"), "soup", 6, "Y", 2), ("C", D("2021-01-06"), "noodles", 14, "N", None),
]


def test_membership(t):
    p, m, b = t["purchases"], t["menu"], t["members"]
    rows = loyalty.purchases_with_membership(p, m, b).collect()
    assert bag(tuple(r) for r in rows) == bag(row[:5] for row in MEMBERSHIP)
    keys = [(r.customer_id, r.order_date) for r in rows]
    assert keys == sorted(keys)
    check(loyalty.member_purchase_ranking(p, m, b), MEMBERSHIP)


def test_order_metrics(t):
    lines, runs, names = t["customer_orders"], t["runner_orders"], t["pizza_names"]
    check(orders.total_items_ordered(lines), [(8,)])
    check(orders.unique_orders(lines), [(6,)])
    check(orders.deliveries_per_runner(runs), [(1, 2), (2, 2)])
    check(orders.delivered_by_type(lines, runs), [(1, 3), (2, 2), (3, 1)])
    check(orders.customer_type_counts(lines, names), [
        (501, "Meatlovers", 1), (501, "Vegetarian", 1), (502, "Meatlovers", 3),
        (502, "Special", 1), (502, "Vegetarian", 1), (503, "Vegetarian", 1)])
    check(orders.largest_delivered_order(lines, runs), [(2, 3)])
    check(orders.changes_per_customer(lines, runs), [(501, 0, 1), (502, 2, 2)])
    check(orders.changes_per_customer_null_safe(lines, runs), [(501, 0, 2), (502, 2, 2)])
    check(orders.delivered_with_both_changes(lines, runs), [(2,)])
    check(orders.volume_by_hour(lines), [(12, 2), (18, 2), (20, 1), (23, 3)])
    check(orders.volume_by_weekday(lines), [
        ("Monday", 1), ("Saturday", 2), ("Tuesday", 3), ("Wednesday", 2)])


def test_delivery(t):
    lines, runs, runners = t["customer_orders"], t["runner_orders"], t["runners"]
    check(delivery.signups_per_week(runners), [(0, 1), (1, 2), (2, 1)])
    check(delivery.avg_pickup_minutes(lines, runs), [(1, 21.0), (2, 11.5)])
    check(delivery.avg_pickup_minutes_per_order(lines, runs), [(1, 17.0), (2, 11.5)])
    check(delivery.prep_time_by_order_size(lines, runs), [(1, 10.67), (3, 25.0)])
    check(delivery.avg_distance_per_customer(lines, runs), [(501, 8.0), (502, 8.1875)])
    check(delivery.avg_distance_per_order(lines, runs), [(501, 8.0), (502, 8.875)])
    check(delivery.delivery_time_range(runs), [(30,)])
    check(delivery.delivery_speed(runs), [(1, 1, 24.0), (1, 2, 25.0), (2, 3, None), (2, 4, 24.6)])
    check(delivery.runner_success_rate(runs), [(1, 2, 2, 100.0), (2, 3, 2, 66.67), (3, 1, 0, 0.0)])
