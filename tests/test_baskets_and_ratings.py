"""Pizza pairs and courier ratings on hand-made rows."""

from tavola.plans.delivery import runner_ratings
from tavola.plans.orders import order_basket_pairs


def test_pairs_count_orders_not_lines(spark):
    lines = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, 4), (2, 2), (2, 1), (2, 3), (3, 1), (3, 99)], "order_id long, pizza_id int")
    names = spark.createDataFrame([(1, "Funghi"), (2, "Diavola"), (3, "diavola"), (4, "Funghi")], "pizza_id int, pizza_name string")
    found = {tuple(r) for r in order_basket_pairs(lines, names).collect()}
    assert found == {("Diavola", "Funghi", 2), ("Diavola", "diavola", 1), ("Funghi", "diavola", 1)}


def test_only_stars_given_to_delivered_orders_count(spark):
    picked, none = "2021-01-01 10:00:00", None
    runs = spark.createDataFrame(
        [(1, 7, picked, none), (2, 7, picked, "null"), (3, 7, picked, ""), (4, 7, picked, "Late cancel"), (5, 8, picked, none), (6, 9, none, none)],
        "order_id long, runner_id long, pickup_time string, cancellation string")
    runs = runs.selectExpr("*", "'5km' AS distance", "'9 mins' AS duration")
    ratings = spark.createDataFrame([(1, 5), (2, 4), (3, 0), (4, 1), (5, None), (6, 5)], "order_id long, rating int")
    assert {tuple(r) for r in runner_ratings(runs, ratings).collect()} == {(7, 3, 2, 4.5), (8, 1, 0, None)}
