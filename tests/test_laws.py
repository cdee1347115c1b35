"""Laws relating the analyses to each other, on the odd tables (nulls, repeats, junk)."""

import pytest
from pyspark.sql import functions as F

from tavola.operators.cleaning import delivered_lines
from tavola.plans import delivery, loyalty, orders, quality
from tavola.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, f"{data_dir}/odd")


def total(df, column):
    return df.agg(F.sum(column)).collect()[0][0]


def test_line_counts_agree(t):
    lines = t["customer_orders"]
    n = orders.total_items_ordered(lines).collect()[0][0]
    assert total(orders.volume_by_hour(lines), "pizza_count") == n
    assert total(orders.volume_by_weekday(lines), "order_count") == n
    timed = lines.filter(F.col("order_time").isNotNull()).count()
    assert total(orders.daily_order_summary(lines, t["runner_orders"], t["pizza_names"]),
                 "line_count") == timed


def test_membership_prices_sum_to_spend(t):
    p, m, b = t["purchases"], t["menu"], t["members"]
    assert total(loyalty.purchases_with_membership(p, m, b, sort=False), "price") == total(
        loyalty.customer_spend(p, m), "total_spent")


def test_success_counts_match_deliveries(t):
    runs = t["runner_orders"]
    rate = {r.runner_id: r.successful_deliveries for r in delivery.runner_success_rate(runs).collect()
            if r.successful_deliveries}
    assert rate == {r.runner_id: r.successful_orders
                    for r in orders.deliveries_per_runner(runs).collect()}


def test_null_safe_counts_sum_to_delivered_lines(t):
    lines, runs = t["customer_orders"], t["runner_orders"]
    changes = orders.changes_per_customer_null_safe(lines, runs)
    assert total(changes, "at_least_one_change") + total(changes, "no_changes") == total(
        orders.delivered_by_type(lines, runs), "number_delivered")


def test_delivered_lines_subset_and_whole_orders(t):
    lines, runs = t["customer_orders"], t["runner_orders"]
    delivered = delivered_lines(lines, runs)
    picked = delivered_lines(lines, runs, rule="picked_up")
    assert delivered.select("order_id").subtract(picked.select("order_id")).count() == 0
    per_order = lines.groupBy("order_id").count().withColumnRenamed("count", "all_lines")
    kept = delivered.groupBy("order_id").count()
    assert kept.join(per_order, "order_id").filter(F.col("count") != F.col("all_lines")).count() == 0


def test_quarantine_partitions_lines(t):
    lines = t["customer_orders"]
    kept, quarantined = quality.split_order_lines(lines, t["pizza_names"], t["pizza_toppings"])
    assert kept.count() + quarantined.count() == lines.count()
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= set(
        quality.REASONS)
