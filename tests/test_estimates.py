"""Approximate analyses against brute force: distinct counts, quantiles and line fits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavola.operators.cleaning import fulfilled_runs
from tavola.plans import approx, delivery, orders
from tavola.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, f"{data_dir}/sf0.01")


def test_unique_orders_estimate_within_two_percent(t):
    lines = t["customer_orders"]
    exact = orders.unique_orders(lines).collect()[0][0]
    estimate = approx.approx_unique_orders(lines).collect()[0][0]
    assert exact > 1000
    assert abs(estimate - exact) <= 0.02 * exact


def test_small_distinct_counts_are_exact(spark):
    # Made-up order ids: 900 distinct values, each repeated three times.
    lines = spark.range(2700).select((F.col("id") % 900 + 10**9).alias("order_id"))
    assert approx.approx_unique_orders(lines).collect()[0][0] == 900.0


def test_daily_guests_within_two_percent(t):
    purchases = t["purchases"]
    exact = {r.order_date: r.n for r in purchases.filter(F.col("order_date").isNotNull())
             .groupBy("order_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    estimates = {r.order_date: r.guests_estimate
                 for r in approx.approx_daily_guests(purchases).collect()}
    assert estimates.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(estimates[day] - n) <= 0.02 * n


def test_duration_quantiles_within_rank_tolerance(t):
    runs = t["runner_orders"]
    durations = {}
    for r in fulfilled_runs(runs).filter(F.col("duration_min").isNotNull()).select(
            "runner_id", "duration_min").collect():
        durations.setdefault(r.runner_id, []).append(r.duration_min)
    result = {r.runner_id: r for r in delivery.delivery_duration_quantiles(runs).collect()}
    assert result.keys() == durations.keys()
    for runner, values in durations.items():
        values.sort()
        n = len(values)
        row = result[runner]
        assert row.delivered_orders == n
        for q, got in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} does not occur for courier {runner}"
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_line_fit_matches_least_squares(t):
    runs = t["runner_orders"]
    points = {}
    for r in (fulfilled_runs(runs)
              .filter(F.col("distance_km").isNotNull() & F.col("duration_min").isNotNull())
              .select("runner_id", "distance_km", "duration_min").collect()):
        points.setdefault(r.runner_id, []).append((float(r.distance_km), float(r.duration_min)))
    fits = {r.runner_id: r for r in delivery.delivery_minutes_fit(runs).collect()}
    expected = {k: v for k, v in points.items() if len({x for x, _ in v}) >= 2}
    assert fits.keys() == expected.keys()
    for runner, pts in expected.items():
        x = np.array([p[0] for p in pts])
        y = np.array([p[1] for p in pts])
        slope, intercept = np.polyfit(x, y, 1)
        row = fits[runner]
        assert row.n == len(pts)
        assert row.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert row.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)
        if len(set(y)) == 1:
            assert row.r2 is None
        else:
            r2 = 1 - ((y - (intercept + slope * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
            assert row.r2 == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_fit_needs_two_distances(spark):
    # Made-up courier orders: courier 1 always drives 5 km, courier 2 drives 2 and 4 km.
    runs = spark.createDataFrame([
        (1, 1, "2021-01-01 10:00:00", "5km", "10", None),
        (2, 1, "2021-01-01 11:00:00", "5km", "20", None),
        (3, 2, "2021-01-01 12:00:00", "2km", "10", None),
        (4, 2, "2021-01-01 13:00:00", "4km", "10", None),
    ], "order_id long, runner_id long, pickup_time string, distance string, duration string, "
       "cancellation string")
    rows = delivery.delivery_minutes_fit(runs).collect()
    assert [(r.runner_id, r.n, r.slope, r.r2) for r in rows] == [(2, 2, 0.0, None)]


def test_small_order_counts_are_exact(spark):
    # Made-up order ids: 2,000 sets of 999 distinct values, all sketched in one query.
    from tavola.plans.approx import LG_CONFIG_K
    ids = spark.range(2000 * 999).select((F.col("id") % 2000).alias("part"), "id")
    sizes = ids.groupBy("part").agg(F.theta_sketch_estimate(F.theta_sketch_agg("id", LG_CONFIG_K)).alias("n"))
    assert sizes.where("n != 999").count() == 0
