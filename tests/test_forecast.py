"""Topping forecasts: better than repeating the last four weeks, blind to the days they are tested on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tavola.plans.forecast import daily_demand, expected_by_weekday, topping_demand_forecast
from tavola.sources.tables import load_tables

NAMES = ("customer_orders", "runner_orders", "pizza_recipes", "pizza_toppings")


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_errors_are_no_larger_than_repeating_old_demand(spark, data_dir, scale):
    t = load_tables(spark, f"{data_dir}/{scale}", NAMES)
    rows = topping_demand_forecast(*(t[n] for n in NAMES)).collect()
    assert len(rows) == 2 * 28 * t["pizza_toppings"].count()
    assert all(r["forecast"] >= 0 and (r["actual"] is None) == (r["phase"] == "next") for r in rows)
    demand = daily_demand(t["customer_orders"], t["runner_orders"], t["pizza_recipes"], dt.date(2021, 11, 6), dt.date(2021, 12, 31))
    before = {(r["topping_id"], r["day"]): r["portions"] for r in demand.collect()}
    test = [r for r in rows if r["phase"] == "test"]
    assert [r["actual"] for r in test] == [before.get((r["topping_id"], r["day"]), 0) for r in test]
    repeated = sum(abs(before.get((r["topping_id"], r["day"] - dt.timedelta(days=28)), 0) - r["actual"]) for r in test)
    assert sum(abs(r["forecast"] - r["actual"]) for r in test) <= repeated


def test_test_days_change_no_test_forecast(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001", NAMES)
    without = t["customer_orders"].filter(F.col("order_time") < F.lit(dt.date(2021, 12, 4)))

    def forecasts(lines):
        frame = topping_demand_forecast(lines, *(t[n] for n in NAMES[1:])).filter("phase = 'test'")
        return sorted(tuple(r) for r in frame.select("topping_id", "day", "forecast").collect())

    assert forecasts(without) == forecasts(t["customer_orders"])


def test_clear_weekly_pattern_is_followed_and_noise_is_not(spark):
    days = [(1, "steady", wd, 10 * wd) for wd in range(1, 8) for _ in range(4)]
    days += [(2, "noisy", wd, 10 + (9 if (k + wd) % 2 else -9)) for wd in range(1, 8) for k in range(4)]
    rows = expected_by_weekday(spark.createDataFrame(days, "topping_id int, phase string, weekday int, portions long")).collect()
    assert {r["weekday"]: r["forecast"] for r in rows if r["topping_id"] == 1} == {wd: 10.0 * wd for wd in range(1, 8)}
    assert {r["forecast"] for r in rows if r["topping_id"] == 2} == {10.0}
