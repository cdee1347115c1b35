"""Forecast of each topping's daily demand, to order stock four weeks ahead.

A topping's expected demand on a weekday lies between its mean on that weekday and
its mean over all weekdays, both over the last weeks before the forecast.  How far it
leans to the weekday follows from the data: weekdays whose means differ no more than
chance makes them differ count as equal, clear weekly patterns are followed in full.

Demand is counted per topping and day in one pass over the order lines; all that
follows has one row per topping and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.operators.cleaning import lines_of_fulfilled_orders
from tavola.operators.ingredients import line_ingredients
from tavola.plans.base import job_of, staged

DAYS_AHEAD = 28


def daily_demand(lines: DataFrame, runs: DataFrame, recipes: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Portions of each topping in delivered lines ordered on each day of a span: ``topping_id, day, portions``."""
    within = lines.filter((F.col("order_time") >= F.lit(first_day)) & (F.col("order_time") < F.lit(last_day + dt.timedelta(days=1))))
    dated = lines_of_fulfilled_orders(within, runs).withColumn("day", F.to_date("order_time"))
    return line_ingredients(dated, recipes, ("day",)).groupBy("topping_id", "day").agg(F.count(F.lit(1)).alias("portions"))


def expected_by_weekday(seen: DataFrame) -> DataFrame:
    """Expected demand per ``phase``, ``topping_id`` and ``weekday`` from ``portions`` of days seen before the phase."""
    weekdays = seen.groupBy("phase", "topping_id", "weekday").agg(
        F.avg("portions").alias("mean"), (F.coalesce(F.var_samp("portions"), F.lit(0.0)) / F.count(F.lit(1))).alias("noise"))
    topping = Window.partitionBy("phase", "topping_id")
    spread = F.greatest(F.var_samp("mean").over(topping) - F.avg("noise").over(topping), F.lit(0.0))
    lean = F.coalesce(spread / F.nullif(spread + F.avg("noise").over(topping), F.lit(0.0)), F.lit(0.0))
    overall = F.avg("mean").over(topping)
    return weekdays.select("phase", "topping_id", "weekday", F.round(overall + lean * (F.col("mean") - overall), 4).alias("forecast"))


def topping_demand_forecast(lines: DataFrame, runs: DataFrame, recipes: DataFrame, toppings: DataFrame,
                            end_day: str | dt.date = "2021-12-31", weeks_seen: int = 12) -> DataFrame:
    """Daily portions of every topping for the 28 days through ``end_day`` ('test') and the 28 after it ('next').

    Output ``topping_id, topping_name, day, phase, actual, forecast``.  Each phase is
    forecast from the ``weeks_seen`` weeks before its first day only, so test days show
    how good the method is; ``actual`` is NULL on next days.  Days without delivered
    portions count as 0.
    """
    end = dt.date.fromisoformat(end_day) if isinstance(end_day, str) else end_day
    starts = {"test": end - dt.timedelta(days=DAYS_AHEAD - 1), "next": end + dt.timedelta(days=1)}
    first = starts["test"] - dt.timedelta(weeks=weeks_seen)
    demand = staged(daily_demand(lines, runs, recipes, first, end), "daily-demand")
    phases = F.inline(F.array(*(F.struct(F.lit(phase).alias("phase"), F.lit(day).alias("start")) for phase, day in starts.items())))
    days = (toppings.select("topping_id", "topping_name", phases)
            .withColumn("day", F.explode(F.sequence(F.date_sub("start", 7 * weeks_seen), F.date_add("start", DAYS_AHEAD - 1))))
            .join(demand, ["topping_id", "day"], "left")
            .withColumns({"portions": F.coalesce("portions", F.lit(0)), "weekday": F.dayofweek("day")}))
    expected = expected_by_weekday(days.filter("day < start"))
    return days.filter("day >= start").join(expected, ["phase", "topping_id", "weekday"]).select(
        "topping_id", "topping_name", "day", "phase", F.when(F.col("phase") == "test", F.col("portions")).alias("actual"), "forecast")


topping_demand_forecast_job = job_of(topping_demand_forecast, "customer_orders", "runner_orders", "pizza_recipes", "pizza_toppings")
