"""Courier and delivery-experience analyses.

Waits and preparation times are whole minutes truncated toward zero
(``timestamp_diff``), negative when the pickup is earlier than the order.
Means, speeds and shares are rounded half away from zero from exact integers
(:mod:`tavola.functions.numeric`), so every engine reports the same digits.
Distances stay decimal throughout; pay is exact decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.numeric import cents, exact_ratio, exact_ratio_units, period_number
from tavola.operators.cleaning import clean_deliveries, delivered_lines, fulfilled_runs
from tavola.operators.pricing import runner_pay
from tavola.plans import duckdb_common as q
from tavola.plans.base import job_of

WEIGHTS = ("line", "order")
SIGNUP_START = "2021-01-01"


def _minutes(start: str | Column, end: str | Column) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MINUTE", start, end)


def _check_weight(weight: str) -> None:
    if weight not in WEIGHTS:
        raise ValueError(f"weight must be one of {WEIGHTS}, not {weight!r}")


def signups_per_week(runners: DataFrame, start: str | dt.date = SIGNUP_START,
                     period_days: int = 7, sort: bool = True) -> DataFrame:
    """Couriers registered per seven-day period counted from ``start``: ``week_number, runners_signed_up``.

    Period 1 is ``start`` through six days later; earlier dates give 0 or
    less.  These are not calendar weeks.  A NULL date forms its own row.
    """
    counted = (runners.groupBy(period_number(F.col("registration_date"), start, period_days)
                               .alias("week_number"))
               .agg(F.count(F.lit(1)).cast("long").alias("runners_signed_up")))
    return counted.orderBy("week_number") if sort else counted


SIGNUPS_PER_WEEK_SQL = f"""
SELECT {q.week('registration_date')} AS week_number, CAST(count(*) AS BIGINT) AS runners_signed_up
FROM runners GROUP BY 1
"""


def _order_waits(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per delivered order with lines: runner, line count and minutes from earliest order time to pickup."""
    return (delivered_lines(lines, runs)
            .groupBy("order_id", "runner_id", "pickup_at")
            .agg(F.count(F.lit(1)).alias("pizzas"), F.min("order_time").alias("first_time"))
            .withColumn("wait", _minutes("first_time", "pickup_at")))


def avg_pickup_minutes(lines: DataFrame, runs: DataFrame, weight: str = "line") -> DataFrame:
    """Mean minutes from ordering to pickup per courier: ``runner_id, avg_pickup_minutes``.

    ``weight='line'`` (the original analysis) averages over delivered lines, so
    a three-pizza order weighs three times; ``weight='order'`` counts each
    delivered order once, from its earliest order time.
    """
    _check_weight(weight)
    if weight == "line":
        waits = delivered_lines(lines, runs).select(
            "runner_id", _minutes("order_time", "pickup_at").alias("wait"))
    else:
        waits = _order_waits(lines, runs).select("runner_id", "wait")
    return waits.groupBy("runner_id").agg(
        exact_ratio(F.sum("wait"), F.count("wait"), 2).alias("avg_pickup_minutes"))


def avg_pickup_minutes_per_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """:func:`avg_pickup_minutes` with each delivered order counted once."""
    return avg_pickup_minutes(lines, runs, weight="order")


AVG_PICKUP_MINUTES_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE},
w AS (SELECT runner_id, date_sub('minute', order_time, pickup_at) AS wait FROM dl)
SELECT runner_id, {q.ratio('sum(wait)', 'count(wait)', 2)} AS avg_pickup_minutes
FROM w GROUP BY runner_id
"""

AVG_PICKUP_MINUTES_PER_ORDER_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE},
o AS (SELECT order_id, runner_id, min(order_time) AS t, any_value(pickup_at) AS p
      FROM dl GROUP BY order_id, runner_id),
w AS (SELECT runner_id, date_sub('minute', t, p) AS wait FROM o)
SELECT runner_id, {q.ratio('sum(wait)', 'count(wait)', 2)} AS avg_pickup_minutes
FROM w GROUP BY runner_id
"""


def prep_time_by_order_size(lines: DataFrame, runs: DataFrame, sort: bool = True) -> DataFrame:
    """Mean preparation minutes of delivered orders by their number of lines.

    Output ``pizzas_in_order, avg_prep_time``, ordered by size.  Each order is
    reduced once (shuffle on order id); the second aggregation has one row per
    order size.
    """
    result = (_order_waits(lines, runs)
              .groupBy(F.col("pizzas").cast("long").alias("pizzas_in_order"))
              .agg(exact_ratio(F.sum("wait"), F.count("wait"), 2).alias("avg_prep_time")))
    return result.orderBy("pizzas_in_order") if sort else result


PREP_TIME_BY_ORDER_SIZE_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE},
o AS (SELECT order_id, count(*) AS n, date_sub('minute', min(order_time), any_value(pickup_at)) AS wait
      FROM dl GROUP BY order_id)
SELECT CAST(n AS BIGINT) AS pizzas_in_order, {q.ratio('sum(wait)', 'count(wait)', 2)} AS avg_prep_time
FROM o GROUP BY n
"""


def avg_distance_per_customer(lines: DataFrame, runs: DataFrame, weight: str = "line") -> DataFrame:
    """Mean delivery distance per customer to 6 places: ``customer_id, avg_distance``.

    ``weight='line'`` (the original analysis) counts an order once per line;
    ``weight='order'`` counts each (customer, order) pair once.
    """
    _check_weight(weight)
    dl = delivered_lines(lines, runs)
    if weight == "line":
        dist = dl.select("customer_id", cents(F.col("distance_km")).alias("c"))
    else:
        dist = (dl.groupBy("customer_id", "order_id")
                .agg(F.first("distance_km", ignorenulls=True).alias("d"))
                .select("customer_id", cents(F.col("d")).alias("c")))
    return dist.groupBy("customer_id").agg(
        exact_ratio(F.sum("c"), F.count("c"), 6, num_scale=2).alias("avg_distance"))


def avg_distance_per_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """:func:`avg_distance_per_customer` with each delivered order counted once."""
    return avg_distance_per_customer(lines, runs, weight="order")


AVG_DISTANCE_PER_CUSTOMER_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE}
SELECT customer_id,
       {q.ratio(f"sum({q.cents('distance_km')})", 'count(distance_km)', 6, 2)} AS avg_distance
FROM dl GROUP BY customer_id
"""

AVG_DISTANCE_PER_ORDER_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE},
o AS (SELECT DISTINCT customer_id, order_id, distance_km FROM dl)
SELECT customer_id,
       {q.ratio(f"sum({q.cents('distance_km')})", 'count(distance_km)', 6, 2)} AS avg_distance
FROM o GROUP BY customer_id
"""


def delivery_time_range(runs: DataFrame) -> DataFrame:
    """Longest minus shortest duration over delivered orders: ``largest_difference``."""
    return fulfilled_runs(runs).agg(
        (F.max("duration_min") - F.min("duration_min")).cast("int").alias("largest_difference"))


DELIVERY_TIME_RANGE_SQL = f"""
WITH {q.RUNS_CTE}
SELECT CAST(max(duration_min) - min(duration_min) AS INTEGER) AS largest_difference
FROM runs WHERE is_delivered
"""


def _speed_units(distance_km: Column, duration_min: Column) -> Column:
    """km/h x 100, rounded half away from zero; NULL for a zero or missing duration."""
    return exact_ratio_units(cents(distance_km) * F.lit(60), duration_min, 2, num_scale=2)


def delivery_speed(runs: DataFrame, sort: bool = True) -> DataFrame:
    """Speed of each delivered order in km/h to 2 places: ``runner_id, order_id, speed``."""
    result = fulfilled_runs(runs).select(
        "runner_id", "order_id",
        exact_ratio(cents(F.col("distance_km")) * F.lit(60), F.col("duration_min"), 2, num_scale=2)
        .alias("speed"))
    return result.orderBy("runner_id", "order_id") if sort else result


DELIVERY_SPEED_SQL = f"""
WITH {q.RUNS_CTE}
SELECT runner_id, order_id,
       {q.ratio(f"{q.cents('distance_km')} * 60", 'duration_min', 2, 2)} AS speed
FROM runs WHERE is_delivered
"""


def runner_success_rate(runs: DataFrame) -> DataFrame:
    """Delivered share of each courier's orders, in percent to 2 places.

    Output ``runner_id, total_orders, successful_deliveries, success_rate_percent``.
    """
    counted = clean_deliveries(runs).groupBy("runner_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.sum(F.col("is_delivered").cast("long")).alias("successful_deliveries"))
    return counted.withColumn(
        "success_rate_percent",
        exact_ratio(F.col("successful_deliveries") * F.lit(100), F.col("total_orders"), 2))


RUNNER_SUCCESS_RATE_SQL = f"""
WITH {q.RUNS_CTE},
c AS (SELECT runner_id, count(*) AS t, sum(CASE WHEN is_delivered THEN 1 ELSE 0 END) AS s
      FROM runs GROUP BY runner_id)
SELECT runner_id, CAST(t AS BIGINT) AS total_orders, CAST(s AS BIGINT) AS successful_deliveries,
       {q.ratio('s * 100', 't', 2)} AS success_rate_percent
FROM c
"""


def runner_pay_by_week(runs: DataFrame, start: str | dt.date = SIGNUP_START,
                       period_days: int = 7) -> DataFrame:
    """Courier pay and deliveries per courier and seven-day period of the pickup date.

    Output ``runner_id, week_number, picked_up_orders, delivered_orders,
    total_km, pay``; pay is 0.30 per km, exact.
    """
    picked = fulfilled_runs(runs, "picked_up")
    week = period_number(F.to_date("pickup_at"), start, period_days).alias("week_number")
    counted = picked.groupBy("runner_id", week).agg(
        F.count(F.lit(1)).cast("long").alias("picked_up_orders"),
        F.sum(F.col("is_delivered").cast("long")).alias("delivered_orders"),
        F.coalesce(F.sum("distance_km"), F.lit(0)).cast("decimal(20,2)").alias("total_km"))
    return counted.withColumn("pay", runner_pay(F.col("total_km")))


RUNNER_PAY_BY_WEEK_SQL = f"""
WITH {q.RUNS_CTE}
SELECT runner_id, {q.week('CAST(pickup_at AS DATE)')} AS week_number,
       CAST(count(*) AS BIGINT) AS picked_up_orders,
       CAST(sum(CASE WHEN is_delivered THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders,
       CAST(coalesce(sum(distance_km), 0) AS DECIMAL(20,2)) AS total_km,
       {q.pay('coalesce(sum(distance_km), 0)')} AS pay
FROM runs WHERE is_picked_up
GROUP BY 1, 2
"""


def runner_ratings(runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """How customers rated each courier: ``runner_id, delivered_orders, rated_orders, avg_rating``.

    Only delivered orders count, and only ratings from 1 to 5: 0 was sent without
    choosing a star.  ``avg_rating`` is NULL for a courier without any.
    """
    given = ratings.where(F.col("rating").between(1, 5)).select("order_id", "rating")
    per_runner = (fulfilled_runs(runs, "delivered").select("order_id", "runner_id").join(given, "order_id", "left")
                  .groupBy("runner_id").agg(F.count(F.lit(1)).alias("delivered_orders"), F.count("rating").alias("rated_orders"),
                                            F.sum("rating").alias("stars")))
    return per_runner.select("runner_id", "delivered_orders", "rated_orders",
                             exact_ratio(F.col("stars"), F.col("rated_orders"), 2).alias("avg_rating"))


RUNNER_RATINGS_SQL = f"""
WITH {q.RUNS_CTE}
SELECT runner_id, CAST(count(*) AS BIGINT) AS delivered_orders, CAST(count(rating) AS BIGINT) AS rated_orders,
       {q.ratio('sum(rating)', 'count(rating)', 2)} AS avg_rating
FROM runs LEFT JOIN (SELECT order_id, rating FROM ratings WHERE rating BETWEEN 1 AND 5) g USING (order_id)
WHERE is_delivered GROUP BY runner_id
"""


def runner_scorecard(runners: DataFrame, runs: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per courier in runners or courier orders: volumes, success, speed, wait, distance, pay.

    Lines are reduced to one row per order (earliest order time) before they
    meet the courier orders; everything else is one aggregation per courier.
    """
    first_times = lines.groupBy("order_id").agg(F.min("order_time").alias("first_time"))
    cleaned = clean_deliveries(runs).join(first_times, "order_id", "left")
    delivered = F.col("is_delivered")
    speed = _speed_units(F.col("distance_km"), F.col("duration_min"))
    wait = _minutes("first_time", "pickup_at")
    per_runner = cleaned.groupBy("runner_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.sum(delivered.cast("long")).alias("successful_deliveries"),
        F.sum(F.when(delivered, speed)).alias("speed_sum"),
        F.count(F.when(delivered, speed)).alias("speed_n"),
        F.sum(F.when(delivered, wait)).alias("wait_sum"),
        F.count(F.when(delivered, wait)).alias("wait_n"),
        F.sum(F.when(delivered, F.col("distance_km"))).alias("km"))
    ids = runners.select("runner_id").unionByName(runs.select("runner_id")).distinct()
    card = (ids.join(runners.select("runner_id", "registration_date"), "runner_id", "left")
            .join(per_runner, "runner_id", "left"))
    total_km = F.coalesce(F.col("km"), F.lit(0)).cast("decimal(20,2)")
    return card.select(
        "runner_id", "registration_date",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("successful_deliveries", F.lit(0)).cast("long").alias("successful_deliveries"),
        exact_ratio(F.col("successful_deliveries") * F.lit(100), F.col("total_orders"), 2)
        .alias("success_rate_percent"),
        exact_ratio(F.col("speed_sum"), F.col("speed_n"), 2, num_scale=2).alias("avg_speed"),
        exact_ratio(F.col("wait_sum"), F.col("wait_n"), 2).alias("avg_pickup_minutes"),
        total_km.alias("total_km"),
        runner_pay(total_km).alias("pay"),
    )


RUNNER_SCORECARD_SQL = f"""
WITH {q.RUNS_CTE},
lo AS (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY order_id),
x AS (SELECT r.*, {q.ratio_units(f"{q.cents('r.distance_km')} * 60", 'r.duration_min', 2, 2)} AS sp,
             date_sub('minute', lo.t, r.pickup_at) AS w
      FROM runs r LEFT JOIN lo ON r.order_id = lo.order_id),
per AS (
  SELECT runner_id, count(*) AS total, sum(CASE WHEN is_delivered THEN 1 ELSE 0 END) AS succ,
         sum(CASE WHEN is_delivered THEN sp END) AS sp_sum, count(CASE WHEN is_delivered THEN sp END) AS sp_n,
         sum(CASE WHEN is_delivered THEN w END) AS w_sum, count(CASE WHEN is_delivered THEN w END) AS w_n,
         sum(CASE WHEN is_delivered THEN distance_km END) AS km
  FROM x GROUP BY runner_id),
ids AS (SELECT runner_id FROM runners UNION SELECT runner_id FROM runner_orders)
SELECT ids.runner_id, rr.registration_date,
       CAST(coalesce(per.total, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(per.succ, 0) AS BIGINT) AS successful_deliveries,
       {q.ratio('per.succ * 100', 'per.total', 2)} AS success_rate_percent,
       {q.ratio('per.sp_sum', 'per.sp_n', 2, 2)} AS avg_speed,
       {q.ratio('per.w_sum', 'per.w_n', 2)} AS avg_pickup_minutes,
       CAST(coalesce(per.km, 0) AS DECIMAL(20,2)) AS total_km,
       {q.pay('coalesce(per.km, 0)')} AS pay
FROM ids LEFT JOIN runners rr ON ids.runner_id = rr.runner_id
LEFT JOIN per ON ids.runner_id = per.runner_id
"""


def delivery_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile delivery minutes per courier.

    Output ``runner_id, delivered_orders, p50_minutes, p90_minutes``.  The
    quantiles are values that occur in the data, with rank error at most
    ``n / accuracy``; each task keeps a bounded quantile summary per courier,
    so a busy courier never gathers its durations in one place.
    """
    timed = fulfilled_runs(runs).filter(F.col("duration_min").isNotNull())
    result = timed.groupBy("runner_id").agg(
        F.count(F.lit(1)).cast("long").alias("delivered_orders"),
        F.percentile_approx("duration_min", [0.5, 0.9], accuracy).alias("q"))
    return result.select("runner_id", "delivered_orders",
                         F.col("q")[0].cast("int").alias("p50_minutes"),
                         F.col("q")[1].cast("int").alias("p90_minutes"))


def delivery_minutes_fit(runs: DataFrame) -> DataFrame:
    """Per courier, the least-squares line ``duration_min = intercept + slope * distance_km``.

    Output ``runner_id, n, slope, intercept, r2`` for couriers with at least
    two delivered orders of different distances; r2 is NULL when all
    durations are equal.  Computed with Spark's streaming regression
    aggregates, one small state per courier and task.
    """
    timed = (fulfilled_runs(runs)
             .filter(F.col("distance_km").isNotNull() & F.col("duration_min").isNotNull())
             .select("runner_id", F.col("distance_km").cast("double").alias("x"),
                     F.col("duration_min").cast("double").alias("y")))
    fit = timed.groupBy("runner_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2_raw"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"))
    return (fit.filter(F.col("x_min") < F.col("x_max"))
            .select("runner_id", "n", "slope", "intercept",
                    F.when(F.col("y_min") < F.col("y_max"), F.col("r2_raw")).alias("r2")))


signups_per_week_job = job_of(signups_per_week, "runners")
avg_pickup_minutes_job = job_of(avg_pickup_minutes, "customer_orders", "runner_orders")
avg_pickup_minutes_per_order_job = job_of(avg_pickup_minutes_per_order, "customer_orders",
                                          "runner_orders")
prep_time_by_order_size_job = job_of(prep_time_by_order_size, "customer_orders", "runner_orders")
avg_distance_per_customer_job = job_of(avg_distance_per_customer, "customer_orders",
                                       "runner_orders")
avg_distance_per_order_job = job_of(avg_distance_per_order, "customer_orders", "runner_orders")
delivery_time_range_job = job_of(delivery_time_range, "runner_orders")
delivery_speed_job = job_of(delivery_speed, "runner_orders")
runner_success_rate_job = job_of(runner_success_rate, "runner_orders")
runner_pay_by_week_job = job_of(runner_pay_by_week, "runner_orders")
runner_scorecard_job = job_of(runner_scorecard, "runners", "runner_orders", "customer_orders")
delivery_duration_quantiles_job = job_of(delivery_duration_quantiles, "runner_orders")
delivery_minutes_fit_job = job_of(delivery_minutes_fit, "runner_orders")


def courier_on_time_share(lines: DataFrame, runs: DataFrame, target_minutes: int = 30,
                          start: str | dt.date = SIGNUP_START, period_days: int = 7) -> DataFrame:
    """Per courier and seven-day period of the pickup date: delivered orders picked up on time.

    An order is on time when it is picked up no later than ``target_minutes``
    after its earliest order time, to the second; orders with no known order time are
    left out.  Output ``runner_id, week_number, timed_orders, on_time_orders,
    on_time_percent``.
    """
    waits = _order_waits(lines, runs).filter(F.col("wait").isNotNull())
    week = period_number(F.to_date("pickup_at"), start, period_days).alias("week_number")
    on_time = F.col("pickup_at") <= F.col("first_time") + F.make_dt_interval(mins=F.lit(target_minutes))
    counted = waits.groupBy("runner_id", week).agg(
        F.count(F.lit(1)).cast("long").alias("timed_orders"),
        F.count(F.when(on_time, 1)).cast("long").alias("on_time_orders"))
    return counted.withColumn(
        "on_time_percent",
        exact_ratio(F.col("on_time_orders") * F.lit(100), F.col("timed_orders"), 2))


COURIER_ON_TIME_SHARE_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE},
o AS (SELECT order_id, runner_id, any_value(pickup_at) AS p,
             any_value(pickup_at) - min(order_time) AS wait
      FROM dl GROUP BY order_id, runner_id),
c AS (SELECT runner_id, {q.week('CAST(p AS DATE)')} AS week_number, count(*) AS n,
             count(*) FILTER (WHERE wait <= INTERVAL 30 MINUTE) AS k
      FROM o WHERE wait IS NOT NULL GROUP BY 1, 2)
SELECT runner_id, week_number, CAST(n AS BIGINT) AS timed_orders, CAST(k AS BIGINT) AS on_time_orders,
       {q.ratio('k * 100', 'n', 2)} AS on_time_percent
FROM c
"""

courier_on_time_share_job = job_of(courier_on_time_share, "customer_orders", "runner_orders")
runner_ratings_job = job_of(runner_ratings, "runner_orders", "ratings")
