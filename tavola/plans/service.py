"""How customers rate deliveries, what moves their ratings, and when couriers are at work."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.numeric import cents, exact_ratio
from tavola.operators.cleaning import fulfilled_runs
from tavola.plans import duckdb_common as q
from tavola.plans.base import job_of

FACTORS = ("pickup_minutes", "duration_min", "pizza_count")


def rated_deliveries(lines: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per delivered order with lines: customer, courier, rating, wait, delivery time, speed and size.

    Only ratings from 1 to 5 count; any other order has a NULL ``rating``.  The
    wait runs from the order's earliest line to its pickup, in whole minutes.
    Lines are reduced to one row per order before they meet the courier orders.
    """
    orders = lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("pizza_count"))
    given = ratings.where(F.col("rating").between(1, 5)).select("order_id", "rating")
    speed = exact_ratio(cents(F.col("distance_km")) * F.lit(60), F.col("duration_min"), 2, num_scale=2)
    return fulfilled_runs(runs).join(orders, "order_id").join(given, "order_id", "left").select(
        "order_id", "customer_id", "runner_id", "rating", "order_time", "pickup_at",
        F.timestamp_diff("MINUTE", F.col("order_time"), F.col("pickup_at")).alias("pickup_minutes"),
        "duration_min", speed.alias("speed"), "pizza_count")


RATED_DELIVERIES_SQL = f"""
WITH {q.RUNS_CTE},
o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS pizza_count
      FROM customer_orders GROUP BY order_id)
SELECT r.order_id, o.customer_id, r.runner_id, g.rating, o.order_time, r.pickup_at,
       date_sub('minute', o.order_time, r.pickup_at) AS pickup_minutes, r.duration_min,
       {q.ratio(f"{q.cents('r.distance_km')} * 60", 'r.duration_min', 2, 2)} AS speed, o.pizza_count
FROM runs r JOIN o ON r.order_id = o.order_id
LEFT JOIN (SELECT * FROM ratings WHERE rating IN (1, 2, 3, 4, 5)) g ON r.order_id = g.order_id
WHERE r.is_delivered
"""


def solve_exactly(matrix: list[list[int]], right: list[int]) -> list[Fraction] | None:
    """The one solution of a square system of linear equations, or None if there is not exactly one."""
    rows = [[Fraction(v) for v in (*row, value)] for row, value in zip(matrix, right)]
    for k in range(len(rows)):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [v / rows[k][k] for v in rows[k]]
        for i in range(len(rows)):
            if i != k:
                rows[i] = [a - rows[i][k] * b for a, b in zip(rows[i], rows[k])]
    return [row[-1] for row in rows]


def rating_drivers(lines: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Least-squares fit of the rating on wait, delivery time and order size: ``factor, coefficient, orders``.

    Every rated order with a known wait and delivery time weighs the same.  All
    coefficients are NULL when the orders do not determine a single fit.  The
    orders are reduced to one row of sums of products; these are whole numbers,
    so whether there is a single fit is decided exactly.
    """
    terms = ("intercept", *FACTORS)
    fitted = rated_deliveries(lines, runs, ratings).dropna(subset=["rating", "pickup_minutes", "duration_min"])

    def total(a: str, b: str) -> Column:
        one, two = (F.lit(1) if c == "intercept" else F.col(c) for c in (a, b))
        return F.coalesce(F.sum((one.cast("long") * two).cast("decimal(20,0)")), F.lit(0)).alias(f"{a}*{b}")

    sums = fitted.agg(*[total(a, b) for k, a in enumerate(terms) for b in (*terms[k:], "rating")]).first()
    between = [[int(sums[f"{terms[min(i, j)]}*{terms[max(i, j)]}"]) for j in range(len(terms))] for i in range(len(terms))]
    fit = solve_exactly(between, [int(sums[f"{a}*rating"]) for a in terms])
    return lines.sparkSession.createDataFrame(
        [(factor, None if fit is None else float(fit[k]), between[0][0]) for k, factor in enumerate(terms)],
        "factor string, coefficient double, orders long")


def peak_deliveries_by_hour(runs: DataFrame) -> DataFrame:
    """Per clock hour with a pickup: ``hour_start, pickups, peak_deliveries``.

    A delivery is on the road from its pickup until its duration has passed; the
    peak is the largest number on the road at the moment of any of the hour's
    pickups.  Departures and arrivals are first added up per second, so that an
    hour holds a few thousand rows at most; how many are on the road when it
    begins follows from one row per earlier hour.
    """
    out = fulfilled_runs(runs).where("duration_min > 0")
    back = F.col("pickup_at") + F.make_dt_interval(mins=F.col("duration_min"))
    changes = out.select(F.inline(F.array(
        F.struct(F.col("pickup_at").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("picked_up")),
        F.struct(back.alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("picked_up")))))
    moment = F.col("moment")
    hour = F.make_timestamp_ntz(F.year(moment), F.month(moment), F.day(moment), F.hour(moment), F.lit(0), F.lit(0))
    seconds = changes.groupBy(hour.alias("hour_start"), "moment").agg(
        F.sum("change").alias("change"), F.sum("picked_up").alias("picked_up"))
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("hour_start").agg(F.sum("change").alias("net")).select(
        "hour_start", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("at_start"))
    so_far = Window.partitionBy("hour_start").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    return (seconds.withColumn("since_start", F.sum("change").over(so_far)).where("picked_up > 0")
            .groupBy("hour_start").agg(F.sum("picked_up").alias("pickups"), F.max("since_start").alias("most"))
            .join(hours, "hour_start")
            .select("hour_start", "pickups", (F.col("at_start") + F.col("most")).alias("peak_deliveries")))


# Compares every pickup with all deliveries that are out at its moment.
PEAK_DELIVERIES_BY_HOUR_SQL = f"""
WITH {q.RUNS_CTE},
d AS (SELECT order_id, pickup_at AS p, pickup_at + duration_min * INTERVAL 1 MINUTE AS e
      FROM runs WHERE is_delivered AND duration_min > 0),
m AS (SELECT p, count(*) AS n FROM d GROUP BY p),
c AS (SELECT m.p, any_value(m.n) AS n, count(*) AS on_road FROM m JOIN d ON d.p <= m.p AND d.e > m.p GROUP BY m.p)
SELECT date_trunc('hour', p) AS hour_start, CAST(sum(n) AS BIGINT) AS pickups, max(on_road) AS peak_deliveries
FROM c GROUP BY 1
"""


def _joined_spans(spans: DataFrame, keys: tuple[str, ...], gap_minutes: int) -> DataFrame:
    """Spans of the same keys joined wherever the next one starts less than ``gap_minutes`` after the last pickup."""
    in_order = Window.partitionBy(*keys).orderBy("shift_start")
    pause = F.timestamp_diff("MINUTE", F.lag("last_pickup").over(in_order), F.col("shift_start"))
    numbered = (spans.withColumn("starts", F.when(pause < gap_minutes, 0).otherwise(1))
                .withColumn("shift", F.sum("starts").over(in_order)))
    return numbered.groupBy(*keys, "shift").agg(
        F.min("shift_start").alias("shift_start"), F.max("last_pickup").alias("last_pickup"), F.max("shift_end").alias("shift_end"),
        *(F.sum(c).alias(c) for c in ("picked_up_orders", "delivered_orders", "total_km"))).drop("shift")


def courier_shifts(runs: DataFrame, gap_minutes: int = 240) -> DataFrame:
    """One row per courier and shift: ``runner_id, shift_start, shift_end, picked_up_orders, delivered_orders, total_km``.

    A pickup ``gap_minutes`` or more after the courier's previous one starts a new
    shift.  A shift ends when the last of its deliveries does.  Pickups are joined to
    spans within each day first, so that a courier with very many orders is not
    sorted in one task; the few spans of each day are then joined across days.
    """
    ends = F.col("pickup_at") + F.make_dt_interval(mins=F.coalesce("duration_min", F.lit(0)))
    moments = fulfilled_runs(runs, "picked_up").groupBy("runner_id", F.to_date("pickup_at").alias("day"), "pickup_at").agg(
        F.max(ends).alias("shift_end"), F.count(F.lit(1)).alias("picked_up_orders"), F.count_if("is_delivered").alias("delivered_orders"),
        F.coalesce(F.sum("distance_km"), F.lit(0)).alias("total_km"))
    spans = moments.withColumnRenamed("pickup_at", "shift_start").withColumn("last_pickup", F.col("shift_start"))
    shifts = _joined_spans(_joined_spans(spans, ("runner_id", "day"), gap_minutes), ("runner_id",), gap_minutes)
    return shifts.select("runner_id", "shift_start", "shift_end", "picked_up_orders", "delivered_orders",
                         F.col("total_km").cast("decimal(20,2)").alias("total_km"))


COURIER_SHIFTS_SQL = f"""
WITH {q.RUNS_CTE},
p AS (SELECT *, CASE WHEN pickup_at - lag(pickup_at) OVER (PARTITION BY runner_id ORDER BY pickup_at) < INTERVAL 240 MINUTE
                     THEN 0 ELSE 1 END AS starts
      FROM runs WHERE is_picked_up),
s AS (SELECT *, sum(starts) OVER (PARTITION BY runner_id ORDER BY pickup_at) AS shift FROM p)
SELECT runner_id, min(pickup_at) AS shift_start, max(pickup_at + coalesce(duration_min, 0) * INTERVAL 1 MINUTE) AS shift_end,
       count(*) AS picked_up_orders, count(*) FILTER (is_delivered) AS delivered_orders,
       CAST(coalesce(sum(distance_km), 0) AS DECIMAL(20,2)) AS total_km
FROM s GROUP BY runner_id, shift
"""


rated_deliveries_job = job_of(rated_deliveries, "customer_orders", "runner_orders", "ratings")
rating_drivers_job = job_of(rating_drivers, "customer_orders", "runner_orders", "ratings")
peak_deliveries_by_hour_job = job_of(peak_deliveries_by_hour, "runner_orders")
courier_shifts_job = job_of(courier_shifts, "runner_orders")
