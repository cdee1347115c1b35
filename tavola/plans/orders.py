"""Order-volume analyses of the delivery service.

A *line* is one pizza in an order; repeated (re-sent) lines count each time.
Delivered and picked-up orders follow :func:`tavola.operators.cleaning.flag_deliveries`.
The lines-to-courier-orders join is the one fact-to-fact join; courier orders
are filtered and pruned to ``order_id`` before it, and it becomes a semi join
wherever no courier column is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.lists import is_blank_text, is_empty_list
from tavola.functions.numeric import cents, exact_ratio
from tavola.operators.cleaning import clean_deliveries, delivery_flags, lines_of_fulfilled_orders
from tavola.operators.pricing import base_price
from tavola.plans import duckdb_common as q
from tavola.plans.base import job_of


def total_items_ordered(lines: DataFrame) -> DataFrame:
    """Number of pizzas ordered, cancelled or not: ``total_pizzas``."""
    return lines.agg(F.count(F.lit(1)).cast("long").alias("total_pizzas"))


TOTAL_ITEMS_ORDERED_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_pizzas FROM customer_orders"


def unique_orders(lines: DataFrame) -> DataFrame:
    """Number of distinct order ids among the lines: ``unique_orders``."""
    return lines.agg(F.count_distinct("order_id").cast("long").alias("unique_orders"))


UNIQUE_ORDERS_SQL = "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders FROM customer_orders"


def deliveries_per_runner(runs: DataFrame) -> DataFrame:
    """Delivered orders per courier, lines or not: ``runner_id, successful_orders``."""
    return (delivery_flags(runs).filter("is_delivered")
            .groupBy("runner_id").agg(F.count(F.lit(1)).cast("long").alias("successful_orders")))


DELIVERIES_PER_RUNNER_SQL = f"""
WITH {q.RUNS_CTE}
SELECT runner_id, CAST(count(*) AS BIGINT) AS successful_orders FROM runs WHERE is_delivered
GROUP BY runner_id
"""


def delivered_by_type(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered lines per pizza id, named or not: ``pizza_id, number_delivered``."""
    return (lines_of_fulfilled_orders(lines, runs).groupBy("pizza_id")
            .agg(F.count(F.lit(1)).cast("long").alias("number_delivered")))


DELIVERED_BY_TYPE_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE}
SELECT pizza_id, CAST(count(*) AS BIGINT) AS number_delivered FROM dl GROUP BY pizza_id
"""


def customer_type_counts(lines: DataFrame, names: DataFrame, sort: bool = True) -> DataFrame:
    """Lines per customer and pizza name, any delivery state: ``customer_id, pizza_name, order_count``.

    Lines are counted per (customer, pizza id) before the name lookup.
    Ordered by customer unless ``sort=False``.
    """
    per_type = lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("n"))
    counted = (per_type.join(names.select("pizza_id", "pizza_name"), "pizza_id", "inner")
               .groupBy("customer_id", "pizza_name")
               .agg(F.sum("n").cast("long").alias("order_count")))
    return counted.orderBy("customer_id") if sort else counted


CUSTOMER_TYPE_COUNTS_SQL = """
SELECT l.customer_id, n.pizza_name, CAST(count(*) AS BIGINT) AS order_count
FROM customer_orders l JOIN pizza_names n ON l.pizza_id = n.pizza_id
GROUP BY l.customer_id, n.pizza_name
"""


def largest_delivered_order(lines: DataFrame, runs: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` delivered orders with the most lines, ties to the smaller id: ``order_id, max_number``."""
    sizes = (lines_of_fulfilled_orders(lines, runs).groupBy("order_id")
             .agg(F.count(F.lit(1)).cast("long").alias("max_number")))
    return sizes.orderBy(F.col("max_number").desc(), "order_id").limit(k)


LARGEST_DELIVERED_ORDER_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE}
SELECT order_id, CAST(count(*) AS BIGINT) AS max_number FROM dl GROUP BY order_id
ORDER BY max_number DESC, order_id LIMIT 1
"""


def _count_if(condition) -> F.Column:
    return F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("long")


def changes_per_customer(lines: DataFrame, runs: DataFrame,
                         null_exclusions_as_empty: bool = False) -> DataFrame:
    """Delivered lines per customer with at least one change and with none.

    By default a NULL exclusions list is neither a change nor "no change" (the
    original rule), so such a line with no extras lands in neither count.
    ``null_exclusions_as_empty=True`` treats NULL as empty, and the two counts
    then sum to the customer's delivered lines.
    """
    delivered = lines_of_fulfilled_orders(lines, runs)
    extras_empty = is_empty_list("extras")
    if null_exclusions_as_empty:
        excl_empty = is_empty_list("exclusions")
        changed = ~excl_empty | ~extras_empty
        unchanged = excl_empty & extras_empty
    else:
        excl = F.col("exclusions")
        excl_blank = excl.isNotNull() & is_blank_text(excl)
        changed = (excl.isNotNull() & ~is_blank_text(excl)) | ~extras_empty
        unchanged = excl_blank & extras_empty
    return delivered.groupBy("customer_id").agg(
        _count_if(changed).alias("at_least_one_change"),
        _count_if(unchanged).alias("no_changes"))


def changes_per_customer_null_safe(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """:func:`changes_per_customer` with NULL exclusions counted as no change."""
    return changes_per_customer(lines, runs, null_exclusions_as_empty=True)


CHANGES_PER_CUSTOMER_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE}
SELECT customer_id,
  CAST(sum(CASE WHEN (exclusions IS NOT NULL AND NOT {q.empty('exclusions')})
                  OR NOT {q.empty('extras')} THEN 1 ELSE 0 END) AS BIGINT) AS at_least_one_change,
  CAST(sum(CASE WHEN exclusions IS NOT NULL AND {q.empty('exclusions')} AND {q.empty('extras')}
                THEN 1 ELSE 0 END) AS BIGINT) AS no_changes
FROM dl GROUP BY customer_id
"""

CHANGES_PER_CUSTOMER_NULL_SAFE_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE}
SELECT customer_id,
  CAST(sum(CASE WHEN NOT {q.empty('exclusions')} OR NOT {q.empty('extras')} THEN 1 ELSE 0 END)
       AS BIGINT) AS at_least_one_change,
  CAST(sum(CASE WHEN {q.empty('exclusions')} AND {q.empty('extras')} THEN 1 ELSE 0 END)
       AS BIGINT) AS no_changes
FROM dl GROUP BY customer_id
"""


def delivered_with_both_changes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered lines with both exclusions and extras: ``has_both``; NULL with no delivered line."""
    both = ~is_empty_list("exclusions") & ~is_empty_list("extras")
    return lines_of_fulfilled_orders(lines, runs).agg(
        F.sum(F.when(both, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("has_both"))


DELIVERED_WITH_BOTH_CHANGES_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE}
SELECT CAST(sum(CASE WHEN NOT {q.empty('exclusions')} AND NOT {q.empty('extras')} THEN 1 ELSE 0 END)
            AS BIGINT) AS has_both
FROM dl
"""


def volume_by_hour(lines: DataFrame, sort: bool = True) -> DataFrame:
    """Lines per wall-clock hour of day (NULL time its own row): ``hour_of_day, pizza_count``."""
    counted = (lines.groupBy(F.hour("order_time").cast("int").alias("hour_of_day"))
               .agg(F.count(F.lit(1)).cast("long").alias("pizza_count")))
    return counted.orderBy("hour_of_day") if sort else counted


VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS pizza_count
FROM customer_orders GROUP BY 1
"""


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Lines per full English weekday name (NULL time its own row): ``day_of_week, order_count``."""
    return (lines.groupBy(F.date_format("order_time", "EEEE").alias("day_of_week"))
            .agg(F.count(F.lit(1)).cast("long").alias("order_count")))


VOLUME_BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS day_of_week, CAST(count(*) AS BIGINT) AS order_count
FROM customer_orders GROUP BY 1
"""


def daily_order_summary(lines: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    """Per day of ordering: lines, distinct orders, delivered lines and their list revenue.

    Output ``order_day, line_count, order_count, delivered_lines, delivered_revenue``.
    An order whose lines span midnight counts on both days.
    """
    flags = delivery_flags(runs).select("order_id", "is_delivered")
    dated = (lines.filter(F.col("order_time").isNotNull())
             .join(names.select("pizza_id", "pizza_name"), "pizza_id", "left")
             .join(flags, "order_id", "left"))
    delivered = F.coalesce("is_delivered", F.lit(False))
    return (dated.groupBy(F.to_date("order_time").alias("order_day")).agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.count_distinct("order_id").cast("long").alias("order_count"),
        _count_if(delivered).alias("delivered_lines"),
        F.sum(F.when(delivered, base_price(F.col("pizza_name"))).otherwise(F.lit(0)))
        .cast("long").alias("delivered_revenue")))


DAILY_ORDER_SUMMARY_SQL = f"""
WITH {q.RUNS_CTE}
SELECT CAST(l.order_time AS DATE) AS order_day,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS order_count,
       CAST(sum(CASE WHEN r.is_delivered THEN 1 ELSE 0 END) AS BIGINT) AS delivered_lines,
       CAST(sum(CASE WHEN r.is_delivered THEN {q.price('n.pizza_name')} ELSE 0 END) AS BIGINT)
         AS delivered_revenue
FROM customer_orders l
LEFT JOIN runs r ON l.order_id = r.order_id
LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
WHERE l.order_time IS NOT NULL
GROUP BY 1
"""


def order_basket_pairs(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Orders that hold both of two differently named pizzas: ``pizza_a, pizza_b, order_count``.

    ``pizza_a`` comes first by code point.  Each order is reduced to its distinct
    names and equal baskets are counted before any pair is formed, so pairs grow
    with the number of different baskets, not with orders or their lines.
    """
    baskets = (lines.select("order_id", "pizza_id").join(names, "pizza_id")
               .groupBy("order_id").agg(F.sort_array(F.collect_set("pizza_name")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    first = baskets.select("basket", "n", F.posexplode("basket").alias("pos", "pizza_a"))
    return (first.select("pizza_a", F.explode(F.slice("basket", F.col("pos") + 2, F.size("basket"))).alias("pizza_b"), "n")
            .groupBy("pizza_a", "pizza_b").agg(F.sum("n").alias("order_count")))


ORDER_BASKET_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT order_id, pizza_name FROM customer_orders JOIN pizza_names USING (pizza_id)
              WHERE pizza_name IS NOT NULL)
SELECT a.pizza_name AS pizza_a, b.pizza_name AS pizza_b, CAST(count(*) AS BIGINT) AS order_count
FROM held a JOIN held b ON a.order_id IS NOT DISTINCT FROM b.order_id AND a.pizza_name < b.pizza_name
GROUP BY 1, 2
"""


total_items_ordered_job = job_of(total_items_ordered, "customer_orders")
unique_orders_job = job_of(unique_orders, "customer_orders")
deliveries_per_runner_job = job_of(deliveries_per_runner, "runner_orders")
delivered_by_type_job = job_of(delivered_by_type, "customer_orders", "runner_orders")
customer_type_counts_job = job_of(customer_type_counts, "customer_orders", "pizza_names")
largest_delivered_order_job = job_of(largest_delivered_order, "customer_orders", "runner_orders")
changes_per_customer_job = job_of(changes_per_customer, "customer_orders", "runner_orders")
changes_per_customer_null_safe_job = job_of(changes_per_customer_null_safe, "customer_orders",
                                            "runner_orders")
delivered_with_both_changes_job = job_of(delivered_with_both_changes, "customer_orders",
                                         "runner_orders")
volume_by_hour_job = job_of(volume_by_hour, "customer_orders")
volume_by_weekday_job = job_of(volume_by_weekday, "customer_orders")
daily_order_summary_job = job_of(daily_order_summary, "customer_orders", "runner_orders",
                                 "pizza_names")


def customer_order_profile(lines: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    """One row per ordering customer (NULL its own group): volumes, changes, revenue, distance.

    Output ``customer_id, line_count, order_count, delivered_lines,
    changed_lines, delivered_revenue, avg_distance, first_order_time,
    last_order_time``.  Lines are reduced per (customer, order) first, so a
    large account reaches the final aggregation as one row per order.
    """
    flags = clean_deliveries(runs).select("order_id", "is_delivered", "distance_km")
    joined = (lines.join(flags, "order_id", "left")
              .join(names.select("pizza_id", "pizza_name"), "pizza_id", "left"))
    delivered = F.coalesce("is_delivered", F.lit(False))
    changed = delivered & (~is_empty_list("exclusions") | ~is_empty_list("extras"))
    per_order = joined.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _count_if(delivered).alias("n_delivered"),
        _count_if(changed).alias("n_changed"),
        F.sum(F.when(delivered, base_price(F.col("pizza_name"))).otherwise(F.lit(0))).alias("revenue"),
        F.max(F.when(delivered, F.col("distance_km"))).alias("distance_km"),
        F.min("order_time").alias("first_time"),
        F.max("order_time").alias("last_time"))
    return per_order.groupBy("customer_id").agg(
        F.sum("n_lines").cast("long").alias("line_count"),
        F.count(F.lit(1)).cast("long").alias("order_count"),
        F.sum("n_delivered").cast("long").alias("delivered_lines"),
        F.sum("n_changed").cast("long").alias("changed_lines"),
        F.sum("revenue").cast("long").alias("delivered_revenue"),
        exact_ratio(F.sum(cents(F.col("distance_km"))), F.count("distance_km"), 6, num_scale=2)
        .alias("avg_distance"),
        F.min("first_time").alias("first_order_time"),
        F.max("last_time").alias("last_order_time"))


CUSTOMER_ORDER_PROFILE_SQL = f"""
WITH {q.RUNS_CTE},
x AS (SELECT l.*, r.is_delivered, r.distance_km, n.pizza_name FROM customer_orders l
      LEFT JOIN runs r ON l.order_id = r.order_id LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id),
po AS (SELECT customer_id, order_id, count(*) AS nl,
              sum(CASE WHEN is_delivered THEN 1 ELSE 0 END) AS nd,
              sum(CASE WHEN is_delivered AND (NOT {q.empty('exclusions')} OR NOT {q.empty('extras')})
                       THEN 1 ELSE 0 END) AS nc,
              sum(CASE WHEN is_delivered THEN {q.price('pizza_name')} ELSE 0 END) AS rev,
              max(CASE WHEN is_delivered THEN distance_km END) AS d,
              min(order_time) AS f, max(order_time) AS t
       FROM x GROUP BY customer_id, order_id)
SELECT customer_id, CAST(sum(nl) AS BIGINT) AS line_count, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(nd) AS BIGINT) AS delivered_lines, CAST(sum(nc) AS BIGINT) AS changed_lines,
       CAST(sum(rev) AS BIGINT) AS delivered_revenue,
       {q.ratio(f"sum({q.cents('d')})", 'count(d)', 6, 2)} AS avg_distance,
       min(f) AS first_order_time, max(t) AS last_order_time
FROM po GROUP BY customer_id
"""

customer_order_profile_job = job_of(customer_order_profile, "customer_orders", "runner_orders",
                                    "pizza_names")
order_basket_pairs_job = job_of(order_basket_pairs, "customer_orders", "pizza_names")
