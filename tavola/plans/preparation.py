"""The shared preparation steps as jobs of their own.

Each step is an operator of :mod:`tavola.operators`; here it is exposed as a
job over a folder of tables, with the DuckDB statement stating its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.operators.cleaning import (
    clean_deliveries,
    clean_order_lines,
    delivered_lines,
    delivery_flags,
    explode_extras,
)
from tavola.operators.pricing import price_lines
from tavola.plans import duckdb_common as q
from tavola.plans.base import job_of
from tavola.sources.tables import LOAD_ORDER_TABLES_SQL, load_order_tables


def flag_deliveries(runs: DataFrame) -> DataFrame:
    """``order_id, runner_id, is_picked_up, is_delivered`` for every courier order."""
    return delivery_flags(runs)


CLEAN_ORDER_LINES_SQL = f"""
SELECT order_id, line_id, customer_id, pizza_id,
       CASE WHEN exclusions IS NOT NULL AND lower(trim(exclusions)) IN ('', 'null') THEN ''
            ELSE exclusions END AS exclusions,
       CASE WHEN {q.empty('extras')} THEN '' ELSE extras END AS extras,
       order_time
FROM customer_orders
"""

FLAG_DELIVERIES_SQL = f"""
WITH {q.RUNS_CTE}
SELECT order_id, runner_id, is_picked_up, is_delivered FROM runs
"""

CLEAN_DELIVERIES_SQL = f"""
WITH {q.RUNS_CTE}
SELECT order_id, runner_id, pickup_at, distance_km, duration_min, is_picked_up, is_delivered,
       cancellation
FROM runs
"""

DELIVERED_LINES_SQL = f"""
WITH {q.RUNS_CTE}, {q.DELIVERED_LINES_CTE}
SELECT order_id, line_id, customer_id, pizza_id, exclusions, extras, order_time,
       runner_id, pickup_at, distance_km, duration_min
FROM dl
"""

EXPLODE_EXTRAS_SQL = f"""
WITH {q.tokens_cte('x', 'customer_orders', 'extras')}
SELECT order_id, line_id, pos, topping_id FROM x
"""

PRICE_LINES_SQL = f"""
SELECT l.order_id, l.line_id, l.customer_id, l.pizza_id, n.pizza_name,
       CAST({q.price('n.pizza_name')} AS INTEGER) AS base_price
FROM customer_orders l LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
"""


def load_order_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the nine source tables of ``folder`` and count their rows."""
    return load_order_tables(spark, folder)


clean_order_lines_job = job_of(clean_order_lines, "customer_orders")
flag_deliveries_job = job_of(flag_deliveries, "runner_orders")
clean_deliveries_job = job_of(clean_deliveries, "runner_orders")
delivered_lines_job = job_of(delivered_lines, "customer_orders", "runner_orders")
explode_extras_job = job_of(explode_extras, "customer_orders")
price_lines_job = job_of(price_lines, "customer_orders", "pizza_names")

__all__ = [
    "LOAD_ORDER_TABLES_SQL", "CLEAN_ORDER_LINES_SQL", "FLAG_DELIVERIES_SQL", "CLEAN_DELIVERIES_SQL",
    "DELIVERED_LINES_SQL", "EXPLODE_EXTRAS_SQL", "PRICE_LINES_SQL",
    "load_order_tables_job", "clean_order_lines_job", "flag_deliveries_job", "clean_deliveries_job",
    "delivered_lines_job", "explode_extras_job", "price_lines_job", "flag_deliveries",
]
