"""Approximate distinct counts for very large histories.

Each task keeps one sketch of bounded size per group, the sketches merge after the
shuffle, and no group's values are ever gathered.  With ``lg_config_k = 16`` the
relative standard error is about 0.4%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.plans.base import job_of

LG_CONFIG_K = 16


def _estimate(column: str, lg_config_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("double")


def approx_unique_orders(lines: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated number of distinct order ids: ``unique_orders_estimate``.

    A theta sketch keeps the hashes themselves until it fills, so counts far
    beyond a thousand are still exact.
    """
    sketch = F.theta_sketch_agg("order_id", lg_config_k)
    return lines.agg(F.theta_sketch_estimate(sketch).cast("double").alias("unique_orders_estimate"))


def approx_daily_guests(purchases: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated distinct guests buying per day: ``order_date, guests_estimate``."""
    return (purchases.filter(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(_estimate("customer_id", lg_config_k).alias("guests_estimate")))


approx_unique_orders_job = job_of(approx_unique_orders, "customer_orders")
approx_daily_guests_job = job_of(approx_daily_guests, "purchases")
