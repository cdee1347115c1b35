"""Batch jobs that compute the analyses end to end and write every answer.

Each job validates the tables it reads before computing anything, writes each
result to its own folder under the output folder (:func:`result_path`), and
reports the rows written.  A rerun replaces an answer only once the new one is
complete, so readers never find a partial or doubled one.  Without an output folder, the
answers of a source folder always go to the same place in the shared folder.
Results are computed from the source tables with no cached
state, so a lost executor only costs the recomputation of its tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.operators.cleaning import clean_deliveries, clean_order_lines, unreadable_delivery_values
from tavola.plans import delivery, guests, ingredients, loyalty, orders, pricing, quality
from tavola.session import session_for_size, source_dir, stored_size
from tavola.sources.tables import TABLE_NAMES, Tables, load_tables

Result = tuple[str, Callable[..., DataFrame], tuple[str, ...]]

LOYALTY_RESULTS: tuple[Result, ...] = (
    ("customer_spend", loyalty.customer_spend, ("purchases", "menu")),
    ("customer_visit_days", loyalty.customer_visit_days, ("purchases",)),
    ("first_purchases", loyalty.first_purchases, ("purchases", "menu")),
    ("best_selling_product", loyalty.best_selling_product, ("purchases", "menu")),
    ("favourite_products", loyalty.favourite_products, ("purchases", "menu")),
    ("first_member_purchase", loyalty.first_member_purchase, ("purchases", "members", "menu")),
    ("last_premember_purchases", loyalty.last_premember_purchases, ("purchases", "members", "menu")),
    ("premember_spend", loyalty.premember_spend, ("purchases", "members", "menu")),
    ("loyalty_points", loyalty.loyalty_points, ("purchases", "menu")),
    ("promo_points", loyalty.promo_points, ("purchases", "menu", "members")),
    ("promo_points_intended", loyalty.promo_points_intended, ("purchases", "menu", "members")),
    ("purchases_with_membership", loyalty.purchases_with_membership, ("purchases", "menu", "members")),
    ("member_purchase_ranking", loyalty.member_purchase_ranking, ("purchases", "menu", "members")),
)

ORDER_RESULTS: tuple[Result, ...] = (
    ("total_items_ordered", orders.total_items_ordered, ("customer_orders",)),
    ("unique_orders", orders.unique_orders, ("customer_orders",)),
    ("deliveries_per_runner", orders.deliveries_per_runner, ("runner_orders",)),
    ("delivered_by_type", orders.delivered_by_type, ("customer_orders", "runner_orders")),
    ("customer_type_counts", orders.customer_type_counts, ("customer_orders", "pizza_names")),
    ("largest_delivered_order", orders.largest_delivered_order, ("customer_orders", "runner_orders")),
    ("changes_per_customer", orders.changes_per_customer, ("customer_orders", "runner_orders")),
    ("changes_per_customer_null_safe", orders.changes_per_customer_null_safe,
     ("customer_orders", "runner_orders")),
    ("delivered_with_both_changes", orders.delivered_with_both_changes,
     ("customer_orders", "runner_orders")),
    ("volume_by_hour", orders.volume_by_hour, ("customer_orders",)),
    ("volume_by_weekday", orders.volume_by_weekday, ("customer_orders",)),
)

DELIVERY_RESULTS: tuple[Result, ...] = (
    ("signups_per_week", delivery.signups_per_week, ("runners",)),
    ("avg_pickup_minutes", delivery.avg_pickup_minutes, ("customer_orders", "runner_orders")),
    ("avg_pickup_minutes_per_order", delivery.avg_pickup_minutes_per_order,
     ("customer_orders", "runner_orders")),
    ("prep_time_by_order_size", delivery.prep_time_by_order_size, ("customer_orders", "runner_orders")),
    ("avg_distance_per_customer", delivery.avg_distance_per_customer,
     ("customer_orders", "runner_orders")),
    ("avg_distance_per_order", delivery.avg_distance_per_order, ("customer_orders", "runner_orders")),
    ("delivery_time_range", delivery.delivery_time_range, ("runner_orders",)),
    ("delivery_speed", delivery.delivery_speed, ("runner_orders",)),
    ("runner_success_rate", delivery.runner_success_rate, ("runner_orders",)),
)

INGREDIENT_RESULTS: tuple[Result, ...] = (
    ("standard_ingredients", ingredients.standard_ingredients,
     ("pizza_names", "pizza_recipes", "pizza_toppings")),
    ("most_common_extra", ingredients.most_common_extra, ("customer_orders", "pizza_toppings")),
    ("most_common_exclusion", ingredients.most_common_exclusion, ("customer_orders", "pizza_toppings")),
    ("order_item_labels", ingredients.order_item_labels,
     ("customer_orders", "pizza_names", "pizza_toppings")),
    ("order_item_labels_per_line", ingredients.order_item_labels_per_line,
     ("customer_orders", "pizza_names", "pizza_toppings")),
    ("ingredient_lists", ingredients.ingredient_lists,
     ("customer_orders", "pizza_names", "pizza_recipes", "pizza_toppings")),
    ("ingredient_lists_per_line", ingredients.ingredient_lists_per_line,
     ("customer_orders", "pizza_names", "pizza_recipes", "pizza_toppings")),
    ("ingredient_usage", ingredients.ingredient_usage,
     ("customer_orders", "runner_orders", "pizza_recipes", "pizza_toppings")),
    ("ingredient_usage_per_line", ingredients.ingredient_usage_per_line,
     ("customer_orders", "runner_orders", "pizza_recipes", "pizza_toppings")),
)

PRICING_RESULTS: tuple[Result, ...] = (
    ("base_revenue", pricing.base_revenue, ("customer_orders", "runner_orders", "pizza_names")),
    ("revenue_with_extras", pricing.revenue_with_extras,
     ("customer_orders", "runner_orders", "pizza_names")),
    ("revenue_with_extras_per_line", pricing.revenue_with_extras_per_line,
     ("customer_orders", "runner_orders", "pizza_names")),
    ("net_profit", pricing.net_profit, ("customer_orders", "runner_orders", "pizza_names")),
)

ALL_RESULTS: tuple[Result, ...] = (
    LOYALTY_RESULTS + ORDER_RESULTS + DELIVERY_RESULTS + INGREDIENT_RESULTS + PRICING_RESULTS)

DEFAULT_PARALLELISM = 4

SUMMARY_SCHEMA = T.StructType([
    T.StructField("result", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def _run_sql(results: Sequence[Result]) -> str:
    """DuckDB statement counting each result's rows from its own statement."""
    modules = (loyalty, orders, delivery, ingredients, pricing)
    parts = []
    for name, _, _ in results:
        sql = next(getattr(m, f"{name.upper()}_SQL") for m in modules
                   if hasattr(m, f"{name.upper()}_SQL"))
        parts.append(f"SELECT '{name}' AS result, CAST((SELECT count(*) FROM ({sql}) r) AS BIGINT)"
                     f" AS row_count")
    return "\nUNION ALL\n".join(parts)


RUN_LOYALTY_ANALYSIS_SQL = _run_sql(LOYALTY_RESULTS)
RUN_ORDER_METRICS_SQL = _run_sql(ORDER_RESULTS)
RUN_DELIVERY_ANALYSIS_SQL = _run_sql(DELIVERY_RESULTS)
RUN_INGREDIENT_ANALYSIS_SQL = _run_sql(INGREDIENT_RESULTS)
RUN_PRICING_ANALYSIS_SQL = _run_sql(PRICING_RESULTS)
RUN_ALL_ANALYSES_SQL = _run_sql(ALL_RESULTS)


def write_result(df: DataFrame, output_dir: str, name: str, order: Sequence[str] = ()) -> int:
    """Write ``df`` whole as the table ``name`` under ``output_dir`` and return its number of rows.

    Each table is a partition of the output folder.  Spark replaces a partition only
    once all new rows are written, so a write that stops half-way leaves the
    previous answer as it was, and nothing of it remains after a complete one.
    ``order`` sorts the files by these columns.
    """
    written = Observation()
    rows = df.withColumn("table", F.lit(name)).observe(written, F.count(F.lit(1)).alias("n"))
    if order:
        rows = rows.orderBy("table", *order)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table").parquet(output_dir))
    if not written.get["n"]:
        # No rows touch no partition; an empty table has nothing that could be half written.
        df.limit(0).write.mode("overwrite").parquet(result_path(output_dir, name))
    return written.get["n"]


def result_path(output_dir: str, name: str) -> str:
    """Where the table ``name`` lies; ``spark.read.parquet`` opens it."""
    return f"{output_dir}/table={name}"


def _tables_needed(results: Sequence[Result]) -> tuple[str, ...]:
    needed = {name for _, _, tables in results for name in tables}
    return tuple(name for name in TABLE_NAMES if name in needed)


def run_results(spark: SparkSession, tables: Tables, results: Sequence[Result],
                output_dir: str, parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Compute and write each result under ``output_dir``; one summary row per result.

    Up to ``parallelism`` results are computed at once as concurrent Spark
    jobs of the same session, so small results fill the cores that a large
    one leaves idle.  Each result is still written whole by its own job.
    """

    def compute(result: Result) -> tuple[str, int]:
        name, analysis, inputs = result
        spark.sparkContext.setJobDescription(f"tavola result {name}")
        answer = analysis(*(tables[t] for t in inputs))
        return name, write_result(answer, output_dir, name)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(compute, results))
    return spark.createDataFrame(counts, SUMMARY_SCHEMA)


def _run_group(spark: SparkSession, folder: str, results: Sequence[Result], purpose: str,
               output_dir: str | None) -> DataFrame:
    output_dir = output_dir or source_dir(spark, purpose, folder)
    tables = load_tables(spark, folder, _tables_needed(results))
    return run_results(spark, tables, results, output_dir)


def run_loyalty_analysis(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Run and write the restaurant's thirteen spend and loyalty answers."""
    return _run_group(spark, folder, LOYALTY_RESULTS, "loyalty", output_dir)


def run_order_metrics(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Run and write the delivery service's eleven order-volume answers."""
    return _run_group(spark, folder, ORDER_RESULTS, "orders", output_dir)


def run_delivery_analysis(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Run and write the nine courier and delivery-experience answers."""
    return _run_group(spark, folder, DELIVERY_RESULTS, "delivery", output_dir)


def run_ingredient_analysis(spark: SparkSession, folder: str,
                            output_dir: str | None = None) -> DataFrame:
    """Run and write the nine recipe and ingredient answers."""
    return _run_group(spark, folder, INGREDIENT_RESULTS, "ingredients", output_dir)


def run_pricing_analysis(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Run and write the four revenue and profit answers."""
    return _run_group(spark, folder, PRICING_RESULTS, "pricing", output_dir)


def run_all_analyses(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Validate all nine tables, run every analysis of both businesses and write each answer.

    Writes each result to a folder of its own and the row counts to the table
    ``run_summary``; returns the summary (46 rows).
    """
    output_dir = output_dir or source_dir(spark, "all", folder)
    tables = load_tables(spark, folder)
    summary = run_results(spark, tables, ALL_RESULTS, output_dir)
    write_result(summary.coalesce(1), output_dir, "run_summary")
    return spark.read.parquet(result_path(output_dir, "run_summary"))


# ---------------------------------------------------------------- single-step writers

def write_clean_order_lines(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Write the cleaned order lines to the table ``clean_order_lines``."""
    lines = load_tables(spark, folder, ("customer_orders",))["customer_orders"]
    return _summary(spark, [("clean_order_lines",
                             write_result(clean_order_lines(lines), output_dir, "clean_order_lines"))])


def write_clean_deliveries(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Write parsed courier orders and a quarantine of their unreadable values.

    the table ``clean_deliveries`` holds one typed row per courier order;
    the table ``unreadable_delivery_values`` one row per unreadable value
    with ``order_id, column_name, original_text``.
    """
    runs = load_tables(spark, folder, ("runner_orders",))["runner_orders"]
    return _summary(spark, [
        ("clean_deliveries", write_result(clean_deliveries(runs), output_dir, "clean_deliveries")),
        ("unreadable_delivery_values",
         write_result(unreadable_delivery_values(runs), output_dir, "unreadable_delivery_values")),
    ])


def write_order_line_quarantine(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Write usable lines to ``order_lines_kept`` and the rest, with reasons, to ``order_lines_quarantine``."""
    t = load_tables(spark, folder, ("customer_orders", "pizza_names", "pizza_toppings"))
    kept, quarantined = quality.split_order_lines(t["customer_orders"], t["pizza_names"],
                                                  t["pizza_toppings"])
    return _summary(spark, [
        ("order_lines_kept", write_result(kept, output_dir, "order_lines_kept")),
        ("order_lines_quarantine", write_result(quarantined, output_dir, "order_lines_quarantine")),
    ])


def write_check_order_references(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Write the data-quality report to the table ``check_order_references``."""
    t = load_tables(spark, folder)
    report = quality.check_order_references(*(t[name] for name in (
        "purchases", "menu", "members", "customer_orders", "runner_orders", "runners",
        "pizza_names", "pizza_recipes", "pizza_toppings")))
    return _summary(spark, [("check_order_references",
                             write_result(report.coalesce(1), output_dir, "check_order_references"))])


def write_guest_loyalty_profile(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Write guest profiles to the table ``guest_loyalty_profile``, range-partitioned and sorted by guest.

    Sorted files carry tight min/max statistics per guest range, so a lookup
    by ``customer_id`` reads only the row groups that can hold it.
    """
    t = load_tables(spark, folder, ("purchases", "menu", "members"))
    profile = loyalty.guest_loyalty_profile(t["purchases"], t["menu"], t["members"])
    return _summary(spark, [("guest_loyalty_profile",
                             write_result(profile, output_dir, "guest_loyalty_profile", order=["customer_id"]))])


def write_order_receipts(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Write one receipt per delivered order to the table ``order_receipts``."""
    t = load_tables(spark, folder, ("customer_orders", "runner_orders", "pizza_names"))
    receipts = pricing.order_receipts(t["customer_orders"], t["runner_orders"], t["pizza_names"])
    return _summary(spark, [("order_receipts", write_result(receipts, output_dir, "order_receipts"))])


def write_purchases_with_membership(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Write priced purchases with membership, ordered by guest and date."""
    t = load_tables(spark, folder, ("purchases", "menu", "members"))
    rows = loyalty.purchases_with_membership(t["purchases"], t["menu"], t["members"])
    return _summary(spark, [("purchases_with_membership",
                             write_result(rows, output_dir, "purchases_with_membership"))])


def write_recovered_guest_codes(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Write all purchases under corrected guest codes, and what each member missed by the misspelt ones."""
    t = load_tables(spark, folder, ("purchases", "menu", "members"))
    purchases = t["purchases"]
    return _summary(spark, [
        ("corrected_purchases",
         write_result(guests.corrected_purchases(purchases, t["members"]), output_dir, "corrected_purchases")),
        ("recover_guest_codes",
         write_result(guests.recover_guest_codes(purchases, t["menu"], t["members"]), output_dir, "recover_guest_codes")),
    ])


def _written(writer: Callable[[SparkSession, str, str], DataFrame], table: str,
             *order: str) -> Callable[[SparkSession, str], DataFrame]:
    """A ``(spark, folder)`` job that writes its tables and returns the rows of ``table`` as read back."""

    def job(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
        output_dir = output_dir or source_dir(spark, "tables", folder)
        writer(spark, folder, output_dir)
        written = result_path(output_dir, table)
        rows = session_for_size(spark, stored_size(spark, written)).read.parquet(written)
        return rows.orderBy(*order) if order else rows

    job.__name__ = job.__qualname__ = f"{table}_job"
    job.__doc__ = writer.__doc__
    return job


clean_order_lines_job = _written(write_clean_order_lines, "clean_order_lines")
clean_deliveries_job = _written(write_clean_deliveries, "clean_deliveries")
quarantine_bad_order_lines_job = _written(write_order_line_quarantine, "order_lines_quarantine")
check_order_references_job = _written(write_check_order_references, "check_order_references")
guest_loyalty_profile_job = _written(write_guest_loyalty_profile, "guest_loyalty_profile")
order_receipts_job = _written(write_order_receipts, "order_receipts")
purchases_with_membership_job = _written(write_purchases_with_membership, "purchases_with_membership",
                                         "customer_id", "order_date")

recover_guest_codes_job = _written(write_recovered_guest_codes, "recover_guest_codes")


def _summary(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, SUMMARY_SCHEMA)


def result_names(results: Sequence[Result] = ALL_RESULTS) -> list[str]:
    return [name for name, _, _ in results]


__all__ = [
    "ALL_RESULTS", "DELIVERY_RESULTS", "INGREDIENT_RESULTS", "LOYALTY_RESULTS", "ORDER_RESULTS",
    "PRICING_RESULTS", "result_names", "run_all_analyses", "run_delivery_analysis",
    "run_ingredient_analysis", "run_loyalty_analysis", "run_order_metrics", "run_pricing_analysis",
    "run_results", "write_check_order_references", "write_clean_deliveries",
    "write_clean_order_lines", "write_guest_loyalty_profile", "write_order_line_quarantine",
    "result_path", "write_order_receipts", "write_purchases_with_membership", "write_recovered_guest_codes", "write_result",
]
