"""Command line: run the batch jobs over a folder of tables.

    python -m tavola all --source /data/tables --output /data/answers
    python -m tavola loyalty --source /data/tables --output /data/answers/loyalty

Groups: all, loyalty, orders, delivery, ingredients, pricing.  The master and
any Spark settings come from ``spark-submit`` or ``--master``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.plans import history, jobs
from tavola.session import build_session


def order_history(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Merge a folder's orders into the history; one row per touched day with its lines."""
    days = history.build_order_history_job(spark, folder, output_dir)
    return days.select(F.coalesce(F.col("order_day").cast("string"), F.lit("no day")).alias("result"), F.col("line_count").alias("row_count"))


GROUPS = {
    "all": jobs.run_all_analyses,
    "loyalty": jobs.run_loyalty_analysis,
    "orders": jobs.run_order_metrics,
    "delivery": jobs.run_delivery_analysis,
    "ingredients": jobs.run_ingredient_analysis,
    "pricing": jobs.run_pricing_analysis,
    "clean-order-lines": jobs.write_clean_order_lines,
    "clean-deliveries": jobs.write_clean_deliveries,
    "quarantine-order-lines": jobs.write_order_line_quarantine,
    "check-references": jobs.write_check_order_references,
    "guest-profiles": jobs.write_guest_loyalty_profile,
    "receipts": jobs.write_order_receipts,
    "purchases": jobs.write_purchases_with_membership,
    "order-history": order_history,
    "recover-guest-codes": jobs.write_recovered_guest_codes,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tavola", description=__doc__.splitlines()[0])
    parser.add_argument("group", choices=sorted(GROUPS))
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--output", required=True, help="folder to write one folder per answer")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session("tavola", master=args.master)
    summary = GROUPS[args.group](spark, args.source, args.output)
    for row in summary.collect():
        print(f"{row.result}\t{row.row_count}")
    spark.stop()


if __name__ == "__main__":
    main()
