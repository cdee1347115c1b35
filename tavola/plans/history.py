"""The order history: one typed table of order lines with their courier orders, loaded piece by piece.

Extracts arrive again and again, with new rows, late rows and rows sent before.  A
load merges them into the history so that it ends up the same as after one load of
everything, in whatever pieces and order the rows came:

* Rows with the same order and line number are one line.  Where copies differ, the
  one with the latest order time counts, then the one with the largest other values;
  the choice is the same whoever is compared first.
* Courier orders are kept in a table of their own beside the history, so lines that
  come later than their courier order still find it.  Copies are chosen likewise.

Only the days that a load touches are written.  The merged days are computed into a
table of their own first and then replace the old ones, so a load that stops before
that changes nothing, and one that stops half-way is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.lists import list_ids
from tavola.operators.cleaning import clean_deliveries
from tavola.plans import duckdb_common as q
from tavola.plans.base import staged
from tavola.session import new_run_dir, path_exists
from tavola.sources.tables import load_tables

KEY = ("order_id", "line_id")
LINE_VALUES = ("order_time", "customer_id", "pizza_id", "exclusions", "extras")
RUN_VALUES = ("is_delivered", "pickup_at", "runner_id", "distance_km", "duration_min")
COLUMNS = (*KEY, "customer_id", "pizza_id", "exclusions", "extras", "order_time",
           "runner_id", "pickup_at", "distance_km", "duration_min", "is_delivered", "order_day")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exclusions and extras as arrays of topping ids, junk left out and repeats kept."""
    return lines.withColumns({c: F.array_compact(list_ids(c)) for c in ("exclusions", "extras")})


def one_run_per_order(runs: DataFrame) -> DataFrame:
    """The courier order that counts for each order, as ``order_id`` and the struct ``run``."""
    return runs.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max(F.struct(*RUN_VALUES)).alias("run"))


def merged_lines(stored: DataFrame, lines: DataFrame, runs: DataFrame) -> DataFrame:
    """The history's rows after adding ``lines``, with ``left_out``: how many of these were copies of a line.

    ``stored`` are rows of the history, ``lines`` typed order lines, and ``runs``
    the courier orders that may have changed something.
    """
    known = stored.select(*KEY, F.struct(*LINE_VALUES).alias("line"), F.when(F.col("is_delivered").isNotNull(), F.struct(*RUN_VALUES)).alias("run"), F.lit(0).alias("sent"))
    sent = lines.select(*KEY, F.struct(*LINE_VALUES).alias("line"), F.lit(None).cast(known.schema["run"].dataType).alias("run"), F.lit(1).alias("sent"))
    merged = known.union(sent).groupBy(*KEY).agg(
        F.max("line").alias("line"), F.max("run").alias("stored_run"), F.sum("sent").alias("sent"), F.min("sent").alias("is_new"))
    return (merged.join(one_run_per_order(runs), "order_id", "left")
            .withColumn("run", F.coalesce("run", "stored_run"))
            .select(*KEY, "line.*", "run.*", (F.col("sent") - F.col("is_new")).alias("left_out"))
            .withColumn("order_day", F.to_date("order_time")).select(*COLUMNS, "left_out"))


def load_order_history(spark: SparkSession, lines: DataFrame, runs: DataFrame, history_dir: str) -> DataFrame:
    """Merge order lines and courier orders into the history under ``history_dir``; returns the days it touched.

    ``<history_dir>/order_lines`` is partitioned by ``order_day``, and
    ``<history_dir>/courier_orders`` holds the typed courier orders of all loads.
    One row per touched day: ``order_day, line_count, copies_removed,
    lines_without_run, delivered_lines``.
    """
    lines, runs = typed_lines(lines), clean_deliveries(runs).select("order_id", *RUN_VALUES)
    runs.write.mode("append").parquet(f"{history_dir}/courier_orders")
    table = f"{history_dir}/order_lines"
    history = _history(spark, table, lines, runs)
    ids = lines.select("order_id").union(runs.select("order_id"))
    first, last = ids.agg(F.min("order_id"), F.max("order_id")).first()
    # Order numbers rise with time, so this range lets the scans skip most files of both tables.
    near = F.col("order_id").between(first, last) | F.col("order_id").isNull()
    same_order = history.filter(near).join(
        ids.distinct().toDF("sent_id"), F.col("order_id").eqNullSafe(F.col("sent_id")), "left_semi")
    touched = [r[0] for r in same_order.select("order_day").union(lines.select(F.to_date("order_time"))).distinct().collect()]
    stored = history.filter(_is_one_of("order_day", touched))
    every_run = spark.read.schema(runs.schema).parquet(f"{history_dir}/courier_orders").filter(near)
    merged = staged(merged_lines(stored, lines, every_run), "order-history")
    (merged.select(*COLUMNS).repartition("order_day", F.pmod(F.hash("order_id"), F.lit(_files_per_day(merged, len(touched)))))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_day").parquet(table))
    report = merged.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("left_out").alias("copies_removed"),
        F.count(F.when(F.col("is_delivered").isNull(), 1)).alias("lines_without_run"),
        F.count(F.when(F.col("is_delivered"), 1)).alias("delivered_lines"))
    for day in set(touched) - {r["order_day"] for r in report.select("order_day").collect()}:
        # All lines of the day have moved to another one, so no new rows replaced it.
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        merged.drop("order_day", "left_out").limit(0).write.mode("overwrite").parquet(f"{table}/order_day={name}")
    return report


def _is_one_of(column: str, days: list) -> Column:
    known = [d for d in days if d is not None]
    return F.col(column).isin(known) | (F.col(column).isNull() if len(known) < len(days) else F.lit(False))


def _files_per_day(rows: DataFrame, days: int, rows_per_file: int = 5_000_000) -> int:
    return rows.count() // max(1, days) // rows_per_file + 1


def _history(spark: SparkSession, table: str, lines: DataFrame, runs: DataFrame) -> DataFrame:
    """The stored history, or no rows before the first load."""
    types = {f.name: f.dataType for f in [*lines.schema, *runs.schema]} | {"order_day": T.DateType()}
    schema = T.StructType([T.StructField(c, types[c]) for c in COLUMNS])
    return spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)


def build_order_history_job(spark: SparkSession, folder: str, history_dir: str | None = None) -> DataFrame:
    """Load the order lines and courier orders of a folder into a history, by default a new one."""
    t = load_tables(spark, folder, ("customer_orders", "runner_orders"))
    return load_order_history(spark, t["customer_orders"], t["runner_orders"], history_dir or new_run_dir(spark, "history"))


BUILD_ORDER_HISTORY_SQL = f"""
WITH {q.RUNS_CTE},
line AS (SELECT order_id, line_id, max(order_time) AS order_time, count(*) AS sent FROM customer_orders GROUP BY ALL),
run AS (SELECT order_id, bool_or(is_delivered) AS is_delivered FROM runs GROUP BY order_id)
SELECT CAST(order_time AS DATE) AS order_day, count(*) AS line_count, CAST(sum(sent - 1) AS BIGINT) AS copies_removed,
       count(*) FILTER (is_delivered IS NULL) AS lines_without_run, count(*) FILTER (is_delivered) AS delivered_lines
FROM line LEFT JOIN run ON line.order_id = run.order_id GROUP BY 1
"""
