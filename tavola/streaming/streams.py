"""Running totals kept up to date as rows arrive.

Each stream reads a table folder as a file stream (new Parquet files are new
rows), joins fixed lookup tables as static DataFrames, and keeps its totals in
Spark's fault-tolerant state store.  The checkpoint folder records which files
were consumed and the state after each micro-batch, so a restart after a stop
resumes exactly where it left off: no row is lost or counted twice.  A file that
was changed after it was read stops the stream with an error, since its old rows
are in the totals.

Each micro-batch replaces the table of totals once the new ones are complete, so
readers always find a whole one.  Replaying a batch after a failure
rewrites the same totals, so the output is exactly-once as well.  Late rows
simply update their group; no watermark drops them, and the state stays
bounded because every key space here is bounded (toppings, couriers, guests,
clock hours of the data's time span).  Only the waits for pickup keep a row per order.

For very large key spaces (millions of guests or orders) run the session with the
RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tavola.functions.lists import valid_ids
from tavola.functions.parsing import is_cancellation_empty
from tavola.operators.cleaning import clean_deliveries, delivery_flags
from tavola.plans import duckdb_common as q
from tavola.plans.jobs import result_path, write_result
from tavola.session import path_exists, source_dir
from tavola.sources.tables import SCHEMAS, conform, load_tables


TOTALS = "totals"


def stream_source_path(folder: str, name: str) -> str:
    """A path pattern matching ``<folder>/<name>.parquet`` whether it is one file or a folder.

    File streams need a pattern or a folder; the one-character class keeps
    the match exact.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema; files are validated first."""
    stored = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    conform(spark.createDataFrame([], stored), name)
    raw = spark.readStream.schema(stored).parquet(stream_source_path(folder, name))
    return conform(raw, name)


# ---------------------------------------------------------------- stream definitions

def extras_counts(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Streaming count of extras tokens per topping name: ``topping_name, count``."""
    tokens = lines.select(F.explode(valid_ids("extras")).alias("topping_id"))
    return (tokens.join(toppings.select("topping_id", "topping_name"), "topping_id", "inner")
            .groupBy("topping_name").agg(F.count(F.lit(1)).cast("long").alias("count")))


def guest_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Streaming spend per guest, priced by the menu: ``customer_id, total_spent``."""
    return (purchases.join(menu.select("product_id", "price"), "product_id", "inner")
            .groupBy("customer_id").agg(F.sum("price").cast("long").alias("total_spent")))


def hourly_line_volume(lines: DataFrame) -> DataFrame:
    """Streaming line count per clock hour of order time: ``window_start, window_end, line_count``."""
    return (lines.filter(F.col("order_time").isNotNull())
            .groupBy(F.window("order_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).cast("long").alias("line_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "line_count"))


def runner_deliveries(runs: DataFrame) -> DataFrame:
    """Streaming assigned and delivered orders per courier."""
    return (delivery_flags(runs).groupBy("runner_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.sum(F.col("is_delivered").cast("long")).alias("successful_deliveries")))


def pickup_waits(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Orders with lines that were not cancelled: ``order_id, runner_id, order_time, pickup_at, pickup_minutes``.

    An order's lines and its courier order meet as rows of one table, added up per
    order, so either may arrive first and however late.  Works on streams and on
    whole tables alike.
    """
    ordered = lines.select("order_id", "order_time", F.lit(True).alias("has_lines"))
    sent = clean_deliveries(runs).select("order_id", "runner_id", "pickup_at", (~is_cancellation_empty("cancellation")).alias("is_cancelled"))
    orders = ordered.unionByName(sent, allowMissingColumns=True).groupBy("order_id").agg(
        F.max("runner_id").alias("runner_id"), F.min("order_time").alias("order_time"), F.max("pickup_at").alias("pickup_at"),
        F.max("has_lines").alias("has_lines"), F.max("is_cancelled").alias("is_cancelled"))
    return orders.filter(F.col("has_lines") & ~F.coalesce("is_cancelled", F.lit(False))).select(
        "order_id", "runner_id", "order_time", "pickup_at",
        F.timestamp_diff("MINUTE", F.col("order_time"), F.col("pickup_at")).alias("pickup_minutes"))


# ---------------------------------------------------------------- running

class ChangedInputError(ValueError):
    """A file that a stream has already read holds other rows now."""


def refuse_changed_files(spark: SparkSession, source_path: str, checkpoint_path: str, source: int = 0) -> None:
    """Raise :class:`ChangedInputError` if a file that the checkpoint knows was written again since it was read.

    The checkpoint logs each file with its time of change; both lists stay in Spark.
    ``source`` is the place of this table among those that the stream reads.
    """
    log = f"{checkpoint_path}/sources/{source}"
    if not path_exists(spark, log):
        return
    read = spark.read.text(log).select(F.from_json("value", "path string, timestamp long").alias("file")).select(
        _plain_path(F.col("file.path")).alias("path"), "file.timestamp").where("path IS NOT NULL").distinct()
    present = spark.read.format("binaryFile").load(source_path).select(
        _plain_path(F.col("_metadata.file_path")).alias("path"), F.unix_millis("_metadata.file_modification_time").alias("changed"))
    changed = read.join(present, "path").where("changed != timestamp").select("path").first()
    if changed:
        raise ChangedInputError(f"{changed['path']} was changed after it was read; start again with a new checkpoint folder")


def _plain_path(path: Column) -> Column:
    """A file's path with one slash after the scheme; Spark writes ``file:/`` in some places and ``file:///`` in others."""
    return F.regexp_replace(path, "^([a-z0-9]+:)/+", "$1/")


def start_totals(totals: DataFrame, output_dir: str, checkpoint_path: str,
                 available_now: bool = True, processing_time: str | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start a stream that keeps the complete ``totals`` in the table ``totals`` under ``output_dir``.

    ``available_now=True`` processes everything present and stops;
    otherwise the stream triggers every ``processing_time`` (default 1 minute).
    """

    def replace_totals(batch: DataFrame, _epoch: int) -> None:
        write_result(batch, output_dir, TOTALS)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(replace_totals)
              .option("checkpointLocation", checkpoint_path))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _run_to_end(spark: SparkSession, folder: str, tables: tuple[str, ...], totals: DataFrame, schema: T.StructType, purpose: str,
                output_dir: str | None, checkpoint_dir: str | None) -> DataFrame:
    run_dir = source_dir(spark, purpose, folder)
    output_dir, checkpoint_path = output_dir or f"{run_dir}/output", checkpoint_dir or f"{run_dir}/checkpoint"
    for source, table in enumerate(tables):
        refuse_changed_files(spark, stream_source_path(folder, table), checkpoint_path, source)
    start_totals(totals, output_dir, checkpoint_path).awaitTermination()
    if not path_exists(spark, result_path(output_dir, TOTALS)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(result_path(output_dir, TOTALS))


EXTRAS_COUNTS_SCHEMA = T.StructType([T.StructField("topping_name", T.StringType()),
                                     T.StructField("count", T.LongType())])
GUEST_SPEND_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()),
                                   T.StructField("total_spent", T.LongType())])
HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                              T.StructField("window_end", T.TimestampNTZType()),
                              T.StructField("line_count", T.LongType())])
RUNNER_SCHEMA = T.StructType([T.StructField("runner_id", T.LongType()),
                              T.StructField("total_orders", T.LongType()),
                              T.StructField("successful_deliveries", T.LongType())])
WAITS_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("runner_id", T.LongType()),
                             T.StructField("order_time", T.TimestampNTZType()), T.StructField("pickup_at", T.TimestampNTZType()),
                             T.StructField("pickup_minutes", T.LongType())])


def stream_extras_counts(spark: SparkSession, folder: str, output_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the order lines of ``folder`` into extras counts per topping; return the totals."""
    toppings = load_tables(spark, folder, ("pizza_toppings",))["pizza_toppings"]
    totals = extras_counts(read_stream(spark, folder, "customer_orders"), toppings)
    return _run_to_end(spark, folder, ("customer_orders",), totals, EXTRAS_COUNTS_SCHEMA, "stream-extras", output_dir, checkpoint_dir)


def stream_guest_spend(spark: SparkSession, folder: str, output_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the purchases of ``folder`` into spend per guest; return the totals."""
    menu = load_tables(spark, folder, ("menu",))["menu"]
    totals = guest_spend(read_stream(spark, folder, "purchases"), menu)
    return _run_to_end(spark, folder, ("purchases",), totals, GUEST_SPEND_SCHEMA, "stream-spend", output_dir, checkpoint_dir)


def stream_hourly_line_volume(spark: SparkSession, folder: str, output_dir: str | None = None,
                              checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the order lines of ``folder`` into line counts per clock hour; return the totals."""
    totals = hourly_line_volume(read_stream(spark, folder, "customer_orders"))
    return _run_to_end(spark, folder, ("customer_orders",), totals, HOURLY_SCHEMA, "stream-hourly", output_dir, checkpoint_dir)


def stream_runner_deliveries(spark: SparkSession, folder: str, output_dir: str | None = None,
                             checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the courier orders of ``folder`` into per-courier counts; return the totals."""
    totals = runner_deliveries(read_stream(spark, folder, "runner_orders"))
    return _run_to_end(spark, folder, ("runner_orders",), totals, RUNNER_SCHEMA, "stream-runners", output_dir, checkpoint_dir)


def stream_pickup_waits(spark: SparkSession, folder: str, output_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the order lines and courier orders of ``folder`` into each order's wait for pickup; return them."""
    waits = pickup_waits(read_stream(spark, folder, "customer_orders"), read_stream(spark, folder, "runner_orders"))
    return _run_to_end(spark, folder, ("customer_orders", "runner_orders"), waits, WAITS_SCHEMA, "stream-waits", output_dir, checkpoint_dir)


__all__ = [
    "SCHEMAS", "ChangedInputError", "extras_counts", "guest_spend", "hourly_line_volume", "pickup_waits", "read_stream",
    "refuse_changed_files", "runner_deliveries", "start_totals", "stream_extras_counts", "stream_guest_spend",
    "stream_hourly_line_volume", "stream_pickup_waits", "stream_runner_deliveries", "stream_source_path",
]


STREAM_EXTRAS_COUNTS_SQL = """
WITH toks AS (
  SELECT unnest(string_split(extras, ',')) AS tok FROM customer_orders
  WHERE NOT (extras IS NULL OR lower(trim(extras)) IN ('', 'null'))),
ids AS (SELECT CASE WHEN regexp_full_match(trim(tok), '[0-9]+') THEN TRY_CAST(trim(tok) AS INTEGER) END
               AS topping_id FROM toks)
SELECT t.topping_name, CAST(count(*) AS BIGINT) AS "count"
FROM ids JOIN pizza_toppings t ON ids.topping_id = t.topping_id
GROUP BY t.topping_name
"""

STREAM_GUEST_SPEND_SQL = """
SELECT p.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

STREAM_HOURLY_LINE_VOLUME_SQL = """
SELECT date_trunc('hour', order_time) AS window_start,
       date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS line_count
FROM customer_orders WHERE order_time IS NOT NULL
GROUP BY 1, 2
"""

STREAM_RUNNER_DELIVERIES_SQL = """
SELECT runner_id, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(CASE WHEN regexp_full_match(trim(pickup_time),
                          '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND TRY_CAST(trim(pickup_time) AS TIMESTAMP) IS NOT NULL
                     AND (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null'))
                THEN 1 ELSE 0 END) AS BIGINT) AS successful_deliveries
FROM runner_orders GROUP BY runner_id
"""

STREAM_PICKUP_WAITS_SQL = f"""
WITH {q.RUNS_CTE},
o AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id)
SELECT o.order_id, r.runner_id, o.order_time, r.pickup_at,
       datediff('second', date_trunc('second', o.order_time), r.pickup_at) // 60
         AS pickup_minutes
FROM o LEFT JOIN runs r ON o.order_id = r.order_id WHERE r.order_id IS NULL OR {q.empty('r.cancellation')}
"""
