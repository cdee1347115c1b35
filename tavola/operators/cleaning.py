"""Cleaning of order lines and courier orders, and the lines of fulfilled orders.

These operators fix the meaning of the dirty columns once, for every analysis:
what "nothing" looks like in a list, when an order counts as picked up or
delivered, and how distance, duration and pickup time are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.lists import is_blank_text, is_empty_list, split_tokens, token_id
from tavola.functions.parsing import (
    is_cancellation_empty,
    is_unreadable,
    parse_distance_km,
    parse_duration_min,
    parse_pickup,
)

LINE_COLUMNS = ("order_id", "line_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time")
RULES = ("delivered", "picked_up")


def clean_order_lines(lines: DataFrame, null_exclusions_as_empty: bool = False) -> DataFrame:
    """Normalise the spellings of "nothing" in exclusions and extras; keep every line.

    An empty text ('' or 'null' after trimming, any case) becomes ''.  NULL
    extras become ''; NULL exclusions stay NULL unless
    ``null_exclusions_as_empty``.  Any other text is kept exactly.
    """
    excl = F.col("exclusions")
    exclusions = F.when(excl.isNotNull() & is_blank_text(excl), F.lit("")).otherwise(excl)
    if null_exclusions_as_empty:
        exclusions = F.coalesce(exclusions, F.lit(""))
    extras = F.when(is_empty_list("extras"), F.lit("")).otherwise(F.col("extras"))
    return lines.withColumns({"exclusions": exclusions, "extras": extras})


def flag_deliveries(runs: DataFrame) -> DataFrame:
    """Add ``is_picked_up`` and ``is_delivered`` (never NULL) to courier orders.

    Picked up: the trimmed pickup time is a valid ``YYYY-MM-DD HH:MM:SS``.
    Delivered: picked up and the cancellation is empty.
    """
    picked = parse_pickup("pickup_time").isNotNull()
    return runs.withColumns({
        "is_picked_up": picked,
        "is_delivered": picked & is_cancellation_empty("cancellation"),
    })


def delivery_flags(runs: DataFrame) -> DataFrame:
    """``order_id, runner_id, is_picked_up, is_delivered`` per courier order."""
    return flag_deliveries(runs).select("order_id", "runner_id", "is_picked_up", "is_delivered")


def clean_deliveries(runs: DataFrame) -> DataFrame:
    """Courier orders with typed pickup time, distance and duration, and both flags."""
    pickup_at = parse_pickup("pickup_time")
    return runs.select(
        "order_id",
        "runner_id",
        pickup_at.alias("pickup_at"),
        parse_distance_km("distance").alias("distance_km"),
        parse_duration_min("duration").alias("duration_min"),
        pickup_at.isNotNull().alias("is_picked_up"),
        (pickup_at.isNotNull() & is_cancellation_empty("cancellation")).alias("is_delivered"),
        "cancellation",
    )


def unreadable_delivery_values(runs: DataFrame) -> DataFrame:
    """One row per text value that holds something yet cannot be read.

    Columns: ``order_id, column_name, original_text``.
    """
    checks = [
        ("pickup_time", parse_pickup("pickup_time")),
        ("distance", parse_distance_km("distance")),
        ("duration", parse_duration_min("duration")),
    ]
    flagged = runs.select(
        "order_id",
        F.array(*[
            F.when(is_unreadable(name, parsed),
                   F.struct(F.lit(name).alias("column_name"), F.col(name).alias("original_text")))
            for name, parsed in checks
        ]).alias("bad"),
    )
    return (flagged
            .select("order_id", F.explode(F.array_compact("bad")).alias("bad"))
            .select("order_id", "bad.column_name", "bad.original_text"))


def fulfilled_runs(runs: DataFrame, rule: str = "delivered") -> DataFrame:
    """Cleaned courier orders that meet ``rule`` ('delivered' or 'picked_up')."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    cleaned = clean_deliveries(runs)
    flag = "is_delivered" if rule == "delivered" else "is_picked_up"
    return cleaned.filter(F.col(flag))


def by_order(lines: DataFrame) -> DataFrame:
    """The lines hash-partitioned by ``order_id``.

    Every order-level step (joins to courier orders, per-order pooling,
    labels joined back to their lines) is keyed by order, so one shuffle of
    the narrow line rows up front serves all of them: later joins and
    aggregations keyed by order, or by order and more, need no further
    exchange, and exploded token rows are never shuffled.  An order holds at
    most a few dozen lines, so the partitions stay even.
    """
    return lines.repartition("order_id")


def delivered_lines(lines: DataFrame, runs: DataFrame, rule: str = "delivered") -> DataFrame:
    """Order lines whose order has a courier order meeting ``rule``.

    The line's own columns are kept unchanged, followed by the order's
    ``runner_id, pickup_at, distance_km, duration_min``.  The courier orders are
    filtered and pruned before the join, which shuffles both sides on order_id
    (or broadcasts the courier side when Spark finds it small).  Callers with
    order-level steps after the join pass lines partitioned by
    :func:`by_order`, which a shuffled join then reuses.
    """
    fulfilled = fulfilled_runs(runs, rule).select(
        "order_id", "runner_id", "pickup_at", "distance_km", "duration_min")
    return lines.join(fulfilled, "order_id", "inner").select(
        *LINE_COLUMNS, "runner_id", "pickup_at", "distance_km", "duration_min")


def lines_of_fulfilled_orders(lines: DataFrame, runs: DataFrame, rule: str = "delivered") -> DataFrame:
    """The lines of :func:`delivered_lines` with only the line's own columns (a semi join)."""
    fulfilled = fulfilled_runs(runs, rule).select("order_id")
    return lines.join(fulfilled, "order_id", "left_semi")


def explode_id_list(df: DataFrame, column: str,
                    keys: tuple[str, ...] = ("order_id", "line_id")) -> DataFrame:
    """One row per token of a comma-separated id list: ``*keys, pos, topping_id``.

    Empty lists are filtered out, the rest exploded into trimmed tokens and
    each token read as an id; no per-row array function is involved.

    ``pos`` is 1-based; ``topping_id`` is NULL for junk tokens.  Empty lists give
    no rows; repeats are kept.
    """
    tokens = (df.filter(~is_empty_list(column))
              .select(*keys, F.posexplode(split_tokens(column)).alias("pos0", "token")))
    return tokens.select(*keys, (F.col("pos0") + 1).cast("int").alias("pos"),
                         token_id(F.col("token")).alias("topping_id"))


def explode_valid_ids(df: DataFrame, column: str, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """One row per id token of a list column, junk tokens dropped: ``*keys, topping_id``.

    The list is exploded first and each token parsed afterwards, so the
    parsing is plain generated code rather than a per-row array function.
    """
    return (explode_id_list(df, column, keys).filter(F.col("topping_id").isNotNull())
            .select(*keys, "topping_id"))


def explode_extras(lines: DataFrame) -> DataFrame:
    """Each line's extras, one row per listed token: ``order_id, line_id, pos, topping_id``."""
    return explode_id_list(lines, "extras")
