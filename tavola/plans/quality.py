"""Data-quality checks: broken references, repeats, junk and unreadable values.

Every check is a count computed by Spark over the whole tables (anti joins for
references, exploded tokens for lists); the report always holds all twelve
checks.  The four checks that look at single lines share one pass over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.operators.cleaning import (
    LINE_COLUMNS,
    explode_id_list,
    explode_valid_ids,
    unreadable_delivery_values,
)
from tavola.plans import duckdb_common as q
from tavola.plans.base import job_of

CHECKS = (
    "lines_without_run", "runs_without_lines", "runs_unknown_runner", "lines_unknown_pizza",
    "lines_without_recipe", "lines_missing_customer", "lines_missing_time", "repeated_lines",
    "junk_list_tokens", "unknown_topping_tokens", "unreadable_delivery_values",
    "purchases_unknown_product",
)

REASONS = ("unknown_pizza", "missing_order_time", "junk_token", "unknown_topping")


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(name).alias("check"), "violations")


def _line_field_checks(lines: DataFrame, names: DataFrame, recipes: DataFrame) -> DataFrame:
    """Four checks of the order lines in one pass over them.

    Unknown pizza, pizza without recipe, missing customer and missing order
    time, as ``check, violations`` rows in that order.  The names and recipes
    are reduced to their distinct pizza ids and left-joined, so every line is
    read once and counted once however often a lookup row repeats; a line
    whose pizza id is NULL matches nothing, as in an anti join.
    """
    known = names.select("pizza_id", F.lit(True).alias("__named")).distinct()
    cooked = recipes.select("pizza_id", F.lit(True).alias("__recipe")).distinct()
    flagged = (lines.select("pizza_id", "customer_id", "order_time")
               .join(known, "pizza_id", "left").join(cooked, "pizza_id", "left"))
    conditions = {
        "lines_unknown_pizza": F.col("__named").isNull(),
        "lines_without_recipe": F.col("__recipe").isNull(),
        "lines_missing_customer": F.col("customer_id").isNull(),
        "lines_missing_time": F.col("order_time").isNull(),
    }
    counts = flagged.agg(*[F.count(F.when(c, 1)).alias(name) for name, c in conditions.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("violations"))
                     for name in conditions])
    return counts.select(F.inline(rows))


def _sum_of(df: DataFrame, value: Column, name: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(name).alias("check"), "violations")


def check_order_references(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                           lines: DataFrame, runs: DataFrame, runners: DataFrame,
                           names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per check with its number of violations: ``check, violations``.

    Repeated rows count each time.  ``members`` takes part in validation only;
    no check reads its rows.
    """
    del members
    line_tokens = (explode_id_list(lines, "exclusions", ())
                   .unionByName(explode_id_list(lines, "extras", ())))
    line_ids = line_tokens.filter(F.col("topping_id").isNotNull()).select("topping_id")
    recipe_ids = explode_valid_ids(recipes, "toppings", ())
    topping_ids = toppings.select("topping_id")
    repeats = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    parts = [
        _count_rows(lines.join(runs.select("order_id"), "order_id", "left_anti"), "lines_without_run"),
        _count_rows(runs.join(lines.select("order_id"), "order_id", "left_anti"), "runs_without_lines"),
        _count_rows(runs.join(runners.select("runner_id"), "runner_id", "left_anti"),
                    "runs_unknown_runner"),
        _line_field_checks(lines, names, recipes),
        _sum_of(repeats, F.col("n") - 1, "repeated_lines"),
        _count_rows(line_tokens.filter(F.col("topping_id").isNull()), "junk_list_tokens"),
        _count_rows(line_ids.unionByName(recipe_ids).join(topping_ids, "topping_id", "left_anti"),
                    "unknown_topping_tokens"),
        _count_rows(unreadable_delivery_values(runs), "unreadable_delivery_values"),
        _count_rows(purchases.join(menu.select("product_id"), "product_id", "left_anti"),
                    "purchases_unknown_product"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def _unknown_ids_sql(source: str) -> str:
    return (f"(SELECT count(*) FROM {source} WHERE topping_id IS NOT NULL "
            f"AND topping_id NOT IN (SELECT topping_id FROM pizza_toppings))")


def _unreadable_sql() -> str:
    return f"""(SELECT count(*) FILTER (WHERE NOT {q.empty('pickup_time')} AND {q.PICKUP_AT_SQL} IS NULL)
        + count(*) FILTER (WHERE NOT {q.empty('distance')} AND {q.DISTANCE_SQL} IS NULL)
        + count(*) FILTER (WHERE NOT {q.empty('duration')} AND {q.DURATION_SQL} IS NULL)
        FROM runner_orders)"""


CHECK_ORDER_REFERENCES_SQL = f"""
WITH {q.tokens_cte('ex', 'customer_orders', 'exclusions')},
{q.tokens_cte('xt', 'customer_orders', 'extras')},
{q.tokens_cte('rt', 'pizza_recipes', 'toppings', 'pizza_id')},
lt AS (SELECT topping_id FROM ex UNION ALL SELECT topping_id FROM xt),
checks AS (
  SELECT 'lines_without_run' AS "check",
         (SELECT count(*) FROM customer_orders l
          WHERE NOT EXISTS (SELECT 1 FROM runner_orders r WHERE r.order_id = l.order_id)) AS v
  UNION ALL SELECT 'runs_without_lines',
         (SELECT count(*) FROM runner_orders r
          WHERE NOT EXISTS (SELECT 1 FROM customer_orders l WHERE l.order_id = r.order_id))
  UNION ALL SELECT 'runs_unknown_runner',
         (SELECT count(*) FROM runner_orders r
          WHERE NOT EXISTS (SELECT 1 FROM runners x WHERE x.runner_id = r.runner_id))
  UNION ALL SELECT 'lines_unknown_pizza',
         (SELECT count(*) FROM customer_orders l
          WHERE NOT EXISTS (SELECT 1 FROM pizza_names n WHERE n.pizza_id = l.pizza_id))
  UNION ALL SELECT 'lines_without_recipe',
         (SELECT count(*) FROM customer_orders l
          WHERE NOT EXISTS (SELECT 1 FROM pizza_recipes n WHERE n.pizza_id = l.pizza_id))
  UNION ALL SELECT 'lines_missing_customer',
         (SELECT count(*) FROM customer_orders WHERE customer_id IS NULL)
  UNION ALL SELECT 'lines_missing_time',
         (SELECT count(*) FROM customer_orders WHERE order_time IS NULL)
  UNION ALL SELECT 'repeated_lines',
         (SELECT count(*) FROM customer_orders)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_orders) d)
  UNION ALL SELECT 'junk_list_tokens',
         (SELECT count(*) FROM ex WHERE topping_id IS NULL)
         + (SELECT count(*) FROM xt WHERE topping_id IS NULL)
  UNION ALL SELECT 'unknown_topping_tokens', {_unknown_ids_sql('lt')} + {_unknown_ids_sql('rt')}
  UNION ALL SELECT 'unreadable_delivery_values', {_unreadable_sql()}
  UNION ALL SELECT 'purchases_unknown_product',
         (SELECT count(*) FROM purchases p
          WHERE NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = p.product_id)))
SELECT "check", CAST(v AS BIGINT) AS violations FROM checks
"""


def classify_order_lines(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Every line with ``reason``: the first failed check, or NULL for a usable line.

    The checks, in order: ``unknown_pizza``, ``missing_order_time``,
    ``junk_token`` (a list token that is not an id) and ``unknown_topping`` (a
    listed id with no topping).  Unknown ids are found by exploding the lists
    of lines that have any and left-joining the toppings; the flags are keyed
    by (order, line), which repeated copies share.
    """
    key = ("order_id", "line_id")
    tokens = (explode_id_list(lines, "exclusions", key)
              .unionByName(explode_id_list(lines, "extras", key)))
    known = toppings.select("topping_id", F.lit(True).alias("known"))
    token_flags = (tokens.join(known, "topping_id", "left")
                   .groupBy(*key).agg(
                       F.max(F.col("topping_id").isNull()).alias("has_junk"),
                       F.max(F.col("topping_id").isNotNull() & F.col("known").isNull())
                       .alias("has_unknown")))
    flagged = (lines.join(names.select("pizza_id", F.lit(True).alias("is_named")), "pizza_id", "left")
               .join(token_flags, list(key), "left"))
    reason = (F.when(F.col("is_named").isNull(), F.lit("unknown_pizza"))
              .when(F.col("order_time").isNull(), F.lit("missing_order_time"))
              .when(F.coalesce("has_junk", F.lit(False)), F.lit("junk_token"))
              .when(F.coalesce("has_unknown", F.lit(False)), F.lit("unknown_topping")))
    return flagged.select(*LINE_COLUMNS, reason.alias("reason"))


def split_order_lines(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantined)``: usable lines, and the others with their reason."""
    classified = classify_order_lines(lines, names, toppings)
    kept = classified.filter(F.col("reason").isNull()).select(*LINE_COLUMNS)
    quarantined = classified.filter(F.col("reason").isNotNull())
    return kept, quarantined


def quarantine_bad_order_lines(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """The quarantined lines of :func:`split_order_lines`, all columns plus ``reason``."""
    return split_order_lines(lines, names, toppings)[1]


QUARANTINE_BAD_ORDER_LINES_SQL = f"""
WITH {q.tokens_cte('ex', 'customer_orders', 'exclusions')},
{q.tokens_cte('xt', 'customer_orders', 'extras')},
tok AS (SELECT * FROM ex UNION ALL SELECT * FROM xt),
junk AS (SELECT DISTINCT order_id, line_id FROM tok WHERE topping_id IS NULL),
unk AS (SELECT DISTINCT order_id, line_id FROM tok
        WHERE topping_id IS NOT NULL AND topping_id NOT IN (SELECT topping_id FROM pizza_toppings)),
f AS (
  SELECT l.*, CASE WHEN n.pizza_id IS NULL THEN 'unknown_pizza'
                   WHEN l.order_time IS NULL THEN 'missing_order_time'
                   WHEN j.order_id IS NOT NULL THEN 'junk_token'
                   WHEN u.order_id IS NOT NULL THEN 'unknown_topping' END AS reason
  FROM customer_orders l
  LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
  LEFT JOIN junk j ON l.order_id = j.order_id AND l.line_id = j.line_id
  LEFT JOIN unk u ON l.order_id = u.order_id AND l.line_id = u.line_id)
SELECT * FROM f WHERE reason IS NOT NULL
"""


check_order_references_job = job_of(
    check_order_references, "purchases", "menu", "members", "customer_orders", "runner_orders",
    "runners", "pizza_names", "pizza_recipes", "pizza_toppings")
quarantine_bad_order_lines_job = job_of(quarantine_bad_order_lines, "customer_orders",
                                        "pizza_names", "pizza_toppings")
