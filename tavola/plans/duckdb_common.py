"""Shared pieces of the DuckDB statements that state the analyses' exact answers.

They restate, in DuckDB's SQL, the reading rules of the dirty columns (see
``tavola.functions``) so that each analysis can be checked against an
independent engine over the same Parquet tables.
"""

from __future__ import annotations

EMPTY_SQL = "({c} IS NULL OR lower(trim({c})) IN ('', 'null'))"

PICKUP_AT_SQL = ("CASE WHEN regexp_full_match(trim(pickup_time), "
                 "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                 "THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END")
DISTANCE_SQL = "TRY_CAST(replace(replace(distance, 'km', ''), ' ', '') AS DECIMAL(9,2))"
DURATION_SQL = "TRY_CAST(regexp_extract(duration, '[0-9]+') AS INTEGER)"


def empty(c: str) -> str:
    return EMPTY_SQL.format(c=c)


def token_count(c: str) -> str:
    return f"(CASE WHEN {empty(c)} THEN 0 ELSE len(string_split({c}, ',')) END)"


RUNS_CTE = f"""runs AS (
  SELECT order_id, runner_id, pickup_at, distance_km, duration_min,
         pickup_at IS NOT NULL AS is_picked_up,
         pickup_at IS NOT NULL AND {empty('cancellation')} AS is_delivered,
         cancellation
  FROM (SELECT *, {PICKUP_AT_SQL} AS pickup_at, {DISTANCE_SQL} AS distance_km,
               {DURATION_SQL} AS duration_min
        FROM runner_orders) r)"""

DELIVERED_LINES_CTE = """dl AS (
  SELECT l.*, r.runner_id, r.pickup_at, r.distance_km, r.duration_min
  FROM customer_orders l JOIN runs r ON l.order_id = r.order_id WHERE r.is_delivered)"""

PICKED_LINES_CTE = """pl AS (
  SELECT l.*, r.runner_id, r.pickup_at, r.distance_km, r.duration_min
  FROM customer_orders l JOIN runs r ON l.order_id = r.order_id WHERE r.is_picked_up)"""

PRICE_SQL = "(CASE WHEN {n} = 'Meatlovers' THEN 12 WHEN {n} = 'Vegetarian' THEN 10 ELSE 0 END)"


def price(name_col: str) -> str:
    return PRICE_SQL.format(n=name_col)


def tokens_cte(name: str, source: str, column: str, keys: str = "order_id, line_id") -> str:
    """CTE ``name(keys..., pos, topping_id)``: one row per token of ``column``."""
    return f"""{name} AS (
  SELECT {keys}, CAST(pos AS INTEGER) AS pos,
         CASE WHEN regexp_full_match(trim(tok), '[0-9]+') THEN TRY_CAST(trim(tok) AS INTEGER) END
           AS topping_id
  FROM (SELECT {keys}, unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS tok
        FROM (SELECT {keys}, string_split({column}, ',') AS toks FROM {source}
              WHERE NOT {empty(column)}) s) u)"""


def ratio(num: str, den: str, places: int, num_scale: int = 0) -> str:
    """Exact half-away-from-zero rounding of ``num / 10**num_scale / den`` as DOUBLE."""
    factor = 10 ** (places - num_scale)
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * abs({n}) * {factor} + {d}) // (2 * {d})) "
            f"AS DOUBLE) / {float(10 ** places)} END)")


def week(day: str) -> str:
    return f"CAST(floor((({day}) - DATE '2021-01-01') / 7) + 1 AS BIGINT)"


def ratio_units(num: str, den: str, places: int, num_scale: int = 0) -> str:
    """The rounded ratio of :func:`ratio` times ``10**places`` as an integer."""
    factor = 10 ** (places - num_scale)
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return f"(CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) * {factor} + {d}) // (2 * {d})) END)"


def cents(c: str) -> str:
    return f"CAST({c} * 100 AS BIGINT)"


def pay(km: str) -> str:
    return f"CAST(CAST({km} AS DECIMAL(20,2)) * CAST(0.30 AS DECIMAL(4,2)) AS DECIMAL(20,3))"
