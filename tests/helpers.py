"""Comparison helpers: run DuckDB statements over the same Parquet tables and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tavola.sources.tables import SCHEMAS, table_path

DUCK_TYPES = {
    "bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE",
    "date": "DATE", "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", repr(value))
    if isinstance(value, decimal.Decimal):
        return ("d", str(value.normalize()) if value == value else "nan")
    if isinstance(value, (dt.datetime, dt.date)):
        return ("t", value.isoformat())
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    if value is None:
        return ("null",)
    return ("s", str(value))


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_result(con, sql):
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], rel.fetchall()


def spark_duck_types(df) -> list[str]:
    out = []
    for field in df.schema.fields:
        name = field.dataType.simpleString()
        out.append(DUCK_TYPES.get(name, name.upper()))
    return out


def assert_same_result(df, con, sql, label=""):
    columns, types, drows = duck_result(con, sql)
    assert df.columns == columns, f"{label}: columns {df.columns} != {columns}"
    assert spark_duck_types(df) == types, f"{label}: types {spark_duck_types(df)} != {types}"
    srows = spark_rows(df)
    a, b = bag(srows), bag(drows)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(f"{label}: {len(srows)} spark rows vs {len(drows)} duckdb rows; "
                             f"only in spark {only_spark}; only in duckdb {only_duck}")
