"""Declared schemas of the source tables, and the reader that enforces them.

Each table is stored as ``<folder>/<name>.parquet`` (a file or a folder of
files).  Reading checks every required column up front: a missing column, or one
whose stored type cannot be widened to the declared type without loss, stops the
job with an error naming the table and the column.  Extra columns are ignored and
never read, so the Parquet scan only touches what the analyses use.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.session import session_for_size, stored_size

SCHEMAS: dict[str, T.StructType] = {
    "purchases": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.IntegerType()),
    ]),
    "menu": T.StructType([
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.IntegerType()),
    ]),
    "members": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]),
    "customer_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("line_id", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]),
    "runner_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]),
    "runners": T.StructType([
        T.StructField("runner_id", T.LongType()),
        T.StructField("registration_date", T.DateType()),
    ]),
    "pizza_names": T.StructType([
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("pizza_name", T.StringType()),
    ]),
    "pizza_recipes": T.StructType([
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("toppings", T.StringType()),
    ]),
    "pizza_toppings": T.StructType([
        T.StructField("topping_id", T.IntegerType()),
        T.StructField("topping_name", T.StringType()),
    ]),
    "menu_prices": T.StructType([
        T.StructField("product_id", T.IntegerType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("price", T.IntegerType()),
    ]),
    "ratings": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampNTZType()),
    ]),
}

RESTAURANT_TABLES: tuple[str, ...] = ("purchases", "menu", "members")
PIZZA_TABLES: tuple[str, ...] = (
    "customer_orders", "runner_orders", "runners",
    "pizza_names", "pizza_recipes", "pizza_toppings",
)
# The tables that every extract has; dated prices and ratings may be absent.
TABLE_NAMES: tuple[str, ...] = RESTAURANT_TABLES + PIZZA_TABLES

_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


class MissingColumnError(ValueError):
    """A source table lacks a required column or stores it with an unreadable type."""


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored type widens to the declared one without losing values."""
    if stored == declared:
        return True
    s, d = type(stored), type(declared)
    if s in _INTEGRAL_WIDTH and d in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[s] <= _INTEGRAL_WIDTH[d]
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, (T.TimestampNTZType, T.DateType))
    if isinstance(declared, T.StringType):
        return isinstance(stored, (T.StringType, T.VarcharType, T.CharType))
    return False


def conform(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Select the declared columns of ``df`` with their declared types.

    Raises :class:`MissingColumnError` naming the table and column on a missing
    column or a type that cannot be read as the declared one.  Columns whose type
    already matches are passed through untouched, so filters on them still reach
    the Parquet scan.
    """
    schema = schema or SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in stored:
            raise MissingColumnError(f"table {name}: required column {field.name} is missing")
        if not _readable_as(stored[field.name], field.dataType):
            raise MissingColumnError(
                f"table {name}: column {field.name} is stored as "
                f"{stored[field.name].simpleString()}, which cannot be read as "
                f"{field.dataType.simpleString()}")
        col = F.col(field.name)
        if stored[field.name] != field.dataType:
            col = col.cast(field.dataType)
        columns.append(col.alias(field.name))
    return df.select(*columns)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``folder`` and conform it to its schema."""
    return conform(spark.read.parquet(table_path(folder, name)), name)


class Tables(Mapping):
    """The typed source tables of one folder, read lazily and validated on first use."""

    def __init__(self, spark: SparkSession, folder: str, names: Iterable[str] = TABLE_NAMES):
        self.spark = spark
        self.folder = folder
        self._names = tuple(names)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def validate(self) -> "Tables":
        """Check every table's required columns before anything is computed."""
        for name in self._names:
            self[name]
        return self


def load_tables(spark: SparkSession, folder: str,
                names: Iterable[str] = TABLE_NAMES) -> Tables:
    """Read and validate the named source tables of ``folder``, in a session that suits their size."""
    names = tuple(names)
    stored_bytes = sum(stored_size(spark, table_path(folder, name)) for name in names)
    return Tables(session_for_size(spark, stored_bytes), folder, names).validate()


def load_order_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One row per source table: its lower-case name and the rows read.

    Every table is validated first; the counts run as a single Spark job whose
    per-table counts come from Parquet footers where possible.
    """
    tables = load_tables(spark, folder)
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name.lower()).alias("table_name"), "row_count")
        for name in TABLE_NAMES
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


LOAD_ORDER_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}"
    for name in TABLE_NAMES
)
