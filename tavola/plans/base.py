"""Turning a DataFrame analysis into a job that reads its tables from a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tavola.session import new_run_dir
from tavola.sources.tables import load_tables


def job_of(analysis: Callable[..., DataFrame], *tables: str, **params) -> Callable[[SparkSession, str], DataFrame]:
    """A ``(spark, folder) -> DataFrame`` job running ``analysis`` on the named tables.

    The tables are passed positionally in the order given; ``params`` are
    passed as keyword arguments.
    """

    def job(spark: SparkSession, folder: str) -> DataFrame:
        loaded = load_tables(spark, folder, tables)
        return analysis(*(loaded[name] for name in tables), **params)

    job.__name__ = f"{analysis.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = (f"Read {', '.join(tables)} from a folder and run "
                   f"``{analysis.__name__}``.\n\n{analysis.__doc__ or ''}")
    return job


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared storage and read it back, so later steps need not compute it again."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
