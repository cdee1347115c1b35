"""Reading texts and keeping intermediate tables: helpers shared by the corpus operators.

A *word* is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; ``bytes.split()`` cuts at exactly these.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
GAP_CHARACTERS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def removing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let each query that runs meanwhile remove its shuffle files as soon as it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def saved(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor instead of
    computing ``df`` again, and the shuffle files behind it are removed at once.
    """
    path = new_run_dir(df.sparkSession, purpose)
    with removing_shuffles(df.sparkSession):
        df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(column: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def word_array(text: Column) -> Column:
    """The words of a text; one empty string for a text without words."""
    return F.split(F.btrim(text, F.lit(GAP_CHARACTERS)), GAP)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one row, and each text's start with the end appended.

    A null counts as an empty text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def runs_of(starts: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``limit`` units; a longer row is a run by itself."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
        yield first, min(last, rows)
        first = last


def sums_per_row(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``starts``; zero for empty rows."""
    sums = np.zeros((len(starts) - 1, *values.shape[1:]))
    full = np.flatnonzero(starts[1:] > starts[:-1])
    if len(full):
        sums[full] = np.add.reduceat(values, starts[full], axis=0, dtype=np.float64)
    return sums


def prime_from(least: int) -> int:
    """The first prime number from ``least``: ids modulo it fill all parts whatever their pattern."""
    return next(p for p in count(max(2, least)) if all(p % d for d in range(2, isqrt(p) + 1)))


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """The numbers that the binary values of a column hold, one value after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)
