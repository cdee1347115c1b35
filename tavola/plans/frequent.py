"""What occurs often: customers with very many orders, and toppings that are added together."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.lists import valid_ids
from tavola.plans.base import job_of


def largest_counts(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Add up ``n`` per ``customer_id`` with at most ``counters`` customers kept between batches.

    When there are more, the largest count that finds no place is taken off all of
    them (Misra and Gries).  No customer's count then falls short by more than the sum
    of all ``n`` divided by ``counters``, in whatever order the rows come.
    """
    ids = counts = np.zeros(0, np.int64)
    for batch in batches:
        ids, place = np.unique(np.concatenate([ids, batch["customer_id"].to_numpy()]), return_inverse=True)
        added = np.concatenate([counts, batch["n"].to_numpy()])
        counts = np.zeros(len(ids), np.int64)
        np.add.at(counts, place, added)
        if len(ids) > counters:
            cut = np.partition(counts, -counters - 1)[-counters - 1]
            ids, counts = ids[counts > cut], counts[counts > cut] - cut
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], ["customer_id", "n"])


def busiest_accounts(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Customers with at least about ``min_share`` of all order lines: ``customer_id, line_count_estimate``.

    Every customer with that share has a row, none with less than nine tenths of it
    has one, and no estimate is more than a tenth of it below the exact count or above
    it.  Each task holds a fixed number of counters, however many customers there are:
    first over its piece of the lines, then over its share of the customers.
    """
    share = Fraction(str(min_share))
    counters = ceil(40 / share)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return largest_counts(batches, counters)

    ones = lines.filter("customer_id IS NOT NULL").select("customer_id", F.lit(1).cast("long").alias("n"))
    kept = ones.mapInArrow(add_up, ones.schema).repartition("customer_id").mapInArrow(add_up, ones.schema)
    # Both steps together fall short by a twentieth of the share at most.
    least = ceil(lines.count() * share * Fraction(37, 40))
    return kept.filter(F.col("n") >= least).select("customer_id", F.col("n").alias("line_count_estimate"))


def topping_combinations(lines: DataFrame, toppings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more toppings that many lines add together: ``topping_ids, toppings, size, line_count``.

    A set of any size is returned when at least ``min_share`` of the lines with an
    extra topping have all of it.  Repeated ids count once; junk and unknown ids are
    skipped.  The toppings are a lookup table of the kitchen's ingredients and are
    handed to the tasks as constants; the sets are found by parallel FP-growth.
    """
    names = {r["topping_id"]: r["topping_name"] for r in toppings.select("topping_id", "topping_name").collect()}
    known = F.array(*map(F.lit, names)).cast("array<int>")
    baskets = lines.select(F.array_intersect(valid_ids("extras"), known).alias("items")).filter(F.size("items") > 0)
    total = baskets.count()
    if not total:
        return lines.sparkSession.createDataFrame([], "topping_ids string, toppings string, size int, line_count long")
    # Half a line below the least whole number, so that no rounding moves the limit.
    support = (ceil(Fraction(str(min_share)) * total) - 0.5) / total
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.filter(F.size("items") > 1)
    name_of = F.create_map(*(F.lit(v) for pair in names.items() for v in pair))
    ids = F.sort_array("items")
    return found.select(
        F.array_join(ids.cast("array<string>"), ",").alias("topping_ids"),
        F.array_join(F.transform(ids, lambda i: F.element_at(name_of, i)), ", ").alias("toppings"),
        F.size("items").alias("size"), F.col("freq").alias("line_count"))


busiest_accounts_job = job_of(busiest_accounts, "customer_orders")
topping_combinations_job = job_of(topping_combinations, "customer_orders", "pizza_toppings")
