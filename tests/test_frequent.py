"""Frequent accounts keep their error bounds; topping sets equal a count of every subset."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tavola.plans import frequent
from tavola.sources.tables import load_tables


def check_accounts(lines, min_share):
    ids = [r[0] for r in lines.select("customer_id").collect()]
    exact, total = Counter(i for i in ids if i is not None), len(ids)
    found = {r["customer_id"]: r["line_count_estimate"] for r in frequent.busiest_accounts(lines, min_share).collect()}
    assert {i for i, n in exact.items() if n >= min_share * total} <= set(found)
    assert all(exact[i] >= 0.9 * min_share * total for i in found)
    assert all(abs(exact[i] - n) <= 0.1 * min_share * total for i, n in found.items())
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_busiest_accounts_keep_their_bounds(spark, data_dir, folder):
    assert check_accounts(load_tables(spark, f"{data_dir}/{folder}", ("customer_orders",))["customer_orders"], 0.001)


def test_busiest_accounts_hold_with_more_customers_than_counters(spark):
    rng = random.Random(3)
    ids = [k for k in range(30_000)] + [-1] * 9_000 + [-2] * 4_000 + [None] * 100
    for order in (ids, ids[::-1], rng.sample(ids, len(ids))):
        assert set(check_accounts(spark.createDataFrame([(i,) for i in order], "customer_id long"), 0.09)) == {-1, -2}


def test_counters_fall_short_by_no_more_than_their_share():
    rng = random.Random(4)
    ids = [int(rng.paretovariate(0.8)) for _ in range(20_000)]
    batches = (pa.record_batch({"customer_id": pa.array(ids[k:k + 500]), "n": pa.array([1] * 500)}) for k in range(0, len(ids), 500))
    out = next(frequent.largest_counts(batches, 50)).to_pylist()
    exact, kept = Counter(ids), {r["customer_id"]: r["n"] for r in out}
    assert len(kept) <= 50
    assert all(0 <= n - kept.get(i, 0) <= len(ids) / 51 for i, n in exact.items())


def test_topping_combinations_equal_a_count_of_every_subset(spark):
    rng = random.Random(7)
    toppings = {k: f"T{k}" for k in range(1, 13)}
    rows = [None, "null", "x, 99", "3"] + [
        ", ".join(str(rng.choice([1, 2, 3, 4, 5, 10, 11, 12, 99])) for _ in range(rng.randint(1, 7))) for _ in range(296)]
    lines = spark.createDataFrame([(r,) for r in rows], "extras string")
    names = spark.createDataFrame(list(toppings.items()), "topping_id int, topping_name string")
    sets = [sorted({int(i) for i in (r or "").replace(" ", "").split(",") if i.isdigit()} & set(toppings)) for r in rows]
    sets = [s for s in sets if s]
    counts = Counter(c for s in sets for k in range(2, len(s) + 1) for c in combinations(s, k))
    want = {(",".join(map(str, c)), ", ".join(toppings[i] for i in c), len(c), n) for c, n in counts.items() if 100 * n >= len(sets)}
    assert {tuple(r) for r in frequent.topping_combinations(lines, names, 0.01).collect()} == want
    assert frequent.topping_combinations(lines.limit(2), names).collect() == []
