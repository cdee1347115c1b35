"""The order history is the same however its rows arrive."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tavola.plans import history
from tavola.sources.tables import SCHEMAS, load_tables


def T(text):
    return dt.datetime.fromisoformat(text)


LINES = [
    (1, 1, 5, 1, "2, x, 2", None, T("2021-03-01 10:00:00")),
    (1, 1, 5, 1, "2, x, 2", None, T("2021-03-01 10:00:00")),
    (1, 2, 5, 1, "null", "3,4", T("2021-03-01 23:59:59")),
    (2, 1, 6, 2, "", "", T("2021-03-02 08:00:00")),
    (2, 1, 6, 2, "", "1", T("2021-03-03 08:00:00")),
    (3, 1, None, 1, "", "", None),
    (4, 1, 7, 1, "", "", T("2021-03-02 09:00:00")),
]
RUNS = [(1, 9, "2021-03-01 10:20:00", "3km", "12 min", None), (2, 9, "null", "", "", "Customer Cancellation"),
        (8, 9, "2021-03-01 10:20:00", "3km", "12 min", None)]
# order_day, line_count, copies_removed, lines_without_run, delivered_lines
DAYS = {(dt.date(2021, 3, 1), 2, 1, 0, 2), (dt.date(2021, 3, 2), 1, 0, 1, 0), (dt.date(2021, 3, 3), 1, 1, 0, 0), (None, 1, 0, 1, 0)}


def tables(spark, lines, runs):
    return spark.createDataFrame(lines, SCHEMAS["customer_orders"]), spark.createDataFrame(runs, SCHEMAS["runner_orders"])


def stored(spark, folder):
    return sorted((tuple(r) for r in spark.read.parquet(f"{folder}/order_lines").select(*history.COLUMNS).collect()), key=str)


def test_known_rows(spark, scratch_dir):
    report = history.load_order_history(spark, *tables(spark, LINES, RUNS), scratch_dir)
    assert {tuple(r) for r in report.collect()} == DAYS
    rows = stored(spark, scratch_dir)
    assert rows[0][:7] == (1, 1, 5, 1, [2, 2], [], T("2021-03-01 10:00:00"))
    assert rows[1][4:6] == ([], [3, 4]) and rows[1][7] == 9 and rows[1][11] is True
    assert rows[2][5:7] == ([1], T("2021-03-03 08:00:00")) and rows[2][11] is False
    assert rows[3][7:] == (None,) * 6


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_loads_in_parts_leave_the_same_table(spark, scratch_dir, seed):
    history.load_order_history(spark, *tables(spark, LINES, RUNS), f"{scratch_dir}/whole")
    rng = random.Random(seed)
    sent = [("line", r) for r in LINES + rng.sample(LINES, 2)] + [("run", r) for r in RUNS + rng.sample(RUNS, 1)]
    rng.shuffle(sent)
    for part in (sent[:4], sent[4:5], sent[5:]):
        history.load_order_history(spark, *tables(spark, [r for k, r in part if k == "line"], [r for k, r in part if k == "run"]), f"{scratch_dir}/parts")
    assert stored(spark, f"{scratch_dir}/parts") == stored(spark, f"{scratch_dir}/whole")


def test_every_given_row_is_counted(spark, data_dir):
    for scale in ("odd", "sf0.001"):
        lines = load_tables(spark, f"{data_dir}/{scale}", ("customer_orders",))["customer_orders"]
        days = history.build_order_history_job(spark, f"{data_dir}/{scale}")
        assert days.agg(F.sum("line_count") + F.sum("copies_removed")).first()[0] == lines.count()
