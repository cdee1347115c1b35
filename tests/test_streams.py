"""Streams resume after a stop without losing or double-counting rows."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tavola.plans import delivery, jobs, loyalty
from tavola.sources.tables import load_tables, table_path
from tavola.streaming import streams


def _stage(spark, data_dir, scratch_dir, names):
    source = load_tables(spark, f"{data_dir}/odd", names)
    folder = f"{scratch_dir}/source"
    for name in names:
        source[name].write.mode("overwrite").parquet(table_path(folder, name))
    return source, folder


def test_guest_spend_resumes_after_stop(spark, data_dir, scratch_dir):
    source, folder = _stage(spark, data_dir, scratch_dir, ("purchases", "menu"))
    purchases = source["purchases"]
    early = purchases.filter(F.col("order_date") < F.lit("2021-04-01"))
    late = purchases.exceptAll(early)
    # First arrival: only the early purchases are in the folder.
    early.write.mode("overwrite").parquet(table_path(folder, "purchases"))
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    first = streams.stream_guest_spend(spark, folder, out, ck)
    assert sorted(first.collect()) == sorted(loyalty.customer_spend(early, source["menu"]).collect())
    # Second arrival: the rest lands as new files; the stream resumes from its checkpoint.
    late.write.mode("append").parquet(table_path(folder, "purchases"))
    second = streams.stream_guest_spend(spark, folder, out, ck)
    assert sorted(second.collect()) == sorted(
        loyalty.customer_spend(purchases, source["menu"]).collect())
    # Running again with nothing new changes nothing.
    third = streams.stream_guest_spend(spark, folder, out, ck)
    assert sorted(third.collect()) == sorted(second.collect())


def test_runner_and_hourly_streams_match_batch(spark, data_dir, scratch_dir):
    source, folder = _stage(spark, data_dir, scratch_dir, ("runner_orders", "customer_orders"))
    runners = streams.stream_runner_deliveries(spark, folder)
    batch = delivery.runner_success_rate(source["runner_orders"]).drop("success_rate_percent")
    assert sorted(runners.collect()) == sorted(batch.collect())
    hourly = streams.stream_hourly_line_volume(spark, folder)
    lines = source["customer_orders"]
    assert hourly.agg(F.sum("line_count")).collect()[0][0] == lines.filter(
        F.col("order_time").isNotNull()).count()
    assert hourly.filter(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")
                         ).count() == 0


def test_a_changed_input_file_stops_the_stream(spark, data_dir, scratch_dir):
    _, folder = _stage(spark, data_dir, scratch_dir, ("purchases", "menu"))
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    streams.stream_guest_spend(spark, folder, out, ck)
    file = next(Path(table_path(folder, "purchases")).glob("part-*.parquet"))
    os.utime(file, (2_000_000_000, 2_000_000_000))
    with pytest.raises(streams.ChangedInputError, match="was changed after it was read"):
        streams.stream_guest_spend(spark, folder, out, ck)


def test_readers_find_whole_totals_after_every_batch(spark, data_dir, scratch_dir):
    _, folder = _stage(spark, data_dir, scratch_dir, ("purchases", "menu"))
    totals = streams.stream_guest_spend(spark, folder, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    stored = spark.read.parquet(jobs.result_path(f"{scratch_dir}/out", "totals"))
    assert sorted(stored.collect(), key=str) == sorted(totals.collect(), key=str)


def test_lines_and_pickups_meet_in_either_order_and_after_a_restart(spark, data_dir, scratch_dir):
    source, folder = _stage(spark, data_dir, scratch_dir, ("customer_orders", "runner_orders"))
    lines, runs = source["customer_orders"], source["runner_orders"]
    # Odd orders are placed before they are picked up, even ones are reported by the courier first.
    odd = F.col("order_id") % 2 == 1
    lines.filter(odd).write.mode("overwrite").parquet(table_path(folder, "customer_orders"))
    runs.filter(~odd).write.mode("overwrite").parquet(table_path(folder, "runner_orders"))
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    waiting = streams.stream_pickup_waits(spark, folder, out, ck)
    assert waiting.filter("pickup_at IS NOT NULL OR runner_id IS NOT NULL").count() == 0
    assert waiting.count() == lines.filter(odd).select("order_id").distinct().count()
    lines.filter(~odd).write.mode("append").parquet(table_path(folder, "customer_orders"))
    runs.filter(odd).write.mode("append").parquet(table_path(folder, "runner_orders"))
    found = streams.stream_pickup_waits(spark, folder, out, ck)
    assert sorted(found.collect(), key=str) == sorted(streams.pickup_waits(lines, runs).collect(), key=str)


def test_waits_of_hand_made_orders(spark):
    at = lambda clock: dt.datetime.fromisoformat(f"2021-03-01 {clock}")
    lines = spark.createDataFrame(
        [(1, at("10:05:00")), (1, at("10:00:30")), (2, None), (3, at("10:00:00")), (4, at("10:00:00")), (5, at("10:00:00")), (6, at("10:00:00"))],
        "order_id long, order_time timestamp_ntz")
    runs = spark.createDataFrame(
        [(1, 7, "2021-03-01 10:10:00", None), (2, 7, "2021-03-01 10:10:00", ""), (3, 7, "2021-03-01 10:10:00", "Late cancel"),
         (4, 8, "null", "null"), (6, 8, "2021-03-01 09:58:30", None), (9, 8, "2021-03-01 10:10:00", None)],
        "order_id long, runner_id long, pickup_time string, cancellation string").withColumns({"distance": F.lit("1"), "duration": F.lit("5")})
    assert {tuple(r) for r in streams.pickup_waits(lines, runs).collect()} == {
        (1, 7, at("10:00:30"), at("10:10:00"), 9), (2, 7, None, at("10:10:00"), None), (4, 8, at("10:00:00"), None, None),
        (5, None, at("10:00:00"), None, None), (6, 8, at("10:00:00"), at("09:58:30"), -1)}
