"""Batch jobs: validation before work, one folder per answer, reruns replace whole answers."""

import pytest
from pyspark.sql import functions as F

from tavola.plans import jobs
from tavola.sources.tables import MissingColumnError, load_order_tables, load_tables, table_path


def test_group_sizes():
    assert len(jobs.LOYALTY_RESULTS) == 13
    assert len(jobs.ORDER_RESULTS) == 11
    assert len(jobs.DELIVERY_RESULTS) == 9
    assert len(jobs.INGREDIENT_RESULTS) == 9
    assert len(jobs.PRICING_RESULTS) == 4
    assert len(set(jobs.result_names())) == 46


def test_single_step_writers(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    out = f"{scratch_dir}/steps"
    deliveries = {r.result: r.row_count
                  for r in jobs.write_clean_deliveries(spark, folder, out).collect()}
    runs = load_tables(spark, folder, ("runner_orders",))["runner_orders"]
    assert deliveries["clean_deliveries"] == runs.count()
    bad = spark.read.parquet(jobs.result_path(out, "unreadable_delivery_values"))
    assert bad.columns == ["order_id", "column_name", "original_text"]
    assert set(r.column_name for r in bad.select("column_name").distinct().collect()) <= {
        "pickup_time", "distance", "duration"}
    split = {r.result: r.row_count for r in jobs.write_order_line_quarantine(spark, folder, out).collect()}
    lines = load_tables(spark, folder, ("customer_orders",))["customer_orders"]
    assert split["order_lines_kept"] + split["order_lines_quarantine"] == lines.count()
    report = jobs.write_check_order_references(spark, folder, out).collect()
    assert report[0].row_count == 12


def _copy_tables(spark, data_dir, folder, change=None):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    for name in tables:
        df = tables[name]
        if change and name in change:
            df = change[name](df)
        df.write.mode("overwrite").parquet(table_path(folder, name))


def test_missing_column_stops_the_job(spark, data_dir, scratch_dir):
    folder = f"{scratch_dir}/broken"
    _copy_tables(spark, data_dir, folder, {"runner_orders": lambda df: df.drop("distance")})
    with pytest.raises(MissingColumnError, match="runner_orders.*distance"):
        load_order_tables(spark, folder)


def test_mistyped_column_stops_the_job(spark, data_dir, scratch_dir):
    folder = f"{scratch_dir}/mistyped"
    _copy_tables(spark, data_dir, folder,
                 {"menu": lambda df: df.withColumn("price", F.col("price").cast("string"))})
    with pytest.raises(MissingColumnError, match="menu.*price"):
        load_order_tables(spark, folder)


def test_narrow_integers_are_widened(spark, data_dir, scratch_dir):
    folder = f"{scratch_dir}/narrow"
    _copy_tables(spark, data_dir, folder,
                 {"runner_orders": lambda df: df.withColumn("runner_id", F.col("runner_id").cast("int"))})
    counts = {r.table_name: r.row_count for r in load_order_tables(spark, folder).collect()}
    assert len(counts) == 9
    runs = load_tables(spark, folder, ("runner_orders",))["runner_orders"]
    assert dict(runs.dtypes)["runner_id"] == "bigint"


def test_a_write_that_stops_keeps_the_previous_answer(spark, scratch_dir):
    def stored():
        return spark.read.parquet(jobs.result_path(scratch_dir, "answer"))

    assert jobs.write_result(spark.range(10), scratch_dir, "answer") == 10
    with pytest.raises(Exception, match="made to stop"):
        jobs.write_result(spark.range(100, numPartitions=4).select(
            F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("made to stop")).cast("long")).alias("id")), scratch_dir, "answer")
    assert stored().count() == 10 and stored().columns == ["id"]
    assert jobs.write_result(spark.range(3), scratch_dir, "answer") == 3
    assert stored().count() == 3
    every_file = spark.read.option("recursiveFileLookup", "true").parquet(scratch_dir)
    assert every_file.count() == 3
    assert jobs.write_result(spark.range(0), scratch_dir, "answer") == 0
    assert stored().count() == 0 and stored().columns == ["id"]


@pytest.mark.parametrize("job, tables", [
    (jobs.clean_order_lines_job, ["clean_order_lines"]),
    (jobs.clean_deliveries_job, ["clean_deliveries", "unreadable_delivery_values"]),
    (jobs.quarantine_bad_order_lines_job, ["order_lines_kept", "order_lines_quarantine"]),
    (jobs.check_order_references_job, ["check_order_references"]),
    (jobs.guest_loyalty_profile_job, ["guest_loyalty_profile"]),
    (jobs.order_receipts_job, ["order_receipts"]),
    (jobs.purchases_with_membership_job, ["purchases_with_membership"]),
])
def test_jobs_write_their_tables(spark, data_dir, scratch_dir, job, tables):
    rows = job(spark, f"{data_dir}/sf0.001", scratch_dir)
    sizes = {name: spark.read.parquet(jobs.result_path(scratch_dir, name)).count() for name in tables}
    assert rows.count() in sizes.values() and all(sizes.values())
