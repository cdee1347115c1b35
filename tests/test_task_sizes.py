"""Tasks stay small however large the tables are: more bytes are dealt out to more partitions."""

import pytest

from tavola import session
from tavola.plans import jobs, loyalty
from tavola.sources.tables import SCHEMAS, load_tables, table_path

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Every table without rows; its files still have some bytes."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(table_path(folder, name))
    return folder


BATCHES = [
    jobs.run_delivery_analysis,
    jobs.run_order_metrics,
    jobs.run_delivery_analysis,
    jobs.run_order_metrics,
]


@pytest.mark.parametrize("batch", BATCHES, ids=lambda batch: batch.__name__)
def test_partitions_of_a_batch_grow_with_the_tables(spark, folder, scratch_dir, batch, monkeypatch):
    monkeypatch.setattr(session, "SHUFFLE_BYTES", 1)
    monkeypatch.setattr(jobs, "run_results", lambda spark, tables, *_: next(iter(tables.values())))
    assert int(batch(spark, folder, scratch_dir).sparkSession.conf.get(PARTITIONS)) > 1000


BATCHES = [
    jobs.run_delivery_analysis,
    jobs.run_order_metrics,
]


@pytest.mark.parametrize("batch", BATCHES, ids=lambda batch: batch.__name__)
def test_partitions_of_a_batch_grow_with_the_tables(spark, folder, scratch_dir, batch, monkeypatch):
    monkeypatch.setattr(session, "SHUFFLE_BYTES", 1)
    monkeypatch.setattr(jobs, "run_results", lambda spark, tables, *_: next(iter(tables.values())))
    assert int(batch(spark, folder, scratch_dir).sparkSession.conf.get(PARTITIONS)) > 1000


def test_sized_session_keeps_settings_and_leaves_the_callers_alone(spark):
    before = spark.conf.getAll
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        given = spark.conf.getAll
        sized = session.session_for_size(spark, 100 << 30)
        assert spark.conf.getAll == given
        assert sized.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1m"
        assert sized.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
        assert int(sized.conf.get(PARTITIONS)) == 4 * (100 << 30) // session.SHUFFLE_BYTES
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.set("spark.sql.session.timeZone", before["spark.sql.session.timeZone"])


def test_written_answers_are_not_sorted_by_their_folder(spark):
    assert int(session.session_for_size(spark, 0).conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0


def test_purchases_of_one_busy_guest_are_joined_in_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SHUFFLE_BYTES", 10_000)
    monkeypatch.setattr(session, "SKEWED_BYTES", 20_000)
    folder, n = str(tmp_path), 100_000
    purchases = spark.range(n).selectExpr(
        "if(id % 10 = 0, string(id), 'busy') AS customer_id", "date_add(date'2021-01-01', int(id % 181)) AS order_date", "1 AS product_id")
    purchases.repartition(16).write.parquet(table_path(folder, "purchases"))
    spark.sql("SELECT 1 AS product_id, 'sushi' AS product_name, 10 AS price").write.parquet(table_path(folder, "menu"))
    spark.sql("SELECT 'busy' AS customer_id, date'2021-01-01' AS join_date").write.parquet(table_path(folder, "members"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = load_tables(spark, folder, ("purchases", "menu", "members"))
        # The menu is small at any size; only the join with the members is by shuffle.
        rows = loyalty.purchases_with_membership(
            tables["purchases"], tables["menu"].hint("broadcast"), tables["members"], sort=False)
        assert sum(r["member_status"] == "Y" for r in rows.collect()) == n * 9 // 10
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
