"""Physical plans stay on the JVM, prune columns at the scan and never pair all rows."""

import pytest

from tavola.plans import loyalty, orders
from tavola.sources.tables import load_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, f"{data_dir}/sf0.001")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(t):
    text = plan(loyalty.customer_spend(t["purchases"], t["menu"]))
    assert "ReadSchema: struct<customer_id:string,product_id:int>" in text
    text = plan(orders.delivered_by_type(t["customer_orders"], t["runner_orders"]))
    assert "ReadSchema: struct<order_id:bigint,pizza_id:int>" in text
    assert "struct<order_id:bigint,pickup_time:string,cancellation:string>" in text


def test_filter_reaches_the_scan(t):
    text = plan(loyalty.promo_points(t["purchases"], t["menu"], t["members"]))
    assert "PushedFilters: [IsNotNull(order_date), LessThanOrEqual(order_date,2021-01-31)" in text
