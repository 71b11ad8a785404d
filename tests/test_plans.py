"""Physical plans stay JVM-side, never pair rows blindly, and push cursor filters to the scan."""

import datetime as dt

import pytest

from parcelmart.plans import jobs
from parcelmart.sources.collections import Cursor, filter_documents, read_collection_files
from parcelmart.sources.csv_export import land_documents
from tests.helpers import data_dir

# Jobs that write tables (and so run) while being built.
WRITING = {"raw_to_delivery_kpis", "warehouse_full_refresh", "quality_report", "collections_to_raw_tables",
           "cursor_order_job"}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")
PLAN_JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__ and not name.startswith("_")
    and name not in WRITING
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_or_cartesian_operators(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_cursor_window_reaches_the_scan(spark, scratch):
    orders = spark.read.parquet(data_dir("sf0.001") + "/market_orders.parquet")
    land_documents({"orders": orders}, scratch)
    docs = read_collection_files(spark, scratch, "orders", orders.schema)
    kept = filter_documents(docs, None, Cursor("order_purchase_timestamp", dt.datetime(2018, 1, 1)))
    text = plan_text(kept)
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), GreaterThanOrEqual(order_purchase_timestamp" in text
    raw = spark.read.parquet(data_dir("sf0.001") + "/market_orders.parquet")
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan_text(
        filter_documents(raw, None, Cursor("order_purchase_timestamp", dt.datetime(2018, 1, 1))))


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(jobs.delivery_delay_stages(spark, data_dir("sf0.001")))
    assert "order_reviews.parquet" not in plan  # the review rollup is not needed, so it is not joined
    schemas = [line for line in plan.splitlines() if "market_orders.parquet" in line]
    assert schemas and all("customer_id" not in s and "order_status" not in s for s in schemas)
    items = plan_text(jobs.items_by_order(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_id:string,price:decimal(12,2),freight_value:decimal(12,2)>" in items
