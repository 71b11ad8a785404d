"""The command-line runner lists the jobs and runs one."""

from parcelmart.__main__ import JOBS, main
from tests.helpers import data_dir


def test_jobs_are_listed():
    assert {"fact_orders", "delivery_kpis", "cursor_order", "warehouse_full_refresh"} <= set(JOBS)
    assert not any(name.startswith("_") for name in JOBS)


def test_run_writes_result(spark, scratch):
    import os

    out = os.path.join(scratch, "kpis")
    assert main(["delivery_delay_stages", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
