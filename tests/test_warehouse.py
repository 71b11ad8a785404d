"""The warehouse refresh writes every model, is repeatable, and runs the declared checks."""

from pyspark.sql import functions as F

from parcelmart.plans import models
from parcelmart.plans.warehouse import CORE_TABLES, MART_TABLES, by_purchase_month, refresh_warehouse, table_location
from parcelmart.sources.raw import read_raw_tables
from parcelmart.sources.tables import read_table
from tests.helpers import data_dir


def _snapshot(spark, root, dataset, name):
    return sorted(map(tuple, read_table(spark, table_location(root, dataset, name)).collect()), key=repr)


def test_refresh_twice_gives_identical_tables(spark, scratch):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    first = {(r["dataset"], r["table_name"]): r["row_count"] for r in refresh_warehouse(spark, raw, scratch).collect()}
    assert len(first) == 14 and first[("warehouse", "dim_date")] == 1096
    before = {n: _snapshot(spark, scratch, "warehouse", n) for n in CORE_TABLES}
    before.update({n: _snapshot(spark, scratch, "reporting", n) for n in MART_TABLES})
    second = {(r["dataset"], r["table_name"]): r["row_count"] for r in refresh_warehouse(spark, raw, scratch).collect()}
    assert first == second
    after = {n: _snapshot(spark, scratch, "warehouse", n) for n in CORE_TABLES}
    after.update({n: _snapshot(spark, scratch, "reporting", n) for n in MART_TABLES})
    assert before == after
    report = {(r["model"], r["column_name"], r["test"]): r["failures"]
              for r in read_table(spark, table_location(scratch, "audit", "quality_report")).collect()}
    assert len(report) == 23
    assert report[("dim_date", "date_key", "unique")] == 0
    assert report[("mart_delivery_delay_stages", "stage", "accepted_values")] == 0
    # Re-landed orders repeat order ids in the fact, so its uniqueness check fails on this data.
    assert report[("fact_orders", "order_id", "unique")] > 0


def test_orders_of_a_month_lie_together_in_time_order(spark):
    fact = models.fact(read_raw_tables(spark, data_dir("sf0.001")))
    laid_out = by_purchase_month(fact)
    assert laid_out.columns == fact.columns and laid_out.count() == fact.count()
    places, last = {}, {}
    for place, at in laid_out.select(F.spark_partition_id(), "order_purchase_at").collect():
        if at is not None:
            places.setdefault((at.year, at.month), set()).add(place)
            assert last.get(place, at) <= at
            last[place] = at
    assert len(places) > 1 and all(len(p) == 1 for p in places.values())


def test_staging_views_are_registered(spark, scratch):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    refresh_warehouse(spark, raw, scratch, view_prefix="t_", checks=False)
    assert spark.table("t_int_order_delivery_stages").count() == raw["market_orders"].count()
    assert spark.table("t_stg_products").count() == raw["products"].count()


def test_all_declared_checks_pass_on_clean_tables(spark, scratch):
    import datetime as dt

    from tests.builders import customer, frames, item, order

    t0 = dt.datetime(2018, 1, 10)
    raw = frames(
        spark,
        orders=[order("o1", customer_id="c1", approved=t0 + dt.timedelta(hours=5),
                      carrier=t0 + dt.timedelta(days=2), delivered=dt.datetime(2018, 1, 25)),
                order("o2", customer_id="c2", approved=t0, carrier=t0 + dt.timedelta(days=1),
                      delivered=dt.datetime(2018, 1, 15))],
        items=[item("o1", seller="A", product="p1"), item("o2", seller="B", product="p2")],
        customers=[customer("c1", "SP"), customer("c2", "RJ")],
        sellers=[("A", "01000", "x", "SP"), ("B", "02000", "y", "RJ")],
        products=[("p1", "cama", 1, 1, 1, 100.0, 1.0, 1.0, 1.0), ("p2", "mesa", 1, 1, 1, 900.0, 1.0, 1.0, 1.0)],
        translation=[("cama", "bed")],
    )
    refresh_warehouse(spark, raw, scratch)
    report = read_table(spark, table_location(scratch, "audit", "quality_report")).collect()
    assert len(report) == 23
    assert [(r["model"], r["column_name"], r["test"]) for r in report if not r["passed"]] == []
