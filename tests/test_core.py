"""Dimensions, rollups, the order fact and the weight bands."""

import datetime as dt

from parcelmart.functions.weight import billable_weight_band
from parcelmart.operators import core
from parcelmart.plans import models
from tests.builders import PRODUCTS_DDL, frames, item, order, review


def test_dim_date_calendar(spark):
    d = core.dim_date(spark)
    assert d.count() == 1096
    row = d.where("date_key = date'2018-01-07'").collect()[0]
    assert row["day_of_week"] == 1 and row["is_weekend"]
    assert row["year_month"] == "2018-01" and row["month_name"] == "January"
    assert d.agg({"date_key": "max"}).collect()[0][0] == dt.date(2018, 12, 31)


def test_fact_rollups_and_defaults(spark):
    raw = frames(
        spark,
        orders=[order("o1"), order("o2")],
        items=[item("o1", 1, price="10.00"), item("o1", 2, price="30.00"), item("orphan", 1)],
        reviews=[review("r1", "o1", 2), review("r2", "o1", 5), review("r3", "o1", None), review("r9", "ghost", 1)],
    )
    rows = {r["order_id"]: r for r in models.fact(raw).collect()}
    assert set(rows) == {"o1", "o2"}
    o1, o2 = rows["o1"], rows["o2"]
    assert (o1["item_count"], str(o1["order_revenue"]), o1["avg_review_score"], o1["review_count"]) == (2, "40.00", 3.5, 3)
    assert (o2["item_count"], str(o2["order_revenue"]), str(o2["order_freight"])) == (0, "0.00", "0.00")
    assert o2["avg_review_score"] is None and o2["review_count"] is None


def test_fact_null_price_sum_defaults_to_zero(spark):
    raw = frames(spark, orders=[order("o1")], items=[item("o1", 1, price=None)])
    row = models.fact(raw).collect()[0]
    assert row["item_count"] == 1 and str(row["order_revenue"]) == "0.00"


def test_weight_bands(spark):
    def p(pid, w, l=1.0, h=1.0, wd=1.0):
        return (pid, "cat", 1, 1, 1, w, l, h, wd)

    rows = [p("a", 250.0), p("b", 251.0), p("c", 1000.0), p("d", 5000.0), p("e", 15000.0), p("f", 15001.0),
            p("vol", 100.0, 20.0, 20.0, 20.0), p("nullh", 100.0, 10.0, None, 10.0), p("nullw", None)]
    df = spark.createDataFrame(rows, PRODUCTS_DDL).select("product_id", billable_weight_band().alias("b"))
    got = {r["product_id"]: r["b"][0] for r in df.collect()}
    assert got == {"a": "1", "b": "2", "c": "2", "d": "3", "e": "4", "f": "5", "vol": "3", "nullh": "5", "nullw": "5"}


def test_products_translation_exact_match(spark):
    raw = frames(spark, products=[("p1", "cama", 1, 1, 1, 1.0, 1.0, 1.0, 1.0),
                                  ("p2", "Cama", 1, 1, 1, 1.0, 1.0, 1.0, 1.0),
                                  ("p3", None, None, None, None, 1.0, 1.0, 1.0, 1.0)],
                 translation=[("cama", "bed")])
    got = {r["product_id"]: r["product_category_name_english"] for r in models.products(raw).collect()}
    assert got == {"p1": "bed", "p2": None, "p3": None}


def test_dim_date_custom_and_empty_ranges(spark):
    leap = core.dim_date(spark, "2016-02-28", "2016-03-02").collect()
    assert [r["date_key"] for r in leap] == [dt.date(2016, 2, 28), dt.date(2016, 2, 29), dt.date(2016, 3, 1)]
    assert core.dim_date(spark, "2019-01-01", "2019-01-01").count() == 0
