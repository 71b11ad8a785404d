"""Marts, reports and staging against values worked out by hand from a few made-up orders."""

import datetime as dt
from decimal import Decimal

import pytest

from parcelmart.operators import core, marts, quality, reports, staging
from parcelmart.plans import models
from tests.builders import T0, customer, frames, item, order, review

JANUARY, FEBRUARY = dt.date(2018, 1, 1), dt.date(2018, 2, 1)


def day(month, d):
    return dt.datetime(2018, month, d)


def values(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def shop(spark):
    """Estimates are 20 January, or 10 February for the orders of that month."""
    return frames(
        spark,
        orders=[
            order("early8", "sp1", delivered=day(1, 12)),
            order("early4", "sp1", delivered=day(1, 16)),
            order("late2", "sp2", delivered=day(1, 22)),
            # Landed twice: two rows, one order.
            order("open", "rj", purchased=day(2, 1), estimated=day(2, 10), _id="first"),
            order("open", "rj", purchased=day(2, 1), estimated=day(2, 10), _id="second"),
            order("stray", "nobody", purchased=day(2, 3), delivered=day(2, 5), estimated=day(2, 10)),
            order("stateless", "none", purchased=day(2, 4), delivered=day(2, 28), estimated=day(2, 10)),
        ],
        items=[item("early8", 1, price="10.00"), item("early8", 2, price="20.00"), item("late2", price="30.00"),
               item("open", price="40.00"), item("stray", price="5.00")],
        reviews=[review("r1", "early8", 5), review("r2", "early8", 4), review("r3", "early4", 3), review("r4", "late2", 2),
                 review("r5", "stray", None)],
        customers=[customer("sp1", "SP"), customer("sp2", "SP"), customer("rj", "RJ"), customer("none", None)],
    )


def test_monthly_sales(shop):
    assert values(marts.monthly_sales(models.fact(shop))) == [
        (JANUARY, 3, Decimal("60.00"), Decimal("3.00"), 20.0),
        (FEBRUARY, 3, Decimal("85.00"), Decimal("3.00"), 85 / 3),
    ]


def test_satisfaction_by_delivery(shop):
    assert sorted(values(marts.satisfaction_by_delivery(models.fact(shop)))) == [
        ("early", 2, 3.75, 4.0, -6.0),
        ("late_1_3_days", 1, 2.0, 12.0, 2.0),
    ]


def test_state_risk_and_its_report(shop):
    risk = marts.state_risk_summary(models.fact(shop), models.customers(shop))
    rj = ("RJ", Decimal("80.00"), 2, 0, Decimal("0.00"), 0.0, 0.0)
    sp = ("SP", Decimal("60.00"), 3, 1, Decimal("30.00"), 1 / 3, 0.5)
    assert sorted(values(risk)) == [rj, sp]
    assert values(reports.revenue_vs_risk(risk)) == [(*rj, 0.0), (*sp, 1 / 3 * 100)]


def test_top_sellers_breaks_ties_by_id(spark):
    shortlist = spark.createDataFrame(
        [("seller-b-long", Decimal(7)), ("seller-a-long", Decimal(7)), ("c", Decimal(9)), ("d", Decimal(1))],
        "seller_id string, total_revenue decimal(38,2)",
    )
    assert [(r["seller_id"], r["seller_label"]) for r in reports.top_sellers(shortlist, k=3).collect()] == [
        ("c", "Seller c"), ("seller-a-long", "Seller seller-a"), ("seller-b-long", "Seller seller-b"),
    ]


def test_date_coverage(shop):
    fact = models.fact(shop)
    assert values(quality.date_coverage(fact)) == [(T0, day(2, 4), day(1, 12), day(2, 28))]
    assert values(quality.date_coverage(fact.where("false"))) == [(None,) * 4]


def test_row_counts(shop):
    tables = {("core", "orders"): shop["market_orders"], ("core", "sellers"): shop["sellers"]}
    assert sorted(values(quality.row_counts(tables))) == [("core", "orders", 7), ("core", "sellers", 0)]


def test_staging_keeps_rows_as_landed(spark):
    line = item("o", 1, limit=T0)
    text = ("r", "o", 1, "title", "message", day(1, 2), day(1, 3))
    person = ("c", "u", "01310", " padded ", None)
    seller = ("s", "02000", "x", "SP")
    raw = frames(spark, items=[line, line], reviews=[text, text], customers=[person, person], sellers=[seller, seller])
    assert values(staging.stg_order_items(raw["order_items"])) == [line] * 2
    assert values(staging.stg_order_reviews(raw["order_reviews"])) == [("r", "o", 1, day(1, 2), day(1, 3))] * 2
    for people in (staging.stg_customers, core.dim_customer):
        assert values(people(raw["customers"])) == [person] * 2
    for shops in (staging.stg_sellers, core.dim_seller):
        assert values(shops(raw["sellers"])) == [seller] * 2
