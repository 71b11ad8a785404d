"""Report shaping: trend cut, labels, hierarchy shares and display rounding."""

import datetime as dt
from decimal import Decimal

from parcelmart.operators import reports
from parcelmart.plans import jobs
from tests.helpers import data_dir

SUNBURST = "customer_state string, delivery_status string, order_count long, revenue decimal(38,2)"


def test_trend_takes_the_earliest_thirty_months(spark):
    rows = [(dt.date(2016 + m // 12, m % 12 + 1, 1), m, Decimal(m), Decimal(0), 1.0) for m in range(40)]
    monthly = spark.createDataFrame(rows, "order_month date, order_count long, total_revenue decimal(38,2), "
                                          "total_freight decimal(38,2), avg_order_value double")
    got = reports.monthly_trend(monthly).collect()
    assert [r["order_count"] for r in got] == list(range(30)) and got[0]["order_month"] == dt.date(2016, 1, 1)
    assert reports.monthly_trend(monthly.limit(5), n=30).count() == 5


def test_unknown_outcome_keeps_its_code(spark):
    df = spark.createDataFrame([("SP", "late_1_3_days", 1, Decimal(1)), ("SP", "lost", 1, Decimal(2))], SUNBURST)
    got = {r["delivery_status"]: r["delivery_outcome"] for r in reports.outcome_labels(df).collect()}
    assert got == {"late_1_3_days": "1–3 days late", "lost": "lost"}


def test_hierarchy_shares_sum_to_one(spark):
    rows = jobs.revenue_hierarchy(spark, data_dir("sf0.01")).collect()
    states = [r for r in rows if r["level"] == "state"]
    assert abs(sum(r["share_of_parent"] for r in states) - 1) < 1e-9
    for s in states:
        kids = [r for r in rows if r["level"] == "outcome" and r["customer_state"] == s["customer_state"]]
        assert abs(sum(r["share_of_parent"] for r in kids) - 1) < 1e-9
        assert sum(r["revenue"] for r in kids) == s["revenue"]


def test_hierarchy_zero_parent_gives_null_share(spark):
    df = spark.createDataFrame([("SP", "early", 1, Decimal(0))], SUNBURST)
    rows = reports.revenue_hierarchy(reports.outcome_labels(df)).collect()
    assert all(r["share_of_parent"] is None for r in rows)


def test_top_risk_states_rounding(spark):
    risk = spark.createDataFrame(
        [("SP", Decimal("1000.50"), 10, 3, Decimal("250.49"), 0.30049, 0.25035)],
        "customer_state string, total_revenue decimal(38,2), total_orders long, late_orders long, "
        "late_revenue decimal(38,2), late_delivery_pct double, late_revenue_pct double",
    )
    row = reports.top_risk_states(risk).collect()[0]
    assert (row["revenue"], row["late_revenue"]) == (1000.0, 250.0)
    assert (row["late_delivery_percent"], row["late_revenue_percent"]) == (30.0, 25.0)
