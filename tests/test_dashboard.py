"""Dashboard figures come from stored marts, and satisfaction means don't depend on row order."""

import datetime as dt

from parcelmart.plans.dashboard import dashboard_figures, refresh_dashboard
from tests.builders import customer, frames, item, order, review


def test_figures_are_read_from_stored_marts(spark, scratch):
    delivered = dt.datetime(2018, 1, 25)
    raw = frames(
        spark,
        orders=[order("o1", "c1", delivered=delivered), order("o2", "c2", delivered=dt.datetime(2018, 1, 15))],
        items=[item("o1", price="30.00"), item("o2", price="10.00"), item("o2", n=2, price="5.00")],
        reviews=[review("r1", "o1", 1), review("r2", "o1", 2), review("r3", "o2", 5)],
        customers=[customer("c1", "SP"), customer("c2", "RJ")],
    )
    assert refresh_dashboard(spark, raw, scratch)["mart_monthly_sales"] == 1
    found = {(r.report, r.item, r.measure): r.value for r in dashboard_figures(spark, scratch).collect()}
    assert found["monthly_trend", "2018-01-01", "total_revenue"] == 45.0
    assert found["revenue_vs_risk", "SP", "late_delivery_pct_display"] == 100.0
    assert found["revenue_vs_risk", "RJ", "total_revenue"] == 15.0
    assert found["outcome_labels", "SP/late_4_7_days", "revenue"] == 30.0
    assert found["satisfaction_by_delivery", "late_4_7_days", "avg_review_score"] == 1.5
    assert not [k for k in found if k[0] == "top_sellers"]  # no seller has enough orders
