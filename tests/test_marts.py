"""Mart behaviour on hand-built cases, including the quirks the marts keep on purpose."""

import datetime as dt
from decimal import Decimal

from parcelmart.operators import marts, reports
from parcelmart.plans import models
from tests.builders import EST, customer, frames, item, order

LATE = dt.datetime(2018, 1, 25)


def test_delay_stages_without_late_orders(spark):
    raw = frames(spark, orders=[order("o1", delivered=EST)])
    rows = marts.delivery_delay_stages(models.fact(raw)).collect()
    assert [r["stage"] for r in rows] == ["approval", "seller_handling", "transit"]
    assert all(r["total_days"] is None and r["pct_of_delay"] is None for r in rows)


def test_delay_stage_shares_sum_to_one(spark):
    t0 = dt.datetime(2018, 1, 1)
    raw = frames(spark, orders=[order("o1", purchased=t0, approved=t0 + dt.timedelta(days=1),
                                      carrier=t0 + dt.timedelta(days=3), delivered=LATE)])
    rows = {r["stage"]: r for r in marts.delivery_delay_stages(models.fact(raw)).collect()}
    assert rows["approval"]["total_days"] == 1.0 and rows["seller_handling"]["total_days"] == 2.0
    assert abs(sum(r["pct_of_delay"] for r in rows.values()) - 1.0) < 1e-12


def _state_orders(spark, n_states=11, missing_customer_revenue="500.00"):
    orders, items, customers = [], [], []
    for i in range(n_states):
        oid, cid = f"o{i}", f"c{i}"
        orders.append(order(oid, customer_id=cid, delivered=EST))
        items.append(item(oid, price=f"{10 + i}.00"))
        customers.append(customer(cid, f"S{i:02d}"))
    orders.append(order("ghost-order", customer_id="ghost", delivered=EST))
    items.append(item("ghost-order", price=missing_customer_revenue))
    orders.append(order("nullstate", customer_id="cn", delivered=EST))
    items.append(item("nullstate", price="1.00"))
    customers.append(customer("cn", None))
    return frames(spark, orders=orders, items=items, customers=customers)


def test_revenue_risk_top_ten_states(spark):
    raw = _state_orders(spark)
    states = {r["customer_state"] for r in marts.delivery_revenue_risk(models.fact(raw), models.customers(raw)).collect()}
    assert states == {f"S{i:02d}" for i in range(1, 11)}


def test_sunburst_null_state_takes_a_slot(spark):
    raw = _state_orders(spark)
    states = {r["customer_state"] for r in marts.delivery_sunburst(models.fact(raw), models.customers(raw)).collect()}
    assert states == {f"S{i:02d}" for i in range(2, 11)}


def test_kpis_drop_orders_without_customer(spark):
    raw = _state_orders(spark)
    rows = marts.delivery_kpis(models.fact(raw), models.customers(raw)).collect()
    assert sum(r["order_count"] for r in rows) == 12
    assert all(r["not_delivered_count"] + r["on_time_count"] + r["late_count"] == r["order_count"] for r in rows)


def test_seller_performance_counts(spark):
    t0 = dt.datetime(2018, 1, 10)
    limit = t0 + dt.timedelta(days=2)
    raw = frames(
        spark,
        orders=[order("late", carrier=limit, delivered=LATE), order("undelivered", carrier=None),
                order("ontime", carrier=limit + dt.timedelta(seconds=1), delivered=EST)],
        items=[item("late", seller="A", limit=limit), item("undelivered", seller="A", limit=limit),
               item("ontime", seller="B", limit=limit), item("missing", seller="A", limit=limit)],
    )
    rows = {r["seller_id"]: r for r in marts.seller_performance(models.items(raw), models.stages(raw)).collect()}
    a, b = rows["A"], rows["B"]
    assert a["order_count"] == 3 and a["item_count"] == 3
    assert a["delivered_order_count"] == 2 and a["late_delivery_pct"] == 0.5
    assert a["shipping_item_count"] == 1 and a["late_shipping_pct"] == 0.0
    assert b["late_shipping_pct"] == 1.0


def test_no_carrier_time_gives_null_late_shipping(spark):
    raw = frames(spark, orders=[order("o1")], items=[item("o1", seller="A", limit=dt.datetime(2018, 1, 12))])
    row = marts.seller_performance(models.items(raw), models.stages(raw)).collect()[0]
    assert row["shipping_item_count"] == 0 and row["late_shipping_pct"] is None


def test_seller_revenue_split_vs_whole_order(spark):
    raw = frames(
        spark,
        orders=[order("o1", delivered=EST)],
        items=[item("o1", 1, seller="A", price="10.00"), item("o1", 2, seller="B", price="30.00")],
        sellers=[("A", "01000", "x", "SP"), ("B", "02000", "y", "RJ")],
    )
    perf = {r["seller_id"]: str(r["total_revenue"]) for r in marts.seller_performance(models.items(raw), models.stages(raw)).collect()}
    outcomes = {r["seller_id"]: str(r["seller_total_revenue"])
                for r in marts.seller_item_outcomes(models.items(raw), models.fact(raw), models.sellers(raw)).collect()}
    assert perf == {"A": "10.00", "B": "30.00"}
    assert outcomes == {"A": "40.00", "B": "40.00"}


def test_item_weighted_vs_pair_mean_days(spark):
    t0 = dt.datetime(2018, 1, 1)
    raw = frames(
        spark,
        orders=[order("two", purchased=t0, delivered=t0 + dt.timedelta(days=2)),
                order("six", purchased=t0, delivered=t0 + dt.timedelta(days=6))],
        items=[item("two", 1), item("two", 2), item("two", 3), item("six", 1)],
        products=[("p1", "cama", 1, 1, 1, 100.0, 1.0, 1.0, 1.0)],
        translation=[("cama", "bed")],
    )
    perf = marts.seller_performance(models.items(raw), models.stages(raw)).collect()[0]
    prod = marts.product_delivery(models.items(raw), models.fact(raw), models.products(raw)).collect()[0]
    assert perf["avg_delivery_days"] == 3.0
    assert prod["avg_delivery_days"] == 4.0 and prod["product_item_count"] == 4


def test_worst_shippers_only_from_shortlist(spark):
    perf = spark.createDataFrame(
        [("big", 30, 30, Decimal(100), 0.1, 0.1, 1.0), ("small", 19, 19, Decimal(50), 0.9, 0.1, 1.0),
         ("none", 25, 25, Decimal(80), None, 0.1, 1.0)],
        "seller_id string, order_count long, item_count long, total_revenue decimal(38,2), "
        "late_shipping_pct double, late_delivery_pct double, avg_delivery_days double",
    )
    shortlist = reports.seller_shortlist(perf)
    worst = reports.worst_shipping_sellers(shortlist).collect()
    assert [r["seller_id"] for r in worst] == ["big"]
    assert worst[0]["seller_label"] == "Seller big" and abs(worst[0]["late_shipping_display"] - 10.0) < 1e-9
    assert [r["seller_id"] for r in reports.seller_shortlist(perf, min_orders=1, k=2).collect()] == ["big", "none"]


def test_satisfaction_report_orders_unknown_last(spark):
    sat = spark.createDataFrame(
        [("weird", 1, 2.0, 1.0), ("late_1_3_days", 2, 3.456, 10.25), ("early", 3, 4.995, 7.05)],
        "delivery_status string, order_count long, avg_review_score double, avg_delivery_days double",
    )
    rows = reports.satisfaction_report(sat).collect()
    assert [r["delivery_outcome"] for r in rows] == ["Early", "1–3 days late", None]
    assert rows[1]["avg_review_score"] == 3.46 and rows[1]["avg_delivery_days"] == 10.2


def test_relanded_order_counts_once_per_landed_row(spark):
    raw = frames(
        spark,
        orders=[order("o1", _id=f"copy{i}", delivered=LATE) for i in range(3)],
        items=[item("o1", 1, seller="A", price="10.00"), item("o1", 2, seller="A", price="5.00")],
        sellers=[("A", "01000", "x", "SP")],
    )
    perf = marts.seller_performance(models.items(raw), models.stages(raw)).collect()[0]
    assert (perf["order_count"], perf["item_count"], str(perf["total_revenue"])) == (1, 6, "45.00")
    assert perf["late_delivery_order_count"] == 1 and perf["late_delivery_pct"] == 1.0
    outcome = marts.seller_item_outcomes(models.items(raw), models.fact(raw), models.sellers(raw)).collect()[0]
    assert (outcome["seller_item_count"], outcome["late_item_count"], str(outcome["seller_total_revenue"])) == (6, 6, "45.00")


def test_delay_shares_null_when_stage_days_sum_to_zero(spark):
    t = dt.datetime(2018, 1, 25)  # purchased, approved, handed over and delivered at once, after the estimate
    raw = frames(spark, orders=[order("o1", purchased=t, approved=t, carrier=t, delivered=t)])
    rows = marts.delivery_delay_stages(models.fact(raw)).collect()
    assert [(r["total_days"], r["pct_of_delay"]) for r in rows] == [(0.0, None)] * 3
