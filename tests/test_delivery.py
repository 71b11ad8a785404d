"""Delivery durations and outcomes at their boundaries."""

import datetime as dt

import pytest

from parcelmart.plans import models
from tests.builders import EST, frames, order

CASES = [
    (dt.datetime(2018, 1, 19, 0, 0, 0), "early", -1.0),
    (dt.datetime(2018, 1, 19, 0, 0, 1), "on_time", -23 / 24),
    (dt.datetime(2018, 1, 20, 0, 0, 0), "on_time", 0.0),
    (dt.datetime(2018, 1, 20, 0, 0, 1), "late_1_3_days", 0.0),
    (dt.datetime(2018, 1, 23, 23, 59, 59), "late_1_3_days", 95 / 24),
    (dt.datetime(2018, 1, 24, 0, 0, 0), "late_4_7_days", 4.0),
    (dt.datetime(2018, 1, 27, 23, 59, 59), "late_4_7_days", 191 / 24),
    (dt.datetime(2018, 1, 28, 0, 0, 0), "late_8_plus_days", 8.0),
    (None, "not_delivered", None),
]


@pytest.mark.parametrize("delivered,status,delay", CASES)
def test_outcome_boundaries(spark, delivered, status, delay):
    raw = frames(spark, orders=[order("o1", delivered=delivered)])
    row = models.stages(raw).collect()[0]
    assert row["delivery_status"] == status
    assert row["delivery_delay_days"] == (None if delay is None else pytest.approx(delay))


def test_delivered_without_estimate_is_very_late(spark):
    raw = frames(spark, orders=[order("o1", delivered=EST, estimated=None)])
    row = models.stages(raw).collect()[0]
    assert row["delivery_status"] == "late_8_plus_days"
    assert row["delivery_delay_days"] is None


def test_status_ignores_order_status(spark):
    raw = frames(spark, orders=[order("o1", status="canceled", delivered=EST),
                                order("o2", status="delivered", delivered=None)])
    got = {r["order_id"]: r["delivery_status"] for r in models.stages(raw).collect()}
    assert got == {"o1": "on_time", "o2": "not_delivered"}


def test_durations_truncate_whole_hours_and_keep_negatives(spark):
    t0 = dt.datetime(2018, 1, 10)
    raw = frames(spark, orders=[order(
        "o1", purchased=t0, approved=t0 + dt.timedelta(hours=23, minutes=59),
        carrier=t0 - dt.timedelta(hours=5, minutes=30), delivered=None)])
    row = models.stages(raw).collect()[0]
    assert row["approval_delay_days"] == pytest.approx(23 / 24)
    # Carrier before approval: negative, truncated toward zero (-29.98 h -> -29 h).
    assert row["seller_handling_days"] == pytest.approx(-29 / 24)
    assert row["transit_days"] is None and row["total_delivery_days"] is None


def test_repeated_orders_are_kept(spark):
    raw = frames(spark, orders=[order("o1", _id="a"), order("o1", _id="b")])
    assert models.stages(raw).count() == 2
