"""Promises by route, sellers against their peers, the backlog and the effect on reviews, worked out by hand."""

import datetime as dt

import pytest

from parcelmart.operators import core, service
from parcelmart.plans import models
from tests import builders as b

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def _raw(spark, delivered, **more):
    """Orders o0, o1, ... of one customer in SP, each with two equal lines of seller s1 in RJ."""
    orders = [b.order(f"o{i}", delivered=d) for i, d in enumerate(delivered)]
    items = [b.item(f"o{i}") for i in range(len(orders)) for _ in range(2)]
    return b.frames(spark, **{"orders": orders, "items": items, "customers": [b.customer("c1", "SP")], "sellers": [("s1", "2", "city", "RJ")], **more})


def _tables(raw):
    return raw["order_items"], models.current_orders(raw), raw["customers"], raw["sellers"]


def test_promise_covers_95_of_100(spark):
    # 19 of 20 shipments arrive within exactly two days, one after twenty.
    raw = _raw(spark, [b.T0 + 2 * DAY] * 19 + [b.T0 + 20 * DAY, None])
    assert [tuple(r) for r in service.delivery_promise_by_route(*_tables(raw)).collect()] == [("RJ", "SP", 20, 2, 10.0, 0.05)]
    # An hour more makes it three days; one more late one takes the rest below 95 of 100.
    raw = _raw(spark, [b.T0 + 2 * DAY + HOUR] * 20)
    assert service.delivery_promise_by_route(*_tables(raw)).first()["needed_days"] == 3
    raw = _raw(spark, [b.T0 + 2 * DAY] * 18 + [b.T0 + 20 * DAY] * 2)
    assert service.delivery_promise_by_route(*_tables(raw)).first()["needed_days"] == 20
    assert service.delivery_promise_by_route(*_tables(b.frames(spark))).count() == 0


def test_expected_late_shipments_add_up_to_late_ones(spark):
    late = b.EST + DAY
    items = [b.item("o0", seller="s1"), b.item("o1", seller="s2"), b.item("o2", seller="s2"), b.item("o3", seller="gone"), b.item("lost")]
    sellers = [("s1", "2", "city", "RJ"), ("s2", "2", "city", "RJ")]
    raw = _raw(spark, [late, late, b.T0, b.T0], items=items, sellers=sellers)
    found = {r[0]: tuple(r)[1:] for r in service.seller_late_vs_expected(*_tables(raw)).collect()}
    assert found["s1"] == pytest.approx((1, 1, 2 / 3, 1.5)) and found["s2"] == pytest.approx((2, 1, 4 / 3, 0.75))
    assert found["gone"] == (1, 0, 0.0, None) and len(found) == 3


def test_backlog_follows_an_order_through_its_stages(spark):
    at = lambda day: dt.datetime(2018, 1, day, 12)
    orders = [
        b.order("a", purchased=at(2), approved=at(3), carrier=at(5), delivered=at(7), estimated=dt.datetime(2018, 1, 6)),
        # Handed over before it was approved, and never delivered.
        b.order("b", status="shipped", purchased=at(8), approved=at(9), carrier=at(8), estimated=None),
        b.order("c", status="canceled", purchased=at(2)), b.order("d", purchased=at(4), delivered=at(4)),
    ]
    current = models.current_orders(b.frames(spark, orders=orders))
    rows = service.fulfilment_backlog(current, dt.date(2018, 1, 1), dt.date(2018, 1, 11)).collect()
    found = {(r.backlog_date.day, r.stage): (r.order_count, r.overdue_count) for r in rows if r.order_count}
    assert len(rows) == 30 and found == {
        (2, "approval"): (1, 0), (3, "seller_handling"): (1, 0), (4, "seller_handling"): (1, 0), (5, "transit"): (1, 0),
        (6, "transit"): (1, 1), (8, "transit"): (1, 0), (9, "transit"): (1, 0), (10, "transit"): (1, 0),
    }
    # What began before the first day is open on it.
    first = service.fulfilment_backlog(current, dt.date(2018, 1, 6), dt.date(2018, 1, 7)).where("order_count > 0").collect()
    assert [tuple(r)[1:] for r in first] == [("transit", 1, 1)]


def test_reviews_are_compared_within_month_state_and_category(spark):
    late = b.EST + DAY
    raw = _raw(spark, [late, b.T0, b.T0, None], reviews=[b.review("r", f"o{i}", s) for i, s in enumerate([1, 5, 4, 2])])
    args = models.current_orders(raw), core.reviews_by_order(raw["order_reviews"]), raw["order_items"], raw["customers"], raw["products"]
    assert {tuple(r) for r in service.late_effect_on_reviews(*args).collect()} == {
        ("late_1_3_days", 1, 1, 1.0, 4.5, -3.5), ("not_delivered", 1, 1, 2.0, 4.5, -2.5)
    }
    alone = service.late_effect_on_reviews(args[0].where("order_id = 'o0'"), *args[1:]).collect()
    assert [tuple(r) for r in alone] == [("late_1_3_days", 1, 0, None, None, None)]
