"""Line fact, shipments by distance, places, payments against bills and repeat purchases: against SQL and by hand."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from parcelmart.functions.places import distance_km
from parcelmart.operators import lines, marts, payments, places, staging
from parcelmart.operators.delivery import order_delivery_stages
from parcelmart.operators.ranking import medians
from parcelmart.plans import jobs, models
from parcelmart.plans.line_sql import BY_QUERY
from tests import builders as b
from tests.helpers import assert_rows_match, data_dir, duck_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(BY_QUERY))
def test_job_matches_sql(spark, name, dataset):
    df = getattr(jobs, name)(spark, data_dir(dataset))
    columns, expected = duck_rows(BY_QUERY[name], data_dir(dataset))
    assert df.columns == columns
    assert_rows_match(df.collect(), expected, label=f"{name}@{dataset}")


def test_lines_keep_the_order_landed_last(spark):
    limit = b.T0 + dt.timedelta(days=2)
    raw = b.frames(
        spark,
        orders=[b.order("a", customer_id="old", load_id="9"), b.order("a", carrier=limit + dt.timedelta(seconds=1), delivered=b.EST, load_id="10"), b.order("b")],
        items=[b.item("a", 1, limit=limit), b.item("a", 1, limit=limit), b.item("a", 2), b.item("lost", 1, price=None, limit=limit)],
    )
    rows = lines.fact_order_items(raw["order_items"], models.current_orders(raw)).collect()
    found = {(r.order_id, r.order_item_id): (r.customer_id, r.order_purchase_at, r.delivery_status, r.late_shipping, r.price) for r in rows}
    assert len(rows) == 3 and found == {
        ("a", 1): ("c1", b.T0, "on_time", True, Decimal(10)),
        ("a", 2): ("c1", b.T0, "on_time", None, Decimal(10)),
        ("lost", 1): (None, None, None, None, None),
    }


def test_medians_of_keys_that_span_partitions(spark):
    r = random.Random(3)
    rows = [("big", float(r.randrange(5000))) for _ in range(9000)] + [(f"k{i % 300}", r.random()) for i in range(1000)]
    rows += [("even", 1.0), ("even", 4.0), ("equal", 2.0), ("equal", 2.0), ("none", None), (None, 7.0)]
    df = spark.createDataFrame(r.sample(rows, len(rows)), "k string, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {row["k"]: row["median"] for row in medians(df, ["k"], "v").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert found.pop(None, 7.0) == expected.pop(None) and found == expected


def test_places_by_hand(spark):
    given = [("01", 1.0, 10.0, "SP", "a"), ("01", 1.0, 10.0, "SP", "a"), ("01", 1.0, 12.0, "RJ", "b"), ("01", 5.0, 11.0, "RJ", "b"), ("1", 0.5, 0.5, None, "z"), ("02", None, 3.0, "SP", "q")]
    columns = "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_state string, geolocation_city string"
    rows = places.dim_geolocation(spark.createDataFrame(given, columns)).collect()
    assert sorted(map(tuple, rows)) == [("01", 1.0, 11.0, 3, "RJ", "b"), ("1", 0.5, 0.5, 1, None, "z")]


def test_known_distances(spark):
    points = [(0.0, 0.0, 0.0, 180.0), (0.0, 0.0, 90.0, 0.0), (-23.5, -46.6, -23.5, -46.6), (None, 0.0, 0.0, 0.0)]
    found = [r[0] for r in spark.createDataFrame(points, "a double, b double, c double, d double").select(distance_km("a", "b", "c", "d")).collect()]
    assert found[:3] == pytest.approx([6371 * 3.141592653589793, 6371 * 1.5707963267948966, 0]) and found[3] is None


def test_reconciliation_lists_what_differs_or_is_missing(spark):
    raw = b.frames(spark, items=[b.item("same"), b.item("same"), b.item("more", price=None), b.item("unpaid", price="0.00", freight="0.00")])
    paid = spark.createDataFrame([("same", Decimal(6)), ("same", Decimal(5)), ("more", Decimal(3)), ("unbilled", Decimal(0))], "order_id string, payment_value decimal(12,2)")
    rows = payments.payment_reconciliation(raw["order_items"], paid).collect()
    assert {r.order_id: tuple(r)[1:] for r in rows} == {
        "more": (Decimal(1), Decimal(3), Decimal(2)), "unpaid": (Decimal(0), None, Decimal(0)), "unbilled": (None, Decimal(0), Decimal(0))
    }


def test_repeat_purchases_count_the_same_instant(spark):
    late = b.EST + dt.timedelta(days=1)
    raw = b.frames(spark, orders=[b.order("b", "c1", delivered=late), b.order("a", "c2", delivered=b.T0), b.order("c", "c3"), b.order("d", "gone")])
    people = spark.createDataFrame([("c1", "p"), ("c2", "p"), ("c3", "q")], "customer_id string, customer_unique_id string")
    orders = order_delivery_stages(staging.stg_orders(raw["market_orders"]))
    rows = marts.repeat_purchase_by_delivery(orders, people).collect()
    month = dt.date(2018, 1, 1)
    assert sorted(map(tuple, rows)) == [(month, "early", 1, 1, 1.0), (month, "not_delivered", 1, 0, 0.0)]

