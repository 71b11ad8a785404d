"""Late delivery risk: held-out quality, and scores that later facts cannot change."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from parcelmart.plans import jobs, models
from parcelmart.plans.late_risk import late_delivery_risk, seller_records
from tests import builders as b
from tests.helpers import data_dir

CUTOFF = dt.datetime(2018, 7, 1)


def test_ranks_late_orders_first_and_is_calibrated(spark):
    root = data_dir("sf0.1")
    orders = models.current_orders(jobs._raw(spark, root, "market_orders"))
    truth = orders.select("order_id", (F.col("order_delivered_customer_at") > F.col("order_estimated_delivery_at")).alias("late"))
    rows = jobs.late_delivery_risk(spark, root).join(truth, "order_id").collect()
    assert len(rows) == orders.where(F.col("order_purchase_at") >= F.lit("2018-07-01").cast("timestamp_ntz")).count()
    assert all(0 <= r.late_probability <= 1 for r in rows)
    late, punctual = ([r.late_probability for r in rows if r.late is x] for x in (True, False))
    wins = sum((p > q) + (p == q) / 2 for p in late for q in punctual)
    assert wins / (len(late) * len(punctual)) >= 0.75
    assert sum(late + punctual) / len(late + punctual) == pytest.approx(len(late) / len(late + punctual), abs=0.03)


def test_later_facts_change_no_score(spark):
    raw = jobs._raw(spark, data_dir("sf0.01"), "market_orders", "order_items", "customers", "sellers")
    orders = models.current_orders(raw).checkpoint()
    after = F.lit("2018-07-01").cast("timestamp_ntz")
    scores = lambda given: dict(map(tuple, late_delivery_risk(given, raw["order_items"], raw["customers"], raw["sellers"], CUTOFF).collect()))
    later = {c: F.when(F.col(c) >= after, F.col(c) + F.expr("interval 90 days")).otherwise(F.col(c)) for c in ("order_delivered_customer_at", "order_delivered_carrier_at")}
    changed = orders.withColumns({**later, "order_status": F.lit("canceled")})
    assert scores(changed) == pytest.approx(scores(orders), abs=1e-6)


def test_unknown_parties_and_no_known_late_order(spark):
    new = dt.datetime(2018, 7, 2)
    raw = b.frames(spark, orders=[b.order("old", delivered=b.T0), b.order("new", purchased=new, estimated=None), b.order("x", "gone", purchased=new)], items=[b.item("new")])
    args = raw["order_items"], raw["customers"], raw["sellers"], CUTOFF
    assert sorted(map(tuple, late_delivery_risk(models.current_orders(raw), *args).collect())) == [("new", 1 / 3), ("x", 1 / 3)]
    late = b.frames(spark, orders=[b.order("late", delivered=b.EST + dt.timedelta(1))])["market_orders"]
    orders = models.current_orders({"market_orders": raw["market_orders"].union(late)})
    rows = dict(map(tuple, late_delivery_risk(orders, *args).collect()))
    assert set(rows) == {"new", "x"} and all(0 <= p <= 1 for p in rows.values())


def test_scores_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    new = dt.datetime(2018, 7, 2)
    orders = [b.order("old", delivered=b.T0), b.order("late", delivered=b.EST + dt.timedelta(1)), b.order("new", purchased=new)]
    raw = b.frames(spark, orders=orders, items=[b.item("new"), b.item("late")])
    (row,) = late_delivery_risk(models.current_orders(raw), raw["order_items"], raw["customers"], raw["sellers"], CUTOFF).collect()
    assert row.order_id == "new" and 0 <= row.late_probability <= 1


def test_reads_orders_once(spark):
    new = dt.datetime(2018, 7, 2)
    orders = [b.order("old", delivered=b.T0), b.order("late", delivered=b.EST + dt.timedelta(1)), b.order("new", purchased=new)]
    raw = b.frames(spark, orders=orders, items=[b.item("new"), b.item("late")])
    given, reads = models.current_orders(raw), spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            reads.add(1)
            yield row

    given = spark.createDataFrame(given.rdd.mapPartitions(count), given.schema)
    assert late_delivery_risk(given, raw["order_items"], raw["customers"], raw["sellers"], CUTOFF).count() == 1
    assert reads.value == len(orders)


def test_seller_records_count_known_deliveries_once(spark):
    day = dt.datetime(2018, 6, 5)
    raw = b.frames(
        spark, orders=[b.order("a", delivered=day), b.order("b", delivered=b.T0), b.order("c", delivered=dt.datetime(2018, 7, 3))],
        items=[b.item("a"), b.item("a", 2), b.item("b"), b.item("c")],
    )
    (row,) = seller_records(raw["order_items"], models.current_orders(raw), F.lit("2018-07-01").cast("timestamp_ntz")).collect()
    assert sorted(map(tuple, row.record)) == [(dt.date(2018, 1, 1), 1, 0.0), (dt.date(2018, 6, 1), 1, 1.0)]
