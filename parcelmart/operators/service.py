"""How well orders are served: times to promise, sellers against their peers, open orders by day, and reviews.

``orders`` are delivery stages with one row per order id. A shipment is what one seller sends for one known
order. Shipments are added up per seller before sellers join, so a seller with a large share of them meets
that join as few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.functions.delivery import elapsed_hours, is_late, is_on_time, mean_days
from parcelmart.operators.core import dim_date

# Orders in these states without a delivery time have an unknown end.
ENDED = ("delivered", "canceled", "unavailable")
STAGES = ("approval", "seller_handling", "transit")


def _shipments(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct pairs of known order and seller, with the order's columns and its customer's state."""
    states = customers.select("customer_id", "customer_state")
    return items.select("order_id", "seller_id").distinct().join(orders.join(states, "customer_id", "left"), "order_id")


def delivery_promise_by_route(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, kept_in_100: int = 95
) -> DataFrame:
    """Days within which ``kept_in_100`` of 100 shipments arrive between two states, beside the mean promise.

    Only delivered shipments count. Each route keeps a count per whole day, which is all that the number of
    days needs, so no route's shipments are sorted. An unknown state is a group of its own.
    """
    taken = elapsed_hours("order_purchase_at", "order_delivered_customer_at")
    promised = elapsed_hours("order_purchase_at", "order_estimated_delivery_at")
    sent = _shipments(items, orders, customers).where(taken.isNotNull())
    per_seller = sent.groupBy("seller_id", "customer_state", F.ceil(taken / 24).cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_late()).alias("late"), F.count(promised).alias("promises"), F.sum(promised).alias("hours")
    )
    daily = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").groupBy("seller_state", "customer_state", "days").agg(
        *[F.sum(c).alias(c) for c in ("n", "late", "promises", "hours")]
    )
    route = Window.partitionBy("seller_state", "customer_state")
    arrived = daily.withColumns({"arrived": F.sum("n").over(route.orderBy("days")), "total": F.sum("n").over(route)})
    return arrived.groupBy("seller_state", "customer_state").agg(
        F.sum("n").alias("shipment_count"),
        F.min(F.when(F.col("arrived") * 100 >= F.col("total") * kept_in_100, F.col("days"))).alias("needed_days"),
        mean_days(F.sum("hours"), F.sum("promises")).alias("avg_promised_days"),
        (F.sum("late") / F.sum("n")).alias("late_pct"),
    )


def seller_late_vs_expected(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Late shipments of every seller beside the number expected from its routes and months.

    What is expected of a shipment is the late share of all shipments between the same two states in the
    same purchase month. Only delivered shipments with an estimate count.
    """
    timed = orders.where("order_delivered_customer_at is not null and order_estimated_delivery_at is not null")
    month = F.trunc(F.to_date("order_purchase_at"), "month").alias("month")
    per_seller = _shipments(items, timed, customers).groupBy("seller_id", "customer_state", month).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_late()).alias("late")
    ).join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    peers = per_seller.groupBy("seller_state", "customer_state", "month").agg((F.sum("late") / F.sum("n")).alias("share"))
    mine, theirs = per_seller.alias("mine"), peers.alias("theirs")
    same = [F.col(f"mine.{c}").eqNullSafe(F.col(f"theirs.{c}")) for c in ("seller_state", "customer_state", "month")]
    expected = F.sum(F.col("n") * F.col("share"))
    return mine.join(theirs, same).groupBy("seller_id").agg(
        F.sum("n").alias("shipment_count"), F.sum("late").alias("late_count"), expected.alias("expected_late_count"),
        F.try_divide(F.sum("late").cast("double"), expected).alias("late_ratio"),
    )


def fulfilment_backlog(orders: DataFrame, start: dt.date = dt.date(2016, 1, 1), end: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """Open orders, and overdue ones among them, per stage at the end of every day from ``start`` to before ``end``.

    An order counts from the day it enters a stage until the day it leaves it: one up, one down. The
    changes are added up per day first, so only they are summed over time. Orders whose end is unknown are
    left out; events out of order count by the latest stage reached.
    """
    day = lambda c: F.coalesce(F.to_date(c), F.lit(dt.date(9999, 12, 31)))
    bought, approved, sent, got, due = map(day, (
        "order_purchase_at", "order_approved_at", "order_delivered_carrier_at", "order_delivered_customer_at", "order_estimated_delivery_at"
    ))
    spans = {"approval": (bought, F.least(approved, sent, got)), "seller_handling": (F.greatest(bought, approved), F.least(sent, got)), "transit": (F.greatest(bought, sent), got)}
    changes = []
    for stage, (entered, left) in spans.items():
        for counted, since in (("order_count", entered), ("overdue_count", F.greatest(entered, due))):
            for when, by in ((since, 1), (left, -1)):
                value = [F.lit(by if c == counted else 0).alias(c) for c in ("order_count", "overdue_count")]
                change = F.struct(F.lit(stage).alias("stage"), F.greatest(when, F.lit(start)).alias("backlog_date"), *value)
                changes.append(F.when((since < left) & (when < F.lit(end)), change))
    ended = F.col("order_delivered_customer_at").isNull() & F.coalesce(F.col("order_status").isin(*ENDED), F.lit(False))
    daily = orders.where(~ended).select(F.inline(F.array_compact(F.array(*changes)))).groupBy("backlog_date", "stage").agg(
        F.sum("order_count").alias("order_count"), F.sum("overdue_count").alias("overdue_count")
    )
    stages = F.explode(F.array(*map(F.lit, STAGES))).alias("stage")
    calendar = dim_date(orders.sparkSession, start, end).select(F.col("date_key").alias("backlog_date"), stages)
    # One row per day and stage, whatever the number of orders.
    so_far = Window.partitionBy("stage").orderBy("backlog_date")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
    return calendar.join(daily, ["backlog_date", "stage"], "left").select("backlog_date", "stage", total("order_count"), total("overdue_count"))


def late_effect_on_reviews(orders: DataFrame, reviews: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Mean review score of late and undelivered orders beside that of comparable punctual ones.

    ``reviews`` has one mean score per order. Comparable are orders of the same purchase month, customer
    state and category, which is that of an order's first line; unknown values are alike. Scores are added
    up per such cell and outcome first, so a common cell costs no more than a rare one.
    """
    first = items.groupBy("order_id").agg(F.min(F.struct("order_item_id", "product_id"))["product_id"].alias("product_id"))
    scored = orders.join(reviews.where("avg_review_score is not null").select("order_id", "avg_review_score"), "order_id")
    known = scored.join(first, "order_id", "left").join(customers.select("customer_id", "customer_state"), "customer_id", "left").join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    )
    cell = ["month", "customer_state", "product_category_name"]
    cells = known.withColumn("month", F.trunc(F.to_date("order_purchase_at"), "month")).groupBy(*cell, "delivery_status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_review_score").alias("score")
    )
    punctual = lambda c: F.sum(F.when(is_on_time(), F.col(c))).over(Window.partitionBy(*cell))
    compared = cells.withColumn("comparable", punctual("score") / punctual("n")).where(~is_on_time())
    matched = F.sum(F.when(F.col("comparable").isNotNull(), F.col("n")))
    own = F.sum(F.when(F.col("comparable").isNotNull(), F.col("score"))) / matched
    other = F.sum(F.col("comparable") * F.col("n")) / matched
    return compared.groupBy("delivery_status").agg(
        F.sum("n").alias("order_count"), F.coalesce(matched, F.lit(0)).alias("matched_count"),
        own.alias("avg_review_score"), other.alias("comparable_score"), (own - other).alias("score_effect"),
    )
