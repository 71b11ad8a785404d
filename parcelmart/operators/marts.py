"""Reporting marts over the order fact.

Every mart counts every order row (cancelled ones and re-landed copies
included), and every ratio is NULL on a zero denominator. Means of ``*_days``
columns are computed from exact sums of whole hours, so they do not depend on
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.functions.delivery import day_hours, is_late, is_on_time, mean_days
from parcelmart.functions.weight import billable_weight_band
from parcelmart.operators.core import MONEY


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def _order_month(col: str = "order_purchase_at") -> Column:
    return F.trunc(F.to_date(col), "month")


def _mean_days(days_col: str) -> Column:
    return mean_days(F.sum(day_hours(days_col)), F.count(days_col))


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Orders (distinct ids), revenue, freight and average order value per purchase month.

    Rolled up in two steps, (month, order) then month, so the distinct count
    shuffles on the well-spread (month, order) key instead of the 30-odd months.
    """
    per_order = (
        fact.withColumn("order_month", _order_month())
        .groupBy("order_month", "order_id")
        .agg(F.sum("order_revenue").alias("rev"), F.sum("order_freight").alias("frt"))
    )
    return (
        per_order.groupBy("order_month")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("rev").cast(MONEY).alias("total_revenue"),
            F.sum("frt").cast(MONEY).alias("total_freight"),
        )
        .withColumn("avg_order_value", _ratio(F.col("total_revenue"), F.col("order_count")))
        .orderBy("order_month")
    )


def _outcome_counts(status: str = "delivery_status") -> list[Column]:
    return [
        _count_if(F.col(status) == "not_delivered").alias("not_delivered_count"),
        _count_if(is_on_time(status)).alias("on_time_count"),
        _count_if(is_late(status)).alias("late_count"),
    ]


def delivery_kpis(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery KPIs per (purchase month, customer state); orders without a customer drop out."""
    joined = fact.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    return (
        joined.withColumn("order_month", _order_month())
        .groupBy("order_month", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            *_outcome_counts(),
            _mean_days("total_delivery_days").alias("avg_delivery_days"),
            _mean_days("seller_handling_days").alias("avg_seller_handling_days"),
            _mean_days("transit_days").alias("avg_transit_days"),
            F.sum("order_revenue").cast(MONEY).alias("total_revenue"),
        )
        .withColumn("late_pct", _ratio(F.col("late_count"), F.col("order_count")))
        .select(
            "order_month", "customer_state", "order_count", "not_delivered_count",
            "on_time_count", "late_count", "late_pct", "avg_delivery_days",
            "avg_seller_handling_days", "avg_transit_days", "total_revenue",
        )
    )


def satisfaction_by_delivery(fact: DataFrame) -> DataFrame:
    """Scored orders per outcome: count, mean of per-order mean scores, mean days and delay."""
    return (
        fact.where(F.col("avg_review_score").isNotNull())
        .groupBy("delivery_status")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            # Summed as decimals: the order of the rows can't change the last digit.
            (F.sum(F.col("avg_review_score").cast("decimal(20,17)")).cast("double") / F.count("avg_review_score")).alias("avg_review_score"),
            _mean_days("total_delivery_days").alias("avg_delivery_days"),
            _mean_days("delivery_delay_days").alias("avg_delivery_delay_days"),
        )
    )


STAGES = (
    ("approval", "approval_delay_days"),
    ("seller_handling", "seller_handling_days"),
    ("transit", "transit_days"),
)


def delivery_delay_stages(fact: DataFrame) -> DataFrame:
    """Total days of each stage over late orders and each stage's share; always three rows.

    One global aggregate (partial sums per task, so no shuffle of rows), then
    an unpivot that keeps NULL totals.
    """
    late = fact.where(is_late("delivery_status"))
    totals = late.agg(*[F.sum(day_hours(col)).alias(stage) for stage, col in STAGES])
    hours_sum = sum((F.col(stage) for stage, _ in STAGES), F.lit(0))
    shares = totals.select(
        *[
            F.struct(
                (F.col(stage).cast("double") / 24.0).alias("total_days"),
                F.try_divide(F.col(stage).cast("double"), hours_sum.cast("double")).alias("pct"),
            ).alias(stage)
            for stage, _ in STAGES
        ]
    )
    return (
        shares.unpivot([], [stage for stage, _ in STAGES], "stage", "v")
        .select("stage", F.col("v.total_days").alias("total_days"), F.col("v.pct").alias("pct_of_delay"))
    )


def _state_outcome_revenue(joined: DataFrame) -> DataFrame:
    return joined.groupBy("customer_state", "delivery_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_revenue").cast(MONEY).alias("revenue"),
    )


def _in_top_states(per_state_outcome: DataFrame, k: int) -> DataFrame:
    """Rows of the ``k`` states of greatest revenue (ties by state, NULL last); a NULL state can
    hold a slot but is never kept, since equality with NULL never holds.

    Ranking runs on the (state, outcome) rollup, whose size is bounded by the
    number of state codes times the six outcomes, so the fact is scanned once
    and only that small result meets in the ranking window.
    """
    with_state_revenue = per_state_outcome.withColumn(
        "_state_revenue", F.sum("revenue").over(Window.partitionBy("customer_state"))
    )
    rank = F.dense_rank().over(Window.orderBy(F.desc("_state_revenue"), F.asc_nulls_last("customer_state")))
    return (
        with_state_revenue.withColumn("_rank", rank)
        .where((F.col("_rank") <= k) & F.col("customer_state").isNotNull())
        .drop("_state_revenue", "_rank")
    )


def delivery_revenue_risk(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Orders and revenue per outcome in the ``k`` highest-revenue (non-NULL) customer states.

    The fact is rolled up to (state, outcome) first; ranking and the top-k
    filter then run on that small result.
    """
    joined = fact.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    grouped = _state_outcome_revenue(joined.where(F.col("customer_state").isNotNull()))
    return _in_top_states(grouped, k).orderBy(F.desc("revenue"), "customer_state", "delivery_status")


def delivery_sunburst(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """As :func:`delivery_revenue_risk`, but a missing customer gives a NULL state that can
    take a top-``k`` slot and then match nothing, leaving ``k - 1`` states."""
    joined = fact.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return _in_top_states(_state_outcome_revenue(joined), k)


def seller_performance(items: DataFrame, stages: DataFrame) -> DataFrame:
    """Per seller: orders, items, money, late hand-off and late delivery rates, mean days.

    Item rows are first rolled up to (seller, order, shipping limit) — the
    late hand-off test depends only on the order's carrier time and the
    item's limit — so the join to the order stages never carries more than a
    few rows per order, however many lines a hot order or seller has; landed
    copies of an order are likewise collapsed to one row and a count. Each
    joined row then counts for its item rows times the order's copies (a
    re-landed order matches once per landed row, as the item-level left join
    would). The rollups to
    (seller, order) and to seller replace three distinct counts, which Spark
    would otherwise expand into three copies of every row.
    """
    lines = items.groupBy("seller_id", "order_id", "shipping_limit_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
    )
    # Landed copies of an order are collapsed to one row with their count
    # (partial aggregation absorbs any number of copies), and weigh each match.
    orders = stages.groupBy(
        "order_id", "order_delivered_carrier_at", "delivery_status", "total_delivery_days"
    ).agg(F.count(F.lit(1)).alias("copies"))
    joined = lines.join(orders, "order_id", "left")
    copies = F.coalesce(F.col("copies"), F.lit(1))
    n = F.col("n") * copies
    shipped = F.col("order_delivered_carrier_at").isNotNull() & F.col("shipping_limit_date").isNotNull()
    late_shipped = shipped & (F.col("order_delivered_carrier_at") > F.col("shipping_limit_date"))
    per_order = joined.groupBy("seller_id", "order_id").agg(
        F.sum(n).alias("items"),
        F.sum(F.col("price") * copies).alias("revenue"),
        F.sum(F.col("freight") * copies).alias("freight"),
        _sum_if(shipped, n).alias("shipped"),
        _sum_if(late_shipped, n).alias("late_shipped"),
        F.max(is_late("delivery_status")).alias("any_late"),
        F.max(F.col("delivery_status").isNotNull()).alias("any_status"),
        F.sum(day_hours("total_delivery_days") * n).alias("hours"),
        _sum_if(F.col("total_delivery_days").isNotNull(), n).alias("timed"),
    )
    order_key = F.col("order_id").isNotNull()
    return (
        per_order.groupBy("seller_id")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("items").alias("item_count"),
            F.sum("revenue").cast(MONEY).alias("total_revenue"),
            F.sum("freight").cast(MONEY).alias("total_freight"),
            F.sum("shipped").cast("long").alias("shipping_item_count"),
            F.sum("late_shipped").cast("long").alias("late_shipping_item_count"),
            _count_if(order_key & F.col("any_late")).alias("late_delivery_order_count"),
            _count_if(order_key & F.col("any_status")).alias("delivered_order_count"),
            mean_days(F.sum("hours"), F.sum("timed")).alias("avg_delivery_days"),
        )
        .withColumns({
            "late_shipping_pct": _ratio(F.col("late_shipping_item_count"), F.col("shipping_item_count")),
            "late_delivery_pct": _ratio(F.col("late_delivery_order_count"), F.col("delivered_order_count")),
        })
        .select(
            "seller_id", "order_count", "item_count", "total_revenue", "total_freight",
            "shipping_item_count", "late_shipping_item_count", "late_shipping_pct",
            "late_delivery_order_count", "delivered_order_count", "late_delivery_pct",
            "avg_delivery_days",
        )
    )


def _items_per_pair(items: DataFrame, other_key: str) -> DataFrame:
    return items.groupBy("order_id", other_key).agg(F.count(F.lit(1)).alias("items_in_order"))


def _collapsed_fact(fact: DataFrame, *columns: str) -> DataFrame:
    """Fact rows reduced to ``columns`` with landed copies of a row collapsed into ``copies``.

    Partial aggregation folds any number of copies of an order before the
    shuffle, so the join that follows never meets a hot order.
    """
    return fact.groupBy("order_id", *columns).agg(F.count(F.lit(1)).alias("copies"))


def _outcome_item_sums(weight: Column, status: str = "delivery_status") -> list[Column]:
    return [
        _sum_if(F.col(status) == "not_delivered", weight).alias("not_delivered_item_count"),
        _sum_if(is_on_time(status), weight).alias("on_time_item_count"),
        _sum_if(is_late(status), weight).alias("late_item_count"),
    ]


def seller_item_outcomes(items: DataFrame, fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller with city and state: items by outcome and the revenue of orders it took part in.

    Each (order, seller) pair carries its order's whole revenue, so an order
    with two sellers credits both in full, once per landed row of the order.
    Pairs are rolled up per seller before the seller dimension is joined
    (seller ids are unique there), so the join is one row per seller and a
    hot seller never skews it.
    """
    pairs = _items_per_pair(items, "seller_id").join(
        _collapsed_fact(fact, "delivery_status", "order_revenue"), "order_id", "inner"
    )
    weight = F.col("items_in_order") * F.col("copies")
    per_seller = pairs.groupBy("seller_id").agg(
        F.sum(weight).alias("seller_item_count"),
        *_outcome_item_sums(weight),
        F.sum(F.col("order_revenue") * F.col("copies")).cast(MONEY).alias("seller_total_revenue"),
    )
    return (
        per_seller.join(sellers.select("seller_id", "seller_city", "seller_state"), "seller_id", "inner")
        .withColumn("late_item_pct", _ratio(F.col("late_item_count"), F.col("seller_item_count")))
        .select(
            "seller_id", "seller_city", "seller_state", "seller_item_count",
            "not_delivered_item_count", "on_time_item_count", "late_item_count",
            "late_item_pct", "seller_total_revenue",
        )
    )


def product_delivery(items: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per (English category, billable weight band): items, mean days per pair, items by outcome.

    (order, product) pairs are joined to the fact (landed copies collapsed
    to a count) and rolled up per product first; the product dimension
    (unique ids) then joins one row per product.
    """
    pairs = _items_per_pair(items, "product_id").join(
        _collapsed_fact(fact, "delivery_status", "total_delivery_days"), "order_id", "inner"
    )
    copies = F.col("copies")
    weight = F.col("items_in_order") * copies
    per_product = pairs.groupBy("product_id").agg(
        F.sum(weight).alias("items"),
        F.sum(day_hours("total_delivery_days") * copies).alias("hours"),
        _sum_if(F.col("total_delivery_days").isNotNull(), copies).alias("timed"),
        *_outcome_item_sums(weight),
    )
    banded = products.select(
        "product_id", "product_category_name_english", billable_weight_band().alias("billable_weight_band")
    )
    return (
        per_product.join(banded, "product_id", "inner")
        .groupBy("product_category_name_english", "billable_weight_band")
        .agg(
            F.sum("items").alias("product_item_count"),
            mean_days(F.sum("hours"), F.sum("timed")).alias("avg_delivery_days"),
            F.sum("not_delivered_item_count").alias("not_delivered_item_count"),
            F.sum("on_time_item_count").alias("on_time_item_count"),
            F.sum("late_item_count").alias("late_item_count"),
        )
        .withColumn("late_item_pct", _ratio(F.col("late_item_count"), F.col("product_item_count")))
        .orderBy("product_category_name_english", "billable_weight_band")
    )


def state_risk_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (non-NULL) customer state: revenue, orders, late orders and late revenue with their shares."""
    joined = fact.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    late = is_late("delivery_status")
    return (
        joined.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.sum("order_revenue").cast(MONEY).alias("total_revenue"),
            F.count(F.lit(1)).alias("total_orders"),
            _count_if(late).alias("late_orders"),
            F.sum(F.when(late, F.col("order_revenue"))).alias("late_revenue_raw"),
        )
        .withColumn("late_revenue", F.coalesce("late_revenue_raw", F.lit(0)).cast(MONEY))
        .withColumns({
            "late_delivery_pct": _ratio(F.col("late_orders"), F.col("total_orders")),
            "late_revenue_pct": _ratio(F.col("late_revenue"), F.col("total_revenue")),
        })
        .select(
            "customer_state", "total_revenue", "total_orders", "late_orders", "late_revenue",
            "late_delivery_pct", "late_revenue_pct",
        )
    )


def repeat_purchase_by_delivery(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many persons order again, per month and delivery outcome of their first order.

    ``orders`` are delivery stages with one row per order id. A person is a ``customer_unique_id``; orders
    of unknown customers are left out. A person's orders are summed up as their number and the earliest
    one (ties: the smallest order id), which tasks can merge, however many one person has.
    """
    person = customers.select("customer_id", "customer_unique_id")
    first = F.min(F.struct("order_purchase_at", "order_id", "delivery_status"))
    persons = orders.join(person, "customer_id").groupBy("customer_unique_id").agg(first.alias("first"), F.count(F.lit(1)).alias("orders"))
    month = F.trunc(F.to_date("first.order_purchase_at"), "month")
    rates = persons.groupBy(month.alias("first_order_month"), F.col("first.delivery_status").alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("customer_count"), F.count_if(F.col("orders") > 1).alias("repeat_customer_count")
    )
    return rates.withColumn("repeat_pct", F.col("repeat_customer_count") / F.col("customer_count"))
