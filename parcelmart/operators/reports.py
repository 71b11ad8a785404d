"""Report shaping behind the dashboard and analysis notebook.

Each report is a small plan on top of a mart: ordering, top-k, labels and
rounding. Top-k lists break ties by key (ascending) so results are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.functions.display import outcome_label, outcome_rank, round_half_even


def monthly_trend(monthly: DataFrame, n: int = 30) -> DataFrame:
    """Month, orders and revenue of the ``n`` earliest months."""
    return monthly.select("order_month", "order_count", "total_revenue").orderBy("order_month").limit(n)


def revenue_vs_risk(state_risk: DataFrame) -> DataFrame:
    """Every state by revenue, with the late-delivery rate as a percentage for plotting."""
    return state_risk.withColumn(
        "late_delivery_pct_display", F.col("late_delivery_pct") * 100.0
    ).orderBy(F.desc("total_revenue"), F.asc("customer_state"))


def outcome_labels(sunburst: DataFrame) -> DataFrame:
    """Adds ``delivery_outcome``, the readable label of ``delivery_status``."""
    return sunburst.withColumn("delivery_outcome", outcome_label("delivery_status"))


def revenue_hierarchy(labelled: DataFrame) -> DataFrame:
    """Revenue per state and per (state, outcome), each with its share of its parent.

    The (state, outcome) revenue is summed first; the state level and both
    parents come from windows over that rolled-up result, whose size is bounded
    by the number of state codes times the number of outcomes.
    """
    per_outcome = labelled.groupBy("customer_state", "delivery_outcome").agg(
        F.sum("revenue").alias("revenue")
    )
    outcomes = per_outcome.select(
        F.lit("outcome").alias("level"), "customer_state", "delivery_outcome", "revenue",
        F.sum("revenue").over(Window.partitionBy("customer_state")).alias("parent"),
    )
    per_state = per_outcome.groupBy("customer_state").agg(F.sum("revenue").alias("revenue"))
    states = per_state.select(
        F.lit("state").alias("level"), "customer_state",
        F.lit(None).cast("string").alias("delivery_outcome"), "revenue",
        F.sum("revenue").over(Window.partitionBy(F.lit("state"))).alias("parent"),
    )
    return outcomes.unionByName(states).select(
        "level", "customer_state", "delivery_outcome", "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.col("parent").cast("double")).alias("share_of_parent"),
    )


def top_risk_states(state_risk: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` states by revenue: money to 0 places, rates as % to 1 place."""
    return (
        state_risk.orderBy(F.desc("total_revenue"), F.asc("customer_state"))
        .limit(k)
        .select(
            "customer_state",
            round_half_even("total_revenue", 0).alias("revenue"),
            F.col("total_orders").alias("orders"),
            "late_orders",
            round_half_even("late_revenue", 0).alias("late_revenue"),
            round_half_even(F.col("late_delivery_pct") * 100.0, 1).alias("late_delivery_percent"),
            round_half_even(F.col("late_revenue_pct") * 100.0, 1).alias("late_revenue_percent"),
        )
    )


def satisfaction_report(satisfaction: DataFrame) -> DataFrame:
    """Outcomes in display order with labels; score to 2 places, days to 1; unknown codes last."""
    return (
        satisfaction.withColumn("_rank", outcome_rank("delivery_status"))
        .orderBy(F.asc_nulls_last("_rank"), "delivery_status")
        .select(
            outcome_label("delivery_status", keep_code=False).alias("delivery_outcome"),
            "order_count",
            round_half_even("avg_review_score", 2).alias("avg_review_score"),
            round_half_even("avg_delivery_days", 1).alias("avg_delivery_days"),
        )
    )


SHORTLIST_COLUMNS = (
    "seller_id", "order_count", "item_count", "total_revenue",
    "late_shipping_pct", "late_delivery_pct", "avg_delivery_days",
)


def seller_shortlist(performance: DataFrame, min_orders: int = 20, k: int = 100) -> DataFrame:
    """The ``k`` highest-revenue sellers among those with at least ``min_orders`` orders."""
    return (
        performance.where(F.col("order_count") >= min_orders)
        .orderBy(F.desc("total_revenue"), F.asc("seller_id"))
        .limit(k)
        .select(*SHORTLIST_COLUMNS)
    )


def _seller_label() -> F.Column:
    return F.concat(F.lit("Seller "), F.substring("seller_id", 1, 8))


def top_sellers(shortlist: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue sellers of the shortlist with a short label."""
    return (
        shortlist.orderBy(F.desc("total_revenue"), F.asc("seller_id"))
        .limit(k)
        .withColumn("seller_label", _seller_label())
    )


def worst_shipping_sellers(shortlist: DataFrame, k: int = 10) -> DataFrame:
    """Within the shortlist, the ``k`` sellers with the highest late hand-off rate."""
    return (
        shortlist.where(F.col("late_shipping_pct").isNotNull())
        .orderBy(F.desc("late_shipping_pct"), F.asc("seller_id"))
        .limit(k)
        .withColumns({
            "seller_label": _seller_label(),
            "late_shipping_display": F.col("late_shipping_pct") * 100.0,
        })
    )
