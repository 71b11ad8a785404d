"""Star schema: dimensions, per-order rollups and the order fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.operators.joins import DEFAULT_HOT_FRACTION, join_unique_sides
from parcelmart.operators.staging import stg_customers, stg_products, stg_sellers

# Money totals: wide enough for any sum of decimal(12,2) amounts.
MONEY = "decimal(38,2)"


def dim_customer(customers: DataFrame) -> DataFrame:
    return stg_customers(customers)


def dim_seller(sellers: DataFrame) -> DataFrame:
    return stg_sellers(sellers)


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    return stg_products(products, translation)


def dim_date(
    spark: SparkSession,
    start: dt.date | str = "2016-01-01",
    end: dt.date | str = "2019-01-01",
) -> DataFrame:
    """Daily calendar from ``start`` to ``end`` (exclusive); Sunday is day 1 of the week."""
    bounds = spark.range(1).select(
        F.to_date(F.lit(str(start))).alias("s"), F.to_date(F.lit(str(end))).alias("e")
    )
    days = bounds.where(F.col("s") < F.col("e")).select(
        F.explode(F.sequence("s", F.date_sub("e", 1))).alias("date_key")
    )
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.date_format("date_key", "yyyy-MM").alias("year_month"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.dayofmonth("date_key").alias("day_of_month"),
        F.dayofweek("date_key").alias("day_of_week"),
        F.dayofweek("date_key").isin(1, 7).alias("is_weekend"),
    )


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Mean non-NULL score and number of review rows per order id."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )


def items_by_order(items: DataFrame) -> DataFrame:
    """Item rows, revenue (price) and freight per order id; orphan lines included."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast(MONEY).alias("order_revenue"),
        F.sum("freight_value").cast(MONEY).alias("order_freight"),
    )


FACT_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_at", "order_approved_at",
    "order_delivered_carrier_at", "order_delivered_customer_at", "order_estimated_delivery_at",
    "approval_delay_days", "seller_handling_days", "transit_days", "total_delivery_days",
    "delivery_delay_days", "delivery_status", "item_count", "order_revenue", "order_freight",
    "avg_review_score", "review_count",
)


def fact_orders(
    stages: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    hot_fraction: float | None = DEFAULT_HOT_FRACTION,
) -> DataFrame:
    """One row per landed order row with item rollups (0 when absent) and review rollups (NULL).

    Items and reviews are aggregated to the order grain before joining, so the
    joins are one-to-one on ``order_id``; both aggregates come out hash
    partitioned on ``order_id``, which the sort-merge joins reuse. An order
    landed so many times that it holds ``hot_fraction`` of the rows joins its
    rollups by broadcast instead (see :mod:`parcelmart.operators.joins`);
    ``None`` turns that split off.
    """
    item_agg = items_by_order(items)
    review_agg = reviews_by_order(reviews)
    zero = F.lit(0).cast(MONEY)
    return (
        join_unique_sides(stages, [item_agg, review_agg], "order_id", "left", hot_fraction)
        .withColumns({
            "item_count": F.coalesce("item_count", F.lit(0).cast("long")),
            "order_revenue": F.coalesce("order_revenue", zero),
            "order_freight": F.coalesce("order_freight", zero),
        })
        .select(*FACT_COLUMNS)
    )
