"""Per-order delivery stages: five durations and the delivery outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelmart.functions.delivery import days_from_hours, delivery_status as status_expr, elapsed_hours

# (output column, start, end) of each duration.
DURATIONS = (
    ("approval_delay_days", "order_purchase_at", "order_approved_at"),
    ("seller_handling_days", "order_approved_at", "order_delivered_carrier_at"),
    ("transit_days", "order_delivered_carrier_at", "order_delivered_customer_at"),
    ("total_delivery_days", "order_purchase_at", "order_delivered_customer_at"),
    ("delivery_delay_days", "order_estimated_delivery_at", "order_delivered_customer_at"),
)


def delivery_durations(stg: DataFrame) -> DataFrame:
    """Adds the five durations in fractional days to staged orders; negatives are kept."""
    return stg.withColumns(
        {name: days_from_hours(elapsed_hours(start, end)) for name, start, end in DURATIONS}
    )


def delivery_status(stg: DataFrame) -> DataFrame:
    """Adds ``delivery_status`` to staged orders."""
    return stg.withColumn("delivery_status", status_expr())


def order_delivery_stages(stg: DataFrame) -> DataFrame:
    """Staged orders plus durations and outcome: the intermediate model every mart builds on."""
    return delivery_status(delivery_durations(stg))
