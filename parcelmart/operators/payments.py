"""How customers pay, and whether that matches what was billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.operators.core import MONEY
from parcelmart.operators.lines import distinct_lines


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments, orders and value per purchase month, payment type and number of installments.

    An order landed several times counts with its earliest purchase; payments of an unknown order
    form a NULL month. ``value_share`` is the share of the month's value, NULL where that is 0.
    Payments are summed per order before the join, so one order's many payments meet it as few rows.
    """
    kind = ("payment_type", "payment_installments")
    per_order = payments.groupBy("order_id", *kind).agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("payment_value").alias("payment_value")
    )
    months = orders.groupBy("order_id").agg(
        F.trunc(F.min("order_purchase_timestamp"), "month").alias("order_month")
    )
    mix = per_order.join(months, "order_id", "left").groupBy("order_month", *kind).agg(
        F.sum("payment_count").alias("payment_count"),
        F.count("order_id").alias("order_count"),
        F.sum("payment_value").cast(MONEY).alias("payment_value"),
    )
    total = F.sum("payment_value").over(Window.partitionBy("order_month"))
    return mix.withColumn("value_share", F.try_divide(F.col("payment_value").cast("double"), total.cast("double")))


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments don't add up to the price and freight of their lines, with the difference.

    A line counts once however often it was landed, and a NULL price as 0. An order that has only lines,
    or only payments, is always listed, with NULL for what is missing.
    """
    billed = distinct_lines(items).groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).cast(MONEY).alias("billed_value")
    )
    paid = payments.groupBy("order_id").agg(F.sum(F.coalesce("payment_value", F.lit(0))).cast(MONEY).alias("paid_value"))
    zero = F.lit(0).cast(MONEY)
    return billed.join(paid, "order_id", "full").where(~F.col("billed_value").eqNullSafe(F.col("paid_value"))).withColumn(
        "difference", (F.coalesce("paid_value", zero) - F.coalesce("billed_value", zero)).cast(MONEY)
    )
