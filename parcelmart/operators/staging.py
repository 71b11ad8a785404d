"""Staging projections of the raw tables.

Staging only selects and renames: no casting, trimming or deduplication, so
every raw row (re-landed orders and repeated lines included) reaches the
models as it was landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_orders(orders: DataFrame) -> DataFrame:
    """Eight order columns; four lifecycle times renamed to ``*_at``; lineage dropped."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("order_purchase_at"),
        "order_approved_at",
        F.col("order_delivered_carrier_date").alias("order_delivered_carrier_at"),
        F.col("order_delivered_customer_date").alias("order_delivered_customer_at"),
        F.col("order_estimated_delivery_date").alias("order_estimated_delivery_at"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    )


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """Five review columns; the free-text title and message are not carried."""
    return reviews.select(
        "review_id", "order_id", "review_score",
        "review_creation_date", "review_answer_timestamp",
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


PRODUCT_COLUMNS = (
    "product_id", "product_category_name", "product_name_lenght",
    "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with ``product_category_name_english`` from an exact-match lookup.

    The translation table is a fixed list of category names (tens of rows,
    unique by name), small enough for Spark to broadcast; the product side never shuffles.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    return (
        products.select(*PRODUCT_COLUMNS)
        .join(names, "product_category_name", "left")
        .select(*PRODUCT_COLUMNS, "product_category_name_english")
    )
