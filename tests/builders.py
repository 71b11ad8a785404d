"""Small hand-built raw tables for unit tests; every id, name and value in them is made up."""

from __future__ import annotations

import datetime as dt

ORDERS_DDL = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
    "_id string, _load_id string"
)
ITEMS_DDL = (
    "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)"
)
REVIEWS_DDL = (
    "review_id string, order_id string, review_score int, review_comment_title string, "
    "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"
)
CUSTOMERS_DDL = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string"
)
SELLERS_DDL = "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
PRODUCTS_DDL = (
    "product_id string, product_category_name string, product_name_lenght int, "
    "product_description_lenght int, product_photos_qty int, product_weight_g double, "
    "product_length_cm double, product_height_cm double, product_width_cm double"
)

T0 = dt.datetime(2018, 1, 10)
EST = dt.datetime(2018, 1, 20)


def order(order_id, customer_id="c1", status="delivered", purchased=T0, approved=None, carrier=None,
          delivered=None, estimated=EST, _id=None, load_id="1"):
    return (order_id, customer_id, status, purchased, approved, carrier, delivered, estimated,
            _id or f"id-{order_id}", load_id)


def item(order_id, n=1, product="p1", seller="s1", limit=None, price="10.00", freight="1.00"):
    from decimal import Decimal

    return (order_id, n, product, seller, limit, None if price is None else Decimal(price), Decimal(freight))


def review(review_id, order_id, score):
    return (review_id, order_id, score, None, None, T0, T0)


def customer(customer_id, state):
    return (customer_id, "u-" + customer_id, "01310", "city", state)


def frames(spark, orders=(), items=(), reviews=(), customers=(), sellers=(), products=(), translation=()):
    return {
        "market_orders": spark.createDataFrame(list(orders), ORDERS_DDL),
        "order_items": spark.createDataFrame(list(items), ITEMS_DDL),
        "order_reviews": spark.createDataFrame(list(reviews), REVIEWS_DDL),
        "customers": spark.createDataFrame(list(customers), CUSTOMERS_DDL),
        "sellers": spark.createDataFrame(list(sellers), SELLERS_DDL),
        "products": spark.createDataFrame(list(products), PRODUCTS_DDL),
        "product_category_name_translation": spark.createDataFrame(
            list(translation), "product_category_name string, product_category_name_english string"),
    }
