"""Assembling the models from raw tables, lazily (nothing runs until an action)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.operators import core, staging
from parcelmart.operators.delivery import order_delivery_stages
from parcelmart.operators.joins import session_hot_fraction
from parcelmart.plans.loads import numeric_load_id
from parcelmart.sources.tables import latest_per_key

Raw = Mapping[str, DataFrame]


def stages(raw: Raw) -> DataFrame:
    return order_delivery_stages(staging.stg_orders(raw["market_orders"]))


def current_orders(raw: Raw) -> DataFrame:
    """Stages of one row per order id: the row that was landed last."""
    landed = latest_per_key(raw["market_orders"], ["order_id"], [numeric_load_id(), F.col("_id")])
    return order_delivery_stages(staging.stg_orders(landed))


def fact(raw: Raw) -> DataFrame:
    """The order fact. Hot orders are looked for only where the session sets a share for them."""
    orders = raw["market_orders"]
    return core.fact_orders(
        stages(raw),
        staging.stg_order_items(raw["order_items"]),
        staging.stg_order_reviews(raw["order_reviews"]),
        hot_fraction=session_hot_fraction(orders.sparkSession),
    )


def items(raw: Raw) -> DataFrame:
    return staging.stg_order_items(raw["order_items"])


def customers(raw: Raw) -> DataFrame:
    return core.dim_customer(raw["customers"])


def sellers(raw: Raw) -> DataFrame:
    return core.dim_seller(raw["sellers"])


def products(raw: Raw) -> DataFrame:
    return core.dim_products(raw["products"], raw["product_category_name_translation"])
