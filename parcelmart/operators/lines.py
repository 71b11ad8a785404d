"""Order lines: the fact at line grain, and shipments by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.functions.delivery import day_hours, is_late, mean_days
from parcelmart.functions.places import distance_km
from parcelmart.operators.core import MONEY
from parcelmart.operators.staging import stg_order_items
from parcelmart.sources.tables import latest_per_key

LINE_KEY = ["order_id", "order_item_id"]


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines without their copies. Copies meet within each task first, so many cost little."""
    return latest_per_key(stg_order_items(items), LINE_KEY, [])


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order line with its seller, product, money and what is known of its order.

    ``orders`` are delivery stages with one row per order id. A line of an unknown order stays, without
    customer, purchase time, outcome and hand-off. ``late_shipping`` tells whether the order was handed
    to the carrier after the line's shipping limit; it is NULL if either time is.
    """
    known = orders.select("order_id", "customer_id", "order_purchase_at", "delivery_status", "order_delivered_carrier_at")
    return distinct_lines(items).join(known, "order_id", "left").select(
        *LINE_KEY, "product_id", "seller_id", "customer_id", "order_purchase_at", "delivery_status",
        (F.col("order_delivered_carrier_at") > F.col("shipping_limit_date")).alias("late_shipping"),
        "price", "freight_value",
    )


def delivery_by_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, places: DataFrame, band_km: int = 100
) -> DataFrame:
    """Shipments, late share, days in transit and freight per band of the distance they travel.

    A shipment is what one seller sends for one known order. The distance lies between the points that
    ``places`` (a geolocation dimension) has for both zip prefixes, and is NULL if a party or its point is
    unknown. Shipments are added up per seller and customer prefix before sellers join, and per pair of
    prefixes before points do, so a seller with a large share of the shipments meets them as few rows.
    """
    shipments = distinct_lines(items).groupBy("order_id", "seller_id").agg(F.sum("freight_value").alias("freight"))
    known = orders.select("order_id", "customer_id", is_late().cast("long").alias("late"), day_hours("transit_days").alias("hours"))
    to = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_prefix"))
    per_seller = shipments.join(known, "order_id").join(to, "customer_id", "left").groupBy("seller_id", "to_prefix").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("late").alias("late"),
        F.count("hours").alias("timed"), F.sum("hours").alias("hours"), F.sum("freight").cast(MONEY).alias("freight"),
    )
    added = [F.sum(c).alias(c) for c in ("shipments", "late", "timed", "hours", "freight")]
    sent_from = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from_prefix"))
    routes = per_seller.join(sent_from, "seller_id", "left").groupBy("from_prefix", "to_prefix").agg(*added)
    for end in ("from", "to"):
        point = places.select(
            F.col("geolocation_zip_code_prefix").alias(f"{end}_prefix"),
            F.col("latitude").alias(f"{end}_latitude"), F.col("longitude").alias(f"{end}_longitude"),
        )
        routes = routes.join(point, f"{end}_prefix", "left")
    km = distance_km("from_latitude", "from_longitude", "to_latitude", "to_longitude")
    bands = routes.groupBy((F.floor(km / band_km) * band_km).cast("int").alias("distance_from_km")).agg(*added)
    return bands.select(
        "distance_from_km", F.col("shipments").alias("shipment_count"), F.col("late").alias("late_count"),
        (F.col("late") / F.col("shipments")).alias("late_pct"), mean_days(F.col("hours"), F.col("timed")).alias("avg_transit_days"),
        (F.col("freight").cast("double") / F.col("shipments")).alias("avg_freight"),
    )
