"""How likely an order is to arrive late, estimated when it is placed from earlier orders alone."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmart.session import work_folder
from parcelmart.sources.tables import read_table, write_table

# A promised delivery time counts in bands of this many days, up to the last band.
BAND_DAYS, LAST_BAND = 3, 20
# A seller's late share is drawn towards the overall one as if this many more orders had been seen.
PRIOR_ORDERS = 20.0
# Orders are learned from once their promised date is this many days past, by when nearly all late ones have arrived.
SETTLED_DAYS = 30
GIVEN = ("lead_band", "customer_state", "seller_state")


def _is_late() -> Column:
    return (F.col("order_delivered_customer_at") > F.col("order_estimated_delivery_at")).cast("double")


def seller_records(items: DataFrame, orders: DataFrame, cutoff: Column) -> DataFrame:
    """Per seller: deliveries known by ``cutoff`` as ``record``, their number and late ones per month.

    A record has one entry a month, so it stays small however much a seller sells.
    """
    known = orders.where(F.col("order_delivered_customer_at") < cutoff).select(
        "order_id", F.trunc(F.to_date("order_delivered_customer_at"), "month").alias("month"), _is_late().alias("late")
    ).dropna()
    sold = items.select("order_id", "seller_id").distinct()
    months = sold.join(known, "order_id").groupBy("seller_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("late").alias("late"))
    return months.groupBy("seller_id").agg(F.collect_list(F.struct("month", "n", "late")).alias("record"))


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, since a model reads its rows many times."""
    folder = work_folder(df.sparkSession, name)
    write_table(df, folder)
    return read_table(df.sparkSession, folder, df.schema)


def order_traits(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, cutoff: Column, base: float) -> DataFrame:
    """What is known of every order when it is placed: promised time, states, lines and its sellers' record.

    A record counts only months before the purchase. Of several sellers the one with the most late
    deliveries decides, since an order is late as soon as one parcel is. Other columns of ``orders`` stay.
    """
    placed = orders.select("*", F.trunc(F.to_date("order_purchase_at"), "month").alias("placed_in"), F.floor(
        F.least(F.date_diff("order_estimated_delivery_at", "order_purchase_at") / BAND_DAYS, F.lit(LAST_BAND))
    ).cast("string").alias("lead_band"))
    past = F.filter("record", lambda r: r["month"] < F.col("placed_in"))
    total = lambda field: F.aggregate(past, F.lit(0.0), lambda acc, r: acc + r[field])
    share = (F.coalesce(total("late"), F.lit(0.0)) + PRIOR_ORDERS * base) / (F.coalesce(total("n"), F.lit(0.0)) + PRIOR_ORDERS)
    parties = sellers.select("seller_id", "seller_state").join(seller_records(items, orders, cutoff), "seller_id", "left")
    sent = items.groupBy("order_id", "seller_id").agg(F.count_distinct("order_item_id").alias("lines"))
    # Sellers come last: their records are long, and only the share drawn from them goes on to the order.
    by_order = sent.join(placed.select("order_id", "placed_in"), "order_id").join(parties, "seller_id", "left").groupBy("order_id").agg(
        F.max(F.struct(share.alias("share"), "seller_state")).alias("worst"), F.sum("lines").alias("lines")
    )
    return placed.join(by_order, "order_id", "left").join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        *orders.columns, "lead_band", "customer_state", F.col("worst.seller_state").alias("seller_state"),
        F.coalesce("worst.share", F.lit(base)).alias("seller_share"), F.least(F.coalesce("lines", F.lit(0)), F.lit(10)).cast("double").alias("lines"),
    )


def late_delivery_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``late_probability`` of every order placed at ``cutoff`` or later.

    ``orders`` are delivery stages with one row per order id. A logistic regression learns from orders
    placed before, whose promised date is ``SETTLED_DAYS`` past at ``cutoff`` and whose delivery was
    known by then. Anything unknown is a value of its own, so every order gets a probability. While no
    late or no punctual order is known, all get the overall share.
    """
    now = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    settled = F.col("order_estimated_delivery_at") < F.lit((cutoff - dt.timedelta(days=SETTLED_DAYS)).isoformat(sep=" ")).cast("timestamp_ntz")
    known = (F.col("order_purchase_at") < now) & (F.col("order_delivered_customer_at") < now) & settled
    orders = _kept(orders.select(
        "order_id", "customer_id", "order_purchase_at", "order_estimated_delivery_at", "order_delivered_customer_at", F.when(known, _is_late()).alias("label")
    ), "placed-orders")
    n, late = orders.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    base = (late + 1) / (n + 2)
    is_new = F.col("order_purchase_at") >= now
    if late in (0, n):
        return orders.where(is_new).select("order_id", F.lit(base).alias("late_probability"))
    traits = order_traits(orders, items, customers, sellers, now, base).where(F.col("label").isNotNull() | is_new)
    traits = _kept(traits.select("order_id", "label", is_new.alias("is_new"), *GIVEN, "seller_share", "lines"), "order-traits")
    codes = [f"{c}_code" for c in GIVEN]
    features = Pipeline(stages=[
        StringIndexer(inputCols=list(GIVEN), outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=[f"{c}_flags" for c in GIVEN], handleInvalid="keep"),
        VectorAssembler(inputCols=[*[f"{c}_flags" for c in GIVEN], "seller_share", "lines"], outputCol="features"),
    ])
    known = traits.where("label is not null").drop("order_id")
    features = features.fit(known)
    model = LogisticRegression(regParam=0.001).fit(features.transform(known))
    # The model's own transform ships its training summary, and with it the session, which can't be
    # serialized once a query was observed. Its coefficients say the same.
    weighted = F.zip_with(vector_to_array("features"), F.array(*map(F.lit, model.coefficients.toArray().tolist())), lambda x, w: x * w)
    odds = F.aggregate(weighted, F.lit(model.intercept), lambda total, x: total + x)
    return features.transform(traits.where("is_new")).select("order_id", (1 / (1 + F.exp(-odds))).alias("late_probability"))
