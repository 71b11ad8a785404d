"""Runnable jobs: each takes a SparkSession and the folder of raw Parquet tables.

Every job reads the raw tables it needs (``<root>/<table>.parquet``), builds
the models lazily and returns the result as a DataFrame; the caller decides
whether to collect, show or write it. Jobs that must write (loads, the
warehouse refresh) write under a fresh folder of the shared checkpoint folder
(see :func:`parcelmart.session.work_folder`) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.functions.delivery import DELIVERY_STATUSES
from parcelmart.functions.weight import billable_weight_band as band_expr
from parcelmart.operators import core, lines, marts, payments, places, quality, reports, service, staging
from parcelmart.operators.delivery import delivery_durations as durations_op
from parcelmart.operators.delivery import delivery_status as status_op
from parcelmart.operators.ranking import with_position
from parcelmart.plans import late_risk, models
from parcelmart.plans.dashboard import dashboard_figures, refresh_dashboard
from parcelmart.plans.loads import load_order_documents
from parcelmart.plans.warehouse import (
    REPORTING,
    WAREHOUSE,
    refresh_warehouse,
    table_location,
    write_counted,
)
from parcelmart.session import work_folder
from parcelmart.sources.collections import (
    Cursor,
    ScanOptions,
    cursor_range,
    cursor_sort_direction,
    filter_documents,
    limit_documents,
    project_documents,
    scan_collection,
    sort_columns,
)
from parcelmart.sources.documents import normalized_order_documents, read_documents
from parcelmart.sources.documents import read_with_schema as read_documents_with_schema
from parcelmart.sources.raw import MODEL_INPUTS, read_raw_table, read_raw_tables, table_path
from parcelmart.sources.tables import read_table

ORDER_DOCUMENTS = "order_documents"


def _raw(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, root, names or MODEL_INPUTS)


# ---------------------------------------------------------------- staging


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders: eight columns, lifecycle times renamed to ``*_at``, every landed row kept."""
    return staging.stg_orders(read_raw_table(spark, root, "market_orders"))


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged order lines, seven columns, repeats kept."""
    return staging.stg_order_items(read_raw_table(spark, root, "order_items"))


def stg_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Staged reviews, five columns; comment text dropped."""
    return staging.stg_order_reviews(read_raw_table(spark, root, "order_reviews"))


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers, five columns as landed."""
    return staging.stg_customers(read_raw_table(spark, root, "customers"))


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Staged sellers, four columns as landed."""
    return staging.stg_sellers(read_raw_table(spark, root, "sellers"))


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Staged products with the English category name from the translation table."""
    raw = _raw(spark, root, "products", "product_category_name_translation")
    return staging.stg_products(raw["products"], raw["product_category_name_translation"])


# ---------------------------------------------------------------- derived columns


def delivery_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per order row: the five stage durations in fractional days."""
    d = durations_op(stg_orders(spark, root))
    return d.select(
        "order_id", "approval_delay_days", "seller_handling_days", "transit_days",
        "total_delivery_days", "delivery_delay_days",
    )


def delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """Per order row: its delivery outcome against the estimate."""
    return status_op(stg_orders(spark, root)).select("order_id", "delivery_status")


def order_delivery_stages(spark: SparkSession, root: str) -> DataFrame:
    """The intermediate model: staged orders with durations and outcome."""
    return models.stages(_raw(spark, root, "market_orders"))


def billable_weight_band(spark: SparkSession, root: str) -> DataFrame:
    """Per product: the band of the greater of actual and volumetric weight."""
    return read_raw_table(spark, root, "products").select("product_id", band_expr().alias("billable_weight_band"))


# ---------------------------------------------------------------- star schema


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension, one row per customer id."""
    return core.dim_customer(read_raw_table(spark, root, "customers"))


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension."""
    return core.dim_seller(read_raw_table(spark, root, "sellers"))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with the English category."""
    return stg_products(spark, root)


def reviews_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Per order id: mean review score and number of review rows."""
    return core.reviews_by_order(stg_order_reviews(spark, root))


def items_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Per order id: item rows, revenue (prices) and freight."""
    return core.items_by_order(stg_order_items(spark, root))


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order fact: stages per landed order row with item and review rollups."""
    return models.fact(_raw(spark, root, "market_orders", "order_items", "order_reviews"))


# ---------------------------------------------------------------- marts


def _fact_raw(spark: SparkSession, root: str, *extra: str) -> dict[str, DataFrame]:
    return _raw(spark, root, "market_orders", "order_items", "order_reviews", *extra)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, freight and average order value per purchase month."""
    return marts.monthly_sales(models.fact(_fact_raw(spark, root)))


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Delivery KPIs per purchase month and customer state."""
    raw = _fact_raw(spark, root, "customers")
    return marts.delivery_kpis(models.fact(raw), models.customers(raw))


def satisfaction_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Review score and delivery days per outcome, over scored orders."""
    return marts.satisfaction_by_delivery(models.fact(_fact_raw(spark, root)))


def delivery_delay_stages(spark: SparkSession, root: str) -> DataFrame:
    """Days in approval, seller handling and transit over late orders, with shares."""
    return marts.delivery_delay_stages(fact_orders(spark, root))


def delivery_revenue_risk(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per outcome in the ten highest-revenue states."""
    raw = _fact_raw(spark, root, "customers")
    return marts.delivery_revenue_risk(models.fact(raw), models.customers(raw))


def delivery_sunburst(spark: SparkSession, root: str) -> DataFrame:
    """Sunburst feed: as the revenue risk mart, with missing customers as a NULL state."""
    raw = _fact_raw(spark, root, "customers")
    return marts.delivery_sunburst(models.fact(raw), models.customers(raw))


def seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: volume, money, late hand-off and late delivery rates, mean days."""
    raw = _raw(spark, root, "market_orders", "order_items")
    return marts.seller_performance(models.items(raw), models.stages(raw))


def seller_item_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: items by outcome and revenue of the orders it took part in."""
    raw = _fact_raw(spark, root, "sellers")
    return marts.seller_item_outcomes(models.items(raw), models.fact(raw), models.sellers(raw))


def product_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per English category and weight band: items, mean days and items by outcome."""
    raw = _fact_raw(spark, root, "products", "product_category_name_translation")
    return marts.product_delivery(models.items(raw), models.fact(raw), models.products(raw))


def state_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state: revenue, orders, late orders and late revenue with shares."""
    raw = _fact_raw(spark, root, "customers")
    return marts.state_risk_summary(models.fact(raw), models.customers(raw))


def raw_to_delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Flagship job: stage the raw tables, write the order fact, then write and return the KPI mart."""
    raw = _fact_raw(spark, root, "customers")
    out = work_folder(spark, "delivery-kpis")
    fact_path = table_location(out, WAREHOUSE, "fact_orders")
    write_counted(models.fact(raw), fact_path)
    kpis = marts.delivery_kpis(read_table(spark, fact_path), models.customers(raw))
    mart_path = table_location(out, REPORTING, "mart_delivery_kpis")
    write_counted(kpis, mart_path)
    return read_table(spark, mart_path)


# ---------------------------------------------------------------- reports


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue of the earliest 30 purchase months."""
    return reports.monthly_trend(monthly_sales(spark, root))


def revenue_vs_risk(spark: SparkSession, root: str) -> DataFrame:
    """Every state by revenue with its late-delivery rate as a percentage."""
    return reports.revenue_vs_risk(state_risk_summary(spark, root))


def top_risk_states(spark: SparkSession, root: str) -> DataFrame:
    """Top ten states by revenue, rounded and labelled for display."""
    return reports.top_risk_states(state_risk_summary(spark, root))


def outcome_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sunburst rows with readable outcome labels."""
    return reports.outcome_labels(delivery_sunburst(spark, root))


def revenue_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per state and per state and outcome, with shares of parents."""
    return reports.revenue_hierarchy(outcome_labels(spark, root))


def satisfaction_report(spark: SparkSession, root: str) -> DataFrame:
    """Satisfaction by outcome in display order, labelled and rounded."""
    return reports.satisfaction_report(satisfaction_by_delivery(spark, root))


def seller_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """The 100 highest-revenue sellers with at least 20 orders."""
    return reports.seller_shortlist(seller_performance(spark, root))


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-revenue sellers of the shortlist, labelled."""
    return reports.top_sellers(seller_shortlist(spark, root))


def worst_shipping_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The ten shortlisted sellers with the highest late hand-off rate."""
    return reports.worst_shipping_sellers(seller_shortlist(spark, root))


def dashboard_from_marts(spark: SparkSession, root: str) -> DataFrame:
    """Store the dashboard's marts under a fresh folder, then read every figure from them alone."""
    out = work_folder(spark, "dashboard")
    refresh_dashboard(spark, _fact_raw(spark, root, "customers"), out)
    return dashboard_figures(spark, out)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """How customers pay, per purchase month, payment type and number of installments."""
    raw = _raw(spark, root, "order_payments", "market_orders")
    return payments.payment_mix(raw["order_payments"], raw["market_orders"])


def geolocation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of customer and seller zip prefixes with a geolocation point, overall and per state."""
    raw = _raw(spark, root, "customers", "sellers", "geolocation")
    return places.geolocation_coverage(raw["customers"], raw["sellers"], raw["geolocation"])


def _stored(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """``df`` written as a warehouse table under a fresh folder and read back."""
    path = table_location(work_folder(spark, table), WAREHOUSE, table)
    write_counted(df, path)
    return read_table(spark, path)


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """The order line fact, stored: products, sellers, customers, outcome and money per line."""
    raw = _raw(spark, root, "order_items", "market_orders")
    return _stored(spark, "fact_order_items", lines.fact_order_items(raw["order_items"], models.current_orders(raw)))


def dim_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """The geolocation dimension, stored: one median point per zip prefix."""
    return _stored(spark, "dim_geolocation", places.dim_geolocation(read_raw_table(spark, root, "geolocation")))


def delivery_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Transit time, late share and freight of shipments per 100 km between seller and customer."""
    raw = _raw(spark, root, "order_items", "market_orders", "customers", "sellers")
    return lines.delivery_by_distance(
        raw["order_items"], models.current_orders(raw), raw["customers"], raw["sellers"], dim_geolocation(spark, root)
    )


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments differ from what their lines add up to."""
    raw = _raw(spark, root, "order_items", "order_payments")
    return payments.payment_reconciliation(raw["order_items"], raw["order_payments"])


def repeat_purchase_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Share of persons who order again, per month and outcome of their first order."""
    raw = _raw(spark, root, "market_orders", "customers")
    return marts.repeat_purchase_by_delivery(models.current_orders(raw), models.customers(raw))


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    """Probability of arriving late for every order since July 2018, learned from what was known then."""
    raw = _raw(spark, root, "market_orders", "order_items", "customers", "sellers")
    orders = models.current_orders(raw)
    return late_risk.late_delivery_risk(orders, raw["order_items"], raw["customers"], raw["sellers"], dt.datetime(2018, 7, 1))


def delivery_promise_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Days within which 95% of shipments arrive between two states, beside what is promised."""
    raw = _raw(spark, root, "order_items", "market_orders", "customers", "sellers")
    return service.delivery_promise_by_route(raw["order_items"], models.current_orders(raw), raw["customers"], raw["sellers"])


def seller_late_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    """Late shipments of every seller beside what its routes and months let expect."""
    raw = _raw(spark, root, "order_items", "market_orders", "customers", "sellers")
    return service.seller_late_vs_expected(raw["order_items"], models.current_orders(raw), raw["customers"], raw["sellers"])


def fulfilment_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open and overdue orders per stage at the end of every day from 2016 to 2018."""
    return service.fulfilment_backlog(models.current_orders(_raw(spark, root, "market_orders")))


def late_effect_on_reviews(spark: SparkSession, root: str) -> DataFrame:
    """How far late and failed deliveries lower review scores, against comparable punctual orders."""
    raw = _raw(spark, root, "market_orders", "order_items", "order_reviews", "customers", "products")
    reviews = core.reviews_by_order(raw["order_reviews"])
    return service.late_effect_on_reviews(models.current_orders(raw), reviews, raw["order_items"], raw["customers"], raw["products"])


# ---------------------------------------------------------------- quality and profiling


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without a customer id (the check passes when empty)."""
    return quality.check_not_null(fact_orders(spark, root), "customer_id", carry=("order_id",))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Order ids seen more than once in the fact, with counts."""
    return quality.check_unique(fact_orders(spark, root), "order_id")


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose customer id has no customer."""
    return quality.check_relationships(
        fact_orders(spark, root), "customer_id", dim_customer(spark, root), "customer_id", carry=("order_id",)
    )


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Delivery outcomes outside the six accepted ones, with counts."""
    return quality.check_accepted_values(fact_orders(spark, root), "delivery_status", DELIVERY_STATUSES)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts and rates of the fact columns the delay analysis relies on."""
    return quality.null_profile(fact_orders(spark, root))


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest purchase and delivery times in the fact."""
    return quality.date_coverage(fact_orders(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the staged, core and reporting tables a run checks."""
    raw = _fact_raw(spark, root, "customers")
    fact_path = table_location(work_folder(spark, "row-counts"), WAREHOUSE, "fact_orders")
    write_counted(models.fact(raw), fact_path)
    fact = read_table(spark, fact_path)
    tables = {
        (WAREHOUSE, "stg_orders"): staging.stg_orders(raw["market_orders"]),
        (WAREHOUSE, "stg_order_items"): staging.stg_order_items(raw["order_items"]),
        (WAREHOUSE, "stg_order_reviews"): staging.stg_order_reviews(raw["order_reviews"]),
        (WAREHOUSE, "stg_customers"): staging.stg_customers(raw["customers"]),
        (WAREHOUSE, "int_order_delivery_stages"): models.stages(raw),
        (WAREHOUSE, "dim_customer"): models.customers(raw),
        (WAREHOUSE, "dim_date"): core.dim_date(spark),
        (WAREHOUSE, "fact_orders"): fact,
        (REPORTING, "mart_delivery_kpis"): marts.delivery_kpis(fact, models.customers(raw)),
        (REPORTING, "mart_satisfaction_by_delivery"): marts.satisfaction_by_delivery(fact),
        (REPORTING, "mart_monthly_sales"): marts.monthly_sales(fact),
    }
    return quality.row_counts(tables)


def warehouse_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the warehouse from the raw tables under a fresh folder; rows written per table."""
    return refresh_warehouse(spark, _raw(spark, root), work_folder(spark, "warehouse"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse, then report the declared checks run on the built tables.

    Marts go by the names of the jobs that build them.
    """
    out = work_folder(spark, "warehouse")
    refresh_warehouse(spark, _raw(spark, root), out)
    built_by = {
        "mart_seller_performance": "seller_performance",
        "mart_seller_perf": "seller_item_outcomes",
        "mart_delivery_delay_stages": "delivery_delay_stages",
    }
    report = read_table(spark, table_location(out, "audit", "quality_report"))
    return report.replace(built_by, subset=["model"]).replace("accepted_values", "accepted", subset=["test"])


# ---------------------------------------------------------------- document collections


def _order_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_documents(spark, table_path(root, ORDER_DOCUMENTS), collection="orders")


SCAN_COLUMNS = ("_id", "order_id", "order_status", "order_purchase_timestamp")
PURCHASE = "order_purchase_timestamp"


def normalize_document_types(spark: SparkSession, root: str) -> DataFrame:
    """Order documents with every Extended JSON wrapper turned into a plain value."""
    return normalized_order_documents(_order_docs(spark, root))


def read_with_schema(spark: SparkSession, root: str) -> DataFrame:
    """Order documents typed by a declared schema; misfits become NULL."""
    schema = (
        "_id string, order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, "
        "payments array<struct<payment_type: string, payment_value: decimal(12,2)>>"
    )
    return read_documents_with_schema(_order_docs(spark, root), schema)


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, three fields plus the key, earliest 100 by purchase time."""
    docs = normalize_document_types(spark, root)
    opts = ScanOptions(
        predicate=F.col("order_status") == "delivered",
        include=("order_id", "order_status", PURCHASE),
        sort=sort_columns(PURCHASE, "asc"),
        limit=100,
    )
    return scan_collection(docs, opts).select(*SCAN_COLUMNS)


def filter_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Shipped, cancelled or unavailable orders purchased in the second half of 2017."""
    docs = normalize_document_types(spark, root)
    cursor = Cursor(PURCHASE, dt.datetime(2017, 6, 1), dt.datetime(2018, 1, 1), "max")
    pred = F.col("order_status").isin("shipped", "canceled", "unavailable")
    return filter_documents(docs, pred, cursor).select(*SCAN_COLUMNS)


def project_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Order documents without payments, landing time or note, key kept."""
    docs = normalize_document_types(spark, root)
    projected = project_documents(docs, exclude=("_id", "payments", "_landed", "note"), incremental=True)
    return projected.select("_id", "order_id", "customer_id", "order_status", *[
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ])


def limit_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The 250 most recently purchased order documents."""
    docs = normalize_document_types(spark, root).select(*SCAN_COLUMNS)
    return limit_documents(docs.orderBy(*sort_columns(PURCHASE, "desc")), -250)


def cursor_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Order documents in a min-direction cursor window (Dec 2017 to Mar 2018)."""
    docs = normalize_document_types(spark, root).select(*SCAN_COLUMNS)
    return cursor_range(docs, PURCHASE, dt.datetime(2018, 3, 1), dt.datetime(2017, 12, 1), "min")


def cursor_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents in the (min-direction) cursor window, numbered in cursor order."""
    docs = normalize_document_types(spark, root).select(*SCAN_COLUMNS)
    cursor = Cursor(PURCHASE, last=dt.datetime(2018, 3, 1), direction="min", row_order="asc")
    kept = cursor_range(docs, cursor.field, cursor.last, cursor.end, cursor.direction)
    direction = cursor_sort_direction(cursor.row_order, cursor.direction)
    return with_position(kept, sort_columns(PURCHASE, direction)).select("position", *SCAN_COLUMNS)


def collections_to_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the landed order documents into the typed raw orders table (replaced whole)."""
    target = table_location(work_folder(spark, "raw"), "raw", "orders")
    return load_order_documents(spark, _order_docs(spark, root), target)
