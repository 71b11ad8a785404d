"""Dashboard figures from stored reporting tables.

A refresh stores the marts; the figures are then read from these small tables alone, however
large the raw tables are, and stay the same until the next refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from parcelmart.operators import marts, reports
from parcelmart.plans import models
from parcelmart.plans.warehouse import DEFAULT_THREADS, REPORTING, WAREHOUSE, table_location, write_all, write_counted
from parcelmart.sources.tables import read_table


def refresh_dashboard(spark: SparkSession, raw: models.Raw, root: str, threads: int = DEFAULT_THREADS) -> dict[str, int]:
    """Build the order fact once and store the five marts behind the dashboard; rows per mart."""
    fact_path = table_location(root, WAREHOUSE, "fact_orders")
    write_counted(models.fact(raw), fact_path)
    fact, customers = read_table(spark, fact_path), models.customers(raw)
    built = {
        "mart_monthly_sales": marts.monthly_sales(fact),
        "mart_state_risk_summary": marts.state_risk_summary(fact, customers),
        "mart_delivery_sunburst": marts.delivery_sunburst(fact, customers),
        "mart_satisfaction_by_delivery": marts.satisfaction_by_delivery(fact),
        "mart_seller_performance": marts.seller_performance(models.items(raw), fact),
    }
    return write_all(built, lambda name: table_location(root, REPORTING, name), threads)


def dashboard_figures(spark: SparkSession, root: str) -> DataFrame:
    """``report, item, measure, value``: every number of the six dashboard reports, from stored marts."""
    mart = lambda name: read_table(spark, table_location(root, REPORTING, f"mart_{name}"))
    shortlist = reports.seller_shortlist(mart("seller_performance"))
    month = F.date_format("order_month", "yyyy-MM-dd")
    return reduce(DataFrame.unionByName, [
        _figures("monthly_trend", month, reports.monthly_trend(mart("monthly_sales"))),
        _figures("revenue_vs_risk", F.col("customer_state"), reports.revenue_vs_risk(mart("state_risk_summary"))),
        _figures("outcome_labels", F.concat("customer_state", F.lit("/"), "delivery_status"), reports.outcome_labels(mart("delivery_sunburst"))),
        _figures("satisfaction_by_delivery", F.col("delivery_status"), mart("satisfaction_by_delivery")),
        _figures("top_sellers", F.col("seller_id"), reports.top_sellers(shortlist)),
        _figures("worst_shipping_sellers", F.col("seller_id"), reports.worst_shipping_sellers(shortlist)),
    ])


def _figures(report: str, item: F.Column, df: DataFrame) -> DataFrame:
    numbers = [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
    rows = df.select(F.lit(report).alias("report"), item.alias("item"), *[F.col(c).cast("double").alias(c) for c in numbers])
    return rows.unpivot(["report", "item"], numbers, "measure", "value")
