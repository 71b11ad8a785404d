"""Full refresh of the warehouse: staging views, core tables, reporting marts and checks.

Core tables go to ``<root>/warehouse/<table>``, marts to
``<root>/reporting/<table>``, the check results to
``<root>/audit/quality_report``. Every table is replaced whole by a new
snapshot (see :mod:`parcelmart.sources.tables`). Marts are built from the
written core tables, so the fact is computed once per refresh and each mart
starts from a short lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelmart.operators import core, marts, quality, staging
from parcelmart.operators.delivery import order_delivery_stages
from parcelmart.operators.joins import DEFAULT_HOT_FRACTION, session_hot_fraction
from parcelmart.sources import fs
from parcelmart.sources.tables import read_table, write_table

# Independent tables are built by this many concurrent Spark jobs.
DEFAULT_THREADS = 8

WAREHOUSE = "warehouse"
REPORTING = "reporting"
AUDIT = "audit"

STAGING_VIEWS = (
    "stg_orders", "stg_order_items", "stg_order_reviews", "stg_customers",
    "stg_sellers", "stg_products", "int_order_delivery_stages",
)
CORE_TABLES = ("dim_customer", "dim_seller", "dim_products", "dim_date", "fact_orders")
MART_TABLES = (
    "mart_monthly_sales", "mart_delivery_kpis", "mart_satisfaction_by_delivery",
    "mart_delivery_delay_stages", "mart_delivery_revenue_risk", "mart_delivery_sunburst",
    "mart_seller_performance", "mart_seller_perf", "mart_pdt_delivery",
)


def table_location(root: str, dataset: str, table: str) -> str:
    return fs.join(root, dataset, table)


def write_counted(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df`` and return the rows written (counted during the write)."""
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, "replace")
    return int(obs.get["rows"])


def write_all(models: Mapping[str, DataFrame], path_of: Callable[[str], str], threads: int) -> dict[str, int]:
    """Write independent tables concurrently (one Spark job each); rows written per table."""
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = {name: pool.submit(write_counted, df, path_of(name)) for name, df in models.items()}
        return {name: f.result() for name, f in futures.items()}


def register_staging_views(raw: Mapping[str, DataFrame], prefix: str = "") -> dict[str, DataFrame]:
    """Staging and intermediate models as temporary views (``<prefix><name>``)."""
    views = {
        "stg_orders": staging.stg_orders(raw["market_orders"]),
        "stg_order_items": staging.stg_order_items(raw["order_items"]),
        "stg_order_reviews": staging.stg_order_reviews(raw["order_reviews"]),
        "stg_customers": staging.stg_customers(raw["customers"]),
        "stg_sellers": staging.stg_sellers(raw["sellers"]),
        "stg_products": staging.stg_products(raw["products"], raw["product_category_name_translation"]),
    }
    views["int_order_delivery_stages"] = order_delivery_stages(views["stg_orders"])
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return views


def by_purchase_month(fact: DataFrame) -> DataFrame:
    """``fact`` with the orders of a purchase month together and sorted by purchase time.

    Files written so cover short periods, and readers of a period skip the rest by their statistics.
    Spark splits a large month over several files and puts small ones into one.
    """
    month = F.trunc(F.to_date("order_purchase_at"), "month")
    together = fact.withColumn("_purchase_month", month).hint("rebalance", "_purchase_month")
    return together.drop("_purchase_month").sortWithinPartitions("order_purchase_at")


def build_core(
    spark: SparkSession, views: Mapping[str, DataFrame], root: str, threads: int = DEFAULT_THREADS
) -> dict[str, int]:
    models = {
        "dim_customer": core.dim_customer(views["stg_customers"]),
        "dim_seller": core.dim_seller(views["stg_sellers"]),
        "dim_products": views["stg_products"],
        "dim_date": core.dim_date(spark),
        "fact_orders": by_purchase_month(core.fact_orders(
            views["int_order_delivery_stages"], views["stg_order_items"], views["stg_order_reviews"],
            hot_fraction=session_hot_fraction(spark, DEFAULT_HOT_FRACTION),
        )),
    }
    return write_all(models, lambda name: table_location(root, WAREHOUSE, name), threads)


def read_core(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, table_location(root, WAREHOUSE, name)) for name in CORE_TABLES}


def mart_models(spark: SparkSession, views: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """The marts, built from the written core tables (short lineage, the fact computed once)."""
    c = read_core(spark, root)
    fact, items = c["fact_orders"], views["stg_order_items"]
    return {
        "mart_monthly_sales": marts.monthly_sales(fact),
        "mart_delivery_kpis": marts.delivery_kpis(fact, c["dim_customer"]),
        "mart_satisfaction_by_delivery": marts.satisfaction_by_delivery(fact),
        "mart_delivery_delay_stages": marts.delivery_delay_stages(fact),
        "mart_delivery_revenue_risk": marts.delivery_revenue_risk(fact, c["dim_customer"]),
        "mart_delivery_sunburst": marts.delivery_sunburst(fact, c["dim_customer"]),
        # The fact carries every stage column on the same rows as the intermediate model.
        "mart_seller_performance": marts.seller_performance(items, fact),
        "mart_seller_perf": marts.seller_item_outcomes(items, fact, c["dim_seller"]),
        "mart_pdt_delivery": marts.product_delivery(items, fact, c["dim_products"]),
    }


def build_marts(
    spark: SparkSession, views: Mapping[str, DataFrame], root: str, threads: int = DEFAULT_THREADS
) -> dict[str, int]:
    return write_all(mart_models(spark, views, root), lambda name: table_location(root, REPORTING, name), threads)


def built_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    tables = read_core(spark, root)
    for name in MART_TABLES:
        tables[name] = read_table(spark, table_location(root, REPORTING, name))
    return tables


def store_report(spark: SparkSession, root: str, failures: Mapping[quality.Check, int]) -> DataFrame:
    """Write the check results (one row per declared check) to ``<root>/audit/quality_report``."""
    report = spark.createDataFrame(
        [(c.model, c.column, c.test, failures[c], failures[c] == 0) for c in quality.DECLARED_CHECKS],
        quality.REPORT_SCHEMA,
    )
    path = table_location(root, AUDIT, "quality_report")
    write_table(report, path, "replace")
    return read_table(spark, path)


def run_checks(spark: SparkSession, root: str, threads: int = DEFAULT_THREADS) -> DataFrame:
    """Run the declared checks on the written tables and store the report; returns it.

    Each check is one small counting job; they run concurrently.
    """
    tables = built_tables(spark, root)
    groups = quality.group_by_column(quality.DECLARED_CHECKS)
    counts: dict[quality.Check, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        for part in pool.map(lambda g: quality.count_column_failures(g, tables), groups):
            counts.update(part)
    return store_report(spark, root, counts)


def refresh_warehouse(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    root: str,
    view_prefix: str = "",
    checks: bool = True,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """Rebuild every model from ``raw`` under ``root``; one row per written table with its rows.

    Core tables are written first (concurrently). Then the marts are built
    from them while the checks on the core tables already run, and the checks
    on the marts follow; all of it on one pool of ``threads`` concurrent
    Spark jobs. Checks on the same column share one pass over it.
    """
    views = register_staging_views(raw, view_prefix)
    counts = [(WAREHOUSE, name, n) for name, n in build_core(spark, views, root, threads).items()]
    core = read_core(spark, root)
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        mart_jobs = {
            name: pool.submit(write_counted, df, table_location(root, REPORTING, name))
            for name, df in mart_models(spark, views, root).items()
        }
        groups = quality.group_by_column(quality.DECLARED_CHECKS) if checks else []
        on_core = [g for g in groups if all(c.model in core and (c.parent or c.model) in core for c in g)]
        check_jobs = [pool.submit(quality.count_column_failures, g, core) for g in on_core]
        counts += [(REPORTING, name, job.result()) for name, job in mart_jobs.items()]
        if checks:
            tables = built_tables(spark, root)
            check_jobs += [pool.submit(quality.count_column_failures, g, tables) for g in groups if g not in on_core]
            failures = {c: n for job in check_jobs for c, n in job.result().items()}
    if checks:
        store_report(spark, root, failures)
    return spark.createDataFrame(counts, "dataset string, table_name string, row_count bigint")
