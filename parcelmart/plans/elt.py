"""The whole batch flow: CSV export to raw tables to a refreshed, checked warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.plans.loads import load_collections_to_raw
from parcelmart.plans.warehouse import AUDIT, DEFAULT_THREADS, MART_TABLES, built_tables, refresh_warehouse, table_location
from parcelmart.sources import fs
from parcelmart.sources.collections import read_collection_files
from parcelmart.sources.csv_export import CSV_SCHEMAS, DEFAULT_MANIFEST, land_documents, load_raw_tables, new_load_id, read_csv_tables
from parcelmart.sources.raw import MODEL_INPUTS, locate_raw_table, read_raw_tables
from parcelmart.sources.tables import read_table


def csv_to_warehouse(
    spark: SparkSession,
    csv_folder: str,
    root: str,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    load_id: str | None = None,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """Load the export's files into ``<root>/raw`` (each table replaced, with the run's load
    id), then rebuild the warehouse and marts under ``root`` and run the declared checks.

    Returns one row per table written: dataset (raw, warehouse or reporting),
    table_name and row_count.
    """
    raw_root = fs.join(root, "raw")
    loaded = load_raw_tables(spark, csv_folder, raw_root, load_id or new_load_id(), manifest)
    missing = [t for t in MODEL_INPUTS if locate_raw_table(spark, raw_root, t) is None]
    if missing:
        raise FileNotFoundError(f"the export lacks tables the models need: {missing}")
    built = refresh_warehouse(spark, read_raw_tables(spark, raw_root), root, threads=threads)
    return loaded.selectExpr("'raw' AS dataset", "table_name", "row_count").unionByName(built)


# The money column of a table, where it has one.
REVENUE_COLUMNS = ("price", "order_revenue", "total_revenue", "revenue", "seller_total_revenue")


def export_to_checked_warehouse(spark: SparkSession, csv_folder: str, root: str, threads: int = DEFAULT_THREADS) -> DataFrame:
    """Land every file of the export as a collection, load the collections into raw tables, rebuild
    warehouse and marts from these, and run the declared checks last. Every table is replaced whole.

    Returns one row per table written: ``layer`` (landing, raw, warehouse or reporting),
    ``table_name``, ``row_count``, ``revenue`` (NULL for tables without money) and ``failed_checks``.
    """
    landing, raw_root = fs.join(root, "landing"), fs.join(root, "raw")
    land_documents(read_csv_tables(spark, csv_folder), landing, compression="gzip")
    load_collections_to_raw(spark, landing, raw_root)
    refresh_warehouse(spark, read_raw_tables(spark, raw_root), root, threads=threads)
    written = {("landing", name): read_collection_files(spark, landing, name, ddl) for name, ddl in CSV_SCHEMAS.items()}
    written |= {("raw", name): read_table(spark, fs.join(raw_root, name)) for name in CSV_SCHEMAS}
    written |= {("reporting" if name in MART_TABLES else "warehouse", name): df for name, df in built_tables(spark, root).items()}
    failed = read_table(spark, table_location(root, AUDIT, "quality_report")).where("not passed").groupBy("model").count()
    parts = []
    for (layer, name), df in written.items():
        money = next((F.sum(c) for c in REVENUE_COLUMNS if c in df.columns), F.lit(None))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), money.cast("decimal(38,2)").alias("revenue")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", "revenue"))
    report = reduce(DataFrame.unionByName, parts)
    return report.join(F.broadcast(failed.withColumnRenamed("model", "table_name")), "table_name", "left").select(
        "layer", "table_name", "row_count", "revenue", F.coalesce("count", F.lit(0)).cast("long").alias("failed_checks")
    )
