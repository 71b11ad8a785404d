"""Raw landed tables, read from a folder of Parquet tables named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelmart.sources.fs import exists, join, modification_time
from parcelmart.sources.tables import current_snapshot

# Raw tables landed from the marketplace export.
RAW_TABLES = (
    "market_orders", "order_items", "order_reviews", "order_payments", "customers",
    "sellers", "products", "product_category_name_translation", "geolocation",
)
# Tables the warehouse models read.
MODEL_INPUTS = (
    "market_orders", "order_items", "order_reviews", "customers", "sellers",
    "products", "product_category_name_translation",
)


# Other names a raw table may have: the export calls the orders table plainly ``orders``.
ALIASES = {"market_orders": ("orders",)}


def table_path(root: str, name: str) -> str:
    return join(root, f"{name}.parquet")


def locate_raw_table(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder or file holding raw table ``name`` under ``root`` (a ``<name>.parquet`` table or the
    current snapshot of a loaded table ``<name>``, under its own name or an alias), or None."""
    for candidate in (name, *ALIASES.get(name, ())):
        path = table_path(root, candidate)
        if exists(spark, path):
            return path
        snapshot = current_snapshot(spark, join(root, candidate))
        if snapshot is not None:
            return snapshot
    return None


_schemas: dict[tuple[str, int], StructType] = {}
_schemas_lock = threading.Lock()


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``<root>/<name>.parquet``, or the table ``<root>/<name>`` written by a load
    (see :func:`locate_raw_table`).

    Its schema is inferred from the Parquet footers on first read and reused
    while the table's modification time is unchanged, so repeated reports
    skip footer reads when planning. A store that reports no modification
    time has its footers read every time.
    """
    path = locate_raw_table(spark, root, name) or table_path(root, name)
    modified = modification_time(spark, path)
    if not modified:
        return spark.read.parquet(path)
    key = (path, modified)
    with _schemas_lock:
        schema = _schemas.get(key)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    with _schemas_lock:
        _schemas[key] = df.schema
    return df


def read_raw_tables(spark: SparkSession, root: str, names: Iterable[str] = MODEL_INPUTS) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named raw tables under ``root``."""
    return {name: read_raw_table(spark, root, name) for name in names}
