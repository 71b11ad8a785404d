"""The marketplace CSV export: one file (or folder of part files) per table, named by a manifest.

Files are parsed with quoted commas, line breaks and doubled quotes kept
intact; empty fields are NULL; ids and zip prefixes stay text. With a declared
schema, values that do not parse become NULL. A multi-line CSV cannot be split
inside a file, so large exports should come as many part files per table.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmart.sources import fs
from parcelmart.sources.tables import write_table

# Tables of the marketplace export, in manifest order.
EXPORT_TABLES = (
    "orders", "order_items", "order_payments", "order_reviews", "customers", "sellers",
    "products", "geolocation", "product_category_name_translation",
)
# Table name -> file name in the export folder.
DEFAULT_MANIFEST = {name: f"{name}.csv" for name in EXPORT_TABLES}

# Declared column types of each raw table.
CSV_SCHEMAS = {
    "orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz, _id string, _load_id string"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(12,2)"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "products": (
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "product_category_name_translation": "product_category_name string, product_category_name_english string",
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
}

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS][.SSS]",
}
LOAD_ID_COLUMN = "_csv_load_id"


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The CSV at ``path``, its columns found by their header names.

    With ``schema``, the result has the declared columns in declared order: a value that doesn't fit
    its type, and a column that the file lacks, become NULL. Without, types are inferred.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    found = reader.csv(path)
    return found.select(*[
        (F.col(f.name) if f.name in found.columns else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in declared
    ])


def read_csv_tables(
    spark: SparkSession,
    folder: str,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    schemas: Mapping[str, StructType | str] | None = CSV_SCHEMAS,
) -> dict[str, DataFrame]:
    """One DataFrame per manifest entry whose file exists in ``folder``; absent files are skipped."""
    out = {}
    for table, file_name in manifest.items():
        path = fs.join(folder, file_name)
        if fs.exists(spark, path):
            out[table] = read_csv_table(spark, path, (schemas or {}).get(table))
    return out


def new_load_id() -> str:
    """Load ids are the run's start time in epoch seconds, as text."""
    return f"{time.time():.6f}"


def load_raw_tables(
    spark: SparkSession,
    folder: str,
    raw_root: str,
    load_id: str | None = None,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    schemas: Mapping[str, StructType | str] | None = CSV_SCHEMAS,
) -> DataFrame:
    """Replace each raw table under ``raw_root`` with its typed CSV rows plus the run's load id.

    Returns ``table_name`` and ``row_count`` (rows counted while writing) for
    every table whose file was present; a header-only file empties its table.
    """
    load_id = load_id or new_load_id()
    counts = []
    for table, df in read_csv_tables(spark, folder, manifest, schemas).items():
        obs = Observation()
        typed = df.withColumn(LOAD_ID_COLUMN, F.lit(load_id)).observe(obs, F.count(F.lit(1)).alias("rows"))
        write_table(typed, fs.join(raw_root, table), "replace")
        counts.append((table, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def object_id() -> F.Column:
    """A unique 24-hex document key: the run time in seconds, then the row's unique sequence number."""
    seconds = F.lpad(F.hex(F.unix_timestamp()), 8, "0")
    seq = F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0")
    return F.lower(F.concat(seconds, seq))


JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def land_documents(tables: Mapping[str, DataFrame], collections_root: str, compression: str = "none") -> DataFrame:
    """Replace each collection ``collections_root/<name>`` with one JSON document per row.

    A collection is a snapshot table in JSON Lines (see
    :mod:`parcelmart.sources.tables`): replacing it writes a new snapshot, so
    readers never see it half written and nothing is deleted.

    Every document holds all of the row's columns (NULLs written as explicit
    nulls, timestamps with microseconds) and a document key ``_id``: the
    row's own ``_id`` when the table has one (as an export of a document
    store does), else a new unique id. An empty input still clears the
    collection. ``compression`` is a codec for the files, such as ``gzip``: documents repeat their field
    names, so plain text takes several times the space. Returns documents written per collection.
    """
    counts, spark = [], None
    for name, df in tables.items():
        spark = df.sparkSession
        obs = Observation()
        keyed = df if "_id" in df.columns else df.select(object_id().alias("_id"), *df.columns)
        docs = keyed.observe(obs, F.count(F.lit(1)).alias("rows"))
        write_table(docs, fs.join(collections_root, name), "replace", fmt="json", options={**JSON_WRITE_OPTIONS, "compression": compression})
        counts.append((name, int(obs.get["rows"])))
    if spark is None:
        raise ValueError("no tables to land")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
