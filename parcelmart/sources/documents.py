"""Documents exported from a document store as Extended JSON text.

Parsing uses a declared shape (``from_json``), so no pass over the data is
spent on schema inference. :func:`normalize_document_types` then walks that
shape on the driver, building one column expression per field, and turns the
type wrappers (``$oid``, ``$date``, ``$numberDecimal`` ...) into plain values
at any depth; the work itself runs in the JVM per row, inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
    _parse_datatype_string,
)

# Shape of an order document as exported in Extended JSON (wrappers as structs).
ORDER_DOCUMENT_SHAPE = (
    "_id struct<`$oid`: string>, "
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp struct<`$date`: string>, "
    "order_approved_at struct<`$date`: string>, "
    "order_delivered_carrier_date struct<`$date`: string>, "
    "order_delivered_customer_date struct<`$date`: string>, "
    "order_estimated_delivery_date struct<`$date`: string>, "
    "payments array<struct<"
    "payment_sequential: struct<`$numberInt`: string>, payment_type: string, "
    "payment_installments: bigint, payment_value: struct<`$numberDecimal`: string>>>, "
    "note struct<`$regularExpression`: struct<pattern: string, options: string>>, "
    "_landed struct<`$timestamp`: struct<t: bigint, i: bigint>>"
)

ORDER_FIELDS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
)

_TIMES = (DateType, TimestampType, TimestampNTZType)
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def as_struct_type(shape: StructType | str) -> StructType:
    return shape if isinstance(shape, StructType) else _parse_datatype_string(shape)


def read_documents(
    spark: SparkSession, path: str, text_col: str = "doc", collection: str | None = None
) -> DataFrame:
    """Document text from a Parquet export with a text column (and optionally a ``collection`` column)."""
    df = spark.read.parquet(path)
    if collection is not None:
        df = df.where(F.col("collection") == collection)
    return df.select(F.col(text_col).alias("doc"))


def parse_documents(docs: DataFrame, shape: StructType | str = ORDER_DOCUMENT_SHAPE, text_col: str = "doc") -> DataFrame:
    """One row per document line with the declared top-level fields; unknown fields are ignored,
    absent ones and malformed documents give NULL."""
    st = as_struct_type(shape)
    parsed = docs.select(F.from_json(F.col(text_col), st).alias("_d"))
    return parsed.select(*[F.col("_d").getField(f.name).alias(f.name) for f in st.fields])


def utc_ntz_from_micros(micros: Column) -> Column:
    """UTC wall-clock ``TIMESTAMP_NTZ`` for microseconds since the epoch (no session zone involved)."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def _date_micros(value: Column, dtype: DataType) -> Column:
    """Epoch microseconds of a ``$date`` payload: ISO text, ``{"$numberLong": ms}`` or a number."""
    if isinstance(dtype, StringType):
        long_ms = F.get_json_object(value, "$.$numberLong").try_cast("long")
        iso = F.unix_micros(F.try_to_timestamp(value))
        return F.when(F.ltrim(value).startswith("{"), long_ms * 1000).otherwise(iso)
    if isinstance(dtype, StructType):
        return value.getField("$numberLong").try_cast("long") * 1000
    return value.try_cast("long") * 1000


def _unwrap(col: Column, st: StructType) -> Column | None:
    """Plain value of a type wrapper, or None when ``st`` is not a wrapper."""
    names = st.fieldNames()
    if not names or not all(n.startswith("$") for n in names):
        return None
    types = {f.name: f.dataType for f in st.fields}
    if "$oid" in types:
        return col.getField("$oid")
    if "$date" in types:
        return utc_ntz_from_micros(_date_micros(col.getField("$date"), types["$date"]))
    if "$numberDecimal" in types:
        return col.getField("$numberDecimal").cast("string")
    if "$numberInt" in types:
        return col.getField("$numberInt").try_cast("int")
    if "$numberLong" in types:
        return col.getField("$numberLong").try_cast("long")
    if "$numberDouble" in types:
        return col.getField("$numberDouble").try_cast("double")
    if "$timestamp" in types:
        t = col.getField("$timestamp").getField("t").try_cast("long")
        return utc_ntz_from_micros(t * 1_000_000)
    if "$regularExpression" in types:
        return col.getField("$regularExpression").getField("pattern")
    if "$regex" in types:
        return col.getField("$regex")
    if "$binary" in types:
        payload = col.getField("$binary")
        if isinstance(types["$binary"], StructType):
            payload = payload.getField("base64")
        return F.unbase64(payload)
    if "$code" in types:
        return col.getField("$code")
    if "$symbol" in types:
        return col.getField("$symbol")
    return None


def normalize_value(col: Column, dtype: DataType) -> Column:
    """Column expression replacing every type wrapper inside ``col`` (of type ``dtype``)."""
    if isinstance(dtype, StructType):
        plain = _unwrap(col, dtype)
        if plain is not None:
            return plain
        rebuilt = F.struct(*[normalize_value(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(col.isNull(), F.lit(None)).otherwise(rebuilt)
    if isinstance(dtype, ArrayType):
        return F.transform(col, lambda x: normalize_value(x, dtype.elementType))
    if isinstance(dtype, MapType):
        return F.transform_values(col, lambda _, v: normalize_value(v, dtype.valueType))
    return col


def normalize_document_types(df: DataFrame) -> DataFrame:
    """Turn Extended JSON wrappers into plain values at any depth; other values are unchanged.

    ``$oid``, ``$code``, ``$symbol`` and ``$numberDecimal`` become text,
    ``$numberInt``/``$numberLong``/``$numberDouble`` numbers, ``$date`` and
    ``$timestamp`` UTC timestamps, ``$regularExpression`` its pattern and
    ``$binary`` its bytes. List order is kept.
    """
    return df.select(*[normalize_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


# Wrappers whose payload is the plain value.
_PAYLOADS = (
    "$oid", "$numberInt", "$numberLong", "$numberDouble", "$numberDecimal", "$code", "$symbol", "$regex",
    "$regularExpression.pattern",
)


def _variant_value(col: Column, target: DataType) -> Column:
    """``col``, a JSON value of unknown type, as ``target``: a wrapper gives its payload, any other
    object or list NULL."""
    at = lambda path, kind: F.try_variant_get(col, "$" + "".join(f"['{p}']" for p in path.split(".") if p), kind)
    seconds = at("$timestamp.t", "bigint")
    time = F.coalesce(
        utc_ntz_from_micros(_date_micros(at("$date", "string"), StringType())), utc_ntz_from_micros(seconds * 1_000_000)
    )
    octets = F.unbase64(F.coalesce(at("$binary.base64", "string"), at("$binary", "string")))
    nested = F.schema_of_variant(col).rlike("^(OBJECT|ARRAY)")
    plain = F.when(~nested, at("", "string"))
    text = F.coalesce(*[at(path, "string") for path in _PAYLOADS], plain)
    if isinstance(target, BinaryType):
        return F.coalesce(octets, text.cast(target))
    return F.coalesce(time.try_cast(target), text.try_cast(target)) if isinstance(target, _TIMES) else text.try_cast(target)


def shape_of(declared: DataType, known: DataType | None = None) -> DataType:
    """Shape to parse documents by so that every field of ``declared`` is read.

    Fields of ``known`` keep their type there; the values of others may have any JSON type.
    """
    if isinstance(declared, StructType) and (known is None or isinstance(known, StructType)):
        fields = {f.name: f.dataType for f in known.fields} if known else {}
        if any(name.startswith("$") for name in fields):
            return known
        fields |= {f.name: shape_of(f.dataType, fields.get(f.name)) for f in declared.fields}
        return StructType([StructField(name, kind) for name, kind in fields.items()])
    if isinstance(declared, ArrayType) and (known is None or isinstance(known, ArrayType)):
        return ArrayType(shape_of(declared.elementType, known.elementType if known else None))
    return known or (declared if isinstance(declared, MapType) else VariantType())


def conform_value(col: Column, source: DataType, target: DataType) -> Column:
    """Reshape ``col`` to ``target``: struct fields by name (missing ones NULL), lists element-wise,
    leaves by ``try_cast`` so a value that does not fit becomes NULL."""
    if isinstance(target, StructType):
        if not isinstance(source, StructType):
            return F.lit(None).cast(target)
        src = {f.name: f.dataType for f in source.fields}
        fields = [
            (conform_value(col.getField(f.name), src[f.name], f.dataType) if f.name in src
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(target, ArrayType):
        if not isinstance(source, ArrayType):
            return F.lit(None).cast(target)
        return F.transform(col, lambda x: conform_value(x, source.elementType, target.elementType))
    if isinstance(target, MapType) and source == target:
        return col
    if isinstance(source, (StructType, ArrayType, MapType)) or isinstance(target, MapType):
        return F.lit(None).cast(target)
    if isinstance(source, VariantType):
        return _variant_value(col, target)
    return col.try_cast(target)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Exactly the declared fields, typed; undeclared fields are dropped, absent ones NULL."""
    st = as_struct_type(schema)
    present = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        (conform_value(F.col(f"`{f.name}`"), present[f.name], f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in st.fields
    ])


def read_with_schema(docs: DataFrame, schema: StructType | str, shape: StructType | str = ORDER_DOCUMENT_SHAPE) -> DataFrame:
    """Parse, normalise and type documents by a declared schema that overrides any projection.

    ``shape`` says how known fields are stored; declared fields beyond it are found as well.
    """
    shape = shape_of(as_struct_type(schema), as_struct_type(shape))
    return conform_to_schema(normalize_document_types(parse_documents(docs, shape)), schema)


def normalized_order_documents(docs: DataFrame) -> DataFrame:
    """Order documents with every wrapper turned into a plain value (one row per line)."""
    return normalize_document_types(parse_documents(docs, ORDER_DOCUMENT_SHAPE))


# Typed raw orders built from the order documents.
RAW_ORDER_PAYMENTS = StructType([
    StructField("payment_sequential", IntegerType()),
    StructField("payment_type", StringType()),
    StructField("payment_installments", IntegerType()),
    StructField("payment_value", DecimalType(12, 2)),
])


def raw_orders_from_documents(docs: DataFrame, load_id: str) -> DataFrame:
    """Raw orders table rows: order fields, ``_id``, typed payments, ``landed_at`` and ``load_id``."""
    norm = normalized_order_documents(docs)
    payments_type = norm.schema["payments"].dataType
    return norm.select(
        *ORDER_FIELDS,
        "_id",
        conform_value(F.col("payments"), payments_type, ArrayType(RAW_ORDER_PAYMENTS)).alias("payments"),
        F.col("_landed").alias("landed_at"),
        F.lit(load_id).alias("load_id"),
    )
