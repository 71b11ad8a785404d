"""DuckDB statements of what the order document jobs return, over the raw tables as views."""

_DOC_DATE = """make_timestamp(CASE
        WHEN json_extract_string(doc, '$.{f}."$date"') LIKE '{{%'
            THEN json_extract_string(doc, '$.{f}."$date"."$numberLong"')::BIGINT * 1000
        ELSE epoch_us(json_extract_string(doc, '$.{f}."$date"')::TIMESTAMPTZ)
    END)"""


def _doc_date(field: str) -> str:
    return _DOC_DATE.format(f=field)


_DOCS = """
docs AS (
    SELECT json_extract_string(doc, '$._id."$oid"') AS _id,
           json_extract_string(doc, '$.order_id') AS order_id,
           json_extract_string(doc, '$.customer_id') AS customer_id,
           json_extract_string(doc, '$.order_status') AS order_status,
           """ + _doc_date("order_purchase_timestamp") + """ AS order_purchase_timestamp,
           """ + _doc_date("order_approved_at") + """ AS order_approved_at,
           """ + _doc_date("order_delivered_carrier_date") + """ AS order_delivered_carrier_date,
           """ + _doc_date("order_delivered_customer_date") + """ AS order_delivered_customer_date,
           """ + _doc_date("order_estimated_delivery_date") + """ AS order_estimated_delivery_date,
           make_timestamp(json_extract(doc, '$._landed."$timestamp".t')::BIGINT * 1000000) AS _landed,
           json_extract_string(doc, '$.note."$regularExpression".pattern') AS note
    FROM order_documents WHERE collection = 'orders'
)"""

_PAYMENTS = """CASE WHEN json_type(doc, '$.payments') = 'ARRAY' THEN list_transform(
        json_extract(doc, '$.payments[*]'),
        lambda p: {{{fields}}}) END"""

NORMALIZE_DOCUMENT_TYPES_SQL = "WITH " + _DOCS.replace(
    "AS note\n", "AS note,\n           " + _PAYMENTS.format(fields=(
        "'payment_sequential': json_extract_string(p, '$.payment_sequential.\"$numberInt\"')::INTEGER, "
        "'payment_type': json_extract_string(p, '$.payment_type'), "
        "'payment_installments': json_extract(p, '$.payment_installments')::BIGINT, "
        "'payment_value': json_extract_string(p, '$.payment_value.\"$numberDecimal\"')"
    )) + " AS payments\n") + """
SELECT _id, order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       payments, note, _landed
FROM docs"""

READ_WITH_SCHEMA_SQL = "WITH " + _DOCS.replace(
    "AS note\n", "AS note,\n           " + _PAYMENTS.format(fields=(
        "'payment_type': json_extract_string(p, '$.payment_type'), "
        "'payment_value': TRY_CAST(json_extract_string(p, '$.payment_value.\"$numberDecimal\"') AS DECIMAL(12,2))"
    )) + " AS payments\n") + """
SELECT _id, order_id, order_status, order_purchase_timestamp, order_delivered_customer_date, payments
FROM docs"""

# Raw orders from the documents, every column but the per-run load id (a test statement, not a whole job).
RAW_ORDERS_WITHOUT_LOAD_ID = "WITH " + _DOCS.replace(
    "AS note\n", "AS note,\n           " + _PAYMENTS.format(fields=(
        "'payment_sequential': json_extract_string(p, '$.payment_sequential.\"$numberInt\"')::INTEGER, "
        "'payment_type': json_extract_string(p, '$.payment_type'), "
        "'payment_installments': json_extract(p, '$.payment_installments')::INTEGER, "
        "'payment_value': TRY_CAST(json_extract_string(p, '$.payment_value.\"$numberDecimal\"') AS DECIMAL(12,2))"
    )) + " AS payments\n") + """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       _id, payments, _landed AS landed_at
FROM docs"""

READ_COLLECTION_SQL = "WITH " + _DOCS + """
SELECT _id, order_id, order_status, order_purchase_timestamp FROM docs
WHERE order_status = 'delivered'
ORDER BY order_purchase_timestamp ASC NULLS FIRST, _id LIMIT 100"""

FILTER_DOCUMENTS_SQL = "WITH " + _DOCS + """
SELECT _id, order_id, order_status, order_purchase_timestamp FROM docs
WHERE order_status IN ('shipped', 'canceled', 'unavailable')
  AND order_purchase_timestamp >= TIMESTAMP '2017-06-01 00:00:00'
  AND order_purchase_timestamp < TIMESTAMP '2018-01-01 00:00:00'"""

PROJECT_DOCUMENTS_SQL = "WITH " + _DOCS + """
SELECT _id, order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM docs"""

LIMIT_DOCUMENTS_SQL = "WITH " + _DOCS + """
SELECT _id, order_id, order_status, order_purchase_timestamp FROM docs
ORDER BY order_purchase_timestamp DESC NULLS LAST, _id LIMIT 250"""

CURSOR_RANGE_SQL = "WITH " + _DOCS + """
SELECT _id, order_id, order_status, order_purchase_timestamp FROM docs
WHERE order_purchase_timestamp > TIMESTAMP '2017-12-01 00:00:00'
  AND order_purchase_timestamp <= TIMESTAMP '2018-03-01 00:00:00'"""

CURSOR_ORDER_SQL = "WITH " + _DOCS + """
SELECT row_number() OVER (ORDER BY order_purchase_timestamp DESC, _id)::BIGINT AS position,
       _id, order_id, order_status, order_purchase_timestamp
FROM docs WHERE order_purchase_timestamp <= TIMESTAMP '2018-03-01 00:00:00'"""

# Join of every ``*_SQL`` constant to the job it states.
BY_QUERY = {
    name[: -len("_SQL")].lower(): sql for name, sql in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(sql, str)
}
