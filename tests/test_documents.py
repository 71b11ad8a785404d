"""Extended JSON normalisation and the collection scan operators."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelmart.operators.ranking import with_position
from parcelmart.sources import collections as C
from parcelmart.sources.documents import (
    normalize_document_types,
    normalized_order_documents,
    parse_documents,
    read_with_schema,
)

WRAPPED = (
    '{"_id": {"$oid": "5f1d7f3b9c1e4a0001a1b2c3"}, "amount": {"$numberDecimal": "10.50"}, '
    '"at": {"$date": "2018-01-10T00:00:00Z"}, "seen": {"$timestamp": {"t": 1515542400, "i": 1}}, '
    '"rule": {"$regularExpression": {"pattern": "^late", "options": "i"}}, '
    '"blob": {"$binary": {"base64": "AQI=", "subType": "00"}}, "fn": {"$code": "x"}, '
    '"lines": [{"ref": {"$oid": "5f1d7f3b9c1e4a0001a1b2c4"}}]}'
)
WRAPPED_SHAPE = (
    "_id struct<`$oid`: string>, amount struct<`$numberDecimal`: string>, at struct<`$date`: string>, "
    "seen struct<`$timestamp`: struct<t: bigint, i: bigint>>, "
    "rule struct<`$regularExpression`: struct<pattern: string, options: string>>, "
    "blob struct<`$binary`: struct<base64: string, subType: string>>, fn struct<`$code`: string>, "
    "lines array<struct<ref: struct<`$oid`: string>>>"
)


def test_every_wrapper_at_any_depth(spark):
    docs = spark.createDataFrame([(WRAPPED,)], "doc string")
    row = normalize_document_types(parse_documents(docs, WRAPPED_SHAPE)).collect()[0]
    assert row["_id"] == "5f1d7f3b9c1e4a0001a1b2c3"
    assert row["lines"][0]["ref"] == "5f1d7f3b9c1e4a0001a1b2c4"
    assert row["amount"] == "10.50"
    assert row["at"] == dt.datetime(2018, 1, 10) and row["seen"] == dt.datetime(2018, 1, 10)
    assert row["rule"] == "^late" and bytes(row["blob"]) == b"\x01\x02" and row["fn"] == "x"


def _order_doc(oid, status, purchase, extra=""):
    date = (f'{{"$date": {{"$numberLong": "{purchase}"}}}}' if isinstance(purchase, int)
            else "null" if purchase is None else f'{{"$date": "{purchase}"}}')
    return (f'{{"_id": {{"$oid": "{oid}"}}, "order_id": "o-{oid}", "order_status": "{status}", '
            f'"order_purchase_timestamp": {date}{extra}}}',)


@pytest.fixture()
def docs(spark):
    rows = [
        _order_doc("a1", "delivered", "2018-01-10T00:00:00.000Z"),
        _order_doc("a2", "shipped", 1515542400000),  # 2018-01-10 as epoch milliseconds
        _order_doc("a3", "canceled", "2017-06-01T00:00:00.000Z"),
        _order_doc("a4", "delivered", None),
        _order_doc("a5", "shipped", "2018-01-01T00:00:00.000Z", ', "payments": [{"payment_value": {"$numberDecimal": "oops"}}]'),
        _order_doc("a5", "shipped", "2018-01-01T00:00:00.000Z", ', "payments": [{"payment_value": {"$numberDecimal": "oops"}}]'),
        ("not json",),
    ]
    return spark.createDataFrame(rows, "doc string")


def test_order_documents_dates_both_forms(spark, docs):
    got = {r["_id"]: r["order_purchase_timestamp"] for r in normalized_order_documents(docs).collect()}
    assert got["a1"] == got["a2"] == dt.datetime(2018, 1, 10)
    assert got["a4"] is None and got[None] is None


def test_read_with_schema_nulls_misfits(spark, docs):
    schema = "_id string, order_purchase_timestamp timestamp_ntz, payments array<struct<payment_value: decimal(12,2)>>, extra int"
    rows = {r["_id"]: r for r in read_with_schema(docs, schema).collect()}
    assert list(rows["a5"].asDict()) == ["_id", "order_purchase_timestamp", "payments", "extra"]
    assert rows["a5"]["payments"][0]["payment_value"] is None and rows["a5"]["extra"] is None


def test_read_with_schema_finds_fields_of_any_shape(spark):
    docs = spark.createDataFrame(
        [(WRAPPED,), ('{"_id": {"$oid": "b"}, "amount": "7.25", "at": {"$date": {"$numberLong": "1515542400000"}}, "rule": [1], '
                      '"lines": [{"ref": 5}, null], "seat": {"row": {"$numberInt": "3"}, "side": "left"}, "tags": {"a": 1}}',), ("{broken",), (None,)],
        "doc string",
    )
    schema = ("_id string, amount decimal(12,2), at timestamp_ntz, seen timestamp_ntz, rule string, blob binary, fn string, "
              "lines array<struct<ref: string>>, seat struct<row: int, side: string>, tags map<string, int>, payments array<struct<fee: int>>")
    got = read_with_schema(docs, schema)
    assert got.schema == spark.createDataFrame([], schema).schema
    first, second, *rest = [r.asDict(recursive=True) for r in got.collect()]
    day = dt.datetime(2018, 1, 10)
    assert first == {
        "_id": "5f1d7f3b9c1e4a0001a1b2c3", "amount": Decimal("10.50"), "at": day, "seen": day, "rule": "^late", "blob": b"\x01\x02",
        "fn": "x", "lines": [{"ref": "5f1d7f3b9c1e4a0001a1b2c4"}], "seat": None, "tags": None, "payments": None,
    }
    assert second == {
        "_id": "b", "amount": Decimal("7.25"), "at": day, "seen": None, "rule": None, "blob": None, "fn": None,
        "lines": [{"ref": "5"}, None], "seat": {"row": 3, "side": "left"}, "tags": {"a": 1}, "payments": None,
    }
    assert len(rest) == 2 and all(v is None for r in rest for v in r.values())


def test_filter_and_cursor_combine(spark, docs):
    norm = normalized_order_documents(docs)
    cur = C.Cursor("order_purchase_timestamp", dt.datetime(2017, 6, 1), dt.datetime(2018, 1, 10), "max")
    got = C.filter_documents(norm, F.col("order_status").isin("shipped", "canceled"), cur)
    assert sorted(r["_id"] for r in got.collect()) == ["a3", "a5", "a5"]
    # A predicate on the cursor field is combined, never replaces the window.
    got = C.filter_documents(norm, F.col("order_purchase_timestamp") > dt.datetime(2010, 1, 1), cur)
    assert sorted(r["_id"] for r in got.collect()) == ["a3", "a5", "a5"]


def test_cursor_windows(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 6)], "x int")
    assert [r.x for r in C.cursor_range(df, "x", 2, 4, "max").orderBy("x").collect()] == [2, 3]
    assert [r.x for r in C.cursor_range(df, "x", 4, 2, "min").orderBy("x").collect()] == [3, 4]
    assert C.cursor_range(df, "x", None).count() == 5
    assert C.cursor_range(df, "x", 0).count() == 5  # zero is a real bound, not "unset"
    assert C.cursor_range(df, "x", 0, direction="min").count() == 0


def test_cursor_order_directions():
    assert C.cursor_sort_direction("asc", "max") == "asc"
    assert C.cursor_sort_direction("desc", "min") == "asc"
    assert C.cursor_sort_direction("asc", "min") == "desc"
    assert C.cursor_sort_direction("desc", "max") == "desc"
    assert C.cursor_sort_direction(None, "max") is None


def test_projection_rules(spark, docs):
    norm = normalized_order_documents(docs)
    kept = C.project_documents(norm, exclude=["_id", "payments", "note"], incremental=True)
    assert "_id" in kept.columns and "payments" not in kept.columns
    assert "_id" not in C.project_documents(norm, exclude=["_id"]).columns
    assert C.project_documents(norm, include=["order_status"]).columns == ["_id", "order_status"]
    with pytest.raises(ValueError):
        C.project_documents(norm, include=["a"], exclude=["b"])


def test_limits(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "x int").orderBy("x")
    assert [C.limit_documents(df, n).count() for n in (0, None, -2, 3)] == [5, 5, 2, 3]


def test_positions_match_brute_force(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(200)] + [(None, "null-key")]
    df = spark.createDataFrame(rows, "t int, _id string").repartition(5)
    got = [(r["position"], r["_id"]) for r in with_position(df, C.sort_columns("t", "desc")).collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert got == [(i + 1, r[1]) for i, r in enumerate(expected)]


def test_read_collections_all_with_own_options(spark, scratch):
    from parcelmart.sources.csv_export import land_documents

    a = spark.createDataFrame([("x", 1), ("y", 2), ("z", 3)], "k string, v int")
    b = spark.createDataFrame([("p", 10.0)], "name string, w double")
    land_documents({"alpha": a, "beta": b}, scratch)
    opts = {"alpha": C.ScanOptions(predicate=F.col("v") >= 2, include=["k"], sort=[F.desc("v")], limit=1,
                                   schema="_id string, k string, v int")}
    got = C.read_collections(spark, scratch, None, opts)
    assert sorted(got) == ["alpha", "beta"]
    assert [tuple(r)[1:] for r in got["alpha"].collect()] == [("z",)]
    assert got["beta"].count() == 1 and "_id" in got["beta"].columns
