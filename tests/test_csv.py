"""Reading the CSV export and landing it as raw tables and collections."""

import os

from parcelmart.sources.csv_export import read_csv_table
from parcelmart.sources.collections import read_collection_files
from parcelmart.sources.csv_export import land_documents, load_raw_tables, read_csv_tables
from parcelmart.sources.tables import current_snapshot, read_table

MANIFEST = {"customers": "customers.csv", "sellers": "sellers.csv", "products": "products.csv"}


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_quoted_text_prefixes_and_absent_files(spark, scratch):
    # Made-up customer rows for the test.
    _write(os.path.join(scratch, "customers.csv"),
           'customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n'
           'c1,u1,01310,"sao paulo, centro",SP\n'
           'c2,u2,02000,"line one\nline two ""quoted""",\n')
    _write(os.path.join(scratch, "sellers.csv"), "seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
    tables = read_csv_tables(spark, scratch, MANIFEST)
    assert set(tables) == {"customers", "sellers"}
    rows = {r["customer_id"]: r for r in tables["customers"].collect()}
    assert rows["c1"]["customer_zip_code_prefix"] == "01310"
    assert rows["c1"]["customer_city"] == "sao paulo, centro"
    assert rows["c2"]["customer_city"] == 'line one\nline two "quoted"'
    assert rows["c2"]["customer_state"] is None
    assert tables["sellers"].count() == 0


def test_load_replaces_tables_and_header_only_empties(spark, scratch):
    src, raw = os.path.join(scratch, "src"), os.path.join(scratch, "raw")
    os.makedirs(src)
    _write(os.path.join(src, "sellers.csv"),
           "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01000,x,SP\ns2,02000,y,RJ\n")
    first = {r["table_name"]: r["row_count"] for r in load_raw_tables(spark, src, raw, "1", MANIFEST).collect()}
    assert first == {"sellers": 2}
    assert read_table(spark, os.path.join(raw, "sellers")).columns[-1] == "_csv_load_id"
    _write(os.path.join(src, "sellers.csv"), "seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
    again = {r["table_name"]: r["row_count"] for r in load_raw_tables(spark, src, raw, "2", MANIFEST).collect()}
    assert again == {"sellers": 0}
    assert read_table(spark, os.path.join(raw, "sellers")).count() == 0


def test_products_typed_and_unparseable_is_null(spark, scratch):
    _write(os.path.join(scratch, "products.csv"),
           "product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,"
           "product_weight_g,product_length_cm,product_height_cm,product_width_cm\n"
           "p1,cama,10,100,1,250.5,1,2,3\np2,,abc,,,,,,\n")
    rows = {r["product_id"]: r for r in read_csv_tables(spark, scratch, MANIFEST)["products"].collect()}
    assert rows["p1"]["product_weight_g"] == 250.5 and rows["p1"]["product_name_lenght"] == 10
    assert rows["p2"]["product_name_lenght"] is None and rows["p2"]["product_category_name"] is None


def test_landing_documents(spark, scratch):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 2)], "k string, v int")
    root = os.path.join(scratch, "collections")
    counts = land_documents({"things": df}, root).collect()
    assert [(r["table_name"], r["row_count"]) for r in counts] == [("things", 3)]
    docs = read_collection_files(spark, root, "things", "_id string, k string, v int").collect()
    assert len({d["_id"] for d in docs}) == 3
    folder = current_snapshot(spark, os.path.join(root, "things")).removeprefix("file:")
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".json"))
    assert text.count('"v":null') == 2
    empty = spark.createDataFrame([], "k string, v int")
    assert land_documents({"things": empty}, root).collect()[0]["row_count"] == 0
    assert read_collection_files(spark, root, "things", "_id string, k string, v int").count() == 0


def test_csv_to_warehouse_needs_every_model_input(spark, scratch):
    import pytest

    from parcelmart.plans.elt import csv_to_warehouse

    src = os.path.join(scratch, "export")
    os.makedirs(src)
    _write(os.path.join(src, "sellers.csv"), "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01000,x,SP\n")
    with pytest.raises(FileNotFoundError, match="market_orders"):
        csv_to_warehouse(spark, src, os.path.join(scratch, "lake"))


def test_columns_are_found_by_header_name(spark, scratch):
    with open(f"{scratch}/sellers.csv", "w", encoding="utf-8") as file:
        file.write('city,seller_id,zip\n"  são paulo ",s1,01000\nrio,s2,x\n')
    df = read_csv_table(spark, f"{scratch}/sellers.csv", "seller_id string, zip int, state string, city string")
    assert [tuple(r) for r in df.collect()] == [("s1", 1000, None, "  são paulo "), ("s2", None, None, "rio")]


def test_compressed_documents_take_less_space_than_their_text(spark, scratch):
    rows = spark.range(3000).selectExpr("string(id) customer_id", "'sao paulo' customer_city", "'SP' customer_state")
    land_documents({"customers": rows}, scratch, compression="gzip")
    files = [os.path.join(folder, name) for folder, _, names in os.walk(scratch) for name in names if name.startswith("part-")]
    text = sum(len(r[0]) + 1 for r in spark.read.text(files).collect())
    assert text > 3000 * 60 and sum(map(os.path.getsize, files)) * 3 < text
    assert read_collection_files(spark, scratch, "customers", rows.schema).exceptAll(rows).isEmpty()
