"""Every document job returns the rows its SQL states, on clean and on odd tables."""

import pytest

from parcelmart.plans import document_sql, jobs
from tests.helpers import assert_rows_match, data_dir, duck_rows

# Jobs whose row order is part of the result.
ORDERED = {
    "read_collection", "limit_documents", "cursor_order",
}


def job_for(name):
    return getattr(jobs, name + "_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(document_sql.BY_QUERY))
def test_job_matches_document_sql(spark, name, dataset):
    root = data_dir(dataset)
    df = job_for(name)(spark, root)
    actual = df.collect()
    cols, expected = duck_rows(document_sql.BY_QUERY[name], root)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_rows_match(actual, expected, ordered=name in ORDERED, label=f"{name}@{dataset}")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_documents_to_raw_orders(spark, dataset):
    root = data_dir(dataset)
    df = jobs.collections_to_raw_tables(spark, root)
    assert df.select("load_id").distinct().count() == 1
    actual = df.drop("load_id").collect()
    cols, expected = duck_rows(document_sql.RAW_ORDERS_WITHOUT_LOAD_ID, root)
    assert df.drop("load_id").columns == cols
    assert_rows_match(actual, expected, label=f"collections_to_raw_tables@{dataset}")
