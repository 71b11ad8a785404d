"""Half of all rows hold one text or one short payload: no task may get most of them. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from parcelmart.llm.near_duplicates import near_duplicate_groups
from parcelmart.llm.secret_scan import scan_versions
from parcelmart.llm.warc import with_revisits

ROWS = 4000


@pytest.fixture()
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _largest_share(df):
    sizes = df.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in sizes) == ROWS
    return max(r[1] for r in sizes) / ROWS


def _texts(spark, common):
    own = F.concat(F.lit("text number "), F.col("id"), F.lit(" x" * 600))
    return spark.range(0, ROWS, 1, 16).select("id", F.when(F.col("id") % 2 == 0, F.lit(common)).otherwise(own).alias("text"))


def test_pages_with_one_payload(spark, fixed_partitions):
    for common, refers_to in (("y" * 2000, ROWS - 2), ("short", None)):
        found = with_revisits(_texts(spark, common), "id", "text")
        assert _largest_share(found) < 0.2
        groups = found.where("id % 2 = 0").groupBy("refers_to").count().collect()
        assert {r[0]: r[1] for r in groups} == ({refers_to: ROWS // 2 - 1, None: 1} if refers_to else {None: ROWS // 2})


def test_versions_with_one_text(spark, scratch, fixed_partitions):
    versions = _texts(spark, "password = hunter2hunter2")
    for _ in range(2):
        found = scan_versions(versions, "text", f"{scratch}/ledger")
        assert _largest_share(found) < 0.2
        assert found.where(F.size("findings") == 1).count() == ROWS // 2


def test_documents_with_one_text(spark, fixed_partitions):
    found = near_duplicate_groups(_texts(spark, "one two three four"), "id", "text")
    assert _largest_share(found) < 0.2
    assert found.where("component_id = 0").count() >= ROWS // 2
