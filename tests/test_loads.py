"""Table writes, upserts and incremental loads."""

import datetime as dt
import os
from parcelmart.sources.tables import current_snapshot, read_table, write_table

ROWS = "_id string, k string, v long, t timestamp_ntz, _load_id string"


def _df(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def test_replace_append_merge(spark, scratch):
    path = os.path.join(scratch, "t")
    write_table(_df(spark, [("1", "a", 1, None, "1"), ("2", "b", 1, None, "1")]), path, "replace")
    write_table(_df(spark, [("3", "c", 1, None, "2")]), path, "append")
    assert read_table(spark, path).count() == 3
    write_table(_df(spark, [("4", "a", 9, None, "3"), ("5", "d", 9, None, "3")]), path, "merge", key=["k"])
    got = {r["k"]: r["v"] for r in read_table(spark, path).collect()}
    assert got == {"a": 9, "b": 1, "c": 1, "d": 9}
    write_table(_df(spark, [("6", "z", 0, None, "4")]), path, "replace")
    assert [r["k"] for r in read_table(spark, path).collect()] == ["z"]


def test_uncommitted_snapshot_is_ignored(spark, scratch):
    path = os.path.join(scratch, "t")
    write_table(_df(spark, [("1", "a", 1, None, "1")]), path, "replace")
    # A later snapshot folder without a commit marker, as a stopped run would leave.
    os.makedirs(os.path.join(path, "v00000002"))
    assert current_snapshot(spark, path).endswith("v00000001")
    assert read_table(spark, path).count() == 1


def test_partitioned_sorted_write_reads_back(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = [(str(i), "k" + str(i % 3), i, None, str(i % 2)) for i in range(20)]
    snap = write_table(_df(spark, rows), path, "replace", partition_by=["_load_id"], sort_within=["v"])
    entries = [e for e in os.listdir(snap.removeprefix("file:")) if not e.startswith(".")]
    assert sorted(entries) == ["_SUCCESS", "_load_id=0", "_load_id=1"]
    back = read_table(spark, path)
    assert back.count() == 20 and back.where("_load_id = '1'").count() == 10
