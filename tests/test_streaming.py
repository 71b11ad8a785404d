"""Continuous landing lands each document once across batches and restarts."""

import os

from parcelmart.streaming.order_landing import land_order_stream, read_landed_orders


def _doc(oid, landed):
    return ('{"_id": {"$oid": "%s"}, "order_id": "o-%s", "order_status": "delivered", '
            '"order_purchase_timestamp": {"$date": "2018-01-10T00:00:00.000Z"}, '
            '"_landed": {"$timestamp": {"t": %d, "i": 1}}}' % (oid, oid, landed))


def _drop(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, "." + name)
    with open(tmp, "w") as f:
        f.write("\n".join(lines) + "\n")
    os.rename(tmp, os.path.join(folder, name))


def test_stream_dedups_across_batches_and_restarts(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    _drop(src, "b1.txt", [_doc("a", 1), _doc("b", 2), _doc("a", 1)])
    land_order_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert read_landed_orders(spark, out).count() == 2
    _drop(src, "b2.txt", [_doc("b", 2), _doc("c", 3)])
    _drop(src, "b3.txt", [_doc("c", 3), _doc("d", 4)])
    land_order_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    land_order_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted(r["_id"] for r in read_landed_orders(spark, out).collect())
    assert got == ["a", "b", "c", "d"]


def test_stream_with_rocksdb_state(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    _drop(src, "b1.txt", [_doc("a", 1), _doc("a", 1), _doc("b", 2)])
    _drop(src, "b2.txt", [_doc("b", 2), _doc("c", 3)])
    land_order_stream(spark, src, out, ckpt, max_files_per_trigger=1, rocksdb_state=True).awaitTermination()
    assert sorted(r["_id"] for r in read_landed_orders(spark, out).collect()) == ["a", "b", "c"]
    assert os.path.isdir(os.path.join(ckpt, "state"))
