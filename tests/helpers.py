"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "market_orders", "order_items", "order_reviews", "order_payments", "customers", "sellers",
    "products", "product_category_name_translation", "geolocation", "order_documents",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        # A struct: compared field by field in declaration order, like a Spark Row.
        return ("l", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (bytes, bytearray)):
        return ("v", bytes(v))
    return ("v", v)


def _key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "f":
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        fa, fb = float(va), float(vb)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-12)
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_close(x, y) for x, y in zip(va, vb))
    if ka == "d" or kb == "d":
        return decimal.Decimal(str(va)) == decimal.Decimal(str(vb))
    return va == vb


def assert_rows_match(actual: list, expected: list, ordered: bool = False, label: str = "") -> None:
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"{label}: row {i} width {len(ra)} != {len(re)}"
        for j, (x, y) in enumerate(zip(ra, re)):
            assert _close(x, y), f"{label}: row {i} col {j}: {x!r} != {y!r}\n  spark={ra}\n  duck={re}"
