"""Property tests: Spark expressions against plain-Python statements of the same rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelmart.functions.delivery import days_from_hours, delivery_status, elapsed_hours
from parcelmart.functions.weight import billable_weight_band
from parcelmart.sources.tables import latest_per_key

BASE = dt.datetime(2018, 1, 20)
offsets = st.one_of(st.none(), st.integers(min_value=-40 * 86400, max_value=40 * 86400))


def whole(seconds: int, unit: int) -> int:
    q = abs(seconds) // unit
    return q if seconds >= 0 else -q


def status_rule(delivered, estimated):
    if delivered is None:
        return "not_delivered"
    if estimated is not None and delivered <= estimated:
        return "early" if whole(int((estimated - delivered).total_seconds()), 86400) >= 1 else "on_time"
    if estimated is None:
        return "late_8_plus_days"
    days = whole(int((delivered - estimated).total_seconds()), 86400)
    return "late_1_3_days" if days <= 3 else "late_4_7_days" if days <= 7 else "late_8_plus_days"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(offsets, offsets), min_size=1, max_size=40))
def test_status_and_delay_match_the_rule(spark, pairs):
    rows = [(i, None if d is None else BASE + dt.timedelta(seconds=d),
             None if e is None else BASE + dt.timedelta(seconds=e)) for i, (d, e) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, dlv timestamp_ntz, est timestamp_ntz")
    got = df.select("i", delivery_status("dlv", "est").alias("s"),
                    days_from_hours(elapsed_hours("est", "dlv")).alias("d")).orderBy("i").collect()
    for (i, dlv, est), r in zip(rows, got):
        assert r["s"] == status_rule(dlv, est), (dlv, est)
        if dlv is None or est is None:
            assert r["d"] is None
        else:
            assert r["d"] == whole(int((dlv - est).total_seconds()), 3600) / 24


def band_rule(w, ln, h, wd):
    if None in (w, ln, h, wd):
        return "5"
    bw = max(w, ln * h * wd / 5)
    for label, upper in (("1", 250), ("2", 1000), ("3", 5000), ("4", 15000)):
        if bw <= upper:
            return label
    return "5"


sizes = st.one_of(st.none(), st.floats(min_value=0, max_value=200, allow_nan=False))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(min_value=0, max_value=30000, allow_nan=False)),
                          sizes, sizes, sizes), min_size=1, max_size=30))
def test_weight_band_matches_the_rule(spark, products):
    rows = [(i, *p) for i, p in enumerate(products)]
    df = spark.createDataFrame(
        rows, "i int, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double")
    got = [r["b"][0] for r in df.select("i", billable_weight_band().alias("b")).orderBy("i").collect()]
    assert got == [band_rule(*p) for p in products]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 5), st.text("xyz", max_size=2)), max_size=40))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], [F.col("o")]).collect())
    best = {}
    for k, o, v in rows:
        if k not in best or (o, v) > best[k][1:]:
            best[k] = (k, o, v)
    assert got == sorted(best.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=30),
       st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.integers(-5, 5)),
       st.sampled_from(["max", "min"]))
def test_cursor_window_matches_brute_force(spark, values, last, end, direction):
    from parcelmart.sources.collections import cursor_range

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x int")
    got = sorted(r["i"] for r in cursor_range(df, "x", last, end, direction).collect())

    def keep(x):
        if last is None:
            return True
        if x is None:
            return False
        if direction == "max":
            return x >= last and (end is None or x < end)
        return x <= last and (end is None or x > end)

    assert got == [i for i, v in enumerate(values) if keep(v)]
