"""Data checks find exactly the failing rows."""

from parcelmart.operators import quality


def test_not_null_and_unique(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    assert quality.check_not_null(df, "k").count() == 2
    dup = quality.check_unique(df, "k").collect()
    assert [(r["k"], r["n_records"]) for r in dup] == [("a", 2)]


def test_relationships(spark):
    child = spark.createDataFrame([("a",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r["k"] for r in quality.check_relationships(child, "k", parent, "k").collect()] == ["z"]


def test_accepted_values_exact(spark):
    df = spark.createDataFrame([("early",), ("Early",), (" early",), (None,), ("early",)], "s string")
    got = {r["s"]: r["n_records"] for r in quality.check_accepted_values(df, "s", ["early"]).collect()}
    assert got == {"Early": 1, " early": 1}


def test_report_counts_and_null_profile(spark):
    tables = {
        "t": spark.createDataFrame([("a", 1.0), ("a", None), (None, 2.0)], "k string, v double"),
        "p": spark.createDataFrame([("b",)], "k string"),
    }
    checks = [quality.Check("t", "k", "unique"), quality.Check("t", "k", "not_null"),
              quality.Check("t", "k", "relationships", "p", "k"),
              quality.Check("t", "k", "accepted_values", values=("a",))]
    got = [(r["test"], r["failures"], r["passed"]) for r in quality.quality_report(tables, checks).collect()]
    assert got == [("unique", 1, False), ("not_null", 1, False), ("relationships", 2, False), ("accepted_values", 0, True)]
    prof = {r["metric"]: (r["count"], r["pct_of_total"])
            for r in quality.null_profile(tables["t"], [("null_k", "k"), ("null_v", "v")]).collect()}
    assert prof == {"total_rows": (3, 100.0), "null_k": (1, 33.3), "null_v": (1, 33.3)}


def test_null_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "k string")
    prof = {r["metric"]: (r["count"], r["pct_of_total"]) for r in quality.null_profile(df, [("null_k", "k")]).collect()}
    assert prof == {"total_rows": (0, None), "null_k": (0, None)}


def test_one_pass_column_checks_match_single_checks(spark):
    child = spark.createDataFrame([("a",), ("a",), ("z",), (None,), ("b",), ("B",)], "k string")
    parent = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    tables = {"c": child, "p": parent}
    checks = [quality.Check("c", "k", "unique"), quality.Check("c", "k", "not_null"),
              quality.Check("c", "k", "relationships", "p", "k"),
              quality.Check("c", "k", "accepted_values", values=("a", "b"))]
    together = quality.count_column_failures(checks, tables)
    alone = {c: quality.count_failures(c, tables) for c in checks}
    assert together == alone == dict(zip(checks, [1, 1, 2, 2]))
    assert quality.group_by_column(checks + [quality.Check("p", "k", "unique")])[1] == [quality.Check("p", "k", "unique")]
