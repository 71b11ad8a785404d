"""The hot-key split join returns exactly what the plain join returns."""

from pyspark.sql import functions as F

from parcelmart.operators.joins import hot_keys, join_unique_sides


def _frames(spark):
    # One key holds half the rows (copies of one order); a NULL key and a key missing from a side too.
    big_rows = [("hot", i) for i in range(60)] + [(f"k{i}", i) for i in range(50)] + [(None, 0), ("nomatch", 1)]
    big = spark.createDataFrame(big_rows, "k string, v int")
    side_a = spark.createDataFrame([("hot", "A")] + [(f"k{i}", f"a{i}") for i in range(0, 50, 2)], "k string, a string")
    side_b = spark.createDataFrame([("hot", 9.5), ("k1", 1.5)], "k string, b double")
    return big, side_a, side_b


def test_hot_keys_are_bounded_and_exact(spark):
    big, _, _ = _frames(spark)
    assert [r["k"] for r in hot_keys(big, "k", 0.1).collect()] == ["hot"]
    assert hot_keys(big, "k", 1.0).count() == 0


def test_split_join_equals_plain_join(spark):
    big, side_a, side_b = _frames(spark)
    for how in ("left", "inner"):
        split = join_unique_sides(big, [side_a, side_b], "k", how, fraction=0.05)
        plain = join_unique_sides(big, [side_a, side_b], "k", how, fraction=None)
        assert split.columns == plain.columns
        assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_hot_rows_join_by_broadcast(spark):
    big, side_a, side_b = _frames(spark)
    out = join_unique_sides(big, [side_a, side_b], "k", "left", fraction=0.05)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2
    assert out.where(F.col("k") == "hot").count() == 60


def test_hot_keys_among_many(spark):
    rows = spark.range(200_000, numPartitions=16).selectExpr(
        "case when id % 3 = 0 then 'hot' when id % 500 = 1 then 'warm' when id % 7 = 0 then null else string(id) end k"
    )
    assert sorted(r["k"] for r in hot_keys(rows, "k", 0.001).collect()) == ["hot", "warm"]
    assert [r["k"] for r in hot_keys(rows, "k", 0.01).collect()] == ["hot"]
    assert hot_keys(rows.limit(0), "k").count() == 0


def test_looking_for_hot_keys_shuffles_no_key(spark):
    plan = spark.range(1000).selectExpr("string(id) k").freqItems(["k"], 0.001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "SinglePartition" in plan


def test_planning_the_fact_runs_no_job_unless_the_session_asks(spark):
    from parcelmart.operators.joins import DEFAULT_HOT_FRACTION, HOT_FRACTION_SETTING, session_hot_fraction
    from parcelmart.plans import models
    from parcelmart.sources.raw import read_raw_tables
    from tests.helpers import data_dir

    raw = read_raw_tables(spark, data_dir("sf0.001"))
    sc = spark.sparkContext
    sc.setJobGroup("fact-plan", "planning the fact")
    try:
        models.fact(raw)
        assert len(sc.statusTracker().getJobIdsForGroup("fact-plan")) == 0
        assert session_hot_fraction(spark) is None and session_hot_fraction(spark, DEFAULT_HOT_FRACTION) == DEFAULT_HOT_FRACTION
        spark.conf.set(HOT_FRACTION_SETTING, "0.01")
        models.fact(raw)
        assert len(sc.statusTracker().getJobIdsForGroup("fact-plan")) > 0
        spark.conf.set(HOT_FRACTION_SETTING, "0")
        assert session_hot_fraction(spark, DEFAULT_HOT_FRACTION) is None
    finally:
        spark.conf.unset(HOT_FRACTION_SETTING)
        sc.setLocalProperty("spark.jobGroup.id", None)
