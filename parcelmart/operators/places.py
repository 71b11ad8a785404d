"""Where customers and sellers are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.operators.ranking import medians


def geolocation_coverage(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Share of zip prefixes that have a geolocation point, per party overall and per state.

    Prefixes are compared as text. One used in two states counts in both, but once overall; a NULL
    state is a group of its own. A party without rows still has its overall row.
    """
    points = geolocation.select(F.col("geolocation_zip_code_prefix").alias("prefix")).distinct().withColumn("located", F.col("prefix"))
    parts = []
    for party, table in (("customer", customers), ("seller", sellers)):
        used = table.select(F.col(f"{party}_state").alias("state"), F.col(f"{party}_zip_code_prefix").alias("prefix"))
        found = used.distinct().join(points, "prefix", "left")
        counts = [F.count_distinct("prefix").alias("prefix_count"), F.count_distinct("located").alias("located_count")]
        overall = found.agg(*counts).withColumns({"level": F.lit("all"), "state": F.lit(None).cast("string")})
        per_state = found.groupBy("state").agg(*counts).withColumn("level", F.lit("state"))
        parts.append(overall.unionByName(per_state).withColumn("party", F.lit(party)))
    return reduce(DataFrame.unionByName, parts).select(
        "party", "level", "state", "prefix_count", "located_count",
        F.try_divide(F.col("located_count").cast("double"), F.col("prefix_count").cast("double")).alias("located_share"),
    )


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: the medians of its distinct points, which repeated and stray ones don't move.

    ``point_count`` is the number of distinct points. State and city are those given for most of them,
    ties to the alphabetically first. Points without a coordinate don't count.
    """
    prefix, point = "geolocation_zip_code_prefix", ["geolocation_lat", "geolocation_lng"]
    given = geolocation.select(prefix, *point, "geolocation_state", "geolocation_city").dropna(subset=point).distinct()
    points = given.select(prefix, *point).distinct()
    axes = points.unpivot([prefix], point, "axis", "degrees")
    of = lambda axis: F.max(F.when(F.col("axis") == axis, F.col("middle")))
    found = medians(axes, [prefix, "axis"], "degrees", "middle").groupBy(prefix).agg(of(point[0]).alias("latitude"), of(point[1]).alias("longitude"))
    found = found.join(points.groupBy(prefix).agg(F.count(F.lit(1)).alias("point_count")), prefix)
    for named in ("geolocation_state", "geolocation_city"):
        times = given.select(prefix, *point, named).distinct().groupBy(prefix, named).agg(F.count(F.lit(1)).alias("_n"))
        most = F.min(F.when(F.col(named).isNotNull(), F.struct(-F.col("_n"), F.col(named).alias("name"))))
        found = found.join(times.groupBy(prefix).agg(most["name"].alias(named)), prefix)
    return found.select(prefix, "latitude", "longitude", "point_count", "geolocation_state", "geolocation_city")
