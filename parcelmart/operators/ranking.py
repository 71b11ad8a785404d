"""Order statistics that need no task to hold a whole table or group: numbering and medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.session import checkpoint_folder


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds ``name`` = 1..n in ``order`` without a global window.

    Rows are range-sorted, tagged with their partition and in-partition
    sequence, and checkpointed (so the tags are computed once); per-partition
    counts (one row per partition) give each partition's offset.
    """
    checkpoint_folder(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    # One row per partition: a running total over the partition ids.
    offsets = sizes.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce("_before", F.lit(0)) + (F.col("_seq") - F.col("_first")) + 1)
        .drop("_part", "_seq", "_first", "_before")
        .sortWithinPartitions(name)  # the partitions themselves are in order already
    )


def medians(df: DataFrame, key: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``key``; the mean of the two middle values for an even number.

    NULL values don't count; a key that has no others is left out. Values are counted and sorted by range,
    so a key with many of them lies in several partitions. The counts of its parts tell which of them
    hold its middle, and only those are looked into.
    """
    checkpoint_folder(df.sparkSession)
    counted = df.where(F.col(value).isNotNull()).groupBy(*key, value).agg(F.count(F.lit(1)).alias("_n"))
    # Checkpointed, so that both uses see the same partitions.
    dealt = counted.repartitionByRange(*key, value).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    # One row per key, and one more for each border between partitions.
    parts = dealt.groupBy(*key, "_part").agg(F.sum("_n").alias("_in_part"))
    whole = Window.partitionBy(*key)
    before = F.coalesce(F.sum("_in_part").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = parts.select(*key, "_part", "_in_part", before.alias("_before"), F.sum("_in_part").over(whole).alias("_all"))
    lower, upper = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = placed.where((F.col("_before") < upper) & (F.col("_before") + F.col("_in_part") >= lower)).drop("_in_part")
    up_to = F.col("_before") + F.sum("_n").over(Window.partitionBy(*key, "_part").orderBy(value))
    ranked = dealt.join(middle, [*key, "_part"]).withColumn("_up_to", up_to)
    holds = lambda rank: F.max(F.when((F.col("_up_to") - F.col("_n") < rank) & (F.col("_up_to") >= rank), F.col(value)))
    return ranked.groupBy(*key).agg(((holds(lower) + holds(upper)) / 2).alias(name))
