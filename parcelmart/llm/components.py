"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.texts import stored
from parcelmart.operators.joins import join_unique_sides


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (columns ``a``, ``b``; any order, repeats allowed).

    Returns ``node, root``, where ``root`` is the smallest node of the component. A node without
    edges is not in the result. Alternates two contractions until nothing changes: every larger
    neighbour of a node, then every smaller one, is hung onto the smallest node around it. Each
    keeps the number of edges or lowers it, and takes minima and joins only, so no neighbourhood
    is gathered in one task.
    """
    edges = _tidy(edges.select("a", "b"))
    edges = stored(edges, "components")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = stored(_hang_smaller(_hang_larger(edges)), "components")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.withColumn("root", F.col("node"))
    )


def _tidy(edges: DataFrame) -> DataFrame:
    """Edges from the larger node ``a`` to the smaller ``b``, each once, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # The smallest node of a component may have most of all edges.
    hung = join_unique_sides(both.where("b > a"), [least], "a", "inner")
    return _tidy(hung.select(F.col("b").alias("a"), F.col("m").alias("b")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _tidy(hung.unionByName(least.select("a", F.col("m").alias("b"))))


def _signature(edges: DataFrame):
    """Row count and an order-free checksum: equal only for equal edge sets (but for hash clashes)."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 7))")).first())
