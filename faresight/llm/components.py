"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm._tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (``a``, ``b``, both long).

    Returns ``node`` and ``component``, the component's least node.  Each round
    ties all greater neighbours of a node to the least one it knows, then all
    lesser ones (large-star and small-star), so the number of rounds grows with
    the logarithm of the graph's size and no round makes more edges than there
    were.  Edges from a node to itself and repeated edges are allowed.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "component-edges")
    before = None
    while before != (now := _state(edges)):
        before = now
        edges = stored(_small_star(_large_star(edges)), "component-edges")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
