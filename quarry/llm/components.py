"""Connected components of a graph whose edges are rows, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b) that isn't the least of its component.

    Each step points the neighbours of a node at the least of them. A step only needs a minimum per
    node, which is combined before the shuffle, and a join on the node, whose skewed partitions Spark
    splits. So a node with very many neighbours is no burden for one task. The number of steps grows
    with the logarithm of the component's size.
    """
    current = scratch.keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(current):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = scratch.keep(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        outer = scratch.keep(outward)
        scratch.drop(least, current)
        lowest = scratch.keep(outer.groupBy("a").agg(F.min("b").alias("low")))
        inward = outer.join(lowest, "a").select("a", "b", "low")
        inward = inward.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        current = scratch.keep(inward.where("a <> b").distinct())
        scratch.drop(lowest, outer)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node points at one other (a at b) that points nowhere itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("met"))
    ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("met")))
    return ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("met").alias("met")).where("points + met > 1").isEmpty()
