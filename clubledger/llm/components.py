"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; components are named by one of their nodes.

    Randomised contraction (Bögeholz, Brand and Todor, 2020): each round ranks
    all nodes in a new random order, merges every node into the first of its
    neighbourhood and keeps the links between merged nodes. A constant share of
    the nodes goes in each round, so rounds grow with the logarithm of the
    graph and long chains cost no more than stars. The minimum per node is
    combined before the shuffle, so a node with very many links is no burden.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = written(links, "links")
    merges = []
    while not links.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(F.lit(len(merges)), node).alias("rank"), F.col(node).alias("node"))
        sides = links.select("a", "b").union(links.select("b", "a"))
        first = sides.groupBy("a").agg(F.min(rank("b")).alias("near"))
        merge = written(first.select(F.col("a").alias("node"), F.least("near", rank("a"))["node"].alias("into")), "merges")
        to_a, to_b = (merge.select(F.col("node").alias(side), F.col("into").alias(f"to_{side}")) for side in "ab")
        moved = links.join(to_a, "a").join(to_b, "b").where("to_a <> to_b")
        links = written(
            moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        merges.append(merge)
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges.pop().withColumnRenamed("into", "component")
    while merges:
        later = found.withColumnRenamed("node", "into")
        found = merges.pop().join(later, "into", "left").select(
            "node", F.coalesce("component", "into").alias("component"))
    return found
