"""Connected components of a link table, by repeated joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    The component is the smallest node reached. In each step every node hands the smallest
    neighbour it knows to its larger ones, then all others to its smaller ones, until the
    links form stars around each component's smallest node. This takes a number of steps that
    grows with the logarithm of the longest chain. The links are checkpointed after each step,
    so a lost executor costs one step at most. Lowest neighbours are grouped by a struct: the joins
    then read both sides from a shuffle, and a node with very many links can be split.
    """
    node = F.struct("a").alias("g")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(node).agg(F.min("b").alias("b")).select("g.a", F.least("b", "g.a").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy(node).agg(F.min("b").alias("low")).select("g.a", "low")
        small = large.join(lowest, "a")
        edges = (
            small.select("a", F.col("low").alias("b"))
            .union(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct().checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    centres = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        centres.select("node", F.col("node").alias("component"))
    )
