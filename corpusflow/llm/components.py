"""Connected components of a graph given as an edge table, without a driver-side step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import stored


def _pointed(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: neighbours of a node are linked to the smallest among them and it.

    ``larger_only`` links the larger neighbours (large star), else the smaller ones and
    the node itself (small star).
    """
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    if larger_only:
        found = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        found = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return found.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)`` that is not its own smallest.

    ``component`` is the smallest id that can be reached.  Nodes left out are the smallest
    of their component or have no edge.  Large and small stars alternate until every node
    points straight at its component, which takes a number of steps that grows with the
    logarithm of the graph.
    """
    edges = stored(edges.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        targets = edges.select(F.col("b").alias("a")).distinct()
        twice = edges.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("a")
        if edges.join(targets, "a", "left_semi").isEmpty() and twice.isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges = stored(_pointed(_pointed(edges, True), False), "links")
