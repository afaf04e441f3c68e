"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import written


def _to_smallest(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them and the node.

    With ``only_smaller`` these are the neighbours below the node and the node
    itself, else the neighbours above it.
    """
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    both = down if only_smaller else down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = both.join(smallest, "u")
    if only_smaller:
        linked = linked.select("v", "m").union(smallest.select(F.col("u").alias("v"), "m"))
    else:
        linked = linked.where("v > u").select("v", "m")
    return linked.where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); a component is named by its smallest node.

    Alternates between linking larger and smaller neighbours to the smallest
    one, which turns any component into a star in a number of steps that grows
    with the logarithm of its size. Only the smallest neighbour of a node is
    ever gathered, never all of them. The smallest node of a component is not listed.
    """
    def mark(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = written(edges.where("a != b").select("a", "b").distinct(), "edges")
    before = mark(edges)
    while before[0]:
        edges = written(_to_smallest(_to_smallest(edges, False), True), "edges")
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
