"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the least one among them and the node itself.

    With ``larger_only`` these are the neighbours above the node, seen from both ends of each
    edge; without it, the node and the neighbours below it.  Either way nodes stay connected.
    """
    both = edges
    if larger_only:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    tied = both.join(least, "node")
    if larger_only:
        tied = tied.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        tied = tied.select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
    return tied.where("node > root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; ``root`` is the least node of its component.

    Two steps alternate until nothing changes: tie larger neighbours to the least one, then tie
    smaller ones to it.  Each round is a grouped minimum and a join over the edges alone, and it
    shortens paths by half or more, so a few rounds do.  Nodes without an edge to another node
    are not listed; null nodes have no edges.
    """
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct()
    edges = stored(edges, "component-edges")
    before, now = None, _state(edges)
    while now != before:
        edges = stored(_towards_least(_towards_least(edges, True), False), "component-edges")
        before, now = now, _state(edges)
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.union(roots)
