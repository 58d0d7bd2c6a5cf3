"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of `edges` (columns a, b): its smallest reachable node.

    Returns one row (node, component) per node. Two steps alternate until nothing
    changes: every node links its larger neighbours to its smallest neighbour, then
    itself and its smaller neighbours to the smallest of them. The number of rounds
    grows with the logarithm of the graph. Each step reduces neighbours with a partial
    minimum, so a node with very many neighbours is never gathered in one place.
    Edges with a null end are ignored; a node linked only to itself is its own component.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    loops = edges.where("a = b").select(F.col("a").alias("node"))
    links = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stage(links, "links")
    state = None
    while True:
        links = stage(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    # Every node is now linked straight to the smallest node of its component.
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = found.select(F.col("component").alias("node"), "component")
    alone = loops.select("node", F.col("node").alias("component"))
    return found.union(roots).union(alone).groupBy("node").agg(
        F.min("component").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(moved).distinct()
