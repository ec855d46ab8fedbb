"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.plans.lineage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (a long, b long) with the smallest node it can reach.

    Returns (node, component); nodes without a link to another node are absent.  Each step re-hangs
    neighbours on smaller nodes, first below a node, then above it, until every node hangs on its
    smallest reachable node.  The number of steps grows with the logarithm of the longest chain.
    Neighbour lists are never gathered: a step is a minimum per node and an equality join, so Spark can
    split a node with very many links.  The joins are merge joins, as written links take far less room than in memory and a
    broadcast would gather them on the driver.  Every step's links are written to the checkpoint folder.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = materialize(_hang_higher(_hang_lower(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.sum(mixed.cast("decimal(20,0)"))).first())


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to the node's smallest neighbour."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(low.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def _hang_higher(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    higher = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return higher.join(low.hint("merge"), "u").select(F.col("w").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
