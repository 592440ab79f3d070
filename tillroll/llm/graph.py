"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash sum, equal when two rounds gave the same edges."""
    h = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("u"), F.sum(h)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of an edge table (u, v) with the smallest node it can reach.

    Alternates two steps until the edges no longer change: every node hangs its
    larger neighbours on its smallest neighbour, then its smaller ones.  That takes
    a number of rounds logarithmic in the longest path, and no step holds a
    node's neighbours together.  Each round is checkpointed to the shared folder.

    Returns (node, component) for the nodes that occur in edges; edges from a
    node to itself or with a null end count for nothing.
    """
    edges = (edges.where(F.col("u") != F.col("v"))
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v")))
                 .where("u != v").distinct().checkpoint())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
