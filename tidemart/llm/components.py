"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    roots = np.arange(len(linked))
    while True:
        new = np.minimum(roots, np.where(linked, roots[None, :], len(linked)).min(axis=1, initial=len(linked)))
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every node of ``edges`` (columns ``a``, ``b``).

    In each round every node joins the neighbour (or itself) with the lowest hash, and the edges are rewritten
    between the nodes that remain; their number falls by a constant factor whatever the shape of the graph.  Nodes
    are only ever reduced by partial aggregation, so one with many edges is no hot spot.  Each round is checkpointed.
    """
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.struct(F.xxhash64("n"), "n")
        pairs = both.select(F.col("a").alias("id"), F.explode(F.array("a", "b")).alias("n"))
        parents = pairs.groupBy("id").agg(F.min(order)["n"].alias("parent")).checkpoint()
        rounds.append(parents)
        left = parents.select(F.col("id").alias("a"), F.col("parent").alias("pa"))
        right = parents.select(F.col("id").alias("b"), F.col("parent").alias("pb"))
        edges = (edges.join(left, "a").join(right, "b").where("pa <> pb")
                 .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct().checkpoint())
    if not rounds:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:  # follow the parents from the last round back to the first
        later = found.select(F.col("id").alias("parent"), F.col("parent").alias("root"))
        found = (rounds.pop().join(later, "parent", "left")
                 .select("id", F.coalesce("root", "parent").alias("parent")).checkpoint())
    smallest = found.groupBy("parent").agg(F.min("id").alias("component")).checkpoint()
    return found.join(smallest, "parent").select("id", "component")
