"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that isn't itself the root; root is the component's smallest node.

    `links` has columns `a` and `b`. Alternates two steps until nothing changes: every
    node hands its larger neighbours to its smallest one, then its smaller ones. Both
    are a pre-aggregated minimum and a join, so a node with very many links is no
    bottleneck. The number of steps grows with the logarithm of the longest path.
    """
    edges = saved(_oriented(links), "links")
    state = _state(edges)
    while state[0]:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = _oriented(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(_oriented(least.select("a", F.col("m").alias("b")).union(moved)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _oriented(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the links, to tell whether a step changed anything."""
    mark = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mark)).first())
