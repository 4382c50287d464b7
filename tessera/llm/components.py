"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import written


def _toward_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of each node on the smallest of them and itself."""
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a")
    kept = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if both_ways else (
        moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b"))))
    return kept.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (a, b) can reach.

    Each round relinks neighbours to their smallest member, which at least halves the
    depth of what is left, until every node hangs on its component's smallest. Nodes
    that are their component's smallest aren't listed.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "edges")
    state = None
    while True:
        edges = written(_toward_smallest(_toward_smallest(edges, True), False), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
