"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import stored


def _to_least(pairs: DataFrame) -> DataFrame:
    """For every node `u` of the pairs (u, v), the least of itself and its neighbours, as `least`."""
    return pairs.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's greater neighbours below the least node it knows."""
    both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    return both.join(_to_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its lesser neighbours below the least of them. Takes edges with u > v."""
    met = edges.join(_to_least(edges), "u")
    return met.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the edges (a, b) with the least node of their component.

    Returns `node`, `label`, one row for each node that has an edge to another. Alternating star
    operations shorten every path to one hop in a number of steps that grows with the logarithm of
    the longest one; each step is a grouping and a join, and its table is written before the next.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        now = stored(_small_star(_large_star(now)), "stars")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
            )
        before = state
