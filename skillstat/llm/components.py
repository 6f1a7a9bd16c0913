"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def connected_components(links: DataFrame, run: str) -> DataFrame:
    """Return (node, root): every node of ``links`` (a, b) with the smallest node it can reach.

    Alternates two local steps until nothing changes: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones.
    Each step is one aggregation and one join, so a node with very many links
    is pre-aggregated and its rows can be split.  The links of every round are
    written below ``run``.
    """
    edges = saved(_ordered(links), f"{run}/links-0")
    state = _state(edges)
    rounds = 0
    while True:
        rounds += 1
        edges = saved(_small_star(_large_star(edges)), f"{run}/links-{rounds}")
        after = _state(edges)
        if after == state:
            break
        state = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(roots.select("node", F.col("node").alias("root"))))


def _ordered(links: DataFrame) -> DataFrame:
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Order-free checksum of a set of links."""
    row = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
    return tuple(row)
