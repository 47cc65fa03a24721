"""Connected components of a graph of links, wholly on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_triage.llm.staging import Workspace


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them; a minimum is taken before any join."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = edges.join(smallest, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            smallest.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def smallest_reachable(links: DataFrame, work: Workspace, name: str = "component") -> DataFrame:
    """Per linked node: ``node`` and ``component``, the smallest node that it reaches.

    ``links`` has columns a and b. Two steps alternate until nothing changes:
    larger neighbours, then smaller ones, are linked to the smallest neighbour.
    Each component ends as a star around its smallest node, after a number of
    rounds that grows with the logarithm of its size.
    """
    edges = work.store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        "u != v").distinct(), f"{name}-0")
    state, turn = None, 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _towards_smallest(_towards_smallest(both, True), False)
        turn += 1
        edges = work.store(edges, f"{name}-{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20)"))).first()
        work.drop(f"{name}-{turn - 1}")
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
