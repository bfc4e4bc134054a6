"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import written


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Hang the larger (or, if ``small``, the smaller) neighbours of each node on its smallest neighbour."""
    both = edges.select("a", "b") if small else edges.select("a", "b").union(edges.select("b", "a"))
    # For each node "a", its neighbours "b"; in a small star only the smaller ones.
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(least, "a")
    moved = joined.select("b", "low") if small else joined.where("b > a").select("b", "low")
    if small:
        moved = moved.union(least.select("a", "low"))
    return moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b), a component named by its smallest node.

    Alternates large-star and small-star steps until every node hangs on its component's smallest.
    Minima are aggregated before they are joined back, so a node with very many neighbours is split
    like any skewed join. Edges go to the shared folder after each pass.
    """
    size = (F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "edges")
    before, now = None, edges.agg(*size).first()
    while now != before:
        edges = written(_star(_star(edges, small=False), small=True), "edges")
        before, now = now, edges.agg(*size).first()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
