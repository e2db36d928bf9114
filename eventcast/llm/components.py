"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each vertex of ``edges`` (``a``, ``b``) the smallest vertex it is connected with.

    Returns ``vertex`` and ``root``, without rows for vertices that have no edge. Rounds of
    star contraction hang every vertex and its neighbours on the smallest of them, first
    towards larger and then towards smaller vertices, until nothing changes. Their number grows
    with the logarithm of the component's size, not with the length of its chains, and no round
    holds more edges than the graph had. Each round is checkpointed, so a lost executor costs
    one round.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, both).where("b < a").distinct().checkpoint()
        edges = _hang(edges, edges).where("b < a").distinct().checkpoint()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))


def _hang(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link each vertex, and its neighbours ``b``, to the smallest of them all."""
    least = neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = edges.join(least, "a")
    return (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))))


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
