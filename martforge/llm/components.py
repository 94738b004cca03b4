"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest it knows. Edges turn
    into stars around the smallest nodes in a number of rounds that grows with
    the logarithm of the nodes. Loops and repeated edges are allowed.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(edges.where("a != b").select(high.alias("a"), low.alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _pointed(both, both.where("b > a"))
        edges = stored(_pointed(edges, edges).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _pointed(known: DataFrame, moved: DataFrame) -> DataFrame:
    """The edges ``moved`` (a, b) with b, and a itself, tied to the smallest node that a has in ``known``."""
    least = known.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = moved.join(least, "a")
    return (
        tied.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(least.select("a", F.col("m").alias("b")))
        .where("a != b")
    )
