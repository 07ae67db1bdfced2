"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import stored


def _toward_minimum(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step.

    Both replace a node's edges by edges to its smallest neighbour.  The
    minimum is an aggregate, joined back to the edges, so a node with very
    many neighbours is combined before the shuffle and split in the join.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    return (large.join(low, "a").select(F.greatest("b", "low").alias("x"), "low")
            .unionByName(low.select(F.col("a").alias("x"), "low"))
            .where("x <> low").select(F.col("x").alias("a"), F.col("low").alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long) that is not itself
    the root, the root being the smallest node reachable.

    Rounds repeat until the edges no longer change; their number grows with
    the logarithm of the longest path.  Self-loops and nulls are ignored.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(edges)
    while before[0]:
        edges = stored(_toward_minimum(edges))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
