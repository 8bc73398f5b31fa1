"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilkit.session import work_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared checkpoint folder from now on."""
    work_root(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, for edges (a, b).

    Alternates the two star operations of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014): each node's neighbours are linked to the
    smallest of them, first the larger neighbours, then the smaller ones. Edges
    never grow in number, and a number of rounds logarithmic in the length of
    the longest chain is enough. Nodes with a null are ignored.

    Returns:
        (node, component), without nodes that have no edge to another node.
    """
    edges = checkpointed(edges.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        # Order-free summary of the edge set; equal twice in a row means that nothing moved.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").bitwiseAND(2**31 - 1))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.join(least, "a").where("b > a and b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
