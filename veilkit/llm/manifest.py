"""Merkle trees over the rows of a table, with a proof for every row.

Each tree takes the rows of one source in the order of their ids; the roots of
the sources are the leaves of one more tree. Three neighbouring nodes at a time
become their parent, and the last parent of a level may have fewer children.

Trees are built in tiers by many tasks. A builder takes an aligned block of
neighbouring nodes and appends every node to its log as soon as it is complete,
which is postorder. So the place of a node in the log follows from the sizes of
the subtrees before it, and the siblings that prove a row are read from there.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilkit.operators.components import checkpointed

ARITY = 3
BUILDER_LEVELS = 8  # a builder takes up to 3**8 = 6,561 neighbouring nodes, unless told otherwise
SELF = "*"  # place of a node itself among its siblings


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the tree that stands ``levels`` high over the leaves, in order of completion."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        runs[level].append(node)
        if level < levels and len(runs[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        complete(digest("".join(run)), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def log_position(level: int, index: int, leaves: int, levels: int) -> int:
    """Place in the log of the node ``index`` of a level, from the sizes of the subtrees complete by then."""
    end = min((index + 1) * ARITY**level, leaves)
    return (sum(-(-end // ARITY**k) for k in range(level + 1)) - 1
            + sum(index // ARITY**(k - level) for k in range(level + 1, levels + 1)))


def sibling_runs(log: list[str], leaves: int, levels: int) -> list[list[str]]:
    """For each leaf the runs that contain it and its ancestors, bottom up, with ``SELF`` in their place."""
    above: list[list[str]] = [[]]
    for level in reversed(range(levels)):
        count = -(-leaves // ARITY**level)
        nodes = [log[log_position(level, k, leaves, levels)] for k in range(count)]
        above = [["".join(SELF if j == k else nodes[j] for j in range(k - k % ARITY, min(k - k % ARITY + ARITY, count))),
                  *above[k // ARITY]] for k in range(count)]
    return above


class Forest(NamedTuple):
    """Nodes and logs of each tier of builders, and the root of each tree with the tier that made it."""

    builder_levels: int
    nodes: list[DataFrame]
    logs: list[DataFrame]
    roots: DataFrame


def ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, the place of a leaf in its ``tree`` from 0, and ``size``, the leaves of that tree.

    Rows are sorted by ranges, so a tree of any size is spread over many tasks.
    """
    placed = checkpointed(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                          .withColumn("_row", F.monotonically_increasing_id())
                          .withColumn("_part", F.shiftright("_row", 33)))
    stretch = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretch = stretch.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return (placed.join(F.broadcast(stretch) if _few(stretch) else stretch, ["tree", "_part"])
            .withColumn("rank", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift"))


def _few(stretches: DataFrame, limit: int = 100_000) -> bool:
    return stretches.limit(limit + 1).count() <= limit


def _levels(size: int, builder_levels: int) -> int:
    """How many levels a builder adds in a tree with ``size`` nodes left."""
    levels = 0
    while levels < builder_levels and ARITY**levels < size:
        levels += 1
    return levels


def _block(builder_levels: int) -> Column:
    return F.expr(f"rank div {ARITY**builder_levels}").alias("block")


def build(leaves: DataFrame, builder_levels: int = BUILDER_LEVELS) -> Forest:
    """Build all trees over (tree, rank, size, digest)."""

    def run_builder(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("rank")
        size = int(nodes["size"].iloc[0])
        log = append_log(nodes["digest"].tolist(), _levels(size, builder_levels))
        return pd.DataFrame({"tree": key[0], "block": key[1], "position": range(len(log)), "digest": log,
                             "size": -(-size // ARITY**builder_levels), "is_top": [False] * (len(log) - 1) + [True]})

    nodes, tiers, logs, roots = leaves, [], [], None
    while True:
        log = checkpointed(nodes.select("tree", "rank", "size", "digest").groupBy("tree", _block(builder_levels)).applyInPandas(
            run_builder, "tree string, block long, position long, digest string, size long, is_top boolean"))
        tiers.append(nodes)
        logs.append(log)
        tops = log.where("is_top").select("tree", F.col("block").alias("rank"), "size", "digest")
        done = tops.where("size <= 1").select("tree", F.lit(len(logs) - 1).alias("tier"), F.col("digest").alias("root"))
        roots = done if roots is None else roots.union(done)
        nodes = tops.where("size > 1")
        if nodes.isEmpty():
            return Forest(builder_levels, tiers, logs, roots)


def with_proofs(forest: Forest, above_roots: DataFrame) -> DataFrame:
    """The leaves with ``root``, the root of their tree, and ``runs``, see ``sibling_runs``.

    Args:
        above_roots: tree, tier, root and runs, those that continue above the root.
    """
    builder_levels = forest.builder_levels

    def extract(nodes: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
        nodes, segment = nodes.sort_values("rank"), segment.sort_values("position")
        above, log = segment.iloc[0], segment["digest"].tolist()[1:]
        runs = sibling_runs(log, len(nodes), _levels(int(nodes["size"].iloc[0]), builder_levels))
        top = list(above["runs"])
        return nodes.drop(columns="block").assign(root=above["root"], runs=[own + top for own in runs])

    found = None
    for tier in reversed(range(len(forest.logs))):
        nodes, log = forest.nodes[tier], forest.logs[tier]
        above = above_roots.where(F.col("tier") == tier).select("tree", F.lit(0).cast("long").alias("block"), "root", "runs")
        if found is not None:
            above = above.union(found.select("tree", F.col("rank").alias("block"), "root", "runs"))
        segment = log.select("tree", "block", "position", "digest", F.lit(None).cast("string").alias("root"),
                             F.lit(None).cast("array<string>").alias("runs")).union(
            above.select("tree", "block", F.lit(-1).cast("long"), F.lit(None).cast("string"), "root", "runs"))
        schema = T.StructType(nodes.schema.fields).add("root", "string").add("runs", T.ArrayType(T.StringType()))
        found = (nodes.withColumn("block", _block(builder_levels)).groupBy("tree", "block")
                 .cogroup(segment.groupBy("tree", "block")).applyInPandas(extract, schema))
    return found


def field(value: Column) -> Column:
    """A value with its length in front, so that neighbouring values can't be confused; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def folded(leaf: Column, runs: Column) -> Column:
    """The root that follows from a leaf and the runs around it and its ancestors."""
    return F.aggregate(runs, leaf, lambda node, run: F.sha2(F.replace(run, F.lit(SELF), node), 256))


def prove_rows(rows: DataFrame, source: Column, order: str, builder_levels: int = BUILDER_LEVELS) -> DataFrame:
    """Proofs for rows that have a ``leaf`` digest, against one root for all of them.

    Rows without a source form the first tree. Rows without an id come first in
    their tree, and rows with equal ids follow their digests, so the root does
    not depend on how the table is stored. An empty table gives no rows.

    Returns:
        The rows with ``subroot``, ``root`` and ``runs``: around the leaf and
        each of its ancestors, the digests of all children of their parent,
        bottom up, with ``SELF`` for the leaf or ancestor itself.
    """
    names = rows.columns
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"), F.struct(*names).alias("row"),
                         F.col(order).alias("_order"), F.col("leaf").alias("digest"))
    sources = build(ranked(leaves, "_order", "digest").drop("_order"), builder_levels)
    top = build(ranked(sources.roots.select(F.lit("").alias("tree"), F.col("tree").alias("of_tree"), "tier",
                                            F.col("root").alias("digest")), "of_tree"), builder_levels)
    ends = top.roots.withColumn("runs", F.array().cast("array<string>"))
    joined = checkpointed(with_proofs(top, ends).select(
        F.col("of_tree").alias("tree"), "tier", F.col("digest").alias("subroot"), F.col("root").alias("top_root"), "runs"))
    # both roots travel as one text: digests have 64 characters each
    above = joined.select("tree", "tier", F.concat("subroot", "top_root").alias("root"), "runs")
    return with_proofs(sources, above).select("row.*", F.substring("root", 1, 64).alias("subroot"),
                                              F.substring("root", 65, 64).alias("root"), "runs")
