"""Resharding that moves as few bytes as possible.

Documents lie in old shards of uneven size and shall lie in new shards of equal
size. Every old shard is divided into blocks of documents. A minimum-cost flow
from the old sizes to the new capacities says how many bytes go where, with no
cost for bytes that stay; whole blocks carry them out. Only shards that give or
take blocks are written again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from veilkit.operators.components import checkpointed


def min_cost_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Cheapest amounts to send from each source to each sink; supplies and capacities have one sum.

    Sends along the cheapest path of the residual graph until all is placed.
    Paths may take back earlier amounts, so the result is optimal.
    """
    flow = np.zeros(cost.shape, np.int64)
    supply, capacity = supply.astype(np.int64).copy(), capacity.astype(np.int64).copy()
    while supply.any():
        to_source = np.where(supply > 0, 0.0, np.inf)
        to_sink = np.full(len(capacity), np.inf)
        from_source, from_sink = np.zeros(len(capacity), int), np.full(len(supply), -1)
        while True:
            onward = to_source[:, None] + cost
            best = onward.argmin(axis=0)
            better = onward.min(axis=0) < to_sink - 1e-9
            to_sink, from_source = np.where(better, onward.min(axis=0), to_sink), np.where(better, best, from_source)
            back = np.where(flow > 0, to_sink[None, :] - cost, np.inf)
            best = back.argmin(axis=1)
            worse = back.min(axis=1) < to_source - 1e-9
            to_source, from_sink = np.where(worse, back.min(axis=1), to_source), np.where(worse, best, from_sink)
            if not worse.any():
                break
        sink = int(np.where(capacity > 0, to_sink, np.inf).argmin())
        path, amount, at = [], int(capacity[sink]), sink
        while True:
            source = int(from_source[at])
            path.append((source, at, 1))
            if from_sink[source] < 0:
                break
            at = int(from_sink[source])
            amount = min(amount, int(flow[source, at]))
            path.append((source, at, -1))
        amount = min(amount, int(supply[source]))
        for a, b, sign in path:
            flow[a, b] += sign * amount
        supply[source] -= amount
        capacity[sink] -= amount
    return flow


@dataclass(frozen=True)
class Block:
    old: str
    block: int
    size: int
    rows: int


def plan_transfers(blocks: list[Block], shards: int) -> tuple[dict[tuple[str, int], int], list[str]]:
    """The new shard of each block, and the old shards that the first new ones continue.

    The largest old shards become the new shards, in order of their names;
    what stays in them costs nothing, and every other byte costs the same.
    """
    sizes: dict[str, int] = {}
    for b in blocks:
        sizes[b.old] = sizes.get(b.old, 0) + b.size
    homes = sorted(sorted(sizes, key=lambda name: (-sizes[name], name))[:shards])
    # All other old shards have the same costs, so one source stands for them, however many there are.
    source = {name: k for k, name in enumerate(homes)}
    supply = np.zeros(len(homes) + 1, np.int64)
    for name, size in sizes.items():
        supply[source.get(name, -1)] += size
    cost = np.ones((len(supply), shards))
    cost[range(len(homes)), range(len(homes))] = 0
    total = int(supply.sum())
    capacity = np.array([total // shards + (k < total % shards) for k in range(shards)])
    left, stays = min_cost_flow(supply, capacity, cost), cost == 0
    target, filled = {}, np.zeros(shards, np.int64)
    for b in sorted(blocks, key=lambda b: (-b.size, b.old, b.block)):
        amounts = left[source.get(b.old, -1)]
        chosen = int((2 * amounts + stays[source.get(b.old, -1)]).argmax())
        amounts[chosen] -= b.size
        filled[chosen] += b.size
        target[b.old, b.block] = chosen
    _even_out(blocks, target, filled, homes)
    return target, homes


def _even_out(blocks: list[Block], target: dict[tuple[str, int], int], filled: np.ndarray, homes: list[str]) -> None:
    """Blocks are not divisible, so the flow is met but for some bytes: move blocks while that helps.

    Blocks that have left their old shard anyway go first.
    Every move brings two shards closer to each other, so this ends.
    """
    held: dict[int, list[Block]] = {k: [] for k in range(len(filled))}
    for b in blocks:
        held[target[b.old, b.block]].append(b)
    settled = np.zeros(len(filled), bool)
    while not settled.all():
        high, low = int(np.where(settled, -1, filled).argmax()), int(filled.argmin())
        gap = int(filled[high] - filled[low])
        own = homes[high] if high < len(homes) else None
        moved, room = [], gap // 2
        for b in sorted(held[high], key=lambda b: (b.old == own, -b.size, b.old, b.block)):
            if b.size <= room:
                moved.append(b)
                room -= b.size
        if not moved:
            fitting = [b for b in held[high] if b.size < gap]
            moved = [min(fitting, key=lambda b: (b.old == own, b.size, b.old, b.block))] if fitting else []
        if not moved:
            settled[high] = True  # the smallest shard only grows, so this stays true
            continue
        size = sum(b.size for b in moved)
        leaving = set(moved)
        held[high] = [b for b in held[high] if b not in leaving]
        held[low] += moved
        filled[high] -= size
        filled[low] += size
        for b in moved:
            target[b.old, b.block] = low


def block_of(id_col: Column, text: Column, blocks: int) -> Column:
    """The block of a document within its old shard; copies under one id share it."""
    return F.pmod(F.xxhash64(id_col, F.crc32(text.cast("binary"))), F.lit(blocks)).cast("int")


def reshard(docs: DataFrame, old_shard: Column, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
            total_blocks: int = 1 << 14) -> tuple[DataFrame, DataFrame]:
    """Place all documents in new shards of near equal size.

    A document's size is the number of bytes of its text and one for the row,
    so null and empty texts have size 1. ``total_blocks`` bounds how many
    blocks the plan is made of (at least one for each old shard); their sizes
    are all that reaches the driver.

    Returns:
        (doc_id, size, text_crc32, shard, slot) for each row, with slots
        counted from 0 in each shard, and the plan for ``rewrite_affected``:
        (old, block, blocks, shard, size, moved), where blocks is their number
        in an old shard and moved says whether a block leaves its old shard.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    old = F.coalesce(old_shard.cast("string"), F.lit(""))
    n_old = docs.select(old.alias("old")).distinct().count()
    per_shard = max(1, total_blocks // max(1, n_old))
    sized = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), old.alias("old"),
        block_of(F.col(id_col), text, per_shard).alias("block")))
    blocks = [Block(r.old, r.block, r.size, r.rows) for r in sized.groupBy("old", "block").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("old", "block").collect()]
    target, homes = plan_transfers(blocks, shards)
    first, rows = [0] * shards, []
    for b in blocks:
        shard = target[b.old, b.block]
        moved = shard >= len(homes) or homes[shard] != b.old
        rows.append((b.old, b.block, per_shard, shard, b.size, moved, first[shard]))
        first[shard] += b.rows
    plan = spark.createDataFrame(
        rows, "old string, block int, blocks int, shard int, size bigint, moved boolean, first_slot bigint")
    within = Window.partitionBy("old", "block").orderBy("doc_id", "text_crc32", "size")
    placed = (sized.withColumn("nth", F.row_number().over(within) - 1)
              .join(F.broadcast(plan.select("old", "block", "shard", "first_slot")), ["old", "block"])
              .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth")).alias("slot")))
    return placed, plan.drop("first_slot")


def _free_name(docs: DataFrame, name: str) -> str:
    """The name, behind as many underscores as it takes to differ from the columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def rewrite_affected(docs: DataFrame, old_shard: Column, plan: DataFrame, folder: str, id_col: str = "doc_id",
                     text_col: str = "text") -> list[int]:
    """Write the new shards that gave or took blocks under ``folder``, in subfolders shard=N.

    All columns are kept. Where one of them is called shard, the subfolders are called _shard=N.
    A new shard that is exactly an old one is not written; its files stay in use.

    Returns:
        The numbers of the shards written.
    """
    moved = plan.where("moved")
    took = {r.shard for r in moved.select("shard").distinct().collect()}
    gave = {r.old for r in moved.select("old").distinct().collect()}
    stayed = plan.where("not moved").select("old", "shard").distinct().collect()
    written = sorted(took | {r.shard for r in stayed if r.old in gave})
    if not written:
        return []
    text = F.coalesce(F.col(text_col), F.lit(""))
    shard, old, block = (_free_name(docs, name) for name in ("shard", "old_shard", "block"))
    keys = docs.withColumns({old: F.coalesce(old_shard.cast("string"), F.lit("")),
                             block: block_of(F.col(id_col), text, plan.first().blocks)})
    target = plan.where(F.col("shard").isin(written)).select(
        F.col("old").alias(old), F.col("block").alias(block), F.col("shard").alias(shard))
    keys.join(F.broadcast(target), [old, block]).drop(old, block).write.partitionBy(shard).parquet(folder)
    return written


def stored_places(docs: DataFrame, old_shard: Column, plan: DataFrame, written: list[int], folder: str,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every document lies after ``rewrite_affected``, read from the new files and the old ones still in use.

    ``docs`` must be read from files, each of which belongs to one old shard.

    Returns:
        (doc_id, size, text_crc32, shard, slot) for each row. The slot is the
        row's position in the files of its shard, taken in the order of their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    columns = [F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
               F.crc32(text.cast("binary")).alias("text_crc32"), F.col("_metadata.file_path").alias("file"),
               F.col("_metadata.row_index").alias("row")]
    in_use = {r.old: r.shard for r in plan.select("old", "shard").distinct().collect() if r.shard not in written}
    old = F.coalesce(old_shard.cast("string"), F.lit(""))
    shard_of = F.create_map(*[F.lit(x) for item in in_use.items() for x in item])[old] if in_use else F.lit(None)
    rows = docs.where(old.isin(*in_use)).select(*columns, shard_of.cast("int").alias("shard"))
    if written:
        new = docs.sparkSession.read.parquet(folder).select(*columns, F.col(_free_name(docs, "shard")).alias("shard"))
        rows = rows.union(new) if in_use else new
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "file").count().select(
        "file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("row")).alias("slot"))
