import random
import time
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from veilkit.llm.jobs import reshard_documents
from veilkit.llm.resharding import Block, min_cost_flow, plan_transfers, reshard, rewrite_affected


def cheapest(supply, capacity, cost):
    """Cost of the best flow for two sources, by trying all amounts of the first."""
    ways = [w for w in product(*(range(c + 1) for c in capacity)) if sum(w) == supply[0]]
    return min(sum(cost[0][k] * w[k] + cost[1][k] * (capacity[k] - w[k]) for k in range(len(capacity))) for w in ways)


def test_flow_is_cheapest():
    rng = random.Random(7)
    for _ in range(60):
        capacity = [rng.randint(0, 5) for _ in range(3)]
        first = rng.randint(0, sum(capacity))
        supply, cost = [first, sum(capacity) - first], [[rng.randint(0, 4) for _ in range(3)] for _ in range(2)]
        flow = min_cost_flow(np.array(supply), np.array(capacity), np.array(cost, float))
        assert flow.min() >= 0 and flow.sum(axis=1).tolist() == supply and flow.sum(axis=0).tolist() == capacity
        assert (flow * cost).sum() == cheapest(supply, capacity, cost)


def test_plan_for_many_old_files_moves_the_fewest_bytes():
    rng = random.Random(9)
    blocks = [Block(f"file{k:06}", 0, rng.randint(1, 5000) * (1 if k else 10**5), 1) for k in range(100_000)]
    started = time.monotonic()
    target, homes = plan_transfers(blocks, 16)
    assert time.monotonic() - started < 60
    filled = np.zeros(16, np.int64)
    for b in blocks:
        filled[target[b.old, b.block]] += b.size
    assert len(target) == len(blocks) and len(homes) == 16
    # The first file is larger than a new shard, and a file's only block is not divided; the other shards are even.
    others = sorted(filled)[:-1]
    assert blocks[0].size > filled.sum() / 16 and max(others) - min(others) < 2500
    assert sum(homes[target[name, 0]] == name for name in homes) >= 15


def test_shards_are_even_and_slots_gapless(spark, tmp_path):
    rng = random.Random(8)
    rows = [(k, "é" * rng.randint(0, 300), "abc"[min(2, k // 300)]) for k in range(900)]
    rows += [(None, None, None), (5, None, "a"), (5, None, "a"), (901, "x" * 4000, "b")] + [(k, "copy", "a") for k in range(2000, 2300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old string").withColumn("shard", F.lit("own"))
    placed, plan = reshard(docs, F.col("old"), shards=4)
    got = placed.collect()
    size = lambda t: len((t or "").encode()) + 1
    known = lambda i: -1 if i is None else i
    assert sorted((known(r.doc_id), r.size, r.text_crc32) for r in got) == sorted(
        (known(i), size(t), zlib.crc32((t or "").encode())) for i, t, _ in rows)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 5
    # No more is moved than what old shards have above a new one's share.
    old = defaultdict(int)
    for _, t, name in rows:
        old[name or ""] += size(t)
    share = sum(old.values()) / 4
    must_move = sum(old.values()) - sum(min(s, share) for s in sorted(old.values())[-4:])
    moved = plan.where("moved").agg(F.sum("size")).first()[0]
    assert must_move - 10 <= moved <= must_move * 1.02 + 700
    assert rewrite_affected(docs, F.col("old"), plan, f"{tmp_path}/new") == [0, 1, 2, 3]
    new = spark.read.parquet(f"{tmp_path}/new")
    assert new.columns == ["doc_id", "text", "old", "shard", "_shard"] and new.where("shard = 'own'").count() == len(rows)
    assert {(r._shard, r["count"]) for r in new.groupBy("_shard").count().collect()} == {(k, len(s)) for k, s in slots.items()}


def test_even_shards_stay_and_empty_tables_work(spark, tmp_path):
    docs = spark.createDataFrame([(k, "same", f"old{k % 4}") for k in range(80)], "doc_id long, text string, old string")
    placed, plan = reshard(docs, F.col("old"), shards=4)
    assert placed.count() == 80 and rewrite_affected(docs, F.col("old"), plan, f"{tmp_path}/none") == []
    assert reshard(docs.limit(0), F.col("old"))[0].count() == 0


def test_documents_are_moved_to_new_files(spark, tmp_path):
    # Fifteen files have the size of a new shard; the last two share one, so they must be written anew.
    for k in range(17):
        ids = range(100 * k, 100 * k + (40 if k < 15 else 20))
        spark.createDataFrame([(i, f"text {i:05d}", "en") for i in ids], "doc_id long, text string, lang string").coalesce(
            1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    places = reshard_documents(spark, str(tmp_path))
    got = {(r.shard, r.slot): r.doc_id for r in places.collect()}
    assert len(got) == 15 * 40 + 2 * 20
    files = [f for f in places.inputFiles() if "/shard=" in f]
    assert files and not any(f.startswith(f"file://{tmp_path}") for f in files)
    lying = defaultdict(list)
    for f in sorted(set(files)):
        lying[int(f.split("/shard=")[1].split("/")[0])] += spark.read.parquet(f).collect()
    assert 0 < len(lying) < 16
    for shard, rows in lying.items():
        assert [r.doc_id for r in rows] == [got[shard, slot] for slot in range(len(rows))]
        assert all((r.text, r.lang) == (f"text {r.doc_id:05d}", "en") for r in rows)
