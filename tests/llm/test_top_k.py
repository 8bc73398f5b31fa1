import math
import random

import numpy as np
from pyspark.sql import functions as F

from veilkit.llm import jobs
from veilkit.llm.top_k import SortedLists, top_k, whole_vectors


def plain(rows, queries, k):
    out = {}
    for q in queries:
        scores = [(-sum(int(a) * int(b) for a, b in zip(rows[q], v)), c) for c, v in rows.items() if c != q and len(v) == len(rows[q])]
        out |= {(q, n + 1): (c, -s) for n, (s, c) in enumerate(sorted(scores)[:k])}
    return out


def test_lists_find_the_best_rows_with_ties():
    rng = random.Random(1)
    for size in (1, 4, 300):
        for spread in (1, 2, 50):
            rows = {c: [rng.randint(-spread, spread) for _ in range(4)] for c in rng.sample(range(900), size)}
            lists = SortedLists(np.array(list(rows)), np.array(list(rows.values()), float))
            for q in list(rows)[:20]:
                ids, scores = lists.top(q, np.array(rows[q], float), 5, depth=2)
                assert {(q, n + 1): f for n, f in enumerate(zip(ids.tolist(), scores.tolist()))} == plain(rows, [q], 5)


def test_search_stops_before_the_end_of_the_lists():
    vectors = np.repeat(-np.arange(1000.0)[:, None], 4, axis=1)
    vectors[:3, :3] = np.diag([100.0, 90, 80])
    lists = SortedLists(np.arange(1000), vectors)
    lists.vectors[500:] = np.nan  # scoring any of these rows would show
    assert lists.top(5000, np.array([3.0, 2, 1, 0]), 2, depth=4)[0].tolist() == [0, 1]


def test_search_equals_comparing_all_pairs(spark, tmp_path):
    rng = random.Random(2)
    rows = {c: [rng.gauss(0, 0.2) for _ in range(8)] for c in range(700)}
    rows |= {c: rows[c - 1] for c in range(51, 200, 50)} | {701: None, 702: [], 703: [1.0] * 7 + [None], 750: [math.nan] * 8,
                                                            800: [math.inf] * 8, 850: [1.0, -2.0], 851: [0.5, 0.5]}
    spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    used = {c: [math.floor(256 * float(np.float32(x))) for x in v] for c, v in rows.items()
            if v and all(x is not None and math.isfinite(x) for x in v)}
    found = jobs.search_embeddings(spark, str(tmp_path)).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == plain(used, [q for q in used if q % 50 == 0], 5)
    assert len(found) == len({(r.query_id, r["rank"]) for r in found})


def test_large_numbers_repeated_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, [2.0**31, 1.0]), (2, [2.0**30, 3.0]), (2, [2.0**30, 3.0]), (3, [2.0**30, 2.0]), (None, [1.0, 1.0])],
                                 "id long, vector array<double>")
    assert [(r["rank"], r.id, r.score) for r in top_k(rows, F.col("id") == 1, k=3).orderBy("rank").collect()] == [
        (1, 2, 2**61 + 3), (2, 3, 2**61 + 2)]
    assert top_k(rows.limit(0), F.lit(True)).count() == 0
    assert rows.select(whole_vectors(F.array(F.lit(-0.001)), 256).alias("v")).first().v == [-1.0]
