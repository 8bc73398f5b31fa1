import random
from zlib import crc32

from pyspark.sql import functions as F

from veilkit.llm import jobs
from veilkit.llm.manifest import ARITY, SELF, append_log, digest, log_position, prove_rows, sibling_runs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def leaf(r, text):
    fields = [r["doc_id"], r["source"], r["lang"], r["n_chars"], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def plain_tree(nodes):
    """Root of a tree over the nodes, and the siblings of each node as (those before, those after) per level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        for proof, place in zip(proofs, places):
            run = runs[place // 3]
            proof.append((run[:place % 3], run[place % 3 + 1:]))
        nodes, places = [digest("".join(run)) for run in runs], [p // 3 for p in places]
    return nodes[0], proofs


def test_log_positions_address_every_node():
    for leaves in range(1, 40):
        levels = next(k for k in range(9) if ARITY**k >= leaves)
        nodes = [digest(str(k)) for k in range(leaves)]
        for height in (levels, levels + 2):
            log = append_log(nodes, height)
            level, places = nodes, []
            for k in range(height + 1):
                places += [log_position(k, j, leaves, height) for j in range(len(level))]
                assert [log[p] for p in places[-len(level):]] == level
                level = [digest("".join(level[j:j + 3])) for j in range(0, len(level), 3)]
            assert sorted(places) == list(range(len(log)))
        runs = sibling_runs(append_log(nodes, levels), leaves, levels)
        assert all(len(r) == levels and all(run.count(SELF) == 1 for run in r) for r in runs)


def test_proofs_equal_a_plain_tree(spark, tmp_path):
    rng = random.Random(3)
    sources = [None, "", "é", "a"] + ["hot"] * 6 + [f"s{k}" for k in range(9)]
    rows = [{"doc_id": k, "source": rng.choice(sources), "lang": rng.choice([None, "pt"]), "n_chars": rng.choice([None, 7]),
             "text": rng.choice([None, "", "a\nb", "ç\n\n", "plain"]), "row": "own"} for k in rng.sample(range(1000), 120)]
    rows.append({"doc_id": 2000, "source": "alone", "lang": "en", "n_chars": 3, "text": "x\n", "row": ""})
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.prove_documents(spark, str(tmp_path)).collect()}
    trees = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        trees.setdefault(r["source"], []).append(r)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([leaf(r, r["text"]) for r in trees[s]]) for s in order}
    root, tops = plain_tree([built[s][0] for s in order])
    for s, top in zip(order, tops):
        for r, proof in zip(trees[s], built[s][1]):
            got, proof = found.pop(r["doc_id"]), proof + top
            hit = crc32(str(r["doc_id"]).encode()) % 2 == 0 and r["text"] is not None
            node = leaf(r, r["text"].replace("\n", "") if hit else r["text"])
            for left, right in proof:
                node = digest("".join(left) + node + "".join(right))
            assert (got.leaf, got.subroot, got.root) == (leaf(r, r["text"]), built[s][0], root)
            assert got.proof_sha256 == digest("".join("".join(a) + "".join(b) for a, b in proof))
            assert (got.folded_root, got.verified) == (node, node == root)
    assert not found


def test_low_builders_pass_trees_on_and_agree(spark):
    rows = spark.range(100).select("id", (F.col("id") % 11 % 4).cast("string").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    high, low = [sorted(prove_rows(rows, F.col("source"), "id", levels).collect()) for levels in (8, 1)]
    assert len(high) == 100 and high == low


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y")], "id long, source string, leaf string")
    assert sorted(r.runs for r in prove_rows(rows, F.col("source"), "id").collect()) == [["*xx"], ["y*x"], ["yx*"]]
    assert prove_rows(rows.limit(0), F.col("source"), "id").count() == 0
