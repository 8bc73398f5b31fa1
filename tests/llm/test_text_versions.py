import hashlib
import random
from collections import Counter

import numpy as np

from veilkit.llm.text_versions import PARAGRAPH, compare_versions, fingerprints, likeness, paragraph_digests


def plain_likeness(a, b):
    a, b = Counter(PARAGRAPH.findall(a)), Counter(PARAGRAPH.findall(b))
    total = sum(a.values()) + sum(b.values())
    return 1 - (sum((a - b).values()) + sum((b - a).values())) / max(1, total)


def made_texts():
    rng = random.Random(4)
    line = lambda: " ".join(rng.choices(["ñu", "ale", "bear", "cork", "🙂", "dill"], k=rng.randint(1, 9))) + rng.choice(".!?\n")
    texts = ["".join(line() for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return texts + ["", "...", "one", "same. " * 500, "same. " * 499, "x" * 70_000, "\n\n", texts[3], texts[3]]


def test_likeness_equals_comparing_paragraphs():
    texts = made_texts()
    digests = [paragraph_digests(t) for t in texts]
    other = digests[1:] + digests[:1]
    want = [plain_likeness(a, b) for a, b in zip(texts, texts[1:] + texts[:1])]
    assert np.allclose(likeness(digests, other), want)
    prints = fingerprints(digests)
    assert prints[-1] == prints[-2] == prints[3] and len(set(prints)) >= len(set(texts)) - 1


def test_versions_of_every_document(spark):
    texts = made_texts()
    rows = [(7 * k - 3, t) for k, t in enumerate(texts)] + [(10_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("x", "stretch").repartition(5)
    got = {r.doc_id: r for r in compare_versions(docs).collect()}
    assert len(got) == len(rows)
    for k, (doc_id, text) in enumerate(rows):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        r = got[doc_id]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(r.near_edited - plain_likeness(text, edited)) < 1e-9
        assert abs(r.near_next - plain_likeness(text, following)) < 1e-9


def test_odd_ids_and_empty_table(spark):
    rows = [(None, "a."), (3, "b."), (3, "b."), (3, "c."), (None, "a.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in compare_versions(docs).collect()) == [0, 0, 3, 3, 3]
    assert compare_versions(docs.limit(0)).count() == 0
    alone = compare_versions(docs.where("text = 'c.'")).collect()
    assert [(r.doc_id, r.near_next) for r in alone] == [(3, 1.0)]
