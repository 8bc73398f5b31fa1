import random
import re

import pytest
import xxhash

from veilkit.llm.fingerprints64 import simhash
from veilkit.llm.near_duplicates import _links, _with_neighbour, keep_one_of_each_group, near_duplicate_groups
from veilkit.operators.components import connected_components


def slow_simhash(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, distance):
    """values: {id: fingerprint}; the smallest id reachable from each id."""
    group = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


TEXTS = ["", None, " \t\n", "one", "One two three", "one two three four", "ÄÖ é x a\x1fb c d e", "a b c d " * 900,
         "the same word " * 3]


def test_fingerprint_equals_plain_version():
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(n)) for n in (5, 300, 700)]
    assert [simhash(t or "") for t in texts] == [slow_simhash(t) for t in texts]


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    words = [rng.choice("bcdfgh") + rng.choice("aeiou") + str(k) for k in range(300)]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    texts = list(TEXTS)
    for b in base:
        for _ in range(12):
            w = b.split()
            for _ in range(rng.randint(0, 3)):
                w[rng.randrange(len(w))] = rng.choice(words)
            texts.append(" ".join(w))
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    prints = {k: slow_simhash(t) for k, t, _ in rows}
    groups = slow_groups(prints, 4)
    assert got == {k: (f"{prints[k]:016x}", groups[k]) for k in prints}
    kept = keep_one_of_each_group(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(groups.values()))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_links_connect_exactly_the_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(8)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in values for k in range(1, 7)]
    signed = [(v - 2**64 if v >> 63 else v,) for v in set(values)]
    table = spark.createDataFrame(signed, "fingerprint long")
    near = _with_neighbour(table, distance)
    found = {r.node: r.component for r in connected_components(_links(near, distance)).collect()}
    want = slow_groups({s: s % 2**64 for (s,) in signed}, distance)
    assert {s: found.get(s, s) for (s,) in signed} == want


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b")], "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(rows).collect()} == {3}
    assert [r.doc_id for r in keep_one_of_each_group(rows).collect()] == [3]
    other = " ".join(f"word{k}" for k in range(50))
    mixed = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, other), (7, "x y z"), (7, "x y z"), (8, "x y z")],
                                  "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in keep_one_of_each_group(mixed).collect())
    assert kept == [(0, "a b"), (7, other), (7, "x y z")]
