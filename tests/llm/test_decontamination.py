import math
import random
from collections import Counter

from veilkit.llm.decontamination import (BenchmarkIndex, drop_contaminated, overlap, question_and_answer, with_leaks,
                                         words_of)


def plain_scores(items, text, window):
    """BM25 of every window of a text against every item, each scaled by the item's own score."""
    words = {i: words_of(t) for i, t in items}
    n, mean = len(items), sum(map(len, words.values())) / len(items)
    df = Counter(w for ws in words.values() for w in set(ws))
    best = Counter()
    doc = words_of(text)
    for start in range(0, max(1, len(doc)), window):
        have = set(doc[start:start + 2 * window])
        for i, ws in words.items():
            weight = {w: math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * c * 2.2
                      / (c + 1.2 * (0.25 + 0.75 * len(ws) / mean)) for w, c in Counter(ws).items()}
            best[i] = max(best[i], sum(v for w, v in weight.items() if w in have) / sum(weight.values()))
    return best


def test_search_equals_scoring_everything():
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(3, 40)))) for k in range(60)]
    texts = ["", "x"] + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 500))) for _ in range(30)]
    texts += [f"{rng.choice(texts)} {t.upper()}! {rng.choice(texts)}" for _, t in items]
    df = Counter(w for _, t in items for w in set(words_of(t)))
    index = BenchmarkIndex(items, df, len(items), sum(len(words_of(t)) for _, t in items) / len(items))
    for text, found in zip(texts, index.search(texts, 0.5, 0.0)):
        want = {i: s for i, s in plain_scores(items, text, index.passage_words).items() if s >= 0.5}
        got = {f["item_id"]: f["score"] for f in found}
        assert got.keys() == want.keys()
        assert all(abs(got[i] - want[i]) < 1e-9 for i in got)


def test_question_and_answer_must_both_overlap(spark):
    question = "which river flows past the old mill in the northern valley of stone houses?"
    benchmark = spark.createDataFrame(
        [(1, question + " The quiet river Alder."), (2, None), (3, " ... "), (1, question + " The quiet river Alder.")],
        "item_id int, text string")
    filler = " ".join(f"word{k}" for k in range(5000))
    rows = [(1, f"{filler} {question.upper()}\nthe quiet river alder, {filler}", 1), (2, f"{question} {filler}", 2),
            (3, None, 3), (4, "", 4), (5, "the quiet river Alder", 5), (6, filler, None),
            (1, f"{filler} {question.upper()}\nthe quiet river alder, {filler}", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks int")
    found = with_leaks(docs, benchmark, leaks_col="items").select("doc_id", "items.item_id").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, [1]), (1, [1]), (2, []), (3, []), (4, []), (5, []), (6, [])]
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_parts_of_items():
    assert question_and_answer("Who? Me.") == (["who"], ["me"])
    assert question_and_answer("a b c d e f g h") == (list("abcdef"), ["g", "h"])
    assert question_and_answer(None) == ([], [])
    assert overlap(list("abcdef"), list("xabcdey")) == 0.5
    assert overlap([], ["a"]) == 1.0
