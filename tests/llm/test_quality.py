import random

import numpy as np

from veilkit.llm.quality import BAD, GOOD, NO_OPINION, estimate_labels, fit_quality, reject_low_quality, score_quality


def test_estimated_labels_find_reliable_labellers():
    rng = random.Random(9)
    counts = {}
    truth = {}
    for _ in range(20_000):
        good = rng.random() < 0.8
        cast = [BAD if not good and rng.random() < p or good and rng.random() < 0.01 else NO_OPINION for p in (0.7, 0.6, 0.5, 0.4)]
        cast += [GOOD if good and rng.random() < 0.7 else NO_OPINION for _ in range(2)]
        code = sum(v * 3**k for k, v in enumerate(cast))
        counts[code] = counts.get(code, 0) + 1
        truth.setdefault(code, []).append(good)
    labels, table, share = estimate_labels(sorted(counts.items()))
    right = sum(sum(g == (labels[c] >= 0.5) for g in seen) for c, seen in truth.items()) / 20_000
    assert right > 0.95 and abs(share - 0.8) < 0.05
    assert np.allclose(table[0, :4, BAD], (0.7, 0.6, 0.5, 0.4), atol=0.1)


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(10)
    words = ["".join(rng.choices("aeiounrstlmd", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(n))
    junk = [lambda t: " ".join(w + "&&&" for w in t.split()), lambda t: t.upper().replace(" ", "!! "),
            lambda t: " ".join(f"{w} {w} {w} {w}" for w in t.split()), lambda t: t.replace(" ", " | ")]
    rows = [(k, prose(rng.randint(1, 30)), 1) for k in range(300)]
    rows += [(1000 + k, junk[k % 4](prose(12)), 0) for k in range(80)]
    rows += [(2000, None, 1), (2001, "", 1), (2002, "Yes.", 1), (None, prose(3), 1), (5, prose(2), 1), (2003, prose(9000), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score int")
    kept = reject_low_quality(docs)
    assert kept.columns == docs.columns
    assert kept.where("quality_score = 1").count() == 306 and kept.where("quality_score = 0").count() <= 1
    nothing = fit_quality(docs.limit(0))
    assert score_quality(docs, nothing).where("quality_score > 0.5").count() == len(rows)
    assert reject_low_quality(docs.limit(0)).count() == 0
