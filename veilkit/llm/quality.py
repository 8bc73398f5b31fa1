"""Quality classifier that needs no labelled documents.

Heuristic labellers vote on every text: bad, good, or no opinion. They overlap
and err, so expectation-maximisation estimates how reliable each one is from
how often their votes occur together over all documents, and turns each
combination of votes into a probability of being good. A linear scorer over
hashed character patterns learns those probabilities and judges all texts,
including those on which no labeller has an opinion.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAD, GOOD, NO_OPINION = 0, 1, 2
LABELLERS = ("symbols", "capitals", "repetition", "separators", "vocabulary", "sentences")

# Kinds of bytes: 0 lower-case or non-ASCII letters and digits, 1 upper case,
# 3 white space, 4-6 punctuation of prose, numbers and addresses, 7-15 other
# characters by their code.
_KINDS = bytes(
    1 if 65 <= b <= 90 else 0 if b >= 128 or chr(b).isalnum() else 3 if b in b" \t\n\r\f\v"
    else 4 if b in b"." else 5 if b in b"," else 6 if b in b"'-?():;/+@=\"" else 7 + b % 9
    for b in range(256))
_PATTERNS = 16**3
_TYPICAL_CHARS = 200


def _signals(text: str) -> tuple[np.ndarray, int, float, float, float]:
    """Kinds of the bytes, words, and shares of words: repeated at once, distinct, and lone symbols."""
    raw = text.encode("utf-8")
    words = text.split()
    n = max(1, len(words))
    return (np.frombuffer(raw.translate(_KINDS), np.uint8), len(words), sum(map(eq, words, words[1:])) / n,
            len(set(words)) / n, sum(text.count(f" {c} ") for c in "|*#=-") / n)


def votes(text: str) -> tuple[int, ...]:
    """One vote of each labeller in ``LABELLERS``; very short texts get few opinions."""
    kinds, n_words, repeated, distinct, lone = _signals(text)
    if n_words < 5:
        return (NO_OPINION,) * len(LABELLERS)
    share = np.bincount(kinds, minlength=16) / len(kinds)
    letters = share[0] + share[1]
    return (
        BAD if share[7:].sum() > 0.08 else NO_OPINION,
        BAD if share[1] > 0.5 * letters else NO_OPINION,
        BAD if repeated > 0.25 else NO_OPINION,
        BAD if lone > 0.15 else NO_OPINION,
        BAD if n_words >= 50 and distinct < 0.15 and repeated > 0.1 else GOOD if distinct > 0.4 else NO_OPINION,
        GOOD if letters > 0.75 and share[1] < 0.15 * letters and share[4] > 0.002 and share[7:].sum() < 0.02
        else NO_OPINION,
    )


def features(text: str) -> np.ndarray:
    """Share of every hashed pattern of three byte kinds, and two shares of words."""
    kinds, n_words, repeated, distinct, lone = _signals(text)
    out = np.zeros(_PATTERNS + 2, np.float32)
    if len(kinds) >= 3:
        k = kinds.astype(np.uint16)
        out[:_PATTERNS] = np.bincount((k[:-2] << 8) | (k[1:-1] << 4) | k[2:], minlength=_PATTERNS)
        out /= len(kinds) - 2
    out[_PATTERNS:] = repeated, lone
    return out


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer; ``typical`` are the mean features of good documents."""

    weights: np.ndarray
    bias: float
    typical: np.ndarray
    reliability: dict[str, dict[str, float]]

    def score(self, text: str) -> float:
        """Probability that a text is good.

        A short text says little about its character shares, so every text is
        judged as if a piece of a typical good document followed it.
        """
        own = len(text) / (len(text) + _TYPICAL_CHARS)
        mixed = own * (features(text) @ self.weights) + (1 - own) * (self.typical @ self.weights)
        return float(1 / (1 + np.exp(-np.clip(mixed + self.bias, -30, 30))))


def _accepts_all(reliability: dict[str, dict[str, float]]) -> QualityModel:
    none = np.zeros(_PATTERNS + 2, np.float32)
    return QualityModel(none, 5.0, none, reliability)


def vote_patterns(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each combination of votes occurs over all documents: (pattern, n), at most 3^6 rows."""

    @F.arrow_udf("int")
    def pattern(texts: pa.Array) -> pa.Array:
        return pa.array([sum(v * 3**k for k, v in enumerate(votes(t or ""))) for t in texts.to_pylist()], pa.int32())

    return docs.select(pattern(F.col(text_col)).alias("pattern")).groupBy("pattern").agg(F.count("*").alias("n"))


def estimate_labels(patterns: list[tuple[int, int]], rounds: int = 200) -> tuple[dict[int, float], np.ndarray, float]:
    """Expectation-maximisation over combinations of votes (Dawid and Skene, 1979).

    Returns:
        The probability of being good for each pattern, the table
        [class, labeller, vote] of vote probabilities, and the share of good documents.
    """
    codes = np.array([p for p, _ in patterns], int)
    n = np.array([c for _, c in patterns], float)
    cast = np.stack([codes // 3**k % 3 for k in range(len(LABELLERS))], axis=1)
    onehot = (cast[:, :, None] == np.arange(3)).astype(float)
    good = np.where((cast == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        by_class = np.stack([(n * (1 - good)), (n * good)])
        prior = (by_class.sum(axis=1) + 1) / (n.sum() + 2)
        table = np.einsum("cp,plv->clv", by_class, onehot) + 0.01
        table /= table.sum(axis=2, keepdims=True)
        log = np.einsum("plv,clv->pc", onehot, np.log(table)) + np.log(prior)
        now = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -30, 30)))
        if np.abs(now - good).max(initial=0) < 1e-6:
            break
        good = now
    return dict(zip(codes.tolist(), good.tolist())), table, float(prior[1])


def _fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, both classes weighing the same, by accelerated gradient steps."""
    used = np.flatnonzero(x.any(axis=0))
    scale = np.sqrt((x[:, used]**2).mean(axis=0)) + 0.01  # rare patterns get little weight
    z = np.hstack([x[:, used] / scale, np.ones((len(x), 1))]).astype(np.float32)
    share = (y >= 0.5).mean()
    weight = (np.where(y >= 0.5, 0.5 / share, 0.5 / (1 - share)) / len(y)).astype(np.float32)
    step = np.float32(4 / (weight * (z**2).sum(axis=1)).sum())
    y, ridge = y.astype(np.float32), np.float32(ridge)
    w = ahead = np.zeros(z.shape[1], np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ ahead, -30, 30)))
        new = ahead - step * ((weight * (p - y)) @ z + ridge * ahead)
        w, ahead = new, new + np.float32(k / (k + 3)) * (new - w)
    weights = np.zeros(x.shape[1], np.float32)
    weights[used] = w[:-1] / scale
    return weights, float(w[-1])


def fit_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 4000) -> QualityModel:
    """Estimate the labellers on all documents and train the scorer on a sample.

    ``sample_rows`` bounds the documents the linear scorer is trained on: half
    of them called good and half called bad by the estimated labels, chosen by
    a hash of id and text. An empty table, or one in which all labels agree,
    gives a scorer that finds every text good.
    """
    patterns = [(r.pattern, r.n) for r in vote_patterns(docs, text_col).collect()]
    good, table, _ = estimate_labels(patterns) if patterns else ({}, np.full((2, len(LABELLERS), 3), 1 / 3), 1.0)
    reliability = {name: {"flags_bad": float(table[0, k, BAD]), "flags_good": float(table[1, k, BAD])}
                   for k, name in enumerate(LABELLERS)}
    size = {c: sum(n for p, n in patterns if (good[p] >= 0.5) == c) for c in (True, False)}
    if not all(size.values()):
        return _accepts_all(reliability)
    share = {c: min(1.0, sample_rows / 2 / size[c]) for c in size}

    @F.arrow_udf("struct<label: float, x: binary>")
    def drawn(texts: pa.Array, draws: pa.Array) -> pa.Array:
        out = []
        for text, draw in zip(texts.to_pylist(), draws.to_pylist()):
            text = text or ""
            label = None
            if draw < max(share.values()):
                label = good.get(sum(v * 3**k for k, v in enumerate(votes(text))), 1.0)
                label = label if draw < share[label >= 0.5] else None
            out.append({"label": label, "x": None if label is None else features(text).astype(np.float16).tobytes()})
        return pa.array(out, pa.struct([("label", pa.float32()), ("x", pa.binary())]))

    draw = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(1 << 30)) / float(1 << 30)
    # The limit only guards the driver against an unlucky draw of the hash.
    rows = (docs.where(draw < max(share.values())).select(drawn(F.col(text_col), draw).alias("d"))
            .where("d.label is not null").select("d.*").limit(2 * sample_rows).collect())
    y = np.array([r.label for r in rows])
    if not rows or y.min() >= 0.5 or y.max() < 0.5:
        return _accepts_all(reliability)
    x = np.stack([np.frombuffer(r.x, np.float16).astype(np.float32) for r in rows])
    order = np.lexsort(x.T[:4])  # the same sums whatever order the rows arrive in
    weights, bias = _fit_linear(x[order], y[order])
    return QualityModel(weights, bias, x[y >= 0.5].mean(axis=0), reliability)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add the probability that each text is good; null texts are judged as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 16 KB

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        judge = shared.value.score
        return pa.array([judge(t or "") for t in texts.to_pylist()], pa.float64())

    return docs.withColumn(score_col, score(F.col(text_col)))


def reject_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that are good with at least the given probability, with their own columns only."""
    score_col = "_quality_score"
    while score_col in docs.columns:
        score_col = "_" + score_col
    scored = score_quality(docs, fit_quality(docs, id_col, text_col), text_col, score_col)
    return scored.where(F.col(score_col) >= least).select(*docs.columns)
