"""Language identification with bitmask filters of character n-grams.

A Bloom filter whose slots hold a bit for every language answers, for one
n-gram, which languages use it. Summing these bits over a whole text counts the
n-grams each language knows; the count that the filter's false positives would
add by chance is taken off, and the language with most n-grams left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHARS_AT_ONCE = 1 << 20
_N = 4
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Hashes of all n-grams of a text in lower case, a million characters at a time.

    Everything but letters counts as a word boundary; n-grams with boundaries
    alone in their middle are left out.
    """
    text = f" {text.lower()} "
    for start in range(0, len(text) - 2, _CHARS_AT_ONCE):
        chars = np.frombuffer(text[start:start + _CHARS_AT_ONCE + _N - 1].encode("utf-32-le"), np.uint32)
        if len(chars) < _N:
            chars = np.append(chars, np.zeros(_N - len(chars), np.uint32))
        codes = np.where(_letters()[chars], chars, 0).astype(np.uint64)
        grams = codes[:-3]
        for shift in (1, 2, 3):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[shift:len(codes) - 3 + shift]
        grams ^= grams >> np.uint64(29)
        yield (grams * np.uint64(0xBF58476D1CE4E5B9))[(codes[1:-2] > 0) | (codes[2:-1] > 0)]


@dataclass(frozen=True)
class LanguageModel:
    """``slots`` has one row of bytes for every eight languages, and a column for every slot."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of n-grams it knows; "und" for texts without letters."""
        hits, total = np.zeros(8 * len(self.slots), np.int64), 0
        for grams in ngram_hashes(text or ""):
            total += len(grams)
            first, second = _slot_pair(grams, self.slots.shape[1])
            for k, plane in enumerate(self.slots):
                masks = plane[first] & plane[second]
                hits[8 * k:8 * k + 8] += np.bincount(masks, minlength=256) @ _BYTE_BITS
        if not total or not self.languages:
            return "und", 0.0
        known = (hits[:len(self.languages)] / total - self.false_positives) / (1 - self.false_positives)
        best = int(known.argmax())
        return self.languages[best], float(np.clip(known[best], 0, 1))


def _slot_pair(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(size - 1)
    return (grams >> np.uint64(40)) & mask, (grams >> np.uint64(16)) & mask


def build_model(known: dict[str, np.ndarray], slots: int = 1 << 18) -> LanguageModel:
    """A model from the n-gram hashes of each language."""
    languages = sorted(known)
    planes = np.zeros((max(1, -(-len(languages) // 8)), slots), np.uint8)
    for k, language in enumerate(languages):
        for places in _slot_pair(known[language], slots):
            planes[k // 8, places] |= np.uint8(1 << k % 8)
    filled = np.array([(planes[k // 8] >> k % 8 & 1).mean() for k in range(len(languages))])
    return LanguageModel(languages, planes, np.minimum(filled**2, 0.999))


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    docs_per_language: int = 500, least_share: float = 5e-5) -> LanguageModel:
    """Learn the n-grams of every language from documents that name theirs.

    About ``docs_per_language`` distinct texts of each language are used, chosen
    by their hash, so copies neither crowd out other texts nor count twice. An n-gram belongs to a language if it makes up
    ``least_share`` of its n-grams, which bounds how many there are, and if no
    other language uses it over ten times as often, which keeps out quotations.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "lang is not null").withColumn("hash", F.xxhash64("text"))
    sizes = {r.lang: r["count"] for r in docs.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return build_model({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)])

    @F.arrow_udf("array<bigint>")
    def grams(texts: pa.Array) -> pa.Array:
        none = np.empty(0, np.uint64)
        return pa.array([np.concatenate([none, *ngram_hashes(t or "")]).view(np.int64) for t in texts.to_pylist()],
                        pa.list_(pa.int64()))

    drawn = docs.where(F.pmod("hash", F.lit(1 << 30)) / float(1 << 30) < share[F.col("lang")]).dropDuplicates(["lang", "hash"])
    counts = drawn.select("lang", F.explode(grams("text")).alias("gram")).groupBy("lang", "gram").count()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("count").alias("n")).collect()}
    if not totals:
        return build_model({})
    total = F.create_map(*[F.lit(x) for item in totals.items() for x in item])
    frequent = counts.select("lang", "gram", (F.col("count") / total[F.col("lang")]).alias("share")).where(
        F.col("share") >= least_share)
    by_gram = frequent.groupBy("gram").agg(F.collect_list(F.struct("lang", "share")).alias("use"),
                                           F.max("share").alias("most"))
    rows = by_gram.select("gram", F.expr("transform(filter(use, u -> u.share * 10 >= most), u -> u.lang)").alias("langs"))
    known: dict[str, list[int]] = {lang: [] for lang in totals}
    for row in rows.collect():
        for lang in row.langs:
            known[lang].append(row.gram)
    return build_model({lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in known.items()})


def predict_language(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """A struct of the predicted language (``lang``) and its ``score`` for a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 KB for every eight languages

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return predict(text)
