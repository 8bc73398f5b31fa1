"""Benchmark decontamination: find test items that training documents contain.

The test items form a BM25 inverted index, and every passage of every training
document is a query. Weights are scaled so that an item scores 1 against
itself; all items above a threshold are retrieved, not a top list. As in
block-max WAND, upper bounds save most of the scoring: first the largest weight
of each word over all items, then its largest weight in each block of items.
What remains is scored exactly, and the words of question and answer are
compared in order before an item counts as leaked.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
LEAKS = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"
_LEAKS_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                   ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
_ITEMS_PER_INDEX, _ITEMS_PER_BLOCK = 1024, 4
_WORDS_AT_ONCE = 1 << 18
_ONE = 4096  # weights are held as integers, rounded up, so bounds never fall short


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str | None) -> tuple[list[str], list[str]]:
    """Words before and in the last sentence; a single sentence has its last quarter as the answer."""
    sentences = [w for w in map(words_of, re.split(r"(?<=[.!?])\s+|\n", text or "")) if w]
    if len(sentences) > 1:
        return [w for s in sentences[:-1] for w in s], sentences[-1]
    words = sentences[0] if sentences else []
    cut = len(words) - len(words) // 4
    return words[:cut], words[cut:]


def overlap(part: list[str], passage: list[str], shingle_words: int = 5) -> float:
    """Share of a part's shingles that the passage has; 1 for a part without words."""
    n = min(shingle_words, len(part))
    if n == 0:
        return 1.0
    wanted = set(zip(*(part[k:] for k in range(n))))
    return len(wanted & set(zip(*(passage[k:] for k in range(n))))) / len(wanted)


@dataclass(frozen=True)
class Item:
    item_id: int
    question: list[str]
    answer: list[str]
    weights: dict[int, float]


class BenchmarkIndex:
    """BM25 index of up to about a thousand test items, with block maxima."""

    def __init__(self, items: list[tuple[int, str | None]], document_frequency: Counter, n_items: int,
                 mean_words: float, k1: float = 1.2, b: float = 0.75):
        self.vocabulary: dict[str, int] = {}
        self.items: list[Item] = []
        self.passage_words = 32
        for item_id, text in sorted(items, key=lambda i: (i[0] is None, i[0] or 0, i[1] or "")):
            question, answer = question_and_answer(text)
            words = question + answer
            if not words:
                continue
            raw = {}
            for word, tf in Counter(words).items():
                df = document_frequency[word]
                idf = math.log(1 + (n_items - df + 0.5) / (df + 0.5))
                raw[self.vocabulary.setdefault(word, len(self.vocabulary))] = (
                    idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(words) / mean_words)))
            own = sum(raw.values())
            self.items.append(Item(item_id, question, answer, {t: w / own for t, w in raw.items()}))
            self.passage_words = max(self.passage_words, len(words))
        blocks = -(-len(self.items) // _ITEMS_PER_BLOCK)
        self.block_max = np.zeros((len(self.vocabulary), blocks), np.uint16)
        for k, item in enumerate(self.items):
            column = self.block_max[:, k // _ITEMS_PER_BLOCK]
            terms = np.fromiter(item.weights, np.int64)
            weights = np.ceil(np.fromiter(item.weights.values(), float) * _ONE).astype(np.uint16)
            column[terms] = np.maximum(column[terms], weights)
        self.term_max = self.block_max.max(axis=1, initial=0).astype(float)

    def search(self, texts: list[str], threshold: float, min_overlap: float) -> list[list[dict]]:
        """The leaked items of each text, best score first."""
        found: list[list[dict]] = []
        batch: list[list[str]] = []
        size = 0
        for text in texts:
            batch.append(words_of(text))
            size += len(batch[-1])
            if size >= _WORDS_AT_ONCE:
                found += self._search_words(batch, threshold, min_overlap)
                batch, size = [], 0
        return found + self._search_words(batch, threshold, min_overlap)

    def _search_words(self, docs: list[list[str]], threshold: float, min_overlap: float) -> list[list[dict]]:
        best: list[dict[int, dict]] = [{} for _ in docs]
        for doc, start in self._passages(docs, threshold):
            words = docs[doc][start:start + 2 * self.passage_words]
            terms = set(map(self.vocabulary.get, words))
            for k in self._candidates(terms, threshold):
                item = self.items[k]
                score = sum(w for t, w in item.weights.items() if t in terms)
                if score < threshold or best[doc].get(k, {"score": 0})["score"] >= score:
                    continue
                overlaps = overlap(item.question, words), overlap(item.answer, words)
                if min(overlaps) >= min_overlap:
                    best[doc][k] = {"item_id": item.item_id, "score": min(1.0, score),
                                    "question_overlap": overlaps[0], "answer_overlap": overlaps[1]}
        return [sorted(b.values(), key=lambda leak: -leak["score"]) for b in best]

    def _passages(self, docs: list[list[str]], threshold: float) -> Iterator[tuple[int, int]]:
        """(document, first word) of passages that pass the bounds.

        A document is cut into steps as long as the longest item, and a passage
        is two steps in a row, so every item lies whole in some passage.
        """
        lengths = np.array([len(d) for d in docs], np.int64)
        if not lengths.sum() or not self.items:
            return
        steps = -(-lengths // self.passage_words)
        first = np.cumsum(steps) - steps
        codes = np.concatenate([np.fromiter(map(self.vocabulary.get, d, repeat(-1)), np.int64, len(d)) for d in docs])
        offset = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        step = np.repeat(first, lengths) + offset // self.passage_words
        known = codes >= 0
        keys = np.unique(step[known] * len(self.vocabulary) + codes[known])
        step, term = np.divmod(keys, len(self.vocabulary))
        n = int(steps.sum())
        doc_of = np.repeat(np.arange(len(docs)), steps)
        follows = np.append(doc_of[1:] == doc_of[:-1], False)
        least = threshold * _ONE
        bound = np.bincount(step, self.term_max[term], n)
        passes = bound + np.where(follows, np.append(bound[1:], 0), 0) >= least
        needed = passes | np.append(False, passes[:-1])
        chosen = needed[step]
        step, term = step[chosen], term[chosen]
        if not len(step):
            return
        starts = np.flatnonzero(np.append(True, step[1:] != step[:-1]))
        at_once = max(1, (1 << 22) // self.block_max.shape[1])
        sums = np.zeros((n, self.block_max.shape[1]), np.uint32)
        for low in range(0, len(starts), at_once // 64 + 1):
            part = starts[low:low + at_once // 64 + 1]
            end = starts[low + len(part)] if low + len(part) < len(starts) else len(term)
            sums[step[part]] = np.add.reduceat(self.block_max[term[part[0]:end]], part - part[0], axis=0, dtype=np.uint32)
        sums[:-1] += np.where(follows[:-1, None], sums[1:], 0)
        for passage in np.flatnonzero((sums >= least).any(axis=1) & passes):
            yield int(doc_of[passage]), int(passage - first[doc_of[passage]]) * self.passage_words

    def _candidates(self, terms: set[int | None], threshold: float) -> Iterator[int]:
        """Items of the blocks whose maxima for these words reach the threshold."""
        bounds = self.block_max[[t for t in terms if t is not None]].sum(axis=0, dtype=np.int64)
        for block in np.flatnonzero(bounds >= threshold * _ONE):
            yield from range(block * _ITEMS_PER_BLOCK, min(len(self.items), (block + 1) * _ITEMS_PER_BLOCK))


def build_indexes(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> list[BenchmarkIndex]:
    """One index for each thousand test items or so, with word statistics over all of them.

    Only one part of the benchmark is on the driver at a time, besides the
    indexes, whose size is that of the benchmark's own words.
    """
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item_id"), F.col(text_col).alias("text")).distinct()
    n = items.count()
    parts = max(1, -(-n // _ITEMS_PER_INDEX))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    frequency: Counter = Counter()
    total = 0
    for k in range(parts):
        for row in items.where(part == k).collect():
            words = words_of(row.text)
            total += len(words)
            frequency.update(set(words))
    return [BenchmarkIndex([tuple(r) for r in items.where(part == k).collect()], frequency, n, max(1.0, total / max(1, n)))
            for k in range(parts)]


def _search_column(shared: Broadcast, text: Column, threshold: float, min_overlap: float) -> Column:
    """Search one index, whose size is bounded by its number of items."""

    @F.arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.search(texts.to_pylist(), threshold, min_overlap), _LEAKS_ARROW)

    return search(text)


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", leaks_col: str = "leaks",
               threshold: float = 0.6, min_overlap: float = 0.8) -> DataFrame:
    """Add the array of test items that each document contains.

    An item is retrieved if a passage has at least ``threshold`` of its BM25
    weight, and kept if at least ``min_overlap`` of the five-word shingles both
    of its question and of its answer stand in that passage. Null and empty
    texts contain nothing, and items without words are never found. Repeated
    items count once for each id.
    """
    columns = [_search_column(docs.sparkSession.sparkContext.broadcast(index), F.col(text_col), threshold, min_overlap)
               for index in build_indexes(benchmark)]
    return docs.withColumn(leaks_col, F.concat(*columns))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that contain no test item, with their own columns only."""
    leaks_col = "_leaks"
    while leaks_col in docs.columns:
        leaks_col = "_" + leaks_col
    return with_leaks(docs, benchmark, text_col, leaks_col).where(F.size(leaks_col) == 0).select(*docs.columns)
