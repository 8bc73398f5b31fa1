"""Fingerprints of texts that tell how much two versions have in common.

A fingerprint is an invertible Bloom lookup table of the digests of a text's
paragraphs. Subtracting the tables of two versions cancels what they share, and
peeling the rest recovers the digests that only one of them has. A table can
only hold so many differences; if peeling fails, both texts are sketched again
in larger tables.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b64encode
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Paragraphs end at line breaks; long ones are cut at ends of sentences or after 200 characters.
PARAGRAPH = re.compile(r"[^\n.!?]{1,200}[.!?]*|[.!?]+")
CELLS = 12
_CHARS_AT_ONCE = 4_000_000
_STRETCH_BYTES = 1 << 26


def paragraph_digests(text: str) -> np.ndarray:
    """One 64-bit digest for each paragraph; a repeated paragraph gets another one each time."""
    found = PARAGRAPH.findall(text)
    digests = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    if len(set(found)) < len(found):
        order = np.argsort(digests, kind="stable")
        new = np.append(True, digests[order][1:] != digests[order][:-1])
        nth = np.arange(len(found)) - np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))
        digests[order] = _mix(digests[order] + nth.astype(np.uint64)) * (nth > 0) + digests[order] * (nth == 0)
    return digests


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


class Tables:
    """Tables of many texts side by side: per cell a count, a sum of digests and a sum of their checks."""

    def __init__(self, cells: np.ndarray, seed: int = 0):
        self.third = np.maximum(1, cells // 3).astype(np.int64)
        self.start = np.cumsum(3 * self.third) - 3 * self.third
        self.salts = [np.uint64(((k + 1) * 0x9E3779B97F4A7C15 + seed) % 2**64) for k in range(3)]
        n = int(3 * self.third.sum())
        self.count, self.digests, self.checks = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)

    def add(self, owner: np.ndarray, digests: np.ndarray, sign: np.ndarray | int = 1) -> None:
        """Add digests to the tables of their owners, or take them out with sign -1."""
        checks = _mix(digests + np.uint64(1))
        sign = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
        for k, salt in enumerate(self.salts):
            places = _mix(digests ^ salt) >> np.uint64(11)
            cell = self.start[owner] + k * self.third[owner] + (places % self.third[owner].astype(np.uint64)).astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.add.at(self.digests, cell, digests * sign.astype(np.uint64))
            np.add.at(self.checks, cell, checks * sign.astype(np.uint64))

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """How many digests each table gave up, and whether it is empty then."""
        owner_of = np.repeat(np.arange(len(self.third)), 3 * self.third)
        recovered = np.zeros(len(self.third), np.int64)
        while True:
            single = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[single]
            digests = self.digests[single] * sign.astype(np.uint64)
            pure = _mix(digests + np.uint64(1)) == self.checks[single] * sign.astype(np.uint64)
            if not pure.any():
                break
            # A digest that is alone in several cells comes out once.
            keys, first = np.unique(np.stack([owner_of[single][pure].astype(np.uint64), digests[pure]]), axis=1,
                                    return_index=True)
            owner = keys[0].astype(np.int64)
            self.add(owner, keys[1], -sign[pure][first])
            recovered += np.bincount(owner, minlength=len(recovered))
        left = (self.count != 0) | (self.digests != 0)
        return recovered, np.bincount(owner_of, left, len(recovered)) == 0


def fingerprints(texts: list[np.ndarray], cells: int = CELLS) -> list[str]:
    """The table of each text as base64: counts, digests and checks of its cells."""
    tables = Tables(np.full(len(texts), cells))
    tables.add(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate([*texts, np.empty(0, np.uint64)]))
    width = 3 * (cells // 3)
    parts = [part.astype(kind).reshape(-1, width) for part, kind in
             ((tables.count, "<u4"), (tables.digests, "<u8"), (tables.checks & np.uint64(0xFFFF), "<u2"))]
    return [b64encode(b"".join(p[k].tobytes() for p in parts)).decode() for k in range(len(texts))]


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Share of paragraphs that two versions have in common, from the differences that peeling recovers.

    Tables start with the cells of a fingerprint and grow until every pair is
    recovered whole. Two texts without paragraphs are alike.
    """
    total = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64)
    differing = np.zeros(len(total), np.int64)
    open_ = np.arange(len(total))
    attempt = 0
    while len(open_):
        cells = np.full(len(open_), CELLS) if attempt == 0 else np.maximum(
            2 * CELLS, (0.75 * total[open_] * 2.0**(attempt - 1)).astype(np.int64))
        tables = Tables(cells, attempt)
        for side, sign in ((left, 1), (right, -1)):
            chosen = [side[k] for k in open_]
            tables.add(np.repeat(np.arange(len(open_)), [len(c) for c in chosen]), np.concatenate(chosen), sign)
        recovered, whole = tables.peel()
        differing[open_[whole]] = recovered[whole]
        open_ = open_[~whole]
        attempt += 1
    return 1 - differing / np.maximum(1, total)


def _compare_with_next(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with its edited version and with the next text.

    Rows come sorted by stretch; the last row of a stretch is the guest that
    follows its last document and has no result of its own.
    """
    waiting: list[dict] = []
    size = 0
    for batch in batches:
        for row in batch.to_pylist():
            if row["guest"] and waiting and waiting[-1]["guest"] and waiting[-1]["stretch"] == row["stretch"]:
                continue
            waiting.append(row)
            size += len(row["text"])
            if size > _CHARS_AT_ONCE and len(waiting) > 1:
                yield _compared(waiting)
                waiting, size = waiting[-1:], len(waiting[-1]["text"])
    if waiting:
        yield _compared(waiting)


def _compared(rows: list[dict]) -> pa.RecordBatch:
    digests = [paragraph_digests(row["text"]) for row in rows]
    own = [k for k in range(len(rows) - 1) if not rows[k]["guest"]]
    edited = []
    for k in own:
        text = rows[k]["text"]
        half = len(text) // 2
        edited.append(text[:len(text) - half] + rows[k + 1]["text"][:half])
    edited_digests = [paragraph_digests(text) for text in edited]
    originals = [digests[k] for k in own]
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([rows[k]["doc_id"] for k in own], pa.int64()),
        "n_chars": pa.array([len(rows[k]["text"]) for k in own], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array(fingerprints(originals), pa.string()),
        "edited_fingerprint": pa.array(fingerprints(edited_digests), pa.string()),
        "near_edited": pa.array(likeness(originals, edited_digests), pa.float64()),
        "near_next": pa.array(likeness(originals, [digests[k + 1] for k in own]), pa.float64()),
    })


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version whose end comes from the next document.

    The last half of the characters is replaced by as many from the start of
    the document with the next higher id, or all it has; the last document is
    followed by the first. Null texts are empty, null ids come first, and
    documents with one id follow each other in an order that depends on their
    texts alone.

    Documents are dealt into stretches of consecutive ids, one for each task and
    of about ``_STRETCH_BYTES`` at most, so tasks grow in number and not in size.
    Each stretch also gets the first document of the next one, so texts move once.
    """
    spark = docs.sparkSession
    # Null ids sort below all others.
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2**63)).alias("place"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // _STRETCH_BYTES))
    steps = [k / parts for k in range(1, parts)]
    bounds = sorted(set(texts.select(F.col("place").cast("double").alias("at")).approxQuantile("at", steps, 0.1 / parts)))
    splits = [float("-inf"), *bounds, float("inf")] if bounds else [float("-inf"), 0.0, float("inf")]
    stretches = Bucketizer(splits=splits, inputCol="at", outputCol="stretch").transform(
        texts.withColumn("at", F.col("place").cast("double"))).withColumn("stretch", F.col("stretch").cast("int"))
    firsts = stretches.groupBy("stretch").agg(F.min("place").alias("place")).orderBy("stretch").collect()
    guests = spark.createDataFrame([(firsts[(k + 1) % len(firsts)].place, f.stretch) for k, f in enumerate(firsts)],
                                   "place long, host int")  # one row for each stretch
    dealt = (stretches.join(F.broadcast(guests), "place", "left")
             .select("doc_id", "place", "text", F.explode(F.expr(
                 "filter(array(struct(stretch, false AS guest), struct(host AS stretch, true AS guest)), "
                 "s -> s.stretch IS NOT NULL)")).alias("s"))
             .select("doc_id", "place", "text", "s.*"))
    ordered = dealt.repartitionById(len(splits) - 1, F.col("stretch")).sortWithinPartitions("stretch", "guest", "place", F.xxhash64("text"))
    return ordered.select("doc_id", "text", "stretch", "guest").mapInArrow(
        _compare_with_next,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")
