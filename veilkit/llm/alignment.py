"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both tokenizers cut the same bytes. A dictionary from the ends of one tokenizer's
tokens to their index is looked up with the ends of the other's. Ends found in
both cut the two id lists into groups, the smallest stretches that both
tokenizers agree on. Two tokens are linked if their bytes overlap, and a pair of
ids counts the documents that hold it linked.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import count, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilkit.llm.packing import read_tokenizer
from veilkit.operators.components import checkpointed
from veilkit.session import fresh_dir

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # what a piece holds in place of a space
PAIR_BASE = 2**31  # a pair of ids is kept as first * PAIR_BASE + second


class RankTokens:
    """A byte-level BPE tokenizer from a file of ranks, and the bytes of its tokens."""

    def __init__(self, path: str):
        self.tokenizer: tiktoken.Encoding = read_tokenizer(path)
        self.bytes = [self.tokenizer.decode_single_token_bytes(k) for k in range(self.tokenizer.n_vocab)]
        self.lengths = np.array([len(b) for b in self.bytes])

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        return (self.tokenizer.encode_ordinary(" " + t) for t in texts)


class PieceTokens:
    """A SentencePiece tokenizer, which puts a space before each text, and the bytes of its tokens."""

    def __init__(self, path: str):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = self.tokenizer.id_to_piece(list(range(self.tokenizer.get_piece_size())))
        self.bytes = [bytes([int(p[1:-1], 16)]) if self.tokenizer.is_byte(k) else p.replace(SPACE, " ").encode() for k, p in enumerate(pieces)]
        self.lengths = np.array([len(b) for b in self.bytes])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


def common_ends(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte offset where a token of both ends, in order: how many tokens of each end by then."""
    a_index = dict(zip(a_ends, count(1)))
    found = np.fromiter(map(a_index.get, b_ends, repeat(0)), np.int64, len(b_ends))
    return found[found > 0], np.flatnonzero(found) + 1


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index in A, index in B) of every two tokens whose bytes overlap, in order.

    The bytes between two neighbouring ends, of either tokenizer, belong to one
    link. Where both have an end, all links of the group before it are complete.
    """
    is_end = np.zeros((2, int(a_ends[-1]) + 1), bool)
    is_end[0, a_ends], is_end[1, b_ends] = True, True
    ends = np.flatnonzero(is_end[0] | is_end[1])
    before = is_end[:, ends]
    return tuple(np.cumsum(before, axis=1) - before)


class Writer:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, a_size: int, b_size: int):
        self.a = {mark: np.array([f"{k}{mark}" for k in range(a_size)], object) for mark in ",|"}
        self.b = {mark: np.array([f"{k}{mark}" for k in range(b_size)], object) for mark in ",;"}

    def write(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
        a_words, b_words = self.a[","][a], self.b[","][b]
        a_words[a_cuts - 1], b_words[b_cuts - 1] = self.a["|"][a[a_cuts - 1]], self.b[";"][b[b_cuts - 1]]
        words = np.empty(len(a) + len(b), object)
        a_size, b_size = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        words[np.arange(len(a)) + np.repeat(b_cuts - b_size, a_size)] = a_words
        words[np.arange(len(b)) + np.repeat(a_cuts, b_size)] = b_words
        return "".join(words.tolist())[:-1]


ALIGNED = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])
NOTHING = (0, 0, 0, 0, "", [], [])


def align(text: str | None, a_tokens: RankTokens, b_tokens: PieceTokens, a: list[int], b: list[int], writer: Writer) -> tuple:
    """The values of ``ALIGNED`` for a text and its ids; nothing for texts that a tokenizer doesn't give back."""
    if not text:
        return NOTHING
    whole = b" " + text.encode()
    if any(b"".join(map(tokens.bytes.__getitem__, ids)) != whole for tokens, ids in ((b_tokens, b), (a_tokens, a))):
        return NOTHING
    a, b = np.array(a), np.array(b)
    a_ends, b_ends = np.cumsum(a_tokens.lengths[a]), np.cumsum(b_tokens.lengths[b])
    a_cuts, b_cuts = common_ends(a_ends.tolist(), b_ends.tolist())
    from_a, to_b = links(a_ends, b_ends)
    pairs, times = np.unique(a[from_a] * PAIR_BASE + b[to_b], return_counts=True)
    groups = hashlib.sha256(writer.write(a, b, a_cuts, b_cuts).encode()).hexdigest()
    return len(a), len(b), len(a_cuts), len(from_a), groups, pairs, times.astype(np.int32)


def _align_batches(a_path: str, b_path: str, part_bytes: int) -> Callable:
    """Align the texts of a task; ``part`` changes after every ``part_bytes`` bytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        a_tokens, b_tokens = RankTokens(a_path), PieceTokens(b_path)
        writer, task, read = Writer(len(a_tokens.bytes), len(b_tokens.bytes)), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                piece = batch.slice(start, 500)
                texts = piece.column(1).to_pylist()
                given = [t or "" for t in texts]
                rows = [align(t, a_tokens, b_tokens, a, b, writer) for t, a, b in zip(texts, a_tokens.encode(given), b_tokens.encode(given))]
                part = (task << 32) + read // part_bytes
                read += sum(map(len, given))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), ALIGNED)]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array([part] * len(piece), pa.int64()), *columns],
                                                 ["doc_id", "part", *ALIGNED.names])

    return run


def align_documents(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text", part_bytes: int = 2**24) -> DataFrame:
    """Align two tokenizers on every text and weigh the links by how many documents share them.

    Each text is encoded once. Documents are kept in parts of about
    ``part_bytes`` of text; a part looks up the counts of its own pairs of ids,
    so nothing as large as the corpus or its vocabulary of pairs is held in one
    place. Null and empty texts, and texts that a tokenizer changes (as one
    does that holds the piece's mark for a space), have no tokens. Repeated rows
    are documents of their own.

    Args:
        a_path: file of byte-level BPE ranks; b_path: a SentencePiece model.
            By default byte_bpe_50k.tiktoken and piece_bpe_32k.model in the
            folder ``TOKENIZER_DIR`` names. All executors must be able to read them.

    Returns:
        doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
        count is the highest of all pairs with the same first id), count_sum
        (of the counts over all links) and groups_sha256.
    """
    a_path = a_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    folder = fresh_dir(spark, "alignment")
    docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        _align_batches(a_path, b_path, part_bytes),
        f"doc_id {id_type}, part bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "pairs array<bigint>, times array<int>").write.parquet(folder)
    aligned = spark.read.parquet(folder)
    # counts per part first: few rows leave a task, however common a pair is
    by_part = checkpointed(aligned.select("part", F.explode("pairs").alias("pair")).groupBy("part", "pair").count())
    counts = by_part.groupBy("pair").agg(F.sum("count").alias("docs"))
    first = F.shiftright("pair", 31)
    best = counts.groupBy(first.alias("first")).agg(F.max("docs").alias("most"))
    weighed = counts.withColumn("first", first).join(best, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("is_best"))
    known = by_part.select(F.col("part").alias("of_part"), "pair").join(weighed, "pair")

    def weigh(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        pair, count, is_best = (known[c].to_numpy() for c in ("pair", "docs", "is_best"))
        sizes = docs["pairs"].str.len().to_numpy()
        sums = np.zeros((2, len(docs)), np.int64)
        if len(pair):
            place = np.searchsorted(pair, np.concatenate(docs["pairs"].to_numpy()))
            times = np.concatenate(docs["times"].to_numpy()).astype(np.int64)
            at = np.append(0, np.cumsum(sizes))
            for row, values in enumerate((is_best[place] * times, count[place] * times)):
                total = np.append(0, np.cumsum(values))
                sums[row] = total[at[1:]] - total[at[:-1]]
        return docs.drop(columns=["part", "pairs", "times"]).assign(n_best=sums[0], count_sum=sums[1])

    return aligned.groupBy("part").cogroup(known.groupBy("of_part")).applyInPandas(
        weigh, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"
    ).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
