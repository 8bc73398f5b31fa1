"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all pieces are then packed by
best-fit decreasing, in many partitions at once. Bounds from dual-feasible
functions say how few sequences a partition could need. Partitions that meet
their bound are finished. The others exchange documents: the pieces of their
emptiest sequences go to a common pool, which is dealt out anew and packed
again, until the pool fits into one partition or all bounds are met.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilkit.operators.components import checkpointed

# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                              ("ids_crc32", pa.int64())]))


def read_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of ranks, with the id after them for ``END_OF_TEXT``."""
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(tokenizer: tiktoken.Encoding, text: str, separator: int = 0) -> np.ndarray:
    """Ids of a text and the separator after it, as little-endian unsigned 32-bit integers.

    ``END_OF_TEXT`` in a text is one token, as it is for the tokenizer's own library.
    """
    ids = tokenizer.encode_to_numpy(text, allowed_special="all")
    return np.append(ids, separator).astype("<u4")


def cut(ids: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(start, piece) of a document; only the first piece may be shorter than the others."""
    first = len(ids) % size or size
    yield 0, ids[:first]
    for start in range(first, len(ids), size):
        yield start, ids[start:start + size]


def pieces_column(text: Column, ranks_path: str, size: int, separator: int = 0) -> Column:
    """The pieces of a text as an array of (piece, start, length, ids_crc32)."""
    cache: dict[str, tiktoken.Encoding] = {}

    @F.arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        if not cache:
            cache["tokenizer"] = read_tokenizer(ranks_path)
        return pa.array(
            [[{"piece": k, "start": start, "length": len(part), "ids_crc32": zlib.crc32(part.tobytes())}
              for k, (start, part) in enumerate(cut(token_ids(cache["tokenizer"], text or "", separator), size))]
             for text in texts.to_pylist()], _PIECES)

    return pieces(text)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences.

    Longest pieces come first, each into the sequence with the least room that
    still holds it. ``open_rooms`` has a bit for each room that some sequence
    has, so the best fit is its lowest bit at or above the length.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: dict[int, list[int]] = defaultdict(list)
    open_rooms, used = 0, 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fits = open_rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen, used = size, used, used + 1
        sequence[k], offset[k] = chosen, size - room
        if room > length:
            with_room[room - length].append(chosen)
            open_rooms |= 1 << (room - length)
    return sequence, offset, used


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the number of sequences, the best of two families of dual-feasible functions.

    A function f is dual feasible if lengths that fit into one sequence never
    add up to more than 1 after f; then the sum of f over all pieces is a bound.
    """
    value, n = np.unique(lengths, return_counts=True)
    if not len(value):
        return 0
    best = int((value * n).sum())
    for t in range(1, size // 2 + 1):  # drops pieces below t and rounds their complements up to whole sequences
        best = max(best, int((np.where(value > size - t, size, np.where(value >= t, value, 0)) * n).sum()))
    bound = -(-best // size)
    for k in range(1, 21):  # rounds lengths down to multiples of 1/k, but keeps those that are multiples of 1/(k+1)
        scaled = value * (k + 1)
        whole = scaled % size == 0
        total = int((np.where(whole, value * k, scaled // size * size) * n).sum())
        bound = max(bound, -(-total // (size * k)))
    return bound


def _pack(pieces: DataFrame, parts: int, size: int, round_: int) -> DataFrame:
    """Pack each of the given number of random parts; ``again`` marks pieces for the next round."""
    schema = pieces.drop("sequence_id", "offset", "again").schema
    names = schema.names
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        table = table.sort_by([(name, "ascending") for name in ("length", "doc_id", "piece", "ids_crc32")])
        lengths = table["length"].to_numpy()
        sequence, offset, used = best_fit_decreasing(lengths, size)
        filled = np.bincount(sequence, lengths, used)
        # Each sequence above the bound sends itself and the next emptiest ones to the exchange.
        above = used - fewest_sequences(lengths, size)
        again = np.zeros(used, bool)
        again[np.argsort(filled, kind="stable")[:8 * above]] = True
        return (table.select(names)
                .append_column("sequence_id", pa.array((round_ << 56) + (part << 24) + sequence))
                .append_column("offset", pa.array(offset))
                .append_column("again", pa.array((again & (filled < size))[sequence])))

    dealt = pieces.select(*names, F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(round_)), F.lit(parts)).alias("_part"))
    return dealt.groupBy("_part").applyInArrow(pack, f"{out}, sequence_id bigint, offset bigint, again boolean")


def pack_documents(docs: DataFrame, ranks_path: str | None = None, size: int = 2048, separator: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", part_pieces: int = 50_000) -> DataFrame:
    """Place every token of every document in a training sequence.

    A document is its token ids and the separator id, so null and empty texts
    are one separator. Repeated rows are packed each time. ``part_pieces`` is
    how many pieces are packed together, whatever their total number.

    Args:
        ranks_path: file of byte-level BPE ranks that all executors can read;
            by default byte_bpe_50k.tiktoken in the folder ``TOKENIZER_DIR`` names.

    Returns:
        doc_id, piece, start and length (in tokens), ids_crc32, sequence_id and offset.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = checkpointed(docs.select(F.col(id_col).alias("doc_id"),
                                      F.explode(pieces_column(F.col(text_col), ranks_path, size, separator)).alias("p"))
                          .select("doc_id", "p.*"))
    done, pool, n = [], pieces, pieces.count()
    for round_ in range(127):
        parts = max(1, -(-n // part_pieces))
        packed = checkpointed(_pack(pool, parts, size, round_))
        left = packed.where("again").count() if parts > 1 else 0
        # A pool that no longer shrinks is packed as well as this method can.
        if left == 0 or left > 0.9 * n and round_:
            done.append(packed)
            break
        done.append(packed.where("not again"))
        pool, n = packed.where("again"), left
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
