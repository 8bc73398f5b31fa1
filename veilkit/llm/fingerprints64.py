"""SimHash fingerprints: one 64-bit value per text, close for texts that share most shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# For each byte value, its eight bits as eight one-byte lanes of a 64-bit integer.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def simhash(text: str, shingle_words: int = 4) -> int:
    """The unsigned SimHash of a text.

    A-Z is lower-cased and words are runs of characters other than ASCII white
    space. Every shingle counts as often as it occurs; a text with fewer words
    than a shingle is one shingle, and one without words has fingerprint 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    lanes = _LANES[hashes.astype("<u8").view(np.uint8).reshape(n, 8)]
    # A lane holds up to 255, so sums are taken over that many shingles at a time.
    sums = np.add.reduceat(lanes, np.arange(0, n, 255), axis=0)
    counts = sums.view(np.uint8).reshape(len(sums), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as a long with the same 64 bits; null texts count as empty."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t or "", shingle_words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return fingerprint(text)


def fingerprint_hex(fingerprint: Column) -> Column:
    """Sixteen lowercase hex digits of a fingerprint."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
