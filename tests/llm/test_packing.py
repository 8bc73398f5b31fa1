import os
import random
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from veilkit.llm.packing import best_fit_decreasing, fewest_sequences, pack_documents, read_tokenizer, token_ids

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["", None, "Hello  world\n\n it's 12½ ²x", "<|endoftext|> starts", "in <|endoftext|><|endoftext|>the middle", "ends\n <|endoftext|>", "<|endoftext|",  "   tab\t", "日本語 🙂🙂 ñandú ÉCOLE",
         "word " * 3000, "x" * 9000]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def check(rows, texts, plain, size):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == set(range(len(texts)))
    for k, text in enumerate(texts):
        ids, at = np.array(plain(text), "<u4"), 0
        for n, r in enumerate(sorted(by_doc[k], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (n == 0 or r.length == size)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(by_sequence)


def test_every_token_has_one_place(spark, plain):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices(["alpha", "beta,", "Gamma", "ñu"], k=rng.randint(0, 150))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("x", "length")
    for part_pieces, spare in ((50_000, 1), (60, 12)):
        rows = pack_documents(docs, size=256, part_pieces=part_pieces).collect()
        used = check(rows, texts, plain, 256)
        assert used <= fewest_sequences(np.array([r.length for r in rows]), 256) + spare
    assert pack_documents(docs.limit(0)).count() == 0
    assert pack_documents(docs.union(docs)).count() == 2 * pack_documents(docs).count()


def test_ids_equal_the_reference_tokenizer(plain):
    tokenizer = read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    assert [token_ids(tokenizer, t or "").tolist() for t in TEXTS] == [plain(t) for t in TEXTS]


def fewest(lengths, size):
    best = len(lengths)
    for order in set(permutations(lengths)):
        used, room = 0, 0
        for length in order:
            if length > room:
                used, room = used + 1, size
            room -= length
        best = min(best, used)
    return best


def test_bound_holds_and_packing_is_near_it():
    rng = random.Random(6)
    for _ in range(60):
        lengths = np.array([rng.randint(1, 12) for _ in range(rng.randint(1, 7))])
        optimum = fewest(lengths.tolist(), 12)
        assert fewest_sequences(lengths, 12) <= optimum <= best_fit_decreasing(lengths, 12)[2]
    assert fewest_sequences(np.array([7, 7, 7]), 12) == 3
    assert fewest_sequences(np.array([], int), 12) == 0
