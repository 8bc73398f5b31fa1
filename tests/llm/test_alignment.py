import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from veilkit.llm.alignment import PieceTokens, RankTokens, align_documents, links

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["", None, " ", "one text", "one text, and one more", "antidisestablishmentarianism  \t\n x", "<|endoftext|> is text, <s> too",
         "a \N{LOWER ONE EIGHTH BLOCK} b", "éé \U0001f642\U0001f642日本語", "ﬁ ½ \u0000 ﻿", "<0x41> A", "word " * 2000]


def byte_values():
    """The bytes that byte-level tokens stand for: printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def plain_alignment(texts):
    a_all = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_all.encode_special_tokens = True
    b_all, value = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model")), byte_values()
    docs = []
    for text in texts:
        a, b, whole = [], [], f" {text}".encode()
        if text:
            encoded = a_all.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(value[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
            b = [(i, bytes([int(p[3:5], 16)]) if 3 <= i < 259 else p.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode())
                 for i in b_all.encode(text) for p in [b_all.id_to_piece(i)]]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            docs.append(None)
            continue
        groups, pairs = [], []
        group = ([], [])
        a, b = a[::-1], b[::-1]
        a_from = b_from = 0
        while a or b:
            if a and b:
                pairs.append((a[-1][0], b[-1][0]))
            a_to, b_to = a_from + len(a[-1][1]), b_from + len(b[-1][1])
            if a_to <= b_to:
                group[0].append(str(a.pop()[0]))
                a_from = a_to
            if b_to <= a_to:
                group[1].append(str(b.pop()[0]))
                b_from = b_to
            if a_to == b_to:
                groups.append(group)
                group = ([], [])
        docs.append((groups, pairs))
    counts = Counter(p for d in docs if d for p in set(d[1]))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else
            (sum(len(a) for a, _ in d[0]), sum(len(b) for _, b in d[0]), len(d[0]), len(d[1]), sum(counts[p] == most[p[0]] for p in d[1]),
             sum(counts[p] for p in d[1]),
             hashlib.sha256(";".join(f"{','.join(a)}|{','.join(b)}" for a, b in d[0]).encode()).hexdigest()) for d in docs]


def test_documents_equal_a_plain_alignment(spark):
    rng = random.Random(4)
    words = ["tokenizer", "unbelievable", "São", "Paulo", "12345", "...", "x=y", "\n", "mañana", "é"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    expected = dict(enumerate(plain_alignment(texts)))
    for part_bytes in (2**24, 300):
        assert {r.doc_id: tuple(r)[1:] for r in align_documents(docs, part_bytes=part_bytes).collect()} == expected
    assert align_documents(docs.limit(0)).count() == 0


def test_links_are_all_overlaps():
    rng = random.Random(5)
    for _ in range(300):
        size = rng.randint(1, 12)
        a, b = [np.array(sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size})) for _ in range(2)]
        found = list(zip(*[x.tolist() for x in links(a, b)]))
        spans = [list(zip([0, *x[:-1].tolist()], x.tolist())) for x in (a, b)]
        assert found == [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]


def test_token_bytes():
    value = byte_values()
    vocabulary = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).get_vocab()
    tokens = RankTokens(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).bytes
    assert all(tokens[i] == bytes(value[c] for c in t) for t, i in vocabulary.items() if i < len(tokens))
    assert PieceTokens(os.path.join(FOLDER, "piece_bpe_32k.model")).bytes[3:5] == [b"\0", b"\1"]
