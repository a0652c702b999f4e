"""Token alignment against a plain version that walks through the tokens of both tokenizers."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vodlens.llm import token_alignment as ta

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.BYTE_TOKENIZER, ta.PIECE_TOKENIZER)]
TEXTS = [
    None, "", " ", "Hello world", "hello  world\n\n", "don't <|endoftext|> </s> <unk> <0x41>", "naïve café 東京 🙂🙂", "a▁b", "\x00﻿x",
    "the cat and the dog and the cat", "the cat and the dog and the cat", "1234567890 " * 30, "=" * 5000, " " * 9000 + "x", "word " * 40_000, "ก" * 900,
]


def plain(docs):
    slow = Tokenizer.from_file(FILES[0])
    slow.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = ta._byte_characters()
    links, rows = [], []
    for _, text in docs:
        groups, whole = [], (" " + (text or "")).encode()
        if text:
            a = slow.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)]
            b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
            if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
                i = j = 0
                while i < len(a):
                    own, size = ([a[i][0]], [b[j][0]]), [len(a[i][1]), len(b[j][1])]
                    i, j = i + 1, j + 1
                    while size[0] != size[1]:
                        if size[0] < size[1]:
                            own[0].append(a[i][0])
                            size[0] += len(a[i][1])
                            i += 1
                        else:
                            own[1].append(b[j][0])
                            size[1] += len(b[j][1])
                            j += 1
                    groups.append(own)
        linked = Counter()
        for x, y in groups:
            for p, n in Counter(x).items():
                for q, m in Counter(y).items():
                    linked[p, q] += n * m
        links.append(linked)
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(linked.values()), sha256(written.encode()).hexdigest() if groups else ""))
    counts = Counter(p for own in links for p in own)
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(doc_id, *row[:4], sum(n for p, n in own.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in own.items()), row[4])
            for (doc_id, _), row, own in zip(docs, rows, links, strict=True)]


@pytest.mark.parametrize("tiny", [False, True])
def test_same_as_plain_alignment(spark, monkeypatch, tiny):
    if tiny:  # many slices and blocks; dense bitmaps; equal tokens of a group counted first
        monkeypatch.setattr(ta, "SLICE_CHARS", 20)
        monkeypatch.setattr(ta, "BLOCK_LINKS", 40)
        monkeypatch.setattr(ta, "GROUP_PAIRS", 3)
    docs = [*enumerate(TEXTS), (3, "Hello world"), (None, "the cat")] + [(100 + i, "the same words " + "and more " * (i % 5)) for i in range(40)]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, block int, a string").repartition(3)
    got = ta.score_documents(ta.index_links(df, *FILES)).collect()
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, got), key=key) == sorted(plain(docs), key=key)


def test_bitmaps_keep_their_documents():
    docs = [np.array([3]), np.arange(0, 900, 2), np.arange(1000), np.array([0, 999])]
    rows, many, bitmaps = ta.compressed(np.repeat(np.arange(4), [len(d) for d in docs]), np.concatenate(docs), 1000)
    assert rows.tolist() == [0, 1, 2, 3]
    assert max(len(b) for b in bitmaps.to_pylist()) == 125
    for own, n, bits in zip(docs, many.tolist(), bitmaps.to_pylist(), strict=True):
        assert ta.members(bits, n).tolist() == own.tolist()


def test_no_documents(spark):
    assert ta.score_documents(ta.index_links(spark.createDataFrame([], "doc_id long, text string"), *FILES)).count() == 0
