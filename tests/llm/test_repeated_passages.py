"""Repeated passages against a comparison of all windows."""

import random
from collections import Counter

import pytest

from vodlens.llm import repeated_passages as rp


def all_windows(docs, length):
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    windows = Counter(tuple(words[i:i + length]) for _, words in split for i in range(len(words) - length + 1))
    rows = []
    for doc_id, words in split:
        hit = set()
        for i in range(len(words) - length + 1):
            if windows[tuple(words[i:i + length])] > 1:
                hit.update(range(i, i + length))
        rows.append((doc_id, len(words), len(hit), b" ".join(w for i, w in enumerate(words) if i not in hit).decode()))
    return rows


def made_up_documents(seed):
    rng = random.Random(seed)
    text = lambda n, letters="abcdefghijklmnopqrstuvwxyz": [rng.choice(letters) + rng.choice(letters) for _ in range(n)]
    common, rare = text(60), text(36)
    docs = [None, "", " ", "one two", " ".join(common), " ".join(common[:34]), " ".join(common[5:40]), "x " * 34, "x " * 35, "x " * 36, "é é \t\n" * 40]
    for i in range(60):
        start, end = sorted((rng.randrange(60), rng.randrange(60)))
        docs.append(" ".join(text(rng.randrange(50)) + common[start:end] + text(rng.randrange(50)) + common[:rng.randrange(60)]))
    docs += [" ".join(text(40) + rare + text(3)), " ".join(text(3) + rare), " ".join(text(400, "ab")), " ".join(common + text(9) + common)]
    copy = text(200)
    for _ in range(12):
        copy[rng.randrange(200)] = "changed"
        docs.append(" ".join(copy))
    return list(enumerate(docs)) + [(4, "other words"), (20, docs[20]), (None, docs[20])]


@pytest.mark.parametrize("length", [35, 12, 5])
def test_same_as_all_windows(spark, length):
    docs = made_up_documents(length)
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, row int, passages string").repartition(5)
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, rp.without_repeats(df, length).collect()), key=key) == sorted(all_windows(docs, length), key=key)


def test_passages_are_maximal(spark):
    shared = [f"s{i}" for i in range(70)]
    a = [f"a{i}" for i in range(10)] + shared + [f"a{i}" for i in range(30)]
    b = shared[3:] + [f"b{i}" for i in range(80)]
    docs = spark.createDataFrame([(1, " ".join(a)), (2, " ".join(b))], "doc_id long, text string")
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in rp.repeated_passages(docs).collect()} == {1: [(13, 80)], 2: [(0, 67)]}


def test_capitals_are_letters_of_their_own(spark):
    words = [f"Word{i}" for i in range(80)]
    other = [*words[:40], words[40].lower(), *words[41:]]
    docs = list(enumerate([" ".join(words), " ".join(words).lower(), " ".join(words).upper(), " ".join(other)]))
    got = rp.without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), 35).collect()
    assert sorted(map(tuple, got)) == all_windows(docs, 35)
    assert sorted(r.n_removed for r in got) == [0, 0, 79, 79]


def test_long_text(spark):
    words = [f"w{i}" for i in range(140_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:50_000]))], "doc_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_removed) for r in rp.without_repeats(docs).collect()} == {1: (140_000, 50_000), 2: (50_000, 50_000)}


def test_no_documents(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
