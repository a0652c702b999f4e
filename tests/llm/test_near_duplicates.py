"""Near duplicates against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from vodlens.llm import components as components_module
from vodlens.llm import near_duplicates as nd
from vodlens.llm.components import components


def brute_force(docs, size, percent):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return sorted((d, len(s), root(d)) for d, s in sets.items())


def made_up_documents(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnopqrst") + rng.choice("aeiou")
    docs = [None, "", "  ", "One", "one", "one two", "ONE two", "one\ttwo three", "é É", "é é"]
    shared = " ".join(word() for _ in range(30))
    for _ in range(12):
        text = [word() for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(rng.choice([1, 3, 12])):
            for _ in range(rng.choice([0, 1, 1, 2])):  # a chain: each copy differs a little from the one before
                text[rng.randrange(len(text))] = word()
            docs.append(" ".join(text))
        docs.append(" ".join(word() for _ in range(40)) + " " + shared)
    return list(enumerate(docs))


@pytest.mark.parametrize(("size", "percent", "tiny"), [(4, 85, False), (5, 80, True)])
def test_same_as_all_pairs(spark, monkeypatch, size, percent, tiny):
    if tiny:  # many blocks and trees
        monkeypatch.setattr(nd, "BLOCK_SHINGLES", 500)
        monkeypatch.setattr(nd, "BLOCK_POINTS", 50)
        monkeypatch.setattr(nd, "LIST_POINTS", 4)
    docs = made_up_documents(size)
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, key string").repartition(5)
    assert sorted(map(tuple, nd.near_duplicates(df, size, percent).collect())) == brute_force(docs, size, percent)


def test_no_task_gets_all_sets_with_a_common_shingle(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 200)
    texts = spark.createDataFrame([(f"a b c d w{i}",) for i in range(300)] + [("a b c d w1",)] * 50, "text string").repartition(3)
    common = nd.common_shingles(texts, 4, 4)
    assert len(common) == 1
    assert 300 <= common["often"][0] <= 350
    sets = Counter()
    for row in nd._postings(texts, 4, 4, common).collect():
        sets[row["part"]] += len(np.frombuffer(row["keys"], np.uint64))
    assert max(sets.values()) < 150


def test_tree_search_is_complete():
    rng = np.random.default_rng(1)
    points, lists = rng.integers(0, 9, (700, 4)), rng.integers(0, 5, 700)
    sizes = points.sum(axis=1)
    got = set(zip(*nd.search_tree(lists, points, sizes, lists[:90], points[:90], sizes[:90], 80), strict=True))
    want = {(a, b) for a in range(90) for b in range(700) if lists[a] == lists[b]
            and 180 * np.minimum(points[a], points[b]).sum() >= 80 * (sizes[a] + sizes[b])}
    assert got == want


@pytest.mark.parametrize("block", [1, 1_000_000])
def test_components(spark, monkeypatch, block):
    monkeypatch.setattr(components_module, "BLOCK_LINKS", block)
    chain = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 70), (70, 60), (9, 9)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long").repartition(6)).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 60: 50, 70: 50}


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
