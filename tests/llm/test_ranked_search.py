"""Ranked search against scores of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from vodlens.llm import ranked_search as rs


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def all_scores(docs, queries, k):
    held = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    held = [(doc_id, own) for doc_id, own in held if own]
    count, total = len(held), sum(sum(own.values()) for _, own in held)
    documents = Counter(t for _, own in held for t in own)
    out = []
    for item in {i for i, _ in queries}:
        terms, rows = {t for i, text in queries if i == item for t in words(text)}, []
        for doc_id, own in held:
            length = 10 + 90 * sum(own.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * documents[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length))
                        for t in terms if own[t])
            if score > 0:
                rows.append((-score, doc_id is not None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(rows)[:k], 1)]
    return out


@pytest.mark.parametrize("tiny", [False, True])
def test_same_as_scoring_everything(spark, monkeypatch, tiny):
    if tiny:  # many shards, turns and blocks
        monkeypatch.setattr(rs, "SHARD_TERMS", 300)
        monkeypatch.setattr(rs, "FIRST_READ", 1)
        monkeypatch.setattr(rs, "BLOCK_TERMS", 10)
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "東京", "x1"]
    word = lambda: vocabulary[min(int(rng.expovariate(0.03)), len(vocabulary) - 1)]
    docs = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 40, 200])))) for i in range(200)]
    docs += [(300 + i, "Copies of W1, w2 and w250!") for i in range(15)] + [(300, "copies of w1"), (400, None), (401, ""), (402, "-- \t"), (None, "w1 w250"), (403, "w7 " * 30_000)]
    queries = [(f"q{i}", " ".join(word() for _ in range(n))) for i, n in enumerate([1, 2, 5, 30, 60, 8])]
    queries += [("q0", "w250"), ("none", None), ("empty", ""), ("unknown", "nowhere"), ("copies", "copies"), (None, "w250 w250")]
    docs_df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, term string, shard int").repartition(4)
    queries_df = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id string, text string, score int")
    statistics = rs.corpus_statistics(docs_df)
    got = map(tuple, rs.search(rs.index_documents(docs_df, statistics), statistics, queries_df, 10).collect())
    key = lambda row: (row[0] or "", row[1])
    assert sorted(got, key=key) == sorted(all_scores(docs, queries, 10), key=key)


def test_lists_are_not_read_to_their_end():
    """One document leads by far, so the long tails cannot matter."""
    class Counted(np.ndarray):
        deepest = 0

        def __getitem__(self, at):
            if isinstance(at, slice):
                Counted.deepest = max(Counted.deepest, at.stop)
            return super().__getitem__(at)

    docs = np.arange(100_000)
    adds = np.concatenate([[10**6], np.linspace(1000, 1, 99_999).astype(np.int64)])
    found, sums = rs.best_documents([(docs, adds.view(Counted)), (docs, adds.view(Counted))], 1)
    assert (found.tolist(), sums.tolist()) == ([0], [2 * 10**6])
    assert Counted.deepest <= rs.FIRST_READ


@pytest.mark.parametrize(("docs", "queries"), [([], [("a", "b")]), ([(1, "b")], []), ([(1, None)], [("a", "b")])])
def test_nothing_to_find(spark, docs, queries):
    docs, queries = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id string, text string")
    statistics = rs.corpus_statistics(docs)
    assert rs.search(rs.index_documents(docs, statistics), statistics, queries).count() == 0
