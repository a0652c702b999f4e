"""Benchmark search against a plain scan of every window."""

import random
import re

import pytest

from vodlens.llm import decontamination
from vodlens.llm.decontamination import WINDOW, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def scan(docs, benchmark):
    out = []
    for doc_id, text in docs:
        own, hit, items = words(text), set(), set()
        for item_id, passage in benchmark:
            item = words(passage)
            n = min(WINDOW, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == item[i:i + n]:
                        hit |= set(range(at, at + n))
                        items.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(own)))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_same_as_scan(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    say = lambda n, of="abcdef": " ".join(rng.choice(of) for _ in range(n))
    passages = [say(rng.randint(1, 30), "abcdefghijklmnop") for _ in range(12)] + ["é ü Z", "one", "", None, "...", "a b c"]
    benchmark = [(i % 15, p) for i, p in enumerate(passages)]
    docs = [(0, None), (1, ""), (2, "!?"), (3, "ONE"), (4, "x É ü z. É Ü z"), (5, "é-ü,Z"), (5, "é-ü,Z")]
    for i in range(40):
        text = say(rng.randint(0, 60)) + ", " + (rng.choice(passages) or "").upper() + "\n" + say(rng.randint(0, 300), "xyz")
        docs.append((i + 6, text + " " + (rng.choice(passages) or "")))
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, n_words string, items int")
    got = contamination(df, spark.createDataFrame(benchmark, "item_id int, text string")).select(
        "kept.doc_id", "n_words", "n_hit", "items", "contaminated")
    assert sorted(map(tuple, got.collect())) == sorted(scan(docs, benchmark))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = docs.where("false")
    assert contamination(none, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    row = contamination(docs, none.withColumnRenamed("doc_id", "item_id")).first()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
