"""Language identification: code lengths of a plain tree, held-out accuracy, and odd rows."""

import os
import random
from collections import Counter, defaultdict
from math import log2

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vodlens.llm import language
from vodlens.llm.language import document_languages, identify_languages, learn_languages

SCHEMA = "doc_id int, text string, lang string"


def plain_bits(samples, text):
    """Code length of ``text``, by one dictionary of counts per context."""
    tree = defaultdict(Counter)
    pad = b"\n" * 3
    for sample in samples:
        data = pad + sample.encode()
        for i in range(3, len(data)):
            for order in range(4):
                tree[data[i - order:i], order][data[i]] += 1
    data, bits = pad + text.encode(), 0.0
    for i in range(3, len(data)):
        for order in (3, 2, 1, 0):
            seen = tree.get((data[i - order:i], order))
            if seen and data[i] in seen:
                bits += log2((seen.total() + len(seen)) / seen[data[i]])
                break
            if seen:
                bits += log2((seen.total() + len(seen)) / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(language, "LOOKUP_BYTES", 7)
    rng = random.Random(3)
    letters = {"a": "abcde é", "b": "cdefg 語"}
    make = lambda lang, n: "".join(rng.choice(letters[lang]) for _ in range(n))
    samples = {lang: [make(lang, rng.randint(0, 30)) for _ in range(20)] for lang in letters}
    rows = [(i, t, lang) for lang, texts in samples.items() for i, t in enumerate(texts)]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA))
    texts = [make(rng.choice("ab"), n) + rng.choice(["", "x", "ß"]) for n in (0, 1, 2, 3, 4, 10, 12, 40)] * 2
    found = identify_languages(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string").coalesce(1), model)
    for row in found.collect():
        text = texts[row.kept.doc_id]
        bits = {lang: plain_bits(samples[lang], text) for lang in letters}
        if any(c.isalpha() for c in text):
            assert row.lang_pred == min(bits, key=bits.get)
            assert row.score == pytest.approx(1 / sum(2 ** (min(bits.values()) - b) for b in bits.values()), rel=1e-3)
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.01")
    named = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out and lang_pred != 'und'").join(named, "doc_id")
    assert found.count() > 100
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_odd_rows(spark):
    labelled = spark.createDataFrame([(1, "the cat", "en"), (2, "the cat", "xx"), (3, None, "en"), (4, "", "en"), (5, "le chat", None)], SCHEMA)
    model = learn_languages(labelled)
    texts = [None, "", " 12 !", "the cat", "the cat", "the cat " * 100_000, "\U0001f600"]
    docs = spark.createDataFrame([(i, t, "score", 1.0) for i, t in enumerate(texts)], "doc_id int, text string, lang_pred string, score double")
    got = {r.kept.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert {i for i, (lang, score) in got.items() if (lang, score) == ("und", 0)} == {0, 1, 2, 6}
    assert got[3] == got[4] == ("en", 0.5)  # a tie goes to the first by name
    assert got[5][0] == "en"
    assert identify_languages(docs.limit(0), model).count() == 0
    for nothing in (labelled.limit(0), labelled.where("text = ''"), labelled.where("lang is null")):
        empty = learn_languages(nothing)
        assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == ({"und", "en"} if empty.languages else {"und"})


def test_columns_kept(spark):
    docs = spark.createDataFrame([(1, "abc", "en", True)], f"{SCHEMA}, letters boolean")
    row = identify_languages(docs, learn_languages(docs.select(F.col("text"), "lang")), docs.columns).first()
    assert tuple(row.kept) == (1, "abc", "en", True)
