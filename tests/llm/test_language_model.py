"""The language model is a probability, beats plain byte counts, and its base line matches a plain count."""

import itertools
import random
import re
from collections import Counter
from math import log2, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vodlens.llm import language_model as lm


@pytest.mark.parametrize("block", [2_000_000, 50])
def test_base_line(spark, monkeypatch, block):
    monkeypatch.setattr(lm, "BLOCK_WORDS", block)
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["a", "A", "é", "É", "bc", "d\te", f"w{rng.randint(0, 99)}"]) for _ in range(rng.randint(0, 50))) for _ in range(90)]
    texts += [None, "", " \n", texts[0], texts[0], texts[1]]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    n, v = counts.total(), len(counts)
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, training int").repartition(5)
    got = {r.doc_id: r for r in lm.score_texts(df, F.col("doc_id") % 3 != 0).collect()}
    for i, t in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert got[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + v + 1)) for w in t))
        assert got[i].score < 0


def test_no_task_gets_all_texts_of_a_common_word(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_WORDS", 200)
    rows = spark.createDataFrame([(f"the w{i} w{i % 50}", i % 2 == 0) for i in range(300)], "text string, training boolean")
    common = lm.common_words(rows)
    assert common["learned"].tolist() == [150]
    sent = [np.frombuffer(r["values"], lm._WORD)["word"] for r in lm.word_postings(rows, 5, common).collect()]
    assert max(Counter(np.concatenate(sent).tolist()).values()) <= 200 // lm.COMMON_PART


def test_only_words_of_full_buckets_are_counted_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_WORDS", 200)
    texts = [f"the w{i} w{i % 50}" + " of" * (i % 3) for i in range(300)] + [None, "", "the"]
    rows = spark.createDataFrame([(t, i % 2 == 0) for i, t in enumerate(texts)], "text string, training boolean").repartition(3)
    for buckets in (1, 7, 1 << 16):  # one bucket holds all words
        assert sorted(lm.common_words(rows, buckets)["learned"].tolist()) == [150, 151]
    assert len(lm.common_words(rows.limit(1))) == 0


def test_entries_travel_compressed(spark):
    texts = [f"viewer {i} watched title {i * 7 % 90} to the end" for i in range(2000)]
    blocks = spark.createDataFrame([(i % 2, t, i % 5 > 0) for i, t in enumerate(texts)], "block long, text string, training boolean")
    rows = lm.context_votes(blocks, 3).collect()
    for block in (0, 1):
        column = pa.chunked_array([[r.entries for r in rows if r.block == block]])
        entries = lm._restored(column, np.uint64)
        assert sorted(entries.tolist()) == lm.entries_of(lm._ended(pa.array(texts[block::2])))[0].tolist()
        assert column.nbytes < 6 * len(entries)


def test_chances_add_up():
    learned, often = lm.entries_of(pa.array(["abcab" * 50 + "\0", "bca " * 30 + "\0"]))
    # One more byte after the same text: the chances of all bytes add up to 1.
    text = b"abca" * 60
    data = np.frombuffer(b"".join(text + bytes([b]) for b in range(256)) + text, np.uint8)
    ends = np.append(np.arange(257) * 241, 256 * 241 + 240).astype(np.int32)
    column = pa.StringArray.from_buffers(257, pa.py_buffer(ends), pa.py_buffer(data))
    entries = np.union1d(lm.entries_of(column)[0], learned)
    times = np.zeros(len(entries), np.int64)
    times[np.searchsorted(entries, learned)] = often
    table = lm.VoteTable(entries, lm.votes_for(entries, times))
    cost = np.concatenate([c for _, c, _ in lm._costs(column, table, lm.first_weights())])
    assert np.exp(cost[256] - cost[:256]).sum() == pytest.approx(1, abs=1e-3)


def test_fitted_weights_suit_the_texts():
    rng = random.Random(5)
    say = lambda: pa.array([" ".join(rng.choice(["stream", "title", "viewer", "season"]) for _ in range(40)) + "\0" for _ in range(60)])
    texts, others = say(), say()
    entries, times = lm.entries_of(pa.concat_arrays([texts, others]))
    table = lm.VoteTable(entries, lm.votes_for(entries, times, 1))
    cost = lambda weights: sum(c.sum() for _, c, _ in lm._costs(others, table, weights))
    assert cost(lm.fitted_weights(texts, table)) < cost(lm.first_weights())


def test_first_weights_suit_all_training_texts(spark):
    rng = random.Random(7)
    # Made-up texts of two kinds: a fit on some of them depends on which these are.
    texts = [" ".join(rng.choice(["stream", "title", "viewer"]) for _ in range(20)) if i % 2 else "".join(rng.choices("0123456789", k=99)) for i in range(900)]
    scores = []
    for shift in (0, 5000):  # other ids, same texts
        df = spark.createDataFrame([(i + shift, t) for i, t in enumerate(texts)], "doc_id int, text string")
        scores.append([r.score for r in lm.score_texts(df, F.col("doc_id") % 1000 < 800).sort("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)


def test_blocks_fit_the_weights_of_all_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["stream", "title", "viewer", "season", str(rng.randint(0, 99))]) for _ in range(60)) for _ in range(400)]
    weights = [lm.learned_weights(lm.context_votes(spark.createDataFrame([(i % n, t, True) for i, t in enumerate(texts)], "block long, text string, training boolean"), 3))
               for n in (1, 4)]
    ended = pa.array([t + "\0" for t in texts])
    entries, times = lm.entries_of(ended)
    assert weights[0] == pytest.approx(lm.fitted_weights(ended, lm.VoteTable(entries, lm.votes_for(entries, times, 1))), abs=0.01)
    table = lm.VoteTable(entries, lm.votes_for(entries, times))
    one, four = (sum(c.sum() for _, c, _ in lm._costs(ended, table, w)) for w in weights)
    assert four == pytest.approx(one, rel=0.01)


def test_every_context_has_its_own_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 20_000)
    rng = random.Random(3)
    # Made-up keys, each always before the same value: only a model that tells all keys apart knows the values.
    pairs = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) + rng.choice("0123456789") for _ in range(20_000)]
    texts = [" ".join(pairs[i:i + 50]) for i in range(0, len(pairs), 50)]
    swapped = [re.sub(r"\d", lambda m: str((int(m[0]) + 1) % 10), t) for t in texts[:20]]
    df = spark.createDataFrame([*enumerate(texts + texts[:20] + swapped)], "doc_id int, text string")
    got = {r.doc_id: r.score for r in lm.score_texts(df, F.col("doc_id") < len(texts)).collect()}
    same, other = (sum(got[len(texts) + i + k] for i in range(20)) for k in (0, 20))
    assert (same - other) / 1000 > 1  # a known value is over ten times as likely as another


def test_beats_byte_counts_on_held_out_text(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    scores = lm.document_scores(spark, sf001).where("held_out").join(docs, "doc_id").select("text", "score").collect()
    bits = -sum(r.score for r in scores) / log10(2) / sum(len(r.text.encode()) for r in scores)
    counts = Counter(itertools.chain.from_iterable(r.text.encode() for r in scores))
    plain = -sum(n * log2(n / counts.total()) for n in counts.values()) / counts.total()
    assert bits < 0.75 * plain


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    got = sorted(lm.score_texts(df, F.lit(False)).collect())
    assert [tuple(r[:5]) for r in got] == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert lm.score_texts(df.where("false"), F.lit(True)).count() == 0
