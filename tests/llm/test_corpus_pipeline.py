"""The stages one after the other, on rows with a known outcome."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(1)
    say = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))
    texts = [say(60) for _ in range(20)]
    passage = say(30)
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    rows += [(100, None, None, "a"), (101, "123 !", "en", None)]             # no letters
    rows += [(102, texts[0], "en", "b"), (102, texts[0], "en", "b")]         # equal texts: one row of 102 stays
    rows += [(103, texts[1] + " more", "en", "b")]                           # near duplicate: 1 stays
    rows += [(104, say(5) + " " + passage, "en", None)]                      # benchmark
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, file string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == [*range(1, 20), 102]
    assert sum(r.taken for r in got) == sum(r.size for r in got) == 1200


def test_texts_stay_when_no_language_is_named(spark, tmp_path):
    rows = [(1, "a clean text", None), (2, None, None), (3, "123 !", None), (4, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [1, 4]
