"""Exact duplicates against grouping in plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vodlens.llm.exact_duplicates import exact_duplicates, register_texts, sha256

TEXTS = ["a", "A", "a ", "a", None, "", "é", "é", "é", "long " * 30_000, "long " * 30_000 + ".", "long " * 30_000]


@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text).cast("string")])
def test_largest_id_stays(spark, tmp_path, digest):
    rows = [(i * 7 % 36, TEXTS[i % len(TEXTS)], "x") for i in range(36)] + [(35, TEXTS[5], "y")] * 2
    spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(4).write.parquet(f"{tmp_path}/docs.parquet")
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    got = exact_duplicates(spark, f"{tmp_path}/docs.parquet", digest).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == sorted(
        (d, max(groups[t or ""]), len(groups[t or ""])) for d, t, _ in rows)
    assert sorted(r.doc_id for r in got if r.kept) == sorted(map(max, groups.values()))


def test_register_meets_later_files(spark, tmp_path):
    write = lambda rows: spark.createDataFrame(rows, "doc_id long, text string").write.mode("append").parquet(f"{tmp_path}/docs")
    write([(1, "a"), (2, "b")])
    register_texts(spark, f"{tmp_path}/docs", f"{tmp_path}/register")
    write([(3, "a"), (0, "b"), (4, "c")])
    got = register_texts(spark, f"{tmp_path}/docs", f"{tmp_path}/register").select("n", "last.doc_id").collect()
    assert sorted(map(tuple, got)) == [(1, 4), (2, 2), (2, 3)]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/docs.parquet")
    assert exact_duplicates(spark, f"{tmp_path}/docs.parquet").count() == 0
