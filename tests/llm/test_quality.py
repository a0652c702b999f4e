"""Quality rules on made-up texts, and their accuracy on held-out documents."""

import os

import pytest
from pyspark.sql import functions as F

from vodlens.llm.quality import STATISTICS, document_quality, score_quality, text_statistics


def test_statistics(spark):
    df = spark.createDataFrame([(1, "Ab ab ab! c1\nx\nx\n"), (2, None), (3, " ")], "doc_id int, text string").coalesce(1)
    got = [[round(r[s], 4) for s in STATISTICS] for r in text_statistics(df).collect()]
    assert got[0] == [6, 1.8333, 0.6667, 0.3333, 0.6667, 0.0588, 0.0588, 0.0588, 0, 0.0588, 0.1765]
    assert got[1] == got[2][:2] + got[1][2:] == [0, 0, 1, 1, 1, 0, 0, 0, 0, 0, 0]


def test_held_out_accuracy(spark, sf001):
    found = document_quality(spark, sf001)
    assert found.count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    judged = found.join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").where("held_out")
    right, low, high = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.95
    assert 0 <= low < high <= 1


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1), (9, 0)], [(1, None)]])
def test_one_kind_of_label(spark, labels):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "doc_id int, text string")
    scores = [r.score for r in score_quality(docs, spark.createDataFrame(labels, "doc_id int, label int")).collect()]
    assert len(scores) == 3
    assert all(0 < s < 1 for s in scores)
