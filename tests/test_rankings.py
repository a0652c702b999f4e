"""The distributed rankings equal a plain sort done in Python, on skewed input."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vodlens.operators.rankings import number_rows, rank_by_histogram, rank_movies_by_device


def _skewed(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot group with most rows, a null group, and many repeated values
        group = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        value = rnd.choice([None, 1, 2, 3, 3, 5, 8, 13])
        rows.append((f"id{rnd.randrange(n // 2):05d}", group, value))
    return rows, spark.createDataFrame(rows, "id string, g string, v int").repartition(7)


def _brute(rows):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for g, members in groups.items():
        key = lambda r: (r[2] is None, -(r[2] or 0), r[0])
        ordered = sorted(members, key=key)
        for i, r in enumerate(ordered):
            rank = 1 + sum(1 for o in members if r[2] is not None and o[2] is not None and o[2] > r[2])
            if r[2] is None:
                rank = 1 + sum(1 for o in members if o[2] is not None)
            out.setdefault((r[0], g, r[2], rank), []).append(i + 1)
    return out


def test_rank_and_row_numbers_match_brute_force(spark):
    rows, df = _skewed(spark)
    ranked = rank_by_histogram(df, ["g"], "v")
    numbered = number_rows(ranked, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()])
    got = {}
    for r in numbered.collect():
        got.setdefault((r["id"], r["g"], r["v"], r["rank"]), []).append(r["row_num"])
    want = _brute(rows)
    assert set(got) == set(want)
    for k in want:
        # rows equal in every sort key may swap numbers; the multiset must agree
        assert sorted(got[k]) == sorted(want[k])


def test_row_numbers_are_a_permutation_per_group(spark):
    rows, df = _skewed(spark, n=2000, seed=11)
    numbered = number_rows(df, ["g"], [F.col("v").asc_nulls_last(), F.col("id").asc()])
    per_group = {}
    for r in numbered.collect():
        per_group.setdefault(r["g"], []).append(r["row_num"])
    for g, nums in per_group.items():
        assert sorted(nums) == list(range(1, len(nums) + 1)), g


def test_numbering_splits_a_group_of_copies_over_tasks(spark):
    # one repeated row holds most of the input, spread over many input splits
    rows = [("same", "g", 7)] * 3000 + [(f"id{i}", "g", i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, g string, v int").repartition(8)
    numbered = number_rows(df, ["g"], [F.col("v").desc(), F.col("id").asc()])
    nums = sorted(r["row_num"] for r in numbered.collect())
    assert nums == list(range(1, 3301))
    per_task = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_task) < 3000


def test_titles_are_ranked_from_one_aggregation(spark):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    sessions = spark.createDataFrame([("Mobile", "a"), ("Mobile", "a"), ("Mobile", "b"), (None, "a")], "device_type string, movie_id string")
    ranked = rank_movies_by_device(sessions.mapInArrow(count, sessions.schema)).collect()
    assert sorted(tuple(r)[1:] for r in ranked) == [("a", 1, 1), ("a", 2, 1), ("b", 1, 2)]
    assert reads.value == 4
