"""Versioned tables: replacement, exactly-once appends, stopped writes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from vodlens.sources.store import Layout, TableStore, batch_fingerprint, write_parquet


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_replace_reads_back_latest_version(spark, store):
    store.replace("t", spark.range(5))
    old = store.read("t")
    store.replace("t", spark.range(3))
    assert store.read("t").count() == 3
    # the old version stays readable by a job that already holds it
    assert old.count() == 5
    assert store.row_count("t") == 3


def test_append_applies_a_batch_once(spark, store):
    store.replace("t", spark.range(4))
    batch = spark.range(10, 12)
    bid = batch_fingerprint(batch)
    assert store.append("t", batch, bid)
    assert not store.append("t", batch, bid)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 10, 11]


def test_fingerprint_ignores_order_and_partitioning(spark):
    a = spark.range(100).repartition(3)
    b = spark.range(100).orderBy(F.desc("id")).repartition(5)
    assert batch_fingerprint(a) == batch_fingerprint(b)
    assert batch_fingerprint(a) != batch_fingerprint(spark.range(101))


def test_stopped_write_is_invisible_and_reported(spark, store):
    store.replace("t", spark.range(3))
    failing = spark.range(50).repartition(4).select(
        F.when(F.col("id") == 49, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        store.replace("t", failing)
    fresh = TableStore(spark, store.root)
    assert fresh.read("t").count() == 3
    assert len(fresh.incomplete("t")) == 1


def test_partitioned_parts_union(spark, store):
    layout = Layout(partition_by=("p",))
    store.replace("t", spark.range(6).withColumn("p", F.col("id") % 2), layout)
    store.append("t", spark.range(6, 8).withColumn("p", F.col("id") % 2), "b1", layout)
    out = store.read("t")
    assert out.count() == 8
    assert out.where("p = 1").count() == 4


def test_write_refuses_a_folder_the_job_reads(spark):
    folder = tempfile.mkdtemp(prefix="src-")
    spark.range(3).write.parquet(f"{folder}/t")
    df = spark.read.parquet(f"{folder}/t")
    with pytest.raises(ValueError):
        write_parquet(df, f"{folder}/t")
    assert spark.read.parquet(f"{folder}/t").count() == 3


def test_row_count_of_a_range_clustered_write_counts_each_row_once(spark, store):
    layout = Layout(cluster_by=("id DESC",), sort_by=("id DESC",))
    store.replace("t", spark.range(1000).repartition(5), layout)
    assert store.row_count("t") == 1000 == store.read("t").count()


def test_new_store_starts_empty_without_reading(spark):
    fresh = TableStore(spark, tempfile.mkdtemp(prefix="fresh-") + "/none", new=True)
    assert not fresh.exists("t") and fresh.row_count("t") == 0


def test_two_writers_apply_one_batch_once(spark, store):
    store.replace("t", spark.range(4))
    other = TableStore(spark, store.root)
    assert other.row_count("t") == 4  # has read the log before the append
    assert store.append("t", spark.range(2), "b1")
    assert not other.append("t", spark.range(2), "b1")
    with pytest.raises(ValueError):  # a writer that missed the other's commit fails at its own
        other._write("t", spark.range(2), Layout(), "append", "b1")
    assert TableStore(spark, store.root).read("t").count() == 6


def test_appended_parts_are_read_by_one_scan(spark, store):
    layout = Layout(partition_by=("p",))
    rows = spark.range(6).withColumn("p", F.col("id") % 2)
    store.replace("t", rows, layout)
    for batch in ("b1", "b2", "b3"):
        store.append("t", rows, batch, layout)
    out = store.read("t").where("p = 1")
    assert out.columns == ["id", "p"] and out.count() == 12
    text = out._jdf.queryExecution().toString()
    assert text.split("== Physical Plan ==")[1].count("FileScan") == 1


def test_dates_split_over_files_are_clustered_by_title(spark, store):
    from vodlens.plans.pipeline import SESSIONS_LAYOUT

    rows = spark.range(4000).repartition(4).select(
        F.lit("2026-01-01").cast("date").alias("session_date"), F.format_string("m%03d", F.col("id") % 100).alias("movie_id"),
        F.timestamp_seconds("id").alias("start_time"), F.lit("u").alias("user_id"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        stored = store.replace("s", rows, SESSIONS_LAYOUT)
    finally:
        spark.conf.set(setting, before)
    files = stored.groupBy(F.input_file_name()).agg(F.count_distinct("movie_id").alias("titles")).collect()
    assert len(files) > 4 and sum(f.titles for f in files) < 100 + 2 * len(files)
