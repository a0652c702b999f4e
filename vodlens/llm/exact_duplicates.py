"""Exact deduplication as a stateful stream.

Documents stream in by files.  The state has one entry per distinct text,
keyed by its digest: how many rows have it, and the largest document id with
the place (file and row) where that text can be read again.  It never
expires, and lives on disk (RocksDB) with its checkpoint in shared storage,
so a stopped stream resumes and later documents meet all earlier ones.
Spark combines the rows of a digest before they reach its state, so a text
with very many copies is no burden on one task.

A digest that rows share is a hint.  Whether their texts are equal is settled
on the full bytes; different texts under one digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlens.session import job_dir, tidy_shuffles

#: State lives in RocksDB.  Every partition has a store, which would otherwise reserve megabytes of disk ahead.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def row_place() -> Column:
    """Where a row of a Parquet source is stored: its ``file``, and its ``row`` there."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _rows(source: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = source.select("doc_id", row_place().alias("at"), text.alias("text"))
    return rows.select(F.struct("doc_id", "at.file", "at.row").alias("place"), digest(F.col("text")).alias("digest"), "text")


def register_texts(spark: SparkSession, path: str, folder: str, digest: Callable[[Column], Column] = sha256,
                   files_per_batch: int = 10_000) -> DataFrame:
    """Stream the documents under ``path`` into the register kept in ``folder``; returns the whole register.

    One row per digest: ``digest``, ``n`` rows with it, and ``last``, the
    largest (``doc_id``, ``file``, ``row``).  Calling it again with the same
    ``folder`` only reads files that have come since.
    """
    before = {setting: spark.conf.get(setting, None) for setting in STATE_STORE}
    for setting, value in STATE_STORE.items():
        spark.conf.set(setting, value)
    try:
        stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
        changed = _rows(stream, digest).groupBy("digest").agg(F.count("*").alias("n"), F.max("place").alias("last"))
        # A batch writes the entries it changed; a repeated batch replaces its own.
        write = lambda rows, batch: rows.write.mode("overwrite").parquet(f"{folder}/changed/batch={batch}")
        query = (
            changed.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for setting, value in before.items():
            spark.conf.unset(setting) if value is None else spark.conf.set(setting, value)
    # Entries only grow, so the largest is the latest.
    latest = spark.read.schema(changed.schema).parquet(f"{folder}/changed").groupBy("digest").agg(F.max(F.struct("n", "last")).alias("entry"))
    return latest.select("digest", "entry.n", "entry.last")


def exact_duplicates(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row under ``path``, the copy of its text that stays.

    Reads ``doc_id`` and ``text`` of the Parquet files there; a null text is
    an empty one.  Returns ``doc_id``, ``place`` (``doc_id``, ``file``,
    ``row``), ``digest``, ``keep_id`` (the largest ``doc_id`` with the text),
    ``group_size`` and ``kept``.  If the largest id itself repeats, its last
    row stays.
    """
    pattern = path if not path.endswith(".parquet") else path[:-1] + "[t]"  # a stream takes a folder or a pattern
    register = register_texts(spark, pattern, job_dir(spark, "texts"), digest)
    rows = _rows(spark.read.parquet(path), digest)
    texts = rows.groupBy("digest", "text").agg(F.count("*").alias("n"), F.max("place").alias("last"))
    clashing = texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    found = rows.drop("text").join(register, "digest")
    with tidy_shuffles(spark):
        clash = not clashing.isEmpty()
    if clash:
        apart = rows.join(clashing, "digest", "left_semi").join(texts, ["digest", "text"])
        found = found.join(clashing, "digest", "left_anti").unionByName(apart.drop("text"))
    return found.select(F.col("place.doc_id").alias("doc_id"), "place", "digest", F.col("last.doc_id").alias("keep_id"),
                        F.col("n").alias("group_size"), F.col("place").eqNullSafe(F.col("last")).alias("kept"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all equal documents stays, for every document."""
    return exact_duplicates(spark, f"{folder}/documents.parquet").select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
