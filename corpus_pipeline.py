"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps of
``docs``, with the same columns; the last returns the mix.  ``folder`` holds
the raw tables.  :func:`run` stores the result of every stage in the shared
job folder, so a lost executor or a later failure costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlens.llm.decontamination import contamination
from vodlens.llm.exact_duplicates import exact_duplicates, row_place
from vodlens.llm.language import UNDETERMINED, has_letter, identify_languages, learn_languages
from vodlens.llm.mixing import mix_sources
from vodlens.llm.near_duplicates import near_duplicates
from vodlens.session import ensure_checkpoint_dir, job_dir, tidy_shuffles

#: Rows to leave out are sent to every task up to this number, and joined by a shuffle beyond it.
BROADCAST_ROWS = 1_000_000


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` but for those that ``rows`` names by its columns; nulls name nothing."""
    ensure_checkpoint_dir(docs.sparkSession)
    with tidy_shuffles(docs.sparkSession):
        rows = rows.distinct().checkpoint()
    return docs.join(F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows, rows.columns, "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents in no language: null texts, and those without a letter."""
    model = learn_languages(docs)
    if not model.languages:  # no document names its language, so none can be told
        return docs.where(has_letter(F.col("text")))
    found = identify_languages(docs, model, docs.columns)
    return found.where(F.col("lang_pred") != UNDETERMINED).select("kept.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text, that with the largest id."""
    path = job_dir(spark, "documents")
    docs.write.parquet(path, compression="zstd")
    # File names are long, so rows are told apart by a hash of them.
    place = F.xxhash64("place.file").alias("file"), F.col("place.row").alias("row")
    copies = exact_duplicates(spark, path).where("not kept").select(*place)
    stored = spark.read.schema(docs.schema).parquet(path).select(F.struct(*docs.columns).alias("doc"), row_place().alias("place"))
    return without(stored.select("doc", *place), copies).select("doc.*")


def distinct_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near duplicates, that with the smallest id."""
    return without(docs, near_duplicates(docs).where("doc_id != component_id").select("doc_id"))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold much of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(docs, contamination(docs, benchmark).where("contaminated").select("kept.doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each document go into the mix."""
    return mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_content),
    ("benchmark", uncontaminated),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = job_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{i}")
        docs = spark.read.parquet(f"{kept}/{i}")
    return docs
