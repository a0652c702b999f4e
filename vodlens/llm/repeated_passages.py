"""Repeated passages: stretches of many words that stand in a text more than once, or in several texts.

The search seeds and extends.

1. Of the short word runs in every window of ``length`` words, the one with
   the smallest hash is the window's anchor.  Equal windows have their anchors
   at the same place, so repeats of ``length`` words always share one.  A
   *seed* is an anchor with all neighbouring windows that chose it.
2. Seeds join on their anchors.  One whose anchor stands nowhere else is
   in no repeat, which settles most of the corpus.
3. Seeds are extended to both sides.  If all words around two seeds agree, as
   far as any of their windows reaches, the match runs on into the next seeds.
   Where they differ, a repeat begins or ends; there the windows are compared
   one by one, each different stretch once, whatever the number of its copies.
4. Windows found this way join into maximal passages.

All counts add up within tasks before they are shuffled, so a passage that
very many texts share is no burden on one task, and no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vodlens.llm.words import SPACES, WordKeys, mix, text_slices
from vodlens.session import job_dir, tidy_shuffles

#: Words in a passage at least, and in an anchor.
LENGTH, ANCHOR = 50, 12

_STEP = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def run_keys(words: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of arrays ``start`` and ``end`` that gives a key for each run of ``words`` between them."""
    up, down = _powers(_STEP, len(words) + 1), _powers(pow(_STEP, -1, 1 << 64), len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])
    return lambda start, end: mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def text_seeds(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor and stretch of all seeds.

    ``bounds`` has the first word of each text, and the end.  The stretch is a
    key of all words that the windows cover, and of the anchor's place there.
    """
    size = min(ANCHOR, length)
    key = run_keys(words)
    anchors = key(np.arange(len(words) - size + 1), np.arange(size, len(words) + 1)) if len(words) >= size else np.zeros(0, np.uint64)
    at, reach = np.arange(len(anchors)), 1
    while reach < length - size + 1:  # the first smallest of ``reach`` anchors, from those of two shorter spans
        step = min(reach, length - size + 1 - reach)
        left, right = at[:-step], at[step:]
        at, reach = np.where(anchors[right] < anchors[left], right, left), reach + step
    text = np.searchsorted(bounds, np.arange(len(at)), side="right") - 1
    window = np.flatnonzero(np.arange(len(at)) + length <= bounds[text + 1])
    text, at = text[window], at[window]
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    many = np.diff(np.append(new, len(at)))
    text, at, first = text[new], at[new], window[new]
    stretch = mix(key(first, first + many + length - 1) + (at - first).astype(np.uint64))
    return text, first - bounds[text], many, anchors[at], stretch


def _texts(docs: DataFrame) -> DataFrame:
    """Documents with a key ``row``, which only rows that are alike have in common."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), text.alias("text"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = job_dir(rows.sparkSession, name)
    with tidy_shuffles(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _repeated(rows: DataFrame, key: str, times: Column) -> DataFrame:
    """The keys that add up to more than one.  They are stored, as Spark splits a join's hot keys only if no aggregate stands right below it."""
    return _stored(rows.groupBy(key).agg(F.sum(times).alias("n")).where("n > 1").select(key), "repeated")


def _seeds(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = WordKeys(SPACES, exact=True)
        for batch in batches:
            for start, _, data, offsets in text_slices(batch["text"]):
                text, first, many, anchor, stretch = text_seeds(*keys_of(data, offsets), length)
                yield pa.record_batch({"row": batch["row"].take(pa.array(start + text)), "first": first.astype(np.int32), "windows": many.astype(np.int32),
                                       "anchor": anchor.view(np.int64), "stretch": stretch.view(np.int64)})

    return texts.select("row", "text").mapInArrow(find, "row long, first int, windows int, anchor long, stretch long")


def _edge_windows(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Every window of the seeds in ``edges``, by a key of its words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = WordKeys(SPACES, exact=True)
        for batch in batches:
            for start, end, data, offsets in text_slices(batch["text"]):
                words, bounds = keys_of(data, offsets)
                lists = batch["seeds"].slice(start, end - start)
                seeds, text = lists.flatten(), np.repeat(np.arange(end - start), lists.value_lengths().to_numpy())
                first, many, times = (seeds.field(c).to_numpy().astype(np.int64) for c in ("first", "windows", "times"))
                seed = np.repeat(np.arange(len(first)), many)
                own = first[seed] + np.arange(len(seed)) - np.repeat(np.cumsum(many) - many, many)
                at = bounds[text[seed]] + own
                yield pa.record_batch({"row": batch["row"].take(pa.array(start + text[seed])), "first": own.astype(np.int32),
                                       "key": run_keys(words)(at, at + length).view(np.int64), "times": times[seed]})

    by_row = edges.groupBy("row").agg(F.collect_list(F.struct("first", "windows", "times")).alias("seeds"))
    return texts.join(by_row, "row").select("row", "text", "seeds").mapInArrow(cut, "row long, first int, key long, times long")


def _repeats(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``start`` and ``end`` of maximal passages, in words; the end is exclusive."""
    seeds = _stored(_seeds(texts, length), "seeds")
    seeds = _stored(seeds.join(_repeated(seeds, "anchor", F.lit(1)), "anchor", "left_semi"), "shared-seeds")

    stretches = _stored(seeds.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "windows")).alias("seed")), "stretches")
    whole = seeds.join(stretches.where("n > 1"), ["anchor", "stretch"], "left_semi").select("row", "first", "windows")

    differing = _repeated(stretches, "anchor", F.lit(1))
    edges = stretches.join(differing, "anchor", "left_semi").select("seed.*", F.least("n", F.lit(2)).alias("times"))
    windows = _stored(_edge_windows(texts, edges, length), "windows")
    parts = windows.join(_repeated(windows, "key", F.col("times")), "key", "left_semi").select("row", "first", F.lit(1).alias("windows"))

    by_row = Window.partitionBy("row").orderBy("start")
    before = by_row.rowsBetween(Window.unboundedPreceding, -1)
    found = whole.union(parts).select("row", F.col("first").alias("start"), (F.col("first") + F.col("windows") + (length - 1)).alias("end"))
    found = found.withColumn("new", F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int"))
    passages = found.withColumn("passage", F.sum("new").over(by_row)).groupBy("row", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return passages.select("row", "start", "end")


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The passages of at least ``length`` words in each document that also stand elsewhere.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words end at
    white space and must agree exactly.  Returns every row's ``doc_id`` and
    ``text`` (null as empty) with ``passages``, a list of ``start`` and
    ``end`` (exclusive) in words, in order.  They are maximal: every window of
    ``length`` words inside repeats, and none that reaches beyond does.
    "Elsewhere" is another row or another place of the same text, also an
    overlapping one; so repeated rows are repeats of one another.  Shorter
    texts have no passages.
    """
    texts = _texts(docs)
    by_row = _repeats(texts, length).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"))
    return texts.join(by_row, "row", "left").select("doc_id", "text", F.coalesce("passages", F.array().cast(by_row.schema["passages"].dataType)).alias("passages"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without their :func:`repeated_passages`.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the other
    words joined by single spaces.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, passages in zip(batch["text"].to_pylist(), batch["passages"].to_pylist(), strict=True):
                words, kept, at = text.encode().split(), [], 0
                for passage in passages:
                    kept += words[at:passage["start"]]
                    at = passage["end"]
                kept += words[at:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, kept_text = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                                   "kept_text": pa.array(kept_text, pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return repeated_passages(docs, length).mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents after passages of 35 words or more that stand elsewhere, too, are removed."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"), 35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
