"""Ranked full-text search that reads posting lists only as far as it must.

:func:`index_documents` stores an inverted index.  Documents are dealt into
shards as they are read.  For each term, a shard has a list of the documents
that hold it, those to whose score it adds most first.

:func:`search` runs the no-random-access algorithm (NRA) in every shard: it
reads the lists of a query's terms from the top, all to the same depth.  What
has been read of a document is the lower bound of its score; the next entries
of the lists where it has not been seen yet give the upper bound.  Reading
goes on until no document that could be among the best ``k``, or tie with the
last of them, has an open score.  The best of all shards are then ranked.

A term's weight falls with the number of documents that hold it; a document's
share of it grows with the term's occurrences, and falls with the length of
the text.  Scores are whole numbers, so ties are exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vodlens.llm.postings import packed
from vodlens.llm.words import PUNCTUATION, WordKeys, text_slices
from vodlens.session import job_dir

#: A shard ends at about this many terms, repeats included; a longer text has a shard of its own.
SHARD_TERMS = 2_000_000
#: Entries that are read first of each list; every further turn reads twice as many.
FIRST_READ = 128
#: Different terms of the queries that a task answers together, about.
BLOCK_TERMS = 20_000

LIST = "struct<term: long, n: int, docs: binary, shares: binary>"


class Statistics(NamedTuple):
    documents: int  #: with a term at least
    terms: int      #: of all documents, with repeats


def corpus_statistics(docs: DataFrame) -> Statistics:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = WordKeys(PUNCTUATION)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                n = np.diff(keys_of(data, offsets)[1])
                yield pa.record_batch({"documents": [np.count_nonzero(n)], "terms": [n.sum()]})

    found = docs.select("text").mapInArrow(count, "documents long, terms long")
    return Statistics(*found.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in found.columns)).first())


def _shares(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight, below a million."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def _shard_lists(words: np.ndarray, doc: np.ndarray, length: np.ndarray) -> pa.StructArray:
    """The posting lists of a shard, by term; ``doc`` numbers the text of each word."""
    terms, term = np.unique(words, return_inverse=True)
    entries, times = np.unique((term << 32) | doc, return_counts=True)
    term, doc = entries >> 32, entries & 0xFFFFFFFF
    shares = _shares(times.astype(np.int64), length[doc])
    order = np.lexsort((-shares, term))
    bounds = np.searchsorted(term, np.arange(len(terms) + 1))
    return pa.StructArray.from_arrays(
        [pa.array(terms.view(np.int64)), pa.array(np.diff(bounds).astype(np.int32)), packed(doc[order].astype(np.int32), bounds),
         packed(shares[order].astype(np.int32), bounds)], names=["term", "n", "docs", "shares"])


def index_documents(docs: DataFrame, statistics: Statistics) -> DataFrame:
    """Store the index of ``docs`` in the shared job folder, and return it as stored.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Rows are of two
    kinds: those with a ``list`` of a ``shard``, and those that give the
    ``doc_id`` of a shard's document ``doc``.  Documents are numbered by
    ascending id, so numbers break ties as ids do.  Null texts and texts
    without a term are in no list; repeated rows are documents of their own;
    an empty table gives an empty index.
    """
    count, total = statistics

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = WordKeys(PUNCTUATION)
        ids, found, sizes, waiting = [], [], [], 0

        def shard() -> Iterator[pa.RecordBatch]:
            all_ids, n = pa.chunked_array(ids), np.concatenate(sizes)
            order = pc.sort_indices(all_ids, null_placement="at_start").to_numpy()
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order))
            # Python's numbers, as the product may outgrow 64 bits.
            length = np.array([10 + 90 * x * count // total if x else 0 for x in n[order].tolist()], np.int64)
            key = pa.scalar(uuid.uuid4().int >> 66, pa.int64())
            lists = _shard_lists(np.concatenate(found), np.repeat(number, n), length)
            for doc, doc_id, entries in ((np.arange(len(order), dtype=np.int32), all_ids.take(order).combine_chunks(), None), (None, None, lists)):
                rows = len(order) if entries is None else len(lists)
                yield pa.record_batch({"shard": pa.repeat(key, rows), "doc": pa.nulls(rows, pa.int32()) if doc is None else pa.array(doc),
                                       "doc_id": pa.nulls(rows, all_ids.type) if doc_id is None else doc_id,
                                       "list": pa.nulls(rows, lists.type) if entries is None else entries})

        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                words, bounds = keys_of(data, offsets)
                if waiting and waiting + len(words) > SHARD_TERMS:
                    yield from shard()
                    ids, found, sizes, waiting = [], [], [], 0
                ids.append(batch["doc_id"].slice(first, end - first))
                found.append(words)
                sizes.append(np.diff(bounds))
                waiting += len(words)
        if ids:
            yield from shard()

    path = job_dir(docs.sparkSession, "search-index")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").mapInArrow(index, f"shard long, doc int, doc_id {kind}, list {LIST}").write.parquet(path, compression="zstd")
    return docs.sparkSession.read.parquet(path)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums above 0 over ``lists``, and their sums; equal ones by number.

    Each list has documents and what it adds to their sums, in falling order.
    It is read from the top, only as deep as the result needs.
    """
    lists = [(docs, adds) for docs, adds in lists if len(docs) and adds[0] > 0]
    if not lists:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = 1 + max(int(docs.max()) for docs, _ in lists)
    low, unseen = np.zeros(size, np.int64), np.ones((len(lists), size))
    read, until = 0, FIRST_READ
    while True:
        for (docs, adds), row in zip(lists, unseen, strict=True):
            low[docs[read:until]] += adds[read:until]
            row[docs[read:until]] = 0
        following = np.array([adds[until] if until < len(adds) else 0 for _, adds in lists], np.float64)
        rest = following @ unseen  # whole numbers, far below 2**53
        last = max(1, np.partition(low, size - k)[size - k]) if k < size else 1
        if not ((rest > 0) & (low + rest >= last)).any():
            found = np.flatnonzero(low >= last)
            found = found[np.lexsort((found, -low[found]))][:k]
            return found, low[found]
        read, until = until, until + 2 * (until - read)


def search(index: DataFrame, statistics: Statistics, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``; rows with the same id are one
    query with the terms of all.  Each term counts once.  Only scores above 0
    are returned, equal ones by ascending ``doc_id`` (nulls first).  Queries
    without a term that the index has give no rows.
    """
    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = WordKeys(PUNCTUATION)
        for batch in batches:
            for first, _, data, offsets in text_slices(batch["text"]):
                words, bounds = keys_of(data, offsets)
                rows = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
                yield pa.record_batch({"item_id": batch["item_id"].take(pa.array(rows)), "term": words.view(np.int64)})

    kind = queries.schema["item_id"].dataType.simpleString()
    terms = queries.select("item_id", "text").mapInArrow(terms_of, f"item_id {kind}, term long").distinct()
    blocks = 1 + terms.count() // BLOCK_TERMS
    asked = terms.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"), "term").agg(
        F.collect_list(F.struct("item_id")).alias("items"))

    lists = index.where("list is not null").select("shard", "list.*").join(terms.select("term").distinct(), "term", "left_semi")
    held = lists.groupBy("term").agg(F.sum("n").alias("documents"))
    weight = F.floor(1000 * F.log((F.lit(2.0 * statistics.documents + 2)) / (2 * F.col("documents") + 1)))
    weighted = asked.join(held.select("term", weight.alias("weight")).where("weight > 0"), "term")

    def answer(group: pa.Table) -> pa.Table:
        entries: dict = {}
        for docs, shares, weight, items in zip(*(group[c].to_pylist() for c in ("docs", "shares", "weight", "items")), strict=True):
            own = np.frombuffer(docs, np.int32), np.frombuffer(shares, np.int32) * np.int64(weight)
            for item in items:
                entries.setdefault(item["item_id"], []).append(own)
        found = [(item, *best_documents(own, k)) for item, own in entries.items()]
        many = [len(docs) for _, docs, _ in found]
        ids = pa.array([item for item, _, _ in found], group.schema.field("items").type.value_type.field(0).type)
        return pa.table({
            "shard": np.full(sum(many), group["shard"][0].as_py()), "item_id": ids.take(pa.array(np.repeat(np.arange(len(many)), many))),
            "doc": np.concatenate([docs for _, docs, _ in found]).astype(np.int32), "score": np.concatenate([score for _, _, score in found])})

    best = lists.join(weighted, "term").groupBy("shard", "block").applyInArrow(answer, f"shard long, item_id {kind}, doc int, score long")
    named = best.join(index.where("list is null").select("shard", "doc", "doc_id"), ["shard", "doc"])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    statistics = corpus_statistics(docs)
    return search(index_documents(docs, statistics), statistics, items)
