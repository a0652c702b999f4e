"""Benchmark decontamination: find benchmark passages inside documents.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole
item if it is shorter.  The search is a prefix-filtered set join:

1. the shingles (short word runs) of all windows are counted over the whole
   corpus, which orders them by rarity;
2. a document can hold a window only if it holds all its shingles, so the
   rarest one alone is the necessary prefix, and windows are joined to
   documents on it;
3. the places found so must leave room for the window on both sides, and then
   every word of the window is compared.

Tasks read each document once, beside the windows of a block of benchmark
items of bounded size.  A larger benchmark takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlens.llm.words import PUNCTUATION, WordKeys, runs, text_slices
from vodlens.session import ensure_checkpoint_dir

WINDOW = 13
SHINGLE = 3
#: Benchmark text whose windows are sent to the tasks at once.
BLOCK_BYTES = 8 << 20
_TABLE = np.uint64((1 << 20) - 1)


class Windows(NamedTuple):
    """Windows of ``length`` words each, sorted by their rarest shingle."""

    words: np.ndarray    #: (window, word) keys
    item: np.ndarray     #: which item a window is from
    anchor: np.ndarray   #: key of its rarest shingle
    offset: np.ndarray   #: words before that shingle
    maybe: np.ndarray    #: by the last bits of a key: whether an anchor may have it


def _maybe(keys: np.ndarray) -> np.ndarray:
    table = np.zeros(int(_TABLE) + 1, bool)
    table[keys & _TABLE] = True
    return table


def _windows(texts: list[str | None]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: the windows' word keys and their item numbers."""
    found: dict[int, tuple[list, list]] = {}
    keys_of = WordKeys(PUNCTUATION)
    for first, end, data, offsets in text_slices(pa.array(texts, pa.string())):
        words, bounds = keys_of(data, offsets)
        for i in range(first, end):
            own = words[bounds[i - first]:bounds[i - first + 1]]
            if len(own):
                n = min(WINDOW, len(own))
                rows, items = found.setdefault(n, ([], []))
                rows.append(np.lib.stride_tricks.sliding_window_view(own, n))
                items.append(np.full(len(rows[-1]), i))
    return {n: (np.concatenate(rows), np.concatenate(items)) for n, (rows, items) in found.items()}


def _window_shingles(words: np.ndarray) -> np.ndarray:
    """(window, place) keys of the shingles inside each window."""
    n = min(SHINGLE, words.shape[1])
    places = words.shape[1] - n + 1
    flat = runs(words.ravel(), n)
    return flat[np.arange(len(words))[:, None] * words.shape[1] + np.arange(places)]


def _corpus_counts(texts: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each wanted shingle occurs in ``texts``; ``wanted`` has sorted keys by shingle length."""
    shared = texts.sparkSession.sparkContext.broadcast({n: (keys, _maybe(keys)) for n, keys in wanted.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = WordKeys(PUNCTUATION)
        sums = {n: np.zeros(len(keys), np.int64) for n, (keys, _) in shared.value.items()}
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                words, _ = keys_of(data, offsets)
                for n, (keys, maybe) in shared.value.items():
                    found = runs(words, n)
                    found = found[maybe[found & _TABLE]]
                    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    sums[n] += np.bincount(at[keys[at] == found], minlength=len(keys))
        for n, (keys, _) in shared.value.items():
            seen = sums[n] > 0
            yield pa.record_batch({"shingle": keys[seen].view(np.int64), "n": sums[n][seen]})

    rows = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(rows["shingle"].to_numpy().view(np.uint64).tolist(), rows["n"].tolist(), strict=True))


def _anchored(texts: DataFrame, passages: list[str | None]) -> dict[int, Windows]:
    """The windows of ``passages`` by length, each with its rarest shingle in the corpus."""
    windows = _windows(passages)
    shingles = {n: _window_shingles(words) for n, (words, _) in windows.items()}
    wanted: dict[int, np.ndarray] = {}
    for n, keys in shingles.items():
        size = min(SHINGLE, n)
        wanted[size] = np.union1d(wanted.get(size, np.zeros(0, np.uint64)), keys)
    counts = _corpus_counts(texts, wanted) if wanted else {}
    out = {}
    for n, (words, item) in windows.items():
        keys = shingles[n]
        distinct, back = np.unique(keys, return_inverse=True)
        often = np.array([counts.get(k, 0) for k in distinct.tolist()])[back.reshape(keys.shape)]
        offset = often.argmin(axis=1)
        anchor = keys[np.arange(len(keys)), offset]
        order = np.argsort(anchor, kind="stable")
        out[n] = Windows(words[order], item[order], anchor[order], offset[order], _maybe(anchor))
    return out


def _places(words: np.ndarray, bounds: np.ndarray, length: int, windows: Windows) -> tuple[np.ndarray, ...]:
    """Row, first word and item number of every occurrence of a window in one slice of documents."""
    shingles = runs(words, min(SHINGLE, length))
    at = np.flatnonzero(windows.maybe[shingles & _TABLE])
    low = np.searchsorted(windows.anchor, shingles[at], side="left")
    many = np.searchsorted(windows.anchor, shingles[at], side="right") - low
    window = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    start = np.repeat(at, many) - windows.offset[window]
    row = np.searchsorted(bounds, np.repeat(at, many), side="right") - 1
    room = (start >= bounds[row]) & (start + length <= bounds[row + 1])
    row, start, window = row[room], start[room], window[room]
    for i in range(length):  # word by word, as most wrong places fail at once
        same = words[start + i] == windows.words[window, i]
        row, start, window = row[same], start[same], window[same]
    return row, start, windows.item[window]


def _lists(rows: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """A list for each of ``n`` rows, of the ``values`` that sorted ``rows`` assigns to it."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Where benchmark windows occur in each document's ``text``.

    ``benchmark`` has ``item_id`` and ``text``.  Returns for each row ``kept``
    (a struct of the ``keep`` columns), ``n_words``, ``spans`` (first and end
    word of each stretch inside windows, one after the other, in order and
    apart) and ``items`` (ids, as text, of the items with occurring windows).
    Null or empty texts have no words, null or empty items no windows;
    repeated rows are searched one by one; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    out = docs.select(F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text"),
                      F.lit(0).alias("n_words"), F.expr("array()").cast("array<int>").alias("spans"),
                      F.expr("array()").cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        last = block == blocks - 1
        out = _search(out, [r["item_id"] for r in rows], _anchored(texts, [r["text"] for r in rows]), last)
        if not last:
            out = out.checkpoint()
    return out


def _search(docs: DataFrame, ids: list[str], windows: dict[int, Windows], last: bool) -> DataFrame:
    """Add one block's occurrences to ``spans`` and ``items``; the last block lets go of the text."""
    shared = docs.sparkSession.sparkContext.broadcast((np.array(ids, dtype=object), windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, windows = shared.value
        keys_of = WordKeys(PUNCTUATION)
        for batch in batches:
            n_words, cut, cut_rows, item, item_rows = [], [], [], [], []
            before, before_items = batch["spans"], batch["items"]
            for first, end, data, offsets in text_slices(batch["text"]):
                words, bounds = keys_of(data, offsets)
                n_words.append(np.diff(bounds))
                edge = np.zeros(len(words) + 1, np.int32)
                known = before.slice(first, end - first)
                spans = known.flatten().to_numpy()
                start = np.repeat(bounds[:-1], known.value_lengths().to_numpy())
                np.add.at(edge, (start + spans)[0::2], 1)
                np.add.at(edge, (start + spans)[1::2], -1)
                for length, group in windows.items():
                    row, at, found = _places(words, bounds, length, group)
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + length, -1)
                    item.append(found)
                    item_rows.append(first + row)
                inside = np.cumsum(edge)[:-1] > 0
                turn = np.flatnonzero(inside)
                row = np.searchsorted(bounds, turn, side="right") - 1
                place = turn - bounds[row]
                # A stretch starts where the word before is outside or in another row.
                new = np.ones(len(turn), bool)
                new[1:] = (np.diff(turn) > 1) | (np.diff(row) > 0)
                done = np.roll(new, -1)
                cut.append(np.stack([place[new], place[done] + 1], axis=1).ravel())
                cut_rows.append(np.repeat(first + row[new], 2))
            n = len(batch)
            pairs = np.unique(np.stack([np.concatenate([*item_rows, [-1]]), np.concatenate([*item, [-1]])]), axis=1)[:, 1:]
            rows = np.concatenate([np.repeat(np.arange(n), before_items.value_lengths().to_numpy()), pairs[0]])
            found = np.concatenate([before_items.flatten().to_numpy(zero_copy_only=False), names[pairs[1]]])
            order = np.argsort(rows, kind="stable")
            yield pa.record_batch({
                "kept": batch["kept"], **({} if last else {"text": batch["text"]}),
                "n_words": pa.array(np.concatenate([*n_words, []]).astype(np.int32)),
                "spans": _lists(np.concatenate([*cut_rows, []]), pa.array(np.concatenate([*cut, []]), pa.int32()), n),
                "items": _lists(rows[order], pa.array(found[order], pa.string()), n),
            })

    text = "" if last else "text string, "
    kept = docs.schema["kept"].dataType.simpleString()
    return docs.mapInArrow(search, f"kept {kept}, {text}n_words int, spans array<int>, items array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per document: ``kept``, ``n_words``, ``n_hit`` words inside windows, the ``items``, and the verdict.

    A document is ``contaminated`` if windows cover at least a twentieth of its words.
    """
    found = find_passages(docs, benchmark, keep)
    ends = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).alias("sign")),
                       lambda acc, x: F.struct((acc["sum"] + acc["sign"] * x).alias("sum"), (-acc["sign"]).alias("sign")))
    return found.select(
        "kept", F.col("n_words").cast("long").alias("n_words"), ends["sum"].alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"),
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and whether it counts as contaminated."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination(docs, benchmark).select(
        "kept.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
