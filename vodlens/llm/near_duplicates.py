"""Near duplicates: documents whose sets of word shingles overlap by Jaccard similarity.

Pairs are found through count vectors.  The shingles of a set are hashed into
``GROUPS`` groups, and the counts per group are a point.  Two sets share at
most the sum of the smaller coordinates, so a tree of bounding rectangles
over the points (an R-tree) leaves out whole branches that cannot share
enough.  Points that remain are compared shingle by shingle.

Texts of like length all have similar counts, so one tree over a whole corpus
would have to compare nearly everything.  Therefore points meet only in lists:

1. Each set is taken once, whatever the number of its copies.  Its shingles
   are counted over all sets.  A set with too few shingles that occur
   elsewhere has no link at all, which settles most documents.
2. Of the others, the rarest shingles are taken, just enough of them that
   linked sets must have one in common.  The sets with a given one of these
   are a list.
3. Each list has a hub.  First every set is compared with one of its hubs,
   then, if that did not connect it, with hubs drawn anew, and only sets that
   still outside the commonest component of a list look for links in all of it.  So a large
   group of near copies costs about one comparison per document, not one per
   pair, and yet no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlens.llm.components import stars
from vodlens.llm.postings import POSTINGS, SCHEMA, dealt, part_of, unpacked
from vodlens.llm.words import SPACES, WordKeys, mix, runs, text_slices
from vodlens.session import ensure_checkpoint_dir

#: Coordinates of a count vector.
GROUPS = 16
#: Children of a tree node.
FANOUT = 16
#: Shingles counted by one task call, and points in one tree, about.
BLOCK_SHINGLES, BLOCK_POINTS = 2_000_000, 100_000
#: Shingles that fill more than this part of a block are counted ahead, and their counts sent to every task.
COMMON_PART = 20
#: Hubs drawn for each list before its sets are searched in full.  Each joins most components of a group.
HUB_TURNS = 2
#: A longer list is stored in several trees.
LIST_POINTS = 10_000


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle keys of every text."""
    keys_of = WordKeys(SPACES)
    for first, end, data, offsets in text_slices(column):
        words, bounds = keys_of(data, offsets)
        shingles = runs(words, size)
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), first):
            found = np.sort(shingles[a:b - size + 1]) if b - a >= size else runs(words[a:b], b - a)[:b - a]
            if len(found) > 1:
                found = found[np.concatenate([[True], found[1:] != found[:-1]])]
            yield row, found


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles)))[0])


def _short(shingles: np.ndarray) -> np.ndarray:
    """The last six bytes of each key.  A part has a bounded number of shingles, so these tell them apart at any scale."""
    return np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, :6]).view("V6").ravel()


def _long(short: np.ndarray, part: int) -> np.ndarray:
    """Keys again, with the number of the part in front."""
    keys = np.zeros((len(short) // 6, 8), np.uint8)
    keys[:, :6] = short.reshape(-1, 6)
    return keys.view(np.uint64).ravel() | np.uint64((part & 0xFFFF) << 48)


_PAIR = np.dtype([("shingle", np.uint64), ("often", np.int64)])


def _new_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Keys and shingles of the sets in a task, each set once, about a million shingles at a time."""
    sent: set[int] = set()
    keys, found, waiting = [], [], 0
    for batch in batches:
        for _, shingles in _shingle_sets(batch["text"], size):
            if len(shingles) and (key := _set_key(shingles)) not in sent:
                sent.add(key)
                keys.append(key)
                found.append(shingles)
                waiting += len(shingles)
                if waiting >= 1_000_000:
                    yield keys, found
                    keys, found, waiting = [], [], 0
    if found:
        yield keys, found


def common_shingles(texts: DataFrame, size: int, parts: int) -> np.ndarray:
    """The shingles that most sets have, and how many do, by shingle.  Copies of a set count once for each task.

    There are at most ``COMMON_PART`` of them for each ``BLOCK_SHINGLES`` shingles.
    """

    def most(keys_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, found in _new_sets(batches, size):
                key, times = np.unique(keys_of(np.concatenate(found)), return_counts=True)
                yield pa.record_batch({"key": key.view(np.int64), "times": times.astype(np.int64)})

        counts = texts.mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
        table = counts.where(F.col("times") > BLOCK_SHINGLES // COMMON_PART).toPandas()
        pairs = np.empty(len(table), _PAIR)
        pairs["shingle"], pairs["often"] = table["key"].to_numpy(np.int64).view(np.uint64), table["times"]
        return np.sort(pairs, order="shingle")

    # Most shingles are rare, so groups of them are counted first, and single ones only in the groups that are large.
    groups = max(1 << 16, 4 * COMMON_PART * parts)
    large = most(lambda shingles: part_of(shingles, groups))["shingle"]
    return most(lambda shingles: shingles[np.isin(part_of(shingles, groups), large)]) if len(large) else np.empty(0, _PAIR)


def _postings(texts: DataFrame, size: int, parts: int, common: np.ndarray) -> DataFrame:
    """All shingles of all sets, packed by a hash of the shingle; copies within a task are sent once.

    The ``common`` ones go with their counts to parts below zero, by a hash of the set.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for keys, found in _new_sets(batches, size):
            keys, sizes = np.array(keys, np.uint64), np.array([len(x) for x in found], np.int32)
            doc, shingles = np.repeat(np.arange(len(found)), sizes), np.concatenate(found)
            at = np.searchsorted(common["shingle"], shingles)
            held = at < len(common)
            held[held] = common["shingle"][at[held]] == shingles[held]
            if held.any():
                yield dealt(-1 - part_of(keys[doc[held]], parts).astype(np.int64), doc[held], keys, sizes, common[at[held]])
            if not held.all():
                yield dealt(part_of(shingles[~held], parts), doc[~held], keys, sizes, _short(shingles[~held]))

    return texts.mapInArrow(send, POSTINGS)


def _shared_shingles(postings: DataFrame, parts: int) -> DataFrame:
    """The shingles that several sets have, with the number of these sets, packed by a hash of the set."""

    def count(group: pa.Table) -> pa.Table:
        keys, sizes, counts = (unpacked(group[c], t) for c, t in (("keys", np.uint64), ("sizes", np.int32), ("counts", np.int32)))
        once = np.zeros(len(keys), bool)
        once[np.unique(keys, return_index=True)[1]] = True  # copies may come from several tasks
        doc, part = np.repeat(np.arange(len(keys), dtype=np.int32), counts), group["part"][0].as_py()
        if part < 0:  # common shingles, counted before
            pairs = unpacked(group["values"], _PAIR)[once[doc]]
            return pa.Table.from_batches([dealt(np.full(len(pairs), -1 - part), doc[once[doc]], keys, sizes, pairs)]).cast(SCHEMA)
        shingles = _long(unpacked(group["values"], np.uint8), part)
        doc, shingles = doc[once[doc]], shingles[once[doc]]
        order = np.argsort(shingles)
        shingles, doc = shingles[order], doc[order]
        new = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        many = np.diff(np.append(new, len(shingles)))
        often = np.repeat(many, many)
        shared = often > 1
        if not shared.any():
            return pa.table(pa.RecordBatch.from_pylist([], schema=SCHEMA))
        doc, shingles, often = doc[shared], shingles[shared], often[shared]
        pairs = np.empty(len(doc), _PAIR)
        pairs["shingle"], pairs["often"] = shingles, often
        return pa.Table.from_batches([dealt(part_of(keys[doc], parts), doc, keys, sizes, pairs)]).cast(SCHEMA)

    return postings.groupBy("part").applyInArrow(count, POSTINGS)


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """The sets that may have a link: their size, shared shingles, count vector and rarest shingles."""
    kinds = {"key": pa.int64(), "size": pa.int32(), "shingles": pa.list_(pa.int64()), "rarest": pa.list_(pa.int64()), "point": pa.list_(pa.int32())}

    def gather(group: pa.Table) -> pa.Table:
        keys, back = np.unique(unpacked(group["keys"], np.uint64), return_inverse=True)
        sizes = np.zeros(len(keys), np.int64)
        sizes[back] = unpacked(group["sizes"], np.int32)
        doc = np.repeat(back, unpacked(group["counts"], np.int32))
        pairs = unpacked(group["values"], _PAIR)
        order = np.argsort(doc, kind="stable")
        ends = np.searchsorted(doc[order], np.arange(len(keys) + 1))
        rows: dict[str, list] = {k: [] for k in kinds}
        for i in np.flatnonzero(100 * np.diff(ends) >= percent * sizes).tolist():
            own = pairs[order[ends[i]:ends[i + 1]]]
            n = int(sizes[i])
            # Of a linked pair's shingles, all but n - ceil(share of n) are common to both.
            take = n + (-percent * n // 100) + 1 - (n - len(own))
            by_rarity = np.lexsort((own["shingle"], own["often"]))[:take]
            for k, v in zip(kinds, (keys[i].astype(np.int64), n, np.sort(own["shingle"]).view(np.int64), own["shingle"][by_rarity].view(np.int64),
                                    np.bincount(own["shingle"] % np.uint64(GROUPS), minlength=GROUPS)), strict=True):
                rows[k].append(v)
        return pa.table({k: pa.array(v, kinds[k]) for k, v in rows.items()})

    return shared.groupBy("part").applyInArrow(gather, "key long, size int, shingles array<long>, rarest array<long>, point array<int>")


def search_tree(point_list: np.ndarray, points: np.ndarray, sizes: np.ndarray, ask_list: np.ndarray, asks: np.ndarray,
                ask_sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking set, point) of the same list whose counts allow ``percent`` Jaccard similarity.

    The first side of every rectangle is the list's number, so one tree holds many lists.
    """
    order = np.lexsort((points.max(axis=1), sizes, point_list))
    level = (point_list[order], point_list[order], points[order], sizes[order], sizes[order])
    levels = [level]
    while len(level[0]) > FANOUT:
        first = np.arange(0, len(level[0]), FANOUT)
        level = tuple(f.reduceat(x, first, axis=0) for f, x in zip((np.minimum, np.maximum, np.maximum, np.minimum, np.maximum), level, strict=True))
        levels.append(level)
    ask, node = (x.ravel() for x in np.indices((len(asks), len(level[0]))))
    for depth, (low, high, most, least_size, most_size) in enumerate(reversed(levels)):
        if depth:
            ask, node = np.repeat(ask, FANOUT), (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            ask, node = ask[node < len(low)], node[node < len(low)]
        fits = (low[node] <= ask_list[ask]) & (high[node] >= ask_list[ask])
        ask, node = ask[fits], node[fits]
        fits = (100 * most_size[node] >= percent * ask_sizes[ask]) & (100 * ask_sizes[ask] >= percent * least_size[node])
        ask, node = ask[fits], node[fits]
        overlap = sum(np.minimum(asks[ask, i], most[node, i]) for i in range(asks.shape[1]))
        fits = (100 + percent) * overlap >= percent * (ask_sizes[ask] + least_size[node])
        ask, node = ask[fits], node[fits]
    return ask, order[node]


def _pairs(lists: DataFrame, asks: Column, blocks: int, percent: int) -> DataFrame:
    """Pairs that the trees leave over, searched in ``blocks``.

    ``lists``: ``list``, ``points`` in it, ``key``, ``size``, ``point``, and what ``asks`` needs.
    """
    trees = 1 + F.floor(F.col("points") / LIST_POINTS)
    own = F.pmod(F.xxhash64("key"), trees)
    rows = lists.select("list", "key", "size", "point", asks.alias("asks"), own.alias("own"),
                        F.explode(F.when(asks, F.sequence(F.lit(0).cast("long"), trees - 1)).otherwise(F.array(own))).alias("tree"))

    def search(group: pa.Table) -> pa.Table:
        numbers = np.unique(group["list"].to_numpy(), return_inverse=True)[1]
        key, size = group["key"].to_numpy(), group["size"].to_numpy().astype(np.int64)
        point = group["point"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
        stored, asking = (np.flatnonzero(group[c].to_numpy(zero_copy_only=False)) for c in ("stored", "asks"))
        found = [np.zeros((2, 0), np.int64)]
        for some in np.array_split(asking, 1 + len(asking) // 1000):
            if len(stored):
                # Points of other lists cannot match, so each turn searches the stretch of its own.
                near = stored[np.isin(numbers[stored], numbers[some])]
                if len(near) and len(some):
                    a, b = search_tree(numbers[near], point[near], size[near], numbers[some], point[some], size[some], percent)
                    found.append(np.stack([key[some[a]], key[near[b]]]))
        a, b = np.concatenate(found, axis=1)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return (
        rows.withColumn("stored", F.expr("tree = own")).withColumn("block", F.pmod(F.xxhash64("list", "tree"), F.lit(blocks)))
        .groupBy("block").applyInArrow(search, "a long, b long").distinct()
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingles really overlap enough."""
    sides = [sets.select(F.col("key").alias(c), F.col("size").alias(f"size_{c}"), F.col("shingles").alias(f"shingles_{c}")) for c in "ab"]
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return pairs.join(sides[0], "a").join(sides[1], "b").where(
        (100 + percent) * common.cast("long") >= percent * (F.col("size_a").cast("long") + F.col("size_b"))).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent``.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A document's
    set holds its distinct runs of ``size`` words (words end at white space,
    ASCII capitals count as small letters), or its whole text if that is
    shorter.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable over links.  Null and empty texts have no
    shingles and no links; repeated rows are copies of one another.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_key(s) if len(s) else 0) for _, s in _shingle_sets(batch["text"], size)]
            n, key = np.array(found, np.uint64).reshape(-1, 2).T
            yield pa.record_batch([batch["doc_id"], n.astype(np.int64), key.view(np.int64) if len(key) else key.astype(np.int64)],
                                  names=["doc_id", "n_shingles", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        measure, f"doc_id {kind}, n_shingles long, key long").checkpoint()
    parts = 1 + (measured.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES

    postings = _postings(texts, size, parts, common_shingles(texts, size, parts))
    sets = _candidates(_shared_shingles(postings, parts), percent).checkpoint()
    found = _components(sets, percent)

    full = measured.where("n_shingles > 0")
    first = full.groupBy("key").agg(F.min("doc_id").alias("first")).join(found.withColumnRenamed("node", "key"), "key", "left")
    first = first.withColumn("component", F.coalesce("component", "key"))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(smallest, "component").select("key", "component_id")
    return (
        full.join(named, "key").select("doc_id", "n_shingles", "component_id")
        .union(measured.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
    )


def _components(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of linked sets, but for the smallest of a component, found from enough links to connect them."""
    entries = sets.select(F.explode("rarest").alias("list"), "key")
    # Lists with the same members are one list.
    kept = (
        entries.groupBy("list").agg(F.count("*").alias("points"), F.min("key").alias("hub"),
                                    F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("members"))
        .where("points > 1").groupBy("points", "hub", "members").agg(F.min("list").alias("list")).drop("members")
    )
    lists = entries.join(kept, "list").join(sets.select("key", "size", "point"), "key").checkpoint()

    blocks = 1 + lists.count() // BLOCK_POINTS

    def links(some: DataFrame, asks: Column) -> DataFrame:
        return _linked(_pairs(some, asks, blocks, percent), sets, percent)

    is_hub = F.col("key") == F.col("hub")
    nearest = lists.groupBy("key").agg(F.min("hub").alias("nearest"))
    found = stars(links(lists.join(nearest, "key").where(is_hub | F.expr("hub = nearest")), is_hub))
    for turn in range(HUB_TURNS):
        # Hubs are drawn anew, for the sets that are still in another component than theirs.
        hubs = lists.groupBy("list").agg(F.min_by("key", F.xxhash64("key", "list", F.lit(turn))).alias("hub"))
        apart = (
            lists.drop("hub").join(hubs, "list").join(found.withColumnRenamed("node", "key"), "key", "left")
            .join(found.toDF("hub", "hub_component"), "hub", "left")
            .where(is_hub | (F.coalesce("component", "key") != F.coalesce("hub_component", "hub")))
        )
        found = stars(links(apart, is_hub), found)
    # What is left is searched from the sets outside the commonest component of their list.
    rest = lists.join(found.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    main = rest.groupBy("list").agg(F.mode("component", True).alias("main"))
    rest = rest.join(main, "list").withColumn("apart", F.col("component") != F.col("main"))
    open_lists = rest.where("apart").select("list").distinct()
    return stars(links(rest.join(open_lists, "list"), F.col("apart")), found)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
