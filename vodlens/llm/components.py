"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vodlens.session import ensure_checkpoint_dir

#: Links that a task joins at once, about.  If no more are left, one task joins them all.
BLOCK_LINKS = 1_000_000


def _only_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b``, and no ``b`` hangs below another node."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))
    nodes = edges.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return nodes.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def _block_stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links of every node to the smallest that it reaches over the given ones."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    hung = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[hung], "b": nodes[root[hung]]})


def _joined_in_tasks(edges: DataFrame) -> DataFrame:
    """``edges`` with those of a task replaced by stars, which leaves few turns, or none, for the whole."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            n += batch.num_rows
            if n >= BLOCK_LINKS:
                yield _block_stars(*np.concatenate(waiting, axis=1))
                waiting, n = [], 0
        if n:
            yield _block_stars(*np.concatenate(waiting, axis=1))

    return edges.mapInArrow(join, "a long, b long")


def stars(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``node`` and its ``component``, the smallest node reachable over ``links``; without the smallest nodes themselves.

    Links (columns ``a``, ``b``, of type long) have no direction.  ``known``
    is an earlier result; its components are joined further by ``links``,
    which takes fewer turns than all links anew.

    Every task first joins the links that it holds.  If few are left, a single
    task can finish.  Otherwise each turn hangs the
    larger neighbours of every node, and the smaller ones, below the smallest,
    until only stars remain.
    Both steps are joins with one row per node, so a node with very many links
    is split like any other skewed join key, and turns grow with the
    logarithm of the longest chain.  Every turn is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if known is not None:
        edges = edges.union(known.select("node", "component"))
    edges = _joined_in_tasks(edges.where("a > b").distinct()).checkpoint()
    if edges.count() <= BLOCK_LINKS:
        return _joined_in_tasks(edges.coalesce(1)).checkpoint().toDF("node", "component")
    while not _only_stars(edges):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(lowest, "a")
        edges = hung.select("a", F.col("low").alias("b")).union(hung.where("b > low").select("b", "low")).distinct()
        edges = _joined_in_tasks(edges).checkpoint()
    return edges.toDF("node", "component")


def components(links: DataFrame) -> DataFrame:
    """All nodes of ``links`` and their components, as :func:`stars` finds them."""
    found = stars(links)
    return found.union(found.select("component", "component").distinct())
