"""Text quality by a sparse ensemble of rules.

Each text is measured by a few statistics.  A small forest of shallow trees is
grown on labelled texts; every path from a root down is a rule, a conjunction
of limits on statistics.  A logistic regression with an L1 penalty keeps the
few rules that matter and weighs them.  The rules are then compiled into one
column expression, so scoring runs inside Spark's generated code, and each
score can be read off its rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlens.llm.words import SPACES, WordKeys, text_slices
from vodlens.session import ensure_checkpoint_dir

#: Labelled texts that rules are learned from, about.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 15, 3
PENALTY = 0.002

_BYTES = np.arange(256)
_PUNCTUATION = np.isin(_BYTES, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])
#: Kinds of bytes whose share of a text is a statistic.
SHARES = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "sentence_marks": np.isin(_BYTES, [*b".,;:!?'\"-"]),
    "other_marks": _PUNCTUATION & ~np.isin(_BYTES, [*b".,;:!?'\"-"]),
    "exclamations": _BYTES == ord("!"),
    "line_ends": _BYTES == 10,
}
STATISTICS = ["words", "word_bytes", "distinct_words", "commonest_word", "distinct_lines", *SHARES]


class Rule(NamedTuple):
    limits: tuple[tuple[str, bool, float], ...]  #: statistic, whether it is above, and the limit
    weight: float

    def holds(self) -> Column:
        return reduce(lambda a, b: a & b, [F.col(s) > v if above else F.col(s) <= v for s, above, v in self.limits])


def _distinct(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of distinct keys, and of the commonest key, in each row."""
    out = np.ones((2, len(bounds) - 1))
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if b - a > 1:
            own = np.sort(keys[a:b])
            turns = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
            out[:, i] = (len(turns) - 1) / (b - a), np.diff(turns).max() / (b - a)
    return out[0], out[1]


def text_statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``kept`` (a struct of the ``keep`` columns) and the ``STATISTICS`` of each ``text``; a null text is empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, lines_of = WordKeys(SPACES), WordKeys(_BYTES == 10)
        for batch in batches:
            found: dict[str, list] = {s: [] for s in STATISTICS}
            for _, _, data, offsets in text_slices(batch["text"]):
                words, bounds = words_of(data, offsets)
                n, size = np.diff(bounds), np.maximum(np.diff(offsets), 1)
                distinct, commonest = _distinct(words, bounds)
                spaces = np.diff(np.concatenate([[0], np.cumsum(SPACES[data])])[offsets])
                found["words"].append(n)
                found["word_bytes"].append((np.diff(offsets) - spaces) / np.maximum(n, 1))
                found["distinct_words"].append(distinct)
                found["commonest_word"].append(commonest)
                found["distinct_lines"].append(_distinct(*lines_of(data, offsets))[0])
                for name, kind in SHARES.items():
                    found[name].append(np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / size)
            yield pa.record_batch([batch["kept"], *(pa.array(np.concatenate([*found[s], []])) for s in STATISTICS)], names=["kept", *STATISTICS])

    rows = docs.select(F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text"))
    kept = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(measure, f"kept {kept}, " + ", ".join(f"{s} double" for s in STATISTICS))


def tree_paths(description: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """All paths from a root to an inner node or leaf, out of a forest's printed form."""
    paths, path = set(), {}
    for line in description.splitlines():
        if m := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = {depth: limit for depth, limit in path.items() if depth < len(m[1])}
            path[len(m[1])] = (STATISTICS[int(m[3])], m[4] == ">", float(m[5]))
            paths.add(tuple(path.values()))
        elif "Tree" in line:
            path = {}
    return paths


def learn_rules(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[float, list[Rule]]:
    """Bias and weighted rules from ``STATISTICS`` and ``label`` (0 or 1) of about ``rows`` rows.

    With labels of one kind only, or none, there are no rules, and the bias
    says how likely a 1 is.
    """
    labelled = labelled.where("label in (0, 1)").select(F.col("label").cast("double").alias("label"), *STATISTICS)
    total, ones = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, total):
        return float(np.log((ones + 1) / (total - ones + 1))), []
    sample = labelled.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(1 << 40)) < (1 << 40) * min(1.0, rows / total)).coalesce(4)
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample).select("label", "features", *STATISTICS).checkpoint()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=1).fit(vectors)
    paths = sorted(tree_paths(forest.toDebugString))
    if not paths:
        return float(np.log(ones / (total - ones))), []
    held = [Rule(p, 0.0).holds().cast("double").alias(f"r{i}") for i, p in enumerate(paths)]
    rules = VectorAssembler(inputCols=[f"r{i}" for i in range(len(paths))], outputCol="features").transform(vectors.select("label", *held))
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=50).fit(rules.select("label", "features").checkpoint())
    weights = lasso.coefficients.toArray().tolist()
    return lasso.intercept, [Rule(p, w) for p, w in zip(paths, weights, strict=True) if w]


def quality_score(bias: float, rules: list[Rule]) -> Column:
    """The chance of label 1, as an expression over ``STATISTICS``."""
    total = reduce(lambda a, r: a + F.when(r.holds(), r.weight).otherwise(0.0), rules, F.lit(bias))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``kept`` and ``score`` (0 to 1) of each text, by rules learned from ``labels`` (``doc_id``, ``label``)."""
    ensure_checkpoint_dir(docs.sparkSession)
    measured = text_statistics(docs, keep).checkpoint()
    labelled = measured.withColumn("doc_id", F.col("kept.doc_id")).join(labels.select("doc_id", "label"), "doc_id")
    return measured.select("kept", quality_score(*learn_rules(labelled)).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds; the others are held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = score_quality(docs, labels.where(~held_out).withColumn("label", F.col("quality"))).select("kept.doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
