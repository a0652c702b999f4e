"""Language identification by prediction by partial matching (PPM).

Each language gets a tree of byte contexts: how often each byte followed the
three, two, one or no bytes before it.  A byte costs the bits its longest known
context asks for; a byte new to a context first pays for an escape to the
next shorter one, and in the end one of 256 equal bytes.  The statistics are
frozen after learning, so every text has an exact code length in every
language, and the language with the shortest code wins.

As nothing changes after learning, the trees are written out as sorted tables
with the code length of every known run of bytes in all languages.  A task
looks up whole slices of text at once, and goes on to shorter contexts only
for runs that no language knows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlens.llm.words import text_slices

#: Documents learned from per language (expected; chosen by a hash of the text).
SAMPLE_DOCUMENTS = 1000
#: Bytes of context at most; with the byte that follows, they fill 32 bits.
ORDER = 3
#: Bytes of text looked up at once.
LOOKUP_BYTES = 1 << 18
#: What comes before a text: the end of a line.
START = 10
#: The answer for texts without a letter.
UNDETERMINED = "und"


class Contexts(NamedTuple):
    """All contexts of one length; the second axis of each table is the language."""

    grams: np.ndarray     #: known runs of a context and the byte after it, sorted
    bits: np.ndarray      #: code length of the last byte of each
    contexts: np.ndarray  #: known contexts, sorted
    escapes: np.ndarray   #: bits to leave each; the last row is for unknown contexts and costs nothing


class LanguageModel(NamedTuple):
    languages: list[str]
    orders: list[Contexts]  #: by length of the context, from none on


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, as one number; the latest byte is the lowest."""
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    out = data.astype(np.uint32)
    for back in range(1, ORDER + 1):
        before = np.full(len(data), START, np.uint32)
        before[back:] = data[:-back]
        for i in range(back):  # a text shorter than this reaches into the next, where the same holds
            before[(rows + i)[rows + i < len(data)]] = START
        out |= before << np.uint32(8 * back)
    return out


def code_lengths(model: LanguageModel, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Bits of the last byte of each gram in every language, by contexts of up to ``order`` bytes."""
    order = min(order, len(model.orders) - 1)
    if order < 0:
        return np.full((len(grams), len(model.languages)), 8, np.float32)
    known = model.orders[order]
    own = grams & np.uint32((1 << 8 * (order + 1)) - 1)
    at = np.minimum(np.searchsorted(known.grams, own), len(known.grams) - 1)
    bits = known.bits[at]
    new = np.flatnonzero(known.grams[at] != own)
    if len(new):
        context = own[new] >> np.uint32(8)
        at = np.minimum(np.searchsorted(known.contexts, context), len(known.contexts) - 1)
        at[known.contexts[at] != context] = -1
        bits[new] = known.escapes[at] + code_lengths(model, grams[new], order - 1)
    return bits


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch.filter(pa.compute.equal(batch["lang"], lang))["text"]
            for _, _, data, offsets in text_slices(texts):
                grams, n = np.unique(_grams(data, offsets), return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang.as_py()] * len(grams), pa.string()), "gram": grams.astype(np.int64), "n": n})


def learn_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``labelled``; rows lacking either are skipped.

    About ``documents`` texts per language are used, all of them where a
    language has fewer, and the trees grow with these texts only.  No
    labelled text gives a model without languages.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    share = F.element_at(F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, documents / v)]), F.col("lang"))
    counts = (
        labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < share * (1 << 40))
        .mapInArrow(_count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(sizes)
    model = LanguageModel(languages, [])
    if len(counts):
        gram, which = counts["gram"].to_numpy().astype(np.uint32), np.searchsorted(languages, counts["lang"].to_numpy(str))
        for order in range(ORDER + 1):
            model.orders.append(_contexts(model, order, gram, which, counts["n"].to_numpy()))
    return model


def _contexts(shorter: LanguageModel, order: int, gram: np.ndarray, language: np.ndarray, n: np.ndarray) -> Contexts:
    """Contexts of ``order`` bytes, from how often each gram stands in each language and all ``shorter`` contexts."""
    grams, at = np.unique(gram & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
    width = len(shorter.languages)
    seen = np.bincount(at * width + language, n, len(grams) * width).reshape(-1, width)
    # Grams are sorted, so those of one context are neighbours.
    contexts, first, of = np.unique(grams >> np.uint32(8), return_index=True, return_inverse=True)
    total, kinds = np.add.reduceat(seen, first), np.add.reduceat(seen > 0, first, dtype=np.int64)
    every = np.maximum(total + kinds, 1)
    escapes = np.where(total > 0, np.log2(every / np.maximum(kinds, 1)), 0.0)
    bits = np.where(seen > 0, np.log2(every[of] / np.maximum(seen, 1)), escapes[of] + code_lengths(shorter, grams, order - 1))
    return Contexts(grams, bits.astype(np.float32), contexts, np.vstack([escapes, np.zeros(width)]).astype(np.float32))


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The language of each text: ``kept`` (a struct of the ``keep`` columns), ``lang_pred``, ``score``.

    ``score`` is the share of the winning language in the chances that all
    languages give the text.  Null texts and texts without a letter are
    ``und`` with score 0, as is every text if the model has no language.
    Other columns are ignored; repeated rows are judged one by one, and ties
    go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = model.languages
        names = np.array([*languages, UNDETERMINED], dtype=object)
        for batch in batches:
            bits = np.zeros((len(batch), len(languages)))
            for first, _, data, offsets in text_slices(batch["text"]):
                grams = _grams(data, offsets)
                for start in range(0, len(data) if languages else 0, LOOKUP_BYTES):
                    part = code_lengths(model, grams[start:start + LOOKUP_BYTES])
                    inside = offsets[(offsets > start) & (offsets < start + len(part))]
                    edges = np.unique(np.append(inside, start))
                    bits[first + np.searchsorted(offsets, edges, side="right") - 1] += np.add.reduceat(part, edges - start, axis=0, dtype=np.float64)
            known = batch["letters"].to_numpy(zero_copy_only=False) & bool(languages)
            best = np.where(known, bits.argmin(axis=1) if languages else 0, len(languages))
            chances = np.exp2(bits.min(axis=1, keepdims=True, initial=np.inf) - bits).sum(axis=1)
            score = np.where(known, 1 / np.maximum(chances, 1), 0.0)
            yield pa.record_batch([batch["kept"], pa.array(names[best], pa.string()), pa.array(score)],
                                  names=["kept", "lang_pred", "score"])

    rows = docs.select(F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("letters", has_letter(F.col("text")))
    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(judge, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs.

    The fifth whose id has a CRC-32 divisible by 5 is held out, to measure accuracy on.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("kept.doc_id", "lang_pred", "score").withColumn("held_out", held_out)
