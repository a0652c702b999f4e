"""Mix sources to target weights with a low-discrepancy schedule.

Sources share the words of the mix by weight, but none gives more than
``MAX_EPOCHS`` times what it has.  The schedule spreads them evenly: slot
``i`` is mapped to the ``i``-th van der Corput point, and the point falls into
the range of one source on the line of cumulated targets.  The ``k``-th slot
of a source takes the ``k``-th of its blocks, which cut the shuffled documents
of the source into equal numbers of words.

Everything is DataFrame operations.  Running totals are taken within cells of
bounded size and then over one row per cell, so a source that holds most
documents is spread over as many tasks as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vodlens.session import ensure_checkpoint_dir

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Words in a slot: at most this, and over half of it.
SLOT_WORDS = 1024
#: Rows whose running total one task takes at once, about.
CELL_ROWS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source_no`` and the ``target`` words of each source, from its ``source`` and ``source_size``.

    The targets add up to all words.  A source whose share by weight exceeds
    ``epochs`` times its size gets just that, and the others share the rest.
    Sources are weighted by the code points of their names, a null name last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("need", "source_no")
    # With the sources before it at their limit, a source and those after it get `level` words per unit
    # of weight.  The first source that this leaves within its limit has the right level.
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("limit", epochs * F.col("source_size"))
        .withColumn("need", F.col("limit") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                    / F.sum("weight").over(rest))
        .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("need"), F.struct("need", "source_no"))).over(Window.partitionBy()))
        .select("source_no", "source", "source_size",
                F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _running_total(rows: DataFrame, name: str, value: Column, cell: Column, order: list[str]) -> DataFrame:
    """Add the sum of ``value`` over the rows of the source before each one, by ``cell`` and then ``order``."""
    rows = rows.withColumn("value", value).withColumn("cell", cell)
    past = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    cells = rows.groupBy("source_no", "cell").agg(F.sum("value").alias("value"))
    earlier = cells.select("source_no", "cell", F.coalesce(
        F.sum("value").over(past(Window.partitionBy("source_no").orderBy("cell"))), zero).alias("earlier"))
    within = F.coalesce(F.sum("value").over(past(Window.partitionBy("source_no", "cell").orderBy(*order))), zero)
    return rows.withColumn(name, within).join(earlier, ["source_no", "cell"]).withColumn(
        name, F.col(name) + F.col("earlier")).drop("value", "cell", "earlier")


def schedule(sized: DataFrame, slot_words: int = SLOT_WORDS) -> tuple[DataFrame, DataFrame]:
    """The placed documents, and the schedule of the mix.

    ``sized`` has ``doc_id``, ``source`` and ``size`` (words).  The first
    result adds ``source_no``, ``source_size``, ``target`` and ``place``, the
    words before the document in its shuffled source.  The second has a row
    for each stretch of a document in the mix: ``slot``, ``source_no``,
    ``place``, ``doc_id``, ``first`` (word in the document) and ``words``.
    """
    spark = sized.sparkSession
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    words, documents = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()

    order = F.xxhash64("doc_id")
    cells = 1 + documents // CELL_ROWS
    joined = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.doc_id", "d.size", "t.source_no", "t.source_size", "t.target")
    placed = _running_total(joined.withColumn("order", order), "place", F.col("size"),
                            F.shiftright(F.shiftrightunsigned("order", 33) * cells, 31), ["order", "doc_id", "size"]).drop("order").checkpoint()

    bits = max(1, (words // slot_words).bit_length())
    points = 1 << bits
    goal = F.round("target").cast("long")
    ends = Window.orderBy("source_no")
    total = F.sum("target").over(Window.partitionBy())
    high = F.ceil(F.least(F.lit(1.0), F.sum("target").over(ends) / total) * points)
    ranges = (
        targets.where("target > 0").withColumn("high", high).withColumn("low", F.lag("high", 1, 0).over(ends))
        .select("source_no", "source_size", goal.alias("goal"), "low", "high")
    )
    # A source too small for a point of its own takes a slot after all others.
    cell = lambda c: F.floor(c / CELL_ROWS)
    spans = ranges.where("high > low").withColumn("points", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high") - 1))))
    slots = (
        spark.range(points).withColumn("points", cell(F.col("id"))).join(spans, "points").where("id >= low and id < high")
        .select("source_no", F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long").alias("slot"))
    )
    ranked = _running_total(slots, "block", F.lit(1), cell(F.col("slot")), ["slot"]).union(
        ranges.where("high = low").select("source_no", F.col("source_no") + points, F.lit(0)))

    length = F.ceil(F.col("goal") / F.greatest(F.lit(1), F.col("high") - F.col("low")))
    stretches = (
        placed.where("size > 0").join(ranges.select("source_no", "goal", length.alias("length")), "source_no")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor((F.col("goal") - 1) / F.col("source_size")))))
        .withColumn("start", F.col("epoch") * F.col("source_size") + F.col("place"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), F.col("goal"))).where("start < end")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / F.col("length")), F.floor((F.col("end") - 1) / F.col("length")))))
        .withColumn("from", F.greatest("start", F.col("block") * F.col("length")))
        .withColumn("to", F.least("end", (F.col("block") + 1) * F.col("length")))
    )
    mixed = stretches.join(ranked, ["source_no", "block"]).select(
        "slot", "source_no", "place", "doc_id", (F.col("from") - F.col("start")).alias("first"), (F.col("to") - F.col("from")).alias("words"))
    return placed, mixed


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words the mix takes from each document.

    Reads ``doc_id``, ``source`` and ``text`` (words end at white space; a
    null text has none).  Returns ``doc_id``, ``size``, ``source_size``,
    ``target`` (of its source) and ``taken``, repeats counted.  A null source
    is a source like others; rows that repeat are separate documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    placed, mixed = schedule(docs.select("doc_id", "source", size.alias("size")).checkpoint())
    taken = mixed.groupBy("source_no", "place").agg(F.sum("words").alias("taken"))
    empty = placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    full = placed.where("size > 0").join(taken, ["source_no", "place"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    return full.select(columns).union(empty.select(columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The share of every document in a mix of all sources."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
