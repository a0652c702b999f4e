"""Find license notices in texts: named phrases, and runs of words that contain a known notice.

A notice is contained in a run of words a little longer than itself, wherever
the lines end, if the run has at least ``CONTAINED`` of the notice's distinct
words, and among them those that tell the license from others.  The search is
an exact set-similarity join:

1. the words of all notices are counted over the whole corpus, and every set
   is ordered by these counts, rarest first;
2. a run can only contain a notice if it has one of the notice's rarest
   words (the prefix: all but the words that must be shared, plus one), so
   texts are cut into overlapping blocks, and blocks and notices are joined
   on these;
3. the block must have enough words, and enough of them must follow the one
   found in the common order, before the runs in it are compared one by one.

The notices are a fixed short list, so their side of the join is small at
any size of the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license by themselves.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))
#: Share of a notice's distinct words, in percent, that a run of words must have.
CONTAINED = 80
#: A run has so many words more than the notice: comment marks, or words put in.
EXTRA_WORDS = 8
#: Runs that start at so many neighbouring words are looked at together, as one block.
BLOCK_STARTS = 64
#: Well-known lines of license notices, with their labels and the words that must not be missing.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "redistribution"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "attribution 4"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "nc 4"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", "gnu 3"),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "permission"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "permission"),
    ("mit-notice", "Released under the MIT License", "mit"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
)


def _lowered(text: Column) -> Column:
    """Small letters for the ASCII capitals; no other character becomes an ASCII one."""
    return F.lower(F.replace(F.replace(text, F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı")))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(_lowered(text), F.lit(WORD), F.lit(0))


def _phrases(words: Column) -> list[Column]:
    """Places, first and last word and labels of ``PHRASES`` in an array of words."""
    # With spaces of its own around each word, neighbouring phrases do not share any.
    text = F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))
    count = lambda part: (F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2
    places, first, last, labels = [], [], [], []
    for phrase, label in PHRASES:
        inside = f" {phrase.replace(' ', '  ')} "
        n = (F.length(text) - F.length(F.replace(text, F.lit(inside), F.lit("")))) / len(inside)
        places.append(n)
        first.append(F.when(n > 0, count(F.substring_index(text, inside, 1))))
        last.append(F.when(n > 0, F.size(words) - count(F.substring_index(text, inside, -1)) - len(phrase.split())))
        labels.append(F.when(n > 0, F.lit(label)))
    return [reduce(lambda a, b: a + b, places).cast("long").alias("n_base"), F.least(*first).cast("long").alias("first_word"),
            F.greatest(*last).cast("long").alias("last_word"), F.array_sort(F.array_compact(F.array(*labels))).alias("base_labels")]


def _made_once(rows: DataFrame, column: Column, name: str, *keep: str) -> DataFrame:
    """``keep`` and a column that later filters and selections read instead of working it out again."""
    return rows.select(*keep, F.explode(F.array(column)).alias(name))


def contained_notices(docs: DataFrame, notices: tuple[tuple[str, str, str], ...] = NOTICES, percent: int = CONTAINED) -> DataFrame:
    """The notices that each document contains: ``doc_id``, ``label``, ``share`` (the largest of any run of words).

    Rows with the same ``doc_id`` count as one document; null texts have no words.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(list(notices), "label string, notice string, names string")
    table = table.select("label", _words(F.col("notice")).alias("words"), _words(F.col("names")).alias("names"))
    table = table.select("label", "names", F.array_distinct("words").alias("words"), (F.size("words") + EXTRA_WORDS).alias("run"))
    known = table.collect()
    vocabulary = sorted({w for r in known for w in r["words"]})
    found = _made_once(docs, F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary))), "own")
    often = dict(found.select(F.explode("own").alias("word")).groupBy("word").count().collect())  # a row for each word of the notices at most
    by_rarity = F.array(*map(F.lit, sorted(vocabulary, key=lambda w: (often.get(w, 0), w))))

    need = F.ceil(F.size("words") * percent / 100).cast("int")
    prefixes = (
        table.withColumn("words", F.array_intersect(by_rarity, "words")).withColumn("need", need)
        .select("label", "names", "words", "run", "need", F.posexplode(F.slice("words", 1, F.size("words") - F.col("need") + 1)).alias("notice_at", "word"))
    )
    first = F.array(*[F.lit(r["word"]) for r in prefixes.select("word").distinct().collect()])
    length = BLOCK_STARTS + max(r["run"] for r in known) - 1
    texts = _made_once(docs.where("text is not null"), _words(F.col("text")), "own", "doc_id").where(F.arrays_overlap("own", first))
    blocks = texts.select("doc_id", "own", F.explode(F.sequence(F.lit(1), F.size("own"), F.lit(BLOCK_STARTS))).alias("start"))
    blocks = _made_once(blocks, F.slice("own", F.col("start"), F.lit(length)), "block", "doc_id").where(F.arrays_overlap("block", first))
    blocks = _made_once(blocks, F.array_intersect(by_rarity, "block"), "held", "doc_id", "block")
    near = (
        blocks.select("doc_id", "block", "held", F.posexplode("held").alias("held_at", "word")).join(F.broadcast(prefixes), "word")
        .where("size(held) >= need and least(size(words) - notice_at, size(held) - held_at) >= need")
        # A block and a notice may share several of the rarest words; the first is enough.
        .where(F.element_at(F.array_intersect("held", "words"), 1) == F.col("word"))
    )
    # The best run can always start at a word of the notice.
    starts = F.expr(f"filter(sequence(1, least(size(block), {BLOCK_STARTS})), i -> array_contains(words, block[i - 1]))")
    shared = F.transform(starts, lambda i: F.array_intersect("words", F.slice("block", i, F.col("run"))))
    common = F.array_max(F.transform(shared, lambda own: F.when(F.size(F.array_except("names", own)) == 0, F.size(own))))
    return (
        _made_once(near, common, "common", "doc_id", "label", "words", "need").where("common >= need")
        .groupBy("doc_id", "label").agg(F.max(F.col("common") / F.size("words")).alias("share"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices of each document; reads ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (where the first and last phrase start;
    null without any), the arrays ``base_labels`` and ``labels`` (with those
    of contained notices), and ``score``: 1 for a named license, else the
    largest share of a notice that a run of words has, 0 for none.
    """
    notices = contained_notices(docs).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    text = F.coalesce("text", F.lit(""))
    words = F.when(text.rlike("(?i)licen|cc"), _words(text)).otherwise(F.expr("cast(array() as array<string>)"))
    count = F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")
    scanned = docs.select("doc_id", count.alias("n_words"), words.alias("words")).select("doc_id", "n_words", *_phrases(F.col("words")))
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("more", F.expr("cast(array() as array<string>)"))))
    return scanned.join(notices.withColumnRenamed("doc_id", "notice_doc"), F.expr("doc_id <=> notice_doc"), "left").select(
        *scanned.columns, labels.alias("labels"), F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document, with the labels as text."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
