"""License search against plain Python."""

import random
import re

from vodlens.llm.license_scan import BLOCK_STARTS, CONTAINED, EXTRA_WORDS, NOTICES, PHRASES, WORD, scan_licenses


def words(text):
    return re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text):
    own, places, labels, share = words(text), [], set(), 0
    for phrase, label in PHRASES:
        n = len(phrase.split())
        found = [i for i in range(len(own)) if own[i:i + n] == phrase.split()]
        places += found
        labels |= {label} if found else set()
    base = sorted(labels)
    for label, notice, names in NOTICES:
        wanted, run = set(words(notice)), len(words(notice)) + EXTRA_WORDS
        runs = [set(own[i:i + run]) for i in range(len(own))]
        common = max((len(wanted & r) for r in runs if r >= set(words(names))), default=0)
        if 100 * common >= CONTAINED * len(wanted):
            labels.add(label)
            share = max(share, common / len(wanted))
    return (len(own), len(places), min(places, default=None), max(places, default=None), base, sorted(labels), 1.0 if places else share)


def test_same_as_plain_scan(spark):
    rng = random.Random(8)
    pieces = [p for p, _ in PHRASES] + [n for _, n, _ in NOTICES] + ["MIT", "License", "cc", "by", "\n", "\n", "é", "K", "LIİCENSE", "x-1"]
    texts = [None, "", "\n", "cc by cc by", "CC-BY", "mit licenſe", " ".join(["apache license"] * 3000)]
    for _ in range(300):
        chosen = " ".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))).split(" ")
        texts.append(" ".join(w for w in chosen if rng.random() < 0.93))
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, label int")
    got = {r[0]: tuple(r[1:]) for r in scan_licenses(df).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert scan_licenses(df.where("false")).count() == 0


def test_wrapped_notices(spark):
    """Notices are found wherever their lines end, also across the blocks that long texts are cut into."""
    texts = {}
    for label, notice, _ in NOTICES:
        own = notice.split()
        for before in (0, BLOCK_STARTS - 5, BLOCK_STARTS, 3 * BLOCK_STARTS - 1):
            half = len(own) // 2
            texts[len(texts)] = label, "word " * before + "\n# " + " ".join(own[:half]) + "\n# " + " ".join(own[half:]) + "\n" + "word " * before
    df = spark.createDataFrame([(i, t) for i, (_, t) in texts.items()], "doc_id int, text string")
    got = {r.doc_id: r for r in scan_licenses(df).collect()}
    assert [i for i, (label, _) in texts.items() if label not in got[i].labels or got[i].score < 1] == []


def test_scattered_words_are_no_notice(spark):
    text = " and then ".join(NOTICES[1][1].split())
    assert scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().labels == []


def test_other_licenses_have_no_label(spark):
    texts = ["Released under the Apache License", "Released under the BSD license", "Licensed under CC BY 4.0", "Licensed under the Apache License, Version 1.0"]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(df).collect()} == {0: ["apache"], 1: [], 2: ["cc-by"], 3: ["apache"]}
