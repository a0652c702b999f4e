"""The mix against its targets, worked out step by step."""

import random

import pytest

from vodlens.llm import mixing


def targets_by_steps(sizes):
    """Share by weight; take back what is above a limit and share it again."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes), strict=False))
    fixed, rest = {}, sum(sizes.values())
    while open_ := [s for s in sizes if s not in fixed]:
        unit = rest / sum(weights[s] for s in open_)
        if not (over := [s for s in open_ if unit * weights[s] > 3 * sizes[s]]):
            return fixed | {s: unit * weights[s] for s in open_}
        for s in over:
            fixed[s] = 3.0 * sizes[s]
            rest -= fixed[s]
    return fixed


@pytest.mark.parametrize("cell", [4096, 5])
def test_taken_words_meet_targets(spark, monkeypatch, cell):
    monkeypatch.setattr(mixing, "CELL_ROWS", cell)
    monkeypatch.setattr(mixing, "SLOT_WORDS", 64)
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "é", "B", None, "z"]), " w\n" * rng.choice([0, 1, 5, 70, 900])) for i in range(300)]
    rows += [(900, "tiny", "one  two"), (901, "nothing", ""), (902, "nothing", None), (5, *rows[5][1:]), (5, *rows[5][1:])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int")
    got = mixing.mix_sources(df).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len((t or "").split())) for i, _, t in rows)
    sizes, source = {}, {i: s for i, s, _ in rows}
    for _, s, t in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want, taken = targets_by_steps(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        s = source[r.doc_id]
        assert (r.source_size, r.target) == (sizes[s], pytest.approx(want[s]))
        assert 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert sorted(got) == sorted(mixing.mix_sources(df.repartition(7)).collect())


def test_schedule_spreads_sources(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2], 50) for i in range(2000)], "doc_id long, source string, size long")
    slots = mixing.schedule(df, 64)[1].groupBy("slot").agg({"source_no": "max", "words": "sum"}).orderBy("slot").collect()
    share = sum(r[1] == 0 for r in slots) / len(slots)
    for n in (50, 200, 800):
        assert abs(sum(r[1] == 0 for r in slots[:n]) / n - share) < 5 / n


def test_no_words(spark):
    df = spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string")
    assert [tuple(r) for r in mixing.mix_sources(df).collect()] == [(1, 0, 0, 0.0, 0)]
    assert mixing.mix_sources(df.where("false")).count() == 0
