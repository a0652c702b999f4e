"""Exact means and half-even rounding agree with exact rational arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vodlens.functions.measures import mean, mean2

# Lists of two-place fractions (some null), one list per group.
groups = st.lists(
    st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=100)), min_size=1, max_size=12),
    min_size=1, max_size=40,
)


def _round2(q: Fraction) -> float:
    exact = Decimal(q.numerator) / Decimal(q.denominator)
    return float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


@settings(max_examples=15, deadline=None)
@given(groups)
def test_rounded_and_unrounded_means(spark, data):
    rows = [(g, None if v is None else v / 100) for g, values in enumerate(data) for v in values]
    df = spark.createDataFrame(rows, "g int, x double").repartition(3)
    got = {
        r["g"]: (r["m"], r["m2"], r["mi2"])
        for r in df.groupBy("g").agg(
            mean("x").alias("m"),
            mean2("x").alias("m2"),
            mean2(F.round(F.col("x") * 100).cast("int"), integral=True).alias("mi2"),
        ).collect()
    }
    for g, values in enumerate(data):
        present = [v for v in values if v is not None]
        m, m2, mi2 = got[g]
        if not present:
            assert m is None and m2 is None and mi2 is None
            continue
        q = Fraction(sum(present), 100 * len(present))
        assert abs(m - float(q)) <= 1e-12
        assert m2 == _round2(q)
        assert mi2 == _round2(Fraction(sum(present), len(present)))


def test_mean_of_long_and_large_fractions(spark):
    df = spark.createDataFrame([(0.1234567,), (0.1234569,), (None,)], "x double")
    assert df.agg(mean("x")).first()[0] == pytest.approx(0.1234568, abs=1e-12)
    df = spark.createDataFrame([(1e20,), (0.5,)], "x double")
    assert df.agg(mean("x")).first()[0] == pytest.approx(5e19)


@pytest.mark.parametrize(("values", "expected"), [
    ([0.3333333333, 0.5], 0.42), ([0.1234567] * 3, 0.12), ([0.12345678, 0.00654322, None], 0.06), ([0.0049999999, 0.005], 0.0),
    ([0.1234567, 0.1265433], 0.12), ([0.1234567, 0.1465433], 0.14), ([1234567.5, 0.0, 0.25], 411522.58), ([-0.3333333333, -0.5], -0.42), ([None], None),
])
def test_rounded_mean_of_long_and_large_fractions(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(2)
    assert df.agg(mean2("x")).first()[0] == expected


def test_rounded_mean_of_huge_values(spark):
    df = spark.createDataFrame([(1e20,), (0.5,), (0.1234567,)], "x double")
    assert df.agg(mean2("x")).first()[0] == pytest.approx(1e20 / 3)
    assert spark.createDataFrame([(float("nan"),), (0.5,)], "x double").agg(mean2("x")).first()[0] != 0.5
