"""Exact means and half-even rounding that do not depend on partitioning.

A plain ``avg`` over doubles adds in whatever order the partitions arrive, so
the last bits of a mean, and therefore a rounded result on a tie, can change
from run to run.  These helpers add exactly instead:

* a fraction such as ``completion_rate`` (two places in the data) is turned
  into whole micro-units, ``round(x * 1e6)`` as a ``long``, and summed as a
  ``long``; integers are summed as ``long`` directly;
* rare fractions with more places, or of a million and more, are added up
  beside them as 38-digit decimals;
* the mean is that exact sum divided by the count of non-null values;
* a rounded mean divides the exact sum by the count at the wanted scale and
  rounds half to even (``bround``), so ``0.545`` becomes ``0.54``.

Summing longs keeps the aggregation buffer fixed-width, so the hash aggregate
stays in generated code and the map-side partial aggregate does its job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fractions are summed in millionths: exact for inputs with up to six places.
UNITS_PER_ONE = 1_000_000
# Longer fractions below the limit are summed as decimals.
DECIMAL, DECIMAL_LIMIT = "decimal(38,18)", 1e9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def units(c: str | Column) -> Column:
    """A fraction as a whole number of millionths (``long``); null if it is not one, or very large."""
    x = _col(c).cast("double")
    whole = F.round(x * F.lit(float(UNITS_PER_ONE)))
    return F.when((F.abs(x) < UNITS_PER_ONE) & (whole / F.lit(float(UNITS_PER_ONE)) == x), whole.cast("long"))


def exact_sum(c: str | Column, integral: bool) -> Column:
    """Exact sum of the non-null values: ``long`` units or the integers."""
    x = _col(c)
    return F.sum(x.cast("long") if integral else units(x))


def total(c: str | Column) -> Column:
    """Sum of the non-null values of an integer column, 0 when there are none."""
    return F.coalesce(F.sum(_col(c).cast("long")), F.lit(0).cast("long"))


def mean(c: str | Column, integral: bool = False) -> Column:
    """Unrounded mean of the non-null values, from an exact sum; null if none.

    Fractions with more than six places or beyond a million are rare; they are
    added up as they are, beside the others.
    """
    x = _col(c)
    s = exact_sum(x, integral).cast("double")
    if not integral:
        other = F.sum(F.when(units(x).isNull(), x.cast("double")))
        s = F.coalesce(s, F.lit(0.0)) / F.lit(float(UNITS_PER_ONE)) + F.coalesce(other, F.lit(0.0))
    return s / F.nullif(F.count(x), F.lit(0))


def ratio2(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half to even to two places."""
    return F.bround(numerator / F.nullif(denominator, F.lit(0)), 0) / F.lit(100.0)


def mean2(c: str | Column, integral: bool = False) -> Column:
    """Mean of the non-null values rounded half to even to two places.

    Exact for fractions of up to 18 places below ``DECIMAL_LIMIT``; larger
    ones are added up as doubles.
    """
    x = _col(c)
    s = exact_sum(x, integral)
    if integral:
        return ratio2(s.cast("double") * F.lit(100.0), F.count(x))
    usual = ratio2(s.cast("double") / F.lit(float(UNITS_PER_ONE // 100)), F.count(x))
    rare = F.when(units(x).isNull(), x.cast("double"))
    long, large = F.sum(F.when(F.abs(rare) < DECIMAL_LIMIT, rare.cast(DECIMAL))), F.sum(F.when(F.abs(rare) >= DECIMAL_LIMIT, rare))
    exact = (F.coalesce(s, F.lit(0)).cast(DECIMAL) / UNITS_PER_ONE).cast(DECIMAL) + long
    return (
        F.when(large.isNotNull(), round2(mean(x)))
        .when(long.isNotNull(), F.bround(exact / F.count(x), 2).cast("double"))
        .otherwise(usual)
    )


def round2(value: Column) -> Column:
    """A double rounded half to even to two places."""
    return F.bround(value * F.lit(100.0), 0) / F.lit(100.0)


# The same measures written for DuckDB, used by the DuckDB statements of the
# reports.  ``{x}`` is the column.
SQL_UNITS = "CAST(round({x} * 1000000.0) AS BIGINT)"
SQL_MEAN = "(CAST(sum(" + SQL_UNITS + ") AS DOUBLE) / 1000000.0 / nullif(count({x}), 0))"
SQL_MEAN_INT = "(CAST(sum({x}) AS DOUBLE) / nullif(count({x}), 0))"
SQL_MEAN2 = ("(round_even(CAST(sum(" + SQL_UNITS + ") AS DOUBLE) / 10000.0"
             " / nullif(count({x}), 0), 0) / 100.0)")
SQL_MEAN2_INT = ("(round_even(CAST(sum({x}) AS DOUBLE) * 100.0"
                 " / nullif(count({x}), 0), 0) / 100.0)")
SQL_TOTAL = "CAST(coalesce(sum({x}), 0) AS BIGINT)"


def sql_mean(x: str) -> str:
    return SQL_MEAN.format(x=x)


def sql_mean_int(x: str) -> str:
    return SQL_MEAN_INT.format(x=x)


def sql_mean2(x: str) -> str:
    return SQL_MEAN2.format(x=x)


def sql_mean2_int(x: str) -> str:
    return SQL_MEAN2_INT.format(x=x)


def sql_total(x: str) -> str:
    return SQL_TOTAL.format(x=x)
