"""Seeded pseudo-random draws that do not depend on partitioning.

``rand()`` and ``uuid()`` depend on the partition a row lands in, so the same
job gives different data on a different cluster.  Every draw here is a hash
of (seed, row number, purpose), so a row's values depend only on those.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def unit(seed: int, key: Column, purpose: str, *extra: Column) -> Column:
    """A uniform double in [0, 1) for this seed, row key and purpose."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), key, *extra)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def integer(seed: int, key: Column, purpose: str, low: int, high: int, *extra: Column) -> Column:
    """A uniform integer in ``[low, high]``."""
    span = high - low + 1
    return (F.lit(low) + F.floor(unit(seed, key, purpose, *extra) * F.lit(span))).cast("int")


def choice(seed: int, key: Column, purpose: str, values: Sequence[str], *extra: Column) -> Column:
    """One of ``values``, uniformly."""
    idx = integer(seed, key, purpose, 1, len(values), *extra)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def bernoulli(seed: int, key: Column, purpose: str, p: float) -> Column:
    """True with probability ``p``."""
    return unit(seed, key, purpose) < F.lit(p)


def distinct_sample(seed: int, key: Column, purpose: str, values: Sequence[str], low: int, high: int) -> Column:
    """Between ``low`` and ``high`` distinct elements of ``values``.

    Takes every ``step``-th value from a random start, with a step coprime to
    the list length, so the picks never repeat.
    """
    n = len(values)
    steps = [s for s in range(1, n) if math.gcd(s, n) == 1] or [1]
    start = integer(seed, key, purpose + ":start", 0, n - 1)
    step = F.element_at(F.array(*[F.lit(s) for s in steps]), integer(seed, key, purpose + ":step", 1, len(steps)))
    k = integer(seed, key, purpose + ":size", low, high)
    arr = F.array(*[F.lit(v) for v in values])
    return F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda i: F.element_at(arr, F.pmod(start + i * step, F.lit(n)) + 1),
    )


def uuid_text(seed: int, key: Column, purpose: str) -> Column:
    """UUID-shaped text; the last group encodes ``key``, so distinct keys never collide."""
    h = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")), 256)
    tail = F.lpad(F.lower(F.hex(key.cast("long"))), 12, "0")
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 13, 3)),
        F.concat(F.lit("8"), F.substring(h, 16, 3)),
        tail,
    )
