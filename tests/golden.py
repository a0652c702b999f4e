"""A tiny hand-made star schema whose report results were worked out by hand.

It pins ties, an orphan session (unknown title ``mX``), equal titles, a
session just before midnight, an inactive Premium user and a date gap.
"""

from __future__ import annotations

import datetime as dt


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _fill(df, schema):
    from pyspark.sql import functions as F

    cols = [F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return df.select(*cols)
