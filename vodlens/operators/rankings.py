"""Rankings of hours, titles and sessions.

A window partitioned by device type would put every session of a device
(a fifth of the fact table or more) into one task.  The rankings here avoid
that:

* ``rank`` (1 plus the rows that sort strictly before) comes from a small
  histogram of the ordering value per group, turned into running totals and
  joined back with a size-checked broadcast;
* ``row_num`` over a whole group comes from :func:`number_rows`, which
  range-partitions on the full sort key (so a hot group spreads over many
  tasks), numbers rows inside each partition, and adds the sizes of the
  earlier partitions;
* a top-n per group filters a window on ``row_number``, which Spark turns
  into a per-task group limit before the shuffle, so only n rows per group
  and task move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vodlens.functions.measures import mean
from vodlens.operators.joins import small_side
from vodlens.session import ensure_checkpoint_dir

# Bits of ``monotonically_increasing_id`` that hold the row's index within
# its partition; the partition id sits above them.
_ROW_INDEX_BITS = 33


def rank_by_histogram(
    df: DataFrame, group_cols: list[str], value: str, descending: bool = True, name: str = "rank"
) -> DataFrame:
    """Add ``name`` = 1 + rows in the same group whose ``value`` sorts strictly first.

    The value order is descending (or ascending) with nulls last, and equal
    values share a rank with a gap after them, as SQL ``rank()`` does.  The
    work is a partial aggregate to a (group, value) histogram, a window over
    that histogram only, and a broadcast join back when the histogram is
    proven small.  The ranks are checkpointed, so ``df`` is aggregated once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    v = F.col(value)
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    hist = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy(*group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = hist.select(
        *[F.col(c).alias(f"_h_{c}") for c in group_cols + [value]],
        (F.coalesce(before, F.lit(0)) + F.lit(1)).cast("int").alias(name),
    )
    ranks = small_side(ranks.checkpoint())
    cond = F.lit(True)
    for c in group_cols + [value]:
        cond = cond & df[c].eqNullSafe(ranks[f"_h_{c}"])
    out = df.join(ranks, cond, "inner")
    return out.drop(*[f"_h_{c}" for c in group_cols + [value]])


def number_rows(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "row_num") -> DataFrame:
    """Add ``name`` = 1..n within each group in ``order``, without one task per group.

    1. Range-partition on (group, order, input partition id) and sort inside
       each partition; the range bounds come from a sample, so a large group
       spans many tasks.  The input partition id is a last tie-breaker: rows
       equal in every key (repeated copies, in any order by definition) from
       different input splits can then land in different tasks, so even a
       group of copies holding a large share of the rows is split.
    2. Record each row's partition id and index within the partition, and
       checkpoint to the shared checkpoint folder: the numbering is then
       fixed data, identical for every later reader and every retried task.
    3. Per (partition, group): the first index and the row count.  The rows
       of a group in earlier partitions, a running total over that table of
       at most (partitions + groups) rows, give each segment's offset.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_first() for c in group_cols] + list(order) + [F.col("_split")]
    pid = F.spark_partition_id()
    index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _ROW_INDEX_BITS)
    keyed = (
        df.withColumn("_split", pid)
        .repartitionByRange(parts, *sort)
        .sortWithinPartitions(*sort)
        .select("*", pid.alias("_part"), index.alias("_idx"))
        .drop("_split")
        .checkpoint(eager=True)
    )
    segments = keyed.groupBy("_part", *group_cols).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = F.sum("_n").over(
        Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = segments.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    offsets = small_side(offsets)
    cond = keyed["_part"] == offsets["_o_part"]
    for c in group_cols:
        cond = cond & keyed[c].eqNullSafe(offsets[f"_o_{c}"])
    out = keyed.join(offsets, cond, "inner")
    out = out.withColumn(name, (F.col("_idx") + F.col("_shift") + F.lit(1)).cast("int"))
    return out.drop("_part", "_idx", "_o_part", "_shift", *[f"_o_{c}" for c in group_cols])


# --------------------------------------------------------------------------
# Hours


def peak_hours(sessions: DataFrame) -> DataFrame:
    """UTC hours ranked by session count (ties share a rank, a gap follows).

    The ranking window runs over at most 24 aggregated rows.
    """
    hourly = sessions.groupBy(F.hour("start_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("session_count"),
        mean("completion_rate").alias("avg_completion"),
    )
    return hourly.select(
        "hour_of_day", "session_count", "avg_completion",
        F.rank().over(Window.orderBy(F.desc("session_count"))).alias("popularity_rank"),
    ).orderBy("popularity_rank", "hour_of_day")


PEAK_HOURS_SQL = """
WITH h AS (
  SELECT CAST(hour(start_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS session_count,
         CAST(sum(CAST(round(completion_rate * 1000000.0) AS BIGINT)) AS DOUBLE) / 1000000.0
           / nullif(count(completion_rate), 0) AS avg_completion
  FROM viewing_sessions GROUP BY 1
)
SELECT hour_of_day, session_count, avg_completion,
       CAST(rank() OVER (ORDER BY session_count DESC) AS INTEGER) AS popularity_rank
FROM h ORDER BY popularity_rank, hour_of_day
"""


# --------------------------------------------------------------------------
# Titles


def rank_movies_by_device(sessions: DataFrame, top_n: int | None = None) -> DataFrame:
    """Titles ranked by views within each device type (ties share a rank).

    No catalog join: unknown title ids rank too.  With ``top_n``, rows with
    rank at most ``top_n`` are kept, so ties can exceed n.
    """
    if top_n is not None and top_n < 1:
        raise ValueError(f"top_n must be at least 1, got {top_n!r}")
    views = sessions.groupBy("device_type", "movie_id").agg(F.count(F.lit(1)).alias("views"))
    ensure_checkpoint_dir(sessions.sparkSession)
    ranked = rank_by_histogram(views.checkpoint(), ["device_type"], "views")
    if top_n is not None:
        ranked = ranked.where(F.col("rank") <= top_n)
    return ranked.select("device_type", "movie_id", "views", "rank")


RANK_MOVIES_BY_DEVICE_SQL = """
WITH v AS (SELECT device_type, movie_id, count(*) AS views FROM viewing_sessions GROUP BY 1, 2)
SELECT device_type, movie_id, views,
       CAST(rank() OVER (PARTITION BY device_type ORDER BY views DESC) AS INTEGER) AS rank
FROM v
"""


def rank_movies_by_genre(movies: DataFrame, top_n: int | None = None) -> DataFrame:
    """Catalog titles numbered 1..n within their genre by catalog score.

    Order: ``avg_rating`` descending with nulls last, then id.  A catalog has
    some thousand titles, so a genre fits one task.
    """
    if top_n is not None and top_n < 1:
        raise ValueError(f"top_n must be at least 1, got {top_n!r}")
    best = Window.partitionBy("genre").orderBy(F.desc_nulls_last("avg_rating"), F.asc("id"))
    numbered = movies.select("id", "title", "genre", "avg_rating", F.row_number().over(best).alias("row_num"))
    return numbered if top_n is None else numbered.where(F.col("row_num") <= top_n)


RANK_MOVIES_BY_GENRE_SQL = """
SELECT id, title, genre, avg_rating,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC NULLS LAST, id ASC) AS INTEGER)
         AS row_num
FROM movies
"""


# --------------------------------------------------------------------------
# Sessions


def _session_order() -> list[Column]:
    return [F.col("watch_duration_minutes").desc_nulls_last(), F.col("id").asc_nulls_first()]


def rank_sessions_by_device(sessions: DataFrame, top_n: int | None = None) -> DataFrame:
    """Every session ranked by watch minutes within its device type.

    One row per session row (ids may repeat).  ``rank``: 1 plus the rows of
    the device with strictly more minutes, nulls ranked after all values.
    ``row_num``: 1..n in the same order, equal minutes by id.  See
    :func:`rank_by_histogram` and :func:`number_rows` for how both avoid one
    task per device.  With ``top_n``, only rows with ``row_num <= top_n``
    are kept, computed as :func:`top_sessions_by_device` does.
    """
    if top_n is not None:
        return top_sessions_by_device(sessions, top_n)
    base = sessions.select("id", "device_type", "watch_duration_minutes")
    ranked = rank_by_histogram(base, ["device_type"], "watch_duration_minutes")
    numbered = number_rows(ranked, ["device_type"], _session_order())
    return numbered.select("id", "device_type", "watch_duration_minutes", "rank", "row_num")


RANK_SESSIONS_BY_DEVICE_SQL = """
SELECT id, device_type, watch_duration_minutes,
       CAST(rank() OVER (PARTITION BY device_type ORDER BY watch_duration_minutes DESC NULLS LAST)
            AS INTEGER) AS rank,
       CAST(row_number() OVER (PARTITION BY device_type
                               ORDER BY watch_duration_minutes DESC NULLS LAST, id ASC NULLS FIRST)
            AS INTEGER) AS row_num
FROM viewing_sessions
"""


def top_sessions_by_device(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` longest-watched sessions per device type.

    Same order, rank and numbering as :func:`rank_sessions_by_device`; rows
    with ``row_num <= top_n`` are kept.  The filter on ``row_number`` lets
    Spark limit each device to ``top_n`` rows inside every task before the
    shuffle.  Rows kept this way have all their strictly longer rows kept
    too, so ``rank`` over them is exact.
    """
    if isinstance(top_n, bool) or not isinstance(top_n, int) or top_n < 1:
        raise ValueError(f"top_n must be an integer of at least 1, got {top_n!r}")
    w = Window.partitionBy("device_type").orderBy(*_session_order())
    w_rank = Window.partitionBy("device_type").orderBy(F.col("watch_duration_minutes").desc_nulls_last())
    numbered = sessions.select(
        "id", "device_type", "watch_duration_minutes", F.row_number().over(w).alias("row_num")
    ).where(F.col("row_num") <= top_n)
    return numbered.select(
        "id", "device_type", "watch_duration_minutes",
        F.rank().over(w_rank).alias("rank"), "row_num",
    )


TOP_SESSIONS_BY_DEVICE_SQL = """
WITH r AS (
  SELECT id, device_type, watch_duration_minutes,
         CAST(rank() OVER (PARTITION BY device_type ORDER BY watch_duration_minutes DESC NULLS LAST)
              AS INTEGER) AS rank,
         CAST(row_number() OVER (PARTITION BY device_type
                                 ORDER BY watch_duration_minutes DESC NULLS LAST, id ASC NULLS FIRST)
              AS INTEGER) AS row_num
  FROM viewing_sessions
)
SELECT * FROM r WHERE row_num <= 10
"""
