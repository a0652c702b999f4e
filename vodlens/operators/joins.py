"""Joins of the fact table with its dimensions.

The session table is the big side of every join here.  Shuffling it on
``movie_id`` would send the most watched title (which may carry a large share
of all sessions) to one task, so a dimension is broadcast whenever its size is
*proven* small: :func:`fits` counts at most ``max_rows + 1`` of its rows, a
cheap bounded job over the dimension alone.  Beyond the bound the join falls
back to a shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vodlens.session import run_together

# A broadcast dimension is projected to a few short columns before it is sent,
# so two million rows stay well below the default broadcast memory limits.
BROADCAST_MAX_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows+1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its row count is proven within bounds."""
    return F.broadcast(df) if fits(df, max_rows) else df


def small_sides(*dfs: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """:func:`small_side` of several dimensions, their size checks run as concurrent jobs."""
    checked = run_together({str(i): (lambda d=d: small_side(d, max_rows)) for i, d in enumerate(dfs)})
    return [checked[str(i)] for i in range(len(dfs))]


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``fact`` to a projected dimension, broadcasting it when it fits."""
    return fact.join(small_side(dim, max_rows), on, how)


def catalog_genres(movies: DataFrame) -> DataFrame:
    """The two catalog columns the genre reports need, for a broadcast join."""
    return movies.select(F.col("id").alias("_movie_key"), "genre")


def sessions_with_genre(sessions: DataFrame, movies: DataFrame, *cols: str) -> DataFrame:
    """Sessions that match a catalog title, with that title's genre.

    Sessions of unknown titles (or with a null ``movie_id``) drop out, as an
    inner join on ``movie_id = movies.id`` demands.
    """
    facts = sessions.select("movie_id", *cols)
    dim = catalog_genres(movies)
    joined = join_dimension(facts, dim, facts["movie_id"] == dim["_movie_key"])
    return joined.drop("_movie_key")


def enrich_sessions(plays: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Complete bare plays with viewer country and plan and derived minutes.

    ``plays`` are sessions without ``user_country``, ``subscription_type``,
    ``watch_duration_minutes`` and ``end_time``.  The viewer's country and plan
    come from ``users`` (null when the user is unknown); watch minutes are
    ``floor(duration_minutes * completion_rate)`` of the title (null when the
    title, its length or the completion is unknown), and ``end_time`` is the
    start plus those minutes.  One output row per play; repeats are kept.

    Spark broadcasts the catalog, and the users as long as their three columns
    are small; a larger user table is joined by a shuffle that splits hot viewers.
    """
    base = plays.select("id", "user_id", "movie_id", "start_time", "completion_rate")
    u = users.select(
        F.col("id").alias("_user_key"),
        F.col("country").alias("user_country"),
        "subscription_type",
    )
    m = movies.select(F.col("id").alias("_movie_key"), "duration_minutes")
    out = base.join(u, base["user_id"] == u["_user_key"], "left")
    out = out.join(m, out["movie_id"] == m["_movie_key"], "left")
    minutes = F.floor(F.col("duration_minutes") * F.col("completion_rate")).cast("int")
    return out.select(
        "id", "user_id", "movie_id", "start_time", "completion_rate",
        "user_country", "subscription_type",
        minutes.alias("watch_duration_minutes"),
        (F.col("start_time") + F.make_interval(mins=minutes)).alias("end_time"),
    )


ENRICH_SESSIONS_SQL = """
SELECT s.id, s.user_id, s.movie_id, s.start_time AT TIME ZONE 'UTC' AS start_time,
       s.completion_rate, u.country AS user_country, u.subscription_type,
       CAST(floor(m.duration_minutes * s.completion_rate) AS INTEGER) AS watch_duration_minutes,
       (s.start_time AT TIME ZONE 'UTC')
         + to_minutes(CAST(floor(m.duration_minutes * s.completion_rate) AS BIGINT)) AS end_time
FROM viewing_sessions s
LEFT JOIN users u ON s.user_id = u.id
LEFT JOIN movies m ON s.movie_id = m.id
"""
