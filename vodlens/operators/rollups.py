"""Rollups that the analytics refresh stores, and the catalog statistics merge.

The rollups are plain aggregates; storing them is the job of
:mod:`vodlens.plans.pipeline`, which writes each through a
:class:`~vodlens.sources.store.TableStore`.  ``run_ts`` stamps every row so a
rerun with the same inputs and ``run_ts`` stores identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vodlens.functions.measures import mean2, sql_mean2, sql_mean2_int, sql_total, total
from vodlens.operators.joins import sessions_with_genre, small_side
from vodlens.operators.reports import title_stats, rows


def _stamp(run_ts: dt.datetime | str):
    return F.lit(run_ts).cast("timestamp")


def daily_rollup(sessions: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """One row per UTC start date with sessions, all dates, oldest first.

    ``id`` and ``date`` are the date as ``yyyy-MM-dd``; views, distinct
    non-null viewers, watch minutes, mean completion (2 places, half even)
    and ``created_at = run_ts``.
    """
    day = F.date_format("start_time", "yyyy-MM-dd")
    return (
        sessions.groupBy(day.alias("date"))
        .agg(
            rows().alias("total_views"),
            F.count_distinct("user_id").alias("unique_users"),
            total("watch_duration_minutes").alias("total_watch_time"),
            mean2("completion_rate").alias("avg_completion_rate"),
        )
        .select(
            F.col("date").alias("id"), "date", "total_views", "unique_users",
            "total_watch_time", "avg_completion_rate", _stamp(run_ts).alias("created_at"),
        )
        .orderBy("date")
    )


DAILY_ROLLUP_SQL = f"""
SELECT strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS id,
       strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
       count(*) AS total_views, count(DISTINCT user_id) AS unique_users,
       {sql_total('watch_duration_minutes')} AS total_watch_time,
       {sql_mean2('completion_rate')} AS avg_completion_rate,
       TIMESTAMP '2026-10-01 00:00:00' AS created_at
FROM viewing_sessions GROUP BY 1, 2 ORDER BY 2
"""


def genre_rollup(sessions: DataFrame, movies: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """One row per catalog genre among joined sessions, most viewed first.

    ``id`` and ``genre`` are the genre as stored; views, mean watch minutes
    and mean completion (both 2 places, half even), distinct non-null
    viewers and ``created_at = run_ts``.
    """
    joined = sessions_with_genre(
        sessions, movies, "user_id", "watch_duration_minutes", "completion_rate"
    )
    return (
        joined.groupBy("genre")
        .agg(
            rows().alias("total_views"),
            mean2("watch_duration_minutes", integral=True).alias("avg_watch_time"),
            mean2("completion_rate").alias("avg_completion_rate"),
            F.count_distinct("user_id").alias("unique_users"),
        )
        .select(
            F.col("genre").alias("id"), "genre", "total_views", "avg_watch_time",
            "avg_completion_rate", "unique_users", _stamp(run_ts).alias("created_at"),
        )
        .orderBy(F.desc("total_views"), F.asc("genre"))
    )


GENRE_ROLLUP_SQL = f"""
SELECT m.genre AS id, m.genre, count(*) AS total_views,
       {sql_mean2_int('s.watch_duration_minutes')} AS avg_watch_time,
       {sql_mean2('s.completion_rate')} AS avg_completion_rate,
       count(DISTINCT s.user_id) AS unique_users,
       TIMESTAMP '2026-10-01 00:00:00' AS created_at
FROM viewing_sessions s JOIN movies m ON s.movie_id = m.id
GROUP BY m.genre ORDER BY total_views DESC, m.genre ASC NULLS FIRST
"""


def hourly_rollup(sessions: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Views and mean completion (2 places) per UTC hour of day, by hour."""
    return (
        sessions.groupBy(F.hour("start_time").alias("hour"))
        .agg(rows().alias("view_count"), mean2("completion_rate").alias("avg_completion_rate"))
        .select("hour", "view_count", "avg_completion_rate", _stamp(run_ts).alias("created_at"))
        .orderBy("hour")
    )


HOURLY_ROLLUP_SQL = f"""
SELECT CAST(hour(start_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS view_count,
       {sql_mean2('completion_rate')} AS avg_completion_rate,
       TIMESTAMP '2026-10-01 00:00:00' AS created_at
FROM viewing_sessions GROUP BY 1 ORDER BY 1
"""


def update_movie_stats(movies: DataFrame, sessions: DataFrame) -> DataFrame:
    """The catalog with fresh per-title statistics merged in.

    Titles with sessions get ``total_views``, ``avg_completion_rate`` (2
    places, half even) and ``total_watch_time_minutes`` from them; other
    titles keep their stored values, stale or null; sessions of unknown
    titles add no row.  Sessions are first kept only for catalog titles (a
    semi-join with the size-checked catalog ids, before any shuffle), then
    aggregated per title, so the join sees at most one row per catalog
    title however many unknown ids the sessions carry.
    """
    ids = small_side(movies.select(F.col("id").alias("_catalog_id")))
    known = sessions.join(ids, sessions["movie_id"] == ids["_catalog_id"], "left_semi")
    stats = title_stats(known).select(
        F.col("movie_id").alias("_movie_key"),
        F.col("total_views").alias("_views"),
        F.col("avg_completion2").alias("_completion"),
        F.col("total_watch_time").alias("_minutes"),
    )
    joined = movies.join(stats, movies["id"] == stats["_movie_key"], "left")
    seen = F.col("_movie_key").isNotNull()
    replaced = {
        "total_views": F.when(seen, F.col("_views")).otherwise(F.col("total_views")),
        "avg_completion_rate": F.when(seen, F.col("_completion")).otherwise(F.col("avg_completion_rate")),
        "total_watch_time_minutes": F.when(seen, F.col("_minutes")).otherwise(
            F.col("total_watch_time_minutes")
        ),
    }
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in movies.columns])


UPDATE_MOVIE_STATS_SQL = f"""
WITH s AS (
  SELECT movie_id, count(*) AS views, {sql_mean2('completion_rate')} AS completion,
         {sql_total('watch_duration_minutes')} AS minutes
  FROM viewing_sessions WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT m.id, m.title,
       CASE WHEN s.movie_id IS NOT NULL THEN s.views ELSE m.total_views END AS total_views,
       CASE WHEN s.movie_id IS NOT NULL THEN s.completion ELSE m.avg_completion_rate END
         AS avg_completion_rate,
       CASE WHEN s.movie_id IS NOT NULL THEN s.minutes ELSE m.total_watch_time_minutes END
         AS total_watch_time_minutes
FROM movies m LEFT JOIN s ON m.id = s.movie_id
"""


# Most dates a batch may touch for the merge to prune stored dates by a
# literal list; beyond it, the merge joins on the dates instead.
MAX_LISTED_DATES = 10_000


def merge_daily_rollup(
    stored: DataFrame, all_sessions: DataFrame, batch: DataFrame, run_ts: dt.datetime | str
) -> DataFrame:
    """The stored daily rollup after a batch of new sessions.

    Dates the batch touches are recomputed over all their sessions (stored
    plus batch) and stamped ``run_ts``; other dates keep their stored rows;
    new dates are added.  ``all_sessions`` must already include the batch.

    Only the touched dates' sessions are read again.  When the touched dates
    are a short list (at most :data:`MAX_LISTED_DATES`, checked) and
    ``all_sessions`` has the ``session_date`` partition column of the stored
    layout, they become a literal filter on it, so Spark lists and reads
    only those date folders.  Otherwise a semi-join on the dates selects the
    sessions.
    """
    touched = batch.select(F.to_date("start_time").alias("_day")).distinct()
    listed = [r["_day"] for r in touched.limit(MAX_LISTED_DATES + 1).collect()]
    if "session_date" in all_sessions.columns and len(listed) <= MAX_LISTED_DATES:
        affected = all_sessions.where(F.col("session_date").isin(listed))
    else:
        days = small_side(touched)
        facts = all_sessions.withColumn("_key", F.to_date("start_time"))
        affected = facts.join(days, facts["_key"] == days["_day"], "left_semi").drop("_key")
    fresh = daily_rollup(affected, run_ts)
    touched_text = touched.select(F.date_format("_day", "yyyy-MM-dd").alias("_date"))
    kept = stored.join(small_side(touched_text), stored["date"] == touched_text["_date"], "left_anti")
    return kept.unionByName(fresh.select(*stored.columns)).orderBy("date")
