"""Headline, content, audience and time reports over playback sessions.

Every report is a function from DataFrames to a lazy DataFrame.  All of them
count every session row as stored, exact repeats and re-sent ids included,
and group text columns as stored (case and surrounding spaces matter, and a
null value is its own group).

Scale notes.  Grouped reports are hash aggregates with a map-side partial
aggregate, so a hot key (a device, a country, the most watched title)
collapses to one row per task before the shuffle.  Distinct-viewer counts
group by (key, user) first, which spreads even a hot key over many tasks.
Reports that need a title's genre broadcast the catalog after a size check
(see :mod:`vodlens.operators.joins`); those that need only per-title numbers
aggregate first and join the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vodlens.functions.measures import (
    mean, mean2, ratio2, sql_mean, sql_mean2, sql_mean2_int, sql_mean_int, sql_total, total,
)
from vodlens.operators.joins import join_dimension, sessions_with_genre, small_sides

# Size of the HyperLogLog sketches behind the approximate distinct counts:
# 2^14 buckets give a relative standard error near 0.8%, so a 5% error is a
# six-sigma event, and small groups are counted almost exactly.
SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated distinct non-null values of ``col`` from a mergeable HLL sketch.

    Each task keeps one fixed-size sketch per group, so the shuffle moves a
    few kilobytes per group and task whatever the group's size.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def rows():
    """Row count, repeats included."""
    return F.count(F.lit(1))


def check_range(name: str, value: int, low: int, high: int) -> int:
    """Reject a report parameter outside ``[low, high]`` instead of clamping it."""
    if isinstance(value, bool) or not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")
    return value


def utc_date(col: str = "start_time"):
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(F.col(col), "yyyy-MM-dd")


def utc_hour(col: str = "start_time"):
    """The UTC hour of day (0-23) of a timestamp."""
    return F.hour(F.col(col))


# --------------------------------------------------------------------------
# Dashboard


def dashboard_metrics(users: DataFrame, movies: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row of headline totals, also on empty input.

    Users are scanned once for all three user counts; the user and catalog
    counts enter the session aggregate as scalar subqueries, so no join is
    needed to put the single-row results side by side.
    """
    u = users.agg(
        F.struct(
            rows().alias("total_users"),
            F.count_if(F.col("is_active")).alias("active_users"),
            F.count_if(F.col("subscription_type") == F.lit("Premium")).alias("premium_subscribers"),
        )
    ).scalar()
    minutes = total("watch_duration_minutes")
    return sessions.agg(
        rows().alias("total_views"),
        F.bround(minutes.cast("double") * F.lit(100.0) / F.lit(60.0), 0).alias("_hours100"),
        F.coalesce(mean2("completion_rate"), F.lit(0.0)).alias("avg_completion_rate"),
    ).select(
        u.getField("total_users").alias("total_users"),
        u.getField("active_users").alias("active_users"),
        movies.select(rows()).scalar().alias("total_movies"),
        "total_views",
        (F.col("_hours100") / F.lit(100.0)).alias("total_watch_time_hours"),
        "avg_completion_rate",
        u.getField("premium_subscribers").alias("premium_subscribers"),
    )


DASHBOARD_METRICS_SQL = f"""
SELECT (SELECT count(*) FROM users) AS total_users,
       (SELECT count(*) FILTER (WHERE is_active) FROM users) AS active_users,
       (SELECT count(*) FROM movies) AS total_movies,
       count(*) AS total_views,
       round_even(CAST(coalesce(sum(watch_duration_minutes), 0) AS DOUBLE) * 100.0 / 60.0, 0) / 100.0
         AS total_watch_time_hours,
       coalesce({sql_mean2('completion_rate')}, 0.0) AS avg_completion_rate,
       (SELECT count(*) FILTER (WHERE subscription_type = 'Premium') FROM users) AS premium_subscribers
FROM viewing_sessions
"""


# --------------------------------------------------------------------------
# Titles


def title_stats(sessions: DataFrame) -> DataFrame:
    """Per non-null ``movie_id``: views and the exact completion and minutes sums.

    Shared by the title reports; it runs before any join so the join sees one
    row per title instead of one per session.
    """
    return (
        sessions.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            rows().alias("total_views"),
            mean("completion_rate").alias("avg_completion"),
            mean2("completion_rate").alias("avg_completion2"),
            total("watch_duration_minutes").alias("total_watch_time"),
        )
    )


def movie_stats(sessions: DataFrame) -> DataFrame:
    """Per title id: views, unrounded mean completion and total watch minutes.

    From sessions alone: ids unknown to the catalog get a row too, null ids
    do not.
    """
    return title_stats(sessions).select(
        "movie_id", "total_views",
        F.col("avg_completion").alias("avg_completion_rate"),
        "total_watch_time",
    )


MOVIE_STATS_SQL = f"""
SELECT movie_id, count(*) AS total_views,
       {sql_mean('completion_rate')} AS avg_completion_rate,
       {sql_total('watch_duration_minutes')} AS total_watch_time
FROM viewing_sessions WHERE movie_id IS NOT NULL GROUP BY movie_id
"""


def _top_titles(sessions: DataFrame, movies: DataFrame, limit: int) -> DataFrame:
    stats = title_stats(sessions)
    catalog = movies.select(
        F.col("id").alias("_movie_key"), "title", "genre", "avg_rating"
    )
    joined = join_dimension(stats, catalog, stats["movie_id"] == catalog["_movie_key"])
    # Ties on views are broken by title id, so the top rows are well defined.
    return joined.orderBy(F.desc("total_views"), F.asc("movie_id")).limit(limit)


def top_movies(sessions: DataFrame, movies: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` (1-50) most viewed catalog titles.

    Views and mean completion (rounded half to even to two places) are taken
    per title id, so equal titles stay apart; sessions of unknown titles drop
    out.  Ties on views go to the smaller title id.  The sort and limit fuse
    into one top-k operator, so only ``limit`` rows per task reach the final
    merge.
    """
    check_range("limit", limit, 1, 50)
    return _top_titles(sessions, movies, limit).select(
        "title", "genre", "total_views",
        F.col("avg_completion2").alias("avg_completion_rate"), "avg_rating",
    )


TOP_MOVIES_SQL = f"""
SELECT m.title, m.genre, s.total_views, s.avg_completion_rate, m.avg_rating
FROM (SELECT movie_id, count(*) AS total_views,
             {sql_mean2('completion_rate')} AS avg_completion_rate
      FROM viewing_sessions GROUP BY movie_id) s
JOIN movies m ON s.movie_id = m.id
ORDER BY s.total_views DESC, s.movie_id ASC
LIMIT 10
"""


def content_performance(sessions: DataFrame, movies: DataFrame, limit: int = 20) -> DataFrame:
    """Top ``limit`` (1-50) catalog titles with unrounded completion and minutes."""
    check_range("limit", limit, 1, 50)
    return _top_titles(sessions, movies, limit).select(
        "title", "genre", F.col("total_views").alias("view_count"),
        "avg_completion", "total_watch_time",
    )


CONTENT_PERFORMANCE_SQL = f"""
SELECT m.title, m.genre, s.view_count, s.avg_completion, s.total_watch_time
FROM (SELECT movie_id, count(*) AS view_count,
             {sql_mean('completion_rate')} AS avg_completion,
             {sql_total('watch_duration_minutes')} AS total_watch_time
      FROM viewing_sessions GROUP BY movie_id) s
JOIN movies m ON s.movie_id = m.id
ORDER BY s.view_count DESC, s.movie_id ASC
LIMIT 20
"""


# --------------------------------------------------------------------------
# Genres


def _genre_groups(sessions: DataFrame, movies: DataFrame):
    joined = sessions_with_genre(
        sessions, movies, "user_id", "watch_duration_minutes", "completion_rate"
    )
    return joined.groupBy("genre")


def genre_analytics(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Views, mean watch minutes (2 places) and distinct viewers per genre.

    Sessions inner-join the catalog, which is broadcast after a size check so
    the fact table is never shuffled on the skewed title key.
    """
    return (
        _genre_groups(sessions, movies)
        .agg(
            rows().alias("total_views"),
            mean2("watch_duration_minutes", integral=True).alias("avg_watch_time"),
            F.count_distinct("user_id").alias("unique_users"),
        )
        .orderBy(F.desc("total_views"), F.asc("genre"))
    )


GENRE_ANALYTICS_SQL = f"""
SELECT m.genre, count(*) AS total_views,
       {sql_mean2_int('s.watch_duration_minutes')} AS avg_watch_time,
       count(DISTINCT s.user_id) AS unique_users
FROM viewing_sessions s JOIN movies m ON s.movie_id = m.id
GROUP BY m.genre
ORDER BY total_views DESC, m.genre ASC NULLS FIRST
"""


def approx_genre_unique_users(sessions: DataFrame, movies: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Genre views with a HyperLogLog estimate of distinct viewers.

    The estimate needs one fixed-size sketch per genre and a single shuffle,
    instead of the (genre, user) shuffle of an exact distinct count.
    """
    return (
        _genre_groups(sessions, movies)
        .agg(
            rows().alias("total_views"),
            approx_distinct("user_id", lg_k).alias("unique_users"),
        )
        .orderBy(F.desc("total_views"), F.asc("genre"))
    )


def genre_share(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Each genre's share (percent, 2 places) of all views of known titles."""
    counts = _genre_groups(sessions, movies).agg(rows().alias("total_views"))
    # The window spans one row per genre, a handful of rows.
    everything = F.sum("total_views").over(Window.partitionBy())
    return counts.select(
        "genre", "total_views",
        ratio2(F.col("total_views").cast("double") * F.lit(10000.0), everything).alias("share_pct"),
    ).orderBy(F.desc("total_views"), F.asc("genre"))


GENRE_SHARE_SQL = """
WITH g AS (
  SELECT m.genre, count(*) AS total_views
  FROM viewing_sessions s JOIN movies m ON s.movie_id = m.id GROUP BY m.genre
)
SELECT genre, total_views,
       round_even(CAST(total_views AS DOUBLE) * 10000.0 / sum(total_views) OVER (), 0) / 100.0 AS share_pct
FROM g ORDER BY total_views DESC, genre ASC NULLS FIRST
"""


# --------------------------------------------------------------------------
# Devices and quality


def device_analytics(sessions: DataFrame) -> DataFrame:
    """Session count and mean completion (2 places) per device type."""
    return (
        sessions.groupBy("device_type")
        .agg(rows().alias("session_count"), mean2("completion_rate").alias("avg_completion_rate"))
        .orderBy(F.desc("session_count"), F.asc("device_type"))
    )


DEVICE_ANALYTICS_SQL = f"""
SELECT device_type, count(*) AS session_count, {sql_mean2('completion_rate')} AS avg_completion_rate
FROM viewing_sessions GROUP BY device_type
ORDER BY session_count DESC, device_type ASC NULLS FIRST
"""


def device_viewing_patterns(sessions: DataFrame) -> DataFrame:
    """Per device: sessions, unrounded mean minutes and completion, buffering."""
    return (
        sessions.groupBy("device_type")
        .agg(
            rows().alias("total_sessions"),
            mean("watch_duration_minutes", integral=True).alias("avg_watch_duration"),
            mean("completion_rate").alias("avg_completion_rate"),
            total("buffering_count").alias("total_buffering"),
        )
        .orderBy(F.desc("total_sessions"), F.asc("device_type"))
    )


DEVICE_VIEWING_PATTERNS_SQL = f"""
SELECT device_type, count(*) AS total_sessions,
       {sql_mean_int('watch_duration_minutes')} AS avg_watch_duration,
       {sql_mean('completion_rate')} AS avg_completion_rate,
       {sql_total('buffering_count')} AS total_buffering
FROM viewing_sessions GROUP BY device_type
ORDER BY total_sessions DESC, device_type ASC NULLS FIRST
"""


def quality_monitoring(sessions: DataFrame) -> DataFrame:
    """Playback health per (quality, device): sessions, buffering, completion."""
    return (
        sessions.groupBy("quality", "device_type")
        .agg(
            rows().alias("session_count"),
            mean("buffering_count", integral=True).alias("avg_buffering"),
            mean("completion_rate").alias("avg_completion"),
        )
        .orderBy(F.desc("session_count"), F.asc("quality"), F.asc("device_type"))
    )


QUALITY_MONITORING_SQL = f"""
SELECT quality, device_type, count(*) AS session_count,
       {sql_mean_int('buffering_count')} AS avg_buffering,
       {sql_mean('completion_rate')} AS avg_completion
FROM viewing_sessions GROUP BY quality, device_type
ORDER BY session_count DESC, quality ASC NULLS FIRST, device_type ASC NULLS FIRST
"""


# --------------------------------------------------------------------------
# Countries


def geographic_analytics(sessions: DataFrame, limit: int = 20) -> DataFrame:
    """Top ``limit`` (1-50) session countries by views.

    The country is the one stored on the session.  Ties go to the smaller
    country, with null first.
    """
    check_range("limit", limit, 1, 50)
    return (
        sessions.groupBy(F.col("user_country").alias("country"))
        .agg(
            rows().alias("total_views"),
            F.count_distinct("user_id").alias("unique_users"),
            mean2("completion_rate").alias("avg_completion_rate"),
        )
        .orderBy(F.desc("total_views"), F.asc_nulls_first("country"))
        .limit(limit)
    )


GEOGRAPHIC_ANALYTICS_SQL = f"""
SELECT user_country AS country, count(*) AS total_views,
       count(DISTINCT user_id) AS unique_users,
       {sql_mean2('completion_rate')} AS avg_completion_rate
FROM viewing_sessions GROUP BY user_country
ORDER BY total_views DESC, country ASC NULLS FIRST
LIMIT 20
"""


def geo_distribution(sessions: DataFrame) -> DataFrame:
    """Views and unrounded mean completion for every session country."""
    return (
        sessions.groupBy("user_country")
        .agg(rows().alias("total_views"), mean("completion_rate").alias("avg_engagement"))
        .orderBy(F.desc("total_views"), F.asc("user_country"))
    )


GEO_DISTRIBUTION_SQL = f"""
SELECT user_country, count(*) AS total_views, {sql_mean('completion_rate')} AS avg_engagement
FROM viewing_sessions GROUP BY user_country
ORDER BY total_views DESC, user_country ASC NULLS FIRST
"""


def approx_country_unique_users(sessions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Views per session country with an estimated distinct-viewer count."""
    return (
        sessions.groupBy("user_country")
        .agg(rows().alias("total_views"), approx_distinct("user_id", lg_k).alias("unique_users"))
        .orderBy(F.desc("total_views"), F.asc("user_country"))
    )


# --------------------------------------------------------------------------
# Time of day and calendar


def hourly_trends(sessions: DataFrame) -> DataFrame:
    """Views and mean completion (2 places) per UTC hour, pooled over dates."""
    return (
        sessions.groupBy(utc_hour().alias("hour"))
        .agg(rows().alias("view_count"), mean2("completion_rate").alias("avg_completion_rate"))
        .orderBy("hour")
    )


HOURLY_TRENDS_SQL = f"""
SELECT CAST(hour(start_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS view_count,
       {sql_mean2('completion_rate')} AS avg_completion_rate
FROM viewing_sessions GROUP BY 1 ORDER BY 1
"""


def hourly_stats(sessions: DataFrame) -> DataFrame:
    """Per UTC hour: sessions and unrounded mean completion and minutes."""
    return (
        sessions.groupBy(utc_hour().alias("hour_of_day"))
        .agg(
            rows().alias("session_count"),
            mean("completion_rate").alias("avg_completion"),
            mean("watch_duration_minutes", integral=True).alias("avg_duration"),
        )
        .orderBy("hour_of_day")
    )


HOURLY_STATS_SQL = f"""
SELECT CAST(hour(start_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS session_count,
       {sql_mean('completion_rate')} AS avg_completion,
       {sql_mean_int('watch_duration_minutes')} AS avg_duration
FROM viewing_sessions GROUP BY 1 ORDER BY 1
"""


def _daily(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(F.to_date("start_time").alias("_day")).agg(
        rows().alias("total_views"),
        F.count_distinct("user_id").alias("unique_users"),
        total("watch_duration_minutes").alias("total_watch_time"),
        mean2("completion_rate").alias("avg_completion_rate"),
    )


def daily_trends(sessions: DataFrame, days: int = 30) -> DataFrame:
    """The latest ``days`` (1-90) UTC dates with sessions, newest first.

    Only dates that have sessions count, and today's date plays no part.
    """
    check_range("days", days, 1, 90)
    # The dates come from one column; viewers are counted only for those returned.
    dates = sessions.select(F.to_date("start_time").alias("day")).distinct().orderBy(F.desc("day")).limit(days)
    return (
        _daily(sessions.where(F.col("start_time") >= dates.agg(F.min("day")).scalar()))
        .orderBy(F.desc("_day"))
        .limit(days)
        .select(
            F.date_format("_day", "yyyy-MM-dd").alias("date"),
            "total_views", "unique_users", "total_watch_time",
        )
    )


DAILY_TRENDS_SQL = f"""
SELECT strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS date, count(*) AS total_views,
       count(DISTINCT user_id) AS unique_users,
       {sql_total('watch_duration_minutes')} AS total_watch_time
FROM viewing_sessions GROUP BY 1 ORDER BY 1 DESC LIMIT 30
"""


def approx_daily_unique_users(sessions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Every UTC date's views and minutes with an estimated distinct-viewer count."""
    return (
        sessions.groupBy(F.to_date("start_time").alias("_day"))
        .agg(
            rows().alias("total_views"),
            total("watch_duration_minutes").alias("total_watch_time"),
            approx_distinct("user_id", lg_k).alias("unique_users"),
        )
        .orderBy(F.desc("_day"))
        .select(
            F.date_format("_day", "yyyy-MM-dd").alias("date"),
            "total_views", "total_watch_time", "unique_users",
        )
    )


def daily_viewer_sketches(sessions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per UTC start date: views and a mergeable HLL sketch of the viewers.

    The sketches are a few kilobytes per date; unions of them answer
    distinct-viewer questions over any set of dates without reading the
    sessions again.
    """
    return sessions.groupBy(F.to_date("start_time").alias("day")).agg(
        rows().alias("views"), F.hll_sketch_agg(F.col("user_id"), lg_k).alias("viewers")
    )


def rolling_unique_users(sessions: DataFrame, days: int = 7, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Views and estimated distinct viewers over the trailing ``days`` dates.

    One row per UTC date with sessions, newest first: ``date``, the window
    length, ``total_views`` (exact) and ``unique_users`` (HLL estimate) of
    the sessions that started on that date or the ``days - 1`` calendar
    dates before it.  Daily sketches are merged by a window over one row
    per date, so the sessions are read once whatever the window length.
    """
    check_range("days", days, 1, 366)
    daily = daily_viewer_sketches(sessions, lg_k)
    trailing = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        F.lit(days).alias("window_days"),
        F.sum("views").over(trailing).alias("total_views"),
        F.hll_sketch_estimate(F.hll_union_agg("viewers").over(trailing)).alias("unique_users"),
    ).orderBy(F.desc("date"))


def daily_device_breakdown(sessions: DataFrame) -> DataFrame:
    """Session count per UTC date and device type."""
    return sessions.groupBy(utc_date().alias("date"), "device_type").agg(
        rows().alias("session_count")
    )


DAILY_DEVICE_BREAKDOWN_SQL = """
SELECT strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS date, device_type, count(*) AS session_count
FROM viewing_sessions GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Subscribers


def subscription_analytics(users: DataFrame) -> DataFrame:
    """User count and active count per subscription plan, as stored."""
    return users.groupBy("subscription_type").agg(
        rows().alias("user_count"), F.count_if(F.col("is_active")).alias("active_count")
    )


SUBSCRIPTION_ANALYTICS_SQL = """
SELECT subscription_type, count(*) AS user_count, count(*) FILTER (WHERE is_active) AS active_count
FROM users GROUP BY subscription_type
"""


def user_activity_metrics(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Engagement per subscriber: one row per ``users`` row.

    Columns: the user's id, plan, country and active flag; ``sessions``
    (rows), ``titles_watched`` (distinct titles), ``active_days`` (distinct
    UTC start dates), ``watch_minutes`` (sum), ``avg_completion_rate`` (2
    places), ``first_session`` and ``last_session`` (start times).  Users
    without sessions get zeros and nulls.

    Sessions are aggregated per user before the join, so the shared household
    account, however hot, becomes a single row before anything is shuffled
    with the user table.
    """
    per_user = (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            rows().alias("sessions"),
            F.count_distinct("movie_id").alias("titles_watched"),
            F.count_distinct(F.to_date("start_time")).alias("active_days"),
            total("watch_duration_minutes").alias("watch_minutes"),
            mean2("completion_rate").alias("avg_completion_rate"),
            F.min("start_time").alias("first_session"),
            F.max("start_time").alias("last_session"),
        )
    )
    u = users.select(F.col("id").alias("user_id"), "subscription_type", "country", "is_active")
    zero = F.lit(0).cast("long")
    return u.join(per_user, "user_id", "left").select(
        "user_id", "subscription_type", "country", "is_active",
        F.coalesce("sessions", zero).alias("sessions"),
        F.coalesce("titles_watched", zero).alias("titles_watched"),
        F.coalesce("active_days", zero).alias("active_days"),
        F.coalesce("watch_minutes", zero).alias("watch_minutes"),
        "avg_completion_rate", "first_session", "last_session",
    )


USER_ACTIVITY_METRICS_SQL = f"""
WITH per_user AS (
  SELECT user_id, count(*) AS sessions, count(DISTINCT movie_id) AS titles_watched,
         count(DISTINCT CAST(start_time AT TIME ZONE 'UTC' AS DATE)) AS active_days,
         {sql_total('watch_duration_minutes')} AS watch_minutes,
         {sql_mean2('completion_rate')} AS avg_completion_rate,
         min(start_time AT TIME ZONE 'UTC') AS first_session,
         max(start_time AT TIME ZONE 'UTC') AS last_session
  FROM viewing_sessions WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT u.id AS user_id, u.subscription_type, u.country, u.is_active,
       coalesce(p.sessions, 0) AS sessions, coalesce(p.titles_watched, 0) AS titles_watched,
       coalesce(p.active_days, 0) AS active_days, coalesce(p.watch_minutes, 0) AS watch_minutes,
       p.avg_completion_rate, p.first_session, p.last_session
FROM users u LEFT JOIN per_user p ON u.id = p.user_id
"""


# --------------------------------------------------------------------------
# Data quality


def _orphans_of(sessions: DataFrame, known: DataFrame, key: str, kind: str) -> DataFrame:
    """One row for ``kind``: rows, distinct ids and null ids of unmatched ``key``.

    ``known`` holds the dimension's ids as ``_known``, already size-checked.
    """
    per_id = sessions.groupBy(key).agg(rows().alias("_rows"))
    matched = per_id.join(known, per_id[key] == known["_known"], "left")
    orphan = F.col("_known").isNull()
    return matched.agg(
        F.lit(kind).alias("kind"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_sessions"),
        F.count_if(orphan & F.col(key).isNotNull()).cast("long").alias("orphan_ids"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_ids"),
    )


def orphan_sessions(sessions: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions whose title or viewer is missing from its dimension table.

    One row per kind ('movie', 'user'), present even when its counts are 0:
    ``orphan_sessions`` (rows with a null or unmatched id, repeats counted),
    ``orphan_ids`` (distinct unmatched non-null ids) and ``null_ids``.
    Sessions are first reduced to one row per id with its row count, so
    the join with the dimension sees each id once: a viewer or title
    holding a large share of all sessions cannot skew it.
    """
    titles, viewers = small_sides(
        movies.select(F.col("id").alias("_known")), users.select(F.col("id").alias("_known"))
    )
    return _orphans_of(sessions, titles, "movie_id", "movie").unionByName(
        _orphans_of(sessions, viewers, "user_id", "user")
    )


ORPHAN_SESSIONS_SQL = """
WITH s AS (
  SELECT s.movie_id, s.user_id, m.id IS NULL AS movie_orphan, u.id IS NULL AS user_orphan
  FROM viewing_sessions s
  LEFT JOIN movies m ON s.movie_id = m.id
  LEFT JOIN users u ON s.user_id = u.id
)
SELECT 'movie' AS kind, count(*) FILTER (WHERE movie_orphan) AS orphan_sessions,
       count(DISTINCT movie_id) FILTER (WHERE movie_orphan) AS orphan_ids,
       count(*) FILTER (WHERE movie_id IS NULL) AS null_ids FROM s
UNION ALL
SELECT 'user', count(*) FILTER (WHERE user_orphan), count(DISTINCT user_id) FILTER (WHERE user_orphan),
       count(*) FILTER (WHERE user_id IS NULL) FROM s
"""
