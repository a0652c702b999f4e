"""The load-and-refresh job, cached report reads and incremental updates.

A :class:`Warehouse` is a root folder with two table stores: ``raw`` for the
base tables as loaded, and ``curated`` for what the refresh derives (the
catalog with statistics and the rollups).  Keeping them apart means the
refresh never writes where it reads.

Job outline (``elt_full_run``):

1. :func:`load_base_tables`: each base table is written, in its storage
   layout, only if the stored copy is missing or empty.  A load stopped part
   way left no commit record, so the table counts as missing and is loaded
   again from scratch.
2. :func:`refresh_analytics`: the catalog with fresh statistics, the daily
   rollup and the genre rollup are recomputed from the stored base tables
   and each replaces its previous version.

Every write is a new version folder (see :mod:`vodlens.sources.store`), so a
rerun of the whole job after a stop stores the same rows as one clean run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vodlens.functions.measures import sql_mean2, sql_total
from vodlens.operators import reports, rollups
from vodlens.sources import landing as landing_sql
from vodlens.schemas import VIEWING_SESSIONS
from vodlens.session import run_together
from vodlens.sources.store import PLAIN, Layout, TableStore, batch_fingerprint

BASE_TABLES = ("movies", "users", "viewing_sessions", "ratings")

# Storage layouts that serve the common lookups: sessions by start date (one
# folder per date, clustered by title and newest start), ratings by title
# with the highest scores first, the catalog by genre and score, users by
# plan, country and signup date.  Bloom filters serve lookups by user.
SESSIONS_LAYOUT = Layout(
    partition_by=("session_date",),
    cluster_by=("session_date", "movie_id", "start_time DESC"),
    sort_by=("session_date", "movie_id", "start_time DESC"),
    bloom=("user_id",),
)
# Sessions once more, in folders by hashes of device and country: a lookup by
# either reads only its own folders, and unusual values need no folder names.
LOOKUP_FOLDERS = {"device_type": 16, "user_country": 32}
LOOKUP_LAYOUT = Layout(
    partition_by=("device_type_key", "user_country_key"),
    rebalance_by=("device_type_key", "user_country_key"),
    sort_by=("device_type_key", "user_country_key", "device_type", "user_country"),
)
RATINGS_LAYOUT = Layout(
    cluster_by=("movie_id",),
    sort_by=("movie_id", "rating DESC"),
    bloom=("user_id",),
)
MOVIES_LAYOUT = Layout(
    cluster_by=("genre", "avg_rating DESC"),
    sort_by=("genre", "avg_rating DESC"),
)
USERS_LAYOUT = Layout(
    cluster_by=("subscription_type", "country", "signup_date"),
    sort_by=("subscription_type", "country", "signup_date"),
)
LAYOUTS = {
    "movies": MOVIES_LAYOUT,
    "users": USERS_LAYOUT,
    "viewing_sessions": SESSIONS_LAYOUT,
    "ratings": RATINGS_LAYOUT,
}

COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
LOAD_SCHEMA = T.StructType(COUNTS_SCHEMA.fields + [T.StructField("loaded", T.BooleanType())])


@dataclass(frozen=True)
class Warehouse:
    """Raw and curated table stores under one root folder."""

    raw: TableStore
    curated: TableStore

    @classmethod
    def at(cls, spark: SparkSession, root: str, new: bool = False) -> "Warehouse":
        """The warehouse at ``root``; ``new=True`` for a folder this job just named."""
        root = root.rstrip("/")
        return cls(TableStore(spark, f"{root}/raw", new), TableStore(spark, f"{root}/curated", new))

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark


def with_session_date(sessions: DataFrame) -> DataFrame:
    """Sessions with ``session_date``, the UTC date of ``start_time``.

    The stored session table is partitioned by it; a filter must name
    ``session_date`` for Spark to skip date folders.
    """
    return sessions.withColumn("session_date", F.to_date("start_time"))


def _prepared(name: str, df: DataFrame) -> DataFrame:
    return with_session_date(df) if name == "viewing_sessions" else df


def _counts(spark: SparkSession, pairs: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(pairs, COUNTS_SCHEMA)


# --------------------------------------------------------------------------
# Layout writes


def layout_sessions_by_date(sessions: DataFrame, store: TableStore) -> DataFrame:
    """Store sessions partitioned by UTC start date, clustered by title and time.

    Returns the stored rows read back (the session columns plus
    ``session_date``).  Writer tasks take ranges of date, title and newest
    start, so a date too large for one task is split by title, and a lookup
    of a title skips most of its files.
    """
    return store.replace("viewing_sessions", with_session_date(sessions), SESSIONS_LAYOUT)


def _lookup_key(column: str, value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(LOOKUP_FOLDERS[column])).cast("int")


def store_lookup_sessions(sessions: DataFrame, store: TableStore) -> DataFrame:
    """Store sessions for :func:`lookup_sessions`."""
    keys = {f"{c}_key": _lookup_key(c, F.col(c)) for c in LOOKUP_FOLDERS}
    return store.replace("sessions_by_device_country", sessions.withColumns(keys), LOOKUP_LAYOUT)


def lookup_sessions(store: TableStore, device_type: str | None = None, user_country: str | None = None) -> DataFrame:
    """All stored sessions of a device type, a country or both, matched exactly.

    Reads only the folders that can hold matches.  At least one value is needed.
    """
    wanted = {c: v for c, v in (("device_type", device_type), ("user_country", user_country)) if v is not None}
    if not wanted:
        raise ValueError("give a device type, a country or both")
    found = store.read("sessions_by_device_country")
    for column, value in wanted.items():
        found = found.where((F.col(f"{column}_key") == _lookup_key(column, F.lit(value))) & (F.col(column) == value))
    return found.select(*VIEWING_SESSIONS.fieldNames())


def layout_ratings(ratings: DataFrame, store: TableStore) -> DataFrame:
    """Store ratings range-clustered by title, highest score first; read back."""
    return store.replace("ratings", ratings, RATINGS_LAYOUT)


def layout_dimensions(movies: DataFrame, users: DataFrame, store: TableStore) -> DataFrame:
    """Store the catalog and users sorted for genre and plan lookups.

    Returns ``(table_name, row_count)`` of the stored tables.
    """
    run_together({
        "movies": lambda: store.replace("movies", movies, MOVIES_LAYOUT),
        "users": lambda: store.replace("users", users, USERS_LAYOUT),
    })
    return _counts(store.spark, [("movies", store.row_count("movies")), ("users", store.row_count("users"))])


# --------------------------------------------------------------------------
# Load and refresh


def load_base_tables(tables: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Load each base table unless its stored copy already has rows.

    Each table is guarded on its own, so a partial earlier load is completed
    rather than skipped; the loads needed run as concurrent jobs.  Returns
    ``(table_name, row_count, loaded)``.
    """
    missing = [name for name in BASE_TABLES if not wh.raw.has_rows(name)]
    run_together({
        name: (lambda n=name: wh.raw.replace(n, _prepared(n, tables[n]), LAYOUTS[n]))
        for name in missing
    })
    out = [(name, wh.raw.row_count(name), name in missing) for name in BASE_TABLES]
    return wh.spark.createDataFrame(out, LOAD_SCHEMA)


def refresh_analytics(wh: Warehouse, run_ts: dt.datetime | str) -> DataFrame:
    """Recompute and store the catalog statistics and the two rollups.

    Reads the stored base tables; writes ``movies`` (the catalog with fresh
    statistics), ``daily_analytics`` and ``genre_analytics`` to the curated
    store as three concurrent jobs.  Returns ``(table_name, row_count)`` of
    the three.
    """
    movies = wh.raw.read("movies")
    sessions = wh.raw.read("viewing_sessions")
    run_together({
        "movies": lambda: wh.curated.replace(
            "movies", rollups.update_movie_stats(movies, sessions), MOVIES_LAYOUT
        ),
        "daily_analytics": lambda: wh.curated.replace("daily_analytics", rollups.daily_rollup(sessions, run_ts)),
        "genre_analytics": lambda: wh.curated.replace(
            "genre_analytics", rollups.genre_rollup(sessions, movies, run_ts)
        ),
    })
    names = ("movies", "daily_analytics", "genre_analytics")
    return _counts(wh.spark, [(n, wh.curated.row_count(n)) for n in names])


def elt_full_run(tables: dict[str, DataFrame], wh: Warehouse, run_ts: dt.datetime | str) -> DataFrame:
    """Load the base tables in their layouts, then refresh the analytics.

    Stops at the first error.  Returns ``(table_name, row_count)`` for the
    four base tables and the two rollups after the run.  Writes that began
    in an earlier, stopped run and never committed are listed by
    :func:`incomplete_writes`; they are never read.
    """
    load_base_tables(tables, wh)
    refresh_analytics(wh, run_ts)
    pairs = [(n, wh.raw.row_count(n)) for n in BASE_TABLES]
    pairs += [(n, wh.curated.row_count(n)) for n in ("daily_analytics", "genre_analytics")]
    return _counts(wh.spark, pairs)


def incomplete_writes(wh: Warehouse) -> list[str]:
    """Folders of writes that began but never committed, in both stores."""
    found = []
    for store in (wh.raw, wh.curated):
        for name in BASE_TABLES + ("daily_analytics", "genre_analytics"):
            found += store.incomplete(name)
    return found


# --------------------------------------------------------------------------
# Cached reads


def genre_analytics_cached(wh: Warehouse, sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Genre analytics from the stored genre rollup if it has rows, else live.

    The stored rows are served however stale.  Both paths give the columns
    of :func:`vodlens.operators.reports.genre_analytics`, most viewed first.
    """
    stored = wh.curated.read_or_none("genre_analytics")
    if stored is not None and not stored.isEmpty():
        return stored.select("genre", "total_views", "avg_watch_time", "unique_users").orderBy(
            F.desc("total_views"), F.asc("genre")
        )
    return reports.genre_analytics(sessions, movies)


def daily_trends_cached(wh: Warehouse, sessions: DataFrame, days: int = 30) -> DataFrame:
    """The latest ``days`` rows of the stored daily rollup, else live trends."""
    reports.check_range("days", days, 1, 90)
    stored = wh.curated.read_or_none("daily_analytics")
    if stored is not None and not stored.isEmpty():
        return (
            stored.orderBy(F.desc("date"))
            .limit(days)
            .select("date", "total_views", "unique_users", "total_watch_time")
        )
    return reports.daily_trends(sessions, days)


def hourly_trends_cached(wh: Warehouse, sessions: DataFrame) -> DataFrame:
    """Hourly trends from the stored hourly rollup if it has rows, else live."""
    stored = wh.curated.read_or_none("hourly_analytics")
    if stored is not None and not stored.isEmpty():
        return stored.select("hour", "view_count", "avg_completion_rate").orderBy("hour")
    return reports.hourly_trends(sessions)


# --------------------------------------------------------------------------
# Incremental updates


def append_sessions(wh: Warehouse, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Append a batch of new session rows to the stored session table, once.

    ``batch`` has the session columns; ``batch_id`` defaults to a content
    fingerprint, so the same rows make the same batch.  Applying a batch a
    second time, or rerunning after a stop before the commit, adds nothing
    further.  Returns the stored session table (session columns only).
    """
    bid = batch_id or batch_fingerprint(batch.select(*VIEWING_SESSIONS.fieldNames()))
    rows = with_session_date(batch.select(*VIEWING_SESSIONS.fieldNames()))
    wh.raw.append("viewing_sessions", rows, bid, SESSIONS_LAYOUT)
    return wh.raw.read("viewing_sessions").select(*VIEWING_SESSIONS.fieldNames())


def daily_rollup_incremental(
    wh: Warehouse, batch: DataFrame, run_ts: dt.datetime | str, batch_id: str | None = None
) -> DataFrame:
    """Fold a batch of new sessions into the stored sessions and daily rollup.

    The batch is appended once (see :func:`append_sessions`); then the dates
    it touches are recomputed over all their stored sessions, other dates
    keep their rows, and the result becomes the rollup's next version,
    recorded with the batch id so a repeat is a no-op.  Returns the rollup.
    """
    bid = batch_id or batch_fingerprint(batch.select(*VIEWING_SESSIONS.fieldNames()))
    append_sessions(wh, batch, bid)
    if bid not in wh.curated.batches("daily_analytics"):
        merged = rollups.merge_daily_rollup(
            wh.curated.read("daily_analytics"), wh.raw.read("viewing_sessions"), batch, run_ts
        )
        wh.curated.replace("daily_analytics", merged, PLAIN, batch=bid)
    return wh.curated.read("daily_analytics").orderBy("date")


# --------------------------------------------------------------------------
# The stored results in DuckDB SQL, as a check of the jobs

SESSION_COLUMNS_SQL = """id, user_id, movie_id, start_time AT TIME ZONE 'UTC' AS start_time,
       end_time AT TIME ZONE 'UTC' AS end_time, watch_duration_minutes, completion_rate,
       device_type, quality, buffering_count, user_country, subscription_type,
       created_at AT TIME ZONE 'UTC' AS created_at"""

SESSIONS_AS_STORED_SQL = f"""
SELECT {SESSION_COLUMNS_SQL} FROM viewing_sessions
"""

LOOKUP_SESSIONS_SQL = f"""
SELECT {SESSION_COLUMNS_SQL} FROM viewing_sessions WHERE device_type = 'Smart TV' AND user_country = 'India'
"""

LAYOUT_SESSIONS_BY_DATE_SQL = f"""
SELECT {SESSION_COLUMNS_SQL}, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS session_date
FROM viewing_sessions
"""

LAYOUT_RATINGS_SQL = """
SELECT id, user_id, movie_id, rating, review_text, helpful_count,
       rating_date AT TIME ZONE 'UTC' AS rating_date, created_at AT TIME ZONE 'UTC' AS created_at
FROM ratings
"""

LAYOUT_DIMENSIONS_SQL = """
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'users', count(*) FROM users
"""

_BASE_COUNTS_SQL = """
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'viewing_sessions', count(*) FROM viewing_sessions
UNION ALL SELECT 'ratings', count(*) FROM ratings
"""

_ROLLUP_COUNTS_SQL = """
UNION ALL SELECT 'daily_analytics', count(DISTINCT CAST(start_time AT TIME ZONE 'UTC' AS DATE))
          FROM viewing_sessions
UNION ALL SELECT 'genre_analytics', count(*)
          FROM (SELECT DISTINCT m.genre FROM viewing_sessions s JOIN movies m ON s.movie_id = m.id)
"""

LOAD_BASE_TABLES_SQL = f"""
SELECT table_name, row_count, true AS loaded FROM ({_BASE_COUNTS_SQL})
"""

REFRESH_ANALYTICS_SQL = """
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
""" + _ROLLUP_COUNTS_SQL

ELT_FULL_RUN_SQL = _BASE_COUNTS_SQL + _ROLLUP_COUNTS_SQL

_LANDED_SQL = """
SELECT id, user_id, movie_id, start_time, end_time, watch_duration_minutes, completion_rate,
       device_type, quality, buffering_count, user_country, subscription_type, created_at
FROM (SELECT DISTINCT payload, id, user_id, movie_id, start_time, end_time, watch_duration_minutes,
             completion_rate, device_type, quality, buffering_count, user_country, subscription_type,
             created_at
      FROM checked WHERE reason IS NULL)
"""

APPEND_SESSIONS_SQL = landing_sql.DOC_TYPES_SQL + f"""
SELECT {SESSION_COLUMNS_SQL} FROM viewing_sessions
UNION ALL
{_LANDED_SQL}
"""

DAILY_ROLLUP_INCREMENTAL_SQL = landing_sql.DOC_TYPES_SQL + f""",
batch AS ({_LANDED_SQL}),
everything AS (
  SELECT start_time AT TIME ZONE 'UTC' AS start_time, user_id, watch_duration_minutes, completion_rate
  FROM viewing_sessions
  UNION ALL SELECT start_time, user_id, watch_duration_minutes, completion_rate FROM batch
),
touched AS (SELECT DISTINCT strftime(start_time, '%Y-%m-%d') AS date FROM batch)
SELECT strftime(start_time, '%Y-%m-%d') AS id, strftime(start_time, '%Y-%m-%d') AS date,
       count(*) AS total_views, count(DISTINCT user_id) AS unique_users,
       {sql_total('watch_duration_minutes')} AS total_watch_time,
       {sql_mean2('completion_rate')} AS avg_completion_rate,
       CASE WHEN strftime(start_time, '%Y-%m-%d') IN (SELECT date FROM touched)
            THEN TIMESTAMP '2026-10-01 01:00:00' ELSE TIMESTAMP '2026-10-01 00:00:00' END AS created_at
FROM everything GROUP BY 1, 2 ORDER BY 2
"""
