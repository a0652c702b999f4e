"""Keep a warehouse complete and lawful: merge playbacks from every source, and erase accounts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vodlens.operators import rollups
from vodlens.operators.joins import join_dimension
from vodlens.operators.playbacks import SESSIONS_FROM_EVENTS_SQL, sessions_from_events
from vodlens.plans.pipeline import LAYOUTS, SESSION_COLUMNS_SQL, SESSIONS_LAYOUT, Warehouse, refresh_analytics, with_session_date
from vodlens.schemas import VIEWING_SESSIONS
from vodlens.session import run_together
from vodlens.sources import landing as landing_io
from vodlens.sources.store import PLAIN, TableStore

SESSION_FIELDS = VIEWING_SESSIONS.fieldNames()


def finished_playbacks(events: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Finished playbacks as complete session rows: recorded when their last event came, with the viewer's plan."""
    arrived = events.groupBy(F.col("session_id").alias("id")).agg(F.max("received_at").alias("created_at"))
    plans = users.select(F.col("id").alias("_user"), "subscription_type")
    found = sessions_from_events(events, movies).join(arrived, "id")
    return join_dimension(found, plans, F.col("user_id") == F.col("_user"), "left").select(*SESSION_FIELDS)


def merged_sessions(*sources: DataFrame) -> DataFrame:
    """One row per session id, the latest recorded of all ``sources``; on a tie, that of the first source.

    A source may have a column ``payload``, the greatest of which wins a tie
    within it.
    """
    def ranked(number: int, rows: DataFrame) -> DataFrame:
        payload = F.col("payload") if "payload" in rows.columns else F.lit(None).cast("string")
        order = F.struct("created_at", F.lit(-number).alias("source"), payload.alias("payload"))
        return rows.select("id", order.alias("order"), F.struct(*[c for c in SESSION_FIELDS if c != "id"]).alias("session"))

    rows = ranked(0, sources[0])
    for number, source in enumerate(sources[1:], 1):
        rows = rows.union(ranked(number, source))
    return rows.groupBy("id").agg(F.max_by("session", "order").alias("session")).select("id", "session.*")


def update_warehouse(tables: dict[str, DataFrame], wh: Warehouse, run_ts: dt.datetime | str) -> DataFrame:
    """Bring playbacks from every source into one session table, and refresh what is stored about them.

    ``tables``: ``viewing_sessions``, the raw documents of
    ``session_landing``, the player events of ``playback_events``, ``movies``
    and ``users``.  Of each session id the version recorded last stays, over
    all sources and what the warehouse has already; running it again on the
    same input changes no session.  Documents that fail validation go to the
    table ``quarantine``.  Then the title statistics and the daily, genre and
    hourly rollups are stored anew.  Returns the session table.
    """
    landing = tables["session_landing"]
    documents = landing.select(F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("string").alias("source"), "payload").distinct()
    typed = landing_io.parse_landing(documents).where("reason is null")
    sources = [tables["viewing_sessions"], typed, finished_playbacks(tables["playback_events"], tables["movies"], tables["users"])]
    stored = wh.raw.read_or_none("viewing_sessions")
    sessions = merged_sessions(*sources, *([] if stored is None else [stored]))
    run_together({
        "viewing_sessions": lambda: wh.raw.replace("viewing_sessions", with_session_date(sessions), SESSIONS_LAYOUT),
        "quarantine": lambda: wh.raw.replace("quarantine", landing_io.quarantine_records(landing_io.parse_landing(landing))),
        "movies": lambda: wh.raw.replace("movies", tables["movies"], LAYOUTS["movies"]),
    })
    merged = wh.raw.read("viewing_sessions")
    run_together({
        "reports": lambda: refresh_analytics(wh, run_ts),
        "hourly_analytics": lambda: wh.curated.replace("hourly_analytics", rollups.hourly_rollup(merged, run_ts)),
    })
    return merged.select(*SESSION_FIELDS)


UPDATE_WAREHOUSE_SQL = f"""
WITH landed AS ({landing_io.DOC_TYPES_SQL}
  SELECT DISTINCT id, user_id, movie_id, start_time, end_time, watch_duration_minutes, completion_rate, device_type, quality,
         buffering_count, user_country, subscription_type, created_at, payload
  FROM checked WHERE reason IS NULL),
played AS ({SESSIONS_FROM_EVENTS_SQL}),
arrived AS (SELECT session_id AS id, max(received_at) AT TIME ZONE 'UTC' AS created_at FROM playback_events GROUP BY 1),
s AS (
  SELECT 1 AS source, {SESSION_COLUMNS_SQL}, NULL AS payload FROM viewing_sessions
  UNION ALL SELECT 2, * FROM landed
  UNION ALL SELECT 3, p.*, u.subscription_type, a.created_at, NULL FROM played p JOIN arrived a ON a.id = p.id LEFT JOIN users u ON u.id = p.user_id)
SELECT DISTINCT ON (id) * EXCLUDE (source, payload) FROM s ORDER BY id, created_at DESC NULLS LAST, source, payload DESC
"""


#: The column that names the account in each table with personal data.
ACCOUNT_COLUMNS = {"users": "id", "viewing_sessions": "user_id", "ratings": "user_id", "playback_events": "user_id", "session_landing": None}

ERASED = T.StructType([T.StructField("table_name", T.StringType()), *(T.StructField(c, T.LongType()) for c in ("rows_before", "rows_erased", "rows_left"))])


def erase_users(tables: dict[str, DataFrame], store: TableStore, user_ids: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Store every table with personal data without the rows of given accounts, and report what went.

    ``tables`` has those of ``ACCOUNT_COLUMNS``; raw playback documents belong
    to the account they name.  ``user_ids`` is a column of ids (or a short
    list), by default the accounts that are no longer active.  Ids must match
    exactly; rows without one stay, as do repeats.  Returns ``table_name``,
    ``rows_before``, ``rows_erased`` and ``rows_left``.

    New versions replace the stored tables.  The files of earlier versions
    remain until they are deleted from storage, which erasure needs as well.
    """
    spark = store.spark
    if user_ids is None:
        user_ids = tables["users"].where("is_active = false").select("id")
    elif not isinstance(user_ids, DataFrame):
        user_ids = spark.createDataFrame([(i,) for i in user_ids], "id string")
    erased = user_ids.toDF("_erased").distinct()

    def erase(name: str, column: str | None) -> tuple[int, int]:
        rows = tables[name]
        account = landing_io.document_user(F.col("payload")) if column is None else F.col(column)
        kept = rows.withColumn("_account", account).join(erased, F.col("_account") == F.col("_erased"), "left_anti").drop("_account")
        before = rows.count()
        store.replace(name, with_session_date(kept) if name == "viewing_sessions" else kept, LAYOUTS.get(name, PLAIN))
        return before, store.row_count(name)

    counts = run_together({name: (lambda n=name, c=column: erase(n, c)) for name, column in ACCOUNT_COLUMNS.items()})
    return spark.createDataFrame([(name, before, before - left, left) for name, (before, left) in counts.items()], ERASED)


ERASE_USERS_SQL = """
WITH gone AS (SELECT id FROM users WHERE NOT is_active),
rows AS (
  SELECT 'users' AS table_name, id AS account FROM users
  UNION ALL SELECT 'viewing_sessions', user_id FROM viewing_sessions
  UNION ALL SELECT 'ratings', user_id FROM ratings
  UNION ALL SELECT 'playback_events', user_id FROM playback_events
  UNION ALL SELECT 'session_landing', CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.user_id') END FROM session_landing),
counts AS (SELECT table_name, count(*) AS n, count(*) FILTER (WHERE account IN (SELECT id FROM gone)) AS erased FROM rows GROUP BY 1)
SELECT table_name, n AS rows_before, erased AS rows_erased, n - erased AS rows_left FROM counts
"""
