"""Every job with an SQL statement of its result gives the same rows as DuckDB.

The reports run on the sf0.01 tables and on the small odd tables (nulls,
repeated rows, repeated keys, case and space variants); the stored-table and
streaming jobs run on sf0.01.
"""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from vodlens.operators import audience, experiments, governance, joins, playbacks, rankings, reports, rollups
from vodlens.plans import jobs, pipeline, sql, upkeep
from vodlens.sources import landing
from vodlens.streaming import monitors

# (job, its result as DuckDB SQL, whether row order is part of the result)
REPORTS = [
    (jobs.dashboard_metrics, reports.DASHBOARD_METRICS_SQL, True),
    (jobs.top_movies, reports.TOP_MOVIES_SQL, True),
    (jobs.genre_analytics, reports.GENRE_ANALYTICS_SQL, True),
    (jobs.device_analytics, reports.DEVICE_ANALYTICS_SQL, True),
    (jobs.geographic_analytics, reports.GEOGRAPHIC_ANALYTICS_SQL, True),
    (jobs.hourly_trends, reports.HOURLY_TRENDS_SQL, True),
    (jobs.daily_trends, reports.DAILY_TRENDS_SQL, True),
    (jobs.subscription_analytics, reports.SUBSCRIPTION_ANALYTICS_SQL, False),
    (jobs.movie_stats, reports.MOVIE_STATS_SQL, False),
    (jobs.content_performance, reports.CONTENT_PERFORMANCE_SQL, True),
    (jobs.device_viewing_patterns, reports.DEVICE_VIEWING_PATTERNS_SQL, True),
    (jobs.hourly_stats, reports.HOURLY_STATS_SQL, True),
    (jobs.quality_monitoring, reports.QUALITY_MONITORING_SQL, True),
    (jobs.geo_distribution, reports.GEO_DISTRIBUTION_SQL, True),
    (jobs.daily_device_breakdown, reports.DAILY_DEVICE_BREAKDOWN_SQL, False),
    (jobs.genre_share, reports.GENRE_SHARE_SQL, True),
    (jobs.orphan_sessions, reports.ORPHAN_SESSIONS_SQL, False),
    (jobs.enrich_sessions, joins.ENRICH_SESSIONS_SQL, False),
    (jobs.user_activity_metrics, reports.USER_ACTIVITY_METRICS_SQL, False),
    (jobs.peak_hours, rankings.PEAK_HOURS_SQL, True),
    (jobs.rank_movies_by_device, rankings.RANK_MOVIES_BY_DEVICE_SQL, False),
    (jobs.rank_movies_by_genre, rankings.RANK_MOVIES_BY_GENRE_SQL, False),
    (jobs.rank_sessions_by_device, rankings.RANK_SESSIONS_BY_DEVICE_SQL, False),
    (jobs.top_sessions_by_device, rankings.TOP_SESSIONS_BY_DEVICE_SQL, False),
    (jobs.mask_user_columns, governance.MASK_USER_COLUMNS_SQL, False),
    (jobs.role_view_users, governance.ROLE_VIEW_USERS_SQL, False),
    (jobs.sql_over_views, sql.HOURLY_POPULARITY_SQL, True),
    (jobs.current_sessions, governance.CURRENT_SESSIONS_SQL, False),
    (jobs.live_session_analytics, monitors.LIVE_SESSION_ANALYTICS_SQL, True),
    (jobs.title_rating_summary, audience.TITLE_RATING_SUMMARY_SQL, False),
    (jobs.weekly_retention, audience.WEEKLY_RETENTION_SQL, True),
    (jobs.recommend_titles, audience.RECOMMEND_TITLES_SQL, False),
    (jobs.daily_peak_streams, playbacks.DAILY_PEAK_STREAMS_SQL, True),
    (jobs.sessions_from_events, playbacks.SESSIONS_FROM_EVENTS_SQL, False),
    (jobs.account_sharing, playbacks.ACCOUNT_SHARING_SQL, False),
    (jobs.completion_curve, playbacks.COMPLETION_CURVE_SQL, False),
    (jobs.experiment_lift, experiments.EXPERIMENT_LIFT_SQL, False),
]

STORED = [
    (jobs.erase_users, upkeep.ERASE_USERS_SQL, False),
    (jobs.update_warehouse, upkeep.UPDATE_WAREHOUSE_SQL, False),
    (jobs.validate_movies, governance.VALIDATE_MOVIES_SQL, False),
    (jobs.validate_users, governance.VALIDATE_USERS_SQL, False),
    (jobs.validate_sessions, governance.VALIDATE_SESSIONS_SQL, False),
    (jobs.daily_rollup, rollups.DAILY_ROLLUP_SQL, True),
    (jobs.genre_rollup, rollups.GENRE_ROLLUP_SQL, True),
    (jobs.hourly_rollup, rollups.HOURLY_ROLLUP_SQL, True),
    (jobs.update_movie_stats, rollups.UPDATE_MOVIE_STATS_SQL, False),
    (jobs.layout_sessions_by_date, pipeline.LAYOUT_SESSIONS_BY_DATE_SQL, False),
    (jobs.layout_ratings, pipeline.LAYOUT_RATINGS_SQL, False),
    (jobs.layout_dimensions, pipeline.LAYOUT_DIMENSIONS_SQL, False),
    (jobs.load_base_tables, pipeline.LOAD_BASE_TABLES_SQL, False),
    (jobs.refresh_analytics, pipeline.REFRESH_ANALYTICS_SQL, False),
    (jobs.elt_full_run, pipeline.ELT_FULL_RUN_SQL, False),
    (jobs.genre_analytics_cached, reports.GENRE_ANALYTICS_SQL, True),
    (jobs.daily_trends_cached, reports.DAILY_TRENDS_SQL, True),
    (jobs.hourly_trends_cached, reports.HOURLY_TRENDS_SQL, True),
    (jobs.lookup_sessions, pipeline.LOOKUP_SESSIONS_SQL, False),
    (jobs.ingest_session_records, landing.INGEST_SESSION_RECORDS_SQL, False),
    (jobs.quarantine_session_records, landing.QUARANTINE_SESSION_RECORDS_SQL, False),
    (jobs.append_sessions, pipeline.APPEND_SESSIONS_SQL, False),
    (jobs.daily_rollup_incremental, pipeline.DAILY_ROLLUP_INCREMENTAL_SQL, True),
    (jobs.stream_quality_monitoring, reports.QUALITY_MONITORING_SQL, True),
    (jobs.stream_geo_distribution, reports.GEO_DISTRIBUTION_SQL, True),
    (jobs.stream_windowed_metrics, monitors.WINDOWED_METRICS_SQL, False),
    (jobs.stream_ingest_sessions, landing.INGEST_SESSION_RECORDS_SQL, False),
]


@pytest.mark.parametrize("job,sql_text,ordered", REPORTS, ids=[j.__name__ for j, _, _ in REPORTS])
def test_report_matches_sql(spark, sf001, job, sql_text, ordered):
    assert_same(job(spark, sf001), sf001, sql_text, ordered)


@pytest.mark.parametrize("job,sql_text,ordered", REPORTS, ids=[j.__name__ for j, _, _ in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql_text, ordered):
    assert_same(job(spark, odd), odd, sql_text, ordered)


@pytest.mark.parametrize("job,sql_text,ordered", STORED, ids=[j.__name__ for j, _, _ in STORED])
def test_stored_job_matches_sql(spark, sf001, job, sql_text, ordered):
    assert_same(job(spark, sf001), sf001, sql_text, ordered)


@pytest.mark.parametrize(
    "job,sql_text",
    [(jobs.ingest_session_records, landing.INGEST_SESSION_RECORDS_SQL),
     (jobs.quarantine_session_records, landing.QUARANTINE_SESSION_RECORDS_SQL)],
    ids=["ingest", "quarantine"],
)
def test_landing_matches_sql_on_odd_rows(spark, odd, job, sql_text):
    assert_same(job(spark, odd), odd, sql_text)


@pytest.mark.parametrize("job,sql_text,ordered", STORED, ids=[j.__name__ for j, _, _ in STORED])
def test_stored_job_matches_sql_on_odd_rows(spark, odd, job, sql_text, ordered):
    assert_same(job(spark, odd), odd, sql_text, ordered)
