"""Relations that must hold between reports, and stability under repartitioning."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from vodlens.operators import rankings, reports
from vodlens.plans import pipeline
from vodlens.session import configure
from vodlens.sources.raw import read_raw

RUN = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _tables(spark, folder):
    configure(spark)
    return {n: read_raw(spark, folder, n) for n in pipeline.BASE_TABLES}


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_counts_add_up_to_total_views(spark, odd):
    t = _tables(spark, odd)
    s, m = t["viewing_sessions"], t["movies"]
    total = s.count()
    assert _sum(reports.device_analytics(s), "session_count") == total
    assert _sum(reports.hourly_trends(s), "view_count") == total
    assert _sum(reports.daily_trends(s, 90), "total_views") == total
    assert _sum(reports.daily_device_breakdown(s), "session_count") == total
    assert _sum(reports.quality_monitoring(s), "session_count") == total
    orphans = reports.orphan_sessions(s, m, t["users"]).where("kind = 'movie'").first()["orphan_sessions"]
    assert _sum(reports.genre_analytics(s, m), "total_views") == total - orphans
    assert abs(_sum(reports.genre_share(s, m), "share_pct") - 100.0) < 0.01 * 20


def test_repartitioned_input_gives_the_same_reports(spark, odd):
    t = _tables(spark, odd)
    s, m = t["viewing_sessions"], t["movies"]
    shuffled = s.repartition(13, "id")
    for fn in (reports.device_analytics, reports.hourly_trends, reports.geo_distribution,
               reports.device_viewing_patterns):
        assert fn(s).collect() == fn(shuffled).collect()
    assert reports.top_movies(s, m).collect() == reports.top_movies(shuffled, m).collect()
    assert sorted(rankings.rank_sessions_by_device(s).select("id", "rank").collect()) == sorted(
        rankings.rank_sessions_by_device(shuffled).select("id", "rank").collect()
    )


def test_stored_and_live_reports_agree_after_refresh_and_rerun(spark, odd):
    t = _tables(spark, odd)
    wh = pipeline.Warehouse.at(spark, tempfile.mkdtemp(prefix="wh-"), new=True)
    first = sorted(pipeline.elt_full_run(t, wh, RUN).collect())
    second = sorted(pipeline.elt_full_run(t, wh, RUN).collect())
    assert first == second
    live = reports.genre_analytics(t["viewing_sessions"], t["movies"]).collect()
    assert pipeline.genre_analytics_cached(wh, t["viewing_sessions"], t["movies"]).collect() == live
    assert pipeline.daily_trends_cached(wh, t["viewing_sessions"], 30).collect() == reports.daily_trends(
        t["viewing_sessions"], 30
    ).collect()


def test_cached_reads_fall_back_to_live_without_a_rollup(spark, odd):
    t = _tables(spark, odd)
    wh = pipeline.Warehouse.at(spark, tempfile.mkdtemp(prefix="wh-empty-"), new=True)
    live = reports.genre_analytics(t["viewing_sessions"], t["movies"]).collect()
    assert pipeline.genre_analytics_cached(wh, t["viewing_sessions"], t["movies"]).collect() == live
    wh.curated.replace("daily_analytics", reports.daily_trends(t["viewing_sessions"], 5).limit(0))
    assert pipeline.daily_trends_cached(wh, t["viewing_sessions"], 5).collect() == reports.daily_trends(
        t["viewing_sessions"], 5
    ).collect()


def test_incremental_merge_equals_a_full_rebuild(spark, odd):
    from vodlens.operators import rollups
    from vodlens.sources.landing import ingest_records

    t = _tables(spark, odd)
    wh = pipeline.Warehouse.at(spark, tempfile.mkdtemp(prefix="wh-inc-"), new=True)
    sessions = t["viewing_sessions"]
    pipeline.layout_sessions_by_date(sessions, wh.raw)
    wh.curated.replace("daily_analytics", rollups.daily_rollup(sessions, RUN))
    batch, _ = ingest_records(read_raw(spark, odd, "session_landing"))
    merged = pipeline.daily_rollup_incremental(wh, batch, RUN)
    again = pipeline.daily_rollup_incremental(wh, batch, RUN)
    full = rollups.daily_rollup(sessions.unionByName(batch), RUN)
    assert merged.collect() == full.collect() == again.collect()


def test_load_guards_each_table_and_a_second_run_loads_nothing(spark, odd):
    t = _tables(spark, odd)
    wh = pipeline.Warehouse.at(spark, tempfile.mkdtemp(prefix="wh-load-"), new=True)
    # an earlier partial load stored only the users
    wh.raw.replace("users", t["users"])
    first = {r["table_name"]: (r["row_count"], r["loaded"]) for r in pipeline.load_base_tables(t, wh).collect()}
    assert first["users"] == (t["users"].count(), False)
    assert all(first[n][1] for n in ("movies", "viewing_sessions", "ratings"))
    second = {r["table_name"]: (r["row_count"], r["loaded"]) for r in pipeline.load_base_tables(t, wh).collect()}
    assert second == {n: (c, False) for n, (c, _) in first.items()}
    assert second["viewing_sessions"][0] == t["viewing_sessions"].count()
