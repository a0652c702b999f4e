"""Physical plans have the shape the library promises."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

from vodlens.operators import joins, rankings, reports
from vodlens.plans import pipeline
from vodlens.session import configure
from vodlens.sources.raw import read_raw
from vodlens.sources.store import TableStore


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tables(spark, folder):
    configure(spark)
    return {n: read_raw(spark, folder, n) for n in ("movies", "users", "viewing_sessions")}


def test_reports_run_without_python_evaluation(spark, sf001):
    t = tables(spark, sf001)
    for df in (reports.top_movies(t["viewing_sessions"], t["movies"]),
               reports.genre_analytics(t["viewing_sessions"], t["movies"]),
               reports.dashboard_metrics(t["users"], t["movies"], t["viewing_sessions"]),
               rankings.top_sessions_by_device(t["viewing_sessions"])):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_is_fused_and_catalog_is_broadcast(spark, sf001):
    t = tables(spark, sf001)
    text = plan(reports.top_movies(t["viewing_sessions"], t["movies"]))
    assert "TakeOrderedAndProject" in text
    assert "Broadcast" in plan(reports.genre_analytics(t["viewing_sessions"], t["movies"]))


def test_scan_reads_only_needed_columns(spark, sf001):
    t = tables(spark, sf001)
    text = plan(reports.device_analytics(t["viewing_sessions"]))
    read_schema = text.split("ReadSchema: ")[1].splitlines()[0]
    assert "device_type" in read_schema and "completion_rate" in read_schema
    assert "user_id" not in read_schema and "movie_id" not in read_schema


def test_session_date_filter_prunes_partitions(spark, sf001):
    t = tables(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="layout-"))
    stored = pipeline.layout_sessions_by_date(t["viewing_sessions"], store)
    one_day = stored.where("session_date = DATE '2026-08-01'")
    files = plan(one_day)
    assert "PartitionFilters: [isnotnull(session_date" in files
    assert one_day.count() == t["viewing_sessions"].where("to_date(start_time) = DATE '2026-08-01'").count()
    assert re.search(r"PartitionFilters: \[.*\(session_date#\d+ = 2026-08-01\)\]", files)


def test_top_sessions_limits_rows_before_the_shuffle(spark, sf001):
    t = tables(spark, sf001)
    assert "WindowGroupLimit" in plan(rankings.top_sessions_by_device(t["viewing_sessions"]))


def test_incremental_merge_reads_only_touched_dates(spark, sf001):
    import datetime as dt

    from vodlens.operators import rollups

    t = tables(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-"), new=True)
    stored = pipeline.layout_sessions_by_date(t["viewing_sessions"], store)
    batch = t["viewing_sessions"].where("to_date(start_time) = DATE '2026-08-01'")
    run = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    merged = rollups.merge_daily_rollup(rollups.daily_rollup(stored, run), stored, batch, run)
    assert re.search(r"PartitionFilters: \[.*\(session_date#\d+ = 2026-08-01\)\]", plan(merged))


def test_no_report_job_evaluates_python(spark, sf001):
    from tests.test_oracles import REPORTS

    for job, _, _ in REPORTS:
        text = plan(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_enriching_sessions_starts_no_job(spark, sf001):
    t = tables(spark, sf001)
    spark.sparkContext.setJobGroup("enrich", "only a plan")
    try:
        text = plan(joins.enrich_sessions(t["viewing_sessions"], t["movies"], t["users"]))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("enrich")
        assert text.count("BroadcastHashJoin") >= 2
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
