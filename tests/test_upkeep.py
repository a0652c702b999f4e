"""Warehouse updates and account erasure, run twice."""

from __future__ import annotations

from tests.test_streaming import _rows
from vodlens.plans import jobs, upkeep
from vodlens.plans.pipeline import Warehouse
from vodlens.session import configure, job_dir
from vodlens.sources.raw import read_raw
from vodlens.sources.store import TableStore


def test_second_update_changes_no_session(spark, odd):
    configure(spark)
    tables = {n: read_raw(spark, odd, n) for n in ("viewing_sessions", "session_landing", "playback_events", "movies", "users")}
    wh = Warehouse.at(spark, job_dir(spark, "test-update"), new=True)
    first = _rows(upkeep.update_warehouse(tables, wh, jobs.RUN_TS))
    assert _rows(upkeep.update_warehouse(tables, wh, jobs.RUN_TS)) == first
    assert wh.raw.has_rows("quarantine")
    views = wh.curated.read("daily_analytics").agg({"total_views": "sum"}).first()[0]
    assert views == wh.curated.read("hourly_analytics").agg({"view_count": "sum"}).first()[0] == len(first)


def test_second_erasure_finds_nothing(spark, odd):
    configure(spark)
    tables = {n: read_raw(spark, odd, n) for n in upkeep.ACCOUNT_COLUMNS}
    store = TableStore(spark, job_dir(spark, "test-erase"), new=True)
    ids = [r.user_id for r in tables["viewing_sessions"].where("user_id is not null").select("user_id").distinct().limit(3).collect()]
    first = {r.table_name: r for r in upkeep.erase_users(tables, store, ids).collect()}
    assert first["viewing_sessions"].rows_erased > 0
    kept = tables["viewing_sessions"].where(~tables["viewing_sessions"].user_id.isin(ids) | tables["viewing_sessions"].user_id.isNull())
    assert _rows(store.read("viewing_sessions").select(*kept.columns)) == _rows(kept)
    again = upkeep.erase_users({n: store.read(n) for n in upkeep.ACCOUNT_COLUMNS}, store, ids).collect()
    assert all(r.rows_erased == 0 and r.rows_left == first[r.table_name].rows_left for r in again)


def test_erasing_nobody(spark, odd):
    configure(spark)
    tables = {n: read_raw(spark, odd, n) for n in upkeep.ACCOUNT_COLUMNS}
    report = upkeep.erase_users(tables, TableStore(spark, job_dir(spark, "test-nobody"), new=True), []).collect()
    assert len(report) == 5 and all(r.rows_erased == 0 and r.rows_before == r.rows_left for r in report)
