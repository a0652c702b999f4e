"""Viewer and playback reports on small rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from vodlens.operators import audience, playbacks
from vodlens.operators.audience import recommend_titles, title_rating_summary, weekly_retention
from vodlens.operators.experiments import experiment_lift, in_treatment
from vodlens.operators.playbacks import account_sharing, completion_curve, daily_peak_streams, sessions_from_events
from vodlens.plans import pipeline


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_latest_valid_rating_counts(spark):
    day = lambda n: at(f"2026-01-0{n}")
    rows = [("r1", "u1", "m1", 2, day(1)), ("r1", "u1", "m1", 2, day(1)), ("r2", "u1", "m1", 8, day(2)),
            ("r3", "u1", "m1", 11, day(3)), ("r4", "u2", "m1", 4, day(1)), ("r5", "u2", "m2", None, day(1)), ("r6", "u3", "m3", 7, day(1))]
    ratings = spark.createDataFrame([(*r, r[4]) for r in rows], "id string, user_id string, movie_id string, rating int, "
                                                               "rating_date timestamp, created_at timestamp")
    assert sorted(map(tuple, title_rating_summary(ratings).collect())) == [("m1", 2, 6.0, 2.0), ("m3", 1, 7.0, 0.0)]


def test_weeks_start_on_monday_and_gaps_have_no_row(spark):
    rows = [("u1", at("2026-01-04T23:59:59")), ("u1", at("2026-01-05T00:00:00")), ("u2", at("2026-01-01")), ("u2", at("2026-01-20")), (None, at("2025-01-01"))]
    got = weekly_retention(spark.createDataFrame(rows, "user_id string, start_time timestamp")).collect()
    monday = dt.date(2025, 12, 29)
    assert list(map(tuple, got)) == [(monday, 0, 2, 2, 1.0), (monday, 1, 2, 1, 0.5), (monday, 3, 2, 1, 0.5)]


def test_recommendations_leave_out_watched_and_unknown_titles(spark):
    seen = [("u1", "a"), ("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "b"), ("u2", "c"), ("u3", "a"), ("u3", "x"), (None, "c")]
    sessions = spark.createDataFrame(seen, "user_id string, movie_id string")
    movies = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    # a-b: 2 of 3 viewers, a-c: 1 of 3, b-c: 1 of 2.
    assert sorted(map(tuple, recommend_titles(sessions, movies).collect())) == [
        ("u1", "c", 833_333, 1), ("u3", "b", 666_666, 1), ("u3", "c", 333_333, 2)]
    assert list(map(tuple, recommend_titles(sessions, movies, 10, 1).collect())) == [("u3", "b", 666_666, 1)]


def test_accounts_that_watched_most_titles_are_not_paired_with_themselves(spark, monkeypatch):
    rng = random.Random(4)
    titles = [f"t{i:02d}" for i in range(90)]
    seen = [(f"u{i}", t) for i in range(40) for t in rng.sample(titles[:60], rng.randrange(1, 6))]
    seen += [(f"shared{i}", t) for i, n in enumerate((80, 70, 30)) for t in rng.sample(titles, n)]
    sessions = spark.createDataFrame(seen, "user_id string, movie_id string")
    movies = spark.createDataFrame([(t,) for t in titles], "id string")
    for neighbours in (1, 5, 20):
        monkeypatch.setattr(audience, "BUSY_TITLES", 1000)
        expected = sorted(map(tuple, recommend_titles(sessions, movies, 10, neighbours).collect()))
        monkeypatch.setattr(audience, "BUSY_TITLES", 20)
        assert sorted(map(tuple, recommend_titles(sessions, movies, 10, neighbours).collect())) == expected
    assert len(expected) > 300


def test_pairs_and_scores_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    seen = [(f"u{i}", f"t{(i * k) % 97:02d}") for i in range(1, 31) for k in range(1, 21)] + [("shared", f"t{i:02d}") for i in range(60)]
    seen += [(None, "t01"), ("u1", None), ("u1", "t01"), ("alone", "rare")]
    sessions = spark.createDataFrame(seen, "user_id string, movie_id string").coalesce(2)
    movies = spark.createDataFrame([(t,) for t in {t for _, t in seen if t}], "id string")
    tracker = spark.sparkContext.statusTracker()

    def run(group: str) -> tuple[list[tuple], int]:
        spark.sparkContext.setJobGroup(group, group)
        rows = sorted(map(tuple, recommend_titles(sessions, movies).collect()))
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
        return rows, max(s.numTasks for s in stages if s)

    monkeypatch.setattr(audience, "BUSY_TITLES", 50)
    expected, tasks = run("few tasks")
    monkeypatch.setattr(audience, "TASK_ROWS", 100)
    got, more = run("many tasks")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # 30 viewers with 20 titles each make more than 5,000 pairs.
    assert got == expected and len(got) > 200 and more > max(50, tasks)


def test_peak_counts_sessions_over_midnight_and_latest_versions(spark):
    rows = [
        ("s1", at("2026-01-01T23:00:00"), at("2026-01-02T01:00:00"), at("2026-01-03")),
        ("s2", at("2026-01-01T23:30:00"), at("2026-01-02T00:30:00"), at("2026-01-03")),
        ("s2", at("2026-01-01T23:30:00"), at("2026-01-02T00:30:00"), at("2026-01-03")),
        ("s3", at("2026-01-02T01:00:00"), at("2026-01-02T02:00:00"), at("2026-01-03")),  # begins as s1 ends
        ("s4", at("2026-01-01T10:00:00"), at("2026-01-01T23:59:00"), at("2026-01-03")),
        ("s4", at("2026-01-01T10:00:00"), at("2026-01-01T11:00:00"), at("2026-01-04")),  # corrected
        ("s5", at("2026-01-05T10:00:00"), None, at("2026-01-06")),
    ]
    got = daily_peak_streams(spark.createDataFrame(rows, "id string, start_time timestamp, end_time timestamp, created_at timestamp"))
    assert [(r.date, r.peak_streams) for r in got.collect()] == [("2026-01-01", 2), ("2026-01-02", 2)]
    times = got.selectExpr("cast(peak_time as string) as t").collect()
    assert [r.t for r in times] == ["2026-01-01 23:30:00", "2026-01-02 00:00:00"]


def test_finished_playbacks(spark):
    def event(session, minute, kind, position, movie="m1"):
        return session, at("2026-01-01T10:00:00") + dt.timedelta(minutes=minute), kind, "u1", movie, "Mobile", "HD", None, position, 0

    rows = [event("a", 5, "stop", 5), event("a", 0, "start", 0), event("a", 5, "stop", 5),
            event("b", 29, "heartbeat", 9, "mX"),    # silent for more than 30 minutes
            event("c", 30, "heartbeat", 9),          # exactly 30: still running
            event("d", 60, "start", 0)]
    events = spark.createDataFrame(rows, "session_id string, event_time timestamp, event_type string, user_id string, movie_id string, "
                                         "device_type string, quality string, user_country string, position_minutes int, buffering_count int")
    movies = spark.createDataFrame([("m1", 200)], "id string, duration_minutes int")
    got = sessions_from_events(events, movies).orderBy("id").collect()
    assert [(r.id, r.watch_duration_minutes, r.completion_rate) for r in got] == [("a", 5, 0.02), ("b", 9, None)]  # 0.025 is a tie


def test_lookup_needs_a_value():
    with pytest.raises(ValueError):
        pipeline.lookup_sessions(None)


def test_sharing_counts_overlaps_abroad_and_shared_time(spark):
    def session(name, user, start, end, country="USA", version=1):
        return name, user, at("2026-01-01T22:00:00") + dt.timedelta(minutes=start), end if end is None else at("2026-01-01T22:00:00") + dt.timedelta(minutes=end), country, at(f"2026-01-0{2 + version}")

    rows = [
        session("a", "u1", 0, 60), session("b", "u1", 60, 90),  # one begins as the other ends
        session("c", "u2", 0, 60), session("d", "u2", 30, 200, " usa "), session("e", "u2", 40, 50, "India"), session("f", "u2", 190, 210, None), session("g", "u2", 300, 400),
        session("c", "u2", 0, 60),
        session("h", "u3", 0, 60), session("i", "u3", 10, 60), session("i", "u3", 70, 80, version=2),  # corrected
        session("j", None, 0, 60), session("k", None, 0, 60), session("l", "u4", 0, 60), session("m", "u4", 5, None), session("n", "u4", 5, 5),
        session("o", "u5", 0, 60, "India"), session("p", "u5", 0, 60, "France"),
        session("q", "u6", 0, 9_000, "India"), session("r", "u6", 8_000, 8_001, "India"),
    ]
    got = account_sharing(spark.createDataFrame(rows, "id string, user_id string, start_time timestamp, end_time timestamp, user_country string, created_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [("u2", 3, 4, 3, 40.0), ("u5", 2, 2, 2, 60.0), ("u6", 2, 2, 0, 1.0)]


def test_only_sessions_that_overlap_another_are_looked_at_for_sharing(spark):
    rng = random.Random(7)
    rows = []
    for i in range(900):
        user, start = rng.choice(["shared", *(f"u{k}" for k in range(60))]), at("2026-01-01") + dt.timedelta(hours=rng.randrange(1000))
        rows.append((f"s{i}", user, start, start + dt.timedelta(hours=rng.choice([1, 1, 1, 2, 5, 30, 100])), rng.choice(["usa", "india", None])))
    overlap = lambda a, b: a[1] == b[1] and a[0] != b[0] and a[2] < b[3] and b[2] < a[3]
    expected = sorted(a[0] for a in rows if any(overlap(a, b) for b in rows))
    runs = spark.createDataFrame(rows, "id string, user_id string, start_time timestamp, end_time timestamp, country string")
    assert sorted(r.id for r in playbacks._overlapping(runs).collect()) == expected
    assert 200 < len(expected) < 800


def test_running_playbacks_count_as_at_risk_only(spark):
    def event(session, minute, kind, position, movie="m1"):
        return session, at("2026-01-01T10:00:00") + dt.timedelta(minutes=minute), kind, movie, position

    rows = [event("a", 0, "start", 0), event("a", 10, "stop", 10), event("a", 10, "stop", 10), event("b", 100, "stop", 20), event("c", 100, "heartbeat", 15),
            event("d", 69, "heartbeat", 20), event("e", 70, "heartbeat", 20), event("f", 100, "stop", 5, None), event("g", 100, "stop", None), event("h", 100, None, 9, "m2")]
    got = completion_curve(spark.createDataFrame(rows, "session_id string, event_time timestamp, event_type string, movie_id string, position_minutes int"))
    # Five playbacks of m1: one ends after 10 minutes, one runs on after 15 (c), two end after 20, one runs on then (e).
    rows = [(r.movie_id, r.minute, r.at_risk, r.ended, round(r.share_watching, 12)) for r in got.orderBy("minute").collect()]
    assert rows == [("m1", 10, 5, 1, 0.8), ("m1", 20, 3, 2, round(0.8 / 3, 12))]


def test_intervals_cover_a_planted_effect(spark):
    rng = random.Random(5)
    users = spark.createDataFrame([(f"u{i}",) for i in range(400)], "id string")
    covered = 0
    for n in range(8):
        treated = {r.id for r in users.where(in_treatment(f"test{n}", F.col("id"))).collect()}
        assert 150 < len(treated) < 250
        minutes = {f"u{i}": rng.randrange(50, 150) + 20 * (f"u{i}" in treated) for i in range(400)}
        rows = [(f"s{u}", u, at("2026-01-01"), m, 0.5, at("2026-01-02")) for u, m in minutes.items()]
        sessions = spark.createDataFrame(rows, "id string, user_id string, start_time timestamp, watch_duration_minutes int, completion_rate double, created_at timestamp")
        lift = {r.metric: r for r in experiment_lift(users, sessions, f"test{n}").collect()}
        row = lift["watch_minutes"]
        assert row.treatment_mean == pytest.approx(statistics.mean(minutes[u] for u in treated))
        assert lift["sessions"].difference == lift["completion"].ci_low == 0
        assert row.ci_low > 0
        covered += row.ci_low <= 20 <= row.ci_high
    assert covered >= 6


def test_lift_without_viewers_has_three_rows(spark):
    users = spark.createDataFrame([], "id string")
    sessions = spark.createDataFrame([], "id string, user_id string, start_time timestamp, watch_duration_minutes int, completion_rate double, created_at timestamp")
    assert [tuple(r) for r in experiment_lift(users, sessions, start="2026-01-01").collect()] == [
        (m, 0, 0, None, None, None, None, None) for m in ("sessions", "watch_minutes", "completion")]
