"""Streams equal the batch reports across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from tests.oracle import _key, _norm
from vodlens.operators import reports
from vodlens.sources.raw import read_raw
from vodlens.streaming import monitors


def _rows(df):
    return sorted([tuple(_norm(x) for x in r) for r in df.collect()], key=_key)


def _split(spark, sessions, folder, parts):
    """Write ``sessions`` as ``parts`` files, in order, into ``folder``."""
    numbered = sessions.withColumn("_part", F.pmod(F.xxhash64("id", "created_at"), F.lit(parts)))
    for p in range(parts):
        numbered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p:03d}")


def test_ingest_stream_counts_each_document_once_across_restarts(spark, odd):
    from vodlens.sources.landing import ingest_records

    landing = read_raw(spark, odd, "session_landing")
    src = tempfile.mkdtemp(prefix="landing-src-")
    work = tempfile.mkdtemp(prefix="landing-work-")
    for p in range(3):
        landing.where(F.pmod(F.xxhash64("received_at"), F.lit(3)) == p).coalesce(1).write.parquet(
            f"{src}/part-{p}"
        )
    for _ in range(2):
        stream = monitors.read_landing_stream(spark, src + "/*", max_files_per_trigger=1)
        for q in monitors.stream_ingest_sessions(stream, f"{work}/s", f"{work}/q", f"{work}/ckpt"):
            q.awaitTermination()
    sessions, quarantine = ingest_records(landing)
    assert _rows(spark.read.parquet(f"{work}/s")) == _rows(sessions)
    assert _rows(spark.read.parquet(f"{work}/q")) == _rows(quarantine)


def test_windowed_metrics_emit_closed_windows_once(spark, odd):
    sessions = read_raw(spark, odd, "viewing_sessions")
    src = tempfile.mkdtemp(prefix="window-src-")
    work = tempfile.mkdtemp(prefix="window-work-")
    sessions.orderBy("start_time").coalesce(1).write.parquet(f"{src}/a")
    for _ in range(2):
        stream = monitors.read_session_stream(spark, f"{src}/*")
        monitors.stream_windowed_metrics(stream, f"{work}/out", f"{work}/ckpt").awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == out.select("window_start", "device_type").distinct().count()
    limit = sessions.agg(F.max("start_time")).first()[0]
    batch = (
        sessions.groupBy(F.window("start_time", "1 hour").alias("w"), "device_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("w.end") <= F.lit(limit) - F.expr("INTERVAL 4 HOURS"))
    )
    assert out.count() == batch.count()


def test_running_playbacks_equal_a_replay_after_restart(spark, sf001):
    events = read_raw(spark, sf001, "playback_events")
    src, work = tempfile.mkdtemp(prefix="events-src-"), tempfile.mkdtemp(prefix="events-work-")
    hours = [r.h for r in events.select(F.date_trunc("hour", "received_at").alias("h")).distinct().orderBy("h").collect()]
    for first in range(0, len(hours), 8):  # in order of arrival, so some come late
        part = events.where(F.date_trunc("hour", "received_at").isin(hours[first:first + 8]))
        part.coalesce(1).write.parquet(f"{src}/part-{first:02d}")
        stream = monitors.read_event_stream(spark, f"{src}/*", max_files_per_trigger=1)
        monitors.stream_playbacks(stream, f"{work}/changes", f"{work}/checkpoint").awaitTermination()
        live = monitors.live_session_analytics(spark.read.parquet(f"{work}/changes").drop("batch"))
        duck = duckdb.connect().execute("SET TimeZone='UTC'")
        duck.execute(f"CREATE VIEW playback_events AS SELECT * FROM read_parquet('{src}/*/*.parquet')")
        assert _rows(live) == sorted([tuple(_norm(x) for x in r) for r in duck.sql(monitors.LIVE_SESSION_ANALYTICS_SQL).fetchall()], key=_key)


def test_a_playback_closes_after_silence_and_opens_again(spark):
    def t(hour, minute=0):
        return dt.datetime(2024, 1, 1, hour, minute, tzinfo=dt.timezone.utc)

    # Made-up events, one file per micro-batch.
    batches = [
        [("a", t(1), "start", 0), ("b", t(1), "start", 0)],
        [("a", t(1, 10), "heartbeat", 10), ("a", t(1, 5), "heartbeat", 5), ("b", t(1, 12), "stop", 12)],
        [("c", t(9), "start", 0)],  # moves the watermark past the others' silence
        [("c", t(9, 10), "heartbeat", 10)],
        [("a", t(9, 20), "heartbeat", 20)],
    ]
    src, work = tempfile.mkdtemp(prefix="silence-src-"), tempfile.mkdtemp(prefix="silence-work-")
    for i, rows in enumerate(batches):
        events = spark.createDataFrame(rows, "session_id string, event_time timestamp, event_type string, position_minutes int")
        events.coalesce(1).write.parquet(f"{src}/{i}")
    query = monitors.stream_playbacks(monitors.read_event_stream(spark, f"{src}/*", max_files_per_trigger=1), f"{work}/changes", f"{work}/checkpoint")
    query.awaitTermination()
    changes = spark.read.parquet(f"{work}/changes").drop("batch")
    assert changes.where("session_id = 'a'").count() == 3  # the event of 1:05 came after that of 1:10
    (live,) = monitors.live_session_analytics(changes).collect()
    assert (live.live_sessions, live.live_viewers, live.avg_minutes, live.stalls) == (2, 0, 15.0, 0)
    assert min(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress[3:]) < 3
