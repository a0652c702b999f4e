"""Record ingestion types documents as the table; JSON lines round-trip exactly."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.oracle import _key, _norm
from vodlens.sources.raw import ingest_records, read_raw


def test_dicts_with_iso_text_are_typed(spark):
    # Made-up catalog records for the test.
    records = [
        {"id": "m1", "title": "Alpha", "genre": "Drama", "sub_genres": ["Drama", "War"],
         "duration_minutes": 100, "release_date": "2020-02-29", "created_at": "2026-01-01T10:00:00.5Z",
         "unknown": "dropped"},
        {"id": "m2", "title": None, "release_date": "2021-02-30", "created_at": "2026-01-01 10:00:00"},
    ]
    rows = {r["id"]: r for r in ingest_records(spark, records, "movies").collect()}
    assert rows["m1"]["release_date"] == dt.date(2020, 2, 29)
    assert rows["m1"]["created_at"] == dt.datetime(2026, 1, 1, 10, 0, 0, 500000)
    assert rows["m1"]["sub_genres"] == ["Drama", "War"]
    assert rows["m2"]["release_date"] is None and rows["m2"]["title"] is None
    assert rows["m2"]["created_at"] == dt.datetime(2026, 1, 1, 10, 0, 0)


def test_json_lines_round_trip(spark, odd):
    sessions = read_raw(spark, odd, "viewing_sessions")
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    text = sessions.select(*[
        F.date_format(c, iso).alias(c) if c in ("start_time", "end_time", "created_at") else F.col(c)
        for c in sessions.columns
    ])
    folder = tempfile.mkdtemp(prefix="records-") + "/json"
    text.write.json(folder)
    back = ingest_records(spark, folder, "viewing_sessions")
    norm = lambda df: sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    assert norm(back) == norm(sessions)
