"""The document parser agrees with its DuckDB statement on tricky payloads."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import duckdb

from tests.oracle import _key, _norm
from vodlens.sources.landing import (
    INGEST_SESSION_RECORDS_SQL, QUARANTINE_SESSION_RECORDS_SQL, ingest_records,
)

BASE = {
    "id": "s", "user_id": "u-1", "movie_id": "m-1", "start_time": "2026-07-03T11:05:21",
    "watch_duration_minutes": 17, "completion_rate": 0.21, "device_type": "Desktop",
}

# Made-up field values to try, one payload each.
VARIANTS = {
    "start_time": ["2026-07-03 11:05:21.5", "2026-07-03T11:05:21Z", "2026-07-03T11:05:21+00:00",
                   "2026-07-03T11:05", "2026-07-03", "2026-13-01T00:00:00", "2026-02-29T00:00:00",
                   "2024-02-29T00:00:00", "2026-07-03T25:00:00", "2026-07-03T11:05:21+01:00",
                   "2026-07-03t11:05:21", "2026-07-03T11:05:21 ", 20260703, None],
    "end_time": ["2026-07-03T12:00:00.123456Z", "soon", None, 5],
    "created_at": ["2026-07-03 12:00:00", "2026-07-03T12:00:00.1234567", ""],
    "watch_duration_minutes": ["17", "017", "-17", -17, 17.0, "17.0", 1e2, "1e2", " 17", True, None,
                               [17], {"a": 1}, 3000000000],
    "completion_rate": ["0.5", ".5", "5.", "+0.5", "-0.5", "1e-1", "NaN", "Infinity", "0,5", "", None,
                        True, 2, "2"],
    "buffering_count": [0, "3", "3.5", 3.5, None, "x"],
    "id": ["", " ", 5, None],
    "user_id": ["", 7, None],
    "movie_id": [["m"], None],
    "device_type": [5, "", None, "smart tv "],
    "quality": [None, 4, "4K"],
    "user_country": ["Côte d'Ivoire", None],
}


def payloads() -> list[str]:
    out = [json.dumps(BASE)]
    n = 0
    for field, values in VARIANTS.items():
        for value in values:
            n += 1
            doc = dict(BASE, id=f"s{n}")
            doc[field] = value
            out.append(json.dumps(doc))
        if field in BASE:
            n += 1
            missing = dict(BASE, id=f"s{n}")
            missing.pop(field)
            out.append(json.dumps(missing))
    out += ["{}", "[]", "null", '"text"', '{"id": "s-trunc", "user_id": "u', "", "not json at all"]
    return out


def test_parser_matches_sql(spark):
    folder = tempfile.mkdtemp(prefix="landing-sql-")
    t = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)
    rows = [(t, "player-test", p) for p in payloads()]
    rows += rows[:5]  # exact redeliveries
    landing = spark.createDataFrame(rows, "received_at timestamp, source string, payload string")
    landing.coalesce(1).write.parquet(f"{folder}/session_landing.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW session_landing AS SELECT * FROM read_parquet('{folder}/session_landing.parquet')")
    sessions, quarantine = ingest_records(spark.read.parquet(f"{folder}/session_landing.parquet"))
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert sessions.count() >= 10 and reasons == {"not_json", "missing_field", "bad_time", "bad_number"}
    for df, sql in ((sessions, INGEST_SESSION_RECORDS_SQL), (quarantine, QUARANTINE_SESSION_RECORDS_SQL)):
        got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
        want = sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)
        assert got == want, (set(got) ^ set(want))
