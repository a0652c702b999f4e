"""Typing and validation of raw playback documents."""

from __future__ import annotations

import datetime as dt
import json

from vodlens.sources.landing import ingest_records, parse_landing

BASE = {
    "id": "s-1", "user_id": "u-1", "movie_id": "m-1",
    "start_time": "2026-07-03T11:05:21.933126", "end_time": "2026-07-03T11:22:21Z",
    "watch_duration_minutes": 17, "completion_rate": 0.21, "device_type": "Desktop",
    "quality": "FHD", "buffering_count": 5, "user_country": "UK", "subscription_type": "Free",
    "created_at": "2026-07-03 11:32:55",
}


def doc(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Documents made up for the test, one per rule and a few valid variants.
CASES = [
    (doc(), None),
    (doc(id="s-2", watch_duration_minutes="17", completion_rate="0.5"), None),
    (doc(id="s-3", start_time="2026-07-03 05:39:51", end_time=None, created_at=...), None),
    (doc(id="s-4", start_time="2026-07-03T08:54:52+00:00", buffering_count=None, extra="x" * 500), None),
    (doc(id="s-5", completion_rate=-0.5), None),
    ('{"id": "s-6", "user_id": "u-1"', "not_json"),
    ("[1, 2]", "not_json"),
    ("", "not_json"),
    (doc(id=""), "missing_field"),
    (doc(user_id=...), "missing_field"),
    (doc(movie_id=7), "missing_field"),
    (doc(device_type=None), "missing_field"),
    (doc(completion_rate=None), "missing_field"),
    (doc(start_time="2026-02-30T10:00:00"), "bad_time"),
    (doc(start_time="0000-00-00T00:00:00"), "bad_time"),
    (doc(start_time="n/a"), "bad_time"),
    (doc(created_at="yesterday"), "bad_time"),
    (doc(watch_duration_minutes="17.5"), "bad_number"),
    (doc(watch_duration_minutes=17.5), "bad_number"),
    (doc(completion_rate="0,45"), "bad_number"),
    (doc(completion_rate="high"), "bad_number"),
    (doc(buffering_count="two"), "bad_number"),
]


def landing(spark, payloads):
    t = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(t, "player-web", p) for p in payloads],
                                 "received_at timestamp, source string, payload string")


def test_each_document_gets_its_first_failing_rule(spark):
    parsed = parse_landing(landing(spark, [p for p, _ in CASES]))
    got = {r["payload"]: r["reason"] for r in parsed.collect()}
    for payload, reason in CASES:
        assert got[payload] == reason, payload


def test_valid_documents_are_typed_and_counted_once(spark):
    payloads = [p for p, r in CASES if r is None]
    sessions, quarantine = ingest_records(landing(spark, payloads + payloads[:2]))
    rows = {r["id"]: r for r in sessions.collect()}
    assert sorted(rows) == ["s-1", "s-2", "s-3", "s-4", "s-5"]
    assert rows["s-2"]["watch_duration_minutes"] == 17 and rows["s-2"]["completion_rate"] == 0.5
    assert rows["s-3"]["start_time"] == dt.datetime(2026, 7, 3, 5, 39, 51)
    assert rows["s-3"]["end_time"] is None and rows["s-3"]["created_at"] is None
    assert rows["s-4"]["start_time"] == dt.datetime(2026, 7, 3, 8, 54, 52)
    assert rows["s-5"]["completion_rate"] == -0.5
    assert quarantine.count() == 0


def test_quarantine_keeps_every_copy(spark):
    bad = [p for p, r in CASES if r is not None]
    _, quarantine = ingest_records(landing(spark, bad + bad))
    assert quarantine.count() == 2 * len(bad)


def test_only_whole_json_documents_pass(spark):
    # Made-up payloads: a valid document, and the same with something that JSON does not allow.
    good = ('{"id": "1", "user_id": "2", "movie_id": "3", "device_type": "Mobile", "start_time": "2026-09-01T10:00:00Z", '
            '"watch_duration_minutes": 5, "completion_rate": 0.5}')
    bad = [good.replace('"', "'"), good + " garbage", good + good, good + "," + good, good.replace("0.5", "NaN")]
    rows = [(dt.datetime(2026, 9, 2), "x", p) for p in [good, *bad]]
    df = parse_landing(spark.createDataFrame(rows, "received_at timestamp, source string, payload string"))
    assert [r.reason for r in df.collect()] == [None] + ["not_json"] * len(bad)
