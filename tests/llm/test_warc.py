"""Archives: exact round trip, revisits, and frames that stand alone."""

import hashlib

import pytest
import zstandard

from vodlens.llm import warc


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 50_000)
    big = "<p>é\r\n\r\nWARC/1.1\r\n" * 200
    html = [None, "", "x", "x", big, big, big + ".", "long " * 100_000, *(f"<html><body><h1>Page {i}</h1>{'<br>' * i}</body></html>" for i in range(300))]
    rows = [(i, [None, "http://a/b c\n"][i % 2], h, "x") for i, h in enumerate(html)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    archives = warc.write_archives(df, f"file://{tmp_path}/out")
    last = {h: i for i, h in enumerate(html)}
    want = []
    for i, h in enumerate(html):
        payload = (h or "").encode()
        again = len(payload) >= 1000 and last[h] != i
        want.append((str(i), len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", str(last[h]) if again else None))
    got = warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(r.records for r in archives.collect()) == len(rows)

    data = next((tmp_path / "out").glob("*.zst")).read_bytes()
    size = int.from_bytes(data[4:8], "little")
    frame = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size])).decompressobj()
    assert frame.decompress(data[8 + size:]).startswith(b"WARC/1.1\r\nWARC-Type: ")
    assert frame.eof


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "u", "a"), (1, "u", "a")]])
def test_few_pages(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(df, f"{tmp_path}/out")).count() == len(rows)


@pytest.mark.parametrize("path, want", [
    ("s3a://bucket/a/b", "s3://bucket/a/b"), ("s3n://bucket/a", "s3://bucket/a"), ("s3://bucket/a", "s3://bucket/a"), ("gs://bucket/a", "gs://bucket/a"),
    ("wasbs://box@account.blob.core.windows.net/a", "abfss://box@account.dfs.core.windows.net/a"),
    ("wasb://box@account.blob.core.windows.net/a", "abfs://box@account.dfs.core.windows.net/a"),
    ("abfss://box@account.dfs.core.windows.net/a", "abfss://box@account.dfs.core.windows.net/a"),
    ("hdfs://host:8020/a", "hdfs://host:8020/a"), ("dbfs:/jobs/a", "/dbfs/jobs/a"), ("file:/tmp/a", "/tmp/a"), ("file:///tmp/a", "/tmp/a"), ("/tmp/a", "/tmp/a"),
])
def test_path_schemes(monkeypatch, path, want):
    class Store:
        from_uri = staticmethod(lambda uri: uri)

    monkeypatch.setattr(warc.fs, "FileSystem", Store)
    assert warc.open_store(path) == want


def test_dictionary_holds_record_headers(spark):
    rows = [(i, f"http://example.org/{i}", f"<p>{i * 7919} {'word ' * (i % 9)}</p>" * 5) for i in range(500)]
    found = warc.record_dictionary(spark.createDataFrame(rows, "page_id long, url string, html string"), "2026-01-01T00:00:00Z")
    assert b"WARC-Payload-Digest: sha1:" in found
