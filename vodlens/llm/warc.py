"""Write pages as dictionary-compressed WARC archives, and read them back.

An archive (``.warc.zst``) starts with a skippable Zstandard frame that holds
a dictionary built from a sample of the records.  Every record is a frame of its
own, compressed with that dictionary, so short records compress well and any
one can be read alone.

Of records with equal payloads of some size, one is a ``response`` and the
others ``revisit`` it, holding headers only.  Tasks write archives straight to
shared storage, under names that no other attempt uses; only the archives of
attempts that succeeded are listed, so a lost executor leaves no trace in the
result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlens.session import ensure_checkpoint_dir, job_dir

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
#: A new archive begins after this many bytes of payload.
ARCHIVE_BYTES = 1 << 30
DICTIONARY_BYTES = 112 << 10
#: Records the dictionary is built from, about, and the characters used of each page.
SAMPLE_PAGES, SAMPLE_BYTES = 2000, 8 << 10
#: A skippable frame with this mark holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The storage of a path as Spark spells it, and the path within.

    Arrow knows the same stores by other names: ``s3`` for ``s3a`` and
    ``s3n``, ``abfs`` for ``wasb``, and DBFS as the folder ``/dbfs``.
    """
    path = re.sub(r"^s3[an]://", "s3://", path)
    path = re.sub(r"^wasb(s?)://([^/@]+)@([^/.]+)\.blob\.", r"abfs\1://\2@\3.dfs.", path)
    path = re.sub(r"^dbfs:/+", "/dbfs/", path)
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def record_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary for the records of ``pages``; of few or tiny ones, simply their bytes."""
    share = F.lit(min(1.0, SAMPLE_PAGES / max(1, pages.count())))
    sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) < share * (1 << 40)).select(
        F.col("page_id").cast("string").alias("page_id"), "url", F.left("html", F.lit(SAMPLE_BYTES)).alias("html"),
        F.sha1("html").alias("digest"), F.lit(None).alias("refers_to"))
    records = [_record(r.asDict(), date) for r in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(records)[:DICTIONARY_BYTES]


def _record(page: dict, date: str) -> bytes:
    payload = page["html"].encode()
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if page["refers_to"] is not None else http + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if page['refers_to'] is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}"]
    if page["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` of each row under ``folder``; returns ``archive`` paths and ``records``.

    Of equal large payloads, the one with the largest ``page_id`` is the
    response.  A null ``html`` is an empty page; other columns are ignored.
    Rows alike in both ``page_id`` and payload are all responses, and no rows
    give no archives.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = record_dictionary(pages, date)
    content = F.sha2("html", 256)
    copies = (
        pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy(content.alias("content"))
        .agg(F.count("*").alias("n"), F.max("page_id").alias("first")).where("n > 1").drop("n")
    )
    records = pages.withColumn("content", content).join(copies, "content", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html", F.sha1("html").alias("digest"),
        F.when(F.col("first") != F.col("page_id"), F.col("first").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).compress
        out, name, records, size = None, "", 0, 0
        for batch in batches:
            for some in range(0, len(batch), 100):
                for page in batch.slice(some, 100).to_pylist():
                    if out is None:
                        name, records, size = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                        out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
                    out.write(compress(_record(page, date)))
                    records, size = records + 1, size + len(page["html"])
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        yield pa.record_batch({"archive": [name], "records": [records]})
                        out = None
        if out is not None:
            out.close()
            yield pa.record_batch({"archive": [name], "records": [records]})

    written = records.mapInArrow(write, "archive string, records long").checkpoint()
    return written.withColumn("archive", F.concat(F.lit(f"{folder}/"), "archive"))


def _read_archive(file: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and body of each record."""
    mark, size = (int.from_bytes(file.read(4), "little") for _ in range(2))
    if mark != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    dictionary = file.read(size)
    options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    with zstandard.ZstdDecompressor(**options).stream_reader(file, read_across_frames=True) as plain:
        buffer = b""

        def take(n: int) -> bytes:
            nonlocal buffer
            parts, have = [buffer], len(buffer)
            while have < n and (more := plain.read(max(1 << 16, n - have))):
                parts.append(more)
                have += len(more)
            joined = b"".join(parts)
            buffer = joined[n:]
            return joined[:n]

        def headers(text: bytes) -> dict[str, str]:
            return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])

        while start := take(1 << 12):
            while b"\r\n\r\n" not in start:
                start += take(1 << 12)
            head, _, rest = start.partition(b"\r\n\r\n")
            buffer = rest + buffer
            warc = headers(head)
            http, _, body = take(int(warc["Content-Length"])).partition(b"\r\n\r\n")
            take(4)
            yield warc, headers(http), body


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all ``archive`` paths.

    Returns ``page_id`` and ``refers_to`` (as text), ``record_type``, ``url``,
    and ``payload_bytes`` and ``payload_digest`` (SHA-1, hexadecimal) of the
    full payload: measured on a response's own, as noted in a revisit.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda name: name and name[len("<urn:page:"):-1]
        for batch in batches:
            for path in batch["archive"].to_pylist():
                store, name = open_store(path)
                rows = []
                with store.open_input_stream(name, compression=None) as file:
                    for warc, http, body in _read_archive(file):
                        full = warc["WARC-Type"] == "response"
                        noted = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append({
                            "page_id": page(warc["WARC-Record-ID"]), "record_type": warc["WARC-Type"], "url": warc["WARC-Target-URI"],
                            "payload_bytes": len(body) if full else int(http["Content-Length"]),
                            "payload_digest": hashlib.sha1(body).hexdigest() if full else noted, "refers_to": page(warc.get("WARC-Refers-To"))})
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {c: pa.string() for c in ("page_id", "record_type", "url", "payload_digest", "refers_to")} | {"payload_bytes": pa.int64()}
    schema = pa.schema(kinds)
    return archives.select("archive").mapInArrow(
        read, "page_id string, record_type string, url string, payload_digest string, refers_to string, payload_bytes long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared job folder, and report every record as read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    kind = pages.schema["page_id"].dataType
    found = read_archives(write_archives(pages, job_dir(spark, "archives")))
    return found.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast(kind).alias("refers_to"))
