"""Stored tables on plain Parquet, replaced and appended without deleting data.

A :class:`TableStore` is a folder of named tables.  Every write goes to a new
folder of its own (a *version* for a full replacement, a *part* for an
append) and becomes visible only when a one-row commit record is written
next to it under ``_log/<table>/``.  Readers take the latest replacement plus
the parts appended after it.  This gives the jobs what Parquet alone lacks:

* a replacement is atomic for readers, and a job may read a table's current
  version while it writes the next one (no read-while-overwrite failure);
* a write that stops part way leaves an uncommitted folder that no reader
  sees; a rerun writes a fresh version and the store reports the stray one;
* an append carries a batch id, which names its commit record, so only one
  of several writers of the same batch can commit it;
* nothing is ever deleted: old versions stay readable until an operator
  removes them with the storage system's own tools.

The log holds one small record per commit, so reading it costs a listing of
a few files, independent of the data size.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("partition_by", T.StringType()),
    T.StructField("at", T.StringType()),
])

# The partition column that tells the parts of a stored table apart.
PART = "store_part"

# Upper bound of rows per written file, so no writer task emits one huge file.
MAX_RECORDS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Layout:
    """How a table is laid out in storage.

    ``cluster_by`` range-partitions the rows before the write, so files hold
    narrow key ranges and a hot key spreads over many writer tasks (it
    costs a sampling pass over the input); ``rebalance_by`` instead
    hash-distributes on those columns in one pass and lets adaptive
    execution split any partition that grows too large, which suits the
    largest tables;
    ``sort_by`` orders rows inside each file (both take column names, with
    a ``" DESC"`` suffix for descending order); ``partition_by`` makes one
    folder per value (for partition pruning); ``bloom`` lists columns that get
    Parquet bloom filters for point lookups.
    """

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    rebalance_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bloom: Sequence[str] = ()
    max_records_per_file: int = MAX_RECORDS_PER_FILE


PLAIN = Layout()


class AlreadyWritten(ValueError):
    """The folder to write exists."""


def _order(spec: str) -> Column:
    name, _, direction = spec.partition(" ")
    return F.col(name).desc() if direction.strip().upper() == "DESC" else F.col(name).asc()


@contextmanager
def _only_new(path: str) -> Iterator[None]:
    """Turn Spark's error about an existing folder into :class:`AlreadyWritten`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        raise AlreadyWritten(f"refusing to write {path}: it exists") from error


def write_parquet(df: DataFrame, path: str, layout: Layout = PLAIN) -> int:
    """Write ``df`` to the new folder ``path`` in ``layout``; returns the rows written.

    Raises ``ValueError`` if ``path`` exists, as every folder does that the
    job reads from: it never replaces or deletes existing files.  The row
    count is observed while the rows are written, so no second pass over the
    output is needed.
    """
    out = df
    if layout.cluster_by:
        # The input partition id ends the range key: rows equal in every
        # cluster key (a hot key or repeated copies) from different input
        # splits may then go to different writer tasks.
        keys = [_order(c) for c in layout.cluster_by] + [F.col("_split")]
        out = out.withColumn("_split", F.spark_partition_id()).repartitionByRange(*keys).drop("_split")
    elif layout.rebalance_by:
        out = out.hint("rebalance", *layout.rebalance_by)
    if layout.sort_by:
        out = out.sortWithinPartitions(*[_order(c) for c in layout.sort_by])
    # Observed in the writing stage itself: the sampling job of the range
    # partitioning reads the input too and must not be counted.
    seen = Observation("written")
    out = out.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("errorifexists").option("maxRecordsPerFile", layout.max_records_per_file)
    for c in layout.bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    with _only_new(path):
        writer.parquet(path)
    return int(seen.get["rows"])


def _new_version() -> str:
    # Sorts by the start of the write; the random tail separates concurrent writers.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """A folder of versioned tables (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """A store at ``root``; ``new=True`` for a folder this job just named.

        A new store starts with an empty log instead of reading one that
        cannot exist yet.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit records already read, per table; our own commits are added
        # as we make them.  Call refresh() to see other writers' commits.
        self._logs: dict[str, list[dict]] = {}
        self._loaded: dict[str, list[dict]] | None = {} if new else None
        # Jobs may write several tables of one store from concurrent threads.
        self._lock = threading.RLock()

    def refresh(self) -> None:
        """Forget cached commit records, to see commits made by other jobs."""
        with self._lock:
            self._logs.clear()
            self._loaded = None

    # -- log ---------------------------------------------------------------

    def _log_dir(self, name: str) -> str:
        return f"{self.root}/_log/{name}"

    def log(self, name: str) -> list[dict]:
        """The commit records of ``name`` in commit order (small: one per write)."""
        with self._lock:
            if self._loaded is None:
                self._loaded = self._read_logs()
                for table, records in self._loaded.items():
                    self._logs.setdefault(table, records)
            return list(self._logs.setdefault(name, []))

    def _read_logs(self) -> dict[str, list[dict]]:
        """Every table's commit records, in one read of the log folder."""
        try:
            df = (
                self.spark.read.schema(LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/_log")
            )
            records = [r.asDict() for r in df.collect()]
        except AnalysisException:
            return {}
        out: dict[str, list[dict]] = {}
        for r in sorted(records, key=lambda r: r["at"]):
            out.setdefault(r["table"], []).append(r)
        return out

    def _record(self, name: str, version: str, kind: str, path: str, rows: int | None = None,
                batch: str | None = None, schema: str | None = None,
                partition_by: Sequence[str] = ()) -> None:
        rec = (name, version, kind, path, rows, batch, schema, ",".join(partition_by),
               _dt.datetime.now(_dt.timezone.utc).isoformat())
        # One row built from literals in a single partition: no Python-side
        # rows to ship, one task, one small file.
        record = self.spark.range(0, 1, 1, 1).select(*[
            F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(rec, LOG_SCHEMA.fields)
        ])
        entry = f"batch-{hashlib.sha256(batch.encode()).hexdigest()}" if kind == "append" else f"{version}-{kind}"
        path = f"{self._log_dir(name)}/{entry}"
        with _only_new(path):
            record.write.mode("errorifexists").json(path)
        with self._lock:
            records = self.log(name) + [dict(zip(LOG_SCHEMA.fieldNames(), rec))]
            self._logs[name] = sorted(records, key=lambda r: r["at"])

    # -- state -------------------------------------------------------------

    def _live(self, name: str) -> list[dict]:
        """The committed records that make up the current table."""
        live: list[dict] = []
        for r in self.log(name):
            if r["kind"] == "replace":
                live = [r]
            elif r["kind"] == "append" and live:
                live.append(r)
        return live

    def exists(self, name: str) -> bool:
        return bool(self._live(name))

    def row_count(self, name: str) -> int:
        """Rows of the current table, from the commit records (0 if absent)."""
        return sum(r["rows"] or 0 for r in self._live(name))

    def has_rows(self, name: str) -> bool:
        return self.row_count(name) > 0

    def batches(self, name: str) -> set[str]:
        """Batch ids ever committed to ``name`` (appends and merges)."""
        return {r["batch"] for r in self.log(name) if r["batch"] and r["kind"] != "begin"}

    def incomplete(self, name: str) -> list[str]:
        """Folders whose write began but never committed (stopped jobs)."""
        records = self.log(name)
        started = {r["version"]: r["path"] for r in records if r["kind"] == "begin"}
        done = {r["version"] for r in records if r["kind"] != "begin"}
        return [p for v, p in sorted(started.items()) if v not in done]

    def read(self, name: str) -> DataFrame:
        """The current table; raises ``LookupError`` if it was never written."""
        live = self._live(name)
        if not live:
            raise LookupError(f"table {name!r} has no committed version in {self.root}")
        schema = T.StructType.fromJson(json.loads(live[0]["schema"]))
        # The parts are folders of one outer partition column, so one scan reads them all.
        reader = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(PART, T.StringType())]))
        return reader.option("basePath", f"{self.root}/{name}").parquet(*[r["path"] for r in live]).select(*schema.fieldNames())

    def read_or_none(self, name: str) -> DataFrame | None:
        try:
            return self.read(name)
        except LookupError:
            return None

    # -- writes ------------------------------------------------------------

    def _write(self, name: str, df: DataFrame, layout: Layout, kind: str, batch: str | None) -> str:
        version = _new_version()
        path = f"{self.root}/{name}/{PART}={kind}-{version}"
        self._record(name, version, "begin", path, batch=batch)
        rows = write_parquet(df, path, layout)
        self._record(name, version, kind, path, rows=rows, batch=batch,
                     schema=df.schema.json(), partition_by=layout.partition_by)
        return path

    def replace(self, name: str, df: DataFrame, layout: Layout = PLAIN, batch: str | None = None) -> DataFrame:
        """Make ``df`` the whole content of ``name``; returns the stored table.

        ``batch`` records which input batch this version folds in (for
        merges that must not apply a batch twice).
        """
        self._write(name, df, layout, "replace", batch)
        return self.read(name)

    def append(self, name: str, df: DataFrame, batch: str, layout: Layout = PLAIN) -> bool:
        """Append ``df`` as batch ``batch`` once; False if it was applied before.

        The target must exist (write it first with :meth:`replace`), and the
        appended rows must have the table's schema.
        """
        self.refresh()  # another job may have applied the batch
        if not self._live(name):
            raise LookupError(f"table {name!r} does not exist in {self.root}")
        if batch in self.batches(name):
            return False
        try:
            self._write(name, df, layout, "append", batch)
        except AlreadyWritten:  # another job committed it meanwhile; our rows stay unread
            self.refresh()
            return False
        return True


def batch_fingerprint(df: DataFrame) -> str:
    """A content id for a batch: row count and order-free sums of two row hashes.

    Computed by one distributed aggregate; the same rows in any order or
    partitioning give the same id.  The sums are taken as 38-digit decimals,
    which cannot overflow for any realistic batch.
    """
    cols = [F.col(c) for c in df.columns]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("a"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("b"),
    ).first()
    return f"{row['n']}-{row['a'] or 0}-{row['b'] or 0}"
