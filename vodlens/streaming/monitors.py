"""Playback monitors and document ingestion on Structured Streaming.

Sources are file streams read with an explicit schema, in file order.  Every
query keeps a checkpoint in the cluster's shared folder, so a stopped query
resumes where it left off and no input row is lost or counted twice.

Sinks:

* complete-mode monitors replace a :class:`~vodlens.sources.store.TableStore`
  table with the full current result after each micro-batch
  (``foreachBatch``; a replayed micro-batch writes the same rows again);
* append-mode outputs (closed event-time windows, typed sessions,
  quarantined documents) use Spark's Parquet file sink, whose own commit log
  makes each micro-batch land exactly once; readers see committed files only.

State stays small: the monitors hold one row per (quality, device) or
country, and one per half hour of the latest playbacks; the windowed metric drops a window's state once the watermark
passes it; the ingest de-duplication keeps one 32-byte digest per distinct
document (use the RocksDB state store provider for large volumes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vodlens.functions.measures import mean
from vodlens.schemas import PLAYBACK_EVENTS, SESSION_LANDING, VIEWING_SESSIONS
from vodlens.sources import landing
from vodlens.sources.store import MAX_RECORDS_PER_FILE, TableStore

# Event-time settings of the windowed metric.  A session row is written when
# playback ends, up to three hours after it starts, so the allowed lateness
# must exceed that.
WINDOW = "1 hour"
LATENESS = "4 hours"

# Events arrive up to two hours late; a playback silent for longer than
# SILENCE_MINUTES is over.
EVENT_LATENESS, SILENCE_MINUTES = "3 hours", 30

# Files of one micro-batch, so a backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, schema, pattern: str | None = None,
                max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """A file stream over the Parquet files under ``path`` (a folder or glob).

    ``pattern`` optionally filters file names; ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_session_stream(spark: SparkSession, path: str, pattern: str | None = None,
                        max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Session rows arriving as Parquet files under ``path``."""
    return read_stream(spark, path, VIEWING_SESSIONS, pattern, max_files_per_trigger)


def read_event_stream(spark: SparkSession, path: str, pattern: str | None = None,
                      max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Playback events arriving as Parquet files under ``path``."""
    return read_stream(spark, path, PLAYBACK_EVENTS, pattern, max_files_per_trigger)


def read_landing_stream(spark: SparkSession, path: str, pattern: str | None = None,
                        max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Landing documents arriving as Parquet files under ``path``."""
    return read_stream(spark, path, SESSION_LANDING, pattern, max_files_per_trigger)


# --------------------------------------------------------------------------
# Transforms


def quality_monitoring_stream(sessions: DataFrame) -> DataFrame:
    """Running playback health per (quality, device): the batch report's columns."""
    return sessions.groupBy("quality", "device_type").agg(
        F.count(F.lit(1)).alias("session_count"),
        mean("buffering_count", integral=True).alias("avg_buffering"),
        mean("completion_rate").alias("avg_completion"),
    )


def geo_distribution_stream(sessions: DataFrame) -> DataFrame:
    """Running views and mean completion per session country."""
    return sessions.groupBy("user_country").agg(
        F.count(F.lit(1)).alias("total_views"),
        mean("completion_rate").alias("avg_engagement"),
    )


def windowed_metrics_stream(sessions: DataFrame, window: str = WINDOW, lateness: str = LATENESS,
                            keys: tuple[str, ...] = ("device_type",)) -> DataFrame:
    """Sessions and mean completion per event-time window and ``keys`` (device type).

    Tumbling windows of ``start_time`` aligned to the epoch (so hourly
    windows align to UTC hours).  With the watermark ``lateness`` behind the
    largest start time seen, each window is emitted once, in append mode,
    when it can no longer change; rows later than that are dropped.
    """
    return (
        sessions.withWatermark("start_time", lateness)
        .groupBy(F.window("start_time", window).alias("w"), *keys)
        .agg(
            F.count(F.lit(1)).alias("session_count"),
            mean("completion_rate").alias("avg_completion"),
        )
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            *keys, "session_count", "avg_completion",
        )
    )


#: What the latest event of a playback tells about it.
STATUS = ("event_type", "user_id", "movie_id", "device_type", "position_minutes", "buffering_count")


def follow_playbacks(events: DataFrame, silence_minutes: int = SILENCE_MINUTES, lateness: str = EVENT_LATENESS) -> DataFrame:
    """The latest event of every playback in each stretch of ``silence_minutes``, whenever it changes.

    Events may arrive in whatever order.  A stretch leaves the state once no
    event of it can come any more, so a playback is gone soon after it falls
    silent.  A later event of the same playback opens it again.  Columns:
    ``session_id``, ``event_time`` and those of ``STATUS``.
    """
    stretch = F.window("event_time", f"{silence_minutes} minutes")
    latest = F.max_by(F.struct("at", *STATUS), "at").alias("latest")
    followed = events.withWatermark("event_time", lateness).withColumn("at", F.col("event_time")).groupBy("session_id", stretch).agg(latest)
    return followed.select("session_id", F.col("latest.at").alias("event_time"), *(f"latest.{c}" for c in STATUS))


def live_session_analytics(changes: DataFrame, silence_minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Playbacks under way at the time of the newest event, per device type.

    ``changes`` has latest events of playbacks, as :func:`follow_playbacks`
    gives them.  A playback is under way if its last event is no ``stop`` and
    at most ``silence_minutes`` old.  Columns: ``as_of``, ``device_type``,
    ``live_sessions``, ``live_viewers`` (distinct users), ``avg_minutes``
    played so far and ``stalls`` so far.
    """
    now = changes.agg(F.max("event_time")).scalar()
    # Older events cannot belong to a playback under way, unless a newer one tells of it.
    recent = changes.where(F.col("event_time") >= now - F.make_dt_interval(mins=F.lit(silence_minutes)))
    last = recent.groupBy("session_id").agg(F.max_by(F.struct(*[c for c in changes.columns if c != "session_id"]), "event_time").alias("last")).select("last.*")
    return (
        last.where(~F.col("event_type").eqNullSafe("stop")).groupBy("device_type")
        .agg(
            F.count(F.lit(1)).alias("live_sessions"),
            F.count_distinct("user_id").alias("live_viewers"),
            mean("position_minutes", integral=True).alias("avg_minutes"),
            F.coalesce(F.sum("buffering_count"), F.lit(0)).alias("stalls"),
        )
        .select(now.alias("as_of"), "*")
        .orderBy(F.desc("live_sessions"), F.asc("device_type"))
    )


LIVE_SESSION_ANALYTICS_SQL = """
WITH now AS (SELECT max(event_time) AS as_of FROM playback_events),
last AS (SELECT DISTINCT ON (session_id) * FROM playback_events ORDER BY session_id, event_time DESC)
SELECT as_of AT TIME ZONE 'UTC' AS as_of, device_type, count(*) AS live_sessions, count(DISTINCT user_id) AS live_viewers,
       avg(position_minutes) AS avg_minutes, CAST(coalesce(sum(buffering_count), 0) AS BIGINT) AS stalls
FROM last, now WHERE event_type IS DISTINCT FROM 'stop' AND event_time >= as_of - INTERVAL 30 MINUTE
GROUP BY as_of, device_type ORDER BY live_sessions DESC, device_type ASC NULLS FIRST
"""


# --------------------------------------------------------------------------
# Sinks


def _epoch(epoch_id: int) -> str:
    return f"epoch-{epoch_id}"


def publish_complete(result: DataFrame, store: TableStore, name: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Run ``result`` in complete mode, replacing table ``name`` after each batch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        store.replace(name, batch, batch=_epoch(epoch_id))

    return _start(result.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


def publish_append(result: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Run ``result`` in append mode into the Parquet folder ``path``, exactly once."""
    writer = (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    )
    return _start(writer, checkpoint, trigger)


def publish_changes(result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run ``result`` in update mode; each batch has a folder of its own in ``path``, which a repeated batch writes anew."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={epoch_id}")

    return _start(result.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --------------------------------------------------------------------------
# Jobs


def stream_quality_monitoring(sessions: DataFrame, store: TableStore, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep ``quality_monitoring`` in ``store`` current as session rows arrive."""
    return publish_complete(quality_monitoring_stream(sessions), store, "quality_monitoring",
                            checkpoint, trigger)


def stream_geo_distribution(sessions: DataFrame, store: TableStore, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep ``geo_distribution`` in ``store`` current as session rows arrive."""
    return publish_complete(geo_distribution_stream(sessions), store, "geo_distribution",
                            checkpoint, trigger)


def stream_windowed_metrics(sessions: DataFrame, path: str, checkpoint: str,
                            trigger: dict | None = None, window: str = WINDOW,
                            lateness: str = LATENESS,
                            keys: tuple[str, ...] = ("device_type",)) -> StreamingQuery:
    """Append each closed (window, keys) row to the Parquet folder ``path`` once."""
    return publish_append(windowed_metrics_stream(sessions, window, lateness, keys), path,
                          checkpoint, trigger)


def stream_playbacks(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest event of every playback in ``path`` as events arrive; see :func:`live_session_analytics`."""
    # State lives on disk, without megabytes reserved ahead for every partition.
    spark = events.sparkSession
    settings = {STATE_STORE: ROCKSDB, "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return publish_changes(follow_playbacks(events), path, checkpoint, trigger)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stream_ingest_sessions(documents: DataFrame, sessions_path: str, quarantine_path: str,
                           checkpoint: str, trigger: dict | None = None
                           ) -> tuple[StreamingQuery, StreamingQuery]:
    """Type and validate landing documents continuously.

    Two queries share the parse: valid documents, de-duplicated on a SHA-256
    digest of the payload text across all batches, go to ``sessions_path``;
    invalid ones, every copy kept, go to ``quarantine_path`` with their
    reason.  Both resume from their checkpoints under ``checkpoint``.
    """
    parsed = landing.parse_landing(documents)
    valid = (
        parsed.where(F.col("reason").isNull())
        .withColumn("_digest", F.sha2(F.col("payload"), 256))
        .dropDuplicates(["_digest"])
        .select(*VIEWING_SESSIONS.fieldNames())
    )
    # One digest per document is kept for good, so that state lives on disk.
    spark = documents.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        q1 = publish_append(valid, sessions_path, f"{checkpoint}/sessions", trigger)
    finally:
        spark.conf.set(STATE_STORE, before)
    q2 = publish_append(landing.quarantine_records(parsed), quarantine_path,
                        f"{checkpoint}/quarantine", trigger)
    return q1, q2


# The windowed metric in DuckDB SQL, after all input is processed
# in one run: every hour window that ends at or before the watermark (the
# largest start time less the lateness) with all of its rows.
WINDOWED_METRICS_SQL = """
WITH w AS (
  SELECT time_bucket(INTERVAL 1 HOUR, start_time AT TIME ZONE 'UTC') AS window_start, device_type,
         count(*) AS session_count,
         CAST(sum(CAST(round(completion_rate * 1000000.0) AS BIGINT)) AS DOUBLE) / 1000000.0
           / nullif(count(completion_rate), 0) AS avg_completion
  FROM viewing_sessions GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, device_type, session_count, avg_completion
FROM w
WHERE window_start + INTERVAL 1 HOUR
      <= (SELECT max(start_time AT TIME ZONE 'UTC') - INTERVAL 4 HOUR FROM viewing_sessions)
"""
