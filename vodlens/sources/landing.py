"""Typing and validating raw playback documents.

Players send one JSON object per session to a landing table
(``received_at``, ``source``, ``payload``).  :func:`parse_landing` parses each
payload with an explicit schema and decides, row by row, whether it is a
valid session and, if not, the first rule it breaks:

``not_json``       the payload is not a JSON object (or is truncated);
``missing_field``  a required field is absent or null, or one of ``id``,
                   ``user_id``, ``movie_id`` (or ``device_type``) is not a
                   string, or a key is empty;
``bad_time``       ``start_time`` is not an ISO-8601 instant, or
                   ``end_time``/``created_at`` is present and not one;
``bad_number``     ``watch_duration_minutes`` is not a whole number or
                   digit-only text, ``completion_rate`` is not a number or
                   numeric text, or ``buffering_count`` is present and not a
                   whole number.

Valid documents become session rows typed as the stored session table, one
row per distinct payload text, so redelivered documents count once.  The
whole path is built-in expressions plus one aggregate for the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vodlens.functions import jsonvalues as jv
from vodlens.schemas import VIEWING_SESSIONS

_V = T.VariantType()
CORRUPT = "_corrupt_record"

# The document fields, kept as VARIANT so each value's JSON type is known.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f.name, _V, True) for f in VIEWING_SESSIONS.fields]
    + [T.StructField(CORRUPT, T.StringType(), True)]
)

KEYS = ("id", "user_id", "movie_id")
REQUIRED = KEYS + ("device_type", "start_time", "watch_duration_minutes", "completion_rate")
REASONS = ("not_json", "missing_field", "bad_time", "bad_number")


#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _one_value(payload: Column) -> Column:
    """The text is one JSON value and nothing more: the parser itself stops after the first."""
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", STRICT)
    named = F.from_json(F.concat(F.lit('{"d":'), payload, F.lit("}")), "map<string,string>", STRICT)
    return F.coalesce((F.size(listed) == 1) & (F.size(named) == 1), F.lit(False))


def document_user(payload: Column) -> Column:
    """The account that a document names: the text ``user_id`` of a JSON object; null if there is none."""
    doc = F.from_json(payload, f"user_id variant, {CORRUPT} string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **STRICT})
    whole = payload.rlike(r"^\s*\{") & doc[CORRUPT].isNull() & _one_value(payload)
    return F.when(whole & jv.is_string(doc["user_id"]), jv.as_text(doc["user_id"]))


def parse_landing(landing: DataFrame) -> DataFrame:
    """Landing rows with the typed session columns and a ``reason``.

    ``reason`` is null for a valid document.  The typed columns are null
    where a value is absent or invalid.  The work is split in stages (parse;
    JSON type and text of each field; typed values; reason) so every
    intermediate value is computed once per row.
    """
    doc = F.from_json(
        F.col("payload"), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **STRICT}
    )
    parsed = landing.select("received_at", "source", "payload", doc.alias("_doc"))
    names = VIEWING_SESSIONS.fieldNames()

    # Stage 1: each field's JSON type ('VOID' for null, null when absent) and text.
    described = parsed.select(
        "received_at", "source", "payload",
        (F.col("_doc").isNull() | F.col(f"_doc.{CORRUPT}").isNotNull() | ~_one_value(F.col("payload"))).alias("_not_json"),
        *[F.col(f"_doc.{n}").alias(f"_v_{n}") for n in names],
        *[jv.json_type(F.col(f"_doc.{n}")).alias(f"_t_{n}") for n in names],
    )

    def value(n: str):
        return F.col(f"_v_{n}")

    def kind(n: str):
        return F.col(f"_t_{n}")

    # Stage 2: typed values.
    texts = ("id", "user_id", "movie_id", "device_type", "quality", "user_country", "subscription_type")
    typed = {n: jv.as_text(value(n)) for n in texts}
    typed.update({n: jv.instant(value(n), kind(n)) for n in ("start_time", "end_time", "created_at")})
    typed.update({n: jv.whole_number(value(n), kind(n)) for n in ("watch_duration_minutes", "buffering_count")})
    typed["completion_rate"] = jv.number(value("completion_rate"), kind("completion_rate"))
    staged = described.select(
        "received_at", "source", "payload", "_not_json",
        *[kind(n) for n in names],
        *[typed[f.name].cast(f.dataType).alias(f.name) for f in VIEWING_SESSIONS.fields],
    )

    # Stage 3: the first rule each document breaks.
    def present(n: str):
        return kind(n).isNotNull() & (kind(n) != F.lit("VOID"))

    def is_text(n: str):
        return F.coalesce(kind(n) == F.lit("STRING"), F.lit(False))

    missing = F.lit(False)
    for n in REQUIRED:
        missing = missing | ~present(n)
    for n in KEYS:
        missing = missing | ~is_text(n) | (F.col(n) == F.lit(""))
    missing = missing | ~is_text("device_type")

    def optional_bad(n: str):
        return present(n) & F.col(n).isNull()

    bad_time = F.col("start_time").isNull() | optional_bad("end_time") | optional_bad("created_at")
    bad_number = (
        F.col("watch_duration_minutes").isNull()
        | F.col("completion_rate").isNull()
        | optional_bad("buffering_count")
    )
    reason = (
        F.when(F.col("_not_json"), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_number, F.lit("bad_number"))
    )
    return staged.select("received_at", "source", "payload", *names, reason.alias("reason"))


def session_records(landing: DataFrame) -> DataFrame:
    """Valid documents as session rows, one per distinct payload text.

    Payloads are de-duplicated before they are parsed: the shuffle carries
    only the payload text (repeats dropped map-side first), and each distinct
    document is parsed once.  The typed columns follow from the payload
    alone, so this equals parsing every row and keeping one per payload.
    """
    distinct = landing.select("payload").dropDuplicates(["payload"])
    docs = distinct.select(
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("string").alias("source"), "payload"
    )
    parsed = parse_landing(docs)
    return parsed.where(F.col("reason").isNull()).select(*VIEWING_SESSIONS.fieldNames())


def quarantine_records(parsed: DataFrame) -> DataFrame:
    """Every landing row that is not a valid session, repeats kept, with its reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "received_at", "source", "payload", "reason"
    )


def ingest_records(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(sessions, quarantine)`` from raw landing rows; see the module docstring."""
    return session_records(landing), quarantine_records(parse_landing(landing))


# The typed sessions and the quarantine in DuckDB SQL, as a check of the parse.
DOC_TYPES_SQL = """
WITH docs AS (
  SELECT received_at, source, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN CAST(payload AS JSON) END AS j
  FROM session_landing
), fields AS (
  SELECT received_at, source, payload, j,
         json_type(j, '$.id') AS t_id, j->>'$.id' AS id,
         json_type(j, '$.user_id') AS t_user, j->>'$.user_id' AS user_id,
         json_type(j, '$.movie_id') AS t_movie, j->>'$.movie_id' AS movie_id,
         json_type(j, '$.device_type') AS t_device, j->>'$.device_type' AS device_type,
         j->>'$.quality' AS quality, j->>'$.user_country' AS user_country,
         j->>'$.subscription_type' AS subscription_type,
         json_type(j, '$.start_time') AS t_start, j->>'$.start_time' AS start_text,
         json_type(j, '$.end_time') AS t_end, j->>'$.end_time' AS end_text,
         json_type(j, '$.created_at') AS t_created, j->>'$.created_at' AS created_text,
         json_type(j, '$.watch_duration_minutes') AS t_minutes, j->>'$.watch_duration_minutes' AS minutes_text,
         json_type(j, '$.completion_rate') AS t_rate, j->>'$.completion_rate' AS rate_text,
         json_type(j, '$.buffering_count') AS t_buffer, j->>'$.buffering_count' AS buffer_text
  FROM docs
), typed AS (
  SELECT *,
    CASE WHEN t_start = 'VARCHAR' AND regexp_full_match(start_text,
           '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|\\+00:00)?')
         THEN TRY_CAST(regexp_replace(start_text, '(Z|\\+00:00)$', '') AS TIMESTAMP) END AS start_time,
    CASE WHEN t_end = 'VARCHAR' AND regexp_full_match(end_text,
           '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|\\+00:00)?')
         THEN TRY_CAST(regexp_replace(end_text, '(Z|\\+00:00)$', '') AS TIMESTAMP) END AS end_time,
    CASE WHEN t_created = 'VARCHAR' AND regexp_full_match(created_text,
           '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|\\+00:00)?')
         THEN TRY_CAST(regexp_replace(created_text, '(Z|\\+00:00)$', '') AS TIMESTAMP) END AS created_at,
    CASE WHEN t_minutes IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND TRY_CAST(minutes_text AS DOUBLE) = TRY_CAST(TRY_CAST(minutes_text AS DOUBLE) AS INTEGER)
           THEN TRY_CAST(TRY_CAST(minutes_text AS DOUBLE) AS INTEGER)
         WHEN t_minutes = 'VARCHAR' AND regexp_full_match(minutes_text, '\\d+')
           THEN TRY_CAST(minutes_text AS INTEGER) END AS watch_duration_minutes,
    CASE WHEN t_buffer IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND TRY_CAST(buffer_text AS DOUBLE) = TRY_CAST(TRY_CAST(buffer_text AS DOUBLE) AS INTEGER)
           THEN TRY_CAST(TRY_CAST(buffer_text AS DOUBLE) AS INTEGER)
         WHEN t_buffer = 'VARCHAR' AND regexp_full_match(buffer_text, '\\d+')
           THEN TRY_CAST(buffer_text AS INTEGER) END AS buffering_count,
    CASE WHEN t_rate IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(rate_text AS DOUBLE)
         WHEN t_rate = 'VARCHAR' AND regexp_full_match(rate_text, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
           THEN TRY_CAST(rate_text AS DOUBLE) END AS completion_rate
  FROM fields
), checked AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'not_json'
         WHEN t_id IS DISTINCT FROM 'VARCHAR' OR t_user IS DISTINCT FROM 'VARCHAR'
              OR t_movie IS DISTINCT FROM 'VARCHAR' OR t_device IS DISTINCT FROM 'VARCHAR'
              OR id = '' OR user_id = '' OR movie_id = ''
              OR t_start IS NULL OR t_start = 'NULL' OR t_minutes IS NULL OR t_minutes = 'NULL'
              OR t_rate IS NULL OR t_rate = 'NULL' THEN 'missing_field'
         WHEN start_time IS NULL OR (t_end IS NOT NULL AND t_end <> 'NULL' AND end_time IS NULL)
              OR (t_created IS NOT NULL AND t_created <> 'NULL' AND created_at IS NULL) THEN 'bad_time'
         WHEN watch_duration_minutes IS NULL OR completion_rate IS NULL
              OR (t_buffer IS NOT NULL AND t_buffer <> 'NULL' AND buffering_count IS NULL) THEN 'bad_number'
    END AS reason
  FROM typed
)
"""

INGEST_SESSION_RECORDS_SQL = DOC_TYPES_SQL + """
SELECT id, user_id, movie_id, start_time, end_time, watch_duration_minutes, completion_rate,
       device_type, quality, buffering_count, user_country, subscription_type, created_at
FROM (SELECT DISTINCT payload, id, user_id, movie_id, start_time, end_time, watch_duration_minutes,
             completion_rate, device_type, quality, buffering_count, user_country, subscription_type,
             created_at
      FROM checked WHERE reason IS NULL)
"""

QUARANTINE_SESSION_RECORDS_SQL = DOC_TYPES_SQL + """
SELECT received_at AT TIME ZONE 'UTC' AS received_at, source, payload, reason
FROM checked WHERE reason IS NOT NULL
"""
