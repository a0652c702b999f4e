"""Column masking by role, and row validation against table contracts.

Masking is a projection: each named column is replaced by an expression
chosen from its type, so it runs inside the scan's generated code at any
scale.  Validation adds an ``errors`` array (the names of required fields
that are null, in contract order) and a ``valid`` flag in one projection;
:func:`store_split` writes the result in one pass with clean and rejected
rows in separate folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vodlens.sources.store import Layout, TableStore

MASK = "***MASKED***"

ROLES = ("admin", "analyst", "viewer")

# Required non-null fields per table, in the order errors are reported.
MOVIE_REQUIRED = ("id", "title", "genre", "duration_minutes", "release_date", "avg_rating")
USER_REQUIRED = ("id", "username", "email", "country", "subscription_type", "is_active")
SESSION_REQUIRED = ("id", "user_id", "movie_id", "start_time", "watch_duration_minutes",
                    "completion_rate", "device_type")

_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _masked(col: Column, dtype: T.DataType) -> Column | None:
    """The masked form of a column of type ``dtype``; None to leave it alone."""
    present = col.isNotNull()
    if isinstance(dtype, T.StringType):
        return F.when(present, F.lit(MASK))
    if isinstance(dtype, T.BooleanType):
        return F.when(present, F.lit(False))
    if isinstance(dtype, _NUMBERS):
        return F.when(present, F.lit(0).cast(dtype))
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.when(present, F.lit(MASK))
    return None


def mask_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Mask the named columns of ``df`` by type.

    Non-null text becomes ``'***MASKED***'``, numbers 0, booleans false, and
    dates and timestamps the text mask (their column turns to text).  Nulls
    stay null.  Lists, maps and structs pass unmasked.  Named columns that
    the table lacks are ignored; other columns pass unchanged.
    """
    wanted = set(fields)
    out = []
    for f in df.schema.fields:
        m = _masked(F.col(f.name), f.dataType) if f.name in wanted else None
        out.append(F.col(f.name) if m is None else m.alias(f.name))
    return df.select(*out)


def mask_user_columns(users: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Users with the named personal columns masked (see :func:`mask_columns`)."""
    return mask_columns(users, fields)


def role_view(df: DataFrame, role: str, fields: Sequence[str], apply_masking: bool = True) -> DataFrame:
    """``df`` as ``role`` may see it: masked for every role but admin.

    Masking applies when it is requested and the role is not ``admin``.
    Unknown role names are rejected.  This shapes data for display; it is
    not an access-control mechanism.
    """
    if role not in ROLES:
        raise ValueError(f"unknown role {role!r}; expected one of {', '.join(ROLES)}")
    if apply_masking and role != "admin":
        return mask_columns(df, fields)
    return df


def role_view_users(users: DataFrame, role: str, apply_masking: bool = True,
                    fields: Sequence[str] = ("username", "email")) -> DataFrame:
    """Users as ``role`` may see them (see :func:`role_view`)."""
    return role_view(users, role, fields, apply_masking)


# --------------------------------------------------------------------------
# Validation


def with_errors(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add ``errors`` (names of null required fields, in order) and ``valid``."""
    errors = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def validate_movies(movies: DataFrame) -> DataFrame:
    """Catalog rows checked against the title contract.

    A null ``total_views`` becomes 0.  Text is neither trimmed nor case-folded.
    """
    fixed = movies.withColumn("total_views", F.coalesce("total_views", F.lit(0).cast("long")))
    return with_errors(fixed, MOVIE_REQUIRED)


def validate_users(users: DataFrame) -> DataFrame:
    """User rows checked against the user contract."""
    return with_errors(users, USER_REQUIRED)


def validate_sessions(sessions: DataFrame) -> DataFrame:
    """Session rows checked against the session contract (no value checks)."""
    return with_errors(sessions, SESSION_REQUIRED)


def data_quality_report(tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """For every column of ``tables``: how complete, how varied and how consistently spelled it is.

    ``distinct_values`` is an estimate with a standard error below 1 %.
    ``variant_rows``, for text only, counts the rows whose value differs from
    the usual spelling: of values that are equal but for case and outer spaces,
    all rows but those of the most frequent one.

    Values travel as hashes, so long texts cost no more than short ones, and
    repeated ones are counted before they are shuffled.
    """
    reports = []
    for name, table in tables.items():
        columns = table.columns
        # An empty table has no sketches to estimate from, but still a row for each column.
        summary = table.agg(F.count("*").alias("rows"), *(F.count(c).alias(f"n_{c}") for c in columns), *(
            F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), lg_k).alias(f"d_{c}") for c in columns))
        described = summary.select(F.inline(F.array(*(F.struct(
            F.lit(c).alias("column_name"), F.col("rows").alias("total_rows"), (F.col("rows") - F.col(f"n_{c}")).alias("null_rows"),
            F.coalesce(F.hll_sketch_estimate(f"d_{c}"), F.lit(0)).alias("distinct_values")) for c in columns))))
        texts = [c for c, kind in table.dtypes if kind == "string"]
        spellings = table.select(F.inline(F.array(*(F.struct(
            F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(F.lower(F.trim(c)))).alias("word"), F.xxhash64(c).alias("spelling")) for c in texts))))
        variants = (
            spellings.where("word is not null").groupBy("column_name", "word", "spelling").agg(F.count("*").alias("n"))
            .groupBy("column_name", "word").agg((F.sum("n") - F.max("n")).alias("others"))
            .groupBy("column_name").agg(F.sum("others").alias("variant_rows"))
        )
        counted = F.when(F.col("column_name").isin(texts), F.coalesce("variant_rows", F.lit(0).cast("long")))
        reports.append(described.join(variants, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name", "total_rows", "null_rows", "distinct_values", counted.alias("variant_rows")))
    report = reports[0]
    for other in reports[1:]:
        report = report.union(other)
    return report


def current_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session id: its latest version by ``created_at``.

    Players re-send a session with a new ``created_at`` when they correct
    its completion, minutes and end time, and sometimes redeliver a row
    unchanged.  This keeps the latest version of each id; rows equal in id
    and ``created_at`` are identical, so which copy is kept does not matter.
    The aggregate keys on the id, spreading evenly over tasks, and drops
    redelivered copies map-side before the shuffle.
    """
    cols = [c for c in sessions.columns if c != "id"]
    latest = sessions.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("created_at")).alias("_row")
    )
    return latest.select("id", *[F.col(f"_row.{c}").alias(c) for c in cols])


CURRENT_SESSIONS_SQL = """
SELECT id, user_id, movie_id, start_time AT TIME ZONE 'UTC' AS start_time,
       end_time AT TIME ZONE 'UTC' AS end_time, watch_duration_minutes, completion_rate,
       device_type, quality, buffering_count, user_country, subscription_type,
       created_at AT TIME ZONE 'UTC' AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC) AS version
      FROM viewing_sessions)
WHERE version = 1
"""


def store_split(checked: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Store validated rows with valid and rejected rows in separate folders.

    One pass writes table ``name`` partitioned by ``valid``: the clean rows
    land under ``valid=true`` and the rejected ones, with their ``errors``,
    under ``valid=false``.  :func:`clean_rows` and :func:`rejected_rows`
    read one side; a filter on ``valid`` lists only its folder.  Returns
    the whole stored table.
    """
    return store.replace(name, checked, Layout(partition_by=("valid",)))


def clean_rows(store: TableStore, name: str) -> DataFrame:
    """The stored rows of ``name`` that met their contract."""
    return store.read(name).where(F.col("valid"))


def rejected_rows(store: TableStore, name: str) -> DataFrame:
    """The stored rows of ``name`` that failed, with the failed fields."""
    return store.read(name).where(~F.col("valid"))


def _errors_sql(required: Sequence[str]) -> str:
    items = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in required)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


VALIDATE_MOVIES_SQL = f"""
SELECT id, coalesce(total_views, 0) AS total_views,
       len({_errors_sql(MOVIE_REQUIRED)}) = 0 AS valid,
       {_errors_sql(MOVIE_REQUIRED)} AS errors
FROM movies
"""

VALIDATE_USERS_SQL = f"""
SELECT id, len({_errors_sql(USER_REQUIRED)}) = 0 AS valid, {_errors_sql(USER_REQUIRED)} AS errors
FROM users
"""

VALIDATE_SESSIONS_SQL = f"""
SELECT id, created_at AT TIME ZONE 'UTC' AS created_at,
       len({_errors_sql(SESSION_REQUIRED)}) = 0 AS valid, {_errors_sql(SESSION_REQUIRED)} AS errors
FROM viewing_sessions
"""

MASK_USER_COLUMNS_SQL = """
SELECT id,
       CASE WHEN username IS NOT NULL THEN '***MASKED***' END AS username,
       CASE WHEN email IS NOT NULL THEN '***MASKED***' END AS email,
       CASE WHEN age IS NOT NULL THEN 0 END AS age,
       CASE WHEN is_active IS NOT NULL THEN false END AS is_active,
       CASE WHEN signup_date IS NOT NULL THEN '***MASKED***' END AS signup_date,
       preferred_genres, country, subscription_type
FROM users
"""

ROLE_VIEW_USERS_SQL = """
SELECT id,
       CASE WHEN username IS NOT NULL THEN '***MASKED***' END AS username,
       CASE WHEN email IS NOT NULL THEN '***MASKED***' END AS email,
       country, subscription_type, is_active
FROM users
"""
