"""Reading the raw tables of a drop folder.

A drop folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Every read declares the table's schema, so column types
never depend on the files at hand and a projection only reads the columns a
job uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vodlens.schemas import ALL_TABLES


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def raw_stream_path(root: str, name: str) -> str:
    """A path for streaming raw table ``name``, whether it is one file or a folder.

    A file stream source needs a folder or a glob; the one-character class
    turns the table's own path into a glob that matches just that file or
    folder.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from drop folder ``root`` with its declared schema."""
    schema = ALL_TABLES[name]
    return spark.read.schema(schema).parquet(raw_path(root, name))


def read_raw_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in names}


def document_schema(schema: T.StructType) -> T.StructType:
    """``schema`` as documents carry it: dates and timestamps as ISO text."""
    text = (T.DateType, T.TimestampType, T.TimestampNTZType)
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, text) else f.dataType, True)
        for f in schema.fields
    ])


def ingest_records(spark: SparkSession, source: str | Iterable[dict], name: str) -> DataFrame:
    """Records of table ``name`` as documents hold them, typed as the table.

    ``source`` is a folder or file of JSON lines (the scalable path: Spark
    reads it in parallel with the document schema) or, for small inputs, an
    iterable of dicts.  Dates and timestamps arrive as ISO-8601 text (``T``
    or space separator, optional fraction and zone; no zone means the
    session zone, UTC under :func:`vodlens.session.configure`); text that
    names no real date becomes null instead of failing the job.  Lists stay
    lists; fields the table lacks are dropped; missing fields are null.
    """
    schema = ALL_TABLES[name]
    docs = document_schema(schema)
    if isinstance(source, str):
        df = spark.read.schema(docs).json(source)
    else:
        df = spark.createDataFrame([tuple(r.get(f.name) for f in docs.fields) for r in source], docs)
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
