"""SQL over the base tables registered as named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view of its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Register ``tables`` as views and answer ``query`` over them.

    The views expose the tables unchanged; Spark's optimizer plans the query
    as it would the same DataFrame code.
    """
    register_views(tables)
    return spark.sql(query)


# Hours of day ranked by their session counts: Spark SQL over the views.
HOURLY_POPULARITY_QUERY = """
WITH hourly AS (
  SELECT hour(start_time) AS hour_of_day, count(*) AS session_count
  FROM viewing_sessions
  GROUP BY hour(start_time)
)
SELECT hour_of_day, session_count,
       rank() OVER (ORDER BY session_count DESC) AS popularity_rank
FROM hourly
ORDER BY popularity_rank, hour_of_day
"""

HOURLY_POPULARITY_SQL = """
WITH hourly AS (
  SELECT CAST(hour(start_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS session_count
  FROM viewing_sessions GROUP BY 1
)
SELECT hour_of_day, session_count,
       CAST(rank() OVER (ORDER BY session_count DESC) AS INTEGER) AS popularity_rank
FROM hourly ORDER BY popularity_rank, hour_of_day
"""
