"""Approximate distinct viewers stay within 5% of the exact counts (1 below 20)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import sql_rows
from vodlens.operators import audience, governance, reports
from vodlens.session import configure
from vodlens.sources.raw import read_raw


def _close(approx: int, exact: int) -> bool:
    if exact < 20:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_counts_are_close(spark, scale, sf001, odd):
    folder = sf001 if scale == "sf0.01" else odd
    configure(spark)
    sessions = read_raw(spark, folder, "viewing_sessions")
    movies = read_raw(spark, folder, "movies")
    pairs = [
        (reports.approx_country_unique_users(sessions), "user_country",
         sessions.groupBy("user_country").agg(F.count_distinct("user_id").alias("exact"))),
        (reports.approx_daily_unique_users(sessions), "date",
         sessions.groupBy(F.date_format("start_time", "yyyy-MM-dd").alias("date"))
         .agg(F.count_distinct("user_id").alias("exact"))),
        (reports.approx_genre_unique_users(sessions, movies), "genre",
         reports.genre_analytics(sessions, movies).select("genre", F.col("unique_users").alias("exact"))),
    ]
    for approx, key, exact in pairs:
        want = {r[key]: r["exact"] for r in exact.collect()}
        got = {r[key]: r["unique_users"] for r in approx.collect()}
        assert set(got) == set(want)
        for k in want:
            assert _close(got[k], want[k]), (key, k, got[k], want[k])


def test_approx_views_are_exact(spark, sf001):
    configure(spark)
    sessions = read_raw(spark, sf001, "viewing_sessions")
    approx = {r["user_country"]: r["total_views"] for r in reports.approx_country_unique_users(sessions).collect()}
    exact = {r["user_country"]: r["total_views"] for r in reports.geo_distribution(sessions).collect()}
    assert approx == exact


def test_rolling_unique_users_against_exact_trailing_counts(spark, odd):
    import datetime as dt

    from tests.oracle import sql_rows

    configure(spark)
    sessions = read_raw(spark, odd, "viewing_sessions")
    got = {r["date"]: r for r in reports.rolling_unique_users(sessions, 7).collect()}
    _, exact = sql_rows(odd, """
        WITH d AS (SELECT DISTINCT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day FROM viewing_sessions)
        SELECT strftime(d.day, '%Y-%m-%d'), count(*), count(DISTINCT s.user_id)
        FROM d JOIN viewing_sessions s
          ON CAST(s.start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN d.day - INTERVAL 6 DAY AND d.day
        GROUP BY 1""")
    assert set(got) == {e[0] for e in exact}
    for date, views, users in exact:
        assert got[date]["total_views"] == views and got[date]["window_days"] == 7
        assert _close(got[date]["unique_users"], users), (date, got[date]["unique_users"], users)
    dates = [r["date"] for r in reports.rolling_unique_users(sessions, 7).collect()]
    assert dates == sorted(dates, reverse=True)
    assert dt.date.fromisoformat(dates[0])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audience_cube(spark, scale, sf001, odd):
    folder = sf001 if scale == "sf0.01" else odd
    configure(spark)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in audience.audience_cube(read_raw(spark, folder, "viewing_sessions")).collect()}
    want = {r[:5]: r[5:] for r in sql_rows(folder, audience.AUDIENCE_CUBE_SQL)[1]}
    assert set(got) == set(want)
    for key, (views, viewers) in want.items():
        assert got[key][0] == views and _close(got[key][1], viewers), key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_report(spark, scale, sf001, odd):
    folder = sf001 if scale == "sf0.01" else odd
    configure(spark)
    tables = {name: read_raw(spark, folder, name) for name in ("movies", "users", "viewing_sessions", "ratings")}
    got = {(r.table_name, r.column_name): r for r in governance.data_quality_report(tables).collect()}
    assert len(got) == sum(len(t.columns) for t in tables.values())
    for name, table in tables.items():
        for column, kind in table.dtypes:
            row = got[name, column]
            total, nulls, distinct = sql_rows(folder, f'SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}") FROM {name}')[1][0]
            assert (row.total_rows, row.null_rows) == (total, nulls) and _close(row.distinct_values, distinct), (name, column)
            variants = sql_rows(folder, f"""
                WITH s AS (SELECT lower(trim("{column}")) AS word, count(*) AS n FROM {name} WHERE "{column}" IS NOT NULL GROUP BY "{column}"),
                w AS (SELECT sum(n) - max(n) AS others FROM s GROUP BY word) SELECT CAST(coalesce(sum(others), 0) AS BIGINT) FROM w""")[1][0][0] if kind == "string" else None
            assert row.variant_rows == variants, (name, column)


def test_cube_and_quality_of_empty_tables(spark):
    sessions = spark.createDataFrame([], "user_id string, start_time timestamp, user_country string, device_type string, subscription_type string")
    assert audience.audience_cube(sessions).count() == 0
    rows = governance.data_quality_report({"sessions": sessions}).collect()
    assert sorted(map(tuple, rows)) == sorted(("sessions", c, 0, 0, 0, 0 if kind == "string" else None) for c, kind in sessions.dtypes)
    words = [(w,) for w in ["Drama"] * 5 + ["drama"] * 2 + [" Drama", None, "x", "X"]]
    (row,) = governance.data_quality_report({"t": spark.createDataFrame(words, "genre string")}).collect()
    assert tuple(row)[2:] == (11, 1, 5, 4)
