"""Synthetic data: counts, ranges, keys and determinism across partitionings."""

from __future__ import annotations

import datetime as dt

import pytest
from vodlens.sources import synthetic

AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def dims(spark):
    movies = synthetic.generate_movies(spark, 300, 5, AS_OF).cache()
    users = synthetic.generate_users(spark, 5000, 5, AS_OF).cache()
    return movies, users


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_rows_at_any_partition_count(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = synthetic.generate_sessions(synthetic.generate_movies(spark, 50, 9, AS_OF),
                                    synthetic.generate_users(spark, 80, 9, AS_OF), 500, 9, AS_OF)
    rows_a = _sorted(a)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    b = synthetic.generate_sessions(synthetic.generate_movies(spark, 50, 9, AS_OF).repartition(4),
                                    synthetic.generate_users(spark, 80, 9, AS_OF).repartition(5), 500, 9, AS_OF)
    rows_b = _sorted(b)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows_a == rows_b
    other = _sorted(synthetic.generate_sessions(synthetic.generate_movies(spark, 50, 10, AS_OF),
                                                synthetic.generate_users(spark, 80, 10, AS_OF), 500, 10, AS_OF))
    assert other != rows_a


def test_rating_pairs_are_distinct_and_exhaustible(spark):
    movies = synthetic.generate_movies(spark, 7, 1, AS_OF)
    users = synthetic.generate_users(spark, 6, 1, AS_OF)
    ratings = synthetic.generate_ratings(movies, users, 42, 1, AS_OF)
    assert ratings.select("user_id", "movie_id").distinct().count() == 42
    assert synthetic.foreign_key_orphans(ratings, movies, users) == 0
    with pytest.raises(ValueError):
        synthetic.generate_ratings(movies, users, 43, 1, AS_OF)


def test_empty_dimensions_fail(spark):
    movies = synthetic.generate_movies(spark, 0, 1, AS_OF)
    users = synthetic.generate_users(spark, 3, 1, AS_OF)
    assert movies.count() == 0
    with pytest.raises(ValueError):
        synthetic.generate_sessions(movies, users, 10, 1, AS_OF)
