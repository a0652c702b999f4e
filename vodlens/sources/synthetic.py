"""Seeded synthetic catalog, subscribers, sessions and ratings.

Rows come from ``spark.range`` and every value is a hash draw of (seed, row
number, column) (see :mod:`vodlens.functions.draws`), so the same parameters
give the same rows on any cluster and at any partition count, and the work
spreads over all tasks.

Foreign keys are drawn as row numbers of the dimension tables: each
dimension is numbered 1..n once (the catalog, a bounded table, with a
window; users with the distributed :func:`~vodlens.operators.rankings.number_rows`)
and the facts join on the drawn number.  Rating pairs are distinct by
construction: row ``i`` takes pair ``(a*i + b) mod (users*titles)`` with
``a`` coprime to that product, a permutation of the pairs, so no retries are
needed.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vodlens.functions import draws
from vodlens.operators.joins import small_side
from vodlens.operators.rankings import number_rows
from vodlens.schemas import (
    CERTIFICATES, COUNTRIES, DEVICE_TYPES, GENDERS, GENRES, LANGUAGES, MOVIES, PLANS, QUALITIES,
    RATINGS, TITLE_SUFFIXES, USERS, VIEWING_SESSIONS,
)
from vodlens.session import run_together

# Words for invented titles, names and prose (our own short lists).
TITLE_WORDS = ["Silent", "Crimson", "Hidden", "Broken", "Golden", "Last", "Distant", "Frozen",
               "Midnight", "Burning", "Lost", "Electric", "Wild", "Secret", "Endless", "Iron",
               "River", "Horizon", "Shadow", "Signal", "Empire", "Harbor", "Garden", "Echo",
               "Mirror", "Voyage", "Orbit", "Promise", "Storm", "Lantern", "Canyon", "Letter"]
FIRST_NAMES = ["Ada", "Bruno", "Chen", "Dara", "Elif", "Farid", "Greta", "Hugo", "Ines", "Jonas",
               "Kira", "Luca", "Mira", "Nadia", "Omar", "Priya", "Quinn", "Rosa", "Sami", "Tess"]
LAST_NAMES = ["Abbott", "Brandt", "Costa", "Dubois", "Eriksen", "Fischer", "Garcia", "Haddad",
              "Ito", "Jensen", "Kowalski", "Larsen", "Moreau", "Novak", "Okafor", "Pereira"]
PROSE_WORDS = ["story", "journey", "family", "secret", "city", "night", "friend", "river",
               "memory", "war", "dream", "home", "road", "music", "light", "winter", "truth",
               "game", "island", "letter", "choice", "stranger", "summer", "promise"]

DEFAULT_AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _rows(spark: SparkSession, count: int) -> DataFrame:
    if count < 0:
        raise ValueError(f"count must not be negative, got {count}")
    return spark.range(0, count)


def _as_of(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


def _days_before(as_of: dt.datetime, seed: int, key: Column, purpose: str, days: int) -> Column:
    return F.date_sub(F.to_date(_as_of(as_of)), draws.integer(seed, key, purpose, 0, days - 1))


def _seconds_before(as_of: dt.datetime, seed: int, key: Column, purpose: str, days: int) -> Column:
    secs = F.floor(draws.unit(seed, key, purpose) * F.lit(days * 86400.0)).cast("long")
    return F.timestamp_seconds(F.unix_seconds(_as_of(as_of)) - secs)


def _words(seed: int, key: Column, purpose: str, low: int, high: int) -> Column:
    n = draws.integer(seed, key, purpose + ":n", low, high)
    arr = F.array(*[F.lit(w) for w in PROSE_WORDS])
    picks = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.element_at(arr, draws.integer(seed, key, purpose, 1, len(PROSE_WORDS), i)),
    )
    return F.array_join(picks, " ")


def _person(seed: int, key: Column, purpose: str, *extra: Column) -> Column:
    return F.concat_ws(
        " ",
        draws.choice(seed, key, purpose + ":first", FIRST_NAMES, *extra),
        draws.choice(seed, key, purpose + ":last", LAST_NAMES, *extra),
    )


def generate_movies(spark: SparkSession, count: int = 200, seed: int = 0,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``count`` catalog titles with the catalog schema."""
    k = F.col("id")
    n_cast = draws.integer(seed, k, "cast:n", 3, 8)
    out = _rows(spark, count).select(
        draws.uuid_text(seed, k, "movie").alias("id"),
        F.concat_ws(" ", draws.choice(seed, k, "title:a", TITLE_WORDS),
                    draws.choice(seed, k, "title:b", TITLE_WORDS),
                    draws.choice(seed, k, "title:c", TITLE_SUFFIXES)).alias("title"),
        draws.choice(seed, k, "genre", GENRES).alias("genre"),
        draws.distinct_sample(seed, k, "sub_genres", GENRES, 1, 3).alias("sub_genres"),
        draws.integer(seed, k, "duration", 80, 180).alias("duration_minutes"),
        _days_before(as_of, seed, k, "release", 3650).alias("release_date"),
        draws.choice(seed, k, "certificate", CERTIFICATES).alias("rating"),
        _person(seed, k, "director").alias("director"),
        F.transform(F.sequence(F.lit(1), n_cast), lambda i: _person(seed, k, "cast", i)).alias("cast"),
        (F.lit(1_000_000) + F.floor(draws.unit(seed, k, "budget") * F.lit(199_000_001.0)))
        .cast("long").alias("production_budget"),
        _words(seed, k, "description", 8, 30).alias("description"),
        draws.choice(seed, k, "language", LANGUAGES).alias("language"),
        draws.choice(seed, k, "country", COUNTRIES).alias("country"),
        (draws.integer(seed, k, "score", 30, 95) / F.lit(10.0)).alias("avg_rating"),
        F.lit(0).cast("long").alias("total_views"),
        F.lit(None).cast("double").alias("avg_completion_rate"),
        F.lit(None).cast("long").alias("total_watch_time_minutes"),
        _as_of(as_of).alias("created_at"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in MOVIES.fields])


def generate_users(spark: SparkSession, count: int = 5000, seed: int = 0,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``count`` subscribers with the user schema; about 75% active."""
    k = F.col("id")
    first = draws.choice(seed, k, "first", FIRST_NAMES)
    last = draws.choice(seed, k, "last", LAST_NAMES)
    handle = F.lower(F.concat(first, last, k.cast("string")))
    out = _rows(spark, count).select(
        draws.uuid_text(seed, k, "user").alias("id"),
        handle.alias("username"),
        F.concat(handle, F.lit("@example.com")).alias("email"),
        draws.integer(seed, k, "age", 18, 65).alias("age"),
        draws.choice(seed, k, "gender", GENDERS).alias("gender"),
        draws.choice(seed, k, "country", COUNTRIES).alias("country"),
        draws.choice(seed, k, "plan", PLANS).alias("subscription_type"),
        _days_before(as_of, seed, k, "signup", 3 * 365).alias("signup_date"),
        draws.bernoulli(seed, k, "active", 0.75).alias("is_active"),
        draws.distinct_sample(seed, k, "preferred", GENRES, 2, 4).alias("preferred_genres"),
        _as_of(as_of).alias("created_at"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in USERS.fields])


def _numbered_catalog(movies: DataFrame) -> DataFrame:
    # The catalog is a bounded dimension: a single ordered window is fine.
    w = Window.orderBy("id")
    return movies.select(
        F.row_number().over(w).cast("long").alias("_movie_no"),
        F.col("id").alias("movie_id"), "duration_minutes",
    )


def _numbered_users(users: DataFrame) -> DataFrame:
    base = users.select(F.col("id").alias("user_id"), F.col("country").alias("user_country"),
                        "subscription_type")
    numbered = number_rows(base.withColumn("_all", F.lit(0)), ["_all"], [F.col("user_id").asc()],
                           "_user_no")
    return numbered.drop("_all").withColumn("_user_no", F.col("_user_no").cast("long"))


def _require(df: DataFrame, what: str) -> int:
    n = df.count()
    if n == 0:
        raise ValueError(f"cannot draw from an empty {what} table")
    return n


def generate_sessions(movies: DataFrame, users: DataFrame, count: int = 50000, seed: int = 0,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``count`` playback sessions over the given catalog and users.

    Each row draws a user and a title uniformly; country and plan are the
    user's.  Completion is drawn in [0.10, 1.00]; watch minutes are the
    title's length times the unrounded completion, truncated, and the stored
    completion is rounded to two places.
    """
    spark = movies.sparkSession
    n_movies = _require(movies, "movies")
    n_users = _require(users, "users")
    k = F.col("id")
    completion = F.lit(0.1) + draws.unit(seed, k, "completion") * F.lit(0.9)
    facts = _rows(spark, count).select(
        k.alias("_row"),
        draws.uuid_text(seed, k, "session").alias("id"),
        (F.floor(draws.unit(seed, k, "user") * F.lit(float(n_users))) + 1).cast("long").alias("_user_no"),
        (F.floor(draws.unit(seed, k, "movie") * F.lit(float(n_movies))) + 1).cast("long").alias("_movie_no"),
        _seconds_before(as_of, seed, k, "start", 90).alias("start_time"),
        completion.alias("_completion"),
        draws.choice(seed, k, "device", DEVICE_TYPES).alias("device_type"),
        draws.choice(seed, k, "quality", QUALITIES).alias("quality"),
        F.when(draws.bernoulli(seed, k, "buffering", 0.3), draws.integer(seed, k, "stalls", 0, 5))
        .otherwise(F.lit(0)).alias("buffering_count"),
    )
    catalog = small_side(_numbered_catalog(movies))
    joined = facts.join(catalog, "_movie_no").join(_numbered_users(users), "_user_no")
    minutes = F.floor(F.col("duration_minutes") * F.col("_completion")).cast("int")
    out = joined.select(
        "id", "user_id", "movie_id", "start_time",
        (F.col("start_time") + F.make_interval(mins=minutes)).alias("end_time"),
        minutes.alias("watch_duration_minutes"),
        F.round(F.col("_completion"), 2).alias("completion_rate"),
        "device_type", "quality", "buffering_count", "user_country", "subscription_type",
        _as_of(as_of).alias("created_at"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in VIEWING_SESSIONS.fields])


def _coprime_step(seed: int, pairs: int) -> int:
    a = (seed * 2654435761 + 1013904223) % pairs if pairs > 1 else 1
    a = max(a, 1)
    while math.gcd(a, pairs) != 1:
        a += 1
    return a


def generate_ratings(movies: DataFrame, users: DataFrame, count: int = 20000, seed: int = 0,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``count`` ratings on distinct (user, title) pairs of the given tables.

    Fails if either table is empty or ``count`` exceeds users times titles.
    """
    spark = movies.sparkSession
    n_movies = _require(movies, "movies")
    n_users = _require(users, "users")
    pairs = n_movies * n_users
    if count > pairs:
        raise ValueError(f"count {count} exceeds the {pairs} distinct user and title pairs")
    a = _coprime_step(seed, pairs)
    b = (seed * 40503 + 7) % pairs
    k = F.col("id")
    pair = F.pmod(F.lit(a).cast("decimal(38,0)") * k + F.lit(b), F.lit(pairs)).cast("long")
    facts = _rows(spark, count).select(
        draws.uuid_text(seed, k, "rating").alias("id"),
        (F.floor(pair / F.lit(n_movies)) + 1).cast("long").alias("_user_no"),
        (F.pmod(pair, F.lit(n_movies)) + 1).cast("long").alias("_movie_no"),
        draws.integer(seed, k, "score", 1, 10).alias("rating"),
        F.when(~draws.bernoulli(seed, k, "review", 0.6), F.substring(_words(seed, k, "review", 5, 45), 1, 300))
        .alias("review_text"),
        draws.integer(seed, k, "helpful", 0, 500).alias("helpful_count"),
        _seconds_before(as_of, seed, k, "rated", 2 * 365).alias("rating_date"),
        _as_of(as_of).alias("created_at"),
    )
    catalog = small_side(_numbered_catalog(movies).select("_movie_no", "movie_id"))
    joined = facts.join(catalog, "_movie_no").join(
        _numbered_users(users).select("_user_no", "user_id"), "_user_no"
    )
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in RATINGS.fields])


def foreign_key_orphans(facts: DataFrame, movies: DataFrame, users: DataFrame) -> int:
    """Rows of ``facts`` whose ``movie_id`` or ``user_id`` resolves to no row."""
    m = small_side(movies.select(F.col("id").alias("movie_id")))
    u = users.select(F.col("id").alias("user_id"))
    bad_movies = facts.join(m, "movie_id", "left_anti").count()
    bad_users = facts.join(u, "user_id", "left_anti").count()
    return bad_movies + bad_users


def write_star_schema(spark: SparkSession, store, sizes: dict[str, int], seed: int = 0,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Generate and store the four tables; sessions and ratings use the stored dimensions.

    The two dimensions are written as concurrent jobs, then the two fact
    tables.

    ``sizes`` maps ``movies``, ``users``, ``viewing_sessions`` and
    ``ratings`` to row counts.  Raises if a stored fact refers to a missing
    title or user.  Returns ``(table_name, row_count)`` of the stored tables.
    """
    dims = run_together({
        "movies": lambda: store.replace("movies", generate_movies(spark, sizes["movies"], seed, as_of)),
        "users": lambda: store.replace("users", generate_users(spark, sizes["users"], seed, as_of)),
    })
    movies, users = dims["movies"], dims["users"]
    facts = run_together({
        "viewing_sessions": lambda: store.replace(
            "viewing_sessions", generate_sessions(movies, users, sizes["viewing_sessions"], seed, as_of)
        ),
        "ratings": lambda: store.replace(
            "ratings", generate_ratings(movies, users, sizes["ratings"], seed, as_of)
        ),
    })
    sessions, ratings = facts["viewing_sessions"], facts["ratings"]
    for name, facts in (("viewing_sessions", sessions), ("ratings", ratings)):
        bad = foreign_key_orphans(facts, movies, users)
        if bad:
            raise RuntimeError(f"{bad} stored {name} rows refer to unknown titles or users")
    names = ("movies", "users", "viewing_sessions", "ratings")
    return spark.createDataFrame([(n, store.row_count(n)) for n in names], "table_name string, row_count long")
