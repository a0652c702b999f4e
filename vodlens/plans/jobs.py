"""Ready-to-run jobs over a drop folder of raw tables.

Each function here takes a Spark session and the folder holding the raw
tables (``<root>/<table>.parquet``), applies the session settings the
reports rely on (UTC dates and hours), and returns the job's result as a lazy
DataFrame with the library's default parameters.  Jobs that store tables
write them under a new folder inside the cluster's shared checkpoint folder
and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlens.operators import audience, experiments, governance, playbacks, predictions, rankings, reports, rollups, search
from vodlens.operators.joins import enrich_sessions as _enrich
from vodlens.plans import pipeline, sql, upkeep
from vodlens.session import configure, job_dir, run_together
from vodlens.sources import landing as landing_io
from vodlens.sources import synthetic
from vodlens.sources.raw import raw_stream_path, read_raw
from vodlens.sources.store import Layout, TableStore
from vodlens.streaming import monitors


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_raw(spark, root, n) for n in names]


# --------------------------------------------------------------------------
# Reports


def dashboard_metrics(spark: SparkSession, root: str) -> DataFrame:
    users, movies, sessions = _tables(spark, root, "users", "movies", "viewing_sessions")
    return reports.dashboard_metrics(users, movies, sessions)


def top_movies(spark: SparkSession, root: str) -> DataFrame:
    sessions, movies = _tables(spark, root, "viewing_sessions", "movies")
    return reports.top_movies(sessions, movies)


def content_performance(spark: SparkSession, root: str) -> DataFrame:
    sessions, movies = _tables(spark, root, "viewing_sessions", "movies")
    return reports.content_performance(sessions, movies)


def movie_stats(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.movie_stats(sessions)


def genre_analytics(spark: SparkSession, root: str) -> DataFrame:
    sessions, movies = _tables(spark, root, "viewing_sessions", "movies")
    return reports.genre_analytics(sessions, movies)


def approx_genre_unique_users(spark: SparkSession, root: str) -> DataFrame:
    sessions, movies = _tables(spark, root, "viewing_sessions", "movies")
    return reports.approx_genre_unique_users(sessions, movies)


def genre_share(spark: SparkSession, root: str) -> DataFrame:
    sessions, movies = _tables(spark, root, "viewing_sessions", "movies")
    return reports.genre_share(sessions, movies)


def device_analytics(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.device_analytics(sessions)


def device_viewing_patterns(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.device_viewing_patterns(sessions)


def quality_monitoring(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.quality_monitoring(sessions)


def geographic_analytics(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.geographic_analytics(sessions)


def geo_distribution(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.geo_distribution(sessions)


def approx_country_unique_users(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.approx_country_unique_users(sessions)


def hourly_trends(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.hourly_trends(sessions)


def hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.hourly_stats(sessions)


def daily_trends(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.daily_trends(sessions)


def approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.approx_daily_unique_users(sessions)


def rolling_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Weekly active viewers: trailing 7-day views and distinct viewers per date."""
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.rolling_unique_users(sessions, 7)


def daily_device_breakdown(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return reports.daily_device_breakdown(sessions)


def subscription_analytics(spark: SparkSession, root: str) -> DataFrame:
    (users,) = _tables(spark, root, "users")
    return reports.subscription_analytics(users)


def user_activity_metrics(spark: SparkSession, root: str) -> DataFrame:
    sessions, users = _tables(spark, root, "viewing_sessions", "users")
    return reports.user_activity_metrics(sessions, users)


def orphan_sessions(spark: SparkSession, root: str) -> DataFrame:
    sessions, movies, users = _tables(spark, root, "viewing_sessions", "movies", "users")
    return reports.orphan_sessions(sessions, movies, users)


def enrich_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Strip the four derived columns from the stored sessions and rebuild them."""
    sessions, movies, users = _tables(spark, root, "viewing_sessions", "movies", "users")
    plays = sessions.drop("user_country", "subscription_type", "watch_duration_minutes", "end_time")
    return _enrich(plays, movies, users)


# --------------------------------------------------------------------------
# Rankings


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return rankings.peak_hours(sessions)


def rank_movies_by_device(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return rankings.rank_movies_by_device(sessions)


def rank_movies_by_genre(spark: SparkSession, root: str) -> DataFrame:
    (movies,) = _tables(spark, root, "movies")
    return rankings.rank_movies_by_genre(movies)


def rank_sessions_by_device(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return rankings.rank_sessions_by_device(sessions)


def top_sessions_by_device(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return rankings.top_sessions_by_device(sessions)


# --------------------------------------------------------------------------
# Masking and validation

PERSONAL_FIELDS = ("username", "email", "age", "is_active", "signup_date", "preferred_genres")


def mask_user_columns(spark: SparkSession, root: str) -> DataFrame:
    (users,) = _tables(spark, root, "users")
    masked = governance.mask_user_columns(users, PERSONAL_FIELDS)
    return masked.select("id", "username", "email", "age", "is_active", "signup_date",
                         "preferred_genres", "country", "subscription_type")


def role_view_users(spark: SparkSession, root: str) -> DataFrame:
    """Users as an analyst sees them, with the default personal fields masked."""
    (users,) = _tables(spark, root, "users")
    view = governance.role_view_users(users, "analyst")
    return view.select("id", "username", "email", "country", "subscription_type", "is_active")


def _validated(spark: SparkSession, name: str, checked: DataFrame, cols: list[str]) -> DataFrame:
    store = TableStore(spark, job_dir(spark, f"validate-{name}"), new=True)
    return governance.store_split(checked, store, name).select(*cols)


def validate_movies(spark: SparkSession, root: str) -> DataFrame:
    (movies,) = _tables(spark, root, "movies")
    return _validated(spark, "movies", governance.validate_movies(movies),
                      ["id", "total_views", "valid", "errors"])


def validate_users(spark: SparkSession, root: str) -> DataFrame:
    (users,) = _tables(spark, root, "users")
    return _validated(spark, "users", governance.validate_users(users), ["id", "valid", "errors"])


def validate_sessions(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return _validated(spark, "viewing_sessions", governance.validate_sessions(sessions),
                      ["id", "created_at", "valid", "errors"])


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return governance.current_sessions(sessions)


# --------------------------------------------------------------------------
# Rollups and stored tables

# Run time stamped on stored rollups by these jobs, fixed so reruns agree.
RUN_TS = dt.datetime(2026, 10, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _warehouse(spark: SparkSession, name: str) -> pipeline.Warehouse:
    return pipeline.Warehouse.at(spark, job_dir(spark, name), new=True)


def _base(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = pipeline.BASE_TABLES
    return dict(zip(names, _tables(spark, root, *names)))


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    store = TableStore(spark, job_dir(spark, "daily-rollup"), new=True)
    return store.replace("daily_analytics", rollups.daily_rollup(sessions, RUN_TS)).orderBy("date")


def genre_rollup(spark: SparkSession, root: str) -> DataFrame:
    sessions, movies = _tables(spark, root, "viewing_sessions", "movies")
    store = TableStore(spark, job_dir(spark, "genre-rollup"), new=True)
    stored = store.replace("genre_analytics", rollups.genre_rollup(sessions, movies, RUN_TS))
    return stored.orderBy(F.desc("total_views"), F.asc("genre"))


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    store = TableStore(spark, job_dir(spark, "hourly-rollup"), new=True)
    return store.replace("hourly_analytics", rollups.hourly_rollup(sessions, RUN_TS)).orderBy("hour")


def update_movie_stats(spark: SparkSession, root: str) -> DataFrame:
    """Store the catalog with fresh statistics apart from the raw catalog."""
    movies, sessions = _tables(spark, root, "movies", "viewing_sessions")
    store = TableStore(spark, job_dir(spark, "movie-stats"), new=True)
    stored = store.replace("movies", rollups.update_movie_stats(movies, sessions), pipeline.MOVIES_LAYOUT)
    return stored.select("id", "title", "total_views", "avg_completion_rate", "total_watch_time_minutes")


def layout_sessions_by_date(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return pipeline.layout_sessions_by_date(sessions, TableStore(spark, job_dir(spark, "layout-sessions"), new=True))


def layout_ratings(spark: SparkSession, root: str) -> DataFrame:
    (ratings,) = _tables(spark, root, "ratings")
    return pipeline.layout_ratings(ratings, TableStore(spark, job_dir(spark, "layout-ratings"), new=True))


def layout_dimensions(spark: SparkSession, root: str) -> DataFrame:
    movies, users = _tables(spark, root, "movies", "users")
    return pipeline.layout_dimensions(movies, users, TableStore(spark, job_dir(spark, "layout-dims"), new=True))


def load_base_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the base tables into a new, empty warehouse."""
    return pipeline.load_base_tables(_base(spark, root), _warehouse(spark, "load"))


def refresh_analytics(spark: SparkSession, root: str) -> DataFrame:
    tables = _base(spark, root)
    wh = _warehouse(spark, "refresh")
    pipeline.load_base_tables(tables, wh)
    return pipeline.refresh_analytics(wh, RUN_TS)


def elt_full_run(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.elt_full_run(_base(spark, root), _warehouse(spark, "elt"), RUN_TS)


def genre_analytics_cached(spark: SparkSession, root: str) -> DataFrame:
    """Store the genre rollup in a new warehouse, then serve genre analytics from it."""
    sessions, movies = _tables(spark, root, "viewing_sessions", "movies")
    wh = _warehouse(spark, "genre-cached")
    wh.curated.replace("genre_analytics", rollups.genre_rollup(sessions, movies, RUN_TS))
    return pipeline.genre_analytics_cached(wh, sessions, movies)


def daily_trends_cached(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily rollup in a new warehouse, then serve the latest 30 days from it."""
    (sessions,) = _tables(spark, root, "viewing_sessions")
    wh = _warehouse(spark, "daily-cached")
    wh.curated.replace("daily_analytics", rollups.daily_rollup(sessions, RUN_TS))
    return pipeline.daily_trends_cached(wh, sessions)


def hourly_trends_cached(spark: SparkSession, root: str) -> DataFrame:
    """Store the hourly rollup in a new warehouse, then serve hourly trends from it."""
    (sessions,) = _tables(spark, root, "viewing_sessions")
    wh = _warehouse(spark, "hourly-cached")
    wh.curated.replace("hourly_analytics", rollups.hourly_rollup(sessions, RUN_TS))
    return pipeline.hourly_trends_cached(wh, sessions)


def lookup_sessions(spark: SparkSession, root: str, device_type: str | None = "Smart TV",
                    user_country: str | None = "India") -> DataFrame:
    """Store the sessions by device and country, then fetch those of one device type in one country."""
    (sessions,) = _tables(spark, root, "viewing_sessions")
    store = TableStore(spark, job_dir(spark, "lookup"), new=True)
    pipeline.store_lookup_sessions(sessions, store)
    return pipeline.lookup_sessions(store, device_type, user_country)


# --------------------------------------------------------------------------
# Viewers and playbacks


def title_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    (ratings,) = _tables(spark, root, "ratings")
    return audience.title_rating_summary(ratings)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return audience.weekly_retention(sessions)


def recommend_titles(spark: SparkSession, root: str) -> DataFrame:
    sessions, movies = _tables(spark, root, "viewing_sessions", "movies")
    return audience.recommend_titles(sessions, movies)


def predict_churn(spark: SparkSession, root: str) -> DataFrame:
    sessions, ratings = _tables(spark, root, "viewing_sessions", "ratings")
    return predictions.predict_churn(sessions, ratings)


def predict_next_titles(spark: SparkSession, root: str) -> DataFrame:
    return predictions.predict_next_titles(*_tables(spark, root, "viewing_sessions", "movies", "users", "ratings"))


def daily_peak_streams(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return playbacks.daily_peak_streams(sessions)


def sessions_from_events(spark: SparkSession, root: str) -> DataFrame:
    events, movies = _tables(spark, root, "playback_events", "movies")
    return playbacks.sessions_from_events(events, movies)


# --------------------------------------------------------------------------
# Playback documents


def _ingest(spark: SparkSession, root: str, name: str):
    (landing,) = _tables(spark, root, "session_landing")
    store = TableStore(spark, job_dir(spark, name), new=True)
    sessions, quarantine = landing_io.ingest_records(landing)
    stored = run_together({
        "landed_sessions": lambda: store.replace("landed_sessions", sessions),
        "quarantine": lambda: store.replace("quarantine", quarantine),
    })
    return stored["landed_sessions"], stored["quarantine"]


def ingest_session_records(spark: SparkSession, root: str) -> DataFrame:
    """Type the landing documents; store valid rows and the quarantine apart."""
    return _ingest(spark, root, "ingest")[0]


def quarantine_session_records(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "quarantine")[1]


def account_sharing(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return playbacks.account_sharing(sessions)


def completion_curve(spark: SparkSession, root: str) -> DataFrame:
    (events,) = _tables(spark, root, "playback_events")
    return playbacks.completion_curve(events)


def experiment_lift(spark: SparkSession, root: str) -> DataFrame:
    users, sessions = _tables(spark, root, "users", "viewing_sessions")
    return experiments.experiment_lift(users, sessions)


def audience_cube(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = _tables(spark, root, "viewing_sessions")
    return audience.audience_cube(sessions)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    names = ("movies", "users", "viewing_sessions", "ratings")
    return governance.data_quality_report(dict(zip(names, _tables(spark, root, *names))))


#: What viewers may look for.
SEARCHES = ("calm family story", "funny kids episode", "dark twist", "night music", "Garden", "naïve", "очень")


def title_search(spark: SparkSession, root: str, searches: tuple[str, ...] = SEARCHES) -> DataFrame:
    """Store an index of all titles' words, then look up the ten best titles for each search."""
    movies, ratings = _tables(spark, root, "movies", "ratings")
    store = TableStore(spark, job_dir(spark, "title-search"), new=True)
    words = store.replace("title_words", search.title_words(movies, ratings))
    index = store.replace("title_index", search.title_index(words), Layout(cluster_by=("word",), sort_by=("word",)))
    return search.search_titles(index, movies, searches)


def update_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Merge the playbacks of all sources into a new warehouse and refresh its reports."""
    names = ("viewing_sessions", "session_landing", "playback_events", "movies", "users")
    tables = dict(zip(names, _tables(spark, root, *names)))
    return upkeep.update_warehouse(tables, _warehouse(spark, "update"), RUN_TS)


def erase_users(spark: SparkSession, root: str) -> DataFrame:
    """Store all tables without the accounts that are no longer active."""
    tables = dict(zip(upkeep.ACCOUNT_COLUMNS, _tables(spark, root, *upkeep.ACCOUNT_COLUMNS)))
    return upkeep.erase_users(tables, TableStore(spark, job_dir(spark, "erase"), new=True))


def append_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Store the sessions, then append the typed landing batch twice.

    The second append finds the batch applied and adds nothing.
    """
    sessions, landing = _tables(spark, root, "viewing_sessions", "session_landing")
    wh = _warehouse(spark, "append")
    pipeline.layout_sessions_by_date(sessions, wh.raw)
    batch = wh.raw.replace("batch", landing_io.ingest_records(landing)[0])  # read several times, so parsed only once
    pipeline.append_sessions(wh, batch)
    return pipeline.append_sessions(wh, batch)


def daily_rollup_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Build the rollup, then fold in the landing batch twice (second is a no-op)."""
    sessions, landing = _tables(spark, root, "viewing_sessions", "session_landing")
    wh = _warehouse(spark, "incremental")
    pipeline.layout_sessions_by_date(sessions, wh.raw)
    wh.curated.replace("daily_analytics", rollups.daily_rollup(wh.raw.read("viewing_sessions"), RUN_TS))
    batch = wh.raw.replace("batch", landing_io.ingest_records(landing)[0])  # read several times, so parsed only once
    later = RUN_TS + dt.timedelta(hours=1)
    pipeline.daily_rollup_incremental(wh, batch, later)
    return pipeline.daily_rollup_incremental(wh, batch, later)


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    names = ("viewing_sessions", "movies", "users", "ratings")
    tables = dict(zip(names, _tables(spark, root, *names)))
    return sql.sql_over_views(spark, tables, sql.HOURLY_POPULARITY_QUERY)


# --------------------------------------------------------------------------
# Streams over the raw folder, run until the available input is processed


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_quality_monitoring(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    base = job_dir(spark, "stream-quality")
    store = TableStore(spark, f"{base}/tables", new=True)
    stream = monitors.read_session_stream(spark, raw_stream_path(root, "viewing_sessions"))
    _await(monitors.stream_quality_monitoring(stream, store, f"{base}/checkpoint"))
    return store.read("quality_monitoring").orderBy(
        F.desc("session_count"), F.asc("quality"), F.asc("device_type")
    )


def stream_geo_distribution(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    base = job_dir(spark, "stream-geo")
    store = TableStore(spark, f"{base}/tables", new=True)
    stream = monitors.read_session_stream(spark, raw_stream_path(root, "viewing_sessions"))
    _await(monitors.stream_geo_distribution(stream, store, f"{base}/checkpoint"))
    return store.read("geo_distribution").orderBy(F.desc("total_views"), F.asc("user_country"))


def stream_windowed_metrics(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    base = job_dir(spark, "stream-windows")
    stream = monitors.read_session_stream(spark, raw_stream_path(root, "viewing_sessions"))
    _await(monitors.stream_windowed_metrics(stream, f"{base}/windows", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/windows")


def live_session_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Follow the playback events to their end; what is still running then."""
    configure(spark)
    base = job_dir(spark, "stream-playbacks")
    stream = monitors.read_event_stream(spark, raw_stream_path(root, "playback_events"))
    _await(monitors.stream_playbacks(stream, f"{base}/changes", f"{base}/checkpoint"))
    return monitors.live_session_analytics(spark.read.parquet(f"{base}/changes").drop("batch"))


def stream_ingest_sessions(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    base = job_dir(spark, "stream-ingest")
    stream = monitors.read_landing_stream(spark, raw_stream_path(root, "session_landing"))
    _await(*monitors.stream_ingest_sessions(
        stream, f"{base}/sessions", f"{base}/quarantine", f"{base}/checkpoint"
    ))
    return spark.read.parquet(f"{base}/sessions")


# --------------------------------------------------------------------------
# Synthetic data in the generators' default sizes

SEED = 7


def generate_movies(spark: SparkSession, root: str) -> DataFrame:
    """A synthetic catalog."""
    out = synthetic.generate_movies(spark, seed=SEED, as_of=RUN_TS)
    return out.select("id", "title", "genre", "sub_genres", "duration_minutes", "release_date", "rating",
                      "cast", "production_budget", "avg_rating", "total_views", "created_at")


def generate_users(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic subscribers, without their names and addresses."""
    out = synthetic.generate_users(spark, seed=SEED, as_of=RUN_TS)
    return out.select("id", "age", "gender", "country", "subscription_type", "signup_date",
                      "is_active", "preferred_genres", "created_at")


def generate_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic sessions over the given catalog and users."""
    movies, users = _tables(spark, root, "movies", "users")
    return synthetic.generate_sessions(movies, users, seed=SEED, as_of=RUN_TS).drop("created_at")


def generate_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic ratings on distinct pairs of the given catalog and users; fails if there are too few pairs."""
    movies, users = _tables(spark, root, "movies", "users")
    return synthetic.generate_ratings(movies, users, seed=SEED, as_of=RUN_TS)


def generate_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Generate and store a consistent star schema."""
    sizes = {"movies": 200, "users": 5000, "viewing_sessions": 50_000, "ratings": 20_000}
    store = TableStore(spark, job_dir(spark, "star-schema"), new=True)
    return synthetic.write_star_schema(spark, store, sizes, SEED, RUN_TS)
