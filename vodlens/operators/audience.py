"""What viewers think and do: scores per title, weeks they come back, titles to suggest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vodlens.operators.joins import small_side
from vodlens.operators.reports import SKETCH_LG_K
from vodlens.session import ensure_checkpoint_dir, tidy_shuffles

#: So many viewers at most, each with so many titles at least, are kept out of the pairs of titles that are counted one by one.
BUSY_VIEWERS, BUSY_TITLES = 4, 1000
#: Rows that a task adds up, about: pairs of titles, or shares of scores.
TASK_ROWS = 500_000
#: Added to the score of a watched title; no score comes near it.
SEEN = -(1 << 60)


def title_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per title, the viewers who rated it, their mean score and its population standard deviation.

    Only scores of 1 to 10 count, and of a viewer's scores of a title the latest.
    """
    latest = (
        ratings.where(F.col("rating").between(1, 10)).groupBy("movie_id", "user_id")
        .agg(F.max_by("rating", F.struct("rating_date", "created_at", "id")).cast("decimal(18,0)").alias("score"))
    )
    n, total, squares = F.col("n").cast("decimal(18,0)"), F.col("total"), F.col("squares")
    # Whole numbers up to the last step, so the order of the rows plays no part.
    spread = F.sqrt((n * squares - total * total).cast("double")) / F.col("n")
    return (
        latest.groupBy("movie_id")
        .agg(F.count("*").alias("n"), F.sum("score").cast("decimal(18,0)").alias("total"),
             F.sum(F.col("score") * F.col("score")).cast("decimal(18,0)").alias("squares"))
        .select("movie_id", F.col("n").alias("ratings_count"), (total.cast("double") / F.col("n")).alias("avg_score"),
                spread.alias("score_spread"))
    )


TITLE_RATING_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (movie_id, user_id) movie_id, rating FROM ratings WHERE rating BETWEEN 1 AND 10
           ORDER BY movie_id, user_id, rating_date DESC, created_at DESC, id DESC)
SELECT movie_id, count(*) AS ratings_count, avg(rating) AS avg_score, stddev_pop(rating) AS score_spread
FROM r GROUP BY 1
"""


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Viewers who come back, by the week of their first session and the weeks since.

    Weeks are UTC and start on Monday.  Weeks in which nobody of a cohort
    returns have no row.
    """
    week = F.to_date(F.date_trunc("week", "start_time"))
    weeks = sessions.where("user_id is not null").select("user_id", week.alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy("cohort_week", "week").agg(F.count("*").alias("active_viewers"))
    # Everyone of a cohort is active in its first week.
    viewers = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_viewers"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_viewers", viewers).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "cohort_viewers", "active_viewers",
        (F.col("active_viewers") / F.col("cohort_viewers")).alias("retention_rate"),
    ).orderBy("cohort_week", "weeks_since")


WEEKLY_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time AT TIME ZONE 'UTC') AS DATE) AS week
           FROM viewing_sessions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
c AS (SELECT cohort_week, count(*) AS cohort_viewers FROM f GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_viewers,
       count(*) AS active_viewers, count(*) / cohort_viewers AS retention_rate
FROM w JOIN f USING (user_id) JOIN c USING (cohort_week) GROUP BY cohort_week, week, cohort_viewers ORDER BY 1, 2
"""


def _numbered(keys: DataFrame, key: str, number: str) -> DataFrame:
    """``keys`` in order of ``key``, with a whole number that rises with it."""
    return keys.orderBy(key).withColumn(number, F.monotonically_increasing_id()).checkpoint()


def _closeness(both: Column, viewers: str, other_viewers: str) -> Column:
    """Viewers of both titles among those of either, in whole millionths."""
    return F.floor(1_000_000 * both / (F.col(viewers) + F.col(other_viewers) - both))


def _close_by_busy_viewers(titles: DataFrame, neighbours: int) -> DataFrame:
    """For each title, the ``neighbours`` closest ones or more, if only the busy viewers had watched two titles both.

    How close two titles are then depends on their numbers of viewers and on
    which busy viewers they have (``busy``, a bit for each).  So titles are
    compared by kind, and of each kind the first few are enough.
    """
    enough = neighbours + 1  # a title is not its own neighbour
    kind = Window.partitionBy("busy", "viewers").orderBy("title")
    first = titles.where("busy > 0").withColumn("place", F.row_number().over(kind)).where(F.col("place") <= enough)
    kinds = first.groupBy("busy", "viewers").agg(F.sort_array(F.collect_list("title")).alias("first")).checkpoint()
    # Fewer viewers make a title closer: beyond those that fill the list, only equally close ones matter.
    upto = Window.partitionBy("busy").orderBy("viewers").rowsBetween(Window.unboundedPreceding, -1)
    full = kinds.withColumn("before", F.coalesce(F.sum(F.size("first")).over(upto), F.lit(0))).where(F.col("before") < enough)
    full = full.groupBy("busy").agg(F.max("viewers").alias("last"))
    others = kinds.join(full, "busy").toDF("other_busy", "other_viewers", "others", "last")
    both = F.bit_count(F.col("busy").bitwiseAND(F.col("other_busy"))).cast("long")
    near = (
        kinds.select("busy", "viewers").join(F.broadcast(others), both > 0)
        .withColumn("closeness", _closeness(both, "viewers", "other_viewers"))
        .where((F.col("closeness") > 0) & (F.col("closeness") >= _closeness(both, "viewers", "last")))
        .groupBy("busy", "viewers", "closeness").agg(F.slice(F.sort_array(F.flatten(F.collect_list("others"))), 1, enough).alias("others"))
        .select("busy", "viewers", "closeness", F.explode("others").alias("other"))
    )
    closest = Window.partitionBy("busy", "viewers").orderBy(F.desc("closeness"), "other")
    near = near.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= enough)
    return titles.join(near, ["busy", "viewers"]).where("title != other").select("title", "other", "closeness")


def recommend_titles(sessions: DataFrame, movies: DataFrame, top_n: int = 10, neighbours: int = 20) -> DataFrame:
    """For every viewer, the unwatched titles closest to what they have watched.

    Two titles are as close as the viewers of both are many among the viewers of either,
    in whole millionths.  Each title has its ``neighbours`` closest titles; a
    title scores, for a viewer, its closeness to all watched titles that have
    it as a neighbour.  Equal scores rank by id.

    The titles of each viewer are paired, and the pairs counted before the
    shuffle.  Shared accounts may have watched most of the catalog, so the
    ``BUSY_VIEWERS`` viewers with most titles are left out there: they are
    added to the pairs found, and pairs that only they watched are compared by
    kind of title.  The result is the same.

    Few plays make many pairs and scores, so the number of tasks follows from
    the rows that are made, not from the size of the plays (``TASK_ROWS``).
    """
    if top_n < 1 or neighbours < 1:
        raise ValueError(f"top_n and neighbours must be at least 1, got {top_n!r} and {neighbours!r}")
    spark = sessions.sparkSession
    ensure_checkpoint_dir(spark)
    with tidy_shuffles(spark):
        watched = (
            sessions.where("user_id is not null").select("user_id", "movie_id").distinct()
            .join(movies.select(F.col("id").alias("movie_id")), "movie_id", "left_semi").select("user_id", "movie_id").checkpoint()
        )
        # Numbers take less room than ids in the many pairs.
        ids = _numbered(watched.select("movie_id").distinct(), "movie_id", "title")
        users = _numbered(watched.groupBy("user_id").agg(F.count("*").alias("titles")), "user_id", "viewer")
        plays = watched.join(small_side(ids), "movie_id").join(small_side(users.drop("titles")), "user_id").select("viewer", "title").checkpoint()

        busy = [r["viewer"] for r in users.where(F.col("titles") >= BUSY_TITLES).orderBy(F.desc("titles"), "viewer").limit(BUSY_VIEWERS).collect()]
        bit = sum((F.when(F.col("viewer") == v, 1 << i).otherwise(0) for i, v in enumerate(busy)), F.lit(0))
        titles = plays.groupBy("title").agg(F.count("*").alias("viewers"), F.bit_or(bit).alias("busy")).checkpoint()

        is_busy, n = F.col("viewer").isin(busy), F.col("titles")
        n_plays, n_pairs = users.agg(F.sum(n), F.sum(F.when(~is_busy, n * (n + 1) / 2))).first()
        others = plays.where(~is_busy).repartition(1 + int(n_pairs or 0) // TASK_ROWS, "viewer")
        pairs = (
            others.join(others.withColumnRenamed("title", "other"), "viewer").where("title < other")
            .groupBy("title", "other").agg(F.count("*").alias("both"))
        )
        known = small_side(titles)
        both = F.col("both") + F.bit_count(F.col("busy").bitwiseAND(F.col("other_busy")))
        close = (
            pairs.join(known, "title").join(known.toDF("other", "other_viewers", "other_busy"), "other")
            .withColumn("closeness", _closeness(both, "viewers", "other_viewers")).where("closeness > 0")
            .select(F.inline(F.array(F.struct("title", "other", "closeness"), F.struct(F.col("other").alias("title"), F.col("title").alias("other"), "closeness"))))
        )
        nearest = Window.partitionBy("title").orderBy(F.desc("closeness"), "other")
        if busy:
            # A pair may come from both sides; the busy viewers alone never make it closer than it is.
            close = close.union(_close_by_busy_viewers(titles, neighbours))
            close = close.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= 2 * neighbours)
            close = close.groupBy("title", "other").agg(F.max("closeness").alias("closeness"))
        close = close.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours).drop("place").checkpoint()

        n_scores = (n_plays or 0) + (close.join(known, "title").agg(F.sum("viewers")).first()[0] or 0)
        scores = plays.join(close, "title").select("viewer", F.col("other").alias("title"), "closeness")
        # No sum of closeness is below zero, so a watched title stays there.
        scores = scores.union(plays.select("viewer", "title", F.lit(SEEN)))
        # All scores of a viewer meet in one task, which passes on the best; those of busy viewers are spread by title.
        scores = scores.withColumn("spread", F.when(is_busy, F.col("title"))).repartition(1 + n_scores // TASK_ROWS, "viewer", "spread")
        scores = scores.groupBy("viewer", "spread", "title").agg(F.sum("closeness").alias("score")).where("score > 0")
        best = Window.partitionBy("viewer").orderBy(F.desc("score"), "title")
        ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n).checkpoint()
    return ranked.join(small_side(ids), "title").join(small_side(users), "viewer").select("user_id", "movie_id", "score", "rank")


RECOMMEND_TITLES_SQL = """
WITH w AS (SELECT DISTINCT user_id, movie_id FROM viewing_sessions
           WHERE user_id IS NOT NULL AND movie_id IN (SELECT id FROM movies)),
v AS (SELECT movie_id, count(*) AS n FROM w GROUP BY 1),
p AS (SELECT a.movie_id AS a, b.movie_id AS b, count(*) AS n FROM w a JOIN w b USING (user_id)
      WHERE a.movie_id <> b.movie_id GROUP BY 1, 2),
c AS (SELECT a, b, 1000000 * p.n // (x.n + y.n - p.n) AS closeness
      FROM p JOIN v x ON x.movie_id = a JOIN v y ON y.movie_id = b),
k AS (SELECT * FROM c WHERE closeness > 0
      QUALIFY row_number() OVER (PARTITION BY a ORDER BY closeness DESC, b) <= 20),
s AS (SELECT user_id, b AS movie_id, CAST(sum(closeness) AS BIGINT) AS score FROM w JOIN k ON a = movie_id GROUP BY 1, 2)
SELECT user_id, movie_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank
FROM s ANTI JOIN w USING (user_id, movie_id) QUALIFY rank <= 10
"""


def audience_cube(sessions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Views and viewers for every mix of week, country, device and plan.

    One row per combination of values, for each of the 16 subsets of the four
    dimensions; those left out are null.  ``level`` tells the subsets apart:
    8 for the week, 4 for the country, 2 for the device and 1 for the plan,
    if left out, so 0 is the finest and 15 the total.  ``total_views`` is
    exact, ``unique_users`` an estimate (its standard error is below 1 %).

    The sessions are read and grouped once, at the finest level, with a sketch
    of the viewers in each group.  All other levels are unions of these.
    """
    week = F.date_trunc("week", "start_time").cast("date").alias("week")
    dimensions = ["week", "user_country", "device_type", "subscription_type"]
    finest = sessions.groupBy(week, *dimensions[1:]).agg(F.count("*").alias("views"), F.hll_sketch_agg("user_id", lg_k).alias("viewers"))
    return finest.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("views").alias("total_views"),
        F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("unique_users"),
    ).select("level", *dimensions, "total_views", "unique_users")


#: The same with exact viewers.
AUDIENCE_CUBE_SQL = """
WITH s AS (SELECT CAST(date_trunc('week', start_time AT TIME ZONE 'UTC') AS DATE) AS week, user_country, device_type, subscription_type, user_id
           FROM viewing_sessions)
SELECT CAST(grouping(week, user_country, device_type, subscription_type) AS INTEGER) AS level, week, user_country, device_type, subscription_type,
       count(*) AS total_views, count(DISTINCT user_id) AS unique_users
FROM s GROUP BY CUBE (week, user_country, device_type, subscription_type)
"""
