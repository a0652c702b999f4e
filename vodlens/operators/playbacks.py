"""Playbacks as they run: finished sessions from player events, and streams running at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vodlens.operators.joins import join_dimension
from vodlens.session import ensure_checkpoint_dir, tidy_shuffles


def sessions_from_events(events: DataFrame, movies: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """One session row per playback that has finished.

    A playback has finished when its latest event is a ``stop``, or when it
    has been silent for more than ``idle_minutes`` at the time of the newest
    event of all.  Start and end are its first and last event; the other
    values are those of the last one.  ``completion_rate`` is the share of the
    title's length played, to 2 places, and null without a known length.
    Repeated and late events change nothing.
    """
    if idle_minutes < 0:
        raise ValueError(f"idle_minutes must not be negative, got {idle_minutes!r}")
    kept = ["event_type", "user_id", "movie_id", "position_minutes", "device_type", "quality", "buffering_count", "user_country"]
    played = events.groupBy(F.col("session_id").alias("id")).agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.max_by(F.struct(*kept), "event_time").alias("last"),
    )
    now = events.agg(F.max("event_time")).scalar()
    silent = F.col("end_time") < now - F.make_dt_interval(mins=F.lit(idle_minutes))
    finished = played.where((F.col("last.event_type") == "stop") | silent).select("id", "start_time", "end_time", "last.*")
    lengths = movies.select(F.col("id").alias("_title"), F.nullif("duration_minutes", F.lit(0)).alias("_length"))
    # Thirteen decimals tell every quotient of two ints from a tie at the third.
    share = F.col("position_minutes").cast("decimal(20,0)") / F.col("_length").cast("decimal(12,0)")
    return join_dimension(finished, lengths, F.col("movie_id") == F.col("_title"), "left").select(
        "id", "user_id", "movie_id", "start_time", "end_time", F.col("position_minutes").alias("watch_duration_minutes"),
        F.bround(share, 2).cast("double").alias("completion_rate"), "device_type", "quality", "buffering_count", "user_country",
    )


SESSIONS_FROM_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (received_at) FROM playback_events),
r AS (SELECT *, min(event_time) OVER (PARTITION BY session_id) AS first_time,
             row_number() OVER (PARTITION BY session_id ORDER BY event_time DESC) AS n FROM e),
l AS (SELECT r.*, 100 * CAST(position_minutes AS BIGINT) AS hundredfold, nullif(duration_minutes, 0) AS length
      FROM r LEFT JOIN movies m ON m.id = r.movie_id WHERE n = 1)
SELECT session_id AS id, user_id, movie_id, first_time AT TIME ZONE 'UTC' AS start_time,
       event_time AT TIME ZONE 'UTC' AS end_time, position_minutes AS watch_duration_minutes,
       (hundredfold // length + CASE WHEN 2 * (hundredfold % length) > length
          OR (2 * (hundredfold % length) = length AND (hundredfold // length) % 2 = 1) THEN 1 ELSE 0 END) / 100.0
         AS completion_rate,
       device_type, quality, buffering_count, user_country
FROM l WHERE event_type = 'stop' OR event_time < (SELECT max(event_time) FROM e) - INTERVAL 30 MINUTE
"""


def daily_peak_streams(sessions: DataFrame) -> DataFrame:
    """Per UTC date on which a session starts, the most sessions running at one instant, and when first.

    Each session id counts once, by its latest version.  It runs from its
    start up to, not including, its end; sessions without a later end are
    left out.  The running total is built from days, minutes and instants, so
    no task sees more than the changes within one minute, the minutes of one day,
    or the list of days.
    """
    latest = sessions.groupBy("id").agg(F.max_by(F.struct("start_time", "end_time"), "created_at").alias("s"))
    runs = latest.select("s.*").where("end_time > start_time")
    change = lambda at, by, begins: F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(begins).alias("begins"))
    start = F.col("start_time")
    changes = (
        # Midnight is an instant of its date even if nothing changes then.
        runs.select(F.inline(F.array(change(start, 1, 1), change(F.col("end_time"), -1, 0), change(F.date_trunc("day", start), 0, 0))))
        .groupBy("at").agg(F.sum("change").alias("change"), F.max("begins").alias("begins"))
        .withColumn("day", F.to_date("at")).withColumn("minute", F.date_trunc("minute", "at"))
    )
    before = lambda w: F.coalesce(F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = changes.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    days = minutes.groupBy("day").agg(F.sum("change").alias("change")).select("day", before(Window.orderBy("day")).alias("at_midnight"))
    minutes = minutes.select("day", "minute", before(Window.partitionBy("day").orderBy("minute")).alias("at_minute"))
    within = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    running = changes.withColumn("within", within).join(minutes, ["day", "minute"]).join(days, "day")
    streams = F.col("at_midnight") + F.col("at_minute") + F.col("within")
    return (
        running.groupBy("day").agg(F.min(F.struct((-streams).alias("least"), "at")).alias("peak"), F.max("begins").alias("begins"))
        .where("begins = 1").orderBy("day")
        .select(F.date_format("day", "yyyy-MM-dd").alias("date"), (-F.col("peak.least")).alias("peak_streams"), F.col("peak.at").alias("peak_time"))
    )


DAILY_PEAK_STREAMS_SQL = """
WITH s AS (SELECT DISTINCT ON (id) start_time AT TIME ZONE 'UTC' AS a, end_time AT TIME ZONE 'UTC' AS b
           FROM viewing_sessions ORDER BY id, created_at DESC),
r AS (SELECT * FROM s WHERE b > a),
t AS (SELECT a AS moment FROM r UNION SELECT date_trunc('day', a) FROM r),
n AS (SELECT moment, (SELECT count(*) FROM r WHERE a <= moment AND b > moment) AS streams FROM t)
SELECT strftime(moment, '%Y-%m-%d') AS date, max(streams) AS peak_streams, arg_min(moment, (-streams, moment)) AS peak_time
FROM n GROUP BY 1 ORDER BY 1
"""


def _overlapping(runs: DataFrame) -> DataFrame:
    """Those of ``runs`` that overlap another one of the same viewer.

    A session overlaps an earlier one if any of these ends after its start, and
    a later one if the next start comes before its end.  Both are looked up
    within the day, and between days from one row for each, so a viewer with
    very many sessions is spread over tasks.
    """
    runs = runs.withColumn("day", F.date_trunc("day", "start_time"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    by_day, by_start = Window.partitionBy("user_id").orderBy("day"), Window.partitionBy("user_id", "day").orderBy("start_time")
    days = (
        runs.groupBy("user_id", "day").agg(F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end"))
        .withColumn("end_before", F.max("last_end").over(earlier(by_day))).withColumn("start_after", F.lead("first_start").over(by_day))
        .where("end_before > first_start or start_after < last_end").select("user_id", "day", "end_before", "start_after")
    )
    near = runs.select("*", F.max("end_time").over(earlier(by_start)).alias("last_end"), F.lead("start_time").over(by_start).alias("next_start"))
    return near.join(days, ["user_id", "day"], "left").where(
        "greatest(last_end, end_before) > start_time or least(next_start, start_after) < end_time").select("id", "user_id", "start_time", "end_time", "country")


def account_sharing(sessions: DataFrame) -> DataFrame:
    """Accounts that several people use at once: viewers whose sessions overlap in time.

    Each session id counts once, by its latest version.  It runs from its
    start up to, not including, its end; sessions without a viewer or a later
    end are left out.  Per viewer with overlapping sessions: the most that run
    at one instant, how many overlap another one, how many of these overlap
    one from another country (compared without case and outer spaces; an
    unknown country differs from none), and the minutes during which at least
    two run.

    A session overlaps as many others as begin before its end, less those
    that end by its start.  Both numbers are running totals, summed by hour and
    then within the hour, so no pairs are formed and a viewer with very many
    sessions is spread over as many tasks as there are hours.  Most sessions
    overlap no other and change none of these figures, so they are left out first.
    """
    ensure_checkpoint_dir(sessions.sparkSession)
    country = F.lower(F.trim("user_country"))
    latest = sessions.groupBy("id").agg(F.max_by(F.struct("user_id", "start_time", "end_time", country.alias("country")), "created_at").alias("s"))
    with tidy_shuffles(sessions.sparkSession):
        runs = _overlapping(latest.select("id", "s.*").where("user_id is not null and end_time > start_time")).checkpoint()
    point = lambda at, start: F.struct(F.unix_micros(at).alias("at"), F.lit(start).alias("start"))
    points = runs.select("id", "user_id", "country", F.inline(F.array(point(F.col("start_time"), 1), point(F.col("end_time"), 0))))
    points = points.withColumn("hour", F.floor(F.col("at") / 3_600_000_000)).withColumn("known", F.col("country").isNotNull().cast("int"))

    def totals(rows: DataFrame, keys: list[str], names: dict[str, Column]) -> DataFrame:
        """Running totals at every point, those of the same instant and kind included; ends come before starts."""
        hours = rows.groupBy(*keys, "hour").agg(*(F.sum(c).alias(f"_{n}") for n, c in names.items()), F.min("at").alias("_at"))
        by_hour = Window.partitionBy(*keys).orderBy("hour")
        before = by_hour.rowsBetween(Window.unboundedPreceding, -1)
        hours = hours.select(*keys, "hour", F.lead("_at").over(by_hour).alias("next_hour"),
                             *(F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in names))
        within = Window.partitionBy(*keys, "hour").orderBy("at", "start")
        sums = rows.select("*", F.lead("at").over(within).alias("next_at"), *(F.sum(c).over(within).alias(n) for n, c in names.items()))
        return sums.join(hours, [*keys, "hour"]).select(
            *rows.columns, F.coalesce("next_at", "next_hour").alias("next_at"), *((F.col(n) + F.col(f"_{n}")).alias(n) for n in names))

    start, end = F.col("start"), 1 - F.col("start")
    every = totals(points, ["user_id"], {"starts": start, "ends": end, "known_starts": start * F.col("known"), "known_ends": end * F.col("known")})
    same = totals(points.where("known = 1").select("id", "user_id", "country", "at", "start", "hour"), ["user_id", "country"], {"starts": start, "ends": end})
    # One row for either end of a session: what began before the end, and what had ended by the start.
    others = lambda starts, ends: F.when(F.col("start") == 0, F.col(starts)).otherwise(-F.col(ends))
    both = every.select("user_id", "id", others("starts", "ends").alias("overlaps"), F.when(F.col("known") == 1, others("known_starts", "known_ends")).otherwise(0).alias("abroad"),
                        F.when(F.col("start") == 1, F.col("starts") - F.col("ends")).alias("running"),
                        F.when(F.col("starts") - F.col("ends") > 1, F.col("next_at") - F.col("at")).alias("shared"))
    own = same.select("user_id", "id", F.lit(0).alias("overlaps"), (-others("starts", "ends")).alias("abroad"), F.lit(None).alias("running"), F.lit(None).alias("shared"))
    per_session = both.union(own).groupBy("user_id", "id").agg(
        (F.sum("overlaps") - 1).alias("overlaps"), F.sum("abroad").alias("abroad"), F.max("running").alias("running"), F.sum("shared").alias("shared"))
    return (
        per_session.groupBy("user_id")
        .agg(F.max("running").alias("peak_streams"), F.count_if(F.col("overlaps") > 0).alias("overlapping_sessions"),
             F.count_if(F.col("abroad") > 0).alias("abroad_sessions"), (F.sum("shared") / F.lit(60e6)).alias("shared_minutes"))
        .where("overlapping_sessions > 0")
    )


ACCOUNT_SHARING_SQL = """
WITH latest AS (SELECT DISTINCT ON (id) * FROM viewing_sessions ORDER BY id, created_at DESC),
s AS (SELECT id, user_id, epoch_us(start_time) AS a, epoch_us(end_time) AS b, lower(trim(user_country)) AS country
      FROM latest WHERE user_id IS NOT NULL AND end_time > start_time),
pairs AS (SELECT x.user_id, x.id, bool_or(coalesce(x.country <> y.country, false)) AS abroad
          FROM s x JOIN s y ON x.user_id = y.user_id AND x.id <> y.id AND x.a < y.b AND y.a < x.b GROUP BY 1, 2),
counts AS (SELECT user_id, count(*) AS overlapping, count(*) FILTER (WHERE abroad) AS abroad FROM pairs GROUP BY 1),
instants AS (SELECT user_id, a AS moment FROM s UNION SELECT user_id, b FROM s),
steps AS (SELECT user_id, moment, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) AS following
          FROM instants WHERE user_id IN (SELECT user_id FROM counts)),
running AS (SELECT t.user_id, t.moment, t.following, count(*) AS n
            FROM steps t JOIN s ON s.user_id = t.user_id AND s.a <= t.moment AND s.b > t.moment GROUP BY ALL)
SELECT c.user_id, max(n) AS peak_streams, any_value(overlapping) AS overlapping_sessions, any_value(abroad) AS abroad_sessions,
       CAST(sum(following - moment) FILTER (WHERE n > 1) AS DOUBLE) / 60000000.0 AS shared_minutes
FROM counts c JOIN running r ON r.user_id = c.user_id GROUP BY c.user_id
"""


def completion_curve(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Per title, the share of viewers still watching after each minute (a Kaplan-Meier estimate).

    A playback is described by its latest event.  It has ended if that is a
    ``stop``, or if it has been silent for more than ``idle_minutes`` at the
    time of the newest event of all.  One still running has lasted at least as
    long as it has played, and counts as at risk up to there; without it, the
    curve of a new title would fall too fast.  Playbacks without a title or a
    position are left out.  Repeated and late events change nothing.

    One row per title and minute at which a playback ended.
    """
    last = events.groupBy("session_id").agg(
        F.max("event_time").alias("at"), F.max_by(F.struct("event_type", "movie_id", F.col("position_minutes").alias("minute")), "event_time").alias("last"))
    now = events.agg(F.max("event_time")).scalar()
    stopped = F.coalesce(F.col("last.event_type") == "stop", F.lit(False)) | (F.col("at") < now - F.make_dt_interval(mins=F.lit(idle_minutes)))
    minutes = (
        last.select("last.movie_id", "last.minute", stopped.alias("stopped")).where("movie_id is not null and minute is not null")
        .groupBy("movie_id", "minute").agg(F.count("*").alias("playbacks"), F.count_if("stopped").alias("ended"))
    )
    by_minute = Window.partitionBy("movie_id").orderBy("minute")
    at_risk = F.sum("playbacks").over(Window.partitionBy("movie_id").orderBy(F.desc("minute")))
    left = minutes.select("movie_id", "minute", at_risk.alias("at_risk"), "ended").where("ended > 0")
    # A product over the minutes so far, as a sum of logarithms; nobody is left after a minute at which all ended.
    logs = F.sum(F.when(F.col("ended") < F.col("at_risk"), F.log1p(-F.col("ended") / F.col("at_risk")))).over(by_minute)
    share = F.when(F.col("ended") == F.col("at_risk"), 0.0).otherwise(F.exp(logs))
    return left.select("movie_id", "minute", "at_risk", "ended", share.alias("share_watching"))


COMPLETION_CURVE_SQL = """
WITH p AS (SELECT DISTINCT ON (session_id) * FROM playback_events ORDER BY session_id, event_time DESC),
s AS (SELECT movie_id, position_minutes AS minute,
             coalesce(event_type = 'stop', false) OR event_time < (SELECT max(event_time) FROM playback_events) - INTERVAL 30 MINUTE AS stopped
      FROM p WHERE movie_id IS NOT NULL AND position_minutes IS NOT NULL),
e AS (SELECT movie_id, minute, count(*) AS ended FROM s WHERE stopped GROUP BY 1, 2),
r AS (SELECT e.movie_id, e.minute, count(*) AS at_risk, any_value(ended) AS ended
      FROM e JOIN s ON s.movie_id = e.movie_id AND s.minute >= e.minute GROUP BY 1, 2)
SELECT movie_id, minute, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY movie_id ORDER BY minute) AS share_watching
FROM r
"""
