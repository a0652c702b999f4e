"""A/B tests: compare two randomly split groups of viewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vodlens.functions.measures import mean, total

#: Half the width of a 95 % confidence interval, in standard errors.
Z = 1.96


def in_treatment(experiment: str, user_id: Column) -> Column:
    """Whether a viewer sees the new version: half of them do, drawn anew for each experiment, and the same ones every time."""
    return F.substring(F.sha2(F.concat(F.lit(f"{experiment}:"), user_id), 256), 1, 1) >= "8"


def experiment_lift(users: DataFrame, sessions: DataFrame, experiment: str = "exp1", start=None) -> DataFrame:
    """How much more, or less, the treatment group watches than the control group.

    Three rows, each about one number per viewer: ``sessions``,
    ``watch_minutes`` (both 0 for viewers without any) and ``completion``, the
    mean share watched (viewers without one are left out).  Each session id
    counts once, by its latest version, and only if it starts at or after
    ``start``.  ``ci_low`` and ``ci_high`` bound the difference of the means with
    95 % confidence; they are null if a group has fewer than two viewers.

    Viewers, not sessions, are drawn at random, so the spread is taken over
    viewers.  One of them may have very many sessions; these are added up before
    they are shuffled.
    """
    latest = sessions.groupBy("id").agg(F.max_by(F.struct("user_id", "start_time", "watch_duration_minutes", "completion_rate"), "created_at").alias("s")).select("s.*")
    if start is not None:
        latest = latest.where(F.col("start_time") >= F.lit(start).cast("timestamp"))
    per_user = latest.where("user_id is not null").groupBy("user_id").agg(
        F.count("*").alias("sessions"), total("watch_duration_minutes").alias("watch_minutes"), mean("completion_rate").alias("completion"))
    viewers = users.select(F.col("id").alias("user_id"), F.coalesce(in_treatment(experiment, F.col("id")), F.lit(False)).alias("treated")).join(per_user, "user_id", "left")
    numbers = {
        "sessions": F.coalesce("sessions", F.lit(0)), "watch_minutes": F.coalesce("watch_minutes", F.lit(0)), "completion": F.col("completion"),
    }
    groups = {"control": ~F.col("treated"), "treatment": F.col("treated")}
    values = {(m, g): F.when(inside, value.cast("double")) for m, value in numbers.items() for g, inside in groups.items()}
    summary = viewers.agg(*(f(v).alias(f"{m}_{g}_{name}") for (m, g), v in values.items()
                            for name, f in (("users", F.count), ("mean", F.avg), ("variance", F.var_samp))))

    def row(metric: str) -> Column:
        value = lambda g, name: F.col(f"{metric}_{g}_{name}")
        difference = value("treatment", "mean") - value("control", "mean")
        error = F.sqrt(sum(value(g, "variance") / F.nullif(value(g, "users"), F.lit(0)) for g in groups))
        enough = F.least(*(value(g, "users") for g in groups)) > 1
        columns = {f"{g}_{name}": value(g, name) for name in ("users", "mean") for g in groups}
        columns |= {"difference": difference, "ci_low": F.when(enough, difference - Z * error), "ci_high": F.when(enough, difference + Z * error)}
        return F.struct(F.lit(metric).alias("metric"), *(c.alias(n) for n, c in columns.items()))

    return summary.select(F.inline(F.array(*map(row, numbers))))


EXPERIMENT_LIFT_SQL = """
WITH s AS (SELECT DISTINCT ON (id) * FROM viewing_sessions ORDER BY id, created_at DESC),
p AS (SELECT user_id, count(*) AS n, coalesce(sum(watch_duration_minutes), 0) AS minutes, avg(completion_rate) AS completion
      FROM s WHERE user_id IS NOT NULL GROUP BY 1),
u AS (SELECT left(sha256('exp1:' || id), 1) >= '8' AS treated, coalesce(n, 0) AS n, coalesce(minutes, 0) AS minutes, completion
      FROM users LEFT JOIN p ON user_id = id),
m AS (SELECT 'sessions' AS metric, treated, n AS x FROM u UNION ALL SELECT 'watch_minutes', treated, minutes FROM u
      UNION ALL SELECT 'completion', treated, completion FROM u),
g AS (SELECT metric, count(x) FILTER (WHERE NOT treated) AS control_users, count(x) FILTER (WHERE treated) AS treatment_users,
             avg(x) FILTER (WHERE NOT treated) AS control_mean, avg(x) FILTER (WHERE treated) AS treatment_mean,
             var_samp(x) FILTER (WHERE NOT treated) AS vc, var_samp(x) FILTER (WHERE treated) AS vt FROM m GROUP BY 1)
SELECT metric, control_users, treatment_users, control_mean, treatment_mean, treatment_mean - control_mean AS difference,
       treatment_mean - control_mean - 1.96 * sqrt(vc / control_users + vt / treatment_users) AS ci_low,
       treatment_mean - control_mean + 1.96 * sqrt(vc / control_users + vt / treatment_users) AS ci_high
FROM g
"""
