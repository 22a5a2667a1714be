"""How fast each arm converts after the first visit, for users observed over different spans.

Users who joined late, or whose experiment still runs, were watched for a shorter
time.  Each counts as at risk of converting only for the days observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.operators.cohort import COHORT_CTE
from splitscope.operators.validity import mismatch
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec


def days_observed(visits: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Per user of either arm: whole ``days`` from their first valid visit to their first conversion or the end of
    observation, and whether they ``converted``.

    An experiment is observed to its registered end, or to its latest visit while it runs.
    One aggregation by user finds both visits, so a hot account is one row per map task.  The ends, one row per
    experiment, go to every task: a join by experiment would sort all users of one in a single task.
    """
    latest = visits.groupBy(spec.experiment).agg(F.max(spec.ts).alias("latest"))
    ends = experiments.select(spec.experiment, "end_ts").join(latest, spec.experiment, "left")
    ends = ends.select(spec.experiment, F.coalesce("end_ts", "latest").alias("end"))
    valid = visits.where(~mismatch(spec) & F.col(spec.user).isNotNull())
    users = valid.groupBy(*spec.unit_keys).agg(
        F.min(F.struct(*spec.rank_columns)).alias("first"), F.min(F.when(F.col(spec.outcome) == 1, F.col(spec.ts))).alias("conversion"))
    users = users.select(*spec.unit_keys, F.col(f"first.{spec.arm}").alias(spec.arm), F.col(f"first.{spec.ts}").alias("start"), "conversion")
    users = users.join(F.broadcast(ends), spec.experiment).where(F.col(spec.arm).isin(spec.control, spec.treatment) & (F.col("start") <= F.col("end")))
    converted = F.coalesce(F.col("conversion") <= F.col("end"), F.lit(False))
    until = F.when(converted, F.col("conversion")).otherwise(F.col("end"))
    return users.select(*spec.unit_keys, spec.arm, F.timestamp_diff("DAY", F.col("start"), until).alias("days"), converted.alias("converted"))


def time_to_conversion(visits: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of each arm converted by day, as if all users had been observed (Kaplan-Meier), and a log-rank test of the arms.

    The windows run over one row per experiment and day.
    """
    keys = list(spec.partition_keys)
    sides = {"c": spec.control, "t": spec.treatment}
    users = days_observed(visits, experiments, spec)
    days = users.groupBy(*keys, F.col("days").alias("day")).agg(*[
        F.count_if((F.col(spec.arm) == label) & condition).alias(f"{name}_{side}")
        for side, label in sides.items() for name, condition in (("left", F.lit(True)), ("x", F.col("converted")))])
    onwards = Window.partitionBy(*keys).orderBy(F.desc("day"))
    days = days.withColumns({f"n_{side}": F.sum(f"left_{side}").over(onwards) for side in sides})

    so_far, all_days = Window.partitionBy(*keys).orderBy("day"), Window.partitionBy(*keys)
    nt, n, e = F.col("n_t").cast("double"), (F.col("n_c") + F.col("n_t")).cast("double"), (F.col("x_c") + F.col("x_t")).cast("double")
    several = n > 1
    surplus = F.sum(F.when(several, F.col("x_t") - e * nt / n)).over(all_days)
    variance = F.sum(F.when(several, e * nt * (n - nt) * (n - e) / (n * n * (n - 1)))).over(all_days)
    unconverted = {f"s_{side}": F.product(F.coalesce(1 - F.try_divide(F.col(f"x_{side}"), F.col(f"n_{side}")), F.lit(1.0))).over(so_far) for side in sides}
    days = days.withColumns({"logrank_z": surplus / F.nullif(F.sqrt(variance), F.lit(0.0)), **unconverted})
    rows = F.array(*[F.struct(
        F.lit(label).alias(spec.arm), F.col(f"left_{side}").alias("leaving"), F.col(f"n_{side}").alias("at_risk"),
        F.col(f"x_{side}").alias("conversions"), (100 * (1 - F.col(f"s_{side}"))).alias("converted_pct")) for side, label in sides.items()])
    found = days.select(*keys, "day", "logrank_z", F.inline(rows)).where("leaving > 0")
    return found.select(*keys, spec.arm, "day", "at_risk", "conversions", "converted_pct", "logrank_z")


# Reference SQL (DuckDB dialect) over ``visits`` and ``experiments``.

TIME_TO_CONVERSION_SQL = COHORT_CTE + """, ends AS (
    SELECT x.experiment_id, coalesce(any_value(x.end_ts), max(v.timestamp)) AS e
    FROM experiments x LEFT JOIN visits v ON v.experiment_id = x.experiment_id GROUP BY x.experiment_id
), users AS (
    SELECT c.experiment_id, c.group_name, c.timestamp AS t, e,
           (SELECT min(v.timestamp) FROM valid_visits v WHERE v.experiment_id = c.experiment_id AND v.user_id = c.user_id
             AND v.converted = 1 AND v.timestamp <= e) AS x
    FROM cohort c JOIN ends USING (experiment_id)
    WHERE c.user_id IS NOT NULL AND c.timestamp <= e AND c.group_name IN ('control', 'treatment')
), spans AS (
    SELECT experiment_id, group_name, x IS NOT NULL AS converted,
           CAST((epoch_us(coalesce(x, e)) - epoch_us(t)) // 86400000000 AS BIGINT) AS day FROM users
), days AS (SELECT DISTINCT experiment_id, day FROM spans), risk AS (
    SELECT d.experiment_id, d.day, a.group_name, count(s.day) AS n, count(s.day) FILTER (WHERE s.day = d.day AND s.converted) AS x,
           count(s.day) FILTER (WHERE s.day = d.day) AS leaving
    FROM days d CROSS JOIN (VALUES ('control'), ('treatment')) a(group_name)
    LEFT JOIN spans s ON s.experiment_id = d.experiment_id AND s.group_name = a.group_name AND s.day >= d.day GROUP BY ALL
), both_arms AS (
    SELECT experiment_id, day, CAST(sum(n) AS DOUBLE) AS n, CAST(sum(x) AS DOUBLE) AS e,
           sum(n) FILTER (WHERE group_name = 'treatment') AS nt, sum(x) FILTER (WHERE group_name = 'treatment') AS et
    FROM risk GROUP BY ALL
), tested AS (
    SELECT experiment_id, sum(et - e * nt / n) / NULLIF(sqrt(sum(e * nt * (n - nt) * (n - e) / (n * n * (n - 1)))), 0) AS logrank_z
    FROM both_arms WHERE n > 1 GROUP BY experiment_id
)
SELECT r.experiment_id, r.group_name, r.day, r.n AS at_risk, r.x AS conversions,
       100 * (1 - (SELECT product(1 - CAST(b.x AS DOUBLE) / b.n) FROM risk b
                   WHERE b.experiment_id = r.experiment_id AND b.group_name = r.group_name AND b.day <= r.day AND b.n > 0)) AS converted_pct,
       logrank_z
FROM risk r LEFT JOIN tested USING (experiment_id) WHERE r.leaving > 0"""
