"""Does a lift last, and does it depend on other experiments?

``novelty_effect_test`` fits each arm's conversion over time;
``experiment_interaction`` compares an experiment's lift between the arms of
another one that the same users saw.  Both reduce the cohort to small tables of
counts first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions.calendar import visit_date
from splitscope.operators.cohort import COHORT_CTE
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec

TREND_Z = 1.960


def _converted(spec: ExperimentSpec):
    return F.when(F.col(spec.outcome) == 1, 1).otherwise(0)


def novelty_effect_test(cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Whether the lift fades or grows: difference between the arms' least-squares slopes of conversion over days.

    Figures are NULL when an arm has fewer than three users or a single day.
    """
    keys = list(spec.partition_keys)
    users = cohort.where(F.col(spec.arm).isin(spec.control, spec.treatment) & F.col(spec.ts).isNotNull())
    daily = users.groupBy(*keys, spec.arm, visit_date(spec.ts).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_converted(spec)).alias("y"))
    t = F.datediff("day", F.min("day").over(Window.partitionBy(*keys))).cast("long")
    daily = daily.withColumn("t", t)

    sums = {"n": F.col("n"), "y": F.col("y"), "t": F.col("n") * F.col("t"), "tt": F.col("n") * F.col("t") * F.col("t"), "ty": F.col("t") * F.col("y")}
    arms = {"c": spec.control, "t": spec.treatment}
    fitted = daily.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col(spec.arm) == label, value)), F.lit(0)).cast("double").alias(f"{name}_{side}")
        for side, label in arms.items() for name, value in sums.items()])
    for side in arms:
        n, y, t, tt, ty = (F.col(f"{name}_{side}") for name in sums)
        fitted = fitted.withColumns({"xx": n * tt - t * t, "xy": n * ty - t * y, "yy": n * y - y * y})
        enough = (n >= 3) & (F.col("xx") > 0)
        residual = F.greatest(F.col("xx") * F.col("yy") - F.col("xy") * F.col("xy"), F.lit(0.0))
        fitted = fitted.withColumn(f"b_{side}", F.when(enough, F.col("xy") / F.col("xx"))).withColumns({
            f"a_{side}": F.when(enough, (y - F.col(f"b_{side}") * t) / n),
            f"s2_{side}": F.when(enough & (n > 2), residual / (F.col("xx") * F.col("xx") * (n - 2)))})
    change = F.col("b_t") - F.col("b_c")
    z = change / F.nullif(F.sqrt(F.col("s2_t") + F.col("s2_c")), F.lit(0.0))
    return fitted.select(
        *keys,
        (100 * (F.col("a_t") - F.col("a_c"))).alias("first_day_lift_pct"),
        (100 * change).alias("lift_change_per_day_pct"),
        z.alias("z_score"),
        F.when(z <= -TREND_Z, "fading").when(z >= TREND_Z, "growing").otherwise("steady").alias("trend"),
    )


def experiment_interaction(cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Each experiment's lift within either arm of every other experiment that shares users with it.

    Users with the same arms and outcomes everywhere are counted first; only
    those few profiles are expanded into pairs of experiments.
    """
    seen = F.struct(F.col(spec.experiment).alias("e"), (F.col(spec.arm) == spec.treatment).alias("t"), _converted(spec).alias("y"))
    profiles = (
        cohort.where(F.col(spec.arm).isin(spec.control, spec.treatment) & F.col(spec.user).isNotNull() & F.col(spec.experiment).isNotNull())
        .groupBy(spec.user).agg(F.sort_array(F.collect_list(seen)).alias("profile"))
        .where(F.size("profile") > 1)
        .groupBy("profile").agg(F.count(F.lit(1)).alias("users")))
    pairs = profiles.withColumn("own", F.explode("profile")).withColumn("other", F.explode("profile")).where("own.e <> other.e")

    cells = {own + other: (F.col("own.t") == (own == "t")) & (F.col("other.t") == (other == "t")) for own in "ct" for other in "ct"}
    counted = pairs.groupBy(F.col("own.e").alias(spec.experiment), F.col("other.e").alias("other_experiment_id")).agg(
        F.sum("users").alias("shared_users"),
        *[F.sum(F.when(inside, F.col("users"))).alias(f"n_{cell}") for cell, inside in cells.items()],
        *[F.sum(F.when(inside, F.col("users") * F.col("own.y"))).alias(f"x_{cell}") for cell, inside in cells.items()])
    p = {cell: F.col(f"x_{cell}") / F.col(f"n_{cell}") for cell in cells}
    variance = sum((p[cell] * (1 - p[cell]) / F.col(f"n_{cell}") for cell in cells), F.lit(0.0))
    in_control, in_treatment = 100 * (p["tc"] - p["cc"]), 100 * (p["tt"] - p["ct"])
    return counted.select(
        spec.experiment, "other_experiment_id", "shared_users",
        in_control.alias("lift_other_control_pct"),
        in_treatment.alias("lift_other_treatment_pct"),
        (in_treatment - in_control).alias("interaction_pct"),
        ((in_treatment - in_control) / F.nullif(100 * F.sqrt(variance), F.lit(0.0))).alias("z_score"),
    )


# Reference SQL (DuckDB dialect) over a table named ``visits``.

NOVELTY_EFFECT_TEST_SQL = COHORT_CTE + """, users AS (
    SELECT experiment_id, group_name, CASE WHEN converted = 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS y,
           date_diff('day', min(timestamp::DATE) OVER (PARTITION BY experiment_id), timestamp::DATE)::DOUBLE AS t
    FROM cohort WHERE group_name IN ('control', 'treatment') AND timestamp IS NOT NULL
), lines AS (
    SELECT experiment_id, group_name, count(*) AS n, count(DISTINCT t) AS days, regr_slope(y, t) AS b,
           regr_intercept(y, t) AS a, regr_sxx(y, t) AS sxx, regr_syy(y, t) AS syy, regr_sxy(y, t) AS sxy
    FROM users GROUP BY ALL
), fits AS (
    SELECT *, greatest(syy - b * sxy, 0) / (n - 2) / sxx AS s2 FROM lines WHERE n >= 3 AND days > 1
), compared AS (
    SELECT e.experiment_id, 100 * (t.a - c.a) AS first_day_lift_pct, 100 * (t.b - c.b) AS lift_change_per_day_pct,
           (t.b - c.b) / NULLIF(sqrt(t.s2 + c.s2), 0) AS z_score
    FROM (SELECT DISTINCT experiment_id FROM users) e
    LEFT JOIN fits c ON c.experiment_id = e.experiment_id AND c.group_name = 'control'
    LEFT JOIN fits t ON t.experiment_id = e.experiment_id AND t.group_name = 'treatment'
)
SELECT *, CASE WHEN z_score <= -1.960 THEN 'fading' WHEN z_score >= 1.960 THEN 'growing' ELSE 'steady' END AS trend
FROM compared"""

EXPERIMENT_INTERACTION_SQL = COHORT_CTE + """, users AS (
    SELECT experiment_id, user_id, group_name AS arm, CASE WHEN converted = 1 THEN 1 ELSE 0 END AS y
    FROM cohort WHERE group_name IN ('control', 'treatment') AND user_id IS NOT NULL
), cells AS (
    SELECT a.experiment_id, b.experiment_id AS other_experiment_id, a.arm, b.arm AS other_arm, count(*) AS n, avg(a.y) AS p
    FROM users a JOIN users b ON a.user_id = b.user_id AND a.experiment_id <> b.experiment_id GROUP BY ALL
), lifts AS (
    SELECT experiment_id, other_experiment_id, CAST(sum(n) AS BIGINT) AS shared_users,
           100 * (max(p) FILTER (arm = 'treatment' AND other_arm = 'control')
                  - max(p) FILTER (arm = 'control' AND other_arm = 'control')) AS lift_other_control_pct,
           100 * (max(p) FILTER (arm = 'treatment' AND other_arm = 'treatment')
                  - max(p) FILTER (arm = 'control' AND other_arm = 'treatment')) AS lift_other_treatment_pct,
           sqrt(sum(p * (1 - p) / n)) AS se
    FROM cells GROUP BY ALL
)
SELECT experiment_id, other_experiment_id, shared_users, lift_other_control_pct, lift_other_treatment_pct,
       lift_other_treatment_pct - lift_other_control_pct AS interaction_pct,
       (lift_other_treatment_pct - lift_other_control_pct) / NULLIF(100 * se, 0) AS z_score
FROM lifts"""
