"""Segment effects that stand up to the number of segments tested.

With dozens of segments, some look significant by chance.  The tests of an
experiment are ranked by p-value, and each gets the share of false findings to
expect if it and all stronger ones were reported (Benjamini and Hochberg).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.operators.cohort import COHORT_CTE
from splitscope.operators.segments import normalized_country, tenure_segment, with_profile
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec


def false_discovery_rate(p_value: str, keys: list[str]) -> tuple[Column, Column]:
    """Two steps for the q-value of each test among those of equal ``keys``: add the first as ``scaled_p``, then the second.

    A test's ``scaled_p`` is its p-value times the number of tests over the number of
    tests at least as strong; its q-value is the least of that over the tests at least as
    weak.  Both windows count ties together, so equal p-values get equal q-values.
    """
    tests = Window.partitionBy(*keys)
    scaled = F.col(p_value) * F.count(F.lit(1)).over(tests) / F.count(F.lit(1)).over(tests.orderBy(p_value))
    return scaled, F.min("scaled_p").over(tests.orderBy(F.desc(p_value)))


def segment_findings(
    cohort: DataFrame, visitors: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC, max_false_share: float = 0.05
) -> DataFrame:
    """The lift of every device, country and tenure with its p-value, its q-value and whether it is a finding.

    All segments come from one aggregation of the cohort; a user counts once in each
    dimension.  Segments without a name, or without a z-score, are not tests.
    """
    keys = list(spec.partition_keys)
    starts = experiments.select(spec.experiment, "start_ts")
    users = with_profile(cohort, visitors, ["device", normalized_country().alias("country"), "signup_ts"], spec).join(starts, spec.experiment, "left")
    dimensions = {"device": F.col("device"), "country": F.col("country"), "tenure": tenure_segment()}
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("segment")) for name, value in dimensions.items()])
    users = users.select(*keys, spec.arm, spec.outcome, F.explode(pairs).alias("s")).select("*", "s.*").where("segment IS NOT NULL")
    arm, y = F.col(spec.arm), F.col(spec.outcome)
    counts = users.groupBy(*keys, "dimension", "segment").agg(
        *[f for side, label in (("control", spec.control), ("treatment", spec.treatment)) for f in (
            F.count_if(arm == label).alias(f"{side}_n"), F.sum(F.when(arm == label, y)).cast("bigint").alias(f"{side}_conversions"))])
    c = S.ArmCounts.of()
    tests = counts.select(
        *keys, "dimension", "segment", F.round(S.scaled_lift(c, 100), 4).alias("absolute_lift_pct"), S.z_score(c).alias("z_score")
    ).where("z_score IS NOT NULL").withColumn("p_value", S.two_sided_p_value(F.col("z_score")))
    scaled, q_value = false_discovery_rate("p_value", keys)
    found = tests.withColumn("scaled_p", scaled).withColumn("q_value", q_value).drop("scaled_p")
    return found.withColumn("is_finding", F.col("q_value") <= max_false_share)


# Reference SQL (DuckDB dialect): the tests without p- and q-values, which need the normal distribution.

SEGMENT_TESTS_SQL = COHORT_CTE + r""", users AS (
    SELECT c.experiment_id, c.group_name, c.converted, p.device,
           upper(regexp_replace(p.country, '^\s+|\s+$', '', 'g')) AS country,
           CASE WHEN p.signup_ts >= x.start_ts THEN 'new' WHEN p.signup_ts < x.start_ts THEN 'returning' END AS tenure
    FROM cohort c LEFT JOIN visitors p ON p.user_id = c.user_id LEFT JOIN experiments x ON x.experiment_id = c.experiment_id
), segments AS (
    SELECT experiment_id, group_name, converted, 'device' AS dimension, device AS segment FROM users
    UNION ALL SELECT experiment_id, group_name, converted, 'country', country FROM users
    UNION ALL SELECT experiment_id, group_name, converted, 'tenure', tenure FROM users
), counts AS (
    SELECT experiment_id, dimension, segment,
           NULLIF(count(*) FILTER (WHERE group_name = 'control'), 0) AS nc, sum(converted) FILTER (WHERE group_name = 'control') AS xc,
           NULLIF(count(*) FILTER (WHERE group_name = 'treatment'), 0) AS nt, sum(converted) FILTER (WHERE group_name = 'treatment') AS xt
    FROM segments WHERE segment IS NOT NULL GROUP BY ALL
), rates AS (SELECT *, CAST(xc + xt AS DOUBLE) / (nc + nt) AS p FROM counts)
SELECT experiment_id, dimension, segment, (xt / nt - xc / nc) / sqrt(p * (1 - p) * (1.0 / nc + 1.0 / nt)) AS z_score
FROM rates WHERE p > 0 AND p < 1 AND nc > 0 AND nt > 0"""
