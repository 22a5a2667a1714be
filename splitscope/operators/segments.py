"""Cohort analyses that need more than the chosen visit: visitor profiles and later visits.

Profiles are joined on ``user_id`` with a shuffle join (the visitor table
grows with the user base, so it is never broadcast); the cohort has one row
per user, so a hot account is one row here and causes no skew.  The small
experiment registry is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.operators.cohort import COHORT_CTE
from splitscope.operators.inference import lift_ztest
from splitscope.operators.validity import mismatch
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec


def with_profile(cohort: DataFrame, visitors: DataFrame, columns: list[str], spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Attach visitor profile columns; NULL when the user has no profile."""
    prof = visitors.select(F.col("user_id").alias(spec.user), *columns)
    return cohort.join(prof, spec.user, "left")


def segment_arm_counts(cohort: DataFrame, segment: str, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (experiment, segment): cohort users and conversions of both arms (0 users for an empty arm)."""
    arm, y = F.col(spec.arm), F.col(spec.outcome)
    is_c, is_t = arm == F.lit(spec.control), arm == F.lit(spec.treatment)
    return (
        cohort.groupBy(*spec.partition_keys, segment)
        .agg(
            F.count_if(is_c).alias("control_n"),
            F.sum(F.when(is_c, y)).cast("bigint").alias("control_conversions"),
            F.count_if(is_t).alias("treatment_n"),
            F.sum(F.when(is_t, y)).cast("bigint").alias("treatment_conversions"),
        )
    )


def lift_by_segment(cohort_with_segment: DataFrame, segment: str = "segment", spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Lift and z-test per experiment and segment value (NULL segment included)."""
    counts = segment_arm_counts(cohort_with_segment, segment, spec)
    return lift_ztest(counts, list(spec.partition_keys) + [segment], spec)


def lift_by_device(cohort: DataFrame, visitors: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    seg = with_profile(cohort, visitors, [F.col("device").alias("segment")], spec)
    return lift_by_segment(seg, "segment", spec)


def normalized_country(col: str = "country"):
    """Country code with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(col), "^\\s+|\\s+$", ""))


def lift_by_country(cohort: DataFrame, visitors: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    seg = with_profile(cohort, visitors, [normalized_country().alias("segment")], spec)
    return lift_by_segment(seg, "segment", spec)


def srm_by_segment(
    cohort: DataFrame,
    visitors: DataFrame,
    experiments: DataFrame,
    spec: ExperimentSpec = DEFAULT_SPEC,
    alpha: float = 0.001,
) -> DataFrame:
    """Sample-ratio chi-square per experiment within each device, country and tenure.

    An assignment bug often hits one platform, market or kind of visitor
    only, which the whole-experiment check can hide.  Each cohort user is
    counted once under its device, once under its (normalised) country and
    once as a 'new' or 'returning' visitor (profile created at or after the
    experiment start, or before), NULL segments (no profile, or a missing
    field) included; all kinds come from one aggregation.  ``srm_detected``
    marks segments whose p-value is below ``alpha``; only registered
    experiments are reported.
    """
    arm = F.col(spec.arm)
    is_c, is_t = arm == F.lit(spec.control), arm == F.lit(spec.treatment)
    registry = experiments.select(spec.experiment, "start_ts", F.col("treatment_share").cast("double"))
    seg = with_profile(
        cohort.where(arm.isin(spec.control, spec.treatment)),
        visitors,
        ["device", normalized_country().alias("country"), "signup_ts"],
        spec,
    ).join(registry, spec.experiment, "inner")
    kinds = {"device": F.col("device"), "country": F.col("country"), "tenure": tenure_segment()}
    stacked = seg.select(
        *spec.partition_keys,
        spec.arm,
        "treatment_share",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("segment_type"), v.alias("segment")) for k, v in kinds.items()])
        ).alias("_s"),
    )
    counts = stacked.groupBy(*spec.partition_keys, "treatment_share", "_s.segment_type", "_s.segment").agg(
        F.count_if(is_c).alias("control_n"), F.count_if(is_t).alias("treatment_n")
    )
    chi = S.split_chi_square("control_n", "treatment_n", "treatment_share")
    p = S.chi_square_1df_p_value(chi)
    return counts.select(
        *spec.partition_keys,
        "segment_type",
        "segment",
        "control_n",
        "treatment_n",
        F.col("treatment_share").alias("planned_treatment_share"),
        F.try_divide(F.col("treatment_n").cast("double"), (F.col("control_n") + F.col("treatment_n")).cast("double"))
        .alias("observed_treatment_share"),
        chi.alias("chi_square"),
        p.alias("p_value"),
        F.coalesce(p < F.lit(alpha), F.lit(False)).alias("srm_detected"),
    )


def tenure_segment(signup: str = "signup_ts", start: str = "start_ts"):
    """'new' when the profile was created at or after the experiment start, 'returning' before."""
    return F.when(F.col(signup) >= F.col(start), F.lit("new")).when(F.col(signup) < F.col(start), F.lit("returning"))


def lift_by_tenure(
    cohort: DataFrame, visitors: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    reg = experiments.select(spec.experiment, "start_ts")
    seg = (
        with_profile(cohort, visitors, ["signup_ts"], spec)
        .join(reg, spec.experiment, "left")
        .withColumn("segment", tenure_segment())
    )
    return lift_by_segment(seg, "segment", spec)


def missing_profiles(cohort: DataFrame, visitors: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Cohort users (non-NULL ids) per experiment and how many have no visitor profile."""
    prof = visitors.select(F.col("user_id").alias(spec.user), F.lit(True).alias("_has_profile"))
    return (
        cohort.where(F.col(spec.user).isNotNull())
        .join(prof, spec.user, "left")
        .groupBy(*spec.partition_keys)
        .agg(
            F.count(F.lit(1)).alias("cohort_users"),
            F.count_if(F.col("_has_profile").isNull()).alias("without_profile"),
        )
    )


def first_and_any_conversion(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Per user: the chosen cohort visit's arm and outcome, and whether any valid visit converted.

    One aggregate over all visits: the chosen visit is the minimum of
    (invalid flag, ranking columns) — Spark orders NULL struct fields first,
    as the cohort ranking does — so a user's first valid visit wins when one
    exists.  Users without a valid visit keep a row with ``in_cohort`` false,
    so every experiment of the log is present without a second scan.  The
    any-conversion flag is a ``max`` in the same pass; both aggregates are
    partial, so a hot user is collapsed before the shuffle.
    """
    valid = F.coalesce(~mismatch(spec), F.lit(False))
    rank = F.struct(F.when(valid, F.lit(0)).otherwise(F.lit(1)).alias("_invalid"), *[F.col(c) for c in spec.rank_columns])
    return (
        visits.groupBy(*spec.unit_keys)
        .agg(
            F.min(rank).alias("_first"),
            F.max(valid & (F.col(spec.outcome) == F.lit(1))).alias("_any_conversion"),
        )
        .select(
            *spec.unit_keys,
            (F.col("_first._invalid") == 0).alias("in_cohort"),
            F.col(f"_first.{spec.arm}").alias(spec.arm),
            F.col(f"_first.{spec.outcome}").alias(spec.outcome),
            F.coalesce(F.col("_any_conversion"), F.lit(False)).alias("any_conversion"),
        )
    )


def later_conversion_loss(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Cohort users whose chosen visit did not convert but a later valid visit did, per arm."""
    users = first_and_any_conversion(visits, spec)
    y = F.col(spec.outcome)
    lost = (y.isNull() | (y == F.lit(0))) & F.col("any_conversion")
    return (
        users.where(F.col("in_cohort") & F.col(spec.arm).isin(spec.control, spec.treatment))
        .groupBy(*spec.partition_keys, spec.arm)
        .agg(F.count(F.lit(1)).alias("cohort_users"), F.count_if(lost).alias("lost_conversions"))
    )


def ever_converted_lift(
    visits: DataFrame, experiments: DataFrame | None = None, spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """Lift and z-test counting a user as converted if any valid visit converted (arm of the first)."""
    keys = list(spec.partition_keys)
    users = first_and_any_conversion(visits, spec)
    arm, member = F.col(spec.arm), F.col("in_cohort")
    is_c, is_t = member & (arm == F.lit(spec.control)), member & (arm == F.lit(spec.treatment))
    conv = F.col("any_conversion")
    counts = users.groupBy(*keys).agg(
        F.count_if(is_c).alias("control_n"),
        F.count_if(is_c & conv).alias("control_conversions"),
        F.count_if(is_t).alias("treatment_n"),
        F.count_if(is_t & conv).alias("treatment_conversions"),
    )
    if experiments is not None:
        counts = experiments.select(*keys).join(counts, keys, "left").fillna(
            0, ["control_n", "control_conversions", "treatment_n", "treatment_conversions"]
        )
    c = S.ArmCounts.of()
    z = S.z_score(c)
    return counts.select(
        *keys,
        "control_n",
        "treatment_n",
        "control_conversions",
        "treatment_conversions",
        S.pct(c.xc, c.nc).alias("control_pct"),
        S.pct(c.xt, c.nt).alias("treatment_pct"),
        F.round(S.scaled_lift(c, 100), 4).alias("absolute_lift_pct"),
        F.round(z, 4).alias("z_score"),
    )


# Reference SQL (DuckDB dialect) over tables named ``visits``, ``visitors`` and ``experiments``.

def _lift_by_segment_sql(segment_expr: str, joins: str) -> str:
    return COHORT_CTE + f""", seg AS (
    SELECT c.*, {segment_expr} AS segment FROM cohort c {joins}
), counts AS (
    SELECT experiment_id, segment,
           count(*) FILTER (WHERE group_name = 'control') AS nc,
           sum(converted) FILTER (WHERE group_name = 'control') AS xc,
           count(*) FILTER (WHERE group_name = 'treatment') AS nt,
           sum(converted) FILTER (WHERE group_name = 'treatment') AS xt
    FROM seg GROUP BY ALL
), rates AS (
    SELECT *, CAST(xc AS DOUBLE) / NULLIF(nc, 0) AS pc, CAST(xt AS DOUBLE) / NULLIF(nt, 0) AS pt,
           CAST(xc + xt AS DOUBLE) / NULLIF(nc + nt, 0) AS p FROM counts
), scored AS (
    SELECT *, (pt - pc) / NULLIF(sqrt(p * (1 - p) * (1.0 / NULLIF(nc, 0) + 1.0 / NULLIF(nt, 0))), 0) AS z FROM rates
)
SELECT experiment_id, segment, nc AS control_n, nt AS treatment_n,
       round(CAST(xc AS DOUBLE) * 100 / NULLIF(nc, 0), 4) AS control_pct, round(CAST(xt AS DOUBLE) * 100 / NULLIF(nt, 0), 4) AS treatment_pct,
       round(CAST(100 * (CAST(xt AS HUGEINT) * NULLIF(nc, 0) - CAST(xc AS HUGEINT) * NULLIF(nt, 0)) AS DOUBLE) / (CAST(NULLIF(nt, 0) AS HUGEINT) * NULLIF(nc, 0)), 4) AS absolute_lift_pct, round(z, 4) AS z_score,
       CASE WHEN abs(z) >= 2.576 THEN 'Significant at 99% confidence (p < 0.01)'
            WHEN abs(z) >= 1.960 THEN 'Significant at 95% confidence (p < 0.05)'
            WHEN abs(z) >= 1.645 THEN 'Significant at 90% confidence (p < 0.10)'
            ELSE 'Not statistically significant — do not ship' END AS significance_verdict
FROM scored"""


LIFT_BY_DEVICE_SQL = _lift_by_segment_sql("p.device", "LEFT JOIN visitors p ON p.user_id = c.user_id")

LIFT_BY_COUNTRY_SQL = _lift_by_segment_sql(r"upper(regexp_replace(p.country, '^\s+|\s+$', '', 'g'))", "LEFT JOIN visitors p ON p.user_id = c.user_id")

LIFT_BY_TENURE_SQL = _lift_by_segment_sql(
    "CASE WHEN p.signup_ts >= x.start_ts THEN 'new' WHEN p.signup_ts < x.start_ts THEN 'returning' END",
    "LEFT JOIN visitors p ON p.user_id = c.user_id LEFT JOIN experiments x ON x.experiment_id = c.experiment_id",
)

MISSING_PROFILES_SQL = COHORT_CTE + """
SELECT c.experiment_id, count(*) AS cohort_users, count(*) FILTER (WHERE p.user_id IS NULL) AS without_profile
FROM cohort c LEFT JOIN visitors p ON p.user_id = c.user_id
WHERE c.user_id IS NOT NULL GROUP BY c.experiment_id"""

_ANY_CONVERSION_CTE = COHORT_CTE + """, any_conversion AS (
    SELECT experiment_id, user_id, bool_or(converted = 1) AS converted_any
    FROM valid_visits GROUP BY experiment_id, user_id
), users AS (
    SELECT c.*, coalesce(a.converted_any, false) AS converted_any
    FROM cohort c JOIN any_conversion a
      ON a.experiment_id = c.experiment_id AND a.user_id IS NOT DISTINCT FROM c.user_id
)"""

LATER_CONVERSION_LOSS_SQL = _ANY_CONVERSION_CTE + """
SELECT experiment_id, group_name, count(*) AS cohort_users,
       count(*) FILTER (WHERE (converted IS NULL OR converted = 0) AND converted_any) AS lost_conversions
FROM users WHERE group_name IN ('control', 'treatment') GROUP BY ALL"""

EVER_CONVERTED_LIFT_SQL = _ANY_CONVERSION_CTE + """, experiment_list AS (
    SELECT DISTINCT experiment_id FROM visits
), counts AS (
    SELECT e.experiment_id,
           count(u.user_id) FILTER (WHERE u.group_name = 'control')
             + count(*) FILTER (WHERE u.group_name = 'control' AND u.user_id IS NULL) AS nc,
           count(*) FILTER (WHERE u.group_name = 'control' AND u.converted_any) AS xc,
           count(u.user_id) FILTER (WHERE u.group_name = 'treatment')
             + count(*) FILTER (WHERE u.group_name = 'treatment' AND u.user_id IS NULL) AS nt,
           count(*) FILTER (WHERE u.group_name = 'treatment' AND u.converted_any) AS xt
    FROM experiment_list e LEFT JOIN users u ON u.experiment_id = e.experiment_id
    GROUP BY e.experiment_id
), rates AS (
    SELECT *, CAST(xc AS DOUBLE) / NULLIF(nc, 0) AS pc, CAST(xt AS DOUBLE) / NULLIF(nt, 0) AS pt,
           CAST(xc + xt AS DOUBLE) / NULLIF(nc + nt, 0) AS p FROM counts
), scored AS (
    SELECT *, (pt - pc) / NULLIF(sqrt(p * (1 - p) * (1.0 / NULLIF(nc, 0) + 1.0 / NULLIF(nt, 0))), 0) AS z FROM rates
)
SELECT experiment_id, nc AS control_n, nt AS treatment_n, xc AS control_conversions, xt AS treatment_conversions,
       round(CAST(xc AS DOUBLE) * 100 / NULLIF(nc, 0), 4) AS control_pct, round(CAST(xt AS DOUBLE) * 100 / NULLIF(nt, 0), 4) AS treatment_pct,
       round(CAST(100 * (CAST(xt AS HUGEINT) * NULLIF(nc, 0) - CAST(xc AS HUGEINT) * NULLIF(nt, 0)) AS DOUBLE) / (CAST(NULLIF(nt, 0) AS HUGEINT) * NULLIF(nc, 0)), 4) AS absolute_lift_pct, round(z, 4) AS z_score
FROM scored"""
