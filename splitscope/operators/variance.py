"""Variance-reduced lift: conversion adjusted by each user's pre-experiment conversion (CUPED).

The covariate ``X`` of a cohort user is 1 when that user converted under another
experiment before both this one's registered start and their own cohort visit,
and 0 otherwise (also when the experiment has no start).  ``Y`` is the
cohort outcome, NULL counted as 0 as in the conversion rate.  With
``theta = cov(X, Y) / var(X)`` pooled over both arms, each arm's adjusted
mean is ``mean(Y) - theta · (mean_arm(X) - mean(X))`` and its variance that
of ``Y - theta · X``; randomisation makes ``X`` independent of the arm, so
the adjusted lift estimates the same effect with less variance.

Work: one partial aggregation of the visit log to the first conversions of
each user (a hot user becomes one row per map task before the shuffle),
one shuffle join of that per-user table with the cohort on the user (each
side has at most one row per user and experiment, so no key is hot), and
one aggregation to six sums per (experiment, arm).  Everything after that is
arithmetic on one row per experiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec


def prior_conversion_flags(
    cohort: DataFrame, visits: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """Cohort rows with ``x`` (converted elsewhere before the experiment) and ``y`` (outcome, NULL as 0)."""
    # a user's first conversion under each experiment: one of them is enough to count for any other
    earliest = (
        visits.where((F.col(spec.outcome) == 1) & F.col(spec.ts).isNotNull() & F.col(spec.user).isNotNull())
        .groupBy(spec.user, F.col(spec.experiment).alias("_under"))
        .agg(F.min(spec.ts).alias("_at"))
        .groupBy(spec.user)
        .agg(F.slice(F.sort_array(F.collect_list(F.struct("_at", "_under"))), 1, 2).alias("_earliest"))
    )
    starts = experiments.select(spec.experiment, F.col("start_ts").alias("_start"))
    before = F.exists(
        "_earliest",
        lambda c: (c["_under"] != F.col(spec.experiment)) & (c["_at"] < F.col("_start")) & (c["_at"] < F.col(spec.ts)),
    )
    x = F.coalesce(before.cast("long"), F.lit(0).cast("long"))
    return (
        cohort.join(starts, spec.experiment, "left")
        .join(earliest, spec.user, "left")
        .select(
            spec.experiment,
            spec.arm,
            x.alias("x"),
            F.coalesce(F.col(spec.outcome), F.lit(0)).cast("long").alias("y"),
        )
    )


def _moments(flags: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """n, Σx, Σy, Σx², Σxy, Σy² per experiment for each arm, side by side."""
    arm = F.col(spec.arm)
    cols = []
    for side, label in (("c", spec.control), ("t", spec.treatment)):
        on = arm == F.lit(label)
        cols += [
            F.count_if(on).alias(f"n_{side}"),
            F.sum(F.when(on, F.col("x")).otherwise(0)).alias(f"sx_{side}"),
            F.sum(F.when(on, F.col("y")).otherwise(0)).alias(f"sy_{side}"),
            F.sum(F.when(on, F.col("x") * F.col("x")).otherwise(0)).alias(f"sxx_{side}"),
            F.sum(F.when(on, F.col("x") * F.col("y")).otherwise(0)).alias(f"sxy_{side}"),
            F.sum(F.when(on, F.col("y") * F.col("y")).otherwise(0)).alias(f"syy_{side}"),
        ]
    return flags.groupBy(spec.experiment).agg(*cols)


def _cov(sxy: F.Column, sx: F.Column, sy: F.Column, n: F.Column) -> F.Column:
    """Sample covariance from sums; NULL below two observations."""
    n = n.cast("double")
    return F.when(n > 1, (sxy.cast("double") - sx.cast("double") * sy.cast("double") / n) / (n - F.lit(1.0)))


def cuped_adjusted_lift(
    cohort: DataFrame, visits: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per experiment: plain and CUPED-adjusted lift, their standard errors, and the adjusted z-test."""
    m = _moments(prior_conversion_flags(cohort, visits, experiments, spec), spec)
    c = {k: F.col(f"{k}_c") for k in ("n", "sx", "sy", "sxx", "sxy", "syy")}
    t = {k: F.col(f"{k}_t") for k in ("n", "sx", "sy", "sxx", "sxy", "syy")}
    pooled = {k: c[k] + t[k] for k in c}
    var_x = _cov(pooled["sxx"], pooled["sx"], pooled["sx"], pooled["n"])
    cov_xy = _cov(pooled["sxy"], pooled["sx"], pooled["sy"], pooled["n"])
    theta = F.coalesce(F.when(var_x > 0, cov_xy / var_x), F.lit(0.0))
    mean_x = F.try_divide(pooled["sx"].cast("double"), pooled["n"].cast("double"))

    def arm_terms(a):
        n = a["n"].cast("double")
        mean_y = F.try_divide(a["sy"].cast("double"), n)
        arm_mean_x = F.try_divide(a["sx"].cast("double"), n)
        vy = _cov(a["syy"], a["sy"], a["sy"], a["n"])
        vx = _cov(a["sxx"], a["sx"], a["sx"], a["n"])
        cxy = _cov(a["sxy"], a["sx"], a["sy"], a["n"])
        v_adj = F.greatest(vy + F.col("theta") * F.col("theta") * vx - F.lit(2.0) * F.col("theta") * cxy, F.lit(0.0))
        return mean_y, mean_y - F.col("theta") * (arm_mean_x - F.col("mean_x")), vy, v_adj, n

    with_theta = m.withColumn("theta", theta).withColumn("mean_x", mean_x)
    yc, yc_adj, vyc, vc_adj, nc = arm_terms(c)
    yt, yt_adj, vyt, vt_adj, nt = arm_terms(t)
    both = (c["n"] > 1) & (t["n"] > 1)
    se = F.when(both, F.sqrt(vyc / nc + vyt / nt))
    se_adj = F.when(both, F.sqrt(vc_adj / nc + vt_adj / nt))
    out = with_theta.select(
        spec.experiment,
        c["n"].alias("control_n"),
        t["n"].alias("treatment_n"),
        F.col("mean_x").alias("prior_converter_share"),
        F.col("theta"),
        yc.alias("control_rate"),
        yt.alias("treatment_rate"),
        F.when(both, yt - yc).alias("absolute_lift"),
        F.when(both, yc_adj).alias("adjusted_control_rate"),
        F.when(both, yt_adj).alias("adjusted_treatment_rate"),
        F.when(both, yt_adj - yc_adj).alias("adjusted_absolute_lift"),
        se.alias("std_error"),
        se_adj.alias("adjusted_std_error"),
    )
    se_col = F.col("adjusted_std_error")
    z_adj = F.try_divide(F.col("adjusted_absolute_lift"), F.when(se_col > 0, se_col))
    return (
        out.withColumn(
            "variance_reduction",
            F.when(F.col("std_error") > 0, F.lit(1.0) - F.pow(F.col("adjusted_std_error") / F.col("std_error"), 2)),
        )
        .withColumn("adjusted_z_score", z_adj)
        .withColumn("adjusted_p_value", S.two_sided_p_value(F.col("adjusted_z_score")))
    )
