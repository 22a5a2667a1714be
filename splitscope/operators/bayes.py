"""Model-based reads of an experiment: Bayesian, bootstrap, regression and uplift.

All of them need only small sufficient statistics — per-arm counts, or
counts per (arm, device) cell — which Spark aggregates from the cohort in
one pass.  What follows the aggregation works on a handful of rows per
experiment:

* the Bayesian probability is a numerical integral on a grid built and
  summed with DataFrame operations;
* the bootstrap and the logistic fit run per experiment in
  ``applyInPandas`` on those few rows (NumPy inside a task, grouped and
  scheduled by Spark).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.operators.joins import null_safe_join
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec

# ---------------------------------------------------------------------------
# P(treatment rate > control rate) under Beta(1 + x, 1 + n − x) posteriors

GRID_POINTS = 4000
GRID_HALF_WIDTH_SD = 12.0


def prob_treatment_better(counts: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Posterior means and P(rate_t > rate_c) per experiment with both arms non-empty.

    Each posterior is resolved by ``GRID_POINTS`` points spanning ±12
    standard deviations around its mean; the two grids are merged, each
    density is normalised numerically on the merged grid (no Beta function
    needed), and ``P = Σ_i w_t(i)·(Σ_{j<i} w_c(j) + ½·w_c(i))`` is a running
    sum.  Accuracy is far below 1e-3 for any arm size.
    """
    keys = list(spec.partition_keys)
    c = S.ArmCounts.of()
    post = counts.where(c.both_arms).select(
        *keys,
        (F.col("control_conversions") + 1).cast("double").alias("ac"),
        (F.col("control_n") - F.col("control_conversions") + 1).cast("double").alias("bc"),
        (F.col("treatment_conversions") + 1).cast("double").alias("at"),
        (F.col("treatment_n") - F.col("treatment_conversions") + 1).cast("double").alias("bt"),
    )

    def mean(a, b):
        return F.col(a) / (F.col(a) + F.col(b))

    def sd(a, b):
        s = F.col(a) + F.col(b)
        return F.sqrt(F.col(a) * F.col(b) / (s * s * (s + F.lit(1.0))))

    post = post.select(
        "*",
        mean("ac", "bc").alias("mc"),
        mean("at", "bt").alias("mt"),
        sd("ac", "bc").alias("sc"),
        sd("at", "bt").alias("st"),
    )
    idx = F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("_i")

    def grid(m, s):
        lo = F.greatest(F.lit(0.0), F.col(m) - F.lit(GRID_HALF_WIDTH_SD) * F.col(s))
        hi = F.least(F.lit(1.0), F.col(m) + F.lit(GRID_HALF_WIDTH_SD) * F.col(s))
        return post.select(*keys, "ac", "bc", "at", "bt", lo.alias("_lo"), hi.alias("_hi"), idx).select(
            *keys, "ac", "bc", "at", "bt",
            (F.col("_lo") + (F.col("_i") + F.lit(0.5)) * (F.col("_hi") - F.col("_lo")) / F.lit(GRID_POINTS)).alias("x"),
        )

    pts = grid("mc", "sc").unionByName(grid("mt", "st"))
    order = Window.partitionBy(*keys).orderBy("x")
    whole = Window.partitionBy(*keys)
    # trapezoid weights on the merged, non-uniform grid
    width = (
        F.coalesce(F.lead("x").over(order), F.lit(1.0)) - F.coalesce(F.lag("x").over(order), F.lit(0.0))
    ) / F.lit(2.0)

    def logpdf(a, b):
        return (F.col(a) - F.lit(1.0)) * F.log(F.col("x")) + (F.col(b) - F.lit(1.0)) * F.log1p(-F.col("x"))

    dens = pts.select(*keys, "x", width.alias("dx"), logpdf("ac", "bc").alias("lc"), logpdf("at", "bt").alias("lt"))
    dens = dens.select(
        *keys, "x",
        (F.exp(F.col("lc") - F.max("lc").over(whole)) * F.col("dx")).alias("fc"),
        (F.exp(F.col("lt") - F.max("lt").over(whole)) * F.col("dx")).alias("ft"),
    )
    dens = dens.select(
        *keys, "x",
        (F.col("fc") / F.sum("fc").over(whole)).alias("wc"),
        (F.col("ft") / F.sum("ft").over(whole)).alias("wt"),
    )
    below = F.sum("wc").over(order.rowsBetween(Window.unboundedPreceding, -1))
    prob = (
        dens.select(*keys, (F.col("wt") * (F.coalesce(below, F.lit(0.0)) + F.lit(0.5) * F.col("wc"))).alias("_p"))
        .groupBy(*keys)
        .agg(F.sum("_p").alias("prob_treatment_better"))
    )
    means = post.select(
        *keys,
        (F.col("ac") / (F.col("ac") + F.col("bc"))).alias("posterior_mean_control"),
        (F.col("at") / (F.col("at") + F.col("bt"))).alias("posterior_mean_treatment"),
    )
    return means.join(prob, keys, "inner").select(
        *keys,
        "posterior_mean_control",
        "posterior_mean_treatment",
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("prob_treatment_better"))).alias("prob_treatment_better"),
    )


# ---------------------------------------------------------------------------
# percentile bootstrap of the absolute lift


def _seed(key) -> int:
    return int.from_bytes(hashlib.sha256(str(key).encode()).digest()[:8], "little")


def bootstrap_lift_interval(counts: DataFrame, resamples: int = 2000, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Percentile-bootstrap 95% interval of 100·(pt − pc), resampling users within each arm.

    With a 0/1 outcome, the number of converters among ``n`` users drawn with
    replacement from an arm with ``x`` converters is exactly
    Binomial(n, x/n), so each resample is two binomial draws — the same
    distribution as resampling user rows, at a cost independent of the arm
    size.  Seeds derive from the experiment key, so reruns repeat.
    """
    keys = list(spec.partition_keys)
    c = S.ArmCounts.of()
    counts = counts.fillna(0, ["control_conversions", "treatment_conversions"])
    stats_ = counts.where(c.both_arms).select(
        *keys,
        F.col("control_n").cast("long").alias("nc"),
        F.col("control_conversions").cast("long").alias("xc"),
        F.col("treatment_n").cast("long").alias("nt"),
        F.col("treatment_conversions").cast("long").alias("xt"),
    )
    schema = ", ".join(f"{k} bigint" for k in keys) + ", resamples bigint, ci_low_pct double, ci_high_pct double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for rec in pdf.itertuples(index=False):
            rng = np.random.default_rng(_seed(tuple(getattr(rec, k) for k in keys)))
            pc = min(max(rec.xc / rec.nc, 0.0), 1.0)
            pt = min(max(rec.xt / rec.nt, 0.0), 1.0)
            lifts = 100.0 * (rng.binomial(rec.nt, pt, resamples) / rec.nt - rng.binomial(rec.nc, pc, resamples) / rec.nc)
            lo, hi = np.percentile(lifts, [2.5, 97.5])
            rows.append([*(getattr(rec, k) for k in keys), resamples, float(lo), float(hi)])
        return pd.DataFrame(rows, columns=[*keys, "resamples", "ci_low_pct", "ci_high_pct"])

    return stats_.groupBy(*keys).applyInPandas(run, schema)


# ---------------------------------------------------------------------------
# logistic regression of conversion on arm and device

DEVICE_LEVELS = ("mobile", "tablet")  # indicators; desktop is the baseline, NULL/no profile the third


def _logit_fit(cells: pd.DataFrame, max_iter: int = 100, tol: float = 1e-10, max_coef: float = 30.0):
    """Newton–Raphson on grouped binomial data; None when the maximum does not exist."""
    x = cells[["one", "treat", "mobile", "tablet", "unknown"]].to_numpy(dtype=float)
    n = cells["n"].to_numpy(dtype=float)
    y = cells["y"].to_numpy(dtype=float)
    keep = [0, 1] + [j for j in (2, 3, 4) if (x[:, j] * n).sum() > 0]
    x = x[:, keep]
    if np.linalg.matrix_rank(x) < x.shape[1] or len(set(cells["treat"])) < 2:
        return None
    beta = np.zeros(x.shape[1])
    for _ in range(max_iter):
        eta = x @ beta
        p = 1.0 / (1.0 + np.exp(-eta))
        w = n * p * (1.0 - p)
        grad = x.T @ (y - n * p)
        hess = x.T @ (x * w[:, None])
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            return None
        beta = beta + step
        if not np.all(np.isfinite(beta)) or np.abs(beta).max() > max_coef:
            return None
        if np.abs(step).max() < tol:
            return beta
    return None


def conversion_logit_adjusted(cohort_with_device: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Device-adjusted treatment log-odds and odds ratio per experiment.

    Spark reduces the cohort to at most 8 (arm × device) cells per
    experiment; the unpenalised maximum-likelihood fit on those cells equals
    the fit on the individual users.  Separation or an empty arm gives NULLs.
    """
    keys = list(spec.partition_keys)
    arm, y, dev = F.col(spec.arm), F.col(spec.outcome), F.col("device")
    users = cohort_with_device.where(arm.isin(spec.control, spec.treatment) & y.isin(0, 1))
    cells = users.groupBy(
        *keys,
        (arm == F.lit(spec.treatment)).cast("int").alias("treat"),
        F.when(dev.isin(*DEVICE_LEVELS) | (dev == F.lit("desktop")), dev).otherwise(F.lit("unknown")).alias("dev"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(y).cast("bigint").alias("y"))
    schema = ", ".join(f"{k} bigint" for k in keys) + ", rows bigint, treatment_log_odds double, treatment_odds_ratio double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.copy()
        pdf["one"] = 1.0
        for level in ("mobile", "tablet", "unknown"):
            pdf[level] = (pdf["dev"] == level).astype(float)
        beta = _logit_fit(pdf)
        coef = None if beta is None else float(beta[1])
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(
            rows=int(pdf["n"].sum()),
            treatment_log_odds=coef,
            treatment_odds_ratio=None if coef is None else float(np.exp(coef)),
        )
        return pd.DataFrame([row], columns=[*keys, "rows", "treatment_log_odds", "treatment_odds_ratio"])

    return cells.groupBy(*keys).applyInPandas(fit, schema)


# ---------------------------------------------------------------------------
# uplift by visitor segment, shrunk toward the experiment's overall lift


def uplift_by_segment_model(
    cohort_with_segments: DataFrame, segment_columns: list[str], spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per-user treatment-effect estimates from visitor attributes, for targeting the new page.

    Each user's estimate is the lift of their segment (the combination of
    ``segment_columns``), shrunk toward the experiment's overall lift by an
    empirical-Bayes weight ``τ²/(τ² + se²)``: τ² is the between-segment
    variance of the lift beyond sampling noise, se² the segment's own
    sampling variance (from add-one rates).  Small or noisy segments fall back to the
    overall effect.  ``target_new_page`` is true where the estimate is
    positive.  Segment statistics are a small aggregate; they are joined back
    to the users by a shuffle join on the segment key.
    """
    keys = list(spec.partition_keys)
    seg_keys = keys + list(segment_columns)
    arm, y = F.col(spec.arm), F.coalesce(F.col(spec.outcome), F.lit(0))
    is_c, is_t = arm == F.lit(spec.control), arm == F.lit(spec.treatment)
    users = cohort_with_segments.where(arm.isin(spec.control, spec.treatment))

    def arm_stats(df, group):
        return df.groupBy(*group).agg(
            F.count_if(is_c).alias("nc"),
            F.sum(F.when(is_c, y)).alias("xc"),
            F.count_if(is_t).alias("nt"),
            F.sum(F.when(is_t, y)).alias("xt"),
        )

    def lift_and_var(df):
        c = S.ArmCounts(F.col("nc"), F.col("xc"), F.col("nt"), F.col("xt"))
        # sampling variance from add-one rates, so a segment at 0% or 100% is not taken as noise-free
        pc = (F.col("xc") + F.lit(1.0)) / (F.col("nc") + F.lit(2.0))
        pt = (F.col("xt") + F.lit(1.0)) / (F.col("nt") + F.lit(2.0))
        var = pc * (F.lit(1.0) - pc) / F.col("nc") + pt * (F.lit(1.0) - pt) / F.col("nt")
        return df.select("*", S.scaled_lift(c).alias("lift"), F.when(c.both_arms, var).alias("var"))

    seg = lift_and_var(arm_stats(users, seg_keys))
    overall = lift_and_var(arm_stats(users, keys)).select(*keys, F.col("lift").alias("overall_lift"))
    spread = (
        seg.where(F.col("lift").isNotNull())
        .groupBy(*keys)
        .agg(
            F.var_samp("lift").alias("_between"),
            F.avg("var").alias("_noise"),
        )
        .select(*keys, F.greatest(F.lit(0.0), F.coalesce(F.col("_between") - F.col("_noise"), F.lit(0.0))).alias("tau2"))
    )
    est = (
        seg.join(overall, keys, "left")
        .join(spread, keys, "left")
        .select(
            *seg_keys,
            (F.col("nc") + F.col("nt")).alias("segment_users"),
            F.when(
                F.col("lift").isNull() | F.col("var").isNull() | ((F.col("tau2") + F.col("var")) <= 0),
                F.col("overall_lift"),
            )
            .otherwise(
                F.col("overall_lift")
                + (F.col("lift") - F.col("overall_lift")) * F.col("tau2") / (F.col("tau2") + F.col("var"))
            )
            .alias("_uplift"),
        )
    )
    # the estimate table has one row per segment, so adaptive execution broadcasts
    # it once it knows the size, and no segment's users meet in one task
    out = null_safe_join(
        users.select(*keys, spec.user, spec.arm, *segment_columns), est, seg_keys, "left"
    )
    return out.select(
        *keys,
        spec.user,
        *segment_columns,
        "segment_users",
        F.round(F.col("_uplift") * F.lit(100.0), 4).alias("estimated_uplift_pct"),
        F.coalesce(F.col("_uplift") > 0, F.lit(False)).alias("target_new_page"),
    )
