"""Column expressions for rates, lifts, the pooled z-test and decisions.

Every function here builds a ``Column`` from per-arm counts that an
aggregation has already produced: ``nc``/``xc`` are the control size and
conversions, ``nt``/``xt`` the treatment ones.  Nothing here triggers a job;
the expressions run inside whole-stage codegen after the shuffle that made
the counts.

Counts stay integers.  Rates are doubles computed as ``100 * x / n`` (the
multiplication first, which rounds correctly more often than ``x / n * 100``).
Threshold tests on the lift are exact: the lift ``xt/nt - xc/nc`` has the
integer numerator ``xt*nc - xc*nt`` over ``nt*nc``, compared in
``decimal(38,0)`` so that counts of ten billion neither overflow nor round.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitscope.spec import DEFAULT_SPEC, ExperimentSpec

EXACT = "decimal(38,0)"

# z quantiles used by the interval and power calculations
Z_975 = 1.959964
Z_80 = 0.841621


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


@dataclass(frozen=True)
class ArmCounts:
    """Per-arm sizes and conversions as columns of one row."""

    nc: Column
    xc: Column
    nt: Column
    xt: Column

    @classmethod
    def of(cls, nc="control_n", xc="control_conversions", nt="treatment_n", xt="treatment_conversions"):
        return cls(_c(nc), _c(xc), _c(nt), _c(xt))

    @property
    def both_arms(self) -> Column:
        """True when both arms have users and known conversions."""
        return (self.nc > 0) & (self.nt > 0) & self.xc.isNotNull() & self.xt.isNotNull()

    @property
    def lift_numerator(self) -> Column:
        """Exact ``xt*nc - xc*nt``; its sign is the sign of the lift."""
        return self.xt.cast(EXACT) * self.nc.cast(EXACT) - self.xc.cast(EXACT) * self.nt.cast(EXACT)

    @property
    def lift_denominator(self) -> Column:
        return self.nt.cast(EXACT) * self.nc.cast(EXACT)


def rate(x: Column | str, n: Column | str) -> Column:
    """Conversion rate x/n, NULL when n is 0 or NULL."""
    x, n = _c(x), _c(n)
    return F.when(n > 0, x.cast("double") / n.cast("double"))


def pct(x: Column | str, n: Column | str, places: int = 4) -> Column:
    """100·x/n rounded half away from zero, NULL when n is 0 or NULL."""
    x, n = _c(x), _c(n)
    return F.round(F.when(n > 0, x.cast("double") * F.lit(100.0) / n.cast("double")), places)


def scaled_lift(c: ArmCounts, factor: int = 1) -> Column:
    """``factor·(pt − pc)`` from the exact numerator, divided last."""
    num = c.lift_numerator * F.lit(int(factor)).cast(EXACT) if factor != 1 else c.lift_numerator
    return F.when(c.both_arms, num.cast("double") / c.lift_denominator.cast("double"))


def relative_lift(c: ArmCounts, factor: int = 100) -> Column:
    """``factor·(pt − pc)/pc``; NULL when pc is 0 or an arm is empty."""
    den = c.xc.cast(EXACT) * c.nt.cast(EXACT)
    return F.when(
        c.both_arms & (c.xc != 0),
        (c.lift_numerator * F.lit(int(factor)).cast(EXACT)).cast("double") / den.cast("double"),
    )


def pooled_rate(c: ArmCounts) -> Column:
    return F.when(
        (c.nc + c.nt) > 0, (c.xc + c.xt).cast("double") / (c.nc + c.nt).cast("double")
    )


def pooled_std_error(c: ArmCounts) -> Column:
    """sqrt(p(1−p)(1/nc + 1/nt)); NULL when an arm is empty or the variance is not positive."""
    p = pooled_rate(c)
    var = p * (F.lit(1.0) - p) * (F.lit(1.0) / c.nc.cast("double") + F.lit(1.0) / c.nt.cast("double"))
    return F.when((c.nc > 0) & (c.nt > 0) & (var >= 0), F.sqrt(var))


def z_score(c: ArmCounts) -> Column:
    """Pooled two-proportion z (no continuity correction); NULL when se is 0 or NULL."""
    se = pooled_std_error(c)
    diff = rate(c.xt, c.nt) - rate(c.xc, c.nc)
    return F.when((se > 0) & ~F.isnan(se), diff / se)


def significance(z: Column, spec: ExperimentSpec = DEFAULT_SPEC) -> Column:
    """Confidence bucket of abs(z); NULL z falls through to the last label."""
    az = F.abs(z)
    expr = None
    for crit, label in spec.critical_values:
        cond = az.isNotNull() & ~F.isnan(az) & (az >= F.lit(crit))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(spec.not_significant))


def sample_size_check(c: ArmCounts, spec: ExperimentSpec = DEFAULT_SPEC) -> Column:
    """Normal approximation holds when each arm has ≥ m conversions and ≥ m non-conversions."""
    m = F.lit(spec.min_sample_count)
    ok = (c.xc >= m) & ((c.nc - c.xc) >= m) & (c.xt >= m) & ((c.nt - c.xt) >= m)
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("Sample size conditions met for Z-test")).otherwise(
        F.lit("WARNING: Sample size too small for Z-test")
    )


def lift_exceeds(c: ArmCounts, threshold: Fraction) -> Column:
    """Exact test ``pt − pc > a/b`` as ``(xt·nc − xc·nt)·b > a·nt·nc``."""
    t = Fraction(threshold)
    lhs = c.lift_numerator * F.lit(t.denominator).cast(EXACT)
    rhs = c.lift_denominator * F.lit(t.numerator).cast(EXACT)
    return c.both_arms & (lhs > rhs)


def ship_recommendation(c: ArmCounts, spec: ExperimentSpec = DEFAULT_SPEC) -> Column:
    """Four tiers on the exact lift; significance plays no part."""
    return (
        F.when(lift_exceeds(c, spec.ship_threshold), F.lit("Recommend Ship — Meaningful Lift"))
        .when(lift_exceeds(c, spec.borderline_threshold), F.lit("Borderline — Weigh Cost vs. Benefit"))
        .when(lift_exceeds(c, Fraction(0)), F.lit("Do Not Ship — Lift Too Small"))
        .otherwise(F.lit("Do Not Ship — Treatment Underperforms"))
    )


def direction(c: ArmCounts, better: str, worse: str, same: str) -> Column:
    """Three-way label on the exact sign of the lift; NULL rates give ``same``."""
    num = c.lift_numerator
    return F.when(c.both_arms & (num > 0), F.lit(better)).when(c.both_arms & (num < 0), F.lit(worse)).otherwise(
        F.lit(same)
    )


def directional_result(c: ArmCounts) -> Column:
    return direction(c, "Treatment Winning", "Control Winning", "No Difference")


def summary_finding(c: ArmCounts) -> Column:
    return direction(c, "Treatment page converts better", "Control page converts better", "No measurable difference")


def period_winner(c: ArmCounts) -> Column:
    """Two-way winner: treatment only when strictly better; ties and gaps go to control."""
    num = c.lift_numerator
    return F.when(c.both_arms & (num > 0), F.lit("Treatment Winning")).otherwise(F.lit("Control Winning"))


# ---------------------------------------------------------------------------
# distribution functions, evaluated in the JVM

_ERF_TERMS = 320


def erfc(x: Column) -> Column:
    """Complementary error function for x ≥ 0, absolute error near 1e-16.

    Uses erf(x) = 2/√π · e^(−x²) · Σ x(2x²)^n / (1·3·…·(2n+1)), a series of
    positive terms (no cancellation), summed with a higher-order ``aggregate``
    so it stays a JVM expression.  Beyond x = 9, erfc is below 1e-36 and is
    returned as 0.
    """
    x = x.cast("double")
    x2 = x * x
    acc = F.aggregate(
        F.sequence(F.lit(0), F.lit(_ERF_TERMS - 1)),
        F.struct(x.alias("t"), F.lit(0.0).alias("s")),
        lambda a, n: F.struct(
            (a["t"] * F.lit(2.0) * x2 / (n.cast("double") * F.lit(2.0) + F.lit(3.0))).alias("t"),
            (a["s"] + a["t"]).alias("s"),
        ),
    )
    erf = F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-x2) * acc["s"]
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 9.0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(1.0) - erf)
    )


def two_sided_p_value(z: Column) -> Column:
    """2·(1 − Φ(|z|)) = erfc(|z|/√2); NULL for NULL z."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def chi_square_1df_p_value(chi2: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return erfc(F.sqrt(F.greatest(chi2, F.lit(0.0)) / F.lit(2.0)))


def mixture_boundary(users: Column, tuning_users: float, alpha: float) -> Column:
    """|z| that a test without effect ever reaches, at any number of users, with probability ``alpha`` at most."""
    r = F.lit(float(tuning_users))
    return F.sqrt((1 + r / users) * (F.log1p(users / r) - 2 * math.log(alpha)))


def split_chi_square(nc: Column | str, nt: Column | str, treatment_share: Column | str) -> Column:
    """Pearson chi-square of an observed (control, treatment) split against a planned treatment share.

    NULL when there are no users or the planned share leaves an arm with no
    expected users.
    """
    nc, nt, share = _c(nc).cast("double"), _c(nt).cast("double"), _c(treatment_share)
    total = nc + nt
    exp_t = total * share
    exp_c = total * (F.lit(1.0) - share)
    return F.try_add(
        F.try_divide(F.pow(nc - exp_c, 2), F.when(exp_c > 0, exp_c)),
        F.try_divide(F.pow(nt - exp_t, 2), F.when(exp_t > 0, exp_t)),
    )


def unpooled_std_error(c: ArmCounts) -> Column:
    """sqrt(pc(1−pc)/nc + pt(1−pt)/nt), the standard error of the lift."""
    pc, pt = rate(c.xc, c.nc), rate(c.xt, c.nt)
    var = pc * (F.lit(1.0) - pc) / c.nc.cast("double") + pt * (F.lit(1.0) - pt) / c.nt.cast("double")
    return F.when(c.both_arms & (var >= 0), F.sqrt(var))


def minimum_detectable_lift(c: ArmCounts) -> Column:
    """Smallest absolute lift detectable at 5% two-sided significance and 80% power."""
    pc = rate(c.xc, c.nc)
    var = pc * (F.lit(1.0) - pc) * (F.lit(1.0) / c.nc.cast("double") + F.lit(1.0) / c.nt.cast("double"))
    return F.when((c.nc > 0) & (c.nt > 0) & (var >= 0), F.lit(Z_975 + Z_80) * F.sqrt(var))


# ---------------------------------------------------------------------------
# exact test for samples too small for the z-test

EQUALLY_LIKELY = 1 + 1e-7
"""Probabilities this close count as equal."""


def exact_test_p_value(c: ArmCounts) -> Column:
    """Two-sided p-value of Fisher's exact test on known counts.

    With the arms' sizes and all conversions held fixed, the test adds up the
    probabilities of all splits of the conversions that are at most as probable as the
    one seen.  Each split's weight follows from its neighbour's by a ratio, starting at
    1 near the most probable one, so nothing overflows or cancels at any size.  Splits
    beyond 40 standard deviations have no weight that a double could tell from 0.
    """
    nc, nt, k, n = (x.cast("double") for x in (c.nc, c.nt, c.xc + c.xt, c.nc + c.nt))
    deviation = F.sqrt(k * (nc / F.greatest(n, F.lit(1.0))) * (nt / F.greatest(n, F.lit(1.0))))
    reach = F.ceil(40 * deviation + 60).cast("long")
    least, most = F.greatest(F.lit(0), c.xc + c.xt - c.nt), F.least(c.nc, c.xc + c.xt)
    peak = F.least(F.greatest(F.floor((k + 1) * ((nc + 1) / (n + 2))).cast("long"), least), most)

    def steps(side: int, end: Column) -> Column:
        """Numbers of control conversions on one side of the peak, up to ``end``, going outwards."""
        first = peak + side
        return F.when((end - first) * side >= 0, F.sequence(first, end)).otherwise(F.array().cast("array<bigint>"))

    def ratio(side: int, x: Column) -> Column:
        """Weight of a split with ``x`` control conversions over that of its neighbour towards the peak."""
        x = x.cast("double")
        if side > 0:
            return (k - x + 1) * (nc - x + 1) / (x * (nt - k + x))
        return (x + 1) * (nt - k + x + 1) / ((k - x) * (nc - x))

    def weight(side: int) -> Column:
        """Weight of the split seen, where it lies on one side of the peak."""
        return F.aggregate(steps(side, c.xc), F.lit(1.0), lambda w, x: w * ratio(side, x))

    seen = F.when(F.abs(c.xc - peak) > reach, F.lit(0.0)).when(c.xc > peak, weight(1)).when(c.xc < peak, weight(-1)).otherwise(F.lit(1.0))

    def state(w: Column, total: Column, tail: Column) -> Column:
        return F.struct(w.alias("w"), total.alias("total"), tail.alias("tail"))

    def add_side(sums: Column, side: int, end: Column, limit: Column) -> Column:
        """Add the weights of one side, and to the tail those of splits at most as probable as the one seen."""
        def add(so_far: Column, x: Column) -> Column:
            w = so_far["w"] * ratio(side, x)
            return state(w, so_far["total"] + w, so_far["tail"] + F.when(w <= limit, w).otherwise(0.0))

        return F.aggregate(steps(side, end), sums, add, lambda s: state(F.lit(1.0), s["total"], s["tail"]))

    def sums(limit: Column) -> Column:
        at_peak = state(F.lit(1.0), F.lit(1.0), F.when(limit >= 1, 1.0).otherwise(0.0))
        upper = add_side(at_peak, 1, F.least(most, peak + reach), limit)
        return add_side(upper, -1, F.greatest(least, peak - reach), limit)

    found = F.element_at(F.transform(F.array(seen * EQUALLY_LIKELY), sums), 1)
    return F.least(F.lit(1.0), found["tail"] / found["total"])


def p_value_verdict(p: Column, spec: ExperimentSpec = DEFAULT_SPEC) -> Column:
    """Confidence verdict of a p-value, with the labels of :func:`significance`."""
    verdict = F.lit(spec.not_significant)
    for level, (_, label) in reversed(list(zip((0.01, 0.05, 0.10), spec.critical_values))):
        verdict = F.when(p < level, F.lit(label)).otherwise(verdict)
    return verdict
