"""Revenue per visitor: does the new page earn more, not only convert more?

Purchases are matched to cohort users and summed to one row per user and
experiment, all under one shuffle on the user; what follows works on one row
per experiment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.operators.cohort import COHORT_CTE
from splitscope.operators.inference import VERDICT_SQL
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec

INTERVAL_Z = 1.959964


def revenue_per_user(
    cohort: DataFrame, purchases: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """``revenue`` in dollars of each cohort user of a registered experiment, from their cohort visit to its end.

    Refunds subtract; unknown amounts and users without purchases count as 0.
    Users without an id, a visit time or one of the two arm labels are left out.
    """
    users = cohort.where(
        F.col(spec.arm).isin(spec.control, spec.treatment) & F.col(spec.user).isNotNull() & F.col(spec.ts).isNotNull()
    ).join(experiments.select(spec.experiment, "end_ts"), spec.experiment)
    bought = purchases.select(F.col("user_id").alias("_buyer"), "purchased_at", "amount_cents")
    in_time = (F.col("purchased_at") >= F.col(spec.ts)) & (F.col("end_ts").isNull() | (F.col("purchased_at") < F.col("end_ts")))
    return (
        users.join(bought, (F.col(spec.user) == F.col("_buyer")) & in_time, "left")
        .groupBy(spec.experiment, spec.user, spec.arm)
        .agg((F.coalesce(F.sum("amount_cents"), F.lit(0)) / F.lit(100.0)).alias("revenue"))
    )


def revenue_per_visitor_lift(
    cohort: DataFrame, purchases: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per registered experiment: revenue per user of both arms, its lift with a 95% interval and z, and a year's gain."""
    of = {side: F.when(F.col(spec.arm) == label, F.col("revenue")) for side, label in (("c", spec.control), ("t", spec.treatment))}
    arms = revenue_per_user(cohort, purchases, experiments, spec).groupBy(spec.experiment).agg(
        *[f(of[side]).alias(name + side) for side in "ct" for name, f in (("n", F.count), ("m", F.avg), ("v", F.var_samp))])
    d = F.col("mt") - F.col("mc")
    se = F.sqrt(F.col("vc") / F.nullif("nc", F.lit(0)) + F.col("vt") / F.nullif("nt", F.lit(0)))
    tested = experiments.select(spec.experiment).join(arms, spec.experiment, "left").withColumns({"d": d, "se": se})
    d, se = F.col("d"), F.col("se")
    z = d / F.nullif(se, F.lit(0.0))
    return tested.select(
        spec.experiment,
        F.coalesce("nc", F.lit(0)).cast("bigint").alias("control_n"),
        F.coalesce("nt", F.lit(0)).cast("bigint").alias("treatment_n"),
        F.col("mc").alias("control_revenue_per_user_usd"),
        F.col("mt").alias("treatment_revenue_per_user_usd"),
        d.alias("revenue_lift_usd"),
        (100 * d / F.nullif("mc", F.lit(0.0))).alias("relative_lift_pct"),
        (d - INTERVAL_Z * se).alias("ci_low_usd"),
        (d + INTERVAL_Z * se).alias("ci_high_usd"),
        z.alias("z_score"),
        S.significance(z, spec).alias("significance_verdict"),
        (d * spec.monthly_visitors * 12).alias("incremental_annual_revenue_usd"),
    )


PERCENTILES = (10, 25, 50, 75, 90, 99)


def spend_quantile_lift(
    cohort: DataFrame, purchases: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC,
    percentiles: tuple[int, ...] = PERCENTILES,
) -> DataFrame:
    """What a buyer at each percentile of spending spends, in both arms, with the difference and its 95% interval.

    Buyers are users with revenue above 0.  They are first counted by amount, so the running
    sums that find exact percentiles go over distinct amounts in cents, not over buyers.  The
    interval comes from the order statistics around each percentile.
    """
    sides = {"c": spec.control, "t": spec.treatment}
    buyers = revenue_per_user(cohort, purchases, experiments, spec).where("revenue > 0")
    amounts = buyers.groupBy(spec.experiment, spec.arm, "revenue").agg(F.count(F.lit(1)).alias("users"))
    arm = Window.partitionBy(spec.experiment, spec.arm)
    amounts = amounts.withColumns({"n": F.sum("users").over(arm), "up_to": F.sum("users").over(arm.orderBy("revenue"))})

    def spend(percent: Column, label: str) -> Column:
        """The least amount that ``percent`` of an arm's buyers don't exceed."""
        reached = 100 * F.col("up_to") >= F.least(percent, F.lit(100.0)) * F.col("n")
        return F.min(F.when((F.col(spec.arm) == label) & reached, F.col("revenue")))

    figures = [F.max(F.when(F.col(spec.arm) == label, F.col("n"))).alias(f"n_{side}") for side, label in sides.items()]
    for q in percentiles:
        half = INTERVAL_Z * F.sqrt(q * (100 - q) / F.col("n"))
        for side, label in sides.items():
            figures += [spend(q + offset, label).alias(f"{name}{q}_{side}") for name, offset in (("v", F.lit(0.0)), ("low", -half), ("high", half))]
    found = experiments.select(spec.experiment).join(amounts.groupBy(spec.experiment).agg(*figures), spec.experiment, "left")

    def row(q: int) -> Column:
        lift = F.col(f"v{q}_t") - F.col(f"v{q}_c")
        squares = [F.pow((F.col(f"high{q}_{side}") - F.col(f"low{q}_{side}")) / (2 * INTERVAL_Z), F.lit(2.0)) for side in sides]
        reach = INTERVAL_Z * F.sqrt(squares[0] + squares[1])
        return F.struct(
            F.lit(q).alias("percentile"), *[F.coalesce(f"n_{side}", F.lit(0)).cast("long").alias(f"{name}_buyers") for side, name in (("c", "control"), ("t", "treatment"))],
            F.col(f"v{q}_c").alias("control_usd"), F.col(f"v{q}_t").alias("treatment_usd"), lift.alias("lift_usd"),
            (lift - reach).alias("ci_low_usd"), (lift + reach).alias("ci_high_usd"))

    return found.select(spec.experiment, F.inline(F.array(*map(row, percentiles))))


# Reference SQL (DuckDB dialect) over ``visits``, ``purchases`` and ``experiments``.

SPENT_CTE = COHORT_CTE + """, spent AS (
    SELECT e.experiment_id, c.user_id, c.group_name,
           coalesce((SELECT sum(p.amount_cents) FROM purchases p WHERE p.user_id = c.user_id
                     AND p.purchased_at >= c.timestamp AND (e.end_ts IS NULL OR p.purchased_at < e.end_ts)), 0) / 100.0 AS r
    FROM experiments e JOIN cohort c ON c.experiment_id = e.experiment_id
    WHERE c.user_id IS NOT NULL AND c.timestamp IS NOT NULL
)"""

REVENUE_PER_VISITOR_LIFT_SQL = SPENT_CTE + f""", arms AS (
    SELECT e.experiment_id,
           count(r) FILTER (WHERE group_name = 'control') AS nc, count(r) FILTER (WHERE group_name = 'treatment') AS nt,
           avg(r) FILTER (WHERE group_name = 'control') AS mc, avg(r) FILTER (WHERE group_name = 'treatment') AS mt,
           var_samp(r) FILTER (WHERE group_name = 'control') AS vc, var_samp(r) FILTER (WHERE group_name = 'treatment') AS vt
    FROM experiments e LEFT JOIN spent s ON s.experiment_id = e.experiment_id GROUP BY e.experiment_id
), tested AS (
    SELECT *, mt - mc AS d, sqrt(vc / NULLIF(nc, 0) + vt / NULLIF(nt, 0)) AS se FROM arms
), scored AS (SELECT *, d / NULLIF(se, 0) AS z FROM tested)
SELECT experiment_id, nc AS control_n, nt AS treatment_n, mc AS control_revenue_per_user_usd,
       mt AS treatment_revenue_per_user_usd, d AS revenue_lift_usd, 100 * d / NULLIF(mc, 0) AS relative_lift_pct,
       d - 1.959964 * se AS ci_low_usd, d + 1.959964 * se AS ci_high_usd, z AS z_score,
       {VERDICT_SQL} AS significance_verdict, d * 1000000 * 12 AS incremental_annual_revenue_usd
FROM scored"""

SPEND_QUANTILE_LIFT_SQL = SPENT_CTE + """, buyers AS (
    SELECT experiment_id, group_name, r, count(*) OVER (PARTITION BY experiment_id, group_name) AS n,
           cume_dist() OVER (PARTITION BY experiment_id, group_name ORDER BY r) * 100 AS up_to
    FROM spent WHERE r > 0 AND group_name IN ('control', 'treatment')
), asked AS (
    SELECT *, unnest([10, 25, 50, 75, 90, 99]) AS q FROM buyers
), arms AS (
    SELECT experiment_id, group_name, q, any_value(n) AS n, min(r) FILTER (WHERE up_to >= q - 1e-9) AS v,
           min(r) FILTER (WHERE up_to >= q - 1.959964 * sqrt(q * (100 - q) / n)) AS low,
           coalesce(min(r) FILTER (WHERE up_to >= q + 1.959964 * sqrt(q * (100 - q) / n)), max(r)) AS high
    FROM asked GROUP BY ALL
), listed AS (SELECT experiment_id, unnest([10, 25, 50, 75, 90, 99]) AS q FROM experiments), both_arms AS (
    SELECT l.experiment_id, l.q, coalesce(c.n, 0) AS nc, coalesce(t.n, 0) AS nt, c.v AS vc, t.v AS vt, t.v - c.v AS d,
           sqrt((c.high - c.low) ** 2 + (t.high - t.low) ** 2) / 2 AS reach
    FROM listed l LEFT JOIN arms c ON c.experiment_id = l.experiment_id AND c.q = l.q AND c.group_name = 'control'
                  LEFT JOIN arms t ON t.experiment_id = l.experiment_id AND t.q = l.q AND t.group_name = 'treatment'
)
SELECT experiment_id, q AS percentile, nc AS control_buyers, nt AS treatment_buyers, vc AS control_usd, vt AS treatment_usd,
       d AS lift_usd, d - reach AS ci_low_usd, d + reach AS ci_high_usd
FROM both_arms"""
