"""Does the decision survive stricter cleaning?

Every way of cleaning the log chooses a first visit for each user.  All of them
are minima over the same user's visits, each under its own condition, so one
aggregation by user gives every cohort, from one scan of the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.operators.cohort import RANK_ORDER_SQL
from splitscope.operators.decision import SHIP_SQL
from splitscope.operators.inference import VERDICT_SQL
from splitscope.operators.validity import MISMATCH_PREDICATE_SQL, mismatch
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec


@dataclass(frozen=True)
class Cleaning:
    """One way to clean the log before the cohort is formed."""

    name: str
    folded_labels: bool = False
    """Ignore case and surrounding white space of arms and pages."""
    in_window: bool = False
    """Use visits within the experiment's official period only."""
    single_arm: bool = False
    """Leave out users with several arm labels among the visits used."""


CLEANINGS = (
    Cleaning("as_is"),
    Cleaning("single_arm", single_arm=True),
    Cleaning("in_window", in_window=True),
    Cleaning("folded_labels", folded_labels=True),
    Cleaning("strict", folded_labels=True, in_window=True, single_arm=True),
)


def folded(label: str) -> Column:
    return F.lower(F.regexp_replace(F.col(label), "^\\s+|\\s+$", ""))


def users_by_cleaning(
    visits: DataFrame, experiments: DataFrame, cleanings: tuple[Cleaning, ...], spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """One row per user, with a column for each cleaning: the chosen visit's arm and outcome, or NULL if the user drops out."""
    log = visits.join(experiments.select(spec.experiment, "start_ts", "end_ts"), spec.experiment)
    log = log.withColumns({"_arm": folded(spec.arm), "_page": folded(spec.page)})
    in_window = (F.col(spec.ts) >= F.col("start_ts")) & (F.col("end_ts").isNull() | (F.col(spec.ts) < F.col("end_ts")))
    chosen, labels = [], []
    for cleaning in cleanings:
        names = {spec.arm: "_arm", spec.page: "_page"} if cleaning.folded_labels else {}
        used = in_window if cleaning.in_window else F.lit(True)
        arm = F.col(names.get(spec.arm, spec.arm))
        valid = ~mismatch(spec, names.get(spec.arm), names.get(spec.page))
        visit = F.struct(*[F.col(names.get(c, c)).alias(c) for c in spec.rank_columns])
        chosen.append(F.min(F.when(used & valid, visit)).alias(cleaning.name))
        if cleaning.single_arm:
            labels += [f(F.when(used, arm)).alias(f"{cleaning.name}_{name}") for name, f in (("least", F.min), ("most", F.max))]
    users = log.groupBy(*spec.unit_keys).agg(*chosen, *labels)
    for cleaning in cleanings:
        if cleaning.single_arm:
            mixed = F.col(f"{cleaning.name}_least") != F.col(f"{cleaning.name}_most")
            users = users.withColumn(cleaning.name, F.when(~F.coalesce(mixed, F.lit(False)), F.col(cleaning.name)))
    return users.select(*spec.unit_keys, *[
        F.struct(F.col(f"{c.name}.{spec.arm}").alias("arm"), F.col(f"{c.name}.{spec.outcome}").alias("outcome")).alias(c.name) for c in cleanings])


def readout_sensitivity(
    visits: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC, cleanings: tuple[Cleaning, ...] = CLEANINGS
) -> DataFrame:
    """Lift, test and ship recommendation of each registered experiment under every cleaning.

    ``decision_changed`` tells whether the verdict or the recommendation differs from that of
    the first cleaning.  An experiment without users has NULL figures and the fallback labels.
    """
    users = users_by_cleaning(visits, experiments, cleanings, spec)
    figures = []
    for cleaning in cleanings:
        for side, label in (("control", spec.control), ("treatment", spec.treatment)):
            member = F.col(f"{cleaning.name}.arm") == label
            figures += [F.count_if(member).alias(f"{cleaning.name}_{side}_n"),
                        F.sum(F.when(member, F.col(f"{cleaning.name}.outcome"))).alias(f"{cleaning.name}_{side}_conversions")]
    counts = experiments.select(spec.experiment).join(users.groupBy(spec.experiment).agg(*figures), spec.experiment, "left")
    names = ("control_n", "control_conversions", "treatment_n", "treatment_conversions")
    rows = F.array(*[F.struct(F.lit(c.name).alias("cleaning"), *[
        F.nullif(F.col(f"{c.name}_{name}"), F.lit(0)).alias(name) if name.endswith("_n") else F.col(f"{c.name}_{name}").alias(name)
        for name in names]) for c in cleanings])
    counts = counts.select(spec.experiment, F.inline(rows))
    c = S.ArmCounts.of()
    z = S.z_score(c)
    found = counts.select(
        spec.experiment, "cleaning", "control_n", "treatment_n", F.round(S.scaled_lift(c, 100), 4).alias("absolute_lift_pct"),
        F.round(z, 4).alias("z_score"), S.significance(z, spec).alias("significance_verdict"), S.ship_recommendation(c, spec).alias("ship_recommendation"))
    decision = F.struct("significance_verdict", "ship_recommendation")
    base = F.max(F.when(F.col("cleaning") == cleanings[0].name, decision)).over(Window.partitionBy(spec.experiment))
    return found.withColumn("decision_changed", decision != base)


# Reference SQL (DuckDB dialect) over ``visits`` and ``experiments``.

_FOLDED_SQL = r"""SELECT * REPLACE (lower(regexp_replace(group_name, '^\s+|\s+$', '', 'g')) AS group_name,
                      lower(regexp_replace(landing_page, '^\s+|\s+$', '', 'g')) AS landing_page) FROM registered"""
_MIXED_SQL = """(experiment_id, coalesce(user_id, -1)) IN (SELECT (experiment_id, coalesce(user_id, -1)) FROM {log}
                GROUP BY ALL HAVING count(DISTINCT group_name) > 1)"""
_IN_WINDOW_SQL = "timestamp >= start_ts AND (end_ts IS NULL OR timestamp < end_ts)"

READOUT_SENSITIVITY_SQL = f"""WITH registered AS (
    SELECT v.*, x.start_ts, x.end_ts FROM visits v JOIN experiments x ON x.experiment_id = v.experiment_id
), folded AS ({_FOLDED_SQL}), folded_in_window AS (SELECT * FROM folded WHERE {_IN_WINDOW_SQL}), logs AS (
    SELECT 'as_is' AS cleaning, * FROM registered
    UNION ALL SELECT 'single_arm', * FROM registered WHERE NOT {_MIXED_SQL.format(log='registered')}
    UNION ALL SELECT 'in_window', * FROM registered WHERE {_IN_WINDOW_SQL}
    UNION ALL SELECT 'folded_labels', * FROM folded
    UNION ALL SELECT 'strict', * FROM folded_in_window WHERE NOT {_MIXED_SQL.format(log='folded_in_window')}
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cleaning, experiment_id, user_id ORDER BY {RANK_ORDER_SQL}) AS rn
    FROM logs WHERE NOT {MISMATCH_PREDICATE_SQL}
), listed AS (
    SELECT experiment_id, unnest(['as_is', 'single_arm', 'in_window', 'folded_labels', 'strict']) AS cleaning FROM experiments
), counts AS (
    SELECT l.experiment_id, l.cleaning,
           NULLIF(count(*) FILTER (WHERE group_name = 'control'), 0) AS nc, sum(converted) FILTER (WHERE group_name = 'control') AS xc,
           NULLIF(count(*) FILTER (WHERE group_name = 'treatment'), 0) AS nt, sum(converted) FILTER (WHERE group_name = 'treatment') AS xt
    FROM listed l LEFT JOIN ranked r ON r.experiment_id = l.experiment_id AND r.cleaning = l.cleaning AND rn = 1 GROUP BY ALL
), rates AS (
    SELECT *, CAST(xc AS DOUBLE) / nc AS pc, CAST(xt AS DOUBLE) / nt AS pt, CAST(xc + xt AS DOUBLE) / (nc + nt) AS p FROM counts
), scored AS (SELECT *, (pt - pc) / NULLIF(sqrt(p * (1 - p) * (1.0 / nc + 1.0 / nt)), 0) AS z FROM rates
), decided AS (SELECT *, {VERDICT_SQL} AS verdict, {SHIP_SQL} AS ship FROM scored)
SELECT d.experiment_id, d.cleaning, d.nc AS control_n, d.nt AS treatment_n, round(100 * (d.pt - d.pc), 4) AS absolute_lift_pct,
       round(d.z, 4) AS z_score, d.verdict AS significance_verdict, d.ship AS ship_recommendation,
       d.verdict <> b.verdict OR d.ship <> b.ship AS decision_changed
FROM decided d JOIN decided b ON b.experiment_id = d.experiment_id AND b.cleaning = 'as_is'"""
