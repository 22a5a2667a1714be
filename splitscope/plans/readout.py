"""The whole experiment readout as one job.

Audits the raw log, stores the clean cohort once, and publishes every
analysis table under one output folder:

``group_balance``, ``mismatched_assignments``, ``contaminated_users``,
``duplicate_users``, ``clean_cohort``, ``conversion_lift``,
``proportion_ztest``, ``daily_trend``, ``weekly_consistency``,
``business_impact``, ``executive_summary``.

The raw log is read once and reduced to one row per user, arm and page, with the
visits, the conversions and the first visit.  Whether a visit is mismatched depends on
its arm and page only, so these rows give every audit and the cohort.  Later
analyses read the stored cohort or the small per-experiment count table.  Every table is
published as a new committed version and read back from storage, so lineage
is cut at each step, a lost executor recomputes from stored files, and a
rerun after a stop replaces what readers see instead of duplicating it (a
stopped run's partial versions are never committed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.functions.stats import pct
from splitscope.operators import decision, inference, metrics, quality, trends
from splitscope.operators.validity import valid_visits
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec
from splitscope.sources.lines import load_visit_lines
from splitscope.storage import publish, read_latest


def visits_by_user_cell(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Number of ``visits``, ``conversions`` and the ``first`` visit of each user under each arm and page."""
    return visits.groupBy(*spec.unit_keys, spec.arm, spec.page).agg(
        F.count(F.lit(1)).alias("visits"), F.sum(spec.outcome).cast("bigint").alias("conversions"), F.min(F.struct(*spec.rank_columns)).alias("first"))


def cohort_from_cells(by_user: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Each user's first valid visit, from the first visits of their cells."""
    chosen = valid_visits(by_user, spec).groupBy(*spec.unit_keys).agg(F.min("first").alias("first"))
    return chosen.select(*spec.unit_keys, *[F.col(f"first.{c}").alias(c) for c in (spec.visit_id, spec.arm, spec.page, spec.outcome, spec.ts)])


def experiment_readout(
    visits: DataFrame, output_dir: str, spec: ExperimentSpec = DEFAULT_SPEC, only: int | None = None
) -> DataFrame:
    """Run the full readout, write every table under ``output_dir`` and return the headline rows.

    The returned frame has one row per experiment in the log: arm sizes,
    conversions, rates, absolute lift, z-score, significance verdict and
    ship recommendation.  A failed sample check or a missing arm shows as
    NULL figures and the fallback labels; it does not stop the job.
    ``only`` says that the log is of that one experiment: it is reported even
    without visits, and the written tables have no experiment column.
    """
    out = output_dir.rstrip("/")

    def store(df: DataFrame, name: str) -> DataFrame:
        if only is None:
            return publish(df, f"{out}/{name}")
        return _of_experiment(publish(df.drop(spec.experiment), f"{out}/{name}"), only, spec)

    by_user = store(visits_by_user_cell(visits, spec), "work/visits_by_user")
    cells = by_user.groupBy(*spec.partition_keys, spec.arm, spec.page).agg(
        F.sum("visits").alias("total_users"), F.sum("conversions").alias("total_conversions"))
    cells = store(cells.withColumn("conversion_rate_pct", pct("total_conversions", "total_users")).coalesce(1).sortWithinPartitions(
        *[F.asc_nulls_first(c) for c in (*spec.partition_keys, spec.arm, spec.page)]), "group_balance")
    store(quality.mismatched_from_cells(cells, spec), "mismatched_assignments")
    label_counts = by_user.groupBy(*spec.unit_keys, spec.arm).agg(F.sum("visits").alias("appearances"))
    label_counts = store(label_counts, "work/user_label_counts")
    store(label_counts.where("appearances > 1"), "duplicate_users")
    store(quality.contaminated_from_label_counts(label_counts, spec), "contaminated_users")

    # sorted files let reads of one experiment skip row groups
    cohort = store(cohort_from_cells(by_user, spec).sortWithinPartitions(*spec.unit_keys), "clean_cohort")
    if only is None:
        experiments = cells.select(*spec.partition_keys).distinct()
    else:
        experiments = visits.sparkSession.range(only, only + 1).select(F.col("id").alias(spec.experiment))
    counts = store(metrics.experiment_arm_counts(cohort, experiments, spec), "work/arm_counts")

    store(inference.conversion_lift(counts, spec), "conversion_lift")
    store(inference.proportion_ztest(counts, spec), "proportion_ztest")
    store(decision.business_impact(counts, spec), "business_impact")
    store(trends.daily_trend(cohort, spec), "daily_trend")
    store(trends.weekly_consistency(cohort, spec), "weekly_consistency")
    store(decision.executive_summary(decision.summary_counts(cohort, experiments, spec), spec), "executive_summary")

    return decision.experiment_readout_row(counts, spec)


def _of_experiment(table: DataFrame, experiment: int, spec: ExperimentSpec) -> DataFrame:
    return table.withColumn(spec.experiment, F.lit(experiment).cast("long"))


def as_single_experiment(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """A five-column visit table as the log of one experiment, number 1.

    Without visit ids, a user's visits at the same time are ranked by arm, page and outcome.
    """
    columns = visits.select(spec.user, spec.ts, spec.arm, spec.page, spec.outcome)
    return _of_experiment(columns, 1, spec).withColumn(spec.visit_id, F.lit(None).cast("long"))


def csv_experiment_readout(lines: DataFrame, output_dir: str, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """From lines of exported CSV files to a ship decision: one row, with revenue under the assumptions of ``spec``.

    Typed visits, the quarantine of bad lines and every readout table are written
    under ``output_dir``.  Without any good line the row has no users, and NULL figures.
    """
    out = output_dir.rstrip("/")
    good, _bad = load_visit_lines(lines, f"{out}/visit_lines")
    experiment_readout(as_single_experiment(good, spec), out, spec, only=1)
    summary, test, impact = (
        _of_experiment(read_latest(lines.sparkSession, f"{out}/{name}"), 1, spec)
        for name in ("executive_summary", "proportion_ztest", "business_impact"))
    dates = summary.select(spec.experiment, "test_start", "test_end", "control_users", "treatment_users")
    test = test.select(spec.experiment, "z_score", "significance_verdict", "sample_size_check")
    return dates.join(test, spec.experiment).join(impact, spec.experiment).select(
        "test_start", "test_end", "control_users", "treatment_users",
        "control_conversion_pct", "treatment_conversion_pct", "absolute_lift_pct",
        "z_score", "significance_verdict", "sample_size_check",
        "monthly_visitors_assumed", "revenue_per_conversion_usd", "incremental_monthly_conversions",
        "incremental_monthly_revenue_usd", "incremental_annual_revenue_usd", "ship_recommendation")
