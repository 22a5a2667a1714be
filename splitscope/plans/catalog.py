"""Ready-to-run analyses over a folder of experiment tables.

Every function here takes a ``SparkSession`` and the folder holding the
tables (``visits.parquet``, ``experiments.parquet``, ``visitors.parquet``,
``visit_lines.parquet``, ``arm_counts.parquet``) and returns a lazy
``DataFrame``.  Functions that must store a table (the cohort, the
conformed log, the CSV load) write it under the session's shared
checkpoint folder and return a scan of what they wrote.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.operators import bayes, cohort, decision, exposure, false_alarms, findings, inference, metrics, quality, reach, revenue
from splitscope.operators import segments, sensitivity, stability, survival, targeting, tracking, traffic, trends, validity, visit_rates
from splitscope.sources import conform as conform_mod
from splitscope.sources import lines as lines_mod
from splitscope.sources.tables import read_table, read_visits
from splitscope.sources.visit_log import store_visit_log
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec
from splitscope.storage import job_dir, publish

SMALL_SHOP = replace(DEFAULT_SPEC, monthly_visitors=250_000, revenue_per_conversion=80)


def _cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.clean_cohort(read_visits(spark, folder))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-experiment arm counts for every experiment in the log, from one scan and one shuffle."""
    return metrics.experiment_arm_counts(cohort.cohort_with_placeholders(read_visits(spark, folder)))


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return decision.summary_counts(cohort.cohort_with_placeholders(read_visits(spark, folder)))


# --- raw-visit audits -------------------------------------------------------

def group_balance(spark: SparkSession, folder: str) -> DataFrame:
    return quality.group_balance(read_visits(spark, folder))


def mismatched_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return quality.mismatched_assignments(read_visits(spark, folder))


def contaminated_users(spark: SparkSession, folder: str) -> DataFrame:
    return quality.contaminated_users(read_visits(spark, folder))


def duplicate_users(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_users(read_visits(spark, folder))


def null_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_value_audit(read_visits(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_variants(read_visits(spark, folder))


def redelivered_visits(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_visits(read_visits(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(read_visits(spark, folder))


def visits_outside_window(spark: SparkSession, folder: str) -> DataFrame:
    return quality.visits_outside_window(read_visits(spark, folder), read_table(spark, folder, "experiments"))


def mismatched_visits(spark: SparkSession, folder: str) -> DataFrame:
    return validity.mismatched_visits(read_visits(spark, folder))


def lost_visits(spark: SparkSession, folder: str) -> DataFrame:
    return validity.lost_visits(read_visits(spark, folder))


# --- traffic ----------------------------------------------------------------

def top_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_visitors(read_visits(spark, folder))


def visits_per_user_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.visits_per_user_histogram(read_visits(spark, folder))


def approx_visits_per_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_visits_per_user_quantiles(read_visits(spark, folder))


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_distinct_users_daily(read_visits(spark, folder))


def heavy_hitter_users(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.heavy_hitter_users(read_visits(spark, folder))


def experiment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.experiment_overlap(read_visits(spark, folder))


# --- cohort and its building blocks ----------------------------------------

def visit_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.visit_sequence(read_visits(spark, folder))


def first_visit(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.first_visit(read_visits(spark, folder))


def clean_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cohort and store it as a table; returns a scan of the stored table."""
    return cohort.store_cohort(_cohort(spark, folder), job_dir(spark, "clean_cohort", folder))


def arm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.arm_metrics(_cohort(spark, folder))


def experiment_period(spark: SparkSession, folder: str) -> DataFrame:
    return decision.experiment_period(_summary(spark, folder))


# --- significance and decisions --------------------------------------------

def conversion_lift(spark: SparkSession, folder: str) -> DataFrame:
    return inference.conversion_lift(_counts(spark, folder))


def proportion_ztest(spark: SparkSession, folder: str) -> DataFrame:
    return inference.proportion_ztest(_counts(spark, folder))


def business_impact(spark: SparkSession, folder: str, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Revenue projection; ``spec`` sets the monthly visitors and the revenue per conversion."""
    return decision.business_impact(_counts(spark, folder), spec)


def revenue_per_visitor_lift(spark: SparkSession, folder: str, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    purchases, experiments = (read_table(spark, folder, name) for name in ("purchases", "experiments"))
    return revenue.revenue_per_visitor_lift(_cohort(spark, folder), purchases, experiments, spec)


def readout_false_alarms(spark: SparkSession, folder: str) -> DataFrame:
    purchases, experiments = (read_table(spark, folder, name) for name in ("purchases", "experiments"))
    return false_alarms.readout_false_alarms(clean_cohort(spark, folder), purchases, experiments)


def spend_quantile_lift(spark: SparkSession, folder: str) -> DataFrame:
    purchases, experiments = (read_table(spark, folder, name) for name in ("purchases", "experiments"))
    return revenue.spend_quantile_lift(_cohort(spark, folder), purchases, experiments)


def per_visit_lift(spark: SparkSession, folder: str) -> DataFrame:
    return visit_rates.per_visit_lift(read_visits(spark, folder))


def small_sample_exact_test(spark: SparkSession, folder: str) -> DataFrame:
    return inference.small_sample_exact_test(read_table(spark, folder, "arm_counts"))


def readout_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return sensitivity.readout_sensitivity(read_visits(spark, folder), read_table(spark, folder, "experiments"))


def experiment_interaction(spark: SparkSession, folder: str) -> DataFrame:
    return stability.experiment_interaction(_cohort(spark, folder))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return decision.executive_summary(_summary(spark, folder))


def summary_with_ship_decision(spark: SparkSession, folder: str) -> DataFrame:
    return decision.summary_with_ship_decision(cohort.cohort_with_placeholders(read_visits(spark, folder)))


def multi_experiment_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return decision.multi_experiment_scorecard(_counts(spark, folder), read_table(spark, folder, "experiments"))


def p_value_confidence_interval(spark: SparkSession, folder: str) -> DataFrame:
    return inference.p_value_confidence_interval(_counts(spark, folder))


def minimum_detectable_effect(spark: SparkSession, folder: str) -> DataFrame:
    return inference.minimum_detectable_effect(_counts(spark, folder))


def sample_ratio_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return inference.sample_ratio_mismatch(_counts(spark, folder), read_table(spark, folder, "experiments"))


def counts_significance(spark: SparkSession, folder: str) -> DataFrame:
    return inference.counts_significance(read_table(spark, folder, "arm_counts"))


def counts_business_impact(spark: SparkSession, folder: str) -> DataFrame:
    return decision.counts_business_impact(read_table(spark, folder, "arm_counts"))


def prob_treatment_better(spark: SparkSession, folder: str) -> DataFrame:
    return bayes.prob_treatment_better(_counts(spark, folder))


def bootstrap_lift_interval(spark: SparkSession, folder: str) -> DataFrame:
    return bayes.bootstrap_lift_interval(_counts(spark, folder))


def ever_converted_lift(spark: SparkSession, folder: str) -> DataFrame:
    return segments.ever_converted_lift(read_visits(spark, folder))


def later_conversion_loss(spark: SparkSession, folder: str) -> DataFrame:
    return segments.later_conversion_loss(read_visits(spark, folder))


# --- time views -------------------------------------------------------------

def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_trend(_cohort(spark, folder))


def weekly_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekly_consistency(_cohort(spark, folder))


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    return trends.week_over_week_change(_cohort(spark, folder))


def daily_assignment_split(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_assignment_split(_cohort(spark, folder))


def daily_cumulative_ztest(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_cumulative_ztest(_cohort(spark, folder))


def sequential_ztest_boundary(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sequential_ztest_boundary(_cohort(spark, folder))


def cuped_adjusted_lift(spark: SparkSession, folder: str) -> DataFrame:
    from splitscope.operators.variance import cuped_adjusted_lift as run

    visits = read_visits(spark, folder)
    return run(cohort.clean_cohort(visits), visits, read_table(spark, folder, "experiments"))


def required_sample_size(spark: SparkSession, folder: str) -> DataFrame:
    return trends.required_sample_size(_cohort(spark, folder))


def srm_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return trends.srm_by_day(_cohort(spark, folder), read_table(spark, folder, "experiments"))


def novelty_effect_test(spark: SparkSession, folder: str) -> DataFrame:
    return stability.novelty_effect_test(_cohort(spark, folder))


def time_to_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return survival.time_to_conversion(read_visits(spark, folder), read_table(spark, folder, "experiments"))


def experiment_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of each day's visitors, then report the reach of every day from the summaries."""
    return reach.experiment_reach(reach.store_daily_users(read_visits(spark, folder), job_dir(spark, "daily_users", folder)))


def weekday_effect(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekday_effect(_cohort(spark, folder))


def visit_week_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return trends.visit_week_numbers(read_visits(spark, folder))


# --- visitor segments -------------------------------------------------------

def lift_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return segments.lift_by_device(_cohort(spark, folder), read_table(spark, folder, "visitors"))


def lift_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return segments.lift_by_country(_cohort(spark, folder), read_table(spark, folder, "visitors"))


def lift_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return segments.lift_by_tenure(
        _cohort(spark, folder), read_table(spark, folder, "visitors"), read_table(spark, folder, "experiments")
    )


def segment_findings(spark: SparkSession, folder: str) -> DataFrame:
    return findings.segment_findings(
        _cohort(spark, folder), read_table(spark, folder, "visitors"), read_table(spark, folder, "experiments")
    )


def srm_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.srm_by_segment(
        _cohort(spark, folder), read_table(spark, folder, "visitors"), read_table(spark, folder, "experiments")
    )


def missing_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return segments.missing_profiles(_cohort(spark, folder), read_table(spark, folder, "visitors"))


def conversion_logit_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    withdev = segments.with_profile(_cohort(spark, folder), read_table(spark, folder, "visitors"), [F.col("device")])
    return bayes.conversion_logit_adjusted(withdev)


def uplift_by_segment_model(spark: SparkSession, folder: str) -> DataFrame:
    visitors = read_table(spark, folder, "visitors")
    experiments = read_table(spark, folder, "experiments")
    coh = segments.with_profile(
        _cohort(spark, folder), visitors, ["device", segments.normalized_country().alias("country"), "signup_ts"]
    )
    reg = experiments.select("experiment_id", "start_ts")
    coh = coh.join(reg, "experiment_id", "left").withColumn("tenure", segments.tenure_segment())
    return bayes.uplift_by_segment_model(coh.drop("signup_ts", "start_ts"), ["device", "country", "tenure"])


def conversion_tracking_audit(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.conversion_tracking_audit(
        read_visits(spark, folder), read_table(spark, folder, "purchases"), job_dir(spark, "conversion_tracking_audit", folder))


def _store_profiles(spark: SparkSession, folder: str, users: DataFrame) -> DataFrame:
    visits, visitors, purchases = (read_table(spark, folder, name) for name in ("visits", "visitors", "purchases"))
    profiles = exposure.exposure_profiles(users, visits, purchases, visitors)
    return publish(profiles, job_dir(spark, "exposure_profiles", folder))


def exposure_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store what each cohort user did before entering an experiment; returns a scan of the table."""
    return _store_profiles(spark, folder, clean_cohort(spark, folder))


def uplift_targeting_value(spark: SparkSession, folder: str) -> DataFrame:
    users = clean_cohort(spark, folder)
    return targeting.uplift_targeting_value(users, _store_profiles(spark, folder, users))


# --- loading ----------------------------------------------------------------

def conform_visits(spark: SparkSession, folder: str) -> DataFrame:
    conformed, _rejects = conform_mod.conform_visits(read_visits(spark, folder), job_dir(spark, "conform_visits", folder))
    return conformed


def visit_log_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store every visit once, divided by experiment and day; returns a scan of the table."""
    return store_visit_log(read_visits(spark, folder), job_dir(spark, "visit_log", folder))


def load_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    good, _bad = lines_mod.load_visit_lines(
        read_table(spark, folder, "visit_lines"), job_dir(spark, "load_visit_lines", folder)
    )
    return good


def csv_experiment_readout(spark: SparkSession, folder: str, spec: ExperimentSpec = SMALL_SHOP) -> DataFrame:
    """The ship decision from exported files alone, for a site with the visitors and revenue of ``spec``."""
    from splitscope.plans.readout import csv_experiment_readout as run

    return run(read_table(spark, folder, "visit_lines"), job_dir(spark, "csv_experiment_readout", folder), spec)


def experiment_readout(spark: SparkSession, folder: str, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Whole readout job; tables go under the session's checkpoint folder."""
    from splitscope.plans.readout import experiment_readout as run

    return run(read_visits(spark, folder), job_dir(spark, "experiment_readout", folder), spec)
