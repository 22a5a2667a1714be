"""Audits of the raw visit log, run before any cleaning.

All of these are single aggregations over raw rows (repeats and
redeliveries included).  Each one groups by a key that includes the user or
the visit id, or by a low-cardinality cell, and Spark's partial aggregation
collapses hot keys on the map side, so a monitoring account holding a tenth
of the log costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.functions.stats import pct
from splitscope.operators.validity import mismatch
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec


def group_balance(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Size and conversion rate of every arm × page cell (NULLs form their own cells)."""
    keys = list(spec.partition_keys) + [spec.arm, spec.page]
    return (
        visits.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_users"), F.sum(spec.outcome).cast("bigint").alias("total_conversions"))
        .withColumn("conversion_rate_pct", pct("total_conversions", "total_users"))
        # a few rows per experiment: the sort is cheap and makes the report readable
        .orderBy(*[F.asc_nulls_first(k) for k in keys])
    )


def mismatched_assignments(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Count visits served the other arm's page per cell; a clean experiment gives no rows."""
    keys = list(spec.partition_keys) + [spec.arm, spec.page]
    return visits.where(mismatch(spec)).groupBy(*keys).agg(F.count(F.lit(1)).alias("mismatched_count"))


def user_label_counts(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw rows per (experiment, user, arm label), NULLs kept: the input of both user audits."""
    keys = list(spec.unit_keys) + [spec.arm]
    return visits.groupBy(*keys).agg(F.count(F.lit(1)).alias("appearances"))


def contaminated_from_label_counts(counts: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Users with more than one non-NULL arm label, from per-(user, label) counts.

    Only users with two or more labels get their label list expanded, sorted
    by code point with one entry per visit.
    """
    unit = list(spec.unit_keys)
    labelled = counts.where(F.col(spec.arm).isNotNull())
    return (
        labelled.groupBy(*unit)
        .agg(
            F.count(F.lit(1)).alias("group_count"),
            F.sort_array(
                F.collect_list(F.struct(F.col(spec.arm).alias("label"), F.col("appearances").alias("n")))
            ).alias("_labels"),
        )
        .where(F.col("group_count") > 1)
        .select(
            *unit,
            "group_count",
            F.array_join(
                F.transform(
                    "_labels",
                    lambda s: F.concat(F.repeat(F.concat(s["label"], F.lit(", ")), s["n"].cast("int") - 1), s["label"]),
                ),
                ", ",
            ).alias("groups_seen"),
        )
    )


def contaminated_users(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Users logged under more than one distinct arm label, with every label they were logged under.

    Visits are first counted per (user, label) — a partial aggregate, so a
    hot user becomes a few rows before the shuffle.
    """
    return contaminated_from_label_counts(user_label_counts(visits, spec), spec)


def duplicate_users(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Users appearing more than once under the same arm label (NULLs form their own groups)."""
    return user_label_counts(visits, spec).where(F.col("appearances") > 1)


def mismatched_from_cells(cells: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Mismatched-visit counts read off the arm × page cell table (a mismatch is a property of the cell)."""
    keys = list(spec.partition_keys) + [spec.arm, spec.page]
    return cells.where(mismatch(spec)).select(*keys, F.col("total_users").alias("mismatched_count"))


def null_value_audit(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Per experiment, rows with each field missing and rows with an outcome outside 0 and 1."""
    y = F.col(spec.outcome)
    return visits.groupBy(*spec.partition_keys).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col(spec.user).isNull()).alias("null_user_id"),
        F.count_if(F.col(spec.ts).isNull()).alias("null_timestamp"),
        F.count_if(F.col(spec.arm).isNull()).alias("null_group_name"),
        F.count_if(F.col(spec.page).isNull()).alias("null_landing_page"),
        F.count_if(y.isNull()).alias("null_converted"),
        F.count_if(y.isNotNull() & ~y.isin(0, 1)).alias("invalid_converted"),
    )


def label_variants(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Unexpected arm and page labels (other arms, case or space variants, URLs) with their visit counts.

    Each visit is unpivoted into its unexpected labels, mostly none, and those are counted.
    """
    keys = list(spec.partition_keys)
    expected = {"group_name": (spec.arm, spec.control, spec.treatment), "landing_page": (spec.page, spec.control_page, spec.treatment_page)}
    labels = [
        F.when(F.col(column).isNotNull() & ~F.col(column).isin(*known), F.struct(F.lit(name).alias("column_name"), F.col(column).alias("value")))
        for name, (column, *known) in expected.items()
    ]
    unexpected = visits.select(*keys, F.explode(F.array_compact(F.array(*labels))).alias("_label"))
    return unexpected.groupBy(*keys, "_label.column_name", "_label.value").agg(F.count(F.lit(1)).alias("visits"))


def redelivered_visits(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Visit ids delivered more than once, how many copies, and how many distinct payloads.

    Ids are counted first, which shuffles three numbers per visit.  Payloads are compared
    for the few repeated ids only; Spark filters the log by them before it shuffles it.
    """
    repeated = visits.groupBy(spec.visit_id).agg(
        F.count(F.lit(1)).alias("copies"), F.min(spec.received).alias("first_received"), F.max(spec.received).alias("last_received")
    ).where(F.col("copies") > 1)
    payload = [spec.experiment, spec.user, spec.ts, spec.arm, spec.page, spec.outcome]
    copies = visits.join(repeated.select(spec.visit_id), spec.visit_id, "left_semi")
    payloads = copies.groupBy(spec.visit_id, *payload).agg(F.lit(1)).groupBy(spec.visit_id).agg(F.count(F.lit(1)).alias("distinct_payloads"))
    return repeated.join(payloads, spec.visit_id).select(spec.visit_id, "copies", "distinct_payloads", "first_received", "last_received")


_DELAY_BUCKETS = (
    (60, "<1m"),
    (3600, "1m-1h"),
    (86400, "1h-1d"),
    (7 * 86400, "1d-7d"),
)


def late_arrivals(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw rows per experiment by delay between visit time and receipt, with the largest delay."""
    delay_us = F.expr(f"timestampdiff(MICROSECOND, `{spec.ts}`, `{spec.received}`)")
    bucket = F.when(F.col(spec.ts).isNull(), F.lit("no timestamp")).when(delay_us < 0, F.lit("negative"))
    for upper_s, label in _DELAY_BUCKETS:
        bucket = bucket.when(delay_us < F.lit(upper_s * 1_000_000), F.lit(label))
    bucket = bucket.otherwise(F.lit(">=7d"))
    return (
        visits.select(*spec.partition_keys, bucket.alias("delay_bucket"), delay_us.alias("_delay_us"))
        .groupBy(*spec.partition_keys, "delay_bucket")
        .agg(F.count(F.lit(1)).alias("visits"), F.max("_delay_us").alias("_max_us"))
        .select(
            *spec.partition_keys,
            "delay_bucket",
            "visits",
            # whole seconds, truncated toward zero
            F.expr("cast(_max_us div 1000000 as bigint)").alias("max_delay_seconds"),
        )
    )


def visits_outside_window(
    visits: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """Each registered experiment's raw visits before its start, at or after its end, untimed, and inside.

    The registry is small, so Spark broadcasts it by its size and never
    shuffles the log by experiment.
    """
    reg = experiments.select(spec.experiment, "start_ts", "end_ts")
    ts = F.col(spec.ts)
    before = ts < F.col("start_ts")
    after = F.col("end_ts").isNotNull() & (ts >= F.col("end_ts"))
    counted = (
        visits.select(spec.experiment, spec.ts)
        .join(reg, spec.experiment, "inner")
        .groupBy(spec.experiment)
        .agg(
            F.count_if(before).alias("visits_before_start"),
            F.count_if(~before & after).alias("visits_after_end"),
            F.count_if(ts.isNull()).alias("visits_without_time"),
            F.count_if(ts.isNotNull() & ~before & ~after).alias("visits_in_window"),
        )
    )
    cols = ["visits_before_start", "visits_after_end", "visits_without_time", "visits_in_window"]
    return reg.select(spec.experiment).join(counted, spec.experiment, "left").select(
        spec.experiment, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


# Reference SQL (DuckDB dialect) over tables named ``visits`` and ``experiments``.

GROUP_BALANCE_SQL = """SELECT experiment_id, group_name, landing_page, count(*) AS total_users,
       CAST(sum(converted) AS BIGINT) AS total_conversions,
       round(CAST(sum(converted) AS DOUBLE) * 100 / count(*), 4) AS conversion_rate_pct
FROM visits GROUP BY experiment_id, group_name, landing_page"""

MISMATCHED_ASSIGNMENTS_SQL = """SELECT experiment_id, group_name, landing_page, count(*) AS mismatched_count
FROM visits
WHERE (group_name = 'control' AND landing_page = 'new_page') OR (group_name = 'treatment' AND landing_page = 'old_page')
GROUP BY experiment_id, group_name, landing_page"""

CONTAMINATED_USERS_SQL = """SELECT experiment_id, user_id, count(DISTINCT group_name) AS group_count,
       string_agg(group_name, ', ' ORDER BY group_name) AS groups_seen
FROM visits WHERE group_name IS NOT NULL
GROUP BY experiment_id, user_id HAVING count(DISTINCT group_name) > 1"""

DUPLICATE_USERS_SQL = """SELECT experiment_id, user_id, group_name, count(*) AS appearances
FROM visits GROUP BY experiment_id, user_id, group_name HAVING count(*) > 1"""

NULL_VALUE_AUDIT_SQL = """SELECT experiment_id, count(*) AS visits,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE group_name IS NULL) AS null_group_name,
       count(*) FILTER (WHERE landing_page IS NULL) AS null_landing_page,
       count(*) FILTER (WHERE converted IS NULL) AS null_converted,
       count(*) FILTER (WHERE converted IS NOT NULL AND converted NOT IN (0, 1)) AS invalid_converted
FROM visits GROUP BY experiment_id"""

LABEL_VARIANTS_SQL = """SELECT experiment_id, 'group_name' AS column_name, group_name AS value, count(*) AS visits
FROM visits WHERE group_name IS NOT NULL AND group_name NOT IN ('control', 'treatment')
GROUP BY experiment_id, group_name
UNION ALL
SELECT experiment_id, 'landing_page', landing_page, count(*)
FROM visits WHERE landing_page IS NOT NULL AND landing_page NOT IN ('old_page', 'new_page')
GROUP BY experiment_id, landing_page"""

REDELIVERED_VISITS_SQL = """SELECT visit_id, count(*) AS copies,
       count(DISTINCT (experiment_id, user_id, timestamp, group_name, landing_page, converted)) AS distinct_payloads,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM visits GROUP BY visit_id HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = """WITH d AS (
    SELECT experiment_id, timestamp, date_diff('microsecond', timestamp, received_at) AS us FROM visits
)
SELECT experiment_id,
       CASE WHEN timestamp IS NULL THEN 'no timestamp' WHEN us < 0 THEN 'negative'
            WHEN us < 60000000 THEN '<1m' WHEN us < 3600000000 THEN '1m-1h'
            WHEN us < 86400000000 THEN '1h-1d' WHEN us < 604800000000 THEN '1d-7d' ELSE '>=7d' END AS delay_bucket,
       count(*) AS visits, CAST(trunc(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ALL"""

VISITS_OUTSIDE_WINDOW_SQL = """SELECT e.experiment_id,
       count(v.experiment_id) FILTER (WHERE v.timestamp < e.start_ts) AS visits_before_start,
       count(v.experiment_id) FILTER (WHERE v.timestamp >= e.start_ts AND v.timestamp >= e.end_ts) AS visits_after_end,
       count(v.experiment_id) FILTER (WHERE v.timestamp IS NULL) AS visits_without_time,
       count(v.experiment_id) FILTER (WHERE v.timestamp >= e.start_ts AND (e.end_ts IS NULL OR v.timestamp < e.end_ts))
           AS visits_in_window
FROM experiments e LEFT JOIN visits v ON v.experiment_id = e.experiment_id
GROUP BY e.experiment_id"""
