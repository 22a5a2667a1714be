"""Time views of the cohort: by day, by week and by weekday.

Each analysis aggregates the cohort to a small (experiment, period, arm)
table first and only then applies windows (running sums, ``lag``).  The
windows are partitioned by experiment and arm, but they run over the
aggregated table — days × arms rows — never over users, so no task ever
holds a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.functions.calendar import sunday_week_number, visit_date, week_start_sunday, weekday_sunday_first
from splitscope.operators.cohort import COHORT_CTE
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec


def daily_counts(cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Cohort users and conversions per (experiment, day, arm label); NULL day and arm kept."""
    return cohort.groupBy(*spec.partition_keys, visit_date(spec.ts).alias("test_date"), spec.arm).agg(
        F.count(F.lit(1)).alias("daily_users"), F.sum(spec.outcome).cast("bigint").alias("daily_conversions")
    )


def daily_trend_from_counts(daily: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Running conversion rate and day-over-day change from per-day counts.

    The running rate is a ratio of running sums.  The change subtracts the
    previous observed day's *rounded* percentage from this day's rounded one.
    """
    part = list(spec.partition_keys) + [spec.arm]
    w = Window.partitionBy(*part).orderBy(F.asc_nulls_first("test_date"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily_pct = S.pct("daily_conversions", "daily_users")
    return (
        daily.withColumn("daily_conversion_pct", daily_pct)
        .withColumn(
            "cumulative_conversion_pct",
            S.pct(F.sum("daily_conversions").over(running), F.sum("daily_users").over(running)),
        )
        .withColumn(
            "dod_conversion_change",
            F.round(F.col("daily_conversion_pct") - F.lag("daily_conversion_pct").over(w), 4),
        )
        .select(
            *spec.partition_keys,
            "test_date",
            spec.arm,
            "daily_users",
            "daily_conversions",
            "daily_conversion_pct",
            "cumulative_conversion_pct",
            "dod_conversion_change",
        )
        .orderBy(*[F.asc_nulls_first(k) for k in list(spec.partition_keys) + ["test_date", spec.arm]])
    )


def daily_trend(cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Novelty check: per day and arm, size, conversions, running rate and day-over-day change."""
    return daily_trend_from_counts(daily_counts(cohort, spec), spec)


def weekly_consistency(cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Per week number: both arms' conversion, the lift as a fraction, and that week's winner.

    The week number has no year, so equal numbers from different years merge.
    """
    arm, y = F.col(spec.arm), F.col(spec.outcome)
    is_c, is_t = arm == F.lit(spec.control), arm == F.lit(spec.treatment)
    weekly = cohort.groupBy(*spec.partition_keys, sunday_week_number(visit_date(spec.ts)).alias("test_week")).agg(
        F.count_if(is_c).alias("control_users"),
        F.sum(F.when(is_c, y).otherwise(F.lit(0))).cast("bigint").alias("control_conv"),
        F.count_if(is_t).alias("treatment_users"),
        F.sum(F.when(is_t, y).otherwise(F.lit(0))).cast("bigint").alias("treatment_conv"),
    )
    c = S.ArmCounts.of("control_users", "control_conv", "treatment_users", "treatment_conv")
    return weekly.select(
        *spec.partition_keys,
        "test_week",
        "control_users",
        "control_conv",
        S.pct(c.xc, c.nc).alias("control_conv_pct"),
        "treatment_users",
        "treatment_conv",
        S.pct(c.xt, c.nt).alias("treatment_conv_pct"),
        F.round(S.scaled_lift(c), 6).alias("weekly_lift"),
        S.period_winner(c).alias("weekly_winner"),
    ).orderBy(*[F.asc_nulls_first(k) for k in list(spec.partition_keys) + ["test_week"]])


def _two_arms(cohort: DataFrame, spec: ExperimentSpec) -> DataFrame:
    return cohort.where(F.col(spec.arm).isin(spec.control, spec.treatment))


def week_over_week_change(cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Weekly conversion per arm, weeks keyed by their starting Sunday, with the change from the previous week."""
    weekly = (
        _two_arms(cohort, spec)
        .where(F.col(spec.ts).isNotNull())
        .groupBy(*spec.partition_keys, week_start_sunday(visit_date(spec.ts)).alias("week_start"), spec.arm)
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.coalesce(F.sum(spec.outcome), F.lit(0)).cast("bigint").alias("conversions"),
        )
        .withColumn("conversion_pct", S.pct("conversions", "users"))
    )
    w = Window.partitionBy(*spec.partition_keys, spec.arm).orderBy("week_start")
    return weekly.withColumn("wow_change", F.round(F.col("conversion_pct") - F.lag("conversion_pct").over(w), 4))


def daily_assignment_split(cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Newly enrolled cohort users per day and arm and the treatment share, to spot assignment drift."""
    arm = F.col(spec.arm)
    return (
        _two_arms(cohort, spec)
        .groupBy(*spec.partition_keys, visit_date(spec.ts).alias("test_date"))
        .agg(
            F.count_if(arm == F.lit(spec.control)).alias("control_users"),
            F.count_if(arm == F.lit(spec.treatment)).alias("treatment_users"),
        )
        .withColumn(
            "treatment_share",
            F.col("treatment_users").cast("double") / (F.col("control_users") + F.col("treatment_users")).cast("double"),
        )
    )


def _cumulative_arm_counts(cohort: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Per experiment and cohort day: users and conversions per arm enrolled up to that day.

    Users without a timestamp cannot be placed on a day and are left out.
    The running sums run over the days × experiments table.
    """
    arm, y = F.col(spec.arm), F.col(spec.outcome)
    is_c, is_t = arm == F.lit(spec.control), arm == F.lit(spec.treatment)
    daily = (
        cohort.where(F.col(spec.ts).isNotNull())
        .groupBy(*spec.partition_keys, visit_date(spec.ts).alias("as_of_date"))
        .agg(
            F.count_if(is_c).alias("_nc"),
            F.coalesce(F.sum(F.when(is_c, y)), F.lit(0)).alias("_xc"),
            F.count_if(is_t).alias("_nt"),
            F.coalesce(F.sum(F.when(is_t, y)), F.lit(0)).alias("_xt"),
        )
    )
    w = Window.partitionBy(*spec.partition_keys).orderBy("as_of_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        *spec.partition_keys,
        "as_of_date",
        F.col("_nc").cast("bigint").alias("day_control_n"),
        F.col("_nt").cast("bigint").alias("day_treatment_n"),
        F.sum("_nc").over(w).cast("bigint").alias("control_n"),
        F.sum("_xc").over(w).cast("bigint").alias("_cxc"),
        F.sum("_nt").over(w).cast("bigint").alias("treatment_n"),
        F.sum("_xt").over(w).cast("bigint").alias("_cxt"),
    )


def daily_cumulative_ztest(cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """z-score and verdict as of each cohort day, from counts accumulated up to that day."""
    cum = _cumulative_arm_counts(cohort, spec)
    c = S.ArmCounts.of("control_n", "_cxc", "treatment_n", "_cxt")
    z = S.z_score(c)
    return cum.select(
        *spec.partition_keys,
        "as_of_date",
        "control_n",
        "treatment_n",
        F.round(z, 4).alias("z_score"),
        S.significance(z, spec).alias("significance_verdict"),
    )


def sequential_ztest_boundary(
    cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC, alpha: float = 0.05, tuning_users: int = 10_000
) -> DataFrame:
    """Cumulative z per day against a boundary that allows any number of looks at a running test.

    Reading the daily cumulative z against a fixed 1.96 inflates false
    positives: to 22% over 14 looks and 37% over 90.  The boundary here is that
    of a normal mixture, ``sqrt((1 + r/n) * (ln(1 + n/r) - 2 ln(alpha)))`` for
    ``n`` users so far and ``r`` = ``tuning_users``.  It needs no final size, so it
    holds while the test runs; it is tightest when ``n`` is several times ``r``.
    ``first_crossing_date`` is the first day whose |z| reached it (NULL when none did).
    """
    keys = list(spec.partition_keys)
    cum = _cumulative_arm_counts(cohort, spec)
    z = S.z_score(S.ArmCounts.of("control_n", "_cxc", "treatment_n", "_cxt"))
    users = (F.col("control_n") + F.col("treatment_n")).cast("double")
    boundary = F.when(users > 0, S.mixture_boundary(users, tuning_users, alpha))
    looks = cum.select(*keys, "as_of_date", "control_n", "treatment_n", z.alias("_z"), boundary.alias("_b"))
    looks = looks.withColumn("crosses_boundary", F.coalesce(F.abs("_z") >= F.col("_b"), F.lit(False)))
    crossed = F.min(F.when(F.col("crosses_boundary"), F.col("as_of_date"))).over(Window.partitionBy(*keys))
    return looks.select(
        *keys,
        "as_of_date",
        "control_n",
        "treatment_n",
        F.round("_z", 4).alias("z_score"),
        F.round("_b", 4).alias("boundary"),
        "crosses_boundary",
        crossed.alias("first_crossing_date"),
    )


def srm_by_day(
    cohort: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC, alpha: float = 0.001
) -> DataFrame:
    """Sample-ratio chi-square per experiment and day, for the day's new users and for all users so far.

    Compares the arm split with each registered experiment's planned
    treatment share, to locate when an assignment split drifted.
    ``srm_detected`` marks days whose cumulative p-value is below ``alpha``
    (0.001 by default, the usual sample-ratio alarm level, since the check is
    repeated daily); ``first_srm_date`` is the first such day.  Only
    experiments in the registry are reported.
    """
    keys = list(spec.partition_keys)
    cum = _cumulative_arm_counts(cohort, spec)
    registry = experiments.select(spec.experiment, F.col("treatment_share").cast("double"))
    joined = cum.join(registry, spec.experiment, "inner")
    daily_chi = S.split_chi_square("day_control_n", "day_treatment_n", "treatment_share")
    cum_chi = S.split_chi_square("control_n", "treatment_n", "treatment_share")
    out = joined.select(
        *keys,
        F.col("as_of_date").alias("test_date"),
        F.col("day_control_n").alias("control_users"),
        F.col("day_treatment_n").alias("treatment_users"),
        F.col("treatment_share").alias("planned_treatment_share"),
        daily_chi.alias("daily_chi_square"),
        S.chi_square_1df_p_value(daily_chi).alias("daily_p_value"),
        F.col("control_n").alias("cumulative_control_users"),
        F.col("treatment_n").alias("cumulative_treatment_users"),
        cum_chi.alias("cumulative_chi_square"),
        S.chi_square_1df_p_value(cum_chi).alias("cumulative_p_value"),
    )
    detected = F.coalesce(F.col("cumulative_p_value") < F.lit(alpha), F.lit(False))
    return out.withColumn("srm_detected", detected).withColumn(
        "first_srm_date", F.min(F.when(F.col("srm_detected"), F.col("test_date"))).over(Window.partitionBy(*keys))
    )


def required_sample_size(
    cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC, relative_lift: float = 0.05
) -> DataFrame:
    """Users per arm needed to detect ``relative_lift`` over the control rate, and the days still needed.

    Two-sided α = 0.05 and power 0.8 with the unpooled normal approximation:
    ``n = (z_0.975 + z_0.8)² · (p1(1 − p1) + p2(1 − p2)) / (p2 − p1)²`` with
    ``p1`` the observed control rate and ``p2 = p1 · (1 + relative_lift)``
    (NULL when ``p1`` is 0 or ``p2`` reaches 1).  The pace is each arm's
    cohort users over the calendar days from the first to the last
    enrolment day; ``days_remaining`` is the days the slower arm still needs
    at that pace (0 once both arms have enough).
    """
    arm, y = F.col(spec.arm), F.col(spec.outcome)
    is_c, is_t = arm == F.lit(spec.control), arm == F.lit(spec.treatment)
    day = F.when(is_c | is_t, visit_date(spec.ts))
    agg = cohort.groupBy(*spec.partition_keys).agg(
        F.count_if(is_c).alias("control_n"),
        F.coalesce(F.sum(F.when(is_c, y)), F.lit(0)).alias("_xc"),
        F.count_if(is_t).alias("treatment_n"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    p1 = F.try_divide(F.col("_xc").cast("double"), F.col("control_n").cast("double"))
    p2 = p1 * F.lit(1.0 + relative_lift)
    z = F.lit((S.Z_975 + S.Z_80) ** 2)
    valid = (p1 > 0) & (p2 < 1) & F.lit(relative_lift != 0)
    need = F.when(valid, F.ceil(z * (p1 * (F.lit(1.0) - p1) + p2 * (F.lit(1.0) - p2)) / F.pow(p2 - p1, 2)))
    days = F.datediff("last_day", "first_day") + F.lit(1)

    def still_needed(n: str) -> F.Column:
        # greatest() skips NULLs, so an unknown requirement is kept NULL explicitly
        need = F.col("required_n_per_arm")
        short = F.when(need.isNotNull(), F.greatest(need - F.col(n), F.lit(0)).cast("double"))
        pace = F.try_divide(F.col(n).cast("double"), F.col("enrolment_days").cast("double"))
        return F.when(short == 0, F.lit(0.0)).otherwise(F.try_divide(short, F.when(pace > 0, pace)))

    base = agg.select(
        *spec.partition_keys,
        "control_n",
        "treatment_n",
        F.round(p1, 6).alias("control_rate"),
        F.lit(relative_lift).alias("target_relative_lift"),
        need.cast("bigint").alias("required_n_per_arm"),
        "first_day",
        "last_day",
        days.alias("enrolment_days"),
    )
    wait_c, wait_t = still_needed("control_n"), still_needed("treatment_n")
    remaining = F.when(wait_c.isNotNull() & wait_t.isNotNull(), F.ceil(F.greatest(wait_c, wait_t))).cast("bigint")
    progress = F.try_divide(
        F.least("control_n", "treatment_n").cast("double") * F.lit(100.0), F.col("required_n_per_arm").cast("double")
    )
    return (
        base.withColumn("progress_pct", F.round(progress, 2))
        .withColumn("days_remaining", remaining)
        .withColumn("estimated_completion_date", F.date_add("last_day", F.col("days_remaining").cast("int")))
    )


def weekday_effect(cohort: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Conversion per weekday of first visit (1 = Sunday) and arm."""
    return (
        _two_arms(cohort, spec)
        .where(F.col(spec.ts).isNotNull())
        .groupBy(*spec.partition_keys, weekday_sunday_first(visit_date(spec.ts)).alias("weekday"), spec.arm)
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.coalesce(F.sum(spec.outcome), F.lit(0)).cast("bigint").alias("conversions"),
        )
        .withColumn("conversion_pct", S.pct("conversions", "users"))
    )


def visit_week_numbers(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Every distinct visit date with its Sunday-based week number and the Sunday that starts its week."""
    d = visits.select(visit_date(spec.ts).alias("visit_date")).where(F.col("visit_date").isNotNull()).distinct()
    return d.select("visit_date", sunday_week_number("visit_date").alias("test_week"), week_start_sunday("visit_date").alias("week_start"))


# Reference SQL (DuckDB dialect) over a table named ``visits``.

def _week_number_sql(d: str) -> str:
    # DuckDB numbers Sunday as 0, so its dayofweek + 1 is the Sunday-first weekday
    return f"CAST(floor((dayofyear({d}) + dayofweek(date_trunc('year', {d})) + 1 - 2) / 7) + 1 AS INTEGER)"


DAILY_TREND_SQL = COHORT_CTE + """, daily AS (
    SELECT experiment_id, CAST(timestamp AS DATE) AS test_date, group_name, count(*) AS daily_users,
           CAST(sum(converted) AS BIGINT) AS daily_conversions,
           round(CAST(sum(converted) AS DOUBLE) * 100 / count(*), 4) AS daily_conversion_pct
    FROM cohort GROUP BY ALL
)
SELECT experiment_id, test_date, group_name, daily_users, daily_conversions, daily_conversion_pct,
       round(CAST(sum(daily_conversions) OVER w AS DOUBLE) * 100 / sum(daily_users) OVER w, 4)
           AS cumulative_conversion_pct,
       round(daily_conversion_pct - lag(daily_conversion_pct) OVER w, 4) AS dod_conversion_change
FROM daily
WINDOW w AS (PARTITION BY experiment_id, group_name ORDER BY test_date NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

WEEKLY_CONSISTENCY_SQL = COHORT_CTE + f""", weekly AS (
    SELECT experiment_id, {_week_number_sql('CAST(timestamp AS DATE)')} AS test_week,
           count(*) FILTER (WHERE group_name = 'control') AS nc,
           CAST(sum(CASE WHEN group_name = 'control' THEN converted ELSE 0 END) AS BIGINT) AS xc,
           count(*) FILTER (WHERE group_name = 'treatment') AS nt,
           CAST(sum(CASE WHEN group_name = 'treatment' THEN converted ELSE 0 END) AS BIGINT) AS xt
    FROM cohort GROUP BY ALL
), rates AS (SELECT *, CAST(xc AS DOUBLE) / NULLIF(nc, 0) AS pc, CAST(xt AS DOUBLE) / NULLIF(nt, 0) AS pt FROM weekly)
SELECT experiment_id, test_week, nc AS control_users, xc AS control_conv,
       round(CAST(xc AS DOUBLE) * 100 / NULLIF(nc, 0), 4) AS control_conv_pct,
       nt AS treatment_users, xt AS treatment_conv,
       round(CAST(xt AS DOUBLE) * 100 / NULLIF(nt, 0), 4) AS treatment_conv_pct,
       round(CAST(1 * (CAST(xt AS HUGEINT) * NULLIF(nc, 0) - CAST(xc AS HUGEINT) * NULLIF(nt, 0)) AS DOUBLE) / (CAST(NULLIF(nt, 0) AS HUGEINT) * NULLIF(nc, 0)), 6) AS weekly_lift,
       CASE WHEN pt > pc THEN 'Treatment Winning' ELSE 'Control Winning' END AS weekly_winner
FROM rates"""

VISIT_WEEK_NUMBERS_SQL = f"""SELECT d AS visit_date, {_week_number_sql('d')} AS test_week,
       CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start
FROM (SELECT DISTINCT CAST(timestamp AS DATE) AS d FROM visits WHERE timestamp IS NOT NULL)"""

WEEK_OVER_WEEK_CHANGE_SQL = COHORT_CTE + """, weekly AS (
    SELECT experiment_id, CAST(CAST(timestamp AS DATE) - CAST(dayofweek(CAST(timestamp AS DATE)) AS INTEGER) AS DATE)
               AS week_start, group_name, count(*) AS users, CAST(coalesce(sum(converted), 0) AS BIGINT) AS conversions
    FROM cohort WHERE timestamp IS NOT NULL AND group_name IN ('control', 'treatment') GROUP BY ALL
), pcts AS (SELECT *, round(CAST(conversions AS DOUBLE) * 100 / users, 4) AS conversion_pct FROM weekly)
SELECT *, round(conversion_pct - lag(conversion_pct) OVER (PARTITION BY experiment_id, group_name ORDER BY week_start), 4)
    AS wow_change
FROM pcts"""

DAILY_ASSIGNMENT_SPLIT_SQL = COHORT_CTE + """
SELECT experiment_id, CAST(timestamp AS DATE) AS test_date,
       count(*) FILTER (WHERE group_name = 'control') AS control_users,
       count(*) FILTER (WHERE group_name = 'treatment') AS treatment_users,
       CAST(count(*) FILTER (WHERE group_name = 'treatment') AS DOUBLE) / count(*) AS treatment_share
FROM cohort WHERE group_name IN ('control', 'treatment') GROUP BY ALL"""

DAILY_CUMULATIVE_ZTEST_SQL = COHORT_CTE + """, daily AS (
    SELECT experiment_id, CAST(timestamp AS DATE) AS as_of_date,
           count(*) FILTER (WHERE group_name = 'control') AS dnc,
           coalesce(sum(converted) FILTER (WHERE group_name = 'control'), 0) AS dxc,
           count(*) FILTER (WHERE group_name = 'treatment') AS dnt,
           coalesce(sum(converted) FILTER (WHERE group_name = 'treatment'), 0) AS dxt
    FROM cohort WHERE timestamp IS NOT NULL GROUP BY ALL
), cum AS (
    SELECT experiment_id, as_of_date,
           CAST(sum(dnc) OVER w AS BIGINT) AS nc, CAST(sum(dxc) OVER w AS BIGINT) AS xc,
           CAST(sum(dnt) OVER w AS BIGINT) AS nt, CAST(sum(dxt) OVER w AS BIGINT) AS xt
    FROM daily WINDOW w AS (PARTITION BY experiment_id ORDER BY as_of_date)
), rates AS (
    SELECT *, CAST(xc AS DOUBLE) / NULLIF(nc, 0) AS pc, CAST(xt AS DOUBLE) / NULLIF(nt, 0) AS pt,
           CAST(xc + xt AS DOUBLE) / NULLIF(nc + nt, 0) AS p FROM cum
), scored AS (
    SELECT *, (pt - pc) / NULLIF(sqrt(p * (1 - p) * (1.0 / NULLIF(nc, 0) + 1.0 / NULLIF(nt, 0))), 0) AS z FROM rates
)
SELECT experiment_id, as_of_date, nc AS control_n, nt AS treatment_n, round(z, 4) AS z_score,
       CASE WHEN abs(z) >= 2.576 THEN 'Significant at 99% confidence (p < 0.01)'
            WHEN abs(z) >= 1.960 THEN 'Significant at 95% confidence (p < 0.05)'
            WHEN abs(z) >= 1.645 THEN 'Significant at 90% confidence (p < 0.10)'
            ELSE 'Not statistically significant — do not ship' END AS significance_verdict
FROM scored"""

SEQUENTIAL_ZTEST_BOUNDARY_SQL = COHORT_CTE + """, daily AS (
    SELECT experiment_id, CAST(timestamp AS DATE) AS as_of_date,
           count(*) FILTER (WHERE group_name = 'control') AS dnc,
           coalesce(sum(converted) FILTER (WHERE group_name = 'control'), 0) AS dxc,
           count(*) FILTER (WHERE group_name = 'treatment') AS dnt,
           coalesce(sum(converted) FILTER (WHERE group_name = 'treatment'), 0) AS dxt
    FROM cohort WHERE timestamp IS NOT NULL GROUP BY ALL
), cum AS (
    SELECT experiment_id, as_of_date,
           CAST(sum(dnc) OVER w AS BIGINT) AS nc, CAST(sum(dxc) OVER w AS BIGINT) AS xc,
           CAST(sum(dnt) OVER w AS BIGINT) AS nt, CAST(sum(dxt) OVER w AS BIGINT) AS xt
    FROM daily WINDOW w AS (PARTITION BY experiment_id ORDER BY as_of_date)
), rates AS (
    SELECT *, CAST(xc AS DOUBLE) / NULLIF(nc, 0) AS pc, CAST(xt AS DOUBLE) / NULLIF(nt, 0) AS pt,
           CAST(xc + xt AS DOUBLE) / NULLIF(nc + nt, 0) AS p, CAST(nc + nt AS DOUBLE) AS n
    FROM cum
), scored AS (
    SELECT *, (pt - pc) / NULLIF(sqrt(p * (1 - p) * (1.0 / NULLIF(nc, 0) + 1.0 / NULLIF(nt, 0))), 0) AS z,
           CASE WHEN n > 0 THEN sqrt((1 + 10000 / n) * (ln(1 + n / 10000) - 2 * ln(0.05))) END AS b
    FROM rates
), looks AS (
    SELECT *, coalesce(abs(z) >= b, false) AS crosses FROM scored
)
SELECT experiment_id, as_of_date, nc AS control_n, nt AS treatment_n, round(z, 4) AS z_score,
       round(b, 4) AS boundary, crosses AS crosses_boundary,
       min(CASE WHEN crosses THEN as_of_date END) OVER (PARTITION BY experiment_id) AS first_crossing_date
FROM looks"""

REQUIRED_SAMPLE_SIZE_SQL = COHORT_CTE + """, agg AS (
    SELECT experiment_id,
           count(*) FILTER (WHERE group_name = 'control') AS control_n,
           coalesce(sum(converted) FILTER (WHERE group_name = 'control'), 0) AS xc,
           count(*) FILTER (WHERE group_name = 'treatment') AS treatment_n,
           min(CAST(timestamp AS DATE)) FILTER (WHERE group_name IN ('control', 'treatment')) AS first_day,
           max(CAST(timestamp AS DATE)) FILTER (WHERE group_name IN ('control', 'treatment')) AS last_day
    FROM cohort GROUP BY experiment_id
), rated AS (
    SELECT *, CAST(xc AS DOUBLE) / NULLIF(control_n, 0) AS p1,
           CAST(xc AS DOUBLE) / NULLIF(control_n, 0) * 1.05 AS p2,
           date_diff('day', first_day, last_day) + 1 AS enrolment_days
    FROM agg
), needed AS (
    SELECT *, CASE WHEN p1 > 0 AND p2 < 1
                   THEN CAST(ceil(power(1.959964 + 0.841621, 2) * (p1 * (1 - p1) + p2 * (1 - p2))
                                  / power(p2 - p1, 2)) AS BIGINT) END AS need
    FROM rated
), waits AS (
    SELECT *,
           CASE WHEN need IS NULL THEN NULL WHEN control_n >= need THEN 0.0
                WHEN control_n > 0 THEN (need - control_n) / (CAST(control_n AS DOUBLE) / enrolment_days) END AS wc,
           CASE WHEN need IS NULL THEN NULL WHEN treatment_n >= need THEN 0.0
                WHEN treatment_n > 0 THEN (need - treatment_n) / (CAST(treatment_n AS DOUBLE) / enrolment_days) END AS wt
    FROM needed
)
SELECT experiment_id, control_n, treatment_n, round(p1, 6) AS control_rate, 0.05 AS target_relative_lift,
       need AS required_n_per_arm, first_day, last_day, enrolment_days,
       round(least(control_n, treatment_n) * 100.0 / need, 2) AS progress_pct,
       CAST(ceil(greatest(wc, wt)) AS BIGINT) AS days_remaining,
       CAST(last_day + CAST(ceil(greatest(wc, wt)) AS INTEGER) AS DATE) AS estimated_completion_date
FROM waits"""

WEEKDAY_EFFECT_SQL = COHORT_CTE + """
SELECT experiment_id, CAST(dayofweek(CAST(timestamp AS DATE)) + 1 AS INTEGER) AS weekday, group_name,
       count(*) AS users, CAST(coalesce(sum(converted), 0) AS BIGINT) AS conversions,
       round(CAST(coalesce(sum(converted), 0) AS DOUBLE) * 100 / count(*), 4) AS conversion_pct
FROM cohort WHERE timestamp IS NOT NULL AND group_name IN ('control', 'treatment') GROUP BY ALL"""
