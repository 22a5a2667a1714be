"""Traffic diagnostics over raw visits: who visits how often, and where users overlap.

Everything starts from one per-(experiment, user) visit count, built with a
partial aggregate, so the hot monitoring account is collapsed on the map
side.  Rankings use ``row_number() <= k``, which Spark runs as a partial
``WindowGroupLimit`` before the shuffle: each task forwards at most k users
per experiment, so no task ever holds all users of a large experiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions.calendar import visit_date
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec


def visits_per_user(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw visit count ``k`` per non-NULL user per experiment."""
    return (
        visits.where(F.col(spec.user).isNotNull())
        .groupBy(*spec.unit_keys)
        .agg(F.count(F.lit(1)).alias("k"))
    )


def _visits_and_totals(visits: DataFrame, spec: ExperimentSpec) -> tuple[DataFrame, DataFrame]:
    """Raw visits ``k`` per user, the NULL user included, and their ``_total`` per experiment.

    Both come from the same aggregation, so Spark reads and shuffles the log once,
    as long as neither side filters users before it.
    """
    per_user = visits.groupBy(*spec.unit_keys).agg(F.count(F.lit(1)).alias("k"))
    return per_user, per_user.groupBy(*spec.partition_keys).agg(F.sum("k").alias("_total"))


def top_visitors(visits: DataFrame, k: int = 10, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """The k users with most raw visits per experiment (ties by user id) and their share of visits."""
    keys = list(spec.partition_keys)
    per_user, totals = _visits_and_totals(visits, spec)
    unknown_last = F.col(spec.user).isNull()
    w = Window.partitionBy(*keys).orderBy(unknown_last, F.desc("k"), F.asc(spec.user))
    ranked = per_user.withColumn("rank", F.row_number().over(w)).where((F.col("rank") <= k) & ~unknown_last)
    return ranked.join(totals, keys, "inner").select(
        *keys,
        "rank",
        spec.user,
        F.col("k").alias("visits"),
        (F.col("k").cast("double") / F.col("_total").cast("double")).alias("share_of_visits"),
    )


def visits_per_user_histogram(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """How many users made exactly k raw visits, per experiment."""
    return (
        visits_per_user(visits, spec)
        .groupBy(*spec.partition_keys, F.col("k").alias("visits_per_user"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def approx_visits_per_user_quantiles(
    visits: DataFrame, accuracy: int = 10_000, spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """Approximate p50, p90 and p99 of visits per user (values that occur; rank error ≤ 1/accuracy)."""
    q = F.percentile_approx("k", [0.5, 0.9, 0.99], accuracy)
    return (
        visits_per_user(visits, spec)
        .groupBy(*spec.partition_keys)
        .agg(q.alias("_q"))
        .select(
            *spec.partition_keys,
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_distinct_users_daily(visits: DataFrame, rsd: float = 0.01, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per experiment and day (fixed-size sketch per group)."""
    return (
        visits.where(F.col(spec.user).isNotNull() & F.col(spec.ts).isNotNull())
        .groupBy(*spec.partition_keys, visit_date(spec.ts).alias("visit_date"))
        .agg(F.approx_count_distinct(spec.user, rsd).cast("bigint").alias("approx_users"))
    )


def heavy_hitter_users(visits: DataFrame, share: float = 0.01, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Users holding more than ``share`` of their experiment's raw visits, with exact counts.

    The per-user counts come from one partial+final aggregate (spillable, so
    memory stays bounded); the threshold join is against a one-row-per-
    experiment table.
    """
    keys = list(spec.partition_keys)
    per_user, totals = _visits_and_totals(visits, spec)
    known = F.when(F.col(spec.user).isNotNull(), F.col("k"))
    return (
        per_user.join(totals, keys, "inner")
        .where(known > F.col("_total") * F.lit(share))
        .select(*keys, spec.user, F.col("k").alias("est_visits"))
    )


def experiment_overlap(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Users exposed to both experiments of every pair.

    Each user is reduced to the sorted set of experiments they visited; users
    are then counted per distinct set, and only those few set rows are
    expanded into pairs.  No per-user pairs are ever materialised.
    """
    e = spec.experiment
    per_user = (
        visits.where(F.col(spec.user).isNotNull())
        .groupBy(spec.user)
        .agg(F.array_sort(F.collect_set(e)).alias("_set"))
        .where(F.size("_set") > 1)
    )
    sets = per_user.groupBy("_set").agg(F.count(F.lit(1)).alias("_users"))
    pairs = sets.select(
        "_users",
        F.explode(
            F.expr(
                "flatten(transform(sequence(1, size(_set) - 1), "
                "i -> transform(slice(_set, i + 1, size(_set) - i), b -> named_struct('a', _set[i - 1], 'b', b))))"
            )
        ).alias("_p"),
    )
    return pairs.groupBy(F.col("_p.a").alias("experiment_a"), F.col("_p.b").alias("experiment_b")).agg(
        F.sum("_users").cast("bigint").alias("shared_users")
    )


# Reference SQL (DuckDB dialect) over a table named ``visits``; exact where the query is exact.

TOP_VISITORS_SQL = """WITH k AS (
    SELECT experiment_id, user_id, count(*) AS visits FROM visits WHERE user_id IS NOT NULL GROUP BY ALL
), t AS (SELECT experiment_id, count(*) AS total FROM visits GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY visits DESC, user_id) AS rank FROM k)
SELECT r.experiment_id, CAST(r.rank AS INTEGER) AS rank, r.user_id, r.visits,
       CAST(r.visits AS DOUBLE) / t.total AS share_of_visits
FROM r JOIN t USING (experiment_id) WHERE r.rank <= 10"""

VISITS_PER_USER_HISTOGRAM_SQL = """WITH k AS (
    SELECT experiment_id, user_id, count(*) AS n FROM visits WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT experiment_id, n AS visits_per_user, count(*) AS users FROM k GROUP BY ALL"""

HEAVY_HITTER_USERS_SQL = """WITH k AS (
    SELECT experiment_id, user_id, count(*) AS c FROM visits WHERE user_id IS NOT NULL GROUP BY ALL
), t AS (SELECT experiment_id, count(*) AS total FROM visits GROUP BY ALL)
SELECT k.experiment_id, k.user_id, k.c AS est_visits FROM k JOIN t USING (experiment_id) WHERE k.c > 0.01 * t.total"""

EXPERIMENT_OVERLAP_SQL = """WITH u AS (SELECT DISTINCT experiment_id, user_id FROM visits WHERE user_id IS NOT NULL)
SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, count(*) AS shared_users
FROM u a JOIN u b ON a.user_id = b.user_id AND a.experiment_id < b.experiment_id
GROUP BY ALL"""
