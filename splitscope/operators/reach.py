"""Distinct visitors over any span of days, from one stored summary per experiment and day.

Distinct counts of days can't be added, since users return.  A mergeable sketch of
each day's users can: a span's sketches are united, and visits are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions.calendar import visit_date
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec
from splitscope.storage import publish

SKETCH_BITS = 14
"""A sketch has 2**14 registers, at most 16 kB, and a standard error of 0.8%."""


def store_daily_users(visits: DataFrame, table_dir: str, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Write a sketch of each experiment's and day's ``users``; return a scan of the table.

    Any visit counts, whatever its arm or page; visits without a user or a time don't.
    """
    seen = visits.where(F.col(spec.user).isNotNull() & F.col(spec.ts).isNotNull())
    daily = seen.groupBy(*spec.partition_keys, visit_date(spec.ts).alias("visit_date")).agg(
        F.hll_sketch_agg(spec.user, SKETCH_BITS).alias("users"))
    return publish(daily, table_dir)


def distinct_users(daily: DataFrame, spans: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """``spans`` (experiment, ``first_day``, ``last_day``) with the ``users`` seen from the first to the last day."""
    keys = list(spec.partition_keys)
    asked = spans.join(daily, keys, "left").where(F.col("visit_date").isNull() | F.col("visit_date").between(F.col("first_day"), F.col("last_day")))
    found = asked.groupBy(*keys, "first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    return spans.join(found, [*keys, "first_day", "last_day"], "left").withColumn("users", F.coalesce("users", F.lit(0)))


def experiment_reach(daily: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Users of the last 7 and 28 days and of all days so far, for every day from an experiment's first to its last."""
    keys = list(spec.partition_keys)
    spans = daily.groupBy(*keys).agg(F.min("visit_date").alias("first"), F.max("visit_date").alias("last"))
    calendar = spans.select(*keys, F.explode(F.sequence("first", "last")).alias("visit_date"))
    days = calendar.join(daily, [*keys, "visit_date"], "left")
    order = Window.partitionBy(*keys).orderBy("visit_date")

    def users(first: int):
        united = F.hll_union_agg("users").over(order.rowsBetween(first, Window.currentRow))
        return F.coalesce(F.hll_sketch_estimate(united), F.lit(0))

    return days.select(*keys, "visit_date", users(-6).alias("users_7d"), users(-27).alias("users_28d"),
                       users(Window.unboundedPreceding).alias("users_to_date"))


# Exact reference SQL (DuckDB dialect) over ``visits``.

EXACT_REACH_SQL = """WITH seen AS (
    SELECT experiment_id, user_id, CAST(timestamp AS DATE) AS d FROM visits WHERE user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), days AS (
    SELECT experiment_id, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS visit_date FROM seen GROUP BY experiment_id
)
SELECT a.experiment_id, a.visit_date,
       count(DISTINCT user_id) FILTER (WHERE d > visit_date - 7) AS users_7d,
       count(DISTINCT user_id) FILTER (WHERE d > visit_date - 28) AS users_28d, count(DISTINCT user_id) AS users_to_date
FROM days a JOIN seen s ON s.experiment_id = a.experiment_id AND s.d <= a.visit_date GROUP BY ALL"""
