"""The clean cohort: one row per user per experiment.

Cleaning drops mismatched visits first and then keeps each user's earliest
remaining visit, so a user whose first visit was mismatched keeps their next
valid one.  The ranking is total — timestamp, visit id, then the payload
columns, ascending with NULLs first — so the same row wins under any
partitioning or file order.

Plan shape: ``row_number() = 1`` over ``(experiment, user)`` compiles to a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so
each map task forwards at most one row per user.  A monitoring account that
holds a tenth of all visits therefore costs one row per map task in the
shuffle, not a tenth of the data in one reducer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.operators.joins import null_safe_join
from splitscope.operators.validity import mismatch, valid_visits
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec
from splitscope.storage import job_dir, publish

COHORT_COLUMNS = ("experiment_id", "user_id", "visit_id", "group_name", "landing_page", "converted", "timestamp")


def _rank_window(spec: ExperimentSpec):
    order = [F.asc_nulls_first(c) for c in spec.rank_columns]
    return Window.partitionBy(*spec.unit_keys).orderBy(*order)


def visit_sequence(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Every valid visit numbered 1, 2, … per user in cohort order (``rn`` column).

    One account may hold a large share of the log, so a user's visits are not
    sorted in one task.  The log is range-partitioned by user and rank, which
    splits a hot user over many partitions, and stored; visits are numbered
    within each partition and moved up by the user's visits in earlier ones.
    """
    keys, rank = list(spec.unit_keys), list(spec.rank_columns) + [spec.received]
    placed = valid_visits(visits, spec).repartitionByRange(*[F.asc_nulls_first(c) for c in keys + rank])
    placed = placed.withColumn("_part", F.spark_partition_id())
    placed = publish(placed, job_dir(placed.sparkSession, "visit_sequence", uuid.uuid4().hex))
    part = Window.partitionBy(*keys, "_part")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_before", F.sum("_n").over(earlier)).where("_before > 0").drop("_n")
    numbered = placed.withColumn("rn", F.row_number().over(part.orderBy(*[F.asc_nulls_first(c) for c in rank])))
    moved = null_safe_join(numbered, offsets, [*keys, "_part"], "left")
    rn = (F.col("rn") + F.coalesce("_before", F.lit(0))).cast("int")
    return moved.select(*visits.columns, rn.alias("rn"))


def _first_per_user(visits: DataFrame, spec: ExperimentSpec) -> DataFrame:
    w = _rank_window(spec)
    cols = [c for c in COHORT_COLUMNS if c in visits.columns]
    cols += [k for k in spec.keys if k not in cols]
    return visits.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def first_visit(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Each user's first exposure per experiment over all visits, before any validity filter."""
    return _first_per_user(visits, spec)


def clean_cohort(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Drop mismatched visits, then keep each user's earliest remaining visit per experiment.

    A contaminated user stays, in the arm of the chosen visit; a conversion on
    a later visit is not carried over.  Unknown arms and labels pass through.
    """
    return _first_per_user(valid_visits(visits, spec), spec)


IN_COHORT = "_in_cohort"


def cohort_with_placeholders(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """The cohort plus one placeholder row per user who has no valid visit.

    Visits are ranked valid-first in the same window as the cohort ranking,
    so each user's top row is their first valid visit when they have one
    (``_in_cohort`` true) and otherwise an arbitrary-but-deterministic first
    visit (``_in_cohort`` false).  Per-experiment reports that must list
    every experiment in the log then need no second scan of the log and no
    join: an experiment whose visits are all invalid still has placeholder
    rows.  Aggregations must count only ``_in_cohort`` rows.
    """
    valid = F.coalesce(~mismatch(spec), F.lit(False))
    order = [F.asc(F.when(valid, F.lit(0)).otherwise(F.lit(1)))] + [
        F.asc_nulls_first(c) for c in spec.rank_columns
    ]
    w = Window.partitionBy(*spec.unit_keys).orderBy(*order)
    cols = [c for c in COHORT_COLUMNS if c in visits.columns]
    cols += [k for k in spec.keys if k not in cols]
    return (
        visits.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*cols, valid.alias(IN_COHORT))
    )


def store_cohort(cohort: DataFrame, path: str, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the cohort once (as a new version of the table at ``path``) and return a scan of it.

    Every cohort analysis then starts from this scan instead of re-running the
    per-user shuffle; the write also cuts the lineage, so a lost executor
    recomputes from the stored files rather than from the raw log.  The write
    keeps the partitioning of the per-user shuffle (no extra exchange); each
    file is sorted by experiment and user so Parquet min/max statistics let
    per-experiment reads skip row groups.
    """
    return publish(cohort.sortWithinPartitions(*spec.unit_keys), path)


# Reference SQL (DuckDB dialect) over a table named ``visits``.  COHORT_CTE
# defines ``cohort``; other statements build on it.

RANK_ORDER_SQL = (
    "timestamp NULLS FIRST, visit_id NULLS FIRST, group_name NULLS FIRST, "
    "landing_page NULLS FIRST, converted NULLS FIRST"
)

COHORT_CTE = f"""WITH valid_visits AS (
    SELECT * FROM visits
    WHERE NOT ((group_name = 'control' AND landing_page = 'new_page')
            OR (group_name = 'treatment' AND landing_page = 'old_page'))
), ranked_visits AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY {RANK_ORDER_SQL}) AS rn
    FROM valid_visits
), cohort AS (
    SELECT experiment_id, user_id, visit_id, group_name, landing_page, converted, timestamp
    FROM ranked_visits WHERE rn = 1
)"""

CLEAN_COHORT_SQL = COHORT_CTE + "\nSELECT * FROM cohort"

FIRST_VISIT_SQL = f"""SELECT experiment_id, user_id, visit_id, group_name, landing_page, converted, timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY {RANK_ORDER_SQL}) AS rn FROM visits)
WHERE rn = 1"""

VISIT_SEQUENCE_SQL = f"""SELECT *, CAST(row_number() OVER (PARTITION BY experiment_id, user_id
        ORDER BY {RANK_ORDER_SQL}, received_at NULLS FIRST) AS INTEGER) AS rn
FROM visits
WHERE NOT ((group_name = 'control' AND landing_page = 'new_page')
        OR (group_name = 'treatment' AND landing_page = 'old_page'))"""
