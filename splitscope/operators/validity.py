"""Assignment validity: which visits were served the other arm's page.

A visit is *mismatched* when the control arm saw the treatment page or the
treatment arm saw the control page, with labels compared exactly.  The
predicate follows SQL three-valued logic: a NULL arm or page can make it
unknown.  Cohort building keeps only visits where it is definitely false, so
an unknown row is neither reported as a mismatch nor kept — it is *lost*, and
:func:`lost_visits` exists to make those rows visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.spec import DEFAULT_SPEC, ExperimentSpec


def mismatch(spec: ExperimentSpec = DEFAULT_SPEC, arm: str | None = None, page: str | None = None) -> Column:
    """Whether a visit saw the other arm's page; ``arm`` and ``page`` name other columns than those of ``spec``."""
    arm, page = F.col(arm or spec.arm), F.col(page or spec.page)
    return ((arm == F.lit(spec.control)) & (page == F.lit(spec.treatment_page))) | (
        (arm == F.lit(spec.treatment)) & (page == F.lit(spec.control_page))
    )


def mismatched_visits(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw visits served the other arm's page, all columns unchanged."""
    return visits.where(mismatch(spec))


def valid_visits(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Visits whose mismatch test is FALSE; unknown (NULL) rows drop out."""
    return visits.where(~mismatch(spec))


def lost_visits(visits: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Visits whose mismatch test is unknown: dropped by cleaning, reported by no audit."""
    return visits.where(mismatch(spec).isNull())


# Reference SQL (DuckDB dialect) over a table named ``visits``.

MISMATCH_PREDICATE_SQL = (
    "((group_name = 'control' AND landing_page = 'new_page') OR (group_name = 'treatment' AND landing_page = 'old_page'))"
)

MISMATCHED_VISITS_SQL = f"SELECT * FROM visits WHERE {MISMATCH_PREDICATE_SQL}"

LOST_VISITS_SQL = f"SELECT * FROM visits WHERE ({MISMATCH_PREDICATE_SQL}) IS NULL"
