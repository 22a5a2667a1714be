"""Do logged conversions agree with the order ledger, in both arms alike?

If tracking loses conversions in one arm only, it fakes a lift.  A conversion should
have an order under its visit, and a visit with an order should be logged as converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.sources.visit_log import DELIVERED_ONCE_SQL, delivered_once
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec
from splitscope.storage import publish

ALARM_Z = 1.960


def conversion_tracking_audit(
    visits: DataFrame, purchases: DataFrame, output_dir: str, spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per experiment and arm: conversions, those without an order, orders not logged as conversions, and a test of the arms.

    Visits whose outcome and orders disagree are written to ``disagreeing_visits`` under ``output_dir``,
    and orders whose visit the log lacks to ``orders_without_visit``.  Refunds are no orders; an
    order without a visit id belongs to no visit and isn't expected in the log.
    """
    out = output_dir.rstrip("/")
    log = delivered_once(visits, spec)
    orders = purchases.where(F.coalesce(F.col("amount_cents") >= 0, F.lit(True)) & F.col("visit_id").isNotNull())
    ordered = orders.groupBy(F.col("visit_id").alias(spec.visit_id)).agg(F.lit(True).alias("has_order"))
    logged, has_order = F.coalesce(F.col(spec.outcome) == 1, F.lit(False)), F.coalesce("has_order", F.lit(False))
    labelled = F.col(spec.arm).isin(spec.control, spec.treatment)
    checked = log.where(labelled).join(ordered, spec.visit_id, "left").withColumns({"has_order": has_order, "logged": logged})
    checked = publish(checked.where("logged OR has_order"), f"{out}/work/conversions_and_orders")
    publish(checked.where("logged <> has_order").drop("logged"), f"{out}/disagreeing_visits")
    publish(orders.join(visits.select("visit_id").distinct(), "visit_id", "left_anti"), f"{out}/orders_without_visit")

    sides = {"control": spec.control, "treatment": spec.treatment}
    figures = {"conversions": F.col("logged"), "without_order": F.col("logged") & ~F.col("has_order"), "unlogged_orders": ~F.col("logged")}
    counts = checked.groupBy(*spec.partition_keys).agg(*[
        F.count_if((F.col(spec.arm) == label) & condition).alias(f"{side}_{name}") for name, condition in figures.items() for side, label in sides.items()])
    names = [f"{side}_{name}" for name in figures for side in sides]
    # an experiment is judged by its delivered-once rows, so it is listed from them too
    found = log.where(labelled).select(*spec.partition_keys).distinct().join(counts, list(spec.partition_keys), "left").fillna(0, names)
    z = S.z_score(S.ArmCounts.of("control_conversions", "control_without_order", "treatment_conversions", "treatment_without_order"))
    return found.select(*spec.partition_keys, *names, z.alias("z_score"), F.coalesce(F.abs(z) >= ALARM_Z, F.lit(False)).alias("tracking_differs"))


# Reference SQL (DuckDB dialect) over ``visits`` and ``purchases``.

CONVERSION_TRACKING_AUDIT_SQL = f"""WITH checked AS (
    SELECT experiment_id, group_name, coalesce(converted = 1, false) AS logged,
           visit_id IN (SELECT visit_id FROM purchases WHERE coalesce(amount_cents, 0) >= 0 AND visit_id IS NOT NULL) AS has_order
    FROM ({DELIVERED_ONCE_SQL}) WHERE group_name IN ('control', 'treatment')
), counts AS (
    SELECT experiment_id,
           count(*) FILTER (WHERE group_name = 'control' AND logged) AS nc, count(*) FILTER (WHERE group_name = 'treatment' AND logged) AS nt,
           count(*) FILTER (WHERE group_name = 'control' AND logged AND NOT has_order) AS xc,
           count(*) FILTER (WHERE group_name = 'treatment' AND logged AND NOT has_order) AS xt,
           count(*) FILTER (WHERE group_name = 'control' AND has_order AND NOT logged) AS uc,
           count(*) FILTER (WHERE group_name = 'treatment' AND has_order AND NOT logged) AS ut
    FROM checked GROUP BY experiment_id
), rates AS (SELECT *, (xc + xt) / NULLIF(nc + nt, 0) AS p FROM counts
), scored AS (
    SELECT *, (xt / NULLIF(nt, 0) - xc / NULLIF(nc, 0)) / NULLIF(sqrt(p * (1 - p) * (1 / NULLIF(nc, 0) + 1 / NULLIF(nt, 0))), 0) AS z FROM rates
)
SELECT experiment_id, nc AS control_conversions, nt AS treatment_conversions, xc AS control_without_order, xt AS treatment_without_order,
       uc AS control_unlogged_orders, ut AS treatment_unlogged_orders, z AS z_score, coalesce(abs(z) >= 1.960, false) AS tracking_differs
FROM scored"""
