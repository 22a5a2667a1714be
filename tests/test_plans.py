"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os
import tempfile

from splitscope.operators import cohort, quality, traffic
from splitscope.plans import catalog
from splitscope.plans.readout import experiment_readout
from splitscope.sources.tables import read_visits
from splitscope.storage import read_latest


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_limits_each_user_before_the_shuffle(spark, tables_root):
    v = read_visits(spark, os.path.join(tables_root, "sf0.01"))
    plan = plan_text(cohort.clean_cohort(v))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning(experiment_id") == 1


def test_scans_read_only_needed_columns(spark, tables_root):
    v = read_visits(spark, os.path.join(tables_root, "sf0.01"))
    plan = plan_text(quality.group_balance(v))
    assert "visit_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_visitors_limits_before_the_shuffle(spark, tables_root):
    v = read_visits(spark, os.path.join(tables_root, "sf0.01"))
    plan = plan_text(traffic.top_visitors(v))
    assert "WindowGroupLimit" in plan


def test_readout_outputs_equal_the_queries(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="readout-", dir="/tmp")
    head = experiment_readout(read_visits(spark, folder), out)
    for name in ("group_balance", "mismatched_assignments", "contaminated_users", "duplicate_users", "clean_cohort",
                 "conversion_lift", "proportion_ztest", "daily_trend", "weekly_consistency", "business_impact",
                 "executive_summary"):
        expected = getattr(catalog, name)(spark, folder)
        written = read_latest(spark, f"{out}/{name}").select(*expected.columns)
        assert written.exceptAll(expected).count() == 0, name
        assert expected.exceptAll(written).count() == 0, name
    lift = catalog.conversion_lift(spark, folder)
    z = catalog.proportion_ztest(spark, folder).select("experiment_id", "z_score", "significance_verdict")
    ship = catalog.business_impact(spark, folder).select("experiment_id", "ship_recommendation")
    expected = lift.join(z, "experiment_id").join(ship, "experiment_id").select(*head.columns)
    assert head.exceptAll(expected).count() == 0 and expected.exceptAll(head).count() == 0
    # a rerun replaces the outputs
    experiment_readout(read_visits(spark, folder), out).count()
    assert read_latest(spark, f"{out}/clean_cohort").count() == catalog.clean_cohort(spark, folder).count()
