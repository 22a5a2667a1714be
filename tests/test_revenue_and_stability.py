"""Revenue per visitor, fading lifts, interactions and the CSV readout on rows with answers worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from splitscope.operators.revenue import revenue_per_visitor_lift
from splitscope.operators.stability import experiment_interaction, novelty_effect_test
from splitscope.operators.traffic import heavy_hitter_users, top_visitors
from splitscope.plans.readout import csv_experiment_readout
from splitscope.sources.lines import HEADER
from splitscope.sources.tables import PURCHASES_SCHEMA, VISIT_LINES_SCHEMA
from splitscope.spec import DEFAULT_SPEC
from splitscope.storage import read_latest
from tests.fixtures import GOLDEN_ROWS, visits_frame

COHORT = "experiment_id long, user_id long, group_name string, converted int, timestamp timestamp_ntz"
DAY = dt.datetime(2024, 1, 5)


def later(days):
    return DAY + dt.timedelta(days=days)


def test_revenue_counts_purchases_between_visit_and_end(spark):
    cohort = spark.createDataFrame(
        [(1, u, arm, 0, DAY) for u, arm in ((1, "control"), (2, "control"), (3, "treatment"), (4, "treatment"), (None, "control"))], COHORT)
    bought = [(1, later(-1), 900), (1, later(1), 200), (3, later(0), 1000), (3, later(2), -400), (3, later(9), 5000), (4, later(1), None)]
    purchases = spark.createDataFrame([(i, u, None, at, cents) for i, (u, at, cents) in enumerate(bought)], PURCHASES_SCHEMA)
    experiments = spark.createDataFrame([(1, later(9)), (2, None)], "experiment_id long, end_ts timestamp_ntz")
    one, two = revenue_per_visitor_lift(cohort, purchases, experiments).orderBy("experiment_id").collect()
    assert (one.control_n, one.treatment_n) == (2, 2)
    assert (one.control_revenue_per_user_usd, one.treatment_revenue_per_user_usd) == (1.0, 3.0)
    assert one.relative_lift_pct == pytest.approx(200)
    assert one.z_score == pytest.approx(2 / (2 / 2 + 18 / 2) ** 0.5)
    assert (two.control_n, two.treatment_n, two.revenue_lift_usd, two.z_score) == (0, 0, None, None)


def test_a_fading_lift(spark):
    """Control converts at one half every day; treatment falls from all to none over three days."""
    rates = {"control": (2, 2, 2), "treatment": (4, 2, 0)}
    rows = [(1, i, arm, int(i < hits), later(day)) for arm, found in rates.items() for day, hits in enumerate(found) for i in range(4)]
    row = novelty_effect_test(spark.createDataFrame(rows + [(2, 1, "control", 1, DAY)], COHORT)).orderBy("experiment_id").collect()
    assert row[0].first_day_lift_pct == pytest.approx(50) and row[0].lift_change_per_day_pct == pytest.approx(-50)
    assert row[0].z_score == pytest.approx(-0.5 / ((1 / 10 / 8) + (3 / 10 / 8)) ** 0.5) and row[0].trend == "fading"
    assert (row[1].first_day_lift_pct, row[1].z_score, row[1].trend) == (None, None, "steady")


def test_interaction_between_two_experiments(spark):
    """Experiment 1 lifts conversion by one half, but only for users in the treatment of experiment 2."""
    cells = {("control", "control"): 1, ("treatment", "control"): 1, ("control", "treatment"): 0, ("treatment", "treatment"): 1}
    rows = []
    for c, ((own, other), hits) in enumerate(cells.items()):
        for i in range(2):
            rows += [(1, 2 * c + i, own, int(i < hits), DAY), (2, 2 * c + i, other, None, DAY)]
    found = {r.experiment_id: r for r in experiment_interaction(spark.createDataFrame(rows, COHORT)).collect()}
    assert found[1].shared_users == 8
    assert (found[1].lift_other_control_pct, found[1].lift_other_treatment_pct, found[1].interaction_pct) == (0, 50, 50)
    assert found[1].z_score == pytest.approx(50 / (100 * (3 * 0.25 / 2) ** 0.5))
    assert found[2].interaction_pct == 0 and found[2].z_score is None


def csv_lines(spark, rows):
    lines = [HEADER] + [",".join("" if v is None else str(v) for v in row) for row in rows] + ["not a visit"]
    return spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(lines, 1)], VISIT_LINES_SCHEMA)


def test_csv_readout_with_own_revenue_assumptions(spark, tmp_path):
    spec = replace(DEFAULT_SPEC, monthly_visitors=1000, revenue_per_conversion=10)
    row = csv_experiment_readout(csv_lines(spark, GOLDEN_ROWS), str(tmp_path / "a"), spec).collect()
    assert len(row) == 1
    row = row[0]
    assert (row.control_users, row.treatment_users) == (6, 6)
    assert (row.control_conversion_pct, row.treatment_conversion_pct) == (50.0, 66.6667)
    assert (row.incremental_monthly_conversions, row.incremental_monthly_revenue_usd) == (167, 1666.67)
    assert (row.test_start, row.test_end) == (dt.date(2024, 1, 5), dt.date(2024, 1, 14))
    for name in ("group_balance", "clean_cohort", "daily_trend", "conversion_lift", "executive_summary"):
        table = read_latest(spark, str(tmp_path / "a" / name))
        assert table.count() and "experiment_id" not in table.columns


def test_csv_readout_without_good_lines(spark, tmp_path):
    row = csv_experiment_readout(csv_lines(spark, []), str(tmp_path / "b")).collect()
    assert len(row) == 1 and (row[0].control_users, row[0].treatment_users) == (0, 0)
    assert (row[0].monthly_visitors_assumed, row[0].z_score, row[0].test_start) == (1_000_000, None, None)


@pytest.mark.parametrize("query", [top_visitors, heavy_hitter_users])
def test_shares_of_visits_read_the_log_once(spark, tmp_path, query):
    visits_frame(spark).write.parquet(str(tmp_path / "visits"))
    result = query(spark.read.parquet(str(tmp_path / "visits")))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
