"""The core analyses on a 17-visit table whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

from splitscope.operators import cohort, quality, trends
from tests.fixtures import EXPERIMENT, visits_frame

D = dt.date


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r)) if order is None else out


def test_audits(spark):
    v = visits_frame(spark)
    assert rows(quality.group_balance(v)) == [
        (EXPERIMENT, "control", "new_page", 1, 1, 100.0),
        (EXPERIMENT, "control", "old_page", 8, 4, 50.0),
        (EXPERIMENT, "treatment", "new_page", 7, 4, 57.1429),
        (EXPERIMENT, "treatment", "old_page", 1, 1, 100.0),
    ]
    assert rows(quality.mismatched_assignments(v)) == [
        (EXPERIMENT, "control", "new_page", 1),
        (EXPERIMENT, "treatment", "old_page", 1),
    ]
    assert rows(quality.contaminated_users(v)) == [
        (EXPERIMENT, 3, 2, "control, treatment, treatment"),
        (EXPERIMENT, 4, 2, "control, treatment"),
    ]
    assert rows(quality.duplicate_users(v)) == [(EXPERIMENT, 1, "control", 2), (EXPERIMENT, 3, "treatment", 2)]


def test_cohort_keeps_next_valid_visit_and_first_arm(spark):
    c = cohort.clean_cohort(visits_frame(spark))
    arms = {r.user_id: r.group_name for r in c.collect()}
    assert arms == {
        1: "control", 2: "control", 5: "control", 7: "control", 8: "control", 9: "control",
        3: "treatment", 4: "treatment", 10: "treatment", 11: "treatment", 12: "treatment", 13: "treatment",
    }
    # user 1 converted only later: the cohort keeps the first visit's outcome
    assert [r.converted for r in c.collect() if r.user_id == 1] == [0]


def test_daily_trend_subtracts_rounded_rates(spark):
    c = cohort.clean_cohort(visits_frame(spark))
    got = rows(trends.daily_trend(c).drop("experiment_id"))
    assert got == [
        (D(2024, 1, 5), "control", 3, 1, 33.3333, 33.3333, None),
        (D(2024, 1, 5), "treatment", 1, 1, 100.0, 100.0, None),
        (D(2024, 1, 6), "treatment", 1, 0, 0.0, 50.0, -100.0),
        (D(2024, 1, 7), "control", 3, 2, 66.6667, 50.0, 33.3334),
        (D(2024, 1, 7), "treatment", 3, 2, 66.6667, 60.0, 66.6667),
        (D(2024, 1, 14), "treatment", 1, 1, 100.0, 66.6667, 33.3333),
    ]


def test_weekly_ties_and_missing_arms_go_to_control(spark):
    c = cohort.clean_cohort(visits_frame(spark))
    got = rows(trends.weekly_consistency(c).drop("experiment_id"))
    assert got == [
        (1, 3, 1, 33.3333, 2, 1, 50.0, 0.166667, "Treatment Winning"),
        (2, 3, 2, 66.6667, 3, 2, 66.6667, 0.0, "Control Winning"),
        (3, 0, 0, None, 1, 1, 100.0, None, "Control Winning"),
    ]
