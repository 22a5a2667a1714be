"""Required users per arm and days remaining against a plain-Python recomputation.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from splitscope.functions.stats import Z_80, Z_975
from splitscope.operators import cohort, trends
from tests.fixtures import GOLDEN_ROWS, visits_frame

# experiment 8: 10 control users with 2 conversions over five days, 6
# treatment users; experiment 9: no control conversions (no requirement);
# experiment 10: a treatment-only experiment
ROWS_8 = [(100 + i, f"2024-03-0{1 + i % 5} 10:00:00", "control", "old_page", int(i < 2)) for i in range(10)] + [
    (200 + i, f"2024-03-0{1 + i % 5} 11:00:00", "treatment", "new_page", i % 2) for i in range(6)
]
ROWS_9 = [(300 + i, "2024-03-02 10:00:00", "control", "old_page", 0) for i in range(4)] + [
    (400, "2024-03-02 11:00:00", "treatment", "new_page", 1)
]
ROWS_10 = [(500, "2024-03-02 11:00:00", "treatment", "new_page", 1), (501, None, "treatment", "new_page", 0)]


@pytest.fixture(scope="module")
def cohort_frame(spark):
    frames = [
        visits_frame(spark, GOLDEN_ROWS, experiment=7),
        visits_frame(spark, ROWS_8, experiment=8),
        visits_frame(spark, ROWS_9, experiment=9),
        visits_frame(spark, ROWS_10, experiment=10),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return cohort.clean_cohort(out).cache()


def brute(rows, lift):
    users = [r for r in rows if r.group_name in ("control", "treatment")]
    nc = sum(r.group_name == "control" for r in users)
    nt = sum(r.group_name == "treatment" for r in users)
    xc = sum((r.converted or 0) for r in users if r.group_name == "control")
    days = [r.timestamp.date() for r in users if r.timestamp is not None]
    first, last = (min(days), max(days)) if days else (None, None)
    span = (last - first).days + 1 if days else None
    p1 = xc / nc if nc else None
    need = None
    if p1 and p1 * (1 + lift) < 1:
        p2 = p1 * (1 + lift)
        need = math.ceil((Z_975 + Z_80) ** 2 * (p1 * (1 - p1) + p2 * (1 - p2)) / (p2 - p1) ** 2)
    remaining = None
    if need is not None:
        waits = []
        for n in (nc, nt):
            short = max(need - n, 0)
            pace = n / span if span else 0
            waits.append(0.0 if short == 0 else (short / pace if pace > 0 else None))
        remaining = None if None in waits else math.ceil(max(waits))
    return nc, nt, need, first, last, span, remaining


@pytest.mark.parametrize("lift", [0.05, 0.5, 3.0])
def test_required_sample_size_matches_recomputation(spark, cohort_frame, lift):
    got = {r.experiment_id: r for r in trends.required_sample_size(cohort_frame, relative_lift=lift).collect()}
    rows = cohort_frame.collect()
    assert set(got) == {7, 8, 9, 10}
    for e, r in got.items():
        nc, nt, need, first, last, span, remaining = brute([x for x in rows if x.experiment_id == e], lift)
        assert (r.control_n, r.treatment_n) == (nc, nt)
        assert (r.first_day, r.last_day, r.enrolment_days) == (first, last, span)
        assert r.required_n_per_arm == need, e
        assert r.days_remaining == remaining, e
        if remaining is not None:
            assert r.estimated_completion_date == last + dt.timedelta(days=remaining)
    # no control conversions: nothing to scale a lift from
    assert got[9].required_n_per_arm is None and got[9].days_remaining is None
    # no control arm: no rate, no requirement
    assert got[10].control_n == 0 and got[10].required_n_per_arm is None
