"""Daily sample-ratio checks and the sequential z boundary against plain-Python recomputation.

All rows are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from splitscope.operators import cohort, trends
from tests.fixtures import GOLDEN_ROWS, visits_frame

# a second experiment whose split drifts to treatment late on, plus a user
# without a timestamp (kept in the cohort, placed on no day)
DRIFT_ROWS = (
    [
        (100 + i, f"2024-02-0{1 + i % 3} 10:00:00", *(("control", "old_page") if i % 2 else ("treatment", "new_page")), 1)
        for i in range(12)
    ]
    + [(200 + i, "2024-02-05 09:00:00", "treatment", "new_page", i % 2) for i in range(40)]
    + [(300, None, "control", "old_page", 1)]
)


@pytest.fixture(scope="module")
def cohort_frame(spark):
    a = visits_frame(spark, GOLDEN_ROWS, experiment=7)
    b = visits_frame(spark, DRIFT_ROWS, experiment=8)
    return cohort.clean_cohort(a.unionByName(b)).cache()


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([(7, 0.5), (8, 0.5), (9, 0.3)], "experiment_id bigint, treatment_share double")


def per_day(rows):
    """{experiment: [(day, nc, xc, nt, xt)]} of new cohort users per day, days ascending."""
    days = {}
    for r in rows:
        if r.timestamp is None:
            continue
        d = days.setdefault(r.experiment_id, {}).setdefault(r.timestamp.date(), [0, 0, 0, 0])
        y = r.converted or 0
        if r.group_name == "control":
            d[0] += 1
            d[1] += y
        elif r.group_name == "treatment":
            d[2] += 1
            d[3] += y
    return {e: [(day, *v) for day, v in sorted(ds.items())] for e, ds in days.items()}


def chi_square(nc, nt, share):
    total = nc + nt
    if total == 0:
        return None
    ec, et = total * (1 - share), total * share
    return (nc - ec) ** 2 / ec + (nt - et) ** 2 / et


def z_score(nc, xc, nt, xt):
    if nc == 0 or nt == 0:
        return None
    p = (xc + xt) / (nc + nt)
    se = math.sqrt(p * (1 - p) * (1 / nc + 1 / nt))
    return None if se == 0 else (xt / nt - xc / nc) / se


def test_srm_by_day_matches_recomputation(cohort_frame, registry):
    shares = {7: 0.5, 8: 0.5}
    got = {(r.experiment_id, r.test_date): r for r in trends.srm_by_day(cohort_frame, registry).collect()}
    expected_keys = set()
    for e, days in per_day(cohort_frame.collect()).items():
        cnc = cnt = 0
        first = None
        for day, nc, _xc, nt, _xt in days:
            cnc, cnt = cnc + nc, cnt + nt
            r = got[(e, day)]
            expected_keys.add((e, day))
            assert (r.control_users, r.treatment_users) == (nc, nt)
            assert (r.cumulative_control_users, r.cumulative_treatment_users) == (cnc, cnt)
            daily, cum = chi_square(nc, nt, shares[e]), chi_square(cnc, cnt, shares[e])
            assert r.daily_chi_square == pytest.approx(daily) if daily is not None else r.daily_chi_square is None
            assert r.cumulative_chi_square == pytest.approx(cum)
            p = math.erfc(math.sqrt(cum / 2))
            assert r.cumulative_p_value == pytest.approx(p, rel=1e-9, abs=1e-15)
            assert r.srm_detected == (p < 0.001)
            if p < 0.001 and first is None:
                first = day
        assert all(r.first_srm_date == first for (k, _d), r in got.items() if k == e)
    assert set(got) == expected_keys
    assert {e for e, _d in got} == {7, 8}
    # the drifted experiment is flagged, on the day the treatment flood arrived
    assert {r.first_srm_date for (k, _d), r in got.items() if k == 8} == {per_day(cohort_frame.collect())[8][-1][0]}


def mixture_bound(n):
    return math.sqrt((1 + 10_000 / n) * (math.log(1 + n / 10_000) - 2 * math.log(0.05)))


@pytest.mark.parametrize("looks", [14, 30, 90])
def test_daily_reader_of_a_test_without_effect(looks):
    """At most 5% of simulated tests ever cross the boundary; a fixed 1.96 is crossed by over 15%."""
    users = 1000.0 * np.arange(1, looks + 1)
    walks = np.random.default_rng(1).normal(scale=math.sqrt(1000), size=(20_000, looks)).cumsum(axis=1)
    z = np.abs(walks) / np.sqrt(users)
    assert (z >= [mixture_bound(n) for n in users]).any(axis=1).mean() <= 0.05
    assert (z >= 1.96).any(axis=1).mean() > 0.15


def test_sequential_boundary_matches_recomputation(cohort_frame):
    got = {(r.experiment_id, r.as_of_date): r for r in trends.sequential_ztest_boundary(cohort_frame).collect()}
    for e, days in per_day(cohort_frame.collect()).items():
        cum, running = [], [0, 0, 0, 0]
        for day, *v in days:
            running = [a + b for a, b in zip(running, v)]
            cum.append((day, *running))
        first = None
        for day, nc, xc, nt, xt in cum:
            r = got[(e, day)]
            bound = mixture_bound(nc + nt) if nc + nt else None
            z = z_score(nc, xc, nt, xt)
            crosses = z is not None and bound is not None and abs(z) >= bound
            assert (r.control_n, r.treatment_n) == (nc, nt)
            assert r.boundary == (pytest.approx(round(bound, 4)) if bound is not None else None)
            assert r.z_score == (pytest.approx(round(z, 4)) if z is not None else None)
            assert r.crosses_boundary == crosses
            if crosses and first is None:
                first = day
        assert all(r.first_crossing_date == first for (k, _d), r in got.items() if k == e)
