"""The variance-reduced lift against a NumPy recomputation over per-user arrays.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from splitscope.operators import cohort
from splitscope.operators.variance import cuped_adjusted_lift, prior_conversion_flags
from splitscope.sources.tables import VISITS_SCHEMA

START = {1: dt.datetime(2024, 3, 1), 2: dt.datetime(2024, 4, 1), 3: None}


def make_visits(spark, seed=3):
    """Experiment 1 runs first; many of its users come back in experiment 2, some having converted.

    Experiment 3 has no registered start.  A user without an id and a
    conversion without a timestamp are included.
    """
    rng = np.random.default_rng(seed)
    rows = []
    vid = 0

    def add(exp, user, when, arm, conv):
        nonlocal vid
        vid += 1
        page = "old_page" if arm == "control" else "new_page"
        rows.append((vid, exp, user, when, arm, page, conv, when))

    for u in range(200):
        arm = "control" if rng.random() < 0.5 else "treatment"
        add(1, u, START[1] + dt.timedelta(hours=int(rng.integers(0, 500))), arm, int(rng.random() < 0.3))
    for u in range(100, 400):
        arm = "control" if rng.random() < 0.5 else "treatment"
        add(2, u, START[2] + dt.timedelta(hours=int(rng.integers(0, 500))), arm, int(rng.random() < 0.25))
    for u in range(50):
        add(3, u, START[2], "treatment" if u % 2 else "control", u % 3 == 0)
    add(2, None, START[2], "control", 1)
    add(1, 399, None, "control", 1)
    data = [(a, b, c, d, e, f, None if g is None else int(g), h) for a, b, c, d, e, f, g, h in rows]
    return spark.createDataFrame(data, VISITS_SCHEMA)


def brute(visits_rows, cohort_rows, exp):
    converted = [r for r in visits_rows if r.converted == 1 and r.timestamp is not None]
    start = START[exp]
    users = [r for r in cohort_rows if r.experiment_id == exp and r.group_name in ("control", "treatment")]
    elsewhere = lambda r, v: v.user_id == r.user_id and v.experiment_id != exp and v.timestamp < min(start, r.timestamp)
    x = np.array([float(start is not None and r.timestamp is not None and any(elsewhere(r, v) for v in converted)) for r in users])
    y = np.array([float(r.converted or 0) for r in users])
    arm = np.array([r.group_name for r in users])
    theta = np.cov(x, y, ddof=1)[0, 1] / np.var(x, ddof=1) if np.var(x) > 0 else 0.0
    adj = y - theta * (x - x.mean())
    c, t = arm == "control", arm == "treatment"
    se = math.sqrt(np.var(y[c], ddof=1) / c.sum() + np.var(y[t], ddof=1) / t.sum())
    se_adj = math.sqrt(np.var(adj[c], ddof=1) / c.sum() + np.var(adj[t], ddof=1) / t.sum())
    lift_adj = adj[t].mean() - adj[c].mean()
    return {
        "control_n": int(c.sum()),
        "treatment_n": int(t.sum()),
        "prior_converter_share": x.mean(),
        "theta": theta,
        "absolute_lift": y[t].mean() - y[c].mean(),
        "adjusted_absolute_lift": lift_adj,
        "std_error": se,
        "adjusted_std_error": se_adj,
        "adjusted_p_value": math.erfc(abs(lift_adj / se_adj) / math.sqrt(2)),
    }


def test_cuped_matches_numpy(spark):
    visits = make_visits(spark).cache()
    experiments = spark.createDataFrame(list(START.items()), "experiment_id bigint, start_ts timestamp_ntz")
    clean = cohort.clean_cohort(visits)
    got = {r.experiment_id: r for r in cuped_adjusted_lift(clean, visits, experiments).collect()}
    visits_rows, cohort_rows = visits.collect(), clean.collect()
    assert set(got) == {1, 2, 3}
    for exp in (1, 2, 3):
        want = brute(visits_rows, cohort_rows, exp)
        r = got[exp]
        for k, v in want.items():
            assert getattr(r, k) == pytest.approx(v, rel=1e-9, abs=1e-12), (exp, k)
    # returning users carry the covariate only in the later experiment
    assert got[1].prior_converter_share == 0 and got[2].prior_converter_share > 0
    assert got[3].theta == 0 and got[3].adjusted_absolute_lift == pytest.approx(got[3].absolute_lift)


def test_conversion_before_the_start_of_its_own_experiment(spark):
    """A user who converted early in the same experiment has no prior conversion; one elsewhere counts."""
    early, late = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 2)
    rows = [(1, 1, 7, early, "control", "old_page", 1, early), (2, 1, 8, late, "control", "old_page", 0, late),
            (3, 2, 8, early, "control", "old_page", 1, early), (4, 2, 9, late, "control", "old_page", 1, late),
            (5, 1, 9, dt.datetime(2024, 3, 3), "control", "old_page", 0, late)]
    visits = spark.createDataFrame(rows, VISITS_SCHEMA)
    experiments = spark.createDataFrame([(1, dt.datetime(2024, 3, 1))], "experiment_id long, start_ts timestamp_ntz")
    flags = prior_conversion_flags(cohort.clean_cohort(visits), visits, experiments).where("experiment_id = 1")
    assert sorted((r.x, r.y) for r in flags.collect()) == [(0, 0), (0, 1), (1, 0)]
