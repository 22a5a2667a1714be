"""Model-based analyses checked against brute-force versions computed here in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from splitscope.operators import bayes, segments
from tests.fixtures import visits_frame

COUNTS_SCHEMA = "experiment_id bigint, control_n bigint, control_conversions bigint, treatment_n bigint, treatment_conversions bigint"


@pytest.fixture(scope="module")
def counts(spark):
    rows = [(1, 1000, 100, 1000, 120), (2, 40, 3, 55, 9), (3, 5, 0, 3, 3), (4, 200000, 20000, 5, 1), (5, 10, 2, 0, 0)]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def test_prob_treatment_better_matches_monte_carlo(counts):
    got = {r.experiment_id: r for r in bayes.prob_treatment_better(counts).collect()}
    assert 5 not in got  # empty arm left out
    rng = np.random.default_rng(11)
    for eid, nc, xc, nt, xt in [(1, 1000, 100, 1000, 120), (2, 40, 3, 55, 9), (3, 5, 0, 3, 3), (4, 200000, 20000, 5, 1)]:
        draws = 2_000_000
        pc = rng.beta(1 + xc, 1 + nc - xc, draws)
        pt = rng.beta(1 + xt, 1 + nt - xt, draws)
        assert abs(got[eid].prob_treatment_better - float((pt > pc).mean())) < 0.002
        assert got[eid].posterior_mean_control == (1 + xc) / (2 + nc)


def test_bootstrap_interval_close_to_normal_interval(counts):
    got = {r.experiment_id: r for r in bayes.bootstrap_lift_interval(counts).collect()}
    nc, xc, nt, xt = 1000, 100, 1000, 120
    pc, pt = xc / nc, xt / nt
    d, u = pt - pc, np.sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt)
    lo, hi = 100 * (d - 1.96 * u), 100 * (d + 1.96 * u)
    assert got[1].resamples >= 1000
    assert abs(got[1].ci_low_pct - lo) <= 0.1 * (hi - lo)
    assert abs(got[1].ci_high_pct - hi) <= 0.1 * (hi - lo)


def _newton_on_rows(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ beta)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_logit_matches_row_level_fit(spark):
    rng = np.random.default_rng(5)
    rows, design, outcome = [], [], []
    devices = ["desktop", "mobile", "tablet", None]
    for i in range(1, 3001):
        treat = i % 2
        dev = devices[(i // 2) % 4]
        logit = -2.0 + 0.4 * treat + {None: 0.3, "desktop": 0.0, "mobile": -0.2, "tablet": 0.5}[dev]
        y = int(rng.random() < 1 / (1 + np.exp(-logit)))
        rows.append((1, i, "treatment" if treat else "control", y, dev))
        design.append([1, treat, dev == "mobile", dev == "tablet", dev is None])
        outcome.append(y)
    df = spark.createDataFrame(rows, "experiment_id bigint, user_id bigint, group_name string, converted int, device string")
    got = bayes.conversion_logit_adjusted(df).first()
    beta = _newton_on_rows(np.array(design, dtype=float), np.array(outcome, dtype=float))
    assert got.rows == 3000
    assert abs(got.treatment_log_odds - beta[1]) < 1e-8
    assert abs(got.treatment_odds_ratio - np.exp(beta[1])) < 1e-8


def test_logit_separation_gives_nulls(spark):
    # made-up rows: every treatment user converts, no control user does
    rows = [(1, i, "treatment" if i % 2 else "control", i % 2, "desktop") for i in range(1, 41)]
    df = spark.createDataFrame(rows, "experiment_id bigint, user_id bigint, group_name string, converted int, device string")
    got = bayes.conversion_logit_adjusted(df).first()
    assert got.treatment_log_odds is None and got.treatment_odds_ratio is None


def test_ever_converted_and_later_loss(spark):
    v = visits_frame(spark)
    loss = {r.group_name: (r.cohort_users, r.lost_conversions) for r in segments.later_conversion_loss(v).collect()}
    # user 1 did not convert on the chosen visit but did on a later one
    assert loss == {"control": (6, 1), "treatment": (6, 0)}
    ever = segments.ever_converted_lift(v).first()
    assert (ever.control_n, ever.control_conversions, ever.treatment_n, ever.treatment_conversions) == (6, 4, 6, 4)


def test_uplift_model_covers_every_user_and_shrinks_noisy_segments(spark):
    # made-up users: a large segment with a clear lift and a tiny noisy one
    rows = []
    uid = 0
    for arm, n, conv in [("control", 2000, 200), ("treatment", 2000, 300)]:
        for i in range(n):
            uid += 1
            rows.append((1, uid, arm, int(i < conv), "mobile"))
    for arm, n, conv in [("control", 3, 0), ("treatment", 3, 3)]:
        for i in range(n):
            uid += 1
            rows.append((1, uid, arm, int(i < conv), "tablet"))
    df = spark.createDataFrame(rows, "experiment_id bigint, user_id bigint, group_name string, converted int, device string")
    got = bayes.uplift_by_segment_model(df, ["device"]).collect()
    assert len(got) == len(rows) and len({r.user_id for r in got}) == len(rows)
    by_dev = {r.device: r.estimated_uplift_pct for r in got}
    overall = 100 * (303 / 2003 - 200 / 2003)
    assert abs(by_dev["mobile"] - 5.0) < 0.5
    # the 3-user segment's raw lift is 100 points; its estimate stays near the overall lift
    assert abs(by_dev["tablet"] - overall) < abs(100.0 - overall)
    assert all(r.target_new_page for r in got)
