"""Per-segment sample-ratio checks against a plain-Python recomputation.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from splitscope.operators import cohort, segments
from tests.fixtures import visits_frame

# 60 users split evenly, except that every mobile user landed in treatment;
# user 59 has no profile and user 58's profile lacks a device and a signup time
TREATED = {u for u in range(60) if u % 2 or u % 5 == 0}
ROWS = [
    (u, f"2024-05-0{1 + u % 7} 10:00:00", *(("treatment", "new_page") if u in TREATED else ("control", "old_page")), u % 3 == 0)
    for u in range(60)
]
START = dt.datetime(2024, 5, 1)
# profiles of even users were created before the start ('returning'), odd ones after ('new')
PROFILES = [
    (
        u,
        " de " if u % 4 == 0 else "US",
        "mobile" if u % 5 == 0 else "desktop",
        START + dt.timedelta(days=-3 if u % 2 == 0 else 1),
    )
    for u in range(58)
]
PROFILES.append((58, "fr", None, None))


@pytest.fixture(scope="module")
def inputs(spark):
    visits = visits_frame(spark, [(u, t, a, p, int(c)) for u, t, a, p, c in ROWS], experiment=5)
    visitors = spark.createDataFrame(
        PROFILES, "user_id bigint, country string, device string, signup_ts timestamp_ntz"
    )
    registry = spark.createDataFrame(
        [(5, START, 0.5)], "experiment_id bigint, start_ts timestamp_ntz, treatment_share double"
    )
    return cohort.clean_cohort(visits), visitors, registry


def test_srm_by_segment_matches_recomputation(inputs):
    clean, visitors, registry = inputs
    got = {(r.segment_type, r.segment): r for r in segments.srm_by_segment(clean, visitors, registry).collect()}
    profile = {u: (c.strip().upper(), d, signup) for u, c, d, signup in PROFILES}
    want = {}
    for r in clean.collect():
        country, device, signup = profile.get(r.user_id, (None, None, None))
        tenure = None if signup is None else ("new" if signup >= START else "returning")
        for key in (("device", device), ("country", country), ("tenure", tenure)):
            n = want.setdefault(key, [0, 0])
            n[r.group_name == "treatment"] += 1
    assert set(got) == set(want)
    for key, (nc, nt) in want.items():
        r = got[key]
        total = nc + nt
        chi = (nc - total / 2) ** 2 / (total / 2) + (nt - total / 2) ** 2 / (total / 2)
        p = math.erfc(math.sqrt(chi / 2))
        assert (r.control_n, r.treatment_n) == (nc, nt)
        assert r.observed_treatment_share == pytest.approx(nt / total)
        assert r.chi_square == pytest.approx(chi)
        assert r.p_value == pytest.approx(p, rel=1e-9, abs=1e-15)
        assert r.srm_detected == (p < 0.001)
    # the all-treatment mobile segment is flagged, and so is 'new': odd users are all treated
    assert {k for k, r in got.items() if r.srm_detected} == {("device", "mobile"), ("tenure", "new")}
    assert ("tenure", None) in got
