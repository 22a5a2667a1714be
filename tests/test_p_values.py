"""p-values, intervals and sample-ratio tests recomputed in plain Python from the same counts."""

from __future__ import annotations

import math
import os

import pytest

from splitscope.plans import catalog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_p_value_and_interval(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    counts = {r.experiment_id: r for r in catalog.conversion_lift(spark, folder).collect()}
    got = {r.experiment_id: r for r in catalog.p_value_confidence_interval(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for eid, c in counts.items():
        nc, xc, nt, xt = c.control_n, c.control_conversions, c.treatment_n, c.treatment_conversions
        g = got[eid]
        if not nc or not nt or xc is None or xt is None:
            assert g.ci_low_pct is None and g.ci_high_pct is None
            continue
        pc, pt = xc / nc, xt / nt
        p = (xc + xt) / (nc + nt)
        se = math.sqrt(p * (1 - p) * (1 / nc + 1 / nt))
        if se == 0:
            assert g.p_value is None
        else:
            z = (pt - pc) / se
            assert abs(g.p_value - math.erfc(abs(z) / math.sqrt(2))) < 1e-9
        u = math.sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt)
        lo, hi = 100 * (pt - pc - 1.959964 * u), 100 * (pt - pc + 1.959964 * u)
        assert math.isclose(g.ci_low_pct, lo, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(g.ci_high_pct, hi, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_ratio_mismatch(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    counts = {r.experiment_id: r for r in catalog.conversion_lift(spark, folder).collect()}
    shares = {r.experiment_id: r.treatment_share for r in spark.read.parquet(f"{folder}/experiments.parquet").collect()}
    got = {r.experiment_id: r for r in catalog.sample_ratio_mismatch(spark, folder).collect()}
    expected_ids = {e for e in shares if e in counts and ((counts[e].control_n or 0) + (counts[e].treatment_n or 0)) > 0}
    assert set(got) == expected_ids
    for eid in expected_ids:
        nc, nt, s = counts[eid].control_n or 0, counts[eid].treatment_n or 0, shares[eid]
        et, ec = (nc + nt) * s, (nc + nt) * (1 - s)
        chi = (nc - ec) ** 2 / ec + (nt - et) ** 2 / et
        assert math.isclose(got[eid].chi_square, chi, rel_tol=1e-12)
        assert abs(got[eid].p_value - math.erfc(math.sqrt(chi / 2))) < 1e-9
