"""False alarms of tests on random halves of users who all saw the same page."""

from __future__ import annotations

import os

import numpy as np

from splitscope.operators.false_alarms import coins
from splitscope.plans import catalog
from splitscope.sources.tables import read_table


def test_coins_are_fair_and_independent():
    flips = coins(np.arange(4000, dtype=np.int64) * 977, 1000).astype(float)
    assert flips.shape == (4000, 1000) and abs(flips.mean() - 0.5) < 0.002
    assert np.abs(np.corrcoef(flips[:, :50].T) - np.eye(50)).max() < 0.08
    assert np.abs(np.corrcoef(flips[:50]) - np.eye(50)).max() < 0.16


def test_alarms_are_as_rare_as_promised(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    rows = catalog.readout_false_alarms(spark, folder).collect()
    revenue = {r.experiment_id: r.control_n for r in catalog.revenue_per_visitor_lift(spark, folder).collect()}
    assert len(rows) == 2 * read_table(spark, folder, "experiments").count()
    for row in rows:
        assert row.users == revenue[row.experiment_id]
        assert row.false_alarm_pct <= 9 and (row.users < 1000 or row.false_alarm_pct > 1)
