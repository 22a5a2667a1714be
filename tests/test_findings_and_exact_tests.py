"""Segment findings, exact tests, per-visit rates and reach against independent computations."""

from __future__ import annotations

import math
import os
import random
from datetime import date, datetime, timedelta

import duckdb
import pytest

from splitscope.functions import stats as S
from splitscope.operators import reach
from splitscope.operators.findings import SEGMENT_TESTS_SQL, false_discovery_rate
from splitscope.plans import catalog
from splitscope.sources.tables import read_visits
from tests.comparison import duckdb_result


def q_values(p_values: list[float]) -> list[float]:
    """The definition, value by value."""
    scaled = {p: len(p_values) * p / sum(other <= p for other in p_values) for p in p_values}
    return [min(s for other, s in scaled.items() if other >= p) for p in p_values]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segment_findings_match_plain_python(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    tests = duckdb_result(folder, SEGMENT_TESTS_SQL)
    tests["p"] = [math.erfc(abs(z) / math.sqrt(2)) for z in tests.z_score]
    expected = {}
    for _, some in tests.groupby("experiment_id"):
        for row, q in zip(some.itertuples(), q_values(some.p.to_list())):
            expected[row.experiment_id, row.dimension, row.segment] = (row.z_score, row.p, q)
    found = {(r.experiment_id, r.dimension, r.segment): r for r in catalog.segment_findings(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        assert (row.z_score, row.p_value, row.q_value) == pytest.approx(expected[key], abs=1e-9)
        assert row.is_finding == (row.q_value <= 0.05)


def test_equal_p_values_have_equal_q_values(spark):
    rng = random.Random(8)
    p_values = [rng.choice([0.001, 0.01, 0.02, 0.2, rng.random()]) for _ in range(40)]
    scaled, q = false_discovery_rate("p", ["k"])
    table = spark.createDataFrame([(1, p) for p in p_values], "k int, p double")
    found = table.withColumn("scaled_p", scaled).withColumn("q", q).collect()
    expected = dict(zip(p_values, q_values(p_values)))
    assert len(found) == len(p_values) and all(r.q == pytest.approx(expected[r.p]) for r in found)


def fisher(xc: int, nc: int, xt: int, nt: int) -> float:
    ways = {x: math.comb(nc, x) * math.comb(nt, xc + xt - x) for x in range(max(0, xc + xt - nt), min(nc, xc + xt) + 1)}
    return sum(w for w in ways.values() if w * 10**7 <= ways[xc] * (10**7 + 1)) / math.comb(nc + nt, xc + xt)


def test_exact_test_matches_binomial_counts(spark):
    rng, rows = random.Random(9), [(0, 0, 0, 0), (0, 0, 3, 9), (0, 9, 0, 7), (9, 9, 7, 7), (5, 5, 0, 6), (2, 4000, 9, 1500), (1200, 2500, 1, 4)]
    for _ in range(300):
        nc, nt = rng.randrange(60), rng.randrange(60)
        rows.append((rng.randint(0, nc), nc, rng.randint(0, nt), nt))
    table = spark.createDataFrame(rows, "xc long, nc long, xt long, nt long")
    for r in table.withColumn("p", S.exact_test_p_value(S.ArmCounts.of("nc", "xc", "nt", "xt"))).collect():
        assert r.p == pytest.approx(fisher(r.xc, r.nc, r.xt, r.nt), rel=1e-9, abs=1e-15), r


def test_exact_test_takes_very_large_arms(spark):
    """With ten billion users in both arms, conversions split like coin flips."""
    table = spark.createDataFrame([(2, 10**10, 9, 10**10), (3, 10**10, 10**9, 10**10)], "xc long, nc long, xt long, nt long")
    some, none = [r.p for r in table.select(S.exact_test_p_value(S.ArmCounts.of("nc", "xc", "nt", "xt")).alias("p")).collect()]
    assert some == pytest.approx(2 * (1 + 11 + 55) / 2**11, rel=1e-6) and none == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    exact = {(r.experiment_id, r.visit_date.date()): r for r in duckdb_result(folder, reach.EXACT_REACH_SQL).itertuples()}
    found = catalog.experiment_reach(spark, folder).collect()
    assert len(found) == len(exact)
    for row in found:
        wanted = exact[row.experiment_id, row.visit_date]
        for name in ("users_7d", "users_28d", "users_to_date"):
            assert abs(row[name] - getattr(wanted, name)) <= max(5, 0.04 * getattr(wanted, name))


def test_summaries_answer_any_span(spark, tables_root, tmp_path):
    folder = os.path.join(tables_root, "sf0.01")
    daily = reach.store_daily_users(read_visits(spark, folder), str(tmp_path / "daily"))
    rng, first = random.Random(11), date(2025, 11, 10)
    experiments = [r[0] for r in daily.select("experiment_id").distinct().collect()]
    spans = []
    for _ in range(30):
        begin = first + timedelta(days=rng.randrange(90))
        spans.append((rng.choice(experiments), begin, begin + timedelta(days=rng.randrange(40))))
    spans.append((experiments[0], date(1999, 1, 1), date(1999, 1, 2)))
    table = spark.createDataFrame(sorted(set(spans)), "experiment_id long, first_day date, last_day date")
    con = duckdb.connect()
    for r in reach.distinct_users(daily, table).collect():
        exact = con.execute(
            "SELECT count(DISTINCT user_id) FROM read_parquet(?) WHERE experiment_id = ? AND CAST(timestamp AS DATE) BETWEEN ? AND ?",
            [f"{folder}/visits.parquet", r.experiment_id, r.first_day, r.last_day]).fetchone()[0]
        assert abs(r.users - exact) <= max(3, 0.03 * exact)


def test_readout_sensitivity_scans_the_log_once(spark, tables_root):
    plan = catalog.readout_sensitivity(spark, os.path.join(tables_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("visits.parquet") == 1
