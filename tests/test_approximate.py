"""Approximate and sketch-style queries checked against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from splitscope.operators import traffic
from splitscope.sources.tables import read_visits


def test_approx_distinct_users_daily_within_bounds(spark, tables_root):
    v = read_visits(spark, os.path.join(tables_root, "sf0.01"))
    approx = traffic.approx_distinct_users_daily(v)
    exact = (
        v.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("experiment_id", F.to_date("timestamp").alias("visit_date"))
        .agg(F.countDistinct("user_id").alias("exact"))
    )
    rows = approx.join(exact, ["experiment_id", "visit_date"], "full").collect()
    for r in rows:
        assert r.approx_users is not None and r.exact is not None
        if r.exact < 100:
            assert abs(r.approx_users - r.exact) <= 5
        else:
            assert abs(r.approx_users - r.exact) <= 0.05 * r.exact


def test_quantiles_are_occurring_values_near_their_rank(spark, tables_root):
    v = read_visits(spark, os.path.join(tables_root, "odd"))
    per_user = traffic.visits_per_user(v).toPandas()
    got = {r.experiment_id: r for r in traffic.approx_visits_per_user_quantiles(v).collect()}
    for eid, grp in per_user.groupby("experiment_id"):
        ks = sorted(grp["k"])
        n = len(ks)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = getattr(got[eid], name)
            assert value in set(ks)
            lo = sum(1 for k in ks if k < value)
            hi = sum(1 for k in ks if k <= value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_are_complete_and_exact(spark, tables_root):
    v = read_visits(spark, os.path.join(tables_root, "odd"))
    got = {(r.experiment_id, r.user_id): r.est_visits for r in traffic.heavy_hitter_users(v).collect()}
    totals = {r.experiment_id: r["count"] for r in v.groupBy("experiment_id").count().collect()}
    for r in traffic.visits_per_user(v).collect():
        n = totals[r.experiment_id]
        key = (r.experiment_id, r.user_id)
        if r.k > 0.01 * n:
            assert key in got and abs(got[key] - r.k) <= 0.001 * n
        if r.k <= 0.009 * n:
            assert key not in got
