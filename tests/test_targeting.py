"""The value of targeting: real where an effect depends on the visitor, none where nothing differs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from splitscope.operators.targeting import ranked, uplift_targeting_value
from splitscope.plans import catalog

USERS = 40_000


def invented_experiment(spark, mobile_effect: float, desktop_effect: float):
    """Users of two devices who convert at 20%, changed by an effect of treatment on each device."""
    draw = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10_000)) / 10_000
    treated, mobile = draw(1) < 0.5, draw(2) < 0.5
    effect = F.when(treated & mobile, mobile_effect).when(treated, desktop_effect).otherwise(0.0)
    users = spark.range(USERS).select(
        F.lit(1).cast("long").alias("experiment_id"), F.col("id").alias("user_id"), F.when(treated, "treatment").otherwise("control").alias("group_name"),
        (draw(3) < 0.2 + effect).cast("int").alias("converted"), F.when(mobile, "mobile").otherwise("desktop").alias("device"),
        *[F.pmod(F.xxhash64("id", F.lit(name)), F.lit(9)).alias(name) for name in ("prior_visits", "prior_conversions", "prior_orders", "account_age_days")])
    return users.select("experiment_id", "user_id", "group_name", "converted"), users.drop("converted")


def gains(spark, *effects) -> dict[int, tuple]:
    rows = uplift_targeting_value(*invented_experiment(spark, *effects)).collect()
    return {r.top_pct: r for r in rows}


def test_targeting_pays_where_only_some_gain(spark):
    found = gains(spark, 0.10, -0.10)
    assert [found[p].users for p in range(10, 101, 10)] == [USERS * p // 100 for p in range(10, 101, 10)]
    assert found[50].gain_pct > 4 and abs(found[100].gain_pct) < 1.5
    assert found[100].lift_pct == pytest.approx(found[100].gain_pct)


def test_no_gain_without_an_effect(spark):
    for row in gains(spark, 0.0, 0.0).values():
        assert abs(row.gain_pct) < 4 * 100 * (0.16 * 4 / row.users) ** 0.5 * row.users / USERS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_users_give_the_overall_lift(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    cohort = catalog.clean_cohort(spark, folder).where("user_id IS NOT NULL AND timestamp IS NOT NULL AND converted IN (0, 1)")
    rate = lambda arm: F.avg(F.when(F.col("group_name") == arm, F.col("converted")))
    expected = {r[0]: r[1] for r in cohort.groupBy("experiment_id").agg(100 * (rate("treatment") - rate("control"))).collect() if r[1] is not None}
    found = catalog.uplift_targeting_value(spark, folder).collect()
    assert len(found) == 10 * len(expected)
    assert {r.experiment_id: r.gain_pct for r in found if r.top_pct == 100} == pytest.approx(expected)


def test_users_are_ranked_without_a_second_shuffle(spark):
    """Places count from 1 in each experiment, and only small tables are joined to the ranked rows."""
    users = spark.range(0, 3000, 1, 7).selectExpr("id % 3 AS experiment_id", "id % 50 AS gain", "id AS tie")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        placed = ranked(users, ["experiment_id"], [F.desc("gain"), F.col("tie")])
        assert "SortMergeJoin" not in placed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    found = sorted(tuple(r) for r in placed.select("experiment_id", "place", "gain", "tie").collect())
    expected = []
    for experiment in range(3):
        rows = sorted((-(i % 50), i) for i in range(3000) if i % 3 == experiment)
        expected += [(experiment, place, -gain, tie) for place, (gain, tie) in enumerate(rows, 1)]
    assert found == expected
