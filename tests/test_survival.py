"""Time to conversion over a few made-up visits."""

from __future__ import annotations

from splitscope.operators.survival import days_observed
from splitscope.sources.tables import EXPERIMENTS_SCHEMA
from tests.fixtures import GOLDEN_ROWS, visits_frame


def test_users_of_one_experiment_are_not_gathered_in_one_task(spark):
    """The end of observation is sent to the users, also where Spark wouldn't choose so by itself."""
    visits = visits_frame(spark, GOLDEN_ROWS)
    ids = [r.experiment_id for r in visits.select("experiment_id").distinct().collect()]
    experiments = spark.createDataFrame([(i, *[None] * 11) for i in ids], EXPERIMENTS_SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        users = days_observed(visits, experiments)
        assert "BroadcastHashJoin" in users._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert users.count() > 0
