"""Is it worth showing the new page only to visitors who are predicted to gain from it?

The effect on each user is predicted from their exposure profile by a model that saw
none of that user's rows: users are dealt into folds, and each fold is predicted from
the others.  Users are then ranked by the prediction, and the real lift among the best
ranked is measured.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec
from splitscope.storage import job_dir, publish

FOLDS = 5
RIDGE = 10.0
SHARES = tuple(range(10, 101, 10))


def features() -> dict[str, Column]:
    """What the model knows of a user, from the columns of an exposure profile."""
    device = F.coalesce("device", F.lit("unknown"))
    flags = {name: device == name for name in ("mobile", "tablet", "unknown")} | {
        "no_account": F.col("account_age_days").isNull(), "converted_before": F.col("prior_conversions") > 0, "bought_before": F.col("prior_orders") > 0}
    sizes = {"visits": F.col("prior_visits"), "age": F.coalesce("account_age_days", F.lit(0))}
    return {"one": F.lit(1.0)} | {k: v.cast("double") for k, v in flags.items()} | {k: F.log1p(v.cast("double")) / 5 for k, v in sizes.items()}


def effect_models(sums: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    """For one experiment and each fold, how treatment changes the weight of every feature, fitted on the other folds.

    ``sums`` holds products of features, and of features and outcomes, summed by fold and arm.
    """
    size = len(names)
    penalty = np.diag([0.0] + [RIDGE] * (size - 1)) + 1e-9 * np.eye(size)
    rows = []
    for fold in range(FOLDS):
        weights = []
        for treated in (True, False):
            rest = sums[(sums.fold != fold) & (sums.treated == treated)]
            squares, products = np.zeros((size, size)), np.zeros(size)
            for i, a in enumerate(names):
                products[i] = rest[f"{a}_y"].sum()
                for j, b in enumerate(names[: i + 1]):
                    squares[i, j] = squares[j, i] = rest[f"{a}_{b}"].sum()
            weights.append(np.linalg.solve(squares + penalty, products) if len(rest) else np.zeros(size))
        rows.append((sums.iloc[0, 0], fold, (weights[0] - weights[1]).tolist()))
    return pd.DataFrame(rows, columns=["experiment", "fold", "effect"])


def ranked(users: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """``users`` with their ``place`` among those of equal ``keys``, without sorting an experiment's users in one task.

    Rows are range-partitioned, sorted and stored with a number that rises by one within a partition; from it follows
    the place there, which is moved up by the rows in earlier partitions.  Rows are shuffled once.
    """
    placed = users.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).withColumn("at", F.monotonically_increasing_id())
    placed = publish(placed, job_dir(users.sparkSession, "ranked_users", uuid.uuid4().hex))
    placed = placed.withColumn("part", F.shiftright("at", 33))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("size"), F.min("at").alias("first"))
    sizes = sizes.select(*keys, "part", "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    place = F.col("at") - F.col("first") + F.col("before") + 1
    return placed.join(F.broadcast(sizes), [*keys, "part"]).withColumn("place", place).drop("at", "first", "before", "part")


def uplift_targeting_value(cohort: DataFrame, profiles: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Lift among the users predicted to gain most, for the best 10% to all, and what it adds per 100 visitors.

    ``profiles`` are exposure profiles of the cohort.  Users with the same prediction are ranked by a
    hash of their id, which has nothing to do with arm or outcome.
    """
    keys, columns = [spec.experiment], features()
    names = list(columns)
    users = cohort.where(F.col(spec.arm).isin(spec.control, spec.treatment) & F.col(spec.outcome).isin(0, 1)).select(
        *keys, spec.user, F.col(spec.outcome).alias("y"))
    users = users.join(profiles, [*keys, spec.user]).select(
        *keys, spec.user, "y", (F.col(spec.arm) == spec.treatment).alias("treated"), F.pmod(F.xxhash64(spec.user), F.lit(FOLDS)).cast("int").alias("fold"),
        *[column.alias(name) for name, column in columns.items()])
    users = publish(users, job_dir(cohort.sparkSession, "targeting_users", uuid.uuid4().hex))

    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]]
    sums = users.groupBy(*keys, "fold", "treated").agg(*products, *[F.sum(F.col(a) * F.col("y")).alias(f"{a}_y") for a in names])
    models = sums.groupBy(*keys).applyInPandas(lambda some: effect_models(some, names), "experiment long, fold int, effect array<double>")
    models = models.withColumnRenamed("experiment", spec.experiment)
    gain = sum((F.col(name) * F.get("effect", F.lit(i)) for i, name in enumerate(names)), F.lit(0.0))
    scored = users.join(F.broadcast(models), [*keys, "fold"]).select(*keys, "treated", "y", gain.alias("gain"), F.xxhash64(spec.user, F.lit(1)).alias("tie"))

    placed = ranked(scored, keys, [F.desc("gain"), F.col("tie")])
    totals = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if("treated").alias("nt")).where("nt > 0 AND nt < n").drop("nt")
    share = F.lit(None).cast("int")
    for percent in reversed(SHARES):
        share = F.when(F.col("place") <= F.ceil(F.col("n") * percent / 100), F.lit(percent)).otherwise(share)
    counts = placed.join(F.broadcast(totals), keys).groupBy(*keys, "n", share.alias("first_share")).agg(
        F.count_if(~F.col("treated")).alias("nc"), F.count_if("treated").alias("nt"),
        F.sum(F.when(~F.col("treated"), F.col("y")).otherwise(0)).alias("xc"), F.sum(F.when(F.col("treated"), F.col("y")).otherwise(0)).alias("xt"))
    steps = counts.select("*", F.explode(F.array(*map(F.lit, SHARES))).alias("top_pct")).where("first_share <= top_pct")
    steps = steps.groupBy(*keys, "n", "top_pct").agg(*[F.sum(c).alias(c) for c in ("nc", "nt", "xc", "xt")])
    lift = 100 * (S.rate("xt", "nt") - S.rate("xc", "nc"))
    return steps.select(*keys, "top_pct", (F.col("nc") + F.col("nt")).alias("users"), F.col("nc").alias("control_n"), F.col("nt").alias("treatment_n"),
                        lift.alias("lift_pct"), (lift * (F.col("nc") + F.col("nt")) / F.col("n")).alias("gain_pct"))
