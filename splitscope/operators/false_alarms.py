"""How often the published tests would call a winner where there is none.

Control users all saw the same page.  They are split into two random halves many
times over, and each time the halves are compared as if they were two arms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.operators.revenue import revenue_per_user
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec

ROUNDS = 1000
ALARM_Z = 1.960


def coins(hashes: np.ndarray, rounds: int) -> np.ndarray:
    """For each 64-bit hash a row of ``rounds`` fair coin flips, the same whichever task throws them."""
    words = hashes.view(np.uint64)[:, None] + np.arange(1, -(-rounds // 64) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    words = (words ^ words >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ words >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return np.unpackbits((words ^ words >> np.uint64(31)).view(np.uint8), axis=1)[:, :rounds]


def half_sums(users: DataFrame, rounds: int) -> DataFrame:
    """Per ``experiment`` and ``round``: size, outcomes, revenue and squared revenue of the half whose coins show 1.

    A task adds up its own users in all rounds at once and passes on one row per round.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for experiment, some in batch.groupby("experiment"):
                values = np.stack([np.ones(len(some)), some.y, some.revenue, some.revenue**2])
                for start in range(0, len(some), 1000):
                    flips = coins(some.hash.to_numpy()[start : start + 1000], rounds)
                    sums[experiment] = sums.get(experiment, 0) + values[:, start : start + 1000] @ flips
        for experiment, (n, x, r, rr) in sums.items():
            yield pd.DataFrame({"experiment": experiment, "round": np.arange(rounds), "n": n, "x": x, "r": r, "rr": rr})

    parts = users.mapInPandas(add, "experiment long, round int, n double, x double, r double, rr double")
    return parts.groupBy("experiment", "round").agg(*[F.sum(c).alias(c) for c in ("n", "x", "r", "rr")])


def readout_false_alarms(
    cohort: DataFrame, purchases: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC, rounds: int = ROUNDS
) -> DataFrame:
    """Percentage of random splits of an experiment's control users in which a test reaches 95% confidence.

    One row for the test on conversion and one for that on revenue; about 5% is right.  A split that
    can't be tested gives no alarm.
    """
    keys = [spec.experiment, spec.user]
    revenue = revenue_per_user(cohort.where(F.col(spec.arm) == spec.control), purchases, experiments, spec)
    users = revenue.join(cohort.select(*keys, spec.outcome), keys).select(
        F.col(spec.experiment).alias("experiment"), F.xxhash64(*keys).alias("hash"), "revenue",
        F.coalesce(F.col(spec.outcome) == 1, F.lit(False)).cast("double").alias("y"))
    totals = users.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("users"), F.sum("y").alias("all_x"), F.sum("revenue").alias("all_r"), F.sum(F.col("revenue") * F.col("revenue")).alias("all_rr"))
    halves = half_sums(users, rounds).join(totals, "experiment")
    halves = halves.withColumns({"m": F.col("users") - F.col("n"), "w": F.col("all_x") - F.col("x"), "s": F.col("all_r") - F.col("r"), "ss": F.col("all_rr") - F.col("rr")})

    def mean_variance(n: str, total: str, squares: str) -> Column:
        """Sampling variance of a half's mean revenue; NULL below two users."""
        n, total, squares = F.col(n), F.col(total), F.col(squares)
        return F.when(n > 1, F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1) / n)

    error = F.sqrt(mean_variance("n", "r", "rr") + mean_variance("m", "s", "ss"))
    z = {"conversion": S.z_score(S.ArmCounts.of("n", "x", "m", "w")),
         "revenue": (S.rate("s", "m") - S.rate("r", "n")) / F.nullif(error, F.lit(0.0))}
    alarms = halves.groupBy("experiment").agg(F.max("users").alias("users"), *[
        (100.0 * F.count_if(F.abs(value) >= ALARM_Z) / rounds).alias(name) for name, value in z.items()])
    found = experiments.select(F.col(spec.experiment).alias("experiment")).join(alarms, "experiment", "left").fillna(0)
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), F.col("users"), F.col(name).alias("false_alarm_pct")) for name in z])
    return found.select(F.col("experiment").alias(spec.experiment), F.inline(rows))
