"""Verdict tiers, exact ship thresholds, week numbers, distribution functions and edge inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from splitscope.functions import stats as S
from splitscope.functions.calendar import sunday_week_number, week_start_sunday
from splitscope.operators import cohort

SIG99 = "Significant at 99% confidence (p < 0.01)"
SIG95 = "Significant at 95% confidence (p < 0.05)"
SIG90 = "Significant at 90% confidence (p < 0.10)"
NONE = "Not statistically significant — do not ship"
MET = "Sample size conditions met for Z-test"
WARN = "WARNING: Sample size too small for Z-test"
SHIP = "Recommend Ship — Meaningful Lift"
BORDER = "Borderline — Weigh Cost vs. Benefit"
SMALL = "Do Not Ship — Lift Too Small"
UNDER = "Do Not Ship — Treatment Underperforms"

# nc, xc, nt, xt, z, significance, sample check, ship tier
CASES = [
    (1000, 100, 1000, 100, 0.0, NONE, MET, UNDER),  # zero lift
    (1000, 100, 1000, 101, 0.0744, NONE, MET, SMALL),  # lift exactly 0.001
    (1000, 120, 1000, 125, 0.3410, NONE, MET, BORDER),  # lift exactly 0.005
    (1000, 100, 1000, 125, 1.7691, SIG90, MET, SHIP),
    (1000, 100, 1000, 130, 2.1027, SIG95, MET, SHIP),
    (1000, 100, 1000, 140, 2.7524, SIG99, MET, SHIP),
    (1000, 140, 1000, 100, -2.7524, SIG99, MET, UNDER),  # two-sided
    (100, 0, 100, 0, None, NONE, WARN, UNDER),  # zero standard error
    (15, 5, 15, 5, 0.0, NONE, MET, UNDER),  # exactly 5 conversions
    (10_000_000_000, 1_200_000_000, 10_000_000_000, 1_250_000_000, 1078.3591, SIG99, MET, BORDER),  # no overflow
]


@pytest.fixture(scope="module")
def arm_counts(spark):
    data = [(i, 1, "all", nc, xc, nt, xt) for i, (nc, xc, nt, xt, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(
        data,
        "snapshot_id bigint, experiment_id bigint, segment string, control_users bigint, "
        "control_conversions bigint, treatment_users bigint, treatment_conversions bigint",
    )


@pytest.mark.parametrize(
    "day, week",
    [
        (dt.date(2000, 12, 31), 54),
        (dt.date(2017, 1, 1), 1),
        (dt.date(2021, 1, 1), 1),
        (dt.date(2024, 1, 7), 2),
        (dt.date(2024, 12, 31), 53),
        (dt.date(2025, 12, 28), 53),
        (dt.date(2026, 1, 1), 1),
    ],
)
def test_sunday_week_numbers(spark, day, week):
    row = spark.createDataFrame([(day,)], "d date").select(
        sunday_week_number("d").alias("w"), week_start_sunday("d").alias("s")
    ).first()
    assert row.w == week
    assert row.s.weekday() == 6 and 0 <= (day - row.s).days < 7


def test_erfc_matches_python(spark):
    xs = [0.0, 1e-9, 0.3, 1.0, 1.959964 / math.sqrt(2), 3.0, 5.5, 8.9, 9.5, 40.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", S.erfc(F.col("x")).alias("e"))
    for r in df.collect():
        assert abs(r.e - math.erfc(r.x)) < 1e-14


def test_p_values(spark):
    df = spark.createDataFrame([(1.959964, 3.841459), (0.5, 0.25), (None, None)], "z double, c double")
    got = df.select(S.two_sided_p_value(F.col("z")).alias("p"), S.chi_square_1df_p_value(F.col("c")).alias("q")).collect()
    assert abs(got[0].p - 0.05) < 1e-6 and abs(got[0].q - 0.05) < 1e-6
    assert abs(got[1].p - math.erfc(0.5 / math.sqrt(2))) < 1e-12
    assert got[2].p is None


def test_rounding_multiplies_before_dividing(spark):
    got = spark.createDataFrame([(23, 640)], "x bigint, n bigint").select(S.pct("x", "n").alias("p")).first().p
    assert got == 3.5938
