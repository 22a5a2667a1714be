"""Properties of the analyses on small generated visit tables (all rows made up by hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from splitscope.operators import cohort
from splitscope.sources.tables import VISITS_SCHEMA

ARMS = st.sampled_from(["control", "treatment", "holdout", None])
PAGES = st.sampled_from(["old_page", "new_page", None])
DAY0 = dt.datetime(2024, 12, 20)

visit_rows = st.lists(
    st.tuples(
        st.integers(1, 3),  # experiment
        st.one_of(st.none(), st.integers(1, 12)),  # user
        st.one_of(st.none(), st.integers(0, 30 * 24)),  # hour offset
        ARMS,
        PAGES,
        st.sampled_from([0, 1, None]),
    ),
    min_size=0,
    max_size=60,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, partitions=1):
    data = [
        (i, e, u, None if h is None else DAY0 + dt.timedelta(hours=h), a, p, c, DAY0)
        for i, (e, u, h, a, p, c) in enumerate(rows)
    ]
    return spark.createDataFrame(data, VISITS_SCHEMA).repartition(partitions)


def as_set(df):
    # nulls sort first so rows with missing fields still order
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])


@SETTINGS
@given(rows=visit_rows, seed=st.integers(0, 10))
def test_cohort_ignores_row_order_and_partitioning(spark, rows, seed):
    import random

    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    # visit ids follow list order, so keep them attached to their rows
    base = frame(spark, rows)
    moved = base.orderBy(F.rand(seed)).repartition(5)
    assert as_set(cohort.clean_cohort(base)) == as_set(cohort.clean_cohort(moved))
    # cleaning the cohort again changes nothing
    once = cohort.clean_cohort(base)
    assert as_set(cohort.clean_cohort(once.withColumn("received_at", F.lit(None).cast("timestamp_ntz")))) == as_set(once)


@SETTINGS
@given(
    counts=st.lists(
        st.tuples(st.integers(1, 500), st.integers(0, 500), st.integers(1, 500), st.integers(0, 500)), min_size=1, max_size=8
    )
)
def test_z_squared_is_the_uncorrected_chi_square(spark, counts):
    rows = [(i, nc, min(xc, nc), nt, min(xt, nt)) for i, (nc, xc, nt, xt) in enumerate(counts)]
    df = spark.createDataFrame(rows, "experiment_id bigint, control_n bigint, control_conversions bigint, treatment_n bigint, treatment_conversions bigint")
    from splitscope.functions import stats as S

    c = S.ArmCounts.of()
    got = df.select("*", S.z_score(c).alias("z")).collect()
    for r in got:
        nc, xc, nt, xt = r.control_n, r.control_conversions, r.treatment_n, r.treatment_conversions
        n, x = nc + nt, xc + xt
        if x in (0, n):
            assert r.z is None
            continue
        cells = [(xc, nc * x / n), (nc - xc, nc * (n - x) / n), (xt, nt * x / n), (nt - xt, nt * (n - x) / n)]
        chi = sum((o - e) ** 2 / e for o, e in cells)
        assert abs(r.z**2 - chi) <= 1e-9 * max(1.0, chi)
