"""Numbering the visits of a dominant user, odd line endings, and segments without test arms.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from splitscope.operators import cohort, quality, segments
from splitscope.operators.bayes import bootstrap_lift_interval
from splitscope.plans import catalog
from splitscope.sources.lines import parse_visit_lines
from splitscope.sources.tables import VISITS_SCHEMA

NOW = dt.datetime(2024, 3, 1)


def visits(spark, rows):
    return spark.createDataFrame(rows, VISITS_SCHEMA)


def test_a_dominant_user_is_numbered_without_gaps(spark):
    rows = [(i, 1, 5 if i % 10 else i, NOW + dt.timedelta(seconds=i // 3), "control", "old_page", 0, NOW) for i in range(3000)]
    rows += [(i, 1, None, NOW, "control", "old_page", 0, NOW) for i in range(4000, 4020)]
    found = cohort.visit_sequence(visits(spark, rows)).collect()
    assert len(found) == len(rows)
    for user in (5, None):
        own = sorted((r.timestamp, r.visit_id, r.rn) for r in found if r.user_id == user)
        assert [rn for *_, rn in own] == list(range(1, len(own) + 1))


def test_lines_with_stray_carriage_returns(spark):
    good = "7,2024-03-01 10:00:00.5,control,old_page,1"
    lines = [good, good + "\r", good + "\r\r", good.replace("7,", "7\r,"), good.replace("00.5", "00.5\r"), good.replace("10:", "25:")]
    table = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    found = sorted((r.line_no, r.status, r.timestamp) for r in parse_visit_lines(table).collect() if r.status == "good")
    assert found == [(i, "good", dt.datetime(2024, 3, 1, 10, 0, 0, 500_000)) for i in (2, 3)]


def test_segments_keep_users_of_other_arms(spark):
    rows = [(1, 1, 1, NOW, "holdout", "old_page", 0, NOW), (2, 1, 2, NOW, "control", "old_page", 1, NOW)]
    people = spark.createDataFrame([(1, "\tde "), (2, "fr")], "user_id long, country string")
    found = {r.segment: r.control_n for r in segments.lift_by_country(cohort.clean_cohort(visits(spark, rows)), people).collect()}
    assert found == {"DE": 0, "FR": 1}


def test_bootstrap_counts_missing_outcomes_as_zero(spark):
    counts = spark.createDataFrame(
        [(1, 10, None, 10, 0)],
        "experiment_id long, control_n long, control_conversions long, treatment_n long, treatment_conversions long")
    assert [(r.ci_low_pct, r.ci_high_pct) for r in bootstrap_lift_interval(counts).collect()] == [(0.0, 0.0)]


def test_labels_of_contaminated_users_and_variants(spark):
    arms = ["control", "treatment", "control", "Control", None]
    rows = [(i, 1, 1, NOW, arm, "old_page", 0, NOW) for i, arm in enumerate(arms)]
    found = quality.contaminated_users(visits(spark, rows)).first()
    assert (found.group_count, found.groups_seen) == (3, "Control, control, control, treatment")
    assert [tuple(r) for r in quality.label_variants(visits(spark, rows)).collect()] == [(1, "group_name", "Control", 1)]


@pytest.mark.parametrize("name", ["lift_by_country", "srm_by_day", "uplift_by_segment_model", "visits_outside_window"])
def test_building_a_query_runs_no_job(spark, tables_root, name):
    context = spark.sparkContext
    context.setJobGroup(name, name)
    getattr(catalog, name)(spark, f"{tables_root}/sf0.001")
    # reading a table's schema is one job of its own for each Parquet file
    assert len(context.statusTracker().getJobIdsForGroup(name)) <= 3
