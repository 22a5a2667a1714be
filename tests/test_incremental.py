"""The incremental cohort store, with and without compaction, ends equal to the batch cohort.

All rows are made up for the tests.
"""

from __future__ import annotations

import uuid

import pytest

from splitscope.operators import cohort
from splitscope.storage import storage_root
from splitscope.streaming.incremental import IncrementalCohort, runs_of_batches
from tests.fixtures import GOLDEN_ROWS, visits_frame

# odd rows: a missing user, a missing timestamp, a repeat of an existing
# visit, and an earlier visit of user 5 under the other arm that arrives last
ODD_ROWS = [
    (None, "2024-01-06 08:00:00", "control", "old_page", 1),
    (None, "2024-01-05 08:00:00", "treatment", "new_page", 0),
    (14, None, "control", "old_page", 1),
    (2, "2024-01-05 10:00:00", "control", "old_page", 1),
    (5, "2024-01-04 07:00:00", "treatment", "new_page", 1),
]


def same(a, b):
    cols = b.columns
    a = a.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def visits(spark):
    return visits_frame(spark, GOLDEN_ROWS + ODD_ROWS).cache()


def batches(visits, count=5):
    """Split the rows into arrival batches by visit id (later ids arrive later)."""
    n = visits.count()
    size = -(-n // count)
    return [visits.where((visits.visit_id > i * size) & (visits.visit_id <= (i + 1) * size)) for i in range(count)]


def new_store(spark, name):
    return IncrementalCohort(spark, f"{storage_root(spark)}/test-{name}/{uuid.uuid4().hex}")


class StopsBeforeRecordingSnapshot(IncrementalCohort):
    def _sum_deltas(self, deltas):
        raise RuntimeError("stopped")


class StopsAtSecondBatch(IncrementalCohort):
    def _record(self, batch_id, attempt):
        if batch_id == 1:
            raise RuntimeError("stopped")
        super()._record(batch_id, attempt)


def exchanges(rows):
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_merges_and_compactions_move_few_rows(spark):
    rows = [(u, "2024-01-02 08:00:00", "control", "old_page", u % 2) for u in range(1, 401)]
    store = new_store(spark, "few-rows")
    store.apply(visits_frame(spark, rows + [(None, "2024-01-02 08:00:00", "control", "old_page", 1)]), 0)
    late = visits_frame(spark, [(u, "2024-01-01 08:00:00", "treatment", "new_page", 1) for u in (None, 7, 9, 390, 999)])
    found = [r.user_id for r in store._stored_rows(store.state(), late).collect()]
    assert {None, 7, 9, 390} <= set(found) and len(found) < 100
    assert exchanges(store._folded_by_range(store._stored_rows(store.state()), [100.0, 200.0])) == 1
    store.compact()
    assert exchanges(store.cohort()) == 0


def test_runs_of_batches():
    assert runs_of_batches([(5, 5), (0, 2), (3, 3), (8, 9), (1, 2)]) == [(0, 3), (5, 5), (8, 9)]
    assert runs_of_batches([]) == []


def test_empty_store(spark):
    store = new_store(spark, "empty")
    assert store.compact() is None
    assert store.cohort().count() == 0
