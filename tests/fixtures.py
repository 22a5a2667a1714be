"""Small hand-built visit tables with known answers.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from splitscope.sources.tables import VISITS_SCHEMA

# user_id, timestamp, group_name, landing_page, converted — in visit-id order.
# User 1 converts only on a repeat visit; user 3 is in both arms; user 4's
# first visit is mismatched; user 6 has only a mismatched visit.
GOLDEN_ROWS = [
    (1, "2024-01-05 09:00:00", "control", "old_page", 0),
    (2, "2024-01-05 10:00:00", "control", "old_page", 1),
    (3, "2024-01-05 11:00:00", "treatment", "new_page", 1),
    (4, "2024-01-05 12:00:00", "control", "new_page", 1),
    (5, "2024-01-05 13:00:00", "control", "old_page", 0),
    (1, "2024-01-06 09:00:00", "control", "old_page", 1),
    (4, "2024-01-06 10:00:00", "treatment", "new_page", 0),
    (6, "2024-01-06 11:00:00", "treatment", "old_page", 1),
    (3, "2024-01-07 08:00:00", "control", "old_page", 0),
    (7, "2024-01-07 09:00:00", "control", "old_page", 1),
    (8, "2024-01-07 10:00:00", "control", "old_page", 1),
    (9, "2024-01-07 11:00:00", "control", "old_page", 0),
    (10, "2024-01-07 12:00:00", "treatment", "new_page", 1),
    (11, "2024-01-07 13:00:00", "treatment", "new_page", 1),
    (12, "2024-01-07 14:00:00", "treatment", "new_page", 0),
    (3, "2024-01-08 09:00:00", "treatment", "new_page", 0),
    (13, "2024-01-14 09:00:00", "treatment", "new_page", 1),
]

EXPERIMENT = 7


def ts(s: str | None):
    return None if s is None else dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def visits_frame(spark, rows=GOLDEN_ROWS, experiment=EXPERIMENT):
    """Visit rows with visit ids in list order and receipt one minute after each visit."""
    data = []
    for i, (user, t, arm, page, conv) in enumerate(rows, start=1):
        when = ts(t)
        data.append((i, experiment, user, when, arm, page, conv, when + dt.timedelta(minutes=1) if when else None))
    return spark.createDataFrame(data, VISITS_SCHEMA)
