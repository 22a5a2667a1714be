"""CSV line loading and schema conformance, checked against a plain-Python parser and filter."""

from __future__ import annotations

import calendar
import datetime as dt
import os
import re
import tempfile

import pandas as pd
import pytest

from splitscope.sources.conform import conform_visits
from splitscope.sources.lines import HEADER, load_visit_lines
from splitscope.sources.tables import read_table

INT = re.compile(r"^[+-]?[0-9]+$")
TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$")


def parse_line(line_no, line):
    """Plain-Python parser: returns the typed tuple, 'header', or None for a bad line."""
    body = line[:-1] if line.endswith("\r") else line
    if line_no == 1 and (body[1:] if body.startswith("\ufeff") else body) == HEADER:
        return "header"
    fields = body.split(",")
    if len(fields) != 5:
        return None
    u, t, g, p, c = fields
    user = None
    if u != "":
        if not (u.isascii() and INT.match(u)):
            return None
        user = int(u)
        if not -(2**63) <= user < 2**63:
            return None
    when = None
    if t != "":
        m = TS.match(t) if t.isascii() else None
        if not m:
            return None
        y, mo, d, h, mi, s, frac = m.groups()
        y, mo, d, h, mi, s = map(int, (y, mo, d, h, mi, s))
        if not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(max(y, 1), mo)[1] and h < 24 and mi < 60 and s < 60 and y >= 1):
            return None
        when = dt.datetime(y, mo, d, h, mi, s, int((frac or "0").ljust(6, "0")))
    conv = None
    if c != "":
        if not (c.isascii() and INT.match(c)) or int(c) not in (0, 1):
            return None
        conv = int(c)
    return (user, when, g if g != "" else None, p if p != "" else None, conv)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_load_visit_lines_matches_plain_python_parser(spark, tables_root, scale):
    lines = read_table(spark, os.path.join(tables_root, scale), "visit_lines")
    good, bad = load_visit_lines(lines, tempfile.mkdtemp(prefix="lines-", dir="/tmp"))
    expected_good, expected_bad = {}, set()
    for r in lines.toPandas().itertuples(index=False):
        parsed = parse_line(r.line_no, r.line)
        if parsed == "header":
            continue
        if parsed is None:
            expected_bad.add((r.file_name, r.line_no))
        else:
            expected_good[(r.file_name, r.line_no)] = parsed
    got_good = {
        (r.file_name, r.line_no): (r.user_id, r.timestamp, r.group_name, r.landing_page, r.converted)
        for r in good.collect()
    }
    got_bad = {(r.file_name, r.line_no) for r in bad.collect()}
    assert got_bad == expected_bad
    assert got_good.keys() == expected_good.keys()
    for k, v in expected_good.items():
        assert got_good[k] == v, k


def test_conform_visits_splits_on_outcome(spark, tables_root):
    folder = os.path.join(tables_root, "odd")
    visits = read_table(spark, folder, "visits")
    conformed, rejects = conform_visits(visits, tempfile.mkdtemp(prefix="conform-", dir="/tmp"))
    pdf = visits.toPandas()
    ok = pdf["converted"].isna() | pdf["converted"].isin([0, 1])
    assert conformed.count() == int(ok.sum())
    assert rejects.count() == int((~ok).sum())
    assert conformed.exceptAll(visits).count() == 0
    assert visits.exceptAll(conformed.unionByName(rejects)).count() == 0
    assert set(pd.Series([r.converted for r in rejects.collect()]).unique()) <= {2, -1}


def test_csv_round_trip_is_lossless(spark, tables_root):
    from splitscope.sources.csv import read_visits_csv, write_visits_csv

    visits = read_table(spark, os.path.join(tables_root, "odd"), "visits")
    five = visits.select("user_id", "timestamp", "group_name", "landing_page", "converted")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "visits")
    write_visits_csv(visits, path)
    back = read_visits_csv(spark, path)
    assert back.count() == five.count()
    assert back.exceptAll(five).count() == 0 and five.exceptAll(back).count() == 0


def test_conform_with_column_map_and_label_normalization(spark):
    import datetime as dt

    # made-up rows with source-specific column names and label variants
    src = spark.createDataFrame(
        [(1, 9, 5, dt.datetime(2024, 1, 1, 9), "Control ", "old_page", 1, dt.datetime(2024, 1, 1, 9, 1))],
        "vid bigint, exp bigint, uid bigint, ts timestamp_ntz, arm string, page string, conv int, recv timestamp_ntz",
    )
    mapping = {"visit_id": "vid", "experiment_id": "exp", "user_id": "uid", "timestamp": "ts", "group_name": "arm",
               "landing_page": "page", "converted": "conv", "received_at": "recv"}
    conformed, rejects = conform_visits(src, tempfile.mkdtemp(prefix="conform-", dir="/tmp"), mapping, normalize_labels=True)
    row = conformed.first()
    assert (row.user_id, row.group_name) == (5, "control") and rejects.count() == 0
