"""Bulk load of exported CSV text into typed visits.

Exported files arrive as text lines (``file_name``, ``line_no``, ``line``).
Fields bind by position, not by header name.  Parsing is done with built-in
string and date functions only (no Python in the hot path); every line ends
up either as a typed visit or in quarantine with its raw text, written by a
single job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.storage import publish

HEADER = "user_id,timestamp,group_name,landing_page,converted"

_INT_RE = r"^[+-]?[0-9]+\z"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

TYPED_COLUMNS = ("file_name", "line_no", "user_id", "timestamp", "group_name", "landing_page", "converted")


def _nullable(field: Column) -> Column:
    return F.when(field != F.lit(""), field)


def _parse_long(field: Column) -> Column:
    return F.when(field.rlike(_INT_RE), field.try_cast("bigint"))


def _parse_timestamp(field: Column) -> Column:
    return F.when(field.rlike(_TS_RE), field.try_cast("timestamp_ntz"))


def parse_visit_lines(lines: DataFrame) -> DataFrame:
    """Classify each line as header, good or bad and type the five fields of good ones.

    Adds ``status`` ('header', 'good' or 'bad').  A line is good when, after
    dropping one trailing CR, it has exactly five comma-separated fields and
    each non-empty field parses: a base-10 signed 64-bit user id, a
    ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` timestamp naming a real calendar time,
    and an outcome of 0 or 1.  Empty fields are NULL; labels stay verbatim.
    """
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    is_header = (F.col("line_no") == 1) & (F.regexp_replace(body, "^\ufeff", "") == F.lit(HEADER))
    df = lines.select("file_name", "line_no", "line", body.alias("_body"), is_header.alias("_header"))
    df = df.withColumn("_fields", F.split("_body", ",", -1))
    for i in range(5):
        df = df.withColumn(f"_f{i}", F.get(F.col("_fields"), i))
    f = [F.col(f"_f{i}") for i in range(5)]
    conv_num = F.when(f[4].rlike(_INT_RE), f[4].try_cast("int"))
    typed = df.select(
        "file_name",
        "line_no",
        "line",
        "_header",
        (F.size("_fields") == 5).alias("_five"),
        f[0].alias("_f0"),
        f[1].alias("_f1"),
        f[4].alias("_f4"),
        _parse_long(f[0]).alias("user_id"),
        _parse_timestamp(f[1]).alias("timestamp"),
        _nullable(f[2]).alias("group_name"),
        _nullable(f[3]).alias("landing_page"),
        F.when(conv_num.isin(0, 1), conv_num).alias("converted"),
    )
    ok = (
        F.col("_five")
        & ((F.col("_f0") == "") | F.col("user_id").isNotNull())
        & ((F.col("_f1") == "") | F.col("timestamp").isNotNull())
        & ((F.col("_f4") == "") | F.col("converted").isNotNull())
    )
    status = F.when(F.col("_header"), F.lit("header")).when(F.coalesce(ok, F.lit(False)), F.lit("good")).otherwise(
        F.lit("bad")
    )
    return typed.select(*TYPED_COLUMNS, "line", status.alias("status"))


def load_visit_lines(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse lines and write typed visits and the quarantine in one pass.

    Output is one Parquet table under ``output_dir`` partitioned by
    ``status``; a rerun adds a new version.  Returns scans of the typed visits
    (``file_name``, ``line_no`` and the five fields) and of the quarantine
    (``file_name``, ``line_no``, ``line``).
    """
    parsed = parse_visit_lines(lines).where(F.col("status") != "header")
    parsed = parsed.withColumn("line", F.when(F.col("status") == "bad", F.col("line")))
    stored = publish(parsed, output_dir, ["status"])
    good = stored.where(F.col("status") == "good").select(*TYPED_COLUMNS)
    bad = stored.where(F.col("status") == "bad").select("file_name", "line_no", "line")
    return good, bad
