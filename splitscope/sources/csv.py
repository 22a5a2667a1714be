"""Comma-separated visit files: header line, fields bound by position.

``read_visits_csv`` applies the declared five-column schema by position (the
header's names are not used), so a file whose header is misspelt or
translated still loads, while a file with the wrong number or type of fields
fails (``FAILFAST``) or yields NULLs (``PERMISSIVE``).  Labels are read and
written verbatim: leading and trailing spaces are part of a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("converted", T.IntegerType()),
    ]
)

_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def read_visits_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Load visit CSV files with the declared schema bound by position."""
    return spark.read.schema(CSV_SCHEMA).options(**_OPTIONS).option("mode", mode).csv(path)


def write_visits_csv(visits: DataFrame, path: str) -> None:
    """Write the five visit columns as CSV with a header (a new folder; existing paths are refused)."""
    (
        visits.select(*[f.name for f in CSV_SCHEMA.fields])
        .write.mode("errorifexists")
        .options(**_OPTIONS)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
