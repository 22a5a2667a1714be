"""Typed access to the experiment tables stored as Parquet.

Each table lives in ``<folder>/<name>.parquet``.  Reads pass an explicit
schema, so a file with a drifted type fails at the scan instead of silently
changing the meaning of a column, and Parquet column pruning and filter
pushdown apply to every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("converted", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

VISIT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

EXPERIMENTS_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("owner_team", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("treatment_share", T.DoubleType()),
        T.StructField("control_label", T.StringType()),
        T.StructField("treatment_label", T.StringType()),
        T.StructField("control_page", T.StringType()),
        T.StructField("treatment_page", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

VISITORS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_ts", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
    ]
)

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("visit_id", T.LongType()),
        T.StructField("purchased_at", T.TimestampNTZType()),
        T.StructField("amount_cents", T.LongType()),
    ]
)

ARM_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("control_users", T.LongType()),
        T.StructField("control_conversions", T.LongType()),
        T.StructField("treatment_users", T.LongType()),
        T.StructField("treatment_conversions", T.LongType()),
    ]
)

SCHEMAS = {
    "visits": VISITS_SCHEMA,
    "visit_lines": VISIT_LINES_SCHEMA,
    "experiments": EXPERIMENTS_SCHEMA,
    "visitors": VISITORS_SCHEMA,
    "arm_counts": ARM_COUNTS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visits")
