"""Structured Streaming jobs over the visit stream.

The stream is any file source of visit rows (for example Parquet files
landing per arrival hour).  Visits can be arbitrarily late, so no watermark
is set and nothing is dropped for lateness.

* :func:`run_cohort_stream` feeds each micro-batch to an
  :class:`~splitscope.streaming.incremental.IncrementalCohort`.  The cohort,
  per-arm metrics and daily counts live in that store; Spark's checkpoint
  tracks which files were consumed.  A replayed micro-batch keeps its batch
  id and the store skips or rewrites it, so a restart neither loses nor
  double-counts visits.
* :func:`run_cell_count_stream` is a stateful streaming aggregation of the
  raw arm × page cells; every micro-batch publishes the (small) complete
  result table as a new version (read it with ``storage.read_latest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from splitscope.functions.stats import pct
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec
from splitscope.storage import publish
from splitscope.streaming.incremental import IncrementalCohort


def visit_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int) -> DataFrame:
    """Read visit files as they land, a bounded number of files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def run_cohort_stream(
    stream: DataFrame,
    store: IncrementalCohort,
    checkpoint_dir: str,
    available_now: bool = True,
    compact_every: int | None = 8,
):
    """Maintain the stored cohort from a visit stream; returns the started query.

    Every ``compact_every`` micro-batches the store folds its change rows
    into a snapshot, so a merge reads about one cohort plus recent changes.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if store.apply(batch, batch_id) and compact_every and (batch_id + 1) % compact_every == 0:
            store.compact()

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def cell_counts(stream: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Streaming aggregate of raw rows per (experiment, arm, page) cell."""
    keys = list(spec.partition_keys) + [spec.arm, spec.page]
    return stream.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum(spec.outcome).cast("bigint").alias("total_conversions"),
    )


def run_cell_count_stream(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    spec: ExperimentSpec = DEFAULT_SPEC,
    available_now: bool = True,
):
    """Keep the balance audit current: each micro-batch publishes the complete cell table as a new version."""

    def publish_cells(batch: DataFrame, batch_id: int) -> None:
        publish(batch.withColumn("conversion_rate_pct", pct("total_conversions", "total_users")), table_dir)

    writer = (
        cell_counts(stream, spec)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_cells)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
