"""A stored cohort kept current as visit batches arrive.

The store is an append-only change log under one folder:

``changes/batch_id=<b>/attempt=<a>/``
    cohort rows that batch ``b`` improved: users seen for the first time and
    users whose new visit ranks before their stored one.
``deltas/batch_id=<b>/attempt=<a>/``
    the signed change in users and conversions per (experiment, day, arm)
    that those improvements cause (a replaced row is retracted from its old
    cell and added to its new one).
``snapshots/snapshot_id=<s>/``
    written by :meth:`IncrementalCohort.compact`: the cohort over all batches
    so far (``changes``, in a folder per range of user ids), their summed deltas
    (``deltas``), and one row that lists those batches and ranges (``about``).
``compactions/<s>``
    a marker per complete snapshot.
``batches/<s>/<b>-<a>``
    a marker per complete batch, in a folder named after the latest snapshot
    at that time (``start`` before the first).

The current cohort is the minimum of the ranking struct per user over all
change rows.  ``min`` is idempotent and order-free, so the result equals the
batch cohort over everything received, whatever the batch sizes or order.
Each attempt at a batch writes into its own new folders, computes against
the committed rows of the other batches only, and is recorded last; readers
see only committed attempts.  A rerun after a stop therefore neither loses
nor duplicates anything, and nothing is ever deleted or overwritten.

Per batch the work is one aggregation over its visits and the stored rows of its
users.  A bitmap of the batch's users, broadcast to the scan of the stored rows,
leaves out nearly all others before the shuffle, so a merge moves data in
proportion to the batch and not to the cohort.  The batch is read twice, once
for the bitmap; cache it if it is costly to compute.  A stored row wins ties, so
a redelivered batch changes nothing.

Compaction bounds what each merge reads: the folders of the latest snapshot
whose range of user ids the batch touches, and the changes since.  Ranges hold
about equally many rows, however ids are distributed.  Because the fold is
``min`` and the deltas are sums, a snapshot plus the later batches gives the
same result as all change rows.  A merge lists the markers of the last two
snapshots only: a batch may finish while the next snapshot is written.  Batches
are applied one at a time; a compaction may run beside them.  Older files stay
in place, they are just no longer read.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope.functions.calendar import visit_date
from splitscope.functions.stats import pct
from splitscope.operators.cohort import COHORT_COLUMNS
from splitscope.operators.trends import daily_trend_from_counts
from splitscope.operators.validity import valid_visits
from splitscope.sources.tables import VISITS_SCHEMA
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec
from splitscope.storage import mark, marked, publish

BITS_PER_VISIT = 16
"""Of the stored rows of other users, one in 16 or fewer passes a batch's bitmap."""
MOST_BITS = 1 << 29
"""64 MB; the bitmap of a batch of more than 34 million visits lets more of the other rows pass."""

_TYPES = {f.name: f.dataType for f in VISITS_SCHEMA.fields}
ABOUT_SCHEMA = "batches array<struct<first: bigint, last: bigint>>, bounds array<double>"


@dataclass(frozen=True)
class StoreState:
    """What is complete: the latest snapshot with its batches and user ranges, and the batches since."""

    snapshot: str | None
    batches: list[tuple[int, int]]
    """First and last id of each run of consecutive batches in the snapshot."""
    bounds: list[float]
    """User ids that divide the snapshot's ranges."""
    recent: dict[int, str]
    """The attempt that counts for each later batch."""

    def holds(self, batch_id: int) -> bool:
        return batch_id in self.recent or any(first <= batch_id <= last for first, last in self.batches)


def runs_of_batches(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join runs of batch ids that touch or overlap."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(last, joined[-1][1]))
        else:
            joined.append((first, last))
    return joined


class IncrementalCohort:
    """Clean cohort and daily counts maintained batch by batch under ``root``.

    A snapshot keeps about ``rows_per_range`` cohort rows in each range of user ids.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: ExperimentSpec = DEFAULT_SPEC, rows_per_range: int = 2_000_000
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.rows_per_range = rows_per_range
        s = spec
        self._rank_fields = list(s.rank_columns)
        self._row_schema = T.StructType(
            [T.StructField(c, _TYPES[c]) for c in COHORT_COLUMNS]
        )
        self._delta_schema = T.StructType(
            [
                T.StructField(s.experiment, T.LongType()),
                T.StructField("test_date", T.DateType()),
                T.StructField(s.arm, T.StringType()),
                T.StructField("d_users", T.LongType()),
                T.StructField("d_conv_sum", T.LongType()),
                T.StructField("d_conv_known", T.LongType()),
            ]
        )

    # --- paths and log ------------------------------------------------------

    @property
    def _changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def _deltas(self) -> str:
        return f"{self.root}/deltas"

    def _snapshot_dir(self, snapshot_id: str) -> str:
        return f"{self.root}/snapshots/snapshot_id={snapshot_id}"

    def _logs(self) -> list[str]:
        """Names of the folders of batch markers, oldest first."""
        return ["start", *marked(self.spark, f"{self.root}/compactions")]

    def state(self) -> StoreState:
        """The complete batches, from the latest snapshot and the markers written since the one before it."""
        logs = self._logs()
        snapshot, batches, bounds = None, [], []
        if len(logs) > 1:
            snapshot = logs[-1]
            about = self.spark.read.schema(ABOUT_SCHEMA).parquet(f"{self._snapshot_dir(snapshot)}/about").first()
            batches, bounds = [(r.first, r.last) for r in about.batches], about.bounds
        folded = StoreState(snapshot, batches, bounds, {})
        recent: dict[int, str] = {}
        for marker in (m for log in logs[-2:] for m in marked(self.spark, f"{self.root}/batches/{log}")):
            batch_id, attempt = marker.rsplit("-", 1)
            if not folded.holds(int(batch_id)):
                recent.setdefault(int(batch_id), attempt)
        return StoreState(snapshot, batches, bounds, recent)

    def applied_batches(self) -> set[int]:
        """Ids of batches whose outputs are complete."""
        state = self.state()
        return set(state.recent).union(*[range(first, last + 1) for first, last in state.batches])

    def _stored_deltas(self, state: StoreState) -> DataFrame:
        folders = [f"{self._deltas}/batch_id={b}/attempt={a}" for b, a in state.recent.items()]
        if state.snapshot is not None:
            folders.append(f"{self._snapshot_dir(state.snapshot)}/deltas")
        return self._read(folders, self._delta_schema)

    def _stored_rows(self, state: StoreState, users: DataFrame | None = None) -> DataFrame:
        """Stored cohort rows; with ``users``, all of theirs and few others, from the snapshot's ranges that can hold them."""
        rows = self._read([f"{self._changes}/batch_id={b}/attempt={a}" for b, a in state.recent.items()], self._row_schema)
        if users is not None and (state.recent or state.snapshot):
            touched = self._with_range(users, state.bounds).groupBy("user_range").count().collect()  # a row per range at most
            return self._rows_of(self._with_snapshot(rows, state, [r.user_range for r in touched]), users, sum(r["count"] for r in touched))
        return self._with_snapshot(rows, state)

    def _with_snapshot(self, rows: DataFrame, state: StoreState, ranges: list[int] | None = None) -> DataFrame:
        """Add the latest snapshot's rows, or those in the given ranges of user ids."""
        if state.snapshot is None:
            return rows
        schema = T.StructType([*self._row_schema.fields, T.StructField("user_range", T.IntegerType())])
        folded = self.spark.read.schema(schema).parquet(f"{self._snapshot_dir(state.snapshot)}/changes")
        if ranges is not None and state.bounds:
            folded = folded.where(F.col("user_range").isin(ranges))
        return rows.unionByName(folded.drop("user_range"))

    def _rows_of(self, rows: DataFrame, users: DataFrame, count: int) -> DataFrame:
        """All ``rows`` of the given users and few others, found by a bitmap of the users' hashes."""
        bits = min(max(BITS_PER_VISIT * count, 1), MOST_BITS)
        place = F.pmod(F.xxhash64(*self.spec.unit_keys), F.lit(bits))
        bucket, bit = F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit")
        # dealt by bucket first, so that no task builds a bitmap of all users
        bitmaps = users.select(bucket, bit).repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
        byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_set = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
        return rows.select("*", bucket, bit).join(F.broadcast(bitmaps), "_bucket").where(is_set).select(*rows.columns)

    def _read(self, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _with_range(self, rows: DataFrame, bounds: list[float]) -> DataFrame:
        """Add the number of the ``user_range`` that each row's user is in; a missing user counts as 0."""
        if not bounds:
            return rows.withColumn("user_range", F.lit(0))
        ranges = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="_user", outputCol="_range")
        numbered = rows.withColumn("_user", F.coalesce(F.col(self.spec.user).cast("double"), F.lit(0.0)))
        return ranges.transform(numbered).withColumn("user_range", F.col("_range").cast("int")).drop("_user", "_range")

    def _range_bounds(self, rows: DataFrame) -> list[float]:
        """User ids that divide ``rows`` into about equal ranges of ``rows_per_range``."""
        ranges = rows.count() // self.rows_per_range
        if ranges < 2:
            return []
        shares = [i / ranges for i in range(1, ranges)]
        return sorted(set(rows.approxQuantile(self.spec.user, shares, 0.1 / ranges)))

    # --- the merge ----------------------------------------------------------

    def _rank_struct(self, *last: str) -> F.Column:
        return F.struct(*self._rank_fields, *last)

    def apply(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch of raw visits; returns False when it was already applied."""
        state = self.state()
        if state.holds(batch_id):
            return False
        attempt = uuid.uuid4().hex
        s = self.spec
        unit = list(s.unit_keys)
        cols = list(COHORT_COLUMNS)
        visits = valid_visits(batch, s).select(*cols)
        stored = self._stored_rows(state, visits)
        both = stored.withColumn("_new", F.lit(0)).unionByName(visits.withColumn("_new", F.lit(1)))
        merged = both.groupBy(*unit).agg(
            F.min(self._rank_struct("_new")).alias("_win"),
            F.min(F.when(F.col("_new") == 0, self._rank_struct())).alias("_old"),
        )
        improved = merged.where(F.col("_win._new") == 1)
        new_rows = improved.select(
            *unit, *[F.col(f"_win.{c}").alias(c) for c in self._rank_fields], F.col("_old")
        )
        # the improved rows are written once, with the row they replace, and
        # the deltas are derived from what was written
        staged = f"{self._changes}/batch_id={batch_id}/attempt={attempt}"
        new_rows.select(*cols, F.to_json("_old").alias("_old_json")).write.mode("errorifexists").parquet(staged)
        written = self.spark.read.parquet(staged)

        old_schema = T.StructType([T.StructField(c, _TYPES[c]) for c in self._rank_fields])
        old = F.from_json("_old_json", old_schema)
        y = F.col(s.outcome)
        plus = written.select(
            s.experiment,
            visit_date(s.ts).alias("test_date"),
            s.arm,
            F.lit(1).cast("long").alias("d_users"),
            F.coalesce(y, F.lit(0)).cast("long").alias("d_conv_sum"),
            y.isNotNull().cast("long").alias("d_conv_known"),
        )
        minus = written.where(F.col("_old_json").isNotNull()).select(
            s.experiment,
            visit_date(old[s.ts]).alias("test_date"),
            old[s.arm].alias(s.arm),
            F.lit(-1).cast("long").alias("d_users"),
            (-F.coalesce(old[s.outcome], F.lit(0))).cast("long").alias("d_conv_sum"),
            (-old[s.outcome].isNotNull().cast("long")).alias("d_conv_known"),
        )
        (
            plus.unionByName(minus)
            .groupBy(s.experiment, "test_date", s.arm)
            .agg(
                F.sum("d_users").alias("d_users"),
                F.sum("d_conv_sum").alias("d_conv_sum"),
                F.sum("d_conv_known").alias("d_conv_known"),
            )
            .write.mode("errorifexists")
            .parquet(f"{self._deltas}/batch_id={batch_id}/attempt={attempt}")
        )
        self._record(batch_id, attempt)
        return True

    def _record(self, batch_id: int, attempt: str) -> None:
        """Commit an attempt; runs only after all of its outputs are written."""
        mark(self.spark, f"{self.root}/batches/{self._logs()[-1]}", f"{batch_id}-{attempt}")

    # --- reads --------------------------------------------------------------

    def _fold(self, rows: DataFrame) -> DataFrame:
        """One row per user: the best-ranked of its stored rows."""
        unit = list(self.spec.unit_keys)
        return (
            rows.groupBy(*unit)
            .agg(F.min(self._rank_struct()).alias("_r"))
            .select(*unit, *[F.col(f"_r.{c}").alias(c) for c in self._rank_fields])
            .select(*COHORT_COLUMNS)
        )

    def _sum_deltas(self, deltas: DataFrame) -> DataFrame:
        s = self.spec
        return deltas.groupBy(s.experiment, "test_date", s.arm).agg(
            F.sum("d_users").alias("d_users"),
            F.sum("d_conv_sum").alias("d_conv_sum"),
            F.sum("d_conv_known").alias("d_conv_known"),
        )

    def _folded_by_range(self, rows: DataFrame, bounds: list[float]) -> DataFrame:
        """One row per user with its ``user_range``, in one shuffle: users are dealt by id, so a task writes few ranges."""
        return self._with_range(self._fold(rows.repartitionByRange(self.spec.user)), bounds)

    def compact(self) -> str | None:
        """Fold every complete batch into a new snapshot; returns its id (None when nothing is stored).

        A batch that completes meanwhile is left to the next snapshot.  The
        snapshot is used only once it is marked complete, so a stop part-way
        leaves the store as it was.  Without new batches the latest snapshot stays.
        """
        state = self.state()
        if not state.recent:
            return state.snapshot
        snapshot = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        base = self._snapshot_dir(snapshot)
        rows = self._stored_rows(state)
        bounds = self._range_bounds(rows)
        self._folded_by_range(rows, bounds).write.mode("errorifexists").partitionBy("user_range").parquet(f"{base}/changes")
        self._sum_deltas(self._stored_deltas(state)).write.mode("errorifexists").parquet(f"{base}/deltas")
        batches = runs_of_batches([*state.batches, *[(b, b) for b in state.recent]])
        self.spark.createDataFrame([(batches, bounds)], ABOUT_SCHEMA).write.mode("errorifexists").parquet(f"{base}/about")
        mark(self.spark, f"{self.root}/compactions", snapshot)
        return snapshot

    def cohort(self) -> DataFrame:
        """The clean cohort over every applied batch."""
        state = self.state()
        rows = self._stored_rows(state)
        return self._fold(rows) if state.recent else rows  # a snapshot has one row per user

    def daily_counts(self) -> DataFrame:
        """Cohort users and conversions per (experiment, day, arm), summed from the deltas."""
        s = self.spec
        deltas = self._stored_deltas(self.state())
        return (
            deltas.groupBy(s.experiment, "test_date", s.arm)
            .agg(
                F.sum("d_users").alias("daily_users"),
                F.sum("d_conv_sum").alias("_conv"),
                F.sum("d_conv_known").alias("_known"),
            )
            .where(F.col("daily_users") > 0)
            .select(
                s.experiment,
                "test_date",
                s.arm,
                F.col("daily_users").cast("bigint").alias("daily_users"),
                F.when(F.col("_known") > 0, F.col("_conv")).cast("bigint").alias("daily_conversions"),
            )
        )

    def arm_metrics(self) -> DataFrame:
        """Per-arm cohort size and conversions, summed from the deltas."""
        s = self.spec
        deltas = self._stored_deltas(self.state())
        return (
            deltas.groupBy(s.experiment, s.arm)
            .agg(
                F.sum("d_users").alias("users"),
                F.sum("d_conv_sum").alias("_conv"),
                F.sum("d_conv_known").alias("_known"),
            )
            .where(F.col("users") > 0)
            .select(
                s.experiment,
                s.arm,
                F.col("users").cast("bigint").alias("users"),
                F.when(F.col("_known") > 0, F.col("_conv")).cast("bigint").alias("conversions"),
            )
            .withColumn("conversion_pct", pct("conversions", "users"))
        )

    def publish_daily_trend(self, path: str) -> DataFrame:
        """Publish a new version of the stored daily trend table from the current daily counts.

        The counts are a days × arms table, so recomputing every running
        rate and day-over-day change (including those of later days that a
        late visit altered) is cheap; days and arms that lost their last user
        simply no longer appear.
        """
        return publish(daily_trend_from_counts(self.daily_counts(), self.spec), path)
