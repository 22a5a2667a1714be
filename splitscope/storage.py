"""Where jobs keep the tables they write.

Jobs that store a table (the cohort, a readout, stream state) write under
the shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor can read what another wrote and a lost executor never takes stored
state with it.  Only a local session without that setting gets a fresh
private folder.  Stored tables are versioned (see :func:`publish`): nothing
is ever deleted or overwritten in place.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def storage_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set to a new private folder for a local session without one)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that store tables")
    root = tempfile.mkdtemp(prefix="splitscope-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs; reruns add new versions under it."""
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/splitscope/{job}/{tag}"


# --- versioned tables -------------------------------------------------------
#
# A stored table is a folder of immutable versions plus a small commit log:
#
#     <table>/version=<id>/...      one complete write each
#     <table>/committed/<id>        an empty marker per version whose write finished
#
# Writers never delete or overwrite: a rerun adds a version and commits it;
# readers see the newest committed version.  A write that stops halfway is
# never committed, so readers never see it.  The marker is created through
# the Hadoop file system API (one small file, no Spark job), which makes a
# commit cost a file create instead of a job.


def _new_version_id() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame, table_dir: str, partition_by: list[str] | None = None, max_rows_per_file: int = 0
) -> DataFrame:
    """Write ``df`` as a new committed version of ``table_dir``; return a scan of it.

    With ``max_rows_per_file``, a task that has more rows for a folder begins further files.
    """
    spark = df.sparkSession
    vid = _new_version_id()
    path = f"{table_dir.rstrip('/')}/version={vid}"
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    mark(spark, f"{table_dir.rstrip('/')}/committed", vid)
    return spark.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def mark(spark: SparkSession, log: str, name: str) -> None:
    """Add an empty marker file to the folder ``log``."""
    fs, marker = _hadoop_path(spark, f"{log}/{name}")
    fs.create(marker, False).close()


def marked(spark: SparkSession, log: str) -> list[str]:
    """Sorted names of the markers in ``log``; none if the folder doesn't exist."""
    fs, folder = _hadoop_path(spark, log)
    listed = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    # skip file-system side files such as checksums
    return sorted(n for n in listed if not n.startswith((".", "_")))


def latest_version_path(spark: SparkSession, table_dir: str) -> str:
    """Path of the newest committed version of a table (version ids sort by creation time)."""
    names = marked(spark, f"{table_dir.rstrip('/')}/committed")
    if not names:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return f"{table_dir.rstrip('/')}/version={names[-1]}"


def read_latest(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """Scan the newest committed version of a table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(latest_version_path(spark, table_dir))
