"""Versioned tables: readers see only the newest committed version."""

from __future__ import annotations

import os
import uuid

import pytest

from splitscope.storage import latest_version_path, publish, read_latest, storage_root


def test_newest_committed_version_wins_and_unfinished_writes_stay_hidden(spark):
    table = f"{storage_root(spark)}/test-storage/{uuid.uuid4().hex}"
    with pytest.raises(FileNotFoundError):
        latest_version_path(spark, table)
    publish(spark.range(3), table)
    second = publish(spark.range(5), table)
    assert second.count() == 5
    # a version written but never committed (a stopped job) is not read
    spark.range(7).write.parquet(f"{table}/version=9999999999999-stopped")
    assert read_latest(spark, table).count() == 5
    # the marker folder holds one entry per committed version, whatever side files the file system adds
    markers = [n for n in os.listdir(f"{table}/committed") if not n.startswith(".")]
    assert len(markers) == 2
