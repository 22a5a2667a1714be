"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.storage import storage_root

ASCII_SPACES = "[ \\t-\\r]+"
"""Runs of the six ASCII white-space characters, which separate words."""

MAX_BROADCAST_IDS = 4_000_000


def stored(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage, divided by the columns ``folders``, and read it back.

    Later steps start from the files: nothing upstream is computed twice, a
    lost executor costs no recomputation, and Spark knows the table's size
    when it chooses between a broadcast and a shuffle join.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    (df.write.partitionBy(*folders) if folders else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_by_id(docs: DataFrame, ids: DataFrame, how: str, max_broadcast: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is (``left_semi``) or isn't (``left_anti``) in ``ids``.

    ``ids`` is a stored table with that one column.  Up to ``max_broadcast`` ids, at
    most 64 MB, go to every executor, which spares a shuffle of all texts to pick a
    few; more than that are joined by a shuffle.
    """
    small = ids.limit(max_broadcast + 1).count() <= max_broadcast
    return docs.join(F.broadcast(ids) if small else ids.hint("merge"), "doc_id", how)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_words(text: Column) -> Column:
    """Words of a text between ASCII white space; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ASCII_SPACES), "")


def portions(texts: pd.Series, max_chars: int = 500_000) -> Iterator[list[str]]:
    """Split a batch of texts into runs of about ``max_chars`` characters; a missing text is empty.

    Work per portion, not per Arrow batch, bounds a task's memory when texts are long.
    """
    run, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > max_chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run
