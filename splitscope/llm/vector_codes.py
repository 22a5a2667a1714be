"""Compression of embedding vectors to short codes by product quantisation.

Vectors are cut into equal parts; each part is replaced by the number of the
nearest entry of its position's codebook.  Parts of one position are sorted,
which makes them the leaves of a trie over their components.  Its leaves are
visited in depth-first order, a run at a time, and squared distances to all
entries add up from dimension to dimension, once for all parts that begin alike.
Everything is in integers, so results don't depend on how rows are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shared import stored
from splitscope.llm.vectors import is_finite, matrix, to_integers

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
RUN_LEAVES = 4096


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, which of them each row equals, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    fresh = np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)]
    which = np.empty(len(parts), dtype=np.int64)
    which[order] = np.cumsum(fresh) - 1
    return ordered[fresh], which, np.bincount(which)


def nearest_entries(leaves: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each of some sorted distinct parts, the first of equally near ones, and its squared distance."""
    nearest, errors = np.empty(len(leaves), dtype=np.int64), np.empty(len(leaves), dtype=np.int64)
    for start in range(0, len(leaves), RUN_LEAVES):
        run = leaves[start : start + RUN_LEAVES]
        begins, node = np.arange(len(run)) == 0, np.zeros(len(run), dtype=np.int64)
        distances = np.zeros((1, len(codebook)), dtype=np.int64)
        for depth in range(run.shape[1]):
            begins[1:] |= run[1:, depth] != run[:-1, depth]
            first = np.flatnonzero(begins)
            distances = distances[node[first]] + (run[first, depth, None] - codebook[:, depth]) ** 2
            node = np.cumsum(begins) - 1
        nearest[start : start + len(run)] = distances.argmin(axis=1)
        errors[start : start + len(run)] = distances.min(axis=1)
    return nearest, errors


def moved_sums(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the floored mean of the parts nearest to it, if there are any.

    Tasks add up their parts by entry; the driver gets one number for each component of the codebooks.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros_like(codebooks)
        counts = np.zeros(codebooks.shape[:2], dtype=np.int64)
        for batch in batches:
            values = matrix(batch.vector)
            for part, columns in enumerate(np.split(values, len(codebooks), axis=1) if len(values) else []):
                leaves, _, times = distinct_parts(columns)
                entry, _ = nearest_entries(leaves, codebooks[part])
                np.add.at(totals[part], entry, leaves * times[:, None])
                np.add.at(counts[part], entry, times)
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "total": list(totals[part, entry])})

    found = vectors.select("vector").mapInPandas(sums, "part int, entry int, n long, total array<long>")
    found = found.select("part", "entry", "n", F.posexplode("total").alias("place", "total"))
    moved = codebooks.copy()
    for row in found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row.part, row.entry, row.place] = row.total // row.n
    return moved


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the integer ``vector`` of the rows whose ``embedding`` is finite, stored."""
    kept = vectors.where(is_finite(F.col("embedding")))
    return stored(kept.select("vec_id", "label", to_integers(F.col("embedding"), SCALE).alias("vector")), "integer-vectors")


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for ``integer_vectors``; they start as the parts of the ``entries`` smallest ids.

    All vectors must have one length, a multiple of ``parts``.  There are fewer entries
    if there are fewer vectors.  At most 256 entries fit into a code.
    """
    first = matrix(vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toPandas().vector).astype(np.int64)
    codebooks = np.stack(np.split(first, parts, axis=1)) if len(first) else np.zeros((parts, 0, 0), dtype=np.int64)
    for _ in range(rounds if len(first) else 0):
        codebooks = moved_sums(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` with one byte per part, and ``error``, the squared distance to what the code stands for."""

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            code, error = np.empty((len(batch), len(codebooks)), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
            for part, columns in enumerate(np.split(matrix(batch.vector), len(codebooks), axis=1)):
                leaves, which, _ = distinct_parts(columns)
                entry, distance = nearest_entries(leaves, codebooks[part])
                code[:, part] = entry[which]
                error += distance[which]
            yield pd.DataFrame({"vec_id": batch.vec_id, "label": batch.label, "code": [row.tobytes() for row in code], "error": error})

    types = vectors.schema
    return vectors.mapInPandas(
        codes, f"vec_id {types['vec_id'].dataType.simpleString()}, label {types['label'].dataType.simpleString()}, code binary, error long")


def decoded_vector(code: Column, codebooks: np.ndarray, scale: int = SCALE) -> Column:
    """The vector that a code stands for, an approximation of the ``embedding`` encoded."""

    @F.pandas_udf("array<double>")
    def decode(codes: pd.Series) -> pd.Series:
        parts = np.arange(len(codebooks))
        return pd.Series([(codebooks[parts, np.frombuffer(c, dtype=np.uint8)].ravel() + 0.5) / scale for c in codes], dtype=object)

    return decode(code)


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with the ``error`` of all rows of its label, to see which kinds of vector the codebooks serve badly.

    NULL labels count as one.
    """
    sums = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
