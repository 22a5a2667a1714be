"""What the operators on embedding vectors share."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector with components that are all known and finite; false for NULL and for an empty one."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def to_integers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def matrix(vectors: pd.Series) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    return np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, 0))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of integer rows of ``a`` and ``b``, exactly.

    Doubles hold every sum below 2**53, and multiply far faster than integers.
    """
    if min(a.size, b.size) and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 2**53:
        return a @ b.T
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)


def numbers_below(n: int) -> Column:
    """Repeats a row ``n`` times, numbered from 0."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
