"""Vectors with whole-number entries, so that sums and products over them are exact."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

SAFE = 2.0**53  # up to here double precision holds every whole number


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, **more: Column) -> DataFrame:
    """(id, x) and the columns of ``more``: each vector times ``scale``, rounded down, as an array of longs.

    Vectors that are null or hold null or non-finite entries are left out. Shorter vectors are
    filled up with zeros to the length of the longest. Entries beyond 64 bits count as the
    largest or smallest long.
    """
    entries = F.transform(vector_col, lambda c: c.cast("double"))
    finite = F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), entries.alias("v"), *(c.alias(name) for name, c in more.items())).where(F.col("v").isNotNull() & finite)
    whole = usable.select("id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"), *more)
    longest = whole.agg(F.max(F.size("x"))).first()[0] or 0
    return whole.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))))


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b`` of whole numbers: longs where they suffice, else Python integers."""
    def norm(m: np.ndarray, axis: int) -> float:
        return float(np.sqrt((m.astype(np.float64)**2).sum(axis=axis)).max(initial=0))

    if norm(a, -1) * norm(b, 0) < SAFE:  # no partial sum is larger
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a.astype(object) @ b.astype(object)
