"""Whitening of embeddings: project them on their leading principal components, each scaled to variance one.

Spark sums the centred covariance over all distinct vectors. Its size depends only on the
dimension, so one process finds the leading eigenvectors: Householder reflections bring the matrix
to three diagonals, bisection on Sturm counts gives the eigenvalues, and inverse iteration the
vectors, kept orthogonal within clusters of close eigenvalues. The components then go to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from relcat.llm.tables import cut
from relcat.llm.whole_vectors import dot, whole_vectors

SCALE = 256
CLUSTER = 1e-3  # eigenvalues closer than this share of the largest are treated together
LEAST_SHARE = 1e-13  # components with a smaller share of the variance are rounding errors
ROWS = 4096  # vectors worked on at a time


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``matrix = q @ t @ q.T``."""
    t, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(t) - 2):
        v = t[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            t[k + 1:] -= 2 * np.outer(v, v @ t[k + 1:])
            t[:, k + 1:] -= 2 * np.outer(t[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(t).copy(), np.diag(t, -1).copy(), q


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, in falling order, by bisection.

    The number of negative pivots of ``t - x`` is the number of eigenvalues below x.
    """
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)  # eigenvalues up to the one sought, itself included
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.append(0, off**2)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, s in zip(diagonal, squares):
            pivot = d - middle - s / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        enough = below >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, in falling order, and their unit vectors as columns.

    The largest entry of each vector (the first of equal ones) is positive.
    """
    diagonal, off, q = tridiagonal(matrix)
    values = leading_values(diagonal, off, count)
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = np.abs(t).sum(axis=1).max()
    vectors = np.zeros((len(t), count))
    start = np.random.default_rng(5).standard_normal((len(t), count))
    for k in range(count):
        near = np.flatnonzero(values[:k] - values[k] < CLUSTER * size)
        shift = t - (values[k] + size * np.finfo(float).eps * (1 + len(near))) * np.eye(len(t))
        v = start[:, k]
        for _ in range(5):
            v = np.linalg.solve(shift, v)
            for _ in range(2):  # once more takes away what rounding left
                v = v - vectors[:, near] @ (vectors[:, near].T @ v)
                v = v / np.linalg.norm(v)
        vectors[:, k] = v
    vectors = q @ vectors
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(rows: DataFrame, fn: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of ``fn`` (a matrix of ``width`` columns) over blocks of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                total = total + fn(_matrix(batch.column("x").slice(at, ROWS)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    sums = rows.select("x").mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part")).collect()
    out = np.zeros(width * width)
    for place, value in sums:
        out[place] = value
    return out.reshape(width, width)


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's place along the leading principal components, in standard deviations.

    Entries are multiplied by 256 and rounded down to whole numbers x. Mean and covariance count each
    distinct x once, so copies don't weigh more. Returns one row per vector and component: the id
    column, ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared
    length of n * x minus the sum of all distinct x; null if it needs more than 64 bits), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error`` (the largest entry by which the
    measured covariance of the whitened distinct vectors differs from the identity).

    - Vectors that are null or hold null or non-finite entries are left out; shorter ones are filled up with zeros.
    - Components without variance are left out: equal vectors, a single one or an empty table give no rows.
    - Repeated ids give repeated rows. Other columns aren't read.

    The covariance has one entry per pair of dimensions; it alone goes through the Spark driver.
    """
    rows = cut(whole_vectors(vectors, SCALE, id_col, vector_col), "whole-vectors")
    fit = cut(rows.select("x").distinct(), "distinct-vectors")
    totals = (fit.select(F.posexplode("x").alias("place", "c")).groupBy("place")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("c").cast("decimal(38, 0)")).alias("s")).orderBy("place").collect())
    n, sums, width = (totals[0].n if totals else 0), [int(t.s) for t in totals], len(totals)
    mean = np.array([s / n for s in sums])
    covariance = _summed(fit, lambda x: (x - mean).T @ (x - mean), width) / max(n, 1)
    trace = float(np.trace(covariance))
    values, axes = leading_eigenvectors(covariance, min(components, width)) if trace > 0 else (np.zeros(0), np.zeros((width, 0)))
    real = values > LEAST_SHARE * trace
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)
    measured = _summed(fit, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), len(values)) / max(n, 1)
    error = float(np.abs(measured - np.eye(len(values))).max(initial=0))
    shares = (values / trace).tolist() if trace > 0 else []
    squares = sum(s * s for s in sums)
    total = np.array(sums, np.int64 if all(abs(s) < 2**63 for s in sums) else object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x = _matrix(part.column("x"))
                small = len(x) == 0 or float(np.abs(x.astype(np.float64)).max()) < 2**20
                own = (x * x).sum(axis=1) if small else (x.astype(object)**2).sum(axis=1)
                deviation = [n * n * a - 2 * n * b + squares for a, b in zip(own.tolist(), dot(x, total).tolist())]
                whitened = (x - mean) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([d if d < 2**63 else None for d in deviation], pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))],
                    ["id", "deviation", "whitened"])

    places = rows.mapInArrow(project, "id long, deviation long, whitened array<double>") if shares else (
        rows.select("id", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened")))
    explained = F.element_at(F.array(*map(F.lit, shares or [0.0])), F.col("component"))
    return (places.select(F.col("id").alias(id_col), "deviation", F.posexplode("whitened").alias("component", "whitened"))
            .withColumn("component", F.col("component") + 1)
            .select(id_col, "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained.alias("explained"), F.lit(error).alias("identity_error")))
