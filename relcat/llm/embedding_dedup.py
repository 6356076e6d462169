"""Near-duplicate embeddings by cosine similarity.

Vectors that share a sign pattern under several random directions are compared by short codes:
the signs of the randomly rotated unit vector, with the factor that makes inner products
estimated from them unbiased. Only pairs whose upper confidence bound reaches the threshold go on.
They form candidate clusters, inside which exact cosines are computed for every pair that the
bound leaves open. Links are counted in place, never written pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from relcat.llm.components import connected_components
from relcat.llm.shingles import mix
from relcat.llm.tables import cut, forest, map_tasks, same_bucket_tasks

CODE_LENGTH = 4  # code bits for each dimension
DEVIATIONS = 5.0  # half width of the confidence interval
LEVELS = 15  # steps that the other vector of an estimate is rounded to
SLICE = 1000


_ROTATIONS: dict[int, np.ndarray] = {}


def rotation(dim: int) -> np.ndarray:
    """Orthonormal rows that carry a vector of ``dim`` places, padded, into a random direction of the code space."""
    if dim not in _ROTATIONS:
        gauss = np.random.default_rng(dim).standard_normal((CODE_LENGTH * dim, dim))
        _ROTATIONS[dim] = np.linalg.qr(gauss)[0].T
    return _ROTATIONS[dim]


def directions(dim: int, tables: int, bits: int) -> np.ndarray:
    """Random directions whose signs name a vector's bucket in each table."""
    return np.random.default_rng(dim + 1).standard_normal((dim, tables * bits))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign codes (packed), their correction factors, and the rotated vectors rounded to a few levels."""
    turned = unit @ rotation(unit.shape[1])
    correction = np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])
    top = np.abs(turned).max(axis=1, keepdims=True)
    noise = np.random.default_rng(3).random(turned.shape[1])  # rounding up or down by chance keeps the estimate unbiased
    rounded = np.floor((turned / top + 1) / 2 * LEVELS + noise).astype(np.uint8)
    return np.packbits(turned > 0, axis=1), np.stack([correction, top[:, 0]], axis=1), rounded


def upper_bounds(codes: np.ndarray, factors: np.ndarray, rounded: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Upper confidence bounds of the cosines of ``rows`` (by their codes) with ``others`` (by their rounded values)."""
    size = rounded.shape[1]
    signs = np.unpackbits(codes[rows], axis=1).astype(np.float32) * 2 - 1
    values = (rounded[others].astype(np.float32) / LEVELS * 2 - 1) * factors[others, 1:].astype(np.float32)
    c = factors[rows, :1]
    estimate = signs @ values.T / (math.sqrt(size) * c)
    spread = np.sqrt((1 - c**2) / c**2 / (size - 1)) + factors[others, 1] / LEVELS / c
    return estimate + DEVIATIONS * spread


def _describe(tables: int, bits: int):
    """Per usable vector: 128-bit key of its direction, code, factors, rounded values and one bucket a table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                by_dim: dict[int, list] = {}
                for i, v in zip(part.column("id").to_pylist(), part.column("vector")):
                    values = np.array(v.as_py() or [], np.float64)  # a null component becomes NaN
                    if len(values) and np.isfinite(values).all() and values.any():
                        by_dim.setdefault(len(values), []).append((i, values))
                for dim, rows in by_dim.items():
                    values = np.array([v for _, v in rows])
                    values /= np.abs(values).max(axis=1, keepdims=True)  # else squares may overflow
                    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
                    codes, factors, rounded = encode(unit)
                    signs = np.packbits((unit @ directions(dim, tables, bits) > 0).reshape(-1, tables, bits), axis=2)
                    keys = np.full(signs.shape[:2], dim, np.uint64)
                    for k in range(signs.shape[2]):
                        keys = keys << np.uint64(8) | signs[:, :, k]
                    keys = mix(keys ^ mix(np.arange(tables, dtype=np.uint64))).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i for i, _ in rows], pa.int64()), pa.array([u.tobytes() for u in unit], pa.binary()),
                         pa.array([c.tobytes() for c in codes], pa.binary()), pa.array([f.tobytes() for f in factors], pa.binary()),
                         pa.array([r.tobytes() for r in rounded], pa.binary()), pa.array(list(keys), pa.list_(pa.int64()))],
                        ["id", "unit", "code", "factors", "rounded", "buckets"])
    return run


def _matrix(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(table.num_rows, -1)


def _open_pairs(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that the codes can't rule out."""
    codes, factors, rounded = _matrix(table, "code", np.uint8), _matrix(table, "factors", np.float64), _matrix(table, "rounded", np.uint8)
    side = table["side"].to_numpy()
    low = side == side.min()
    rows, others = (np.flatnonzero(low), np.flatnonzero(~low)) if not low.all() else (np.arange(len(side)),) * 2
    a, b = np.nonzero(upper_bounds(codes, factors, rounded, rows, others) >= threshold)
    a, b = rows[a], others[b]
    once = (a < b) | ~low.all()
    return a[once], b[once]


def _chains(threshold: float):
    def run(table: pa.Table) -> pa.RecordBatch:
        ids = table["id"].to_numpy()
        a, b = _open_pairs(table, threshold)
        keep = forest(len(ids), a, b)
        return pa.RecordBatch.from_arrays([pa.array(ids[a[keep]]), pa.array(ids[b[keep]])], ["a", "b"])
    return run


def _links(threshold: float):
    """Exact links: how many each vector has (b null), and one chain of links per group (n null)."""
    def run(table: pa.Table) -> pa.RecordBatch:
        ids, copies, unit = table["id"].to_numpy(), table["copies"].to_numpy(), _matrix(table, "unit", np.float64)
        a, b = _open_pairs(table, threshold)
        linked = np.concatenate([np.einsum("ij,ij->i", unit[a[i:i + 50_000]], unit[b[i:i + 50_000]]) >= threshold
                                 for i in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
        a, b = a[linked], b[linked]
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = np.flatnonzero(n)
        keep = forest(len(ids), a, b)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[some], ids[a[keep]]])), pa.array([None] * len(some) + ids[b[keep]].tolist(), pa.int64()),
             pa.array(n[some].astype(np.int64).tolist() + [None] * int(keep.sum()), pa.int64())], ["a", "b", "n"])
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, miss: float = 1e-3, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine similarity is ``threshold`` or more.

    Returns one row per row of ``vectors``: the id column, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links reach, its own included) and ``kept``
    (whether that is its own id). Cosines are computed in double precision.

    - Vectors that are null, empty, zero, or have a null or non-finite component link with
      nothing; neither do vectors of different lengths.
    - Ids should be unique; rows that share one share its links. Rows with a null id are kept and link with nothing.
    - An empty table gives an empty result. Other columns aren't read.

    ``miss`` is the chance that a pair at the very threshold shares no bucket; it falls steeply
    above. The number of bits a bucket has follows the number of rows, so buckets stay small.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    bits = min(32, max(8, math.ceil(math.log2(source.count() + 1)) + 2))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(miss) / math.log(1 - agree))
    described = cut(source.where("id is not null").mapInArrow(
        _describe(tables, bits), "id long, unit binary, code binary, factors binary, rounded binary, buckets array<long>"), "vectors")

    # Equal directions collapse to the smallest id, weighted by their number.
    first = described.groupBy("unit").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    named = cut(described.select("id", "unit").join(first, "unit").select("id", "first", "copies"), "vector-copies")
    one = named.where("id = first").select("id", "copies").distinct()
    codes = described.select("id", "code", "factors", "rounded").join(one, "id")
    met = same_bucket_tasks(described.join(one, "id").select("id", "code", "factors", "rounded", "buckets"), "id")
    clusters = connected_components(map_tasks(met, "a long, b long", _chains(threshold)))
    clusters = cut(clusters.select("id", F.array("component_id").alias("buckets")), "vector-clusters")
    met = same_bucket_tasks(clusters, "id").join(codes, "id").join(described.select("id", "unit"), "id")
    links = cut(map_tasks(met, "a long, b long, n long", _links(threshold)), "vector-links")

    copies = named.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.where("b is not null").select("a", "b").unionByName(copies)).withColumnRenamed("id", "_id")
    counts = links.where("n is not null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    counts = (named.distinct().join(counts, "first", "left")
              .select(F.col("id").alias("_of"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (source.select("id").join(counts, F.col("id") == F.col("_of"), "left").join(groups, F.col("id") == F.col("_id"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))
