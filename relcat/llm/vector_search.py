"""Exact search for the vectors with the highest inner product, over an index of pivot distances.

With one more dimension that fills every vector up to the same length, the highest inner product is
the shortest distance. Each vector is filed under its nearest pivot and its distance to it, in
rings. A query at distance d of a pivot has no vector of the ring [low, high] closer than d - high
or low - d (triangle inequality). So each query looks into its rings from the most promising one on,
a few in the first round and more in each further one, and stops when no other ring can hold a vector
that is as good as the last of its best.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from relcat.llm.tables import cut, map_tasks
from relcat.llm.whole_vectors import dot, whole_vectors

SCALE = 256
BLOCK = 8192  # most vectors, and most queries, that meet in one task
RING = 4096  # vectors a ring should hold
MOST_PIVOTS = 256
MOST_RINGS = 64  # of one pivot
SLACK = 1e-9  # share of the squared lengths that rounding may take from a bound
FIRST_RINGS = 2
MORE_RINGS = 8  # factor from round to round
LONGS = (-(2**63), 2**63 - 1)


class Index(NamedTuple):
    """What every task needs to know of the index; its size is bounded by the numbers of pivots and rings."""

    pivots: np.ndarray  # with the added dimension
    longest: float  # squared length of the longest vector
    ring: np.ndarray  # numbers of the rings
    pivot: np.ndarray  # of each ring
    low: np.ndarray  # its least and largest distance
    high: np.ndarray

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """For each query, the highest inner product that each ring may hold."""
        queries = queries.astype(np.float64)
        length = (queries**2).sum(axis=1)
        to = distances(np.hstack([queries, np.zeros((len(queries), 1))]), self.pivots)[:, self.pivot]
        gap = np.maximum(0, np.maximum(to - self.high, self.low - to))
        whole = length[:, None] + self.longest
        return (whole * (1 + SLACK) - gap**2 * (1 - SLACK)) / 2 + 1


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def filled(x: np.ndarray, longest: float) -> np.ndarray:
    """Add the dimension that brings every row to the squared length ``longest``."""
    x = x.astype(np.float64)
    return np.hstack([x, np.sqrt(np.maximum(0, longest - (x**2).sum(axis=1)))[:, None]])


def _filed(pivots: np.ndarray, longest: float):
    """Nearest pivot of each vector and the distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                to = distances(filled(_matrix(part.column("x")), longest), pivots)
                nearest = to.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("x"), pa.array(nearest.astype(np.int32)),
                                                  pa.array(to[np.arange(len(to)), nearest])], ["id", "x", "pivot", "distance"])
    return run


def _next_rings(index: Index, done: int, upto: int):
    """The rings that each query looks into next, unless the bound rules them out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK // 8):
                part = batch.slice(at, BLOCK // 8)
                best = index.best_scores(_matrix(part.column("x")))
                order = np.argsort(-best, axis=1, kind="stable")[:, done:upto]
                least = part.column("least").to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
                open_ = ~(np.take_along_axis(best, order, axis=1) < least[:, None])
                row, place = np.nonzero(open_)
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays([part.column("id").take(rows), part.column("x").take(rows),
                                                  pa.array(index.ring[order[row, place]].astype(np.int32))], ["id", "x", "ring"])
    return run


def _best(k: int):
    """The best ``k`` vectors of the task for each of its queries, ties to the smaller id."""
    def run(table: pa.Table) -> pa.RecordBatch | None:
        is_query = table["is_query"].to_numpy()
        table_rows = table.filter(pa.array(~is_query)).sort_by("id")
        queries = table.filter(pa.array(is_query))
        if not len(table_rows) or not len(queries):
            return None
        x, ids = _matrix(table_rows["x"]).T, table_rows["id"].to_numpy()
        q, asking = _matrix(queries["x"]), queries["id"].to_numpy()
        found = []
        for at in range(0, len(q), 256):
            scores = dot(q[at:at + 256], x)
            if scores.dtype == object:
                scores = np.clip(scores, *LONGS).astype(np.int64)
            own = asking[at:at + 256, None] == ids
            last = max(0, scores.shape[1] - k - int(own.sum(axis=1).max()))
            row, place = np.nonzero((scores >= np.partition(scores, last, axis=1)[:, last:last + 1]) & ~own)
            order = np.lexsort([place, ~scores[row, place], row])  # ~ turns the order of longs without overflow
            row, place = row[order], place[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, place = row[rank < k], place[rank < k]
            found.append((asking[at + row], ids[place], scores[row, place]))
        query, vector, score = (np.concatenate(c) for c in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(vector), pa.array(score)], ["query", "vector", "score"])
    return run


def _part(key: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(3)), parts).cast("int")


def build_index(rows: DataFrame) -> tuple[Index, DataFrame]:
    """The index of ``rows`` (id, x), and the rows with their ``ring``."""
    n, longest = rows.agg(F.count(F.lit(1)), F.max(F.aggregate("x", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double")))).first()
    longest = float(longest or 0) * (1 + SLACK)
    count = min(MOST_PIVOTS, max(1, round((n / RING)**0.5)))
    some = rows.select("x", F.xxhash64("x").alias("h")).distinct().orderBy("h", "x").limit(count).collect()
    pivots = filled(np.array([r.x for r in some], np.int64).reshape(len(some), -1 if some else 0), longest)
    filed = cut(rows.mapInArrow(_filed(pivots, longest), "id long, x array<long>, pivot int, distance double"), "pivot-distances")

    rings = min(MOST_RINGS, max(1, round(n / RING / count)))
    edges = filed.groupBy("pivot").agg(F.percentile_approx("distance", [i / rings for i in range(1, rings + 1)]).alias("edges"))
    place = F.least(F.size(F.filter("edges", lambda e: e < F.col("distance"))), F.lit(rings - 1))
    filed = cut(filed.join(F.broadcast(edges), "pivot").select("id", "x", "pivot", "distance", (F.col("pivot") * MOST_RINGS + place).alias("ring")), "rings")
    bounds = filed.groupBy("ring", "pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high")).orderBy("ring").toPandas()
    index = Index(pivots, longest, *(bounds[name].to_numpy() for name in ("ring", "pivot", "low", "high")))
    return index, filed.select("id", "x", "ring")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each vector where ``is_query`` holds, the ``k`` others with the highest inner product.

    Entries are multiplied by 256 and rounded down to whole numbers, so scores are exact. Returns
    ``query_id``, ``rank`` (from 1), the id column and ``score``, the best first and ties to the smaller id. With fewer
    than ``k`` others, all are returned.

    - Vectors that are null or hold null or non-finite entries neither search nor are found; shorter
      ones are filled up with zeros.
    - Scores beyond 64 bits count as the largest or smallest long.
    - Ids should be unique. Rows that share one never find each other, and share one list of results.
    - Rows with a null id are left out. An empty table gives an empty result.
    """
    rows = cut(whole_vectors(vectors.where(F.col(id_col).isNotNull()), SCALE, id_col, vector_col, asks=is_query), "whole-vectors")
    index, filed = build_index(rows)
    sizes = cut(filed.groupBy("ring").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")), "ring-sizes")  # one row a ring
    queries = rows.where("asks").drop("asks")
    results, done, upto = None, 0, FIRST_RINGS
    while True:
        last = results and results.groupBy("query").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("least"))
        asking = (queries.join(last, F.col("id") == F.col("query"), "left").drop("query") if last is not None
                  else queries.withColumn("least", F.lit(None).cast("long")))
        visits = cut(asking.mapInArrow(_next_rings(index, done, upto), "id long, x array<long>, ring int"), "ring-visits")
        if results is not None and visits.isEmpty():
            break
        asked = cut(visits.groupBy("ring").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("groups"))
                    .join(F.broadcast(sizes), "ring"), "asked-rings")
        # Every part of a ring meets every group of the queries that look into it.
        inside = (filed.join(F.broadcast(asked), "ring")
                  .select("id", "x", F.lit(False).alias("is_query"), "ring", _part("id", F.col("parts")).alias("part"),
                          F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")))
        outside = (visits.join(F.broadcast(asked), "ring")
                   .select("id", "x", F.lit(True).alias("is_query"), "ring", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           _part("id", F.col("groups")).alias("group")))
        met = inside.unionByName(outside).select("id", "x", "is_query", F.xxhash64("ring", "part", "group").alias("task"))
        found = map_tasks(met, "query long, vector long, score long", _best(k)).distinct()
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vector")
        results = cut((found if results is None else results.drop("rank").unionByName(found))
                      .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-so-far")
        done, upto = upto, upto * MORE_RINGS
    return results.select(F.col("query").alias("query_id"), "rank", F.col("vector").alias(id_col), "score")
