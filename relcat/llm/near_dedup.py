"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact checks.

Documents are compared by their sets of distinct word shingles (see ``shingles``) and linked
where the Jaccard similarity reaches a threshold. The job has three steps:

1. Each text gets a MinHash signature. Texts with equal sets collapse to one.
2. Texts that share a band of their signatures are compared batch by batch. After each batch a
   pair is dropped if, given the matches so far, the posterior probability that it reaches the
   threshold is below ``miss``. What is left joins texts into candidate clusters.
3. Within each cluster the surviving pairs are confirmed on full sets. A pair that confirmed
   links already join needs no check, since only the groups are wanted.

Only one chain of pairs per group is ever written, so a group of many thousand near copies
costs no more output than its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from relcat.llm import shingles
from relcat.llm.components import connected_components
from relcat.llm.tables import cut, discard, forest, map_tasks, maybe_in, same_bucket_tasks

HASHES = 128
BATCH = 16  # signature places compared between two looks at the posterior
SLICE = 256  # texts hashed at a time
CLUSTER_BLOCK = 256  # texts of one cluster that meet in one task, on each side

_rng = np.random.default_rng(11)
_FACTOR = _rng.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32)
_FOLD = _rng.integers(0, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signature (one row each) of non-empty shingle sets."""
    values = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(values * _FACTOR[k] + _SHIFT[k], starts)
    return out


def least_matches(threshold: float, miss: float) -> np.ndarray:
    """For each number of compared places, the fewest matches that keep a pair.

    With a uniform prior, fewer matches leave a probability below ``miss`` that the similarity is
    ``threshold`` or more. Signatures keep one byte a place, so unequal places match once in 256.
    """
    similarity = np.linspace(0, 1, 4001)[:-1]
    match = similarity + (1 - similarity) / 256
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(match) + (n - m) * np.log(1 - match)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        above = density[:, similarity >= threshold].sum(axis=1) / density.sum(axis=1)
        out.append(int(np.argmax(above >= miss)))
    return np.array(out)


def similar_pairs(sketches: np.ndarray, side: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of rows that survive every batch, most matches first.

    With two sides in ``side``, only pairs across them; else all pairs.
    """
    low = side == side.min()
    rows, others = (np.flatnonzero(low), np.flatnonzero(~low)) if not low.all() else (np.arange(len(side)),) * 2
    found = []
    step = max(1, 2_000_000 // (BATCH * len(others)))
    for at in range(0, len(rows), step):
        some = rows[at:at + step]
        matches = (sketches[some][:, None, :BATCH] == sketches[others][None, :, :BATCH]).sum(axis=2, dtype=np.int32)
        i, j = np.nonzero(matches >= least[0])
        a, b, count = some[i], others[j], matches[i, j]
        if low.all():
            once = a < b
            a, b, count = a[once], b[once], count[once]
        for k in range(1, len(least)):
            places = slice(k * BATCH, (k + 1) * BATCH)
            count = count + (sketches[a, places] == sketches[b, places]).sum(axis=1)
            alive = count >= least[k]
            a, b, count = a[alive], b[alive], count[alive]
        found.append((a, b, count))
    a, b, count = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(-count, kind="stable")
    return a[order], b[order], count[order]


def _stack(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _describe(bands: int, rows: int):
    """Per text: set size, 128-bit key of the whole set, one-byte signature, band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                sets = shingles.shingle_sets(part.column("text"))
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                sketch: list = [None] * len(sets)
                band: list = [None] * len(sets)
                if full:
                    minima = signatures([sets[i] for i in full])
                    small = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
                    folded = minima[:, :bands * rows].astype(np.uint64) * _FOLD[:bands * rows]
                    folded = shingles.mix(folded.reshape(len(full), bands, rows).sum(axis=2)
                                          + np.arange(bands, dtype=np.uint64)).view(np.int64)
                    for at_full, i in enumerate(full):
                        s = sets[i]
                        keys[i] = s.sum().tobytes() + shingles.mix(s ^ np.uint64(len(s))).sum().tobytes()
                        sketch[i] = small[at_full].tobytes()
                        band[i] = folded[at_full]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(sketch, pa.binary()), pa.array(band, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "set_key", "sketch", "bands"])
    return run


def _chains(least: np.ndarray):
    """Pairs that survive pruning, thinned to one chain per group of the bucket."""
    def run(table: pa.Table) -> pa.RecordBatch:
        ids = table["id"].to_numpy()
        a, b, _ = similar_pairs(_stack(table["sketch"], HASHES), table["side"].to_numpy(), least)
        keep = forest(len(ids), a, b)
        return pa.RecordBatch.from_arrays([pa.array(ids[a[keep]]), pa.array(ids[b[keep]])], ["a", "b"])
    return run


def _confirmed(least: np.ndarray, percent: int):
    """Pairs whose full sets reach the threshold, without those that other such pairs join already."""
    def run(table: pa.Table) -> pa.RecordBatch:
        ids = table["id"].to_numpy()
        a, b, _ = similar_pairs(_stack(table["sketch"], HASHES), table["side"].to_numpy(), least)
        sets: list[np.ndarray] = []
        for at in range(0, len(ids), SLICE):
            sets += shingles.shingle_sets(table["text"].slice(at, SLICE).combine_chunks())
        group = np.arange(len(ids))
        links = []
        full = np.array([len(s) > 0 for s in sets])
        a, b = a[full[a] & full[b]], b[full[a] & full[b]]
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        edges = np.flatnonzero(np.diff(a, prepend=-1, append=-1)) if len(a) else []
        for lo, hi in zip(edges[:-1], edges[1:]):
            x, others, take = int(a[lo]), b[lo:hi], 1
            mine = sets[x]
            while len(others := others[group[others] != group[x]]):
                now, others, take = others[:take], others[take:], take * 4
                values = np.concatenate([sets[y] for y in now])
                sizes = np.array([len(sets[y]) for y in now])
                at = np.minimum(np.searchsorted(mine, values), len(mine) - 1)
                shared = np.add.reduceat((mine[at] == values).astype(np.int64), np.cumsum(sizes) - sizes)
                for y in now[100 * shared >= percent * (len(mine) + sizes - shared)].tolist():
                    if group[y] != group[x]:
                        links.append((x, y))
                        group[group == group[y]] = group[x]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])
    return run


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 80, miss: float = 1e-6, bands: int = 25, rows: int = 5) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Returns one row per row of ``documents``: the id column, ``n_shingles``, ``component_id`` (the
    smallest id that links reach, its own included) and ``kept`` (whether that is its own id). No
    other column of ``documents`` is read, whatever its name.

    - A null, empty or blank text has no shingles and links with nothing.
    - Rows with the same id count as one document, linked wherever any of them is. Rows with a
      null id link with nothing; their component is null and they are kept.
    - An empty table gives an empty result.

    ``bands`` times ``rows`` (at most 128) sets which pairs are compared at all: at 80 % and the
    defaults, one pair in 20,000 at the very threshold isn't, and at 85 % one in two million.
    ``miss`` is the chance that pruning may take of losing a pair.
    """
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = cut(source.mapInArrow(_describe(bands, rows), "id long, n_shingles long, set_key binary, "
                                      "sketch binary, bands array<long>"), "signatures")
    usable = described.where("n_shingles > 0 and id is not null")
    first = usable.groupBy("set_key").agg(F.min_by(F.struct("id", "sketch", "bands"), "id").alias("f"),
                                          F.count(F.lit(1)).alias("copies"))
    distinct = cut(first.select("set_key", "copies", "f.*"), "distinct-sets")
    copies = (usable.select("id", "set_key").join(distinct.where("copies > 1").select("set_key", F.col("id").alias("b")),
                                                  "set_key").select(F.col("id").alias("a"), "b"))
    least = least_matches(percent / 100, miss)
    sketches = distinct.select("id", "sketch")
    met = same_bucket_tasks(distinct.select("id", "sketch", F.col("bands").alias("buckets")), "id")
    clusters = connected_components(map_tasks(met, "a long, b long", _chains(least)))
    clusters = cut(clusters.select("id", F.array("component_id").alias("buckets")), "clusters")
    texts = maybe_in(source, "id", clusters.select("id")).where("maybe").drop("maybe")
    met = same_bucket_tasks(clusters, "id", CLUSTER_BLOCK).join(sketches, "id").join(texts, "id")
    confirmed = map_tasks(met, "a long, b long", _confirmed(least, percent))
    groups = connected_components(confirmed.unionByName(copies)).withColumnRenamed("id", "_id")
    discard(distinct, clusters)
    return (described.join(groups, described["id"] == groups["_id"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))
