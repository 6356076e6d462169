"""Small helpers that the operators share: written cuts, and work on groups of rows inside tasks."""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from relcat.llm.shingles import mix
from relcat.operators.membership import maybe_in
from relcat.session import remove_own_path, scratch_path

BLOCK = 2048  # most rows of one bucket that meet in one task, on each side
SMALL = 16  # groups up to this size can be compared many at once
BITS_EACH = 64  # size of a map of hashes: bits for each of them
MOST_BITS = 1 << 30  # its limit, 128 MB; beyond, it lets more other hashes pass
SPREAD = 64  # tasks that share the rows of a crowded key
COUNTED = (1 << 40) - 1  # bits of a hash by which buckets are counted
DEALT = 8192  # rows that a task hands on at a time

_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def cut(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, not from its lineage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables written by ``cut``, once all that reads them is written itself."""
    for table in tables:
        remove_own_path(table.sparkSession, _written.pop(table))


def spread_join(rows: DataFrame, table: DataFrame, key: str, row_id: str, crowded: DataFrame) -> DataFrame:
    """Join ``rows`` to ``table``, which has one row per ``key``.

    Rows whose key is in ``crowded`` are spread over
    several tasks by ``row_id``, and their row of ``table`` is copied to each.
    """
    crowded = crowded.select(key)
    rows, table = maybe_in(rows, key, crowded, "_many"), maybe_in(table, key, crowded, "_many")
    one = F.array(F.lit(0).cast("long"))
    every = F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))
    return (rows.withColumn("_task", F.when(F.col("_many"), F.pmod(F.xxhash64(row_id), F.lit(SPREAD))).otherwise(0).cast("long")).drop("_many")
            .join(table.withColumn("_task", F.explode(F.when(F.col("_many"), every).otherwise(one))).drop("_many"), [key, "_task"]).drop("_task"))


def hash_map(hashes: DataFrame, bits_each: int = BITS_EACH) -> np.ndarray:
    """A map of limited size that holds every hash (first column, long) of ``hashes``, and few others.

    Only this map goes through the Spark driver, for tasks to look hashes up with ``holds``.
    """
    wanted = bits_each * hashes.count()
    size = min(MOST_BITS, 1 << max(15, wanted.bit_length()))
    place = F.col(hashes.columns[0]).bitwiseAND(F.lit(size - 1)) + 1
    parts = (hashes.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros(size // 8, np.uint8)
    for part, bits in parts:
        out[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the map may hold."""
    place = hashes.astype(np.uint64, copy=False) & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bucket_sizes(rows: DataFrame) -> DataFrame:
    """(bucket, n) for each of the ``buckets`` (array of long) that several rows have, as 40 bits of its hash.

    So few bits may count some others along. The hashes travel packed, many in one value, and are counted in numpy.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.sort(mix(batch.column(0).flatten().to_numpy().view(np.uint64)) & np.uint64(COUNTED))
            parts = (hashes >> np.uint64(32)).astype(np.int32)
            starts = np.flatnonzero(np.diff(parts, prepend=-1))
            offsets = pa.array(np.append(starts, len(hashes)) * 4, pa.int32())
            packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(hashes.astype(np.uint32))])
            yield pa.RecordBatch.from_arrays([pa.array(parts[starts]), packed], ["part", "hashes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, hashes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(part, []).append(hashes)
        for part in list(held):
            hashes, n = np.unique(np.frombuffer(b"".join(held.pop(part)), np.uint32), return_counts=True)
            buckets = hashes[n > 1].astype(np.int64) | part << 32
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(n[n > 1].astype(np.int64))], ["bucket", "n"])

    return rows.select("buckets").mapInArrow(pack, "part int, hashes binary").repartition("part").mapInArrow(count, "bucket long, n long")


def same_bucket_tasks(rows: DataFrame, row_id: str, block: int = BLOCK) -> DataFrame:
    """Deal the rows that share one of their ``buckets`` (array of hashes) to tasks that compare them.

    Replaces ``buckets`` by ``task`` (long) and ``side`` (int). Two rows with a common bucket meet in at
    least one task. A bucket of more than ``block`` rows is split into parts and each two parts meet in a
    task of their own, so no task gets more than a few blocks, however common the bucket is. In a task
    with two sides, only rows of different sides need comparing.

    Which buckets are shared or crowded is told by maps of hashes, so no join gathers a bucket's rows.
    """
    sizes = cut(bucket_sizes(rows), "bucket-sizes")
    largest = sizes.agg(F.max("n")).first()[0] or 0
    levels = [1] + [block << i for i in range(40) if block << i < largest]
    maps = [rows.sparkSession.sparkContext.broadcast(hash_map(sizes.where(F.col("n") > least))) for least in levels]
    discard(sizes)
    rest = [name for name in rows.columns if name != "buckets"]
    key = rest.index(row_id)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            buckets = lists.flatten().to_numpy().view(np.uint64)
            hashes = mix(buckets)
            owner = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            some = np.flatnonzero(holds(maps[0].value, hashes))
            buckets, hashes, owner = buckets[some], hashes[some], owner[some]
            parts = np.ones(len(some), np.int64)
            for crowded in maps[1:]:
                parts <<= holds(crowded.value, hashes)
            ids = batch.column(rest[key]).to_numpy().view(np.uint64)[owner]
            side = (mix(ids ^ mix(buckets)) % parts.astype(np.uint64)).astype(np.int64)
            row = np.repeat(np.arange(len(some)), parts)
            other = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            low, high = np.minimum(side[row], other), np.maximum(side[row], other)
            task = mix(buckets[row] + mix((low << 32 | high).astype(np.uint64)))
            for at in range(0, len(row), DEALT):
                take = pa.array(owner[row[at:at + DEALT]])
                yield pa.RecordBatch.from_arrays([batch.column(name).take(take) for name in rest]
                                                 + [pa.array(task[at:at + DEALT].view(np.int64)), pa.array(side[row[at:at + DEALT]].astype(np.int32))],
                                                 [*rest, "task", "side"])

    fields = [rows.schema[name] for name in rest] + [StructField("task", LongType()), StructField("side", IntegerType())]
    return rows.select(*rest, "buckets").mapInArrow(deal, StructType(fields))


def map_tasks(df: DataFrame, schema: str, fn: Callable[[pa.Table], pa.RecordBatch | None],
              small: Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch] | None = None) -> DataFrame:
    """Apply ``fn`` to the rows of each ``task``, many small groups after one another in a Spark task.

    Spark sorts each partition by ``task`` (spilling if need be), and only one group at a time is
    held together in Python. If ``small`` is given, it gets the rows of many groups of up to SMALL
    rows at once, with all pairs of row numbers that share a group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        out: list[pa.RecordBatch] = []

        def ended() -> None:
            table = pa.concat_tables(held).combine_chunks()
            held.clear()
            if table.num_rows > 1 and (result := fn(table)) is not None and result.num_rows:
                out.append(result)

        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tasks = batch.column("task").to_numpy()
            edges = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
            table = pa.Table.from_batches([batch])
            if small and len(edges) > 3:  # the first and the last group may go on in other batches
                sizes = np.diff(edges)
                few = sizes <= SMALL
                few[[0, -1]] = False
                rows = np.flatnonzero(np.repeat(few, sizes))
                some = tasks[rows]
                pairs = [(i, i + d) for d in range(1, SMALL) for i in [np.flatnonzero(some[d:] == some[:-d])] if len(i)]
                if pairs:
                    a, b = (np.concatenate(x) for x in zip(*pairs))
                    out.append(small(table.take(rows), a, b))
                spans = [(edges[i], edges[i + 1]) for i in np.flatnonzero(~few)]
            else:
                spans = list(zip(edges[:-1], edges[1:]))
            for a, b in spans:
                if held and tasks[a] != last:
                    ended()
                held.append(table.slice(a, b - a))
                last = tasks[a]
            if out and sum(x.num_rows for x in out) > 10_000:
                yield from pa.Table.from_batches(out).combine_chunks().to_batches()
                out.clear()
        if held:
            ended()
        if out:
            yield from pa.Table.from_batches(out).combine_chunks().to_batches()

    return df.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the edges (a, b), taken in order, join two parts of the graph of ``n`` nodes that were apart."""
    root = list(range(n))
    keep = np.zeros(len(a), bool)
    left = n - 1
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        while root[y] != y:
            root[y] = root[root[y]]
            y = root[y]
        if x != y:
            root[max(x, y)] = min(x, y)
            keep[i] = True
            left -= 1
            if not left:
                break
    return keep
