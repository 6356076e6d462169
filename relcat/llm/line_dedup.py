"""Fuzzy line deduplication: MinHash bands of short byte runs, edit similarity, one line kept per group."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from relcat.llm import shingles
from relcat.llm.components import connected_components
from relcat.llm.edits import WORD, edit_distances
from relcat.llm.tables import cut, discard, forest, hash_map, holds, map_tasks, maybe_in, same_bucket_tasks, spread_join

RUN = 6  # bytes that are hashed together; shorter runs are common to lines that share only a language
HASHES = 64  # MinHashes of a line
BAND = 3  # MinHashes that two lines must share, at the same place, to meet
MOST_APART = 34  # MinHashes that two compared lines may differ in, judged by two bits of each
MANY = 10_000  # rows of one key that are spread over several tasks
LOOK = 64  # characters after which a comparison may find that two lines are too different
ANCHOR = 8  # characters that must agree for a comparison to go on after a difference
SKIPS = (0, 1, 2, 4, 8, 16, 32, 64)  # characters of a difference that it leaves out
SAMPLE = 128  # about how many runs of a long line are hashed
LONG = 1000  # characters from which lines are compared one pair at a time
FEW = 64  # so many pairs of about the same length are quicker to compare one at a time too
PAIRS = 1 << 15  # about how many pairs between groups are compared in one task
PARTS = 4  # parts into which the lines of a crowded task are divided for that; each two parts meet in a task
AT_FIRST = 4096  # pairs that such a task compares first; then ever more
ROWS = 1 << 20  # pairs of sketches that are compared at a time
SKETCH = "line long, size int, low long, high long, bands array<int>"
FIRST_BITS = 16  # bits for each distinct line in the map of first places


class _Plain(dict):
    """What ``str.translate`` makes of each character: letters and digits stay, all else is a blank."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        self[code] = character if character.isalnum() else " "
        return self[code]


PLAIN = _Plain()


DIGIT = re.compile(r"\d")


def plain(line: str) -> str:
    """Lower case, and one blank for anything else but letters and digits."""
    return " ".join(line.lower().translate(PLAIN).split())


def normalised(line: str) -> str:
    """The plain line with digits as 0."""
    return DIGIT.sub("0", plain(line))


_rng = np.random.default_rng(11)
_TURNS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)
_FACTORS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)


def sketches(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two bits of each MinHash over the byte runs of each line (as two numbers), and the hashes of its bands.

    No line may be empty. Blanks are added at the end, so that lines shorter than a run have one too. Of
    long lines only runs with a low hash count: a sample that two lines with the same runs share.
    """
    data, offsets = shingles.buffers(pa.array([line + " " * (RUN - 1) for line in lines], pa.string()))
    low, high = np.zeros(len(lines), np.uint64), np.zeros(len(lines), np.uint64)
    bands = np.zeros((len(lines), HASHES // BAND), np.uint64)
    if not lines:
        return low, high, bands.astype(np.int32)
    data = data.astype(np.uint32)
    four = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    runs = four[:4 - RUN] * np.uint32(0x9E3779B1)
    runs = (runs ^ runs >> 15) + four[RUN - 4:] * np.uint32(0x85EBCA77)
    runs = (runs ^ runs >> 15) * np.uint32(0x2C1B3C6D)
    runs = (runs ^ runs >> 12) * np.uint32(0x297A2D39)
    runs ^= runs >> 15
    across = offsets[1:-1, None] - np.arange(1, RUN)  # runs that go on in the next line
    runs[across] = runs[offsets[:-2], None]
    runs, starts = _sampled(runs, offsets)
    for i in range(HASHES):
        least = np.minimum.reduceat((runs ^ _TURNS[i]) * _FACTORS[i], starts)
        bits = least * np.uint32(0x9E3779B1)
        bits = (bits ^ bits >> 16).astype(np.uint64)
        low |= (bits & 1) << i
        high |= (bits >> 1 & 1) << i
        if i < bands.shape[1] * BAND:
            bands[:, i // BAND] = shingles.mix(bands[:, i // BAND] + least + 1)
    return low, high, (bands >> 32).astype(np.uint32).view(np.int32)


def _sampled(runs: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs whose hash is below a share that falls with the length of their line, and where each line starts."""
    sizes = np.diff(offsets)
    share = np.minimum(SAMPLE / sizes, 1) * (2**32 - 1)
    sizes[-1] = len(runs) - offsets[-2]  # fewer runs, but the share must be that of the same line elsewhere
    order = runs * np.uint32(0xC2B2AE35)
    order ^= order >> 16
    most = np.maximum(share.astype(np.uint32), np.minimum.reduceat(order, offsets[:-1]))  # at least one
    kept = order <= np.repeat(most, sizes)
    return runs[kept], np.concatenate([[0], np.cumsum(np.add.reduceat(kept.astype(np.int64), offsets[:-1]))[:-1]])


def _least(up: int, down: int, rows: int, column: int, left_over: int) -> int:
    """The least distance that the table can end with, given its differences down one column."""
    width = (rows + 7) // 8
    steps = [np.unpackbits(np.frombuffer(bits.to_bytes(width, "little"), np.uint8), count=rows, bitorder="little").astype(np.int32) for bits in (up, down)]
    values = np.concatenate([[column], column + np.cumsum(steps[0] - steps[1])])
    return int((values + np.abs(np.arange(rows, -1, -1) - left_over)).min())


def edit_distance(a: str, b: str, most: float = math.inf) -> int:
    """Levenshtein distance; a column of the table at a time, as the bits of one integer.

    If the distance is above ``most``, the result may be any lower number above ``most``.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    look = max(LOOK, len(b) // 8)
    for left_over, c in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(level | up) & full, up & level
        distance += bool(right & last) - bool(left & last)
        if distance - left_over > most:  # each further character lowers it by one at most
            return distance - left_over
        right = right << 1 | 1
        up, down = (left << 1 | ~(level | right)) & full, right & level & full
        if left_over and left_over % look == 0 and most < len(b) and (least := _least(up, down, len(a), len(b) - left_over, left_over)) > most:
            return least
    return distance


def edits_found(a: str, b: str, most: int) -> int | None:
    """A number of edits up to ``most`` that turns ``a`` into ``b``, or None if a quick look finds none.

    After each difference it looks for the next run of characters of ``a`` in ``b``, nearby.
    """
    i = j = edits = 0
    while edits <= most:
        low, high = 0, min(len(a) - i, len(b) - j)
        step = ANCHOR
        while low < high:  # how many characters agree: ever longer steps, then ever shorter ones
            step = min(step, high - low)
            if a[i + low:i + low + step] == b[j + low:j + low + step]:
                low, step = low + step, step * 2
            elif step == 1:
                break
            else:
                high, step = low + step - 1, step // 2
        i, j = i + low, j + low
        if i == len(a) or j == len(b):
            edits += len(a) - i + len(b) - j
            return edits if edits <= most else None
        for skip in SKIPS:
            run = a[i + skip:i + skip + ANCHOR]
            place = b.find(run, j, j + 2 * skip + 2 * ANCHOR) if run else -1
            if place >= 0:
                edits += max(skip, place - j)
                i, j = i + skip, place
                break
        else:
            edits += max(len(a) - i, len(b) - j)
            return edits if edits <= most else None
    return None


def _keys(lines: pa.Array) -> np.ndarray:
    data, offsets = shingles.buffers(lines)
    return shingles.hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 50):
            part = batch.slice(at, 50)
            ids, places, lines = [], [], []
            for doc, text in zip(part.column("id").to_pylist(), part.column("text")):
                for place, line in enumerate((text.as_py() or "").split("\n")):
                    if line := plain(line):
                        ids.append(doc)
                        places.append(place)
                        lines.append(line)
            texts = pa.array(lines, pa.string())
            keys = _keys(texts)
            low, high, bands = sketches([DIGIT.sub("0", line) for line in lines])  # lines that differ in figures meet
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(keys), pa.array([len(line) for line in lines], pa.int32()),
                                              pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), bands],
                                             ["id", "place", "line", "size", "low", "high", "bands"])


def _closeness(table: pa.Table, percent: int) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that tells for pairs of rows how many MinHashes differ, and whether they may be similar lines."""
    low, high = (table[name].to_numpy().view(np.uint64) for name in ("low", "high"))
    size = table["size"].to_numpy().astype(np.int64)

    def compare(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = np.bitwise_count((low[a] ^ low[b]) | (high[a] ^ high[b]))
        return apart, (apart <= MOST_APART) & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
    return compare


def _links(a: np.ndarray, b: np.ndarray, task: int | None = None) -> pa.RecordBatch:
    tasks = pa.nulls(len(a), pa.int64()) if task is None else pa.array(np.full(len(a), task))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), tasks], ["a", "b", "task"])


def _chains(percent: int):
    """The closest pairs that connect all lines of the task which close pairs connect.

    They name their task if it has other close pairs, which count if one of these turns out not to be similar.
    """
    def run(table: pa.Table) -> pa.RecordBatch:
        side, ids, compare = table["side"].to_numpy(), table["line"].to_numpy(), _closeness(table, percent)
        low = side == side.min()
        rows, others = (np.flatnonzero(low), np.flatnonzero(~low)) if not low.all() else (np.arange(len(side)),) * 2
        apart, near = compare(rows[:, None], others[None, :])
        a, b = np.nonzero(near)
        a, b, apart = rows[a], others[b], apart[a, b]
        once = (a < b) | ~low.all()
        a, b, apart = a[once], b[once], apart[once]
        # Pairs that are equally close have the same order in every bucket, and no line comes first in many of them.
        order = np.lexsort([shingles.mix((ids[a] ^ ids[b]).view(np.uint64)), apart])
        a, b = a[order], b[order]
        keep = forest(len(ids), a, b)
        return _links(ids[a[keep]], ids[b[keep]], None if keep.all() else table["task"][0].as_py())
    return run


def _small_chains(percent: int):
    def run(table: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        ids = table["line"].to_numpy()
        near = _closeness(table, percent)(a, b)[1]
        return _links(ids[a[near]], ids[b[near]])
    return run


def _letters(texts: list[str]) -> np.ndarray:
    """How often each text has characters of each of 32 kinds; the letters from a to z are kinds of their own."""
    kinds = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32) & 31
    owner = np.repeat(np.arange(len(texts)) * 32, [len(text) for text in texts])
    return np.bincount(owner + kinds, minlength=32 * len(texts)).reshape(-1, 32)


def similar(a: list[str], b: list[str], percent: int) -> np.ndarray:
    """Which pairs of lines have enough edit similarity."""
    longest = np.array([max(len(x), len(y)) for x, y in zip(a, b)], np.int64)
    most = (100 - percent) * longest // 100
    out = np.array([edits_found(x, y, limit) is not None for x, y, limit in zip(a, b, most.tolist())], bool)
    left = np.flatnonzero(~out)
    more = _letters([a[i] for i in left]) - _letters([b[i] for i in left])
    undecided = np.zeros(len(a), bool)  # each edit adds one letter at most, and takes one away
    undecided[left] = np.maximum(np.maximum(more, 0).sum(1), np.maximum(-more, 0).sum(1)) <= most[left]
    words = np.array([len(x) for x in a], np.int64) // WORD
    many = np.bincount(words[undecided & (longest <= LONG)], minlength=words.max(initial=0) + 1) > FEW
    together = undecided & (longest <= LONG) & many[words]
    for i in np.flatnonzero(undecided & ~together).tolist():
        out[i] = edit_distance(a[i], b[i], int(most[i])) <= most[i]
    rest = np.flatnonzero(together)
    out[rest] = edit_distances([a[i] for i in rest], [b[i] for i in rest], most[rest]) <= most[rest]
    return out


def _similar(percent: int):
    """Pairs with enough edit similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = similar(batch.column("a_text").to_pylist(), batch.column("b_text").to_pylist(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _pairs_between(percent: int):
    """All close pairs of the task's lines whose groups differ, and how many MinHashes differ."""
    def run(table: pa.Table) -> pa.RecordBatch:
        ids, groups, compare = table["line"].to_numpy(), table["group"].to_numpy(), _closeness(table, percent)
        found = []
        step = max(1, ROWS // len(ids))
        for at in range(0, len(ids), step):
            rows = np.arange(at, min(at + step, len(ids)))
            apart, near = compare(rows[:, None], np.arange(len(ids))[None, :])
            i, b = np.nonzero(near & (groups[rows][:, None] < groups))
            found.append((rows[i], b, apart[i, b]))
        a, b, apart = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[a], ids[b], groups[a], groups[b], apart.astype(np.int32))],
                                          ["a", "b", "a_group", "b_group", "apart"]).append_column("task", pa.array(np.full(len(a), table["task"][0].as_py())))
    return run


def _joined(percent: int):
    """Groups that similar lines of the task join; the closest pairs are compared first, and none whose groups are joined."""
    def run(table: pa.Table) -> pa.RecordBatch:
        is_text = table["text"].is_valid()
        lines = table.filter(is_text)
        texts = dict(zip(lines["a"].to_pylist(), lines["text"].to_pylist()))
        pairs = table.filter(pc.invert(is_text)).sort_by("apart")
        a, b, first, second = (pairs[name].to_numpy() for name in ("a", "b", "a_group", "b_group"))
        links, size = [], AT_FIRST
        while len(a):
            alike = similar([texts[i] for i in a[:size].tolist()], [texts[i] for i in b[:size].tolist()], percent)
            a, b, now, then = a[size:], b[size:], first[:size][alike], second[:size][alike]
            first, second, size = first[size:].copy(), second[size:].copy(), size * 4
            renamed: dict[int, int] = {}
            for x, y in zip(now.tolist(), then.tolist()):
                while x in renamed:
                    x = renamed[x]
                while y in renamed:
                    y = renamed[y]
                if x != y:
                    links.append((x, y))
                    renamed[y] = x
                    first[first == y] = x
                    second[second == y] = x
            apart = first != second
            a, b, first, second = a[apart], b[apart], first[apart], second[apart]
        return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])
    return run


def _complete(groups: DataFrame, chains: DataFrame, sketched: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Join ``groups`` of lines (line, group) that are linked by other close pairs than those of ``chains``.

    ``chains`` are the closest pairs of crowded tasks. Where one of them links no two lines of a group,
    all close pairs between different groups are compared.
    """
    ends = chains.select("task", F.explode(F.array("a", "b")).alias("line")).distinct()
    ends = ends.join(groups, "line", "left").withColumn("group", F.coalesce("group", "line"))
    split = ends.groupBy("task").agg((F.min("group") < F.max("group")).alias("split")).where("split").select("task")
    rows = cut(ends.join(split, "task").join(sketched.drop("bands"), "line"), "split-tasks")
    between = map_tasks(rows, "a long, b long, a_group long, b_group long, apart int, task long", _pairs_between(percent))
    written = cut(between.groupBy("a", "b").agg(*(F.min(name).alias(name) for name in between.columns[2:])), "pairs-between-groups")

    # Each text goes once to every task that has pairs of it, not once with every pair.
    parts = [F.pmod(F.xxhash64(line), F.lit(PARTS)) for line in ("a", "b")]
    pairs = written.withColumn("task", F.pmod(F.xxhash64("task", *parts), F.lit(1 + written.count() // PAIRS)))
    wanted = pairs.select("task", F.explode(F.array("a", "b")).alias("line")).distinct().join(texts.dropDuplicates(["line"]), "line")
    both = pairs.withColumn("text", F.lit(None).cast("string")).unionByName(wanted.withColumnRenamed("line", "a"), allowMissingColumns=True)
    joined = cut(connected_components(map_tasks(both, "a long, b long", _joined(percent))), "joined-groups")
    discard(rows, written)
    return (groups.join(joined.select(F.col("id").alias("group"), "component_id"), "group", "left")
            .select("line", F.coalesce("component_id", "group").alias("group"))
            .unionByName(joined.join(groups, F.col("id") == F.col("group"), "left_anti").select(F.col("id").alias("line"), F.col("component_id").alias("group"))))


def _spots(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash of each place in a document."""
    return shingles.mix(ids.view(np.uint64) ^ shingles.mix(places.astype(np.uint64)))


def _hashed_spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spots = _spots(batch.column("id").to_numpy(), batch.column("place").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(spots.view(np.int64))], ["spot"])


def _rows_at(spots):
    """The sketches of lines at the places that ``spots`` (a map of their hashes) may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            here = holds(spots.value, _spots(batch.column("id").to_numpy(), batch.column("place").to_numpy()))
            yield batch.select(batch.schema.names[2:]).filter(pa.array(here))
    return run


def _texts_at(spots):
    """The lines at the places that ``spots`` (a map of their hashes) may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            counts = pc.count_substring(texts, "\n").to_numpy() + 1
            owner = np.repeat(np.arange(len(counts)), counts)
            places = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            wanted = np.flatnonzero(holds(spots.value, _spots(batch.column("id").to_numpy()[owner], places)))
            lines, last, parts = [], -1, []
            for row, place in zip(owner[wanted].tolist(), places[wanted].tolist()):
                if row != last:
                    last, parts = row, texts[row].as_py().split("\n")
                if line := plain(parts[place]):
                    lines.append(line)
            found = pa.array(lines, pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(_keys(found)), found], ["line", "text"])
    return run


def deduplicate_lines(documents: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from all texts the lines that repeat an earlier one, exactly or nearly.

    Lines are compared without case and punctuation. Two lines link if their edit
    similarity is ``percent`` % or more. Of each connected group the first occurrence stays, by
    document id and place.

    Only lines that share three MinHashes in one of 21 bands are compared. Of lines with up to a
    fifth of their words changed, nearly all are; single changed letters all over a line hide it
    more often (about one line in four with every tenth letter changed).

    Returns ``documents`` with the text column cleaned, and ``n_lines`` and ``n_removed`` added
    (columns of these names are replaced).

    - Lines without letters and digits always stay. A null text stays null, with 0 lines.
    - A text all of whose lines are removed becomes empty.
    - Rows with a null id are left as they are. Ids must be unique: of rows with the same id,
      each loses the lines at every place that any of them loses.
    - An empty table gives an empty result.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    lines = cut(source.mapInArrow(_lines, f"id long, place int, {SKETCH}"), "lines")
    distinct = cut(lines.groupBy("line").agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("n")), "distinct-lines")
    firsts = spark.sparkContext.broadcast(hash_map(distinct.select("first.*").mapInArrow(_hashed_spots, "spot long"), FIRST_BITS))
    sketched = cut(lines.mapInArrow(_rows_at(firsts), SKETCH), "sketched-lines")
    places = cut(lines.select("id", "place", "line"), "line-places")
    discard(lines)
    buckets = F.transform("bands", lambda band, place: F.shiftleft(place.cast("long"), 32) + band)
    met = same_bucket_tasks(sketched.select("line", "size", "low", "high", buckets.alias("buckets")), "line")
    chains = cut(map_tasks(met, "a long, b long, task long", _chains(percent), _small_chains(percent)).where("a <> b"), "line-chains")
    pairs = cut(chains.select("a", "b").distinct(), "line-pairs")

    # Fetch the texts of the paired lines, each from its first place, without moving whole documents.
    # A few other lines come along; the joins drop them.
    paired = distinct.join(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "line")
    wanted = cut(paired.select("first.id", "first.place").mapInArrow(_hashed_spots, "spot long"), "wanted-lines")
    spots = spark.sparkContext.broadcast(hash_map(wanted))
    texts = cut(source.mapInArrow(_texts_at(spots), "line long, text string"), "line-texts")
    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("text").alias("b_text")), "b"))
    groups = connected_components(both.mapInArrow(_similar(percent), "a long, b long")).select(F.col("id").alias("line"), F.col("component_id").alias("group"))
    groups = cut(_complete(groups, chains.where("task is not null"), sketched, texts, percent), "complete-groups")
    discard(sketched, chains, pairs, wanted, texts)

    grouped = distinct.join(groups, "line", "left").where("group is not null or n > 1").withColumn("group", F.coalesce("group", "line"))
    grouped = cut(grouped, "line-groups")
    first = cut(grouped.groupBy("group").agg(F.min("first").alias("kept"), F.count(F.lit(1)).alias("members")), "group-firsts")
    repeated = cut(spread_join(grouped, first.select("group", "kept"), "group", "line", first.where(F.col("members") > MANY)).select("line", "kept", "n"), "repeated-lines")
    removed = spread_join(maybe_in(places, "line", repeated).where("maybe").drop("maybe"), repeated.select("line", "kept"), "line", "id", repeated.where(F.col("n") > MANY))
    removed = cut(removed.where(F.struct("id", "place") != F.col("kept")).groupBy(F.col("id").alias("_id")).agg(F.collect_set("place").alias("_removed")), "removed-lines")
    discard(places, distinct, grouped, first, repeated)

    # Only texts that lose lines need to meet the list of them.
    marked = maybe_in(documents.drop("n_lines", "n_removed").withColumn("_key", F.col(id_col).cast("long")), "_key", removed, "_maybe")
    losing = marked.where("_maybe").join(removed, F.col("_key") == F.col("_id"), "left").drop("_id")
    whole = marked.where("not _maybe").withColumn("_removed", F.lit(None).cast("array<int>"))
    parts = F.split(text_col, "\n", -1)
    left = F.filter("_parts", lambda _, i: ~F.array_contains("_removed", i))
    return (losing.unionByName(whole).withColumn("_parts", parts)
            .withColumns({"n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size("_parts")).cast("long"),
                          "n_removed": F.coalesce(F.size("_removed"), F.lit(0)).cast("long"),
                          text_col: F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))})
            .drop("_key", "_maybe", "_removed", "_parts"))
