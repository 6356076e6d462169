"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Counting every sequence by its text would shuffle many times the corpus. Instead, tasks hash all
sequences of a length with prefix polynomials (Rabin-Karp) and count the fingerprints. A sequence
can only be frequent if the two that are one word shorter are, so each length first drops what the
one before ruled out. At the end, tasks look up the frequent fingerprints again, compare every
occurrence word by word with the first one they saw, and write text only for these phrases; Spark
sums them by their text. Two phrases that share a fingerprint are therefore counted apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from relcat.llm import shingles
from relcat.llm.tables import cut, discard, hash_map, holds

MOST_WORDS = 5
CHUNK = 1 << 20  # bytes of text worked on at a time
UNKNOWN = "und"

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a stretch of text."""

    distinct: pa.Array  # the different words
    at: np.ndarray  # of each word, its place in ``distinct``
    piece: np.ndarray  # of each word, the number of its piece: phrases don't go across pieces
    lang: np.ndarray  # of each word, the place of its language in ``langs``
    langs: pa.Array
    prefix: np.ndarray  # polynomial of the word hashes up to each word
    back: np.ndarray  # powers that shift a part of the polynomial back to the start

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrases of ``size`` words start, and their fingerprints (of language and words)."""
        n = max(0, len(self.at) - size + 1)
        inside = np.flatnonzero(self.piece[:n] == self.piece[size - 1:])
        hashes = (self.prefix[inside + size] - self.prefix[inside]) * self.back[inside]
        return inside, shingles.mix(hashes + _hashes(self.langs)[self.lang[inside]] * np.uint64(2 * size + 1))


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = shingles.buffers(words)
    return shingles.hash_spans(data, offsets[:-1], offsets[1:])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Cut texts into stretches that end between two pieces, and these into words."""
    for batch in batches:
        langs = batch.column("lang").fill_null(UNKNOWN).dictionary_encode()
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        data, offsets = shingles.buffers(pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())))
        ends = np.flatnonzero(_BREAK[data]) + 1
        start = 0
        while start < len(data):
            end = int(ends[min(np.searchsorted(ends, start + CHUNK), len(ends) - 1)])
            part = _LOWER[data[start:end]]
            inside = np.zeros(len(part) + 1, bool)
            inside[1:] = ~_GAP[part]  # the last byte is a break
            first = np.flatnonzero(inside[1:] & ~inside[:-1])
            last = np.flatnonzero(inside[:-1] & ~inside[1:])
            if len(first):
                sizes = np.concatenate([[0], np.cumsum(last - first)])
                words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(sizes), pa.py_buffer(part[inside[1:]])).dictionary_encode()
                at = words.indices.to_numpy()
                powers = []
                for base in (_BASE, pow(_BASE, -1, 2**64)):
                    steps = np.full(len(at), base, np.uint64)
                    steps[0] = 1
                    powers.append(np.multiply.accumulate(steps))
                prefix = np.zeros(len(at) + 1, np.uint64)
                np.cumsum(_hashes(words.dictionary)[at] * powers[0], out=prefix[1:])
                text = np.searchsorted(offsets, first + start, side="right") - 1
                yield Words(words.dictionary, at, np.cumsum(_BREAK[part])[first], langs.indices.to_numpy()[text], langs.dictionary, prefix, powers[1])
            start = end


def _fingerprints(size: int, shorter):
    """How often each fingerprint of ``size`` words occurs, without those that have a rare part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _stretches(batches):
            starts, hashes = words.phrases(size)
            if shorter is not None:
                frequent = np.zeros(len(words.at) + 1, bool)
                parts, part_hashes = words.phrases(size - 1)
                frequent[parts] = holds(shorter.value, part_hashes)
                hashes = hashes[frequent[starts] & frequent[starts + 1]]
            found, counts = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "n"])
    return run


def _texts(frequent: list):
    """Text and number of the phrases with frequent fingerprints; with size 0, the number of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _stretches(batches):
            lang, count = np.unique(words.lang, return_counts=True)
            yield _rows(words, lang, 0, pa.array([""] * len(lang), pa.large_string()), count)
            for size, bits in enumerate(frequent, 1):
                starts, hashes = words.phrases(size)
                some = holds(bits.value, hashes)
                starts = starts[some]
                _, first, group, count = np.unique(hashes[some], return_index=True, return_inverse=True, return_counts=True)
                model = starts[first][group]
                other = words.lang[starts] != words.lang[model]
                for k in range(size):
                    other |= words.at[starts + k] != words.at[model + k]
                count = count - np.bincount(group[other], minlength=len(count))
                at = np.concatenate([starts[first], starts[other]])  # phrases that only share a fingerprint stand alone
                parts = [words.distinct.take(pa.array(words.at[at + k])) for k in range(size)]
                text = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]
                yield _rows(words, words.lang[at], size, text, np.concatenate([count, np.ones(int(other.sum()), np.int64)]))
    return run


def _rows(words: Words, lang: np.ndarray, size: int, text: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([words.langs.take(pa.array(lang)).cast(pa.string()), pa.array(np.full(len(lang), size, np.int32)),
                                       text.cast(pa.string()), pa.array(count.astype(np.int64))], ["lang", "size", "phrase", "n"])


def frequent_phrases(documents: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, size, phrase, n) of all sequences of one to five words that occur ``least`` times or more in a language.

    The row of size 0 has the number of all words of the language. See ``collocations`` for words and languages.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    frequent = []
    for size in range(1, MOST_WORDS + 1):
        counts = texts.mapInArrow(_fingerprints(size, frequent[-1] if frequent else None), "hash long, n long")
        hashes = cut(counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash"), "frequent-hashes")
        frequent.append(spark.sparkContext.broadcast(hash_map(hashes)))
        discard(hashes)
    counts = texts.mapInArrow(_texts(frequent), "lang string, size int, phrase string, n long")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(documents: DataFrame, least: int = 100, percent: int = 100, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line breaks into pieces, and these at
    blanks and tabs into words. A phrase has two to five words of one piece and occurs ``a`` >= ``least``
    times. Its score is 1000 * a * n / (l * r), rounded down, where n counts all words of the language
    and l and r are the frequencies of the phrase's two parts at the cut with the lowest score (of equal
    ones, the first). A phrase is left out if a longer one around it has ``percent`` % of its occurrences.

    Returns lang, rank (from 1), phrase, a, l, r, n and score. Ties in score go by ``a``, then by the phrase's bytes.

    - A null language counts as ``und``. Null, empty and blank texts have no words.
    - Repeated rows count as often as they occur.
    - An empty table gives an empty result. Other columns aren't read.
    """
    counts = cut(frequent_phrases(documents, least, text_col, lang_col), "phrases")
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")

    # Longer phrases name the parts that they cover.
    starts = F.expr("explode(flatten(transform(sequence(2, size - 1), k -> transform(sequence(0, size - k), i -> struct(i, k)))))")
    covered = (phrases.where("size > 2").select("lang", "a", F.split("phrase", " ").alias("words"), starts.alias("s"))
               .select("lang", "a", F.array_join(F.slice("words", F.col("s.i") + 1, F.col("s.k")), " ").alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = (phrases.join(covered, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))))

    cuts = (free.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring(phrase, length(first) + 2)")))
    parts = counts.where("size > 0").select("lang", "phrase", "n")
    words = counts.where("size = 0").select("lang", "n")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(words, "lang")
              .withColumn("score", F.expr("(cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)) * 1000) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score"))
