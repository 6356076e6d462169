"""Phrase mining against a plain count of every word sequence."""

from __future__ import annotations

import collections
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from relcat.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def by_hand(rows, least, top=2000):
    counts, totals, out = collections.Counter(), collections.Counter(), collections.defaultdict(list)
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:i + k]) for p, a in phrases.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
               if a >= counts[(p[0], *p[i:i + k])]}
    for p, a in phrases.items():
        if p not in covered:
            lang, *w = p
            score, _, left, right = min((1000 * a * totals[lang] // (counts[(lang, *w[:k])] * counts[(lang, *w[k:])]), k,
                                         counts[(lang, *w[:k])], counts[(lang, *w[k:])]) for k in range(1, len(w)))
            out[lang].append((-score, -a, " ".join(w).encode(), left, right))
    return sorted((lang, i, p.decode(), -a, left, right, totals[lang], -score)
                  for lang, found in out.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1))


def test_equals_a_plain_count(spark):
    rng = np.random.default_rng(4)
    words = ["Aß", "bé", "c", "d d", "ee", "f-f", "1", "x"]
    joints = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x1f"]
    rows = [("".join(w + j for w, j in zip(rng.choice(words, n), rng.choice(joints, n))), lang)
            for n, lang in zip(rng.integers(0, 60, 300), rng.choice(["en", "de"], 300).tolist())]
    rows += [(None, "en"), ("", None), (" \t. ", None), ("no pieces here at all " * 50, None), ("same text, twice", "fr")] + [("same text twice", "fr")] * 9
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n long, phrase string")
    for least, top in ((5, 2000), (9, 7)):
        got = collocations.collocations(docs, least, top=top)
        assert got.columns == COLUMNS
        assert sorted(map(tuple, got.collect())) == by_hand(rows, least, top)


def test_long_text_without_breaks(spark):
    text = "left right " * 40_000
    docs = spark.createDataFrame([(text + ". " + text, "en")], "text string, lang string")
    top = collocations.collocations(docs).collect()
    assert ("left right left right left", 79_996) in [(r.phrase, r.a) for r in top]
    assert all(r.n == 160_000 for r in top)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(docs).count() == 0


def test_phrases_with_one_fingerprint_are_counted_apart(monkeypatch):
    monkeypatch.setattr(collocations.shingles, "mix", lambda x: x * np.uint64(0))
    everything = SimpleNamespace(value=np.full(4096, 255, np.uint8))
    batch = pa.RecordBatch.from_arrays([pa.array(["a b a c a b"]), pa.array(["en"])], ["text", "lang"])
    counts = collections.Counter()
    for part in collocations._texts([everything] * 2)(iter([batch])):
        for row in part.to_pylist():
            counts[row["phrase"]] += row["n"]
    assert counts == {"": 6, "a": 3, "b": 2, "c": 1, "a b": 2, "b a": 1, "a c": 1, "c a": 1}


@pytest.mark.parametrize("a,n,l,r", [(10**12, 10**13, 10**12 + 7, 10**12 + 9), (3, 7, 5, 2)])
def test_scores_beyond_64_bits(spark, monkeypatch, a, n, l, r):
    rows = [("en", 0, "", n), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)]
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, size int, phrase string, n long"))
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).first().score == 1000 * a * n // (l * r)


def test_memory_does_not_follow_the_length_of_the_text():
    # Words are made up for the test.
    text = " ".join(f"w{i * i % 5003}" + "." * (i % 9 == 0) for i in range(1_000_000))
    batch = pa.RecordBatch.from_arrays([pa.array([text]), pa.array(["en"])], ["text", "lang"])
    tracemalloc.start()
    found = sum(sum(part.column("n").to_pylist()) for part in collocations._fingerprints(2, None)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 1_000_000 - 1 - sum(i % 9 == 0 for i in range(999_999))
    assert peak < 12 * len(text)
