"""Text operators against plain versions of the same rules, on made-up rows with odd cases."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from relcat.llm import decontamination, licenses, near_dedup, pii

SCHEMA = "doc_id long, text string, lang string, item_id string, words string, id string"


def table(spark, texts):
    """Rows with extra columns whose names clash with those that the operators use."""
    return spark.createDataFrame([(i, t, "en", "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def sets(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def test_items_of_any_length_inside_documents(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    items = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 3, 4, 5, 6, 9, 14, 30, 80) for _ in range(3)] + [None, "", "- !"]
    texts = [None, "", "w1", "?"]
    for i in range(150):
        parts = rng.choices(words, k=rng.choice([3, 40, 600]))
        item = (items[i % 30]).split()
        for place in rng.sample(range(len(item)), len(item) // 20):
            item[place] = "other"
        parts[len(parts) // 2:len(parts) // 2] = item
        texts.append(" ".join(parts))
    expected = {}
    for i, text in enumerate(texts):
        held = {n: sets(text, n) for n in range(1, 6)}
        for j, item in enumerate(items):
            wanted = sets(item)
            n = min((len(s) for s in wanted), default=5)
            shared = len(wanted & held[n])
            if wanted and shared * 100 >= 80 * len(wanted):
                expected[i, j] = (shared, len(wanted))
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.contaminated(table(spark, texts), rows.union(rows)).collect()
    assert len(got) == len(expected) > 150
    assert {(r.doc_id, r.item_id): (r.n_shared, r.n_shingles) for r in got} == expected


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = [None, "", "a b", "A  b", "a b c"]
    for _ in range(25):
        base = rng.choices([f"w{i}" for i in range(500)], k=rng.choice([8, 60, 300]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for place in rng.sample(range(len(copy)), rng.choice([0, len(copy) // 60, len(copy) // 25])):
                copy[place] = "changed"
            texts.append(" ".join(copy))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}

    some = list(map(shingles, texts))
    group = list(range(len(texts)))
    for i, a in enumerate(some):
        for j, b in enumerate(some[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(table(spark, texts), percent=85).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(some, group))}


def test_licence_phrases_equal_a_search(spark):
    rng = random.Random(7)
    parts = ["CC BY", "cc-by", "General Public License", "all rights", "reserved", "public", "é", "x1", "all rights reserved.", "cc", "by"]
    texts = [None, "", *(" ".join(rng.choices(parts, k=rng.choice([1, 5, 40]))) for _ in range(80))]
    got = {r.doc_id: r for r in licenses.licence_scan(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, label) for phrase, label in licenses.BASE_PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def test_spans_equal_a_search(spark):
    # Addresses and numbers are made up for the test.
    rng = random.Random(8)
    parts = ["a.b@c.example", "x@y", "10.0.0.7", "1.2.3.4.5", "+49 30 1234567", "4111 1111 1111 1111", "é😀", "a1B2c3D4e5F6g7H8", "555-123-4567", "word"]
    texts = ["", *(rng.choice([" ", ", "]).join(rng.choices(parts, k=rng.choice([1, 4, 30, 90]))) for _ in range(60))]
    patterns = [pii.EMAIL.replace(r"|\G", ""), pii.IP, pii.CARD, pii.PHONE, *pii.CANDIDATES.values()]
    got = table(spark, texts).select("doc_id", *(pii.spans(F.col("text"), p).alias(f"p{i}") for i, p in enumerate(patterns))).collect()
    for row in got:
        for i, pattern in enumerate(patterns):
            assert [tuple(s)[:3] for s in row[f"p{i}"]] == [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, texts[row.doc_id])]
            for s in row[f"p{i}"]:
                assert texts[row.doc_id][:s.start].endswith(s.before) and len(s.before) <= pii.CONTEXT_LENGTH
    for row in pii.personal_data(table(spark, texts)).collect():
        assert all(a.end <= b.start or b.end <= a.start for a in row.added for b in row.base)


@pytest.mark.parametrize("part", ["a.b@c.example ", "a1B2c3D4e5F6g7H8@example.com a1B2c3D4e5F6g7H8 "])
def test_texts_with_very_many_matches(spark, part):
    # The addresses and keys are made up for the test.
    started = time.monotonic()
    row = pii.personal_data(table(spark, [part * 20_000])).first()
    assert row.n_email == 20_000 and row.base[-1].end < len(part) * 20_000
    assert time.monotonic() - started < 60
