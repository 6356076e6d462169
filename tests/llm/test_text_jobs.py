"""The text operators on small made-up rows, against plain Python versions of the same rules."""

from __future__ import annotations

import os
import time
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from relcat.llm import (decontamination, edits, embedding_dedup, language_id, licenses, line_dedup, mixing, near_dedup, pii,
                        tables, token_counts, tool_calls)

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, kept string, n string"
LONG = " ".join(f"w{i * i % 977}" for i in range(400))


def table(spark, texts):
    """Rows with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "One ", LONG, LONG.upper(), LONG.replace("w16 ", "q "), "word " * 3000, "é😀 ünï"]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).cache()


def test_every_operator_takes_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicate_groups(empty).count() == 0
    assert line_dedup.deduplicate_lines(empty).count() == 0
    assert licenses.licence_scan(empty).count() == 0
    assert pii.personal_data(empty).count() == 0
    assert decontamination.contaminated(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert mixing.mix(empty, {"source": F.col("source")}).count() == 0
    assert language_id.predict(empty, language_id.train(empty)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 0


def test_token_counts_equal_the_library(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + ["a.b, c., d.' it's. <|endoftext|>. x<|startoftext|>", "The end.\n\n1.5, 2.", "é.  x,"]
    encoder = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        got = {r.doc_id: r for r in token_counts.token_counts(table(spark, texts), file.read()).collect()}
    for i, text in enumerate(texts):
        assert got[i].n_tokens == len(encoder.encode(text or "", add_special_tokens=False)), text
        assert got[i].n_bytes == len((text or "").encode())


def test_near_duplicate_groups(odd):
    got = {r.doc_id: r for r in near_dedup.near_duplicate_groups(odd).collect()}
    assert [got[i].component_id for i in range(10)] == [0, 1, 2, 3, 3, 5, 5, 5, 8, 9]
    assert [got[i].n_shingles for i in (0, 1, 2, 3, 8)] == [0, 0, 0, 1, 1]
    assert [got[i].kept for i in range(10)] == [got[i].component_id == i for i in range(10)]


def test_repeated_lines(spark):
    base = "the quick brown fox jumps over the lazy dog while forty two other animals look on from the far side of the river bank"
    texts = [f"{base}\nfirst", f"{base.upper()}!\nsecond\n***", None, f"{base}s\n\nthird", "first"]
    got = {r.doc_id: r for r in line_dedup.deduplicate_lines(table(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[1].text == "second\n***" and got[2].text is None and got[4].text == ""
    assert (got[1].n_lines, got[1].n_removed, got[2].n_lines) == (3, 1, 0)


@pytest.mark.parametrize("n_words", [6, 12, 30, 100])
def test_near_copies_of_lines_of_any_length_are_found(spark, n_words):
    # Lines and changes are made up for the test.
    rng = np.random.default_rng(n_words)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(3, 9))) for _ in range(3000)]
    lines = [list(rng.choice(words, n_words)) for _ in range(100)]
    copies = [list(line) for line in lines]
    for line in copies:
        for place in rng.choice(n_words, max(1, n_words // 8), replace=False):
            line[place] = rng.choice(words)
    lines, copies = ([" ".join(line) for line in some] for some in (lines, copies))
    alike = {i for i, copy in enumerate(copies)
             if any(5 * line_dedup.edit_distance(copy, line) <= max(len(copy), len(line)) for line in lines)}
    got = line_dedup.deduplicate_lines(table(spark, lines + copies)).where("n_removed > 0").collect()
    found = {r.doc_id - len(lines) for r in got}
    assert len(alike) > 50 and found <= alike and len(found) >= 0.95 * len(alike)


def test_links_of_crowded_groups_are_found_beside_closer_pairs(spark):
    # Lines are made up for the test. Those with swapped halves have the same runs of letters, but aren't similar.
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(60)]
    words[0] = words[19] = words[20] = words[39] = "middle"
    swapped = [" ".join(words[20:40] + words[:20] + [str(i)]) for i in range(10, 50)]
    line = words[:40] + ["50"]
    changed = [line[:at] + words[40 + 4 * i:44 + 4 * i] + line[at + 4:] for i, at in enumerate((3, 12, 24, 33))]
    lines = [" ".join(line), *swapped, *(" ".join(some) for some in changed)]
    assert all(5 * line_dedup.edit_distance(lines[0], some) <= len(lines[0]) for some in lines[-4:])
    assert all(5 * line_dedup.edit_distance(a, b) > len(b) for a in [lines[0], *lines[-4:]] for b in swapped)
    got = line_dedup.deduplicate_lines(table(spark, lines)).where("n_removed = 0").collect()
    assert sorted(r.doc_id for r in got) == [0, 1]


def test_shared_buckets_are_counted_packed(spark):
    rows = spark.createDataFrame([([1, 2, -3],), ([2, -3],), ([-3, 2**62],), ([],), (None,)], "buckets array<long>")
    sizes = tables.bucket_sizes(rows.repartition(3)).collect()
    assert sorted(r.n for r in sizes) == [2, 3]


def test_line_sketches_do_not_depend_on_neighbours():
    lines = ["cat", "a much longer line", "é", "cat"]
    together = line_dedup.sketches(lines)
    for i, line in enumerate(lines):
        assert all((alone[0] == some[i]).all() for alone, some in zip(line_dedup.sketches([line]), together))
    assert len(line_dedup.sketches([])[2]) == 0


def test_long_lines_have_the_same_sketch_at_the_end(spark):
    # Lines are made up for the test.
    rng = np.random.default_rng(4)
    lines = ["".join(rng.choice(list("abcdefgh "), 300)).strip() for _ in range(40)]
    for line in lines:
        low, high, bands = line_dedup.sketches([line, line])
        assert low[0] == low[1] and high[0] == high[1] and (bands[0] == bands[1]).all()
    got = line_dedup.deduplicate_lines(table(spark, lines + lines[::-1]).repartition(40)).where("n_removed = 1").count()
    assert got == len(lines)


def test_lines_with_other_figures_stay(spark):
    texts = ["2021-03-04 | 17\n2019-11-28 | 52", "2021-03-04 | 17", "2020-07-16 | 83"]
    got = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "", 2: texts[2]}


def test_normalised_lines():
    assert line_dedup.normalised("  Été_2024: 12٣ times!\u00a0") == "été 0000 000 times"
    assert line_dedup.normalised("--- !") == ""


def test_edit_distance():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = np.random.default_rng(1)
    for _ in range(500):
        a, b = ("".join(rng.choice(list("abc"), rng.integers(0, 9))) for _ in "ab")
        assert line_dedup.edit_distance(a, b) == plain(a, b)
        assert (line_dedup.edit_distance(a, b, 2) <= 2) == (plain(a, b) <= 2)


def test_edit_distances_of_many_pairs():
    # Texts are made up for the test.
    rng = np.random.default_rng(2)
    a, b = [], []
    for size in [0, 1, 5, 63, 64, 65, 130, 400] * 30:
        text = "".join(rng.choice(list("abcdé 字"), size))
        keep = rng.random(size) < rng.choice([0.7, 0.9, 0.97])
        a.append(text)
        b.append("".join(c if k else rng.choice(["", "x", "ab"]) for c, k in zip(text, keep)) + "end" * int(rng.integers(0, 2)))
    most = np.array([max(len(x), len(y)) // 5 for x, y in zip(a, b)])
    expected = np.array([line_dedup.edit_distance(x, y) for x, y in zip(a, b)])
    got = edits.edit_distances(a, b, most)
    assert ((got == expected) | (np.minimum(got, expected) > most)).all() and 0 < (got <= most).sum() < len(a)
    assert (line_dedup.similar(a, b, 80) == (expected <= most)).all()
    assert len(edits.edit_distances([], [], np.zeros(0, np.int64))) == 0


def test_many_different_long_pairs_are_compared_quickly():
    # Lines are made up for the test: pairs that differ in every third letter.
    rng = np.random.default_rng(3)
    lines = ["".join(rng.choice(list("abcdefgh "), 450)) for _ in range(5000)]
    others = ["".join("x" if i % 3 == 0 else c for i, c in enumerate(line)) for line in lines]
    started = time.process_time()
    each = [line_dedup.edit_distance(a, b, 90) <= 90 for a, b in zip(lines[:500], others)]
    alone = (time.process_time() - started) * 10
    started = time.process_time()
    assert not line_dedup.similar(lines, others, 80).any() and not any(each)
    assert time.process_time() - started < alone / 2


def test_contaminated_documents(spark):
    item = " ".join(f"item{i}" for i in range(20))
    texts = [f"{LONG} {item.upper()}. {LONG}", item.replace("item10 ", ""), " ".join(item.split()[:12]), None, "yes", "yes no"]
    items = spark.createDataFrame([(1, item), (2, None), (3, "Yes!"), (4, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_shared for r in decontamination.contaminated(table(spark, texts), items, percent=70).collect()}
    assert got == {(0, 1): 16, (4, 3): 1, (5, 3): 1}


def test_licence_phrases(spark):
    texts = [None, "CC BY, all rights\nreserved; GNU General Public License version 3", "all rights all rights reserved", "ccby"]
    got = {r.doc_id: r for r in licenses.licence_scan(table(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].labels, got[0].score) == (0, 0, None, "", 0.0)
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 0, 6, "cc-by,gpl,reserved")
    assert "gpl-3" in got[1].labels and got[2].first_word == 2 and got[3].n_base == 0


def test_personal_data(spark):
    # All names, numbers and keys here are made up for the test.
    texts = [None, "é😀 a.b@mail.example.com, 10.0.0.255 or 10.0.0.256", "4111 1111 1111 1111 and +1 (234) 567-8901",
             "password=c1f6c02f845bf3028d", "clean text 12 34"]
    got = {r.doc_id: r for r in pii.personal_data(table(spark, texts)).collect()}
    assert [tuple(s) for s in got[1].base] == [("email", 3, 23), ("ip", 25, 35)]
    assert [s.kind for s in got[2].base] == ["card", "phone"]
    assert not got[0].base and not got[4].base and not got[4].added
    assert not re.search("None", str(got[3].added))


def test_account_numbers_are_found_to_their_end(spark):
    # Sample numbers from public descriptions of the format; none is a real account.
    numbers = ["DE89 3704 0044 0532 0130 00", "FR14 2004 1010 0505 0001 3M02 606", "ES91 2100 0418 4502 0005 1332",
               "GB29 NWBK 6016 1331 9268 19", "IT60 X054 2811 1010 0000 0123 456", "NL91 ABNA 0417 1643 00",
               "CH93 0076 2011 6238 5295 7", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "PT50 0002 0123 1234 5678 9015 4"]
    numbers += [number.replace(" ", "") for number in numbers]
    texts = [f"pay {number}{after}" for number in numbers for after in ("", " EUR 12", ".")]
    found = table(spark, texts).select("doc_id", pii.spans(F.col("text"), pii.CANDIDATES["account"]).alias("found")).collect()
    assert {r.doc_id: [s.match for s in r.found] for r in found} == {i: [numbers[i // 3]] for i in range(len(texts))}


def test_long_credentials_are_found_whole(spark):
    # The keys are made up for the test.
    keys = ["a1B2" * 4, "a1B2" * 33, "a1B2" * 50_000 + "=="]
    texts = [f"token: {key} end" for key in keys] + ["a1B2" * 40 + "=value"]
    found = table(spark, texts).select("doc_id", pii.spans(F.col("text"), pii.CANDIDATES["credential"]).alias("found")).collect()
    assert {r.doc_id: [s.match for s in r.found] for r in found} == {i: [key] for i, key in enumerate([*keys, "a1B2" * 40])}


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language_id.train(docs.where("doc_id % 3 > 0"))
    got = language_id.predict(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert {r.lang_pred for r in language_id.predict(table(spark, [None, "", "12 |"]), model).collect()} == {"und"}


def test_copies_of_a_text_are_learnt_once(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(language_id, "fit", lambda sample, *rest: samples.append(sample))
    language_id.train(table(spark, [f"text number {i % 20}" for i in range(1000)]), max_rows=40)
    assert len(samples[0]) == 20


def test_mixing_meets_targets(spark):
    rows = [(i, "a b c d", "en" if i % 4 else "fr", None if i % 5 == 0 else "s") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    half = spark.createDataFrame([("en", 0.5), ("fr", 0.5)], "lang string, share double")
    got = mixing.mix(docs, {"lang": F.col("lang"), "source": F.col("source")}, power=1.0, targets={"lang": half})
    sizes = {r.lang: r.n for r in got.groupBy("lang").agg(F.sum("copies").alias("n")).collect()}
    assert abs(sizes["en"] - 2000) < 150 and abs(sizes["fr"] - 2000) < 150


def test_linked_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    rows = [*base, base[3], base[4] * 2, *(base[5] + rng.standard_normal((30, 16)) * 0.1), np.zeros(16), np.full(16, np.nan)]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(900, None), (901, [None] * 16), (902, [1.0])]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(rows[:-2]) / np.linalg.norm(rows[:-2], axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(unit))] == (near.sum(1) - 1).tolist()
    assert got[40].component_id == 3 and got[41].component_id == 4 and got[50].component_id == 5
    assert all(got[i].n_links == 0 and got[i].kept for i in (len(unit), len(unit) + 1, 900, 901, 902))


def test_tool_calls_are_linked(spark):
    # A conversation made up for the test.
    log = [("c", 1, "user", "hi", None, None, None), ("c", 2, "assistant", "", "a", "add", '{"y": 2, "x": 1}'),
           ("c", 3, "tool", "3", "a", None, None), ("c", 2, "assistant", "", "b", "add", '{"x": "$a", "y": "two"}'),
           ("c", 5, "assistant", "", "d", "none", "{"), ("c", 6, "tool", "?", "e", None, None),
           ("c", 7, "assistant", "", "f", "add", '{"x": "$g", "y": 1}'), ("c", 7, "assistant", "", "g", "add", '{"x": "$f", "y": 1}')]
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)],
                                    "tool string, parameter string, type string, required boolean")
    rows = spark.createDataFrame(log + log[:1], "conv_id string, turn int, role string, text string, call_id string, tool string, arguments string")
    got = {r.call_id: r for r in tool_calls.linked_messages(rows, schemas).collect()}
    assert len(got) == 7 and got["a"].valid and '{\\"x\\":1,\\"y\\":2}' in got["a"].json and '"result":"3"' in got["a"].json
    assert got["b"].problems == ["no result", "wrong type of y"] and got["b"].level == 1
    assert got["e"].problems == ["no call"] and "calls in a circle" in got["f"].problems
    assert {"unknown tool", "arguments are no JSON object"} <= set(got["d"].problems)


def test_tool_calls_may_use_an_id_again(spark):
    # A conversation made up for the test.
    log = [("c", 1, "assistant", "", "a", "add", '{"x": 1}'), ("c", 2, "tool", "1", "a", None, None),
           ("c", 3, "assistant", "", "b", "add", '{"x": "$a"}'), ("c", 4, "tool", "1", "b", None, None),
           ("c", 5, "assistant", "", "a", "add", '{"x": "$a"}'), ("c", 6, "tool", "2", "a", None, None), ("c", 7, "tool", "3", "a", None, None)]
    schemas = spark.createDataFrame([("add", "x", "integer", True)], "tool string, parameter string, type string, required boolean")
    rows = spark.createDataFrame(log, "conv_id string, turn int, role string, text string, call_id string, tool string, arguments string")
    got = sorted(tool_calls.linked_messages(rows, schemas).collect(), key=lambda r: r.turn)
    assert [(r.turn, r.call_id, r.level, r.problems) for r in got] == [
        (1, "a", 0, []), (3, "b", 1, []), (5, "a", 1, []), (7, "a", 0, ["repeated result"])]
    assert ['"result":"1"' in r.json for r in got] == [True, True, False, False] and '"result":"2"' in got[2].json
