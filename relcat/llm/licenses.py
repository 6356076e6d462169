"""Licence notices in whole texts, found through the rarest words of known phrases.

Every phrase below is looked up by its rarest word, measured over the corpus itself. A document's
words are scanned for these few anchors only. An anchor's place fixes where the phrase would have
to start; there, the second rarest word is compared first, then the whole phrase.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

# Phrases in lower case without punctuation, and the label each stands for. The first three set
# the base labels and positions.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
PHRASES = {
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "cc0 1 0": "cc0",
    "general public license version 2": "gpl-2",
    "general public license version 3": "gpl-3",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "apache license version 2 0": "apache-2.0",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software": "isc",
    "released into the public domain": "public-domain",
}
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _texts(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def licence_scan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence phrases in each whole text.

    Words are runs of digits, letters and non-ASCII characters, in lower case, counted from 0.
    Returns one row per row of ``documents``: the id column, ``n_words``, ``n_base`` (places of
    the three base phrases), ``first_word`` and ``last_word`` (the smallest and largest of these
    places; null if none), ``base_labels``, ``labels`` (all phrases'; both distinct, sorted and
    comma-joined), ``score`` (0 to 1, higher the more and the rarer phrases were found) and
    ``found`` (every place: label, start, number of words).

    A null text counts as empty: no words, no labels, score 0. Repeated rows each get their
    result; an empty table gives an empty result. Other columns aren't read.
    """
    phrases = [(p.split(), label, base) for table, base in ((BASE_PHRASES, True), (PHRASES, False))
               for p, label in table.items()]
    vocabulary = sorted({w for words, _, _ in phrases for w in words})
    split = documents.select(F.col(id_col),
                             F.regexp_extract_all(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))

    # Documents that hold each word of the phrases: one row per such word at most.
    counts = (split.select(F.explode(F.array_append(F.array_intersect("words", _texts(vocabulary)), F.lit(""))).alias("word"))
              .groupBy("word").count().collect())
    holds = {r["word"]: r["count"] for r in counts}
    total = holds.get("", 0)  # every document counts once under the empty word
    idf = {w: math.log((1 + total) / (1 + holds.get(w, 0))) + 1 for w in vocabulary}

    postings, anchors = [], set()
    for words, label, base in phrases:
        rarest = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))[:2]
        weight = max(idf[w] for w in words) * len(words) ** 0.5
        postings.append(F.struct(F.lit(words[rarest[0]]).alias("anchor"), F.lit(rarest[0]).alias("offset"),
                                 F.lit(words[rarest[1]]).alias("second"), F.lit(rarest[1]).alias("second_offset"),
                                 _texts(words).alias("words"), F.lit(label).alias("label"), F.lit(base).alias("base"),
                                 F.lit(weight).alias("weight")))
        anchors.add(words[rarest[0]])
    index = F.array(*postings)

    places = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(sorted(anchors)), F.struct(w.alias("word"), i.alias("at")))))

    def starts(hit: Column) -> Column:
        fits = F.filter(index, lambda p: (p["anchor"] == hit["word"]) & (hit["at"] >= p["offset"])
                        & (F.get("words", hit["at"] - p["offset"] + p["second_offset"]) == p["second"]))
        fits = F.filter(fits, lambda p: F.slice("words", hit["at"] - p["offset"] + 1, F.size(p["words"])) == p["words"])
        return F.transform(fits, lambda p: F.struct(p["label"].alias("label"), (hit["at"] - p["offset"]).cast("long").alias("start"),
                                                    F.size(p["words"]).alias("n_words"), p["base"].alias("base"), p["weight"].alias("weight")))

    def joined(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    base = F.filter("found", lambda f: f["base"])
    weights = F.aggregate(F.array_distinct(F.transform("found", lambda f: f["weight"])), F.lit(0.0), lambda a, w: a + w)
    return (split.withColumn("found", F.flatten(F.transform(places, starts)))
            .select(id_col, F.size("words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
                    F.array_min(F.transform(base, lambda f: f["start"])).alias("first_word"),
                    F.array_max(F.transform(base, lambda f: f["start"])).alias("last_word"),
                    joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"),
                    (F.lit(1.0) - F.exp(-weights / 10)).alias("score"),
                    F.transform("found", lambda f: F.struct(f["label"].alias("label"), f["start"].alias("start"),
                                                            f["n_words"].alias("n_words"))).alias("found")))
