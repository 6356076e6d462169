"""Benchmark decontamination: find test items that stand inside documents.

A document contains an item if it holds a given share of the item's distinct word shingles. A
short item in a long document has almost no Jaccard similarity with it, so sketches of whole
documents would miss it. Instead each item is sketched alone: its smallest shingle hashes
(bottom-k MinHash), with k set by the item's size class so that a document which contains the
item must hold at least one of them. Documents only look their shingles up among these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from relcat.llm.tables import cut

SHINGLE_WORDS = 5
WORD = "[\\p{L}\\p{N}]+"


def worded(texts: DataFrame, key: str) -> DataFrame:
    """(key, words) of the texts that have words."""
    return texts.select(key, F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)).alias("words")).where(F.size("words") > 0)


def shingled(texts: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """(key, shingle): a hash of each run of words, for each of the given lengths in words."""
    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - n + 1)
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, n)))
        return F.when(F.size("words") >= n, hashes).otherwise(F.expr("cast(array() as array<bigint>)"))

    return worded(texts, key).select(key, F.explode(F.concat(*map(runs, lengths))).alias("shingle"))


def contaminated(documents: DataFrame, items: DataFrame, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold ``percent`` % or more of an item's distinct shingles.

    Words are runs of letters and digits in lower case. Returns one row per document and item:
    the two id columns, ``n_shared`` and ``n_shingles`` (of the item, distinct) and ``containment``.

    - Null texts and texts without words neither contain nor are contained.
    - An item of one to four words is a single shingle of its own length, found wherever these words
      stand in a document.
    - Rows that share an id count as one document or item, with the shingles of all of them.
    - Null ids are left out, and either table may be empty. Other columns aren't read.

    Spark broadcasts the sketches only while their written size allows it, and joins by hash beyond.
    """
    named = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item is not null")
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    lengths = sorted(r[0] for r in worded(named, "item").select(size).distinct().collect()) or [SHINGLE_WORDS]
    short = worded(named, "item").where(F.size("words") < SHINGLE_WORDS).select("item", F.xxhash64("words").alias("shingle"))
    sets = shingled(named, "item", [SHINGLE_WORDS]).unionByName(short).distinct()
    # An item's shingles are bounded by its text, so gathering them is safe.
    sized = sets.groupBy("item").agg(F.array_sort(F.collect_list("shingle")).alias("hashes"))
    sized = cut(sized.withColumn("n_shingles", F.size("hashes").cast("long")), "items")
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1  # of the size class
    needed = (F.floor(largest * (100 - percent) / 100) + 1).cast("int")
    sketches = cut(sized.select("item", F.explode(F.slice("hashes", F.lit(1), needed)).alias("shingle")), "item-sketches")

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    pairs = cut(shingled(texts, "id", lengths).join(sketches, "shingle").select("id", "item").distinct(), "contamination-candidates")

    # Only candidate pairs are compared: a shingle that many items share doesn't pair its documents with all of them.
    wanted = pairs.join(sized, "item").select("id", "item", "n_shingles", F.explode("hashes").alias("shingle"))
    again = shingled(texts.join(pairs.select("id").distinct(), "id", "left_semi"), "id", lengths)
    known = again.join(sized.select(F.explode("hashes").alias("shingle")).distinct(), "shingle", "left_semi").distinct()
    shared = wanted.join(known, ["id", "shingle"]).groupBy("id", "item", "n_shingles").agg(F.count(F.lit(1)).alias("n_shared"))
    return (shared.where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_shared", "n_shingles",
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")))
