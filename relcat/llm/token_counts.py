"""Token counts of whole texts without tokenizing any text as a whole.

Tokens of the tokenizers used here never span white space. So each distinct word (a run without
white space) is tokenized once, and a document's count is the sum over its words. Token ids are
never kept.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from relcat.llm.tables import cut

FREQUENT_WORDS = 200_000  # most words, each of at most FREQUENT_BYTES, whose counts are broadcast
FREQUENT_BYTES = 48

# Between words, and before a full stop or comma that ends one: tokens never span these places.
BETWEEN = r"[\x09-\x0D\x20]+|(?<=[A-Za-z0-9])(?=[.,](?:[\x09-\x0D\x20]|$))"


def _pieces(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes = [len(x) for x in encoder.encode_batch_fast(part.column("word").to_pylist(),
                                                                   add_special_tokens=False)]
                yield pa.RecordBatch.from_arrays([part.column("word"), part.column("uses"),
                                                  pa.array(sizes, pa.int64())], ["word", "uses", "pieces"])
    return run


def _least_uses(pieces: DataFrame) -> float:
    """From how many uses on a word belongs to the FREQUENT_WORDS most used."""
    steps = (pieces.where(F.octet_length("word") <= FREQUENT_BYTES)
             .groupBy(F.floor(F.log2("uses") * 8).alias("step")).count().orderBy(F.desc("step")).collect())
    total, least = 0, math.inf
    for row in steps:  # a few hundred rows at most: 8 for each doubling
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        least = row["step"]
    return least


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of each document's whole text.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file whose tokens don't span white
    space. No begin, end or other special tokens are added; special strings inside a text count
    as that library treats them by default.

    Returns the id column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens). A null text counts as empty: 0 bytes, 0 tokens. Rows with the same id are
    parts of one document and their counts add up; so do those of rows with a null id. An empty
    table gives an empty result. Other columns aren't read, whatever their names.

    Counts of the most used words are broadcast (their number and length are bounded); the rest
    are joined by word.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = F.explode(F.split("text", BETWEEN)).alias("word")
    distinct = texts.select(words).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    pieces = cut(distinct.mapInArrow(_pieces(tokenizer), "word string, uses long, pieces long"), "word-pieces")
    frequent = ((F.floor(F.log2("uses") * 8) >= F.lit(_least_uses(pieces)))
                & (F.octet_length("word") <= FREQUENT_BYTES))
    known = F.broadcast(pieces.where(frequent).select("word", "pieces"))
    rest = F.when(F.col("pieces").isNull(), F.col("word")).alias("rest")
    used = cut(texts.select("id", words).join(known, "word", "left").groupBy("id", rest)
               .agg(F.sum("pieces").alias("pieces"), F.count(F.lit(1)).alias("uses")), "word-uses")
    rare = (used.where("rest is not null").select("id", F.col("rest").alias("word"), F.col("uses").alias("n"))
            .join(pieces.where(~frequent), "word").select("id", (F.col("n") * F.col("pieces")).alias("n_tokens")))
    sizes = texts.select("id", F.lit(0).cast("long").alias("n_tokens"), F.octet_length("text").cast("long").alias("n_bytes"))
    parts = (used.where("rest is null").select("id", F.col("pieces").alias("n_tokens")).unionByName(rare)
             .withColumn("n_bytes", F.lit(0).cast("long")).unionByName(sizes))
    return (parts.groupBy("id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
