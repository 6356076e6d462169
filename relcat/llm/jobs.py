"""Ready-to-run jobs over a folder of text tables (``documents.parquet`` and others)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from relcat.llm import (collocations, decontamination, embedding_dedup, language_id, licenses, line_dedup, mixing, near_dedup, pii,
                        token_counts as token_count, vector_search, whitening)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups at a shingle similarity of 85 % or more."""
    return near_dedup.near_duplicate_groups(read(spark, folder, "documents"), percent=85)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the lower-casing word BPE vocabulary."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return token_count.token_counts(read(spark, folder, "documents"), file.read())


def held_out() -> Column:
    """Every third document by checksum of its id, which no model here learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from labelled documents that aren't held out."""
    documents = read(spark, folder, "documents")
    model = language_id.train(documents.where(~held_out()))
    return language_id.predict(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases of each document."""
    return licenses.licence_scan(read(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, with a checksum of the spans found by fixed rules."""
    found = pii.personal_data(read(spark, folder, "documents"))
    return (found.withColumn("base_sha256", F.sha2(pii.span_text(F.col("base")), 256))
            .withColumn("spans", pii.span_text(F.concat("base", "added"))).drop("base", "added"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat others."""
    return line_dedup.deduplicate_lines(read(spark, folder, "documents"))


def form(text: Column) -> Column:
    """What kind of text it is, used as its topic: a table, a list, figures or prose."""
    size = F.greatest(F.char_length(text), F.lit(1))

    def share(characters: str) -> Column:
        return (size - F.char_length(F.translate(text, characters, ""))) / size

    return (F.when(share("|\t") > 0.01, "table").when(share("0123456789") > 0.1, "figures")
            .when(share("\n") > 0.02, "list").otherwise("prose"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of documents whose tokens are balanced over sources, languages and topics."""
    return mix_documents(read(spark, folder, "documents"))


def mix_documents(documents: DataFrame) -> DataFrame:
    return mixing.mix(documents, {"source": F.col("source"), "lang": F.col("lang"), "topic": form(F.col("text"))})


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine similarity of 0.95 or more."""
    return embedding_dedup.near_duplicate_vectors(read(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    return vector_search.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.collocations(read(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on their four leading principal components, in standard deviations."""
    return whitening.whiten(read(spark, folder, "embeddings"))
