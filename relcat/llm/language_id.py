"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

FEATURES = 1 << 14
PIECE = 1 << 20  # characters counted at a time
UNKNOWN = "und"

_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
_PLAIN = np.arange(128, dtype=np.uint32)
_PLAIN[[i for i in range(128) if not chr(i).isalpha()]] = 32


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs; ASCII non-letters count as blanks."""
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(text), PIECE):
        points = np.frombuffer(text[max(0, at - 2):at + PIECE].lower().encode("utf-32-le", "replace"), np.uint32)
        points = np.where(points < 128, _PLAIN[np.minimum(points, 127)], points)
        gram = np.zeros(len(points), np.uint32)
        for n, factor in enumerate(_FACTORS, 1):
            gram = (gram[1:] if n > 1 else gram) + points[n - 1:] * factor
            if not len(gram):
                break
            skip = 0 if at == 0 else min(len(gram), 3 - n)  # counted with the piece before
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed[skip:] >> np.uint32(18), minlength=FEATURES)
    return counts


@dataclass
class Model:
    """Learned languages, inverse document frequencies, weights (features x languages), biases and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        used, values = tfidf(counts, self.idf)
        logits = (values @ self.weights[used] + self.bias) / self.temperature
        likely = np.exp(logits - logits.max())
        return likely / likely.sum()


def tfidf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that a text has, and their values at unit length."""
    used = np.flatnonzero(counts)
    values = np.log1p(counts[used]) * idf[used]
    return used, values / max(np.sqrt(values @ values), 1e-12)


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, idf: np.ndarray, languages: list[str],
        alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, epochs: int = 4) -> Model:
    """Follow-the-regularised-leader with an elastic net, then a temperature from every fifth row."""
    order = np.random.default_rng(5).permutation(len(rows))
    held, used_rows = order[::5], np.delete(order, np.s_[::5]) if len(order) > 5 else order
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))
    bias, bias_n = np.zeros(classes), np.zeros(classes)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for i in used_rows:
            at, x, y = rows[i]
            w = weights(z[at], n[at])
            logits = x @ w + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[y] -= 1
            gradient = x[:, None] * error
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
            bias_n += error**2
            bias -= alpha * error / (beta + np.sqrt(bias_n))
    model = Model(languages, idf, weights(z, n).astype(np.float32), bias)
    logits = np.array([rows[i][1] @ model.weights[rows[i][0]] + bias for i in held])
    truth = np.array([rows[i][2] for i in held])

    def loss(t: float) -> float:
        scaled = logits / t
        scaled -= scaled.max(axis=1, keepdims=True)
        return float((np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(truth)), truth]).mean())

    model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    return model


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            total += gram_counts(text.as_py()) > 0
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["feature", "n"])


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            counts = [gram_counts(text.as_py()) for text in part.column("text")]
            used = [np.flatnonzero(x) for x in counts]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array([u.astype(np.uint16).tobytes() for u in used], pa.binary()),
                 pa.array([x[u].astype(np.uint32).tobytes() for x, u in zip(counts, used)], pa.binary())],
                ["lang", "used", "counts"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 4000) -> Model | None:
    """Learn from rows with a text and a language; None if there are none.

    Document frequencies cover every such row. The weights are fitted on a sample of about
    ``max_rows`` different texts, the same number for each language as far as it has them, so what
    reaches Spark's driver is bounded: 6 bytes for each feature that a sampled text has. Copies of a
    text are learned from once, and an empty table gives None.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    copies = rows.groupBy("lang", F.xxhash64("text").alias("text")).agg(F.count(F.lit(1)).alias("n"))
    counted = copies.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n")).collect()
    sizes = {r["lang"]: r["texts"] for r in counted}
    total = sum(r["n"] for r in counted)
    if not sizes:
        return None
    languages = sorted(sizes)
    frequencies = rows.mapInArrow(_document_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    idf = np.full(FEATURES, np.log(1 + total) + 1)
    for r in frequencies.collect():  # at most FEATURES rows
        idf[r["feature"]] = np.log((1 + total) / (1 + r["n"])) + 1
    # A literal map, as a join would bring all texts of a language to one task.
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_rows / len(sizes) / n))))
    drawn = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
             .select("text", "lang").distinct().mapInArrow(_sample_counts, "lang string, used binary, counts binary"))
    sample = []
    for r in sorted(drawn.collect(), key=lambda r: (r["lang"], r["used"], r["counts"])):
        counts = np.zeros(FEATURES, np.int64)
        counts[np.frombuffer(r["used"], np.uint16)] = np.frombuffer(r["counts"], np.uint32)
        sample.append((*tfidf(counts, idf), languages.index(r["lang"])))
    return fit(sample, len(languages), idf, languages) if sample else None


def predict(documents: DataFrame, model: Model | None, text_col: str = "text",
            names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the predicted language of each whole text and its calibrated probability.

    A text that is null or has no letter gets the language ``und`` with score 0; so does every
    text if there is no model. Repeated rows each get their result. All columns of ``documents`` stay; columns that already have the
    names of the two new ones are replaced.
    """

    @F.arrow_udf("struct<language string, score double>")
    def predicted(texts: pa.Array) -> pa.Array:
        guess, score = [], []
        for text in texts:
            text = text.as_py()
            if model is None or not text or not any(map(str.isalpha, text)):
                guess.append(UNKNOWN)
                score.append(0.0)
                continue
            likely = model.probabilities(gram_counts(text))
            guess.append(model.languages[int(likely.argmax())])
            score.append(float(likely.max()))
        return pa.StructArray.from_arrays([pa.array(guess, pa.string()), pa.array(score, pa.float64())],
                                          ["language", "score"])

    return (documents.withColumn("_predicted", predicted(text_col))
            .withColumns({names[0]: F.col("_predicted.language"), names[1]: F.col("_predicted.score")})
            .drop("_predicted"))
