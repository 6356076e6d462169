"""Mix sources to target weights: rake token weights to marginals, then sample by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from relcat.llm.tables import cut


def smoothed_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares of a margin: its present shares to the given power, so that small groups gain."""
    sizes = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    return sizes.select(margin, (F.col("size") / total).alias("share"))


def rake(cells: DataFrame, margins: list[str], targets: dict[str, DataFrame], rounds: int = 8) -> DataFrame:
    """Iterative proportional fitting of the cells' ``tokens`` to the target shares of each margin.

    ``targets`` has (margin, share) rows. Adds ``weight``, by which a cell's tokens are to be
    multiplied. The total stays. A group without a target gets weight 0; a target without tokens
    can't be met and is shared out in proportion. Each step is a Spark job over the cells, which are far fewer than
    documents.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = cells.withColumn("weight", F.lit(1.0))
    for _ in range(rounds):
        for margin in margins:
            now = fitted.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now"))
            factor = (now.join(targets[margin], margin, "left")
                      .select(margin, F.coalesce(F.col("share") * total / F.nullif("now", F.lit(0.0)), F.lit(0.0)).alias("factor")))
            fitted = cut(fitted.join(factor, margin).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor"), "raked")
    reached = fitted.agg(F.sum(F.col("tokens") * F.col("weight"))).first()[0] or 1.0
    return fitted.withColumn("weight", F.col("weight") * (total / reached))


def mix(documents: DataFrame, margins: dict[str, Column], power: float = 0.7, targets: dict[str, DataFrame] | None = None,
        share: float = 1.0, seed: int = 17, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sample documents so that tokens meet the target share of every margin.

    ``margins`` names each margin and the expression that gives a document's group, such as its
    source; null is a group of its own. Targets default to the present shares to the given
    ``power``. Tokens are words between white space, and ``share`` is how many tokens to
    draw in all, relative to those there are.

    A document is drawn ``copies`` times: the whole part of its weight, and once more with the
    probability of the rest. Its draw depends on its id, text and ``seed`` only, so equal rows are
    drawn alike and a rerun gives the same sample. Returns the drawn documents with all their
    columns, ``weight`` and ``copies`` (columns of these names are replaced). Empty and null texts
    have no tokens but are drawn by the weight of their group. An empty table gives an empty result.
    """
    named = {f"_{k}": F.coalesce(v.cast("string"), F.lit("\0")) for k, v in margins.items()}
    keys = list(named)
    grouped = documents.drop("weight", "copies").withColumns(named)
    tokens = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit("[^\\x09-\\x0D\\x20]+"))
    cells = cut(grouped.groupBy(*keys).agg(F.sum(tokens).cast("double").alias("tokens")), "cells")
    wanted = {k: (targets[k[1:]].select(F.coalesce(F.col(k[1:]).cast("string"), F.lit("\0")).alias(k), "share")
                  if targets and k[1:] in targets else cut(smoothed_targets(cells, k, power), "targets")) for k in keys}
    weights = cut(rake(cells, keys, wanted).drop("tokens"), "cell-weights")
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (grouped.join(weights, keys).withColumn("weight", F.col("weight") * share)
            .withColumn("copies", (F.floor("weight") + (drawn < F.col("weight") - F.floor("weight")).cast("int")).cast("int"))
            .where("copies > 0").drop(*keys))
