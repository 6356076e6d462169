"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from relcat.llm.tables import cut, discard


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (columns a, b; long), component_id being its smallest id.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours. Long chains shrink by a constant factor each
    time, and no step gathers a node's neighbours in one place: each takes a minimum, which
    Spark pre-aggregates, and joins it back. Links of a node to itself and repeated links
    count once; an empty table gives an empty result.
    """
    edges = cut(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u <> v").distinct())
        before, edges = edges, cut(small, "links")
        discard(before)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()))
