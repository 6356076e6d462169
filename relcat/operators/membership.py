"""Which rows may have a key of another table, told without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 24  # bits of the map of ids that ``maybe_in`` broadcasts, 2 MB in all


def maybe_in(df: DataFrame, key: str, ids: DataFrame, name: str = "maybe") -> DataFrame:
    """Add a boolean column that is true for every row whose ``key`` is in ``ids`` (first column), and for few others.

    A broadcast bitmap of fixed size tells them, so rows that a join would drop needn't be
    shuffled for it.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(PLACES))

    bits = (ids.select(place(ids.columns[0]).alias("_place"))
            .groupBy(F.bitmap_bucket_number("_place").alias("_part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return (df.join(F.broadcast(bits), F.bitmap_bucket_number(place(key)) == F.col("_part"), "left")
            .withColumn(name, F.coalesce(is_set, F.lit(False))).drop("_part", "_bits"))
