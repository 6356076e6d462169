"""How far drivers support the API, and how their builds reach users.

Per-release and per-driver figures are counted from rows already grouped by symbol or asset,
so a driver with many releases spreads over all tasks until its few figures are added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relcat.functions import assets


def stub_trend(releases: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per release in date order: its distinct API symbols and the share that are stubs.

    A symbol is a stub if it is one in any row of the release. Releases without symbols have
    counts of 0 and a NULL share. The window that numbers releases runs over release rows only.
    """
    per_symbol = symbols.groupBy("name", "release_tag", "symbol").agg(F.bool_or("is_stub").alias("stub"))
    counts = per_symbol.groupBy("name", "release_tag").agg(
        F.count(F.lit(1)).alias("symbol_count"), F.count_if("stub").alias("stub_count"))
    number = F.row_number().over(Window.partitionBy("name").orderBy("published_date", "release_tag"))
    return (releases.select("name", "release_tag", "published_date", number.cast("bigint").alias("release_number"))
            .join(counts, ["name", "release_tag"], "left")
            .fillna(0, ["symbol_count", "stub_count"])
            .withColumn("stub_share", F.when(F.col("symbol_count") > 0, F.col("stub_count") / F.col("symbol_count")))
            .orderBy("name", "release_number"))


def api_support_matrix(libraries: DataFrame, symbols: DataFrame) -> DataFrame:
    """For each driver and each API symbol that any driver's latest release exports: is it
    implemented, a stub, missing, or does that differ between the driver's libraries?

    The result itself has a row for every pair of driver and symbol. Both lists are small: the
    configured drivers, and the function names of one API.
    """
    drivers = libraries.where("is_latest").groupBy("name").agg(F.count(F.lit(1)).alias("library_count"))
    exported = symbols.where("is_latest").groupBy("name", "symbol").agg(
        F.count(F.lit(1)).alias("exported_count"), F.count_if("is_stub").alias("stub_count"))
    status = (F.when(F.col("exported_count") == 0, "missing")
              .when(F.col("exported_count") == F.col("stub_count"), "stub")
              .when((F.col("exported_count") == F.col("library_count")) & (F.col("stub_count") == 0), "implemented")
              .otherwise("partial"))
    return (drivers.crossJoin(exported.select("symbol").distinct())
            .join(exported, ["name", "symbol"], "left")
            .fillna(0, ["exported_count", "stub_count"])
            .select("name", "symbol", "library_count", "exported_count", "stub_count", status.alias("status")))


def platform_downloads(listed: DataFrame) -> DataFrame:
    """Downloads of each driver's builds per platform, and each platform's share of them.

    ``listed`` has code-host assets. An asset counts once, with its highest count, however often
    it is listed. Only archives and libraries of a known platform count.
    """
    once = listed.groupBy("name", "source_id", "tag_name", "artifact_name").agg(
        F.coalesce(F.max("download_count"), F.lit(0)).alias("count"))
    platforms = assets.classify(once.select("artifact_name").distinct())
    platforms = platforms.where(assets.is_indexable(F.col("file_format"), F.col("os"), F.col("arch")))
    per_platform = once.join(platforms, "artifact_name").groupBy("name", "os", "arch").agg(
        F.count(F.lit(1)).alias("asset_count"), F.sum("count").alias("downloads"))
    total = F.sum("downloads").over(Window.partitionBy("name"))
    return per_platform.withColumn("share", F.when(total > 0, F.col("downloads") / total))


def source_lag(sources: DataFrame, listed: DataFrame, unparsable: DataFrame) -> DataFrame:
    """For drivers published at several sources: when each release reached each source.

    ``listed`` has assets with their ``release_tag``; ``unparsable`` has the name and source of
    listings that can't be read. ``listed`` in the result is false if the source lacks the
    release, and NULL if an unreadable listing may hold it. ``lag_seconds`` counts from the
    release's earliest date at any source.
    """
    pairs = sources.select("name", "source_id").distinct()
    several = pairs.groupBy("name").count().where("count > 1")
    pairs = pairs.join(several, "name", "left_semi")
    seen = (listed.join(pairs, ["name", "source_id"], "left_semi").groupBy("name", "release_tag", "source_id")
            .agg(F.min("published_at").alias("published_at")).withColumn("seen", F.lit(True)))
    expected = seen.select("name", "release_tag").distinct().join(pairs, "name").withColumn("seen", F.lit(False))
    every = seen.unionByName(expected, allowMissingColumns=True).groupBy("name", "release_tag", "source_id").agg(
        F.min("published_at").alias("published_at"), F.bool_or("seen").alias("seen"))
    unread = unparsable.select("name", "source_id").distinct().withColumn("unread", F.lit(True))
    first = F.min("published_at").over(Window.partitionBy("name", "release_tag"))
    return every.join(unread, ["name", "source_id"], "left").select(
        "name", "release_tag", "source_id",
        F.when(F.col("seen"), True).when(F.col("unread").isNull(), False).alias("listed"),
        "published_at", F.timestamp_diff("SECOND", first, "published_at").alias("lag_seconds"))
