"""What changed from each release to the next: platforms, API symbols, dependencies and size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relcat.operators.positions import rank_by


def previous_releases(releases: DataFrame) -> DataFrame:
    """(name, release_tag, previous_tag): the driver's release just before, by date and then key.

    Releases are numbered in one distributed sort and joined to their predecessor, so the
    releases of a driver never gather in one task.
    """
    ranked = rank_by(releases.select("name", "published_date", "release_tag"),
                     [F.col("name").asc(), F.col("published_date").asc(), F.col("release_tag").asc()])
    before = ranked.select("name", F.col("release_tag").alias("previous_tag"), (F.col("rank") + 1).alias("rank"))
    return ranked.join(before, ["name", "rank"], "left").select("name", "release_tag", "previous_tag")


def release_changes(releases: DataFrame, libraries: DataFrame, symbols: DataFrame, dependencies: DataFrame) -> DataFrame:
    """One row per release with what its binaries gained and lost against the release before.

    Platforms are texts ``os/arch``; dependencies are base names of third-party libraries;
    a symbol is a stub in a release if any of its rows is. ``newly_stubbed`` and
    ``newly_implemented`` count symbols of both releases. ``size_change`` compares the largest
    libraries. Arrays are sorted, and empty without changes; a driver's first release has NULL
    in all of these columns.

    Every fact is written down twice, for its own release and as the past of the next one.
    One grouping then finds what is on one side only, for all kinds of facts together.
    """
    key = ["name", "release_tag"]
    nothing = F.lit(None).cast("boolean")

    def facts(rows: DataFrame, kind: str, value: Column, stub: Column = nothing) -> DataFrame:
        found = rows.select(*key, F.lit(kind).alias("kind"), value.alias("value"), stub.alias("stub"))
        return found.groupBy(*key, "kind", "value").agg(F.bool_or("stub").alias("stub"))

    platforms = libraries.select(*key, "os", F.explode("arch").alias("arch"))
    now = (facts(platforms, "platform", F.concat_ws("/", "os", "arch"))
           .unionByName(facts(symbols, "symbol", F.col("symbol"), F.col("is_stub")))
           .unionByName(facts(dependencies.where("not is_system"), "dependency", F.col("dependency_basename"))))
    steps = previous_releases(releases)
    later = steps.where("previous_tag is not null").select("name", F.col("release_tag").alias("_next"), F.col("previous_tag").alias("release_tag"))
    past = now.join(later, key).drop("release_tag").withColumnRenamed("_next", "release_tag")
    both = now.withColumn("new", F.lit(True)).unionByName(past.withColumn("new", F.lit(False)))
    changes = both.groupBy(*key, "kind", "value").agg(
        F.bool_or("new").alias("now"), F.bool_or(~F.col("new")).alias("before"),
        F.bool_or(F.when(F.col("new"), F.col("stub"))).alias("stub_now"),
        F.bool_or(F.when(~F.col("new"), F.col("stub"))).alias("stub_before"))

    added, removed = F.col("now") & ~F.col("before"), F.col("before") & ~F.col("now")
    kept = F.col("now") & F.col("before") & (F.col("kind") == "symbol")
    changes = changes.where(added | removed | (kept & ~F.col("stub_now").eqNullSafe(F.col("stub_before"))))

    def names(kind: str, side: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(side & (F.col("kind") == kind), F.col("value"))))

    stub_now, stub_before = (F.coalesce(c, F.lit(False)) for c in ("stub_now", "stub_before"))
    symbol = F.col("kind") == "symbol"
    columns = {
        "added_platforms": names("platform", added), "removed_platforms": names("platform", removed),
        "added_symbols": F.count_if(added & symbol), "removed_symbols": F.count_if(removed & symbol),
        "newly_stubbed": F.count_if(kept & stub_now & ~stub_before), "newly_implemented": F.count_if(kept & stub_before & ~stub_now),
        "added_dependencies": names("dependency", added), "removed_dependencies": names("dependency", removed)}
    totals = changes.groupBy(*key).agg(*[c.alias(name) for name, c in columns.items()])

    largest = libraries.groupBy(*key).agg(F.max("library_size_bytes").alias("largest"))
    before = largest.select("name", F.col("release_tag").alias("previous_tag"), F.col("largest").alias("_before"))
    has_past = F.col("previous_tag").isNotNull()
    empty = {name: F.array().cast("array<string>") if "platforms" in name or "dependencies" in name else F.lit(0).cast("bigint") for name in columns}
    return (steps.join(totals, key, "left").join(largest, key, "left").join(before, ["name", "previous_tag"], "left")
            .select(*key, "previous_tag", *[F.when(has_past, F.coalesce(name, empty[name])).alias(name) for name in columns],
                    (F.col("largest") - F.col("_before")).alias("size_change")))
