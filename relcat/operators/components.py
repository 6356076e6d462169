"""The components inside each release's libraries, for licence and vulnerability checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Looks ahead only, so that paths which overlap in one string are all found.
_CRATE_PATH = r"/(?=\.cargo/registry/src/[^/]+/([^/]+)/)"
# Name and version, parted at the first hyphen before digits, a dot and a digit.
_CRATE = r"^((?:(?!-[0-9]+\.[0-9]).)+)-([0-9]+\.[0-9].*)$"


def crates(strings: DataFrame) -> DataFrame:
    """(library_sha256, component, component_version) of the Rust crates compiled into each library.

    They are read off the source paths that a build leaves among a library's strings, such as
    ``/.cargo/registry/src/index-1a/sha-1-0.10.1/src/lib.rs``. Folders without a version are skipped.
    """
    folders = (strings.where(F.col("value").contains("/.cargo/registry/src/"))
               .select("library_sha256", F.explode(F.regexp_extract_all("value", F.lit(_CRATE_PATH), 1)).alias("folder")))
    return folders.where(F.col("folder").rlike(_CRATE)).select(
        "library_sha256", F.regexp_extract("folder", _CRATE, 1).alias("component"),
        F.regexp_extract("folder", _CRATE, 2).alias("component_version")).distinct()


def bill_of_materials(libraries: DataFrame, linked: DataFrame, strings: DataFrame) -> DataFrame:
    """Components per release, with the number of different libraries that have each.

    ``linked`` has the link rows of each library row (``is_system`` and ``dependency_basename``); the
    third-party ones count, with a NULL version. Components are reduced to one row per library
    before they meet the releases that ship it.
    """
    shipped = libraries.select("name", "release_tag", "library_sha256").distinct()
    third_party = linked.where("not is_system").select(
        "name", "release_tag", "library_sha256", F.lit("linked").alias("kind"),
        F.col("dependency_basename").alias("component"), F.lit(None).cast("string").alias("component_version")).distinct()
    compiled = shipped.join(crates(strings), "library_sha256").withColumn("kind", F.lit("crate"))
    return third_party.unionByName(compiled).groupBy("name", "release_tag", "kind", "component", "component_version").agg(
        F.count(F.lit(1)).alias("library_count"))
