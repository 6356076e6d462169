"""The language branch: strings of every new library to per-library votes, reusing
stored results.

Detection runs only for libraries used by a driver without a configured language; the
others are recorded as not attempted, so a later run (for example after the
configuration drops the language) detects them then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relcat.plans.catalog import CatalogBuild
from relcat.plans.refresh import CURRENT_VERSION, FactStore, detected_languages


def language_detection_job(spark: SparkSession, folder: str, state_root: str,
                           version: str = CURRENT_VERSION) -> DataFrame:
    """Per library of an indexable file: whether detection was attempted, the language, the
    votes and the number of strings (NULL where it wasn't)."""
    build = CatalogBuild(spark, folder)
    detected = detected_languages(build, FactStore(spark, state_root, version))
    attempted = build.detection_targets.withColumn("attempted", F.lit(True)).join(detected, "library_sha256", "left")
    # A library without strings has no stored facts; its votes are zero.
    votes = ["rust_votes", "cpp_votes", "c_votes", "go_votes", "n_strings"]
    attempted = attempted.fillna(0, votes)
    libraries = build.indexable_libraries.select("library_sha256").where("library_sha256 is not null").distinct()
    return libraries.join(attempted, "library_sha256", "left").select(
        "library_sha256", F.coalesce("attempted", F.lit(False)).alias("attempted"), "language", *votes)
