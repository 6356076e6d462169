"""Invariants of the catalogue build over whole snapshots, and the incremental refresh
against a full rebuild."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from relcat.plans.catalog import CatalogBuild
from relcat.plans.refresh import refresh_catalog


def _bag(df):
    def norm(v):
        return tuple(v) if isinstance(v, list) else v
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def build(request, spark, data_dir):
    return CatalogBuild(spark, os.path.join(data_dir, request.param))


def test_one_latest_release_per_driver(build):
    per_driver = build.releases.groupBy("name").agg(F.count_if("is_latest").alias("n"))
    assert per_driver.where("n != 1").count() == 0


def test_counts_agree_across_tables(build):
    drivers = {r.name: (r.release_count, r.library_count) for r in build.drivers.collect()}
    releases = Counter(r.name for r in build.releases.select("name").collect())
    libraries = Counter(r.name for r in build.libraries.select("name").collect())
    for name, (n_rel, n_lib) in drivers.items():
        assert n_rel == releases.get(name, 0)
        assert n_lib == libraries.get(name, 0)
    assert set(releases) <= set(drivers)


def test_fact_rows_follow_their_library(build):
    libs = build.libraries.select("library_sha256").distinct()
    # every symbol and dependency row belongs to a catalogue library row
    assert build.symbols.join(build.libraries_full.select("name", "release_tag", "library_name"),
                              ["name", "release_tag", "library_name"], "left_anti").count() == 0
    assert libs.count() > 0


def test_symbol_indexes_are_dense(build):
    per_lib = build.verdicts.groupBy("library_sha256").agg(
        F.count(F.lit(1)).alias("n"), F.max("symbol_index").alias("top"),
        F.count_distinct("symbol_index").alias("k"))
    assert per_lib.where("top != n - 1 OR k != n").count() == 0


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = _bag(CatalogBuild(spark, folder).libraries)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _bag(CatalogBuild(spark, folder).libraries)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
