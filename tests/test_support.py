"""API support, stub trend, downloads and source lag on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

from relcat import jobs
from relcat.operators import support


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def rows(df) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


SYMBOLS = "name string, release_tag string, symbol string, is_stub boolean, is_latest boolean"


def test_stub_trend_counts_each_symbol_once(spark):
    releases = spark.createDataFrame([("a", "2", day(2)), ("a", "1", day(1)), ("b", "1", day(1))],
                                     "name string, release_tag string, published_date timestamp")
    symbols = spark.createDataFrame([("a", "1", "f", True, False), ("a", "1", "f", False, False), ("a", "1", "g", None, False),
                                     ("a", "2", "f", False, True)], SYMBOLS)
    assert rows(support.stub_trend(releases, symbols)) == {
        ("a", "1", day(1), 1, 2, 1, 0.5), ("a", "2", day(2), 2, 1, 0, 0.0), ("b", "1", day(1), 1, 0, 0, None)}


def test_support_matrix_has_every_status(spark):
    libraries = spark.createDataFrame([("a", True), ("a", True), ("a", False), ("b", True)], "name string, is_latest boolean")
    symbols = spark.createDataFrame(
        [("a", "1", "f", False, True), ("a", "1", "f", False, True), ("a", "1", "g", True, True), ("a", "1", "h", False, True),
         ("a", "0", "old", False, False)], SYMBOLS)
    assert rows(support.api_support_matrix(libraries, symbols)) == {
        ("a", "f", 2, 2, 0, "implemented"), ("a", "g", 2, 1, 1, "stub"), ("a", "h", 2, 1, 0, "partial"),
        ("b", "f", 1, 0, 0, "missing"), ("b", "g", 1, 0, 0, "missing"), ("b", "h", 1, 0, 0, "missing")}


def test_downloads_count_an_asset_once(spark):
    listed = spark.createDataFrame(
        [("a", "s", "v1", "a_linux_amd64_v1.tar.gz", 5), ("a", "s", "v1", "a_linux_amd64_v1.tar.gz", 6),
         ("a", "s", "v2", "a_linux_amd64_v2.tar.gz", None), ("a", "s", "v1", "a_darwin_arm64_v1.tar.gz", 2),
         ("a", "s", "v1", "notes.txt", 99), ("b", "s", "v1", "b_linux_amd64_v1.tar.gz", 0)],
        "name string, source_id string, tag_name string, artifact_name string, download_count long")
    assert rows(support.platform_downloads(listed)) == {
        ("a", "linux", ("amd64",), 2, 6, 0.75), ("a", "darwin", ("arm64",), 1, 2, 0.25), ("b", "linux", ("amd64",), 1, 0, None)}


def test_lag_of_sources(spark):
    sources = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y"), ("a", "z"), ("b", "x"), ("b", "x")], "name string, source_id string")
    listed = spark.createDataFrame([("a", "x", "1", day(1)), ("a", "y", "1", day(3)), ("a", "y", "1", day(2)), ("b", "x", "1", day(1))],
                                   "name string, source_id string, release_tag string, published_at timestamp")
    unparsable = spark.createDataFrame([("a", "z"), ("a", "x")], "name string, source_id string")
    assert rows(support.source_lag(sources, listed, unparsable)) == {
        ("a", "1", "x", True, day(1), 0), ("a", "1", "y", True, day(2), 86400), ("a", "1", "z", None, None, None)}
    assert ("a", "1", "z", False, None, None) in rows(support.source_lag(sources, listed, unparsable.limit(0)))


def test_size_reports_read_neither_listings_nor_strings(spark, data_dir, tmp_path):
    for name in ("driver_registry", "release_sidecars", "artifact_files", "archive_members"):
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    assert jobs.library_size_profile(spark, str(tmp_path)).count() > 0
    assert jobs.releases_per_driver(spark, str(tmp_path)).count() > 0
