"""Languages, code location, reconciliation, components and changes on hand-made rows."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest

from relcat import jobs, schemas
from relcat.operators import changelog, components, language, symbols
from relcat.plans.catalog import CatalogBuild
from relcat.sources import registry, store
from relcat.sources.tables import Inputs


def rows(df, *columns):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in (df.select(*columns) if columns else df).collect()}


@pytest.fixture(scope="module")
def build(spark):
    """Driver ``ok`` has a file outside its version range; ``refused`` has a bad URL; ``set`` has a configured language."""
    url = ["https://github.com/o/r"]
    files = [("ok", "1.0.0"), ("ok", "2.0.0"), ("refused", "1.0.0"), ("set", "1.0.0")]
    strings = {"ok1.0.0": "runtime.main", "ok2.0.0": "rust_panic", "refused1.0.0": "runtime.main", "set1.0.0": "rust_panic"}
    tables = {
        "driver_registry": [("ok", url, ">=2.0.0", None, None), ("refused", ["https://example.com"], None, None, None),
                            ("set", url, None, None, "GO"), ("empty", url, None, None, "C++")],
        "artifact_files": [(i, n, "github_o_r", v, f"{n}_linux_amd64_{v}.zip", f"/{i}", 1, datetime(2024, 1, 1), n + v, None) for i, (n, v) in enumerate(files)],
        "archive_members": [(n + v, 0, "lib.so", 10, "lib" + n + v) for n, v in files],
        "binary_strings": [("lib" + key, 0, text) for key, text in strings.items()],
        "release_sidecars": [], "api_responses": [],
        "repo_languages": [("o/r", "ok", {}, "Rust"), ("o/s", "refused", {}, "Go"), ("o/t", "set", {}, "c")],
    }
    made = {name: spark.createDataFrame(data, schemas.INPUTS[name]) for name, data in tables.items()}
    return CatalogBuild(spark, "", inputs=Inputs(spark, "", made))


def test_one_driver(build):
    assert rows(registry.select_driver(build.registry, "set"), "name") == {("set",)}
    with pytest.raises(registry.UnknownDriverError):
        registry.select_driver(build.registry, "Set")


@pytest.mark.parametrize("text,valid", [("*", True), ("1.*", True), (">=1.0.0-rc.0", True), ("1.0.0+01", True), ("*, >=1.0.0", False),
                                        (">=*", False), ("*.*", False), (">=1.0.0-01", False)])
def test_version_ranges(spark, text, valid):
    drivers = spark.createDataFrame([("d", ["https://github.com/o/r"], text, None, None)], schemas.DRIVER_REGISTRY)
    assert registry.registry_rejects(drivers).isEmpty() == valid


def test_code_location_equals_a_search(spark):
    rng = random.Random(2)
    sections = [("l", s, i, f".{i}", rng.randrange(0, 900), rng.choice([0, 40, 200]), rng.choice([0, 30, 300]), rng.randrange(5000), rng.random() < 0.8)
                for s in (0, 1) for i in range(9)]  # with gaps and overlaps
    exports = [("l", "d", s, i, f"f{i}", rng.randrange(0, 1100), rng.choice([None, 0, 9, 80]), i % 7 > 0, None, "x86_64", bytes(range(50)))
               for s in (0, 1, 2) for i in range(150)]
    expected = set()
    for lib, _, s, i, _, address, size, defined, _, _, code in exports:
        hit = next((h for h in sections if h[1] == s and h[8] and h[4] <= address < h[4] + h[5]), None)
        if hit:
            inside = address - hit[4]
            n = max(0, min(50, hit[5] - inside, hit[6] - inside, 50 if size is None else size))
            found = (hit[2], hit[7] + inside, n, code[:n] if n else None)
        if defined:
            expected.add((s, i, *(found if hit else (None,) * 4)))
    got = symbols.locate_code(spark.createDataFrame(exports + exports[:9], schemas.EXPORT_SYMBOLS),
                              spark.createDataFrame(sections + sections[:3], schemas.LIBRARY_SECTIONS))
    assert got.count() == len(expected)
    assert {(r.slice, r.ordinal, r.section_index, r.file_offset, r.code_size, r.code and bytes(r.code)) for r in got.collect()} == expected


def test_reconciliation_has_every_status(spark):
    assets = [("a", "s", "1", "ok", 5, "AB"), ("a", "s", "1", "ok", 5, "AB"), ("a", "s", "1", "missing", 5, None), ("a", "s", "1", "size", 5, None),
              ("a", "s", "1", "digest", 5, "ab"), ("a", "s", "1", "unknown", None, None)]
    files = [("a", "s", "1", n, 5, d) for n, d in (("ok", "ab"), ("digest", "ff"), ("unlisted", "ab"), ("unknown", "ab"))]
    files += [("a", "s", "1", "size", 6, "ab"), ("a", "bad", "1", "f", 5, "ab"), ("a", None, "1", "flat", 5, "ab"), ("a", None, "1", "flat", 5, "ab")]
    keys = "name string, source_id string, release_tag string, artifact_name string, "
    got = store.reconcile(spark.createDataFrame(assets, keys + "size long, sha256 string"),
                          spark.createDataFrame(files, keys + "size_bytes long, artifact_sha256 string"),
                          spark.createDataFrame([("a", "bad"), ("a", "bad")], "name string, source_id string"))
    assert rows(got, "artifact_name", "asset_count", "file_count", "status") == {
        ("ok", 2, 1, "ok"), ("missing", 1, 0, "missing"), ("size", 1, 1, "size_mismatch"), ("digest", 1, 1, "digest_mismatch"),
        ("unlisted", 0, 1, "unlisted"), ("unknown", 1, 1, "ok"), ("f", 0, 1, "unchecked"), ("flat", 0, 2, "unlisted")}


def test_components(spark):
    strings = [("l1", "/b/.cargo/registry/src/index-1a/sha-1-0.10.1/src/lib.rs"), ("l2", "/b/.cargo/registry/src/index-1a/sha-1-0.10.1/x"),
               ("l1", "x/.cargo/registry/src/i/a-1.0.0/.cargo/registry/src/i/b-2.0.0-rc.1/y"), ("l1", "/.cargo/registry/src/i/none/x"),
               ("l1", "/.cargo/registry/src/i/-1.0-2.0/x"), ("l1", "/.cargo/registry/src/i/open-1.0")]
    libraries = spark.createDataFrame([("d", "1", "l1"), ("d", "1", "l1"), ("d", "1", "l2")], "name string, release_tag string, library_sha256 string")
    linked = spark.createDataFrame([("d", "1", "l1", "libz.so", False), ("d", "1", "l1", "libz.so", False), ("d", "1", "l2", "libc.so", True)],
                                   "name string, release_tag string, library_sha256 string, dependency_basename string, is_system boolean")
    got = components.bill_of_materials(libraries, linked, spark.createDataFrame(strings, "library_sha256 string, value string"))
    assert rows(got, "kind", "component", "component_version", "library_count") == {
        ("linked", "libz.so", None, 1), ("crate", "sha-1", "0.10.1", 2), ("crate", "a", "1.0.0", 1), ("crate", "b", "2.0.0-rc.1", 1)}


def test_changes_between_releases(spark):
    key = "name string, release_tag string, "
    releases = spark.createDataFrame([("d", "2", datetime(2024, 1, 1)), ("d", "1", datetime(2024, 1, 1)), ("d", "3", datetime(2024, 1, 2)), ("e", "9", datetime(2024, 1, 1))],
                                     key + "published_date timestamp")
    libraries = spark.createDataFrame([("d", "1", "linux", ["amd64"], 10), ("d", "2", "linux", ["amd64", "arm64"], 7), ("d", "2", "linux", ["amd64"], 8),
                                       ("d", "3", "linux", ["arm64", "amd64"], 8), ("e", "9", "linux", ["arm64"], 1)], key + "os string, arch array<string>, library_size_bytes long")
    facts = [("d", "1", "f", True), ("d", "1", "g", False), ("d", "1", "old", False), ("d", "2", "f", False), ("d", "2", "g", False), ("d", "2", "g", True),
             ("d", "2", "new", True), ("d", "3", "f", False), ("d", "3", "g", True), ("d", "3", "new", True)]
    linked = [("d", "1", "libz.so", False), ("d", "2", "libq.so", False), ("d", "2", "libb.so", False), ("d", "2", "libc.so", True),
              ("d", "3", "libq.so", False), ("d", "3", "libb.so", False)]
    got = changelog.release_changes(releases, libraries, spark.createDataFrame(facts, key + "symbol string, is_stub boolean"),
                                    spark.createDataFrame(linked, key + "dependency_basename string, is_system boolean"))
    assert rows(got) == {("d", "1", *[None] * 10), ("e", "9", *[None] * 10),
                         ("d", "2", "1", ("linux/arm64",), (), 1, 1, 1, 1, ("libb.so", "libq.so"), ("libz.so",), -2),
                         ("d", "3", "2", (), (), 0, 0, 0, 0, (), (), 0)}


def test_exploring_reads_neither_listings_nor_strings(spark, data_dir, tmp_path):
    for file in os.listdir(f"{data_dir}/sf0.001"):
        if file not in ("binary_strings.parquet", "api_responses.parquet"):
            os.symlink(f"{data_dir}/sf0.001/{file}", tmp_path / file)
    for job in (jobs.filter_equals, jobs.filter_any_of, jobs.facet_counts, jobs.option_counts, jobs.index_totals, jobs.canonical_order, jobs.page,
                jobs.mark_latest, jobs.adoption_timeline, jobs.missing_drivers):
        job(spark, str(tmp_path)).collect()
