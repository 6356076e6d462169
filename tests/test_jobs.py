"""Download planning, user queries and the jobs that write, on hand-made rows and the smallest snapshot."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from relcat import jobs, schemas
from relcat.plans.catalog import CatalogBuild
from relcat.sources.registry import UnknownDriverError
from relcat.sources.tables import Inputs


def page(*names):
    assets = [{"name": n, "browser_download_url": f"https://x/{n}", "url": f"https://api/{n}", "size": 5, "download_count": 1} for n in names]
    return json.dumps([{"tag_name": "v1.0.0", "name": "", "published_at": "2024-01-01T00:00:00Z", "html_url": "", "draft": False, "assets": assets}])


@pytest.fixture(scope="module")
def inputs(spark):
    """``half`` has one of two files; the only page of ``broken`` is cut off; ``refused`` has a bad URL; ``new`` has no listing."""
    now = datetime(2024, 1, 2)
    drivers = [(n, [f"https://github.com/o/{n}"], None, None, None) for n in ("half", "broken", "new")]
    drivers.append(("refused", ["https://example.com"], None, None, None))
    pages = [("half", page("a.zip", "b.zip", "b.zip")), ("broken", page("a.zip")[:40]), ("refused", page("a.zip"))]
    tables = {
        "driver_registry": drivers,
        "api_responses": [(i, n, f"github_o_{n}", "github", 1, now, body) for i, (n, body) in enumerate(pages)],
        "artifact_files": [(0, "half", "github_o_half", "1.0.0", "a.zip", "/a", 5, now, "00", "00"),
                           (1, "half", "github_o_half", "1.0.0", "b.zip", "/b", 5, now, "11", None)],
    }
    return Inputs(spark, "", {name: spark.createDataFrame(rows, schemas.INPUTS[name]) for name, rows in tables.items()})


def test_options_of_jobs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    build = CatalogBuild.shared(spark, folder)
    assert jobs.filter_symbols(spark, folder, prefixes=[]).count() == build.inputs.export_symbols.count()
    assert {r.symbol[:10] for r in jobs.filter_symbols(spark, folder, prefixes=["AdbcDriver"]).collect()} == {"AdbcDriver"}
    old = {r.artifact_sha256 for r in build.inputs.analysis_cache.where("analysis_version = '1'").collect()}
    files = jobs.split_by_cache(spark, folder, analysis_version="1").collect()
    assert old and all(r.cached == (r.artifact_sha256 in old) for r in files)
    flags = {(r.name, r.release_tag) for r in jobs.mark_latest(spark, folder, "releases").where("is_latest").collect()}
    assert flags == {(r.name, r.latest_tag) for r in jobs.latest_release(spark, folder).collect()}


def test_languages_of_libraries(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    build = CatalogBuild.shared(spark, folder)
    found = {r.library_sha256: r for r in jobs.language_detection_job(spark, folder).collect()}
    votes = {r.library_sha256: r.language for r in jobs.detect_language(spark, folder).collect()}
    assert found.keys() == {r[0] for r in build.indexable_libraries.select("library_sha256").dropna().collect()}
    assert any(r.attempted for r in found.values())
    for key, row in found.items():
        assert row.language == (votes.get(key) if row.attempted else None)
        assert (row.n_strings is not None) == row.attempted
    resolved = jobs.resolve_language(spark, folder)
    assert resolved.count() == build.indexable_libraries.count()


def test_written_figures_and_storage(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    figures = {r.figure: r.row_count for r in jobs.report_site_job(spark, folder).collect()}
    assert figures["library_size_profile"] == jobs.library_size_profile(spark, folder).count()
    assert figures["releases_per_driver"] == jobs.releases_per_driver(spark, folder).count() and len(figures) == 10
    stored = {r.table_name: r for r in jobs.storage_report(spark, folder).collect()}
    assert stored.keys() == set(schemas.CATALOG)
    assert all(r.bytes > 0 and r.size.endswith("B") and r.modified.endswith(" UTC") for r in stored.values())
