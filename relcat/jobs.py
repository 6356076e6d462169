"""Ready-to-run jobs over one landed snapshot folder.

Each function takes a Spark session and the folder holding the input tables
(``driver_registry.parquet``, ``artifact_files.parquet``, ...) and returns a DataFrame with
the columns documented on it. Jobs that write (the catalogue build, refresh, stream,
download plan, language branch and report site) put their output under a fresh folder in
the session's shared checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relcat.functions import assets, tags
from relcat.operators import changelog, components, explore, links, releases, reports
from relcat.operators import language as lang_ops
from relcat.operators import support
from relcat.operators import symbols as sym_ops
from relcat.plans import download as dl
from relcat.plans import language as lang_plan
from relcat.plans import refresh as refresh_plan
from relcat.plans import report as report_plan
from relcat.plans.catalog import CatalogBuild, write_catalog
from relcat.session import scratch_path
from relcat.sources import index, listings, registry, store
from relcat.sources.tables import Inputs
from relcat.streaming import ingest
from relcat.streaming import releases as feed

# ---- sources and registry ----------------------------------------------------------------


def registry_sources(spark: SparkSession, folder: str) -> DataFrame:
    """name, source_pos, kind, repo_owner, repo_name, source_id of every valid driver."""
    return registry.registry_sources(Inputs(spark, folder).driver_registry)


def registry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """name, stage, reason of every driver refused by registry validation."""
    return registry.registry_rejects(Inputs(spark, folder).driver_registry)


def select_driver(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The registry row of one driver (all rows without a name); unknown names fail."""
    return registry.select_driver(Inputs(spark, folder).driver_registry, name)


def github_assets(spark: SparkSession, folder: str) -> DataFrame:
    return listings.github_assets(Inputs(spark, folder).api_responses).select(*listings.ASSET_COLUMNS)


def pypi_assets(spark: SparkSession, folder: str) -> DataFrame:
    return listings.pypi_assets(Inputs(spark, folder).api_responses).select(*listings.ASSET_COLUMNS)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    responses = Inputs(spark, folder).api_responses
    return listings.union_sources(listings.github_assets(responses), listings.pypi_assets(responses))


def normalize_tags(spark: SparkSession, folder: str) -> DataFrame:
    """tag_name, release_tag, version per distinct raw tag of the listings."""
    raw = union_sources(spark, folder).select("tag_name").distinct()
    key, version = tags.normalize_tag(F.col("tag_name"))
    return raw.select("tag_name", key.alias("release_tag"), version.alias("version"))


def _all_driver_settings(spark: SparkSession, folder: str) -> DataFrame:
    return registry.driver_settings(Inputs(spark, folder).driver_registry, validated=False)


def filter_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Listed assets whose version passes the driver's range (unparsable versions kept)."""
    keyed = dl.keyed_assets(union_sources(spark, folder))
    kept = releases.filter_versions(keyed, _all_driver_settings(spark, folder))
    return kept.select("name", "source_id", "tag_name", "release_tag", "version", "published_at",
                       "artifact_name", "size")


def filter_artifact_names(spark: SparkSession, folder: str) -> DataFrame:
    """Listed assets whose file name matches the driver's artifact glob."""
    kept = dl.filter_artifact_names(union_sources(spark, folder), _all_driver_settings(spark, folder))
    return kept.select("name", "source_id", "tag_name", "artifact_name", "size")


def plan_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return dl.DownloadPlan(spark, folder).plan


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    return dl.DownloadPlan(spark, folder).report


def download_planning_job(spark: SparkSession, folder: str, driver: str | None = None) -> DataFrame:
    """The download job of all drivers or of one, writing plan, report and rejects; returns the written plan."""
    return dl.download_planning_job(spark, folder, out=scratch_path(spark, "download-plan"), driver=driver)


# ---- artifact store ------------------------------------------------------------------------


def scan_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).scanned.select(
        "file_id", "name", "source_id", "release_tag", "artifact_name", "path", "size_bytes",
        "artifact_sha256")


def release_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return store.release_metadata(Inputs(spark, folder).release_sidecars)


def release_metadata_upsert(spark: SparkSession, folder: str,
                            first_load_before: str = "2023-01-01 00:00:00") -> DataFrame:
    """Metadata built in two loads: sidecars written before ``first_load_before``, then
    an upsert of all sidecars; equals a single build over all of them."""
    sidecars = Inputs(spark, folder).release_sidecars
    early = sidecars.where(F.col("written_at") < F.lit(first_load_before).cast("timestamp"))
    existing = store.release_metadata_upsert(None, early)
    return store.release_metadata_upsert(existing, sidecars)


def verify_checksums(spark: SparkSession, folder: str) -> DataFrame:
    scanned = CatalogBuild.shared(spark, folder).scanned
    return store.verify_checksums(scanned).select("file_id", "path", "artifact_sha256", "expected", "status")


def checksum_audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    scanned = CatalogBuild.shared(spark, folder).scanned
    return store.checksum_audit_summary(store.verify_checksums(scanned))


def store_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the sources list against what the store holds: a status for every asset and file."""
    inputs = Inputs(spark, folder)
    listed = listings.github_assets(inputs.api_responses).unionByName(listings.pypi_assets(inputs.api_responses))
    return store.reconcile(listed.withColumn("release_tag", tags.normalize_tag(F.col("tag_name"))[0]),
                           store.scan_artifacts(inputs.artifact_files), listings.listing_rejects(inputs.api_responses))


def merge_releases(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).merged.select(
        "file_id", "name", "release_tag", "artifact_name", "published_at", "html_url")


def classify_assets(spark: SparkSession, folder: str) -> DataFrame:
    names = Inputs(spark, folder).artifact_files.select("artifact_name").distinct()
    return assets.classify(names).select("artifact_name", "os", "arch", "file_version", "file_format")


def _indexable_scanned(build: CatalogBuild) -> DataFrame:
    c = build.scanned_classified
    return c.where(assets.is_indexable(F.col("file_format"), F.col("os"), F.col("arch")))


def filter_indexable(spark: SparkSession, folder: str) -> DataFrame:
    return _indexable_scanned(CatalogBuild.shared(spark, folder)).select(
        "file_id", "name", "release_tag", "artifact_name", "os", "arch", "file_format")


def split_by_cache(spark: SparkSession, folder: str, analysis_version: str = refresh_plan.CURRENT_VERSION) -> DataFrame:
    """Whether each indexable file has an analysis of the given version that can be used again."""
    build = CatalogBuild.shared(spark, folder)
    return refresh_plan.split_by_cache(_indexable_scanned(build), build.inputs.analysis_cache, analysis_version)


def analysis_cache_upsert(spark: SparkSession, folder: str) -> DataFrame:
    build = CatalogBuild.shared(spark, folder)
    cache = build.inputs.analysis_cache
    split = refresh_plan.split_by_cache(_indexable_scanned(build), cache)
    return refresh_plan.analysis_cache_upsert(cache, split.where(~F.col("cached")), build.as_of)


def unpack_libraries(spark: SparkSession, folder: str) -> DataFrame:
    """The library of each opened archive. Archives without one are in ``build_rejects_table``."""
    return CatalogBuild.shared(spark, folder).unpacked


# ---- binaries: symbols, stubs, links, strings ---------------------------------------------


def scan_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The symbol table of every library slice, with recorded copies collapsed."""
    exports = Inputs(spark, folder).export_symbols.dropDuplicates(["library_sha256", "slice", "ordinal"])
    return exports.select("library_sha256", "slice", "ordinal", "symbol", "address", "size",
                          "is_defined", "binding", "machine")


def locate_code(spark: SparkSession, folder: str) -> DataFrame:
    """Section, file offset and up to 50 code bytes of every defined symbol."""
    inputs = Inputs(spark, folder)
    return sym_ops.locate_code(inputs.export_symbols, inputs.library_sections)


def filter_symbols(spark: SparkSession, folder: str, prefixes: Sequence[str] = sym_ops.DEFAULT_PREFIXES) -> DataFrame:
    """Symbols whose name starts with any of the prefixes; without prefixes, all of them."""
    build = CatalogBuild.shared(spark, folder)
    return sym_ops.filter_symbols(build.inputs.export_symbols, build.darwin_libraries, prefixes).select(
        "library_sha256", "slice", "ordinal", "symbol", "is_defined")


def union_slices(spark: SparkSession, folder: str) -> DataFrame:
    return sym_ops.union_slices(CatalogBuild.shared(spark, folder).filtered_exports)


def number_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).verdicts.select("library_sha256", "symbol", "symbol_index")


def classify_stubs(spark: SparkSession, folder: str) -> DataFrame:
    return sym_ops.classify_stubs(Inputs(spark, folder).export_symbols).select(
        "library_sha256", "slice", "ordinal", "constant_return")


def decode_status(spark: SparkSession, folder: str) -> DataFrame:
    classified = sym_ops.classify_stubs(Inputs(spark, folder).export_symbols)
    return sym_ops.decode_status(classified).select(
        "library_sha256", "slice", "ordinal", "constant_return", "return_status", "is_stub")


def attach_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).verdicts


def scan_imports(spark: SparkSession, folder: str) -> DataFrame:
    return links.scan_imports(Inputs(spark, folder).link_entries)


def check_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Link lists that all slices share. Libraries whose slices differ are in ``build_rejects_table``."""
    return CatalogBuild.shared(spark, folder).checked_links[0]


def classify_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    build = CatalogBuild.shared(spark, folder)
    holders = build.opened_files.where(F.col("os").isNotNull()).select("artifact_sha256", "os")
    library_os = build.unpacked.join(holders, "artifact_sha256", "inner").select("library_sha256", "os")
    return links.classify_dependencies(build.checked_links[0], library_os)


def extract_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Printable runs of four or more characters of every library, repeats kept."""
    strings = Inputs(spark, folder).binary_strings
    return strings.where(F.length("value") >= 4).select("library_sha256", "offset", "value")


# ---- language --------------------------------------------------------------------------------


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    build = CatalogBuild.shared(spark, folder)
    return lang_ops.detect_language(build.inputs.binary_strings, build.unpacked)


def resolve_language(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).languages


def primary_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver, its most frequent library language (or NULL)."""
    return CatalogBuild.shared(spark, folder).primary_languages


def top_repo_language(spark: SparkSession, folder: str) -> DataFrame:
    return lang_ops.top_repo_language(Inputs(spark, folder).repo_languages)


def audit_labels(spark: SparkSession, folder: str, mode: str = "normalised") -> DataFrame:
    build = CatalogBuild.shared(spark, folder)
    return lang_ops.audit_labels(build.primary_languages, build.inputs.repo_languages, mode)


def language_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    return lang_plan.language_detection_job(spark, folder, scratch_path(spark, "language-state"))


# ---- the catalogue -----------------------------------------------------------------------------


def build_libraries_table(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).libraries


def build_releases_table(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).releases.orderBy("name", "release_tag")


def build_drivers_table(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).drivers.orderBy("name")


def build_symbols_table(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).symbols


def build_dependencies_table(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).dependencies


def build_rejects_table(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that the catalogue build refuses, with stage and reason."""
    return CatalogBuild.shared(spark, folder).rejects


def flag_prereleases(spark: SparkSession, folder: str) -> DataFrame:
    keys = CatalogBuild.shared(spark, folder).merged.select("release_tag").distinct()
    version = tags.parse_version(F.col("release_tag"))
    return keys.select("release_tag", version.alias("version"),
                       tags.is_prerelease(version).alias("is_prerelease"))


def latest_release(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogBuild.shared(spark, folder).latest


def mark_latest(spark: SparkSession, folder: str, table: str = "libraries") -> DataFrame:
    """(name, release_tag, is_latest) of every row of a catalogue table other than drivers."""
    build = CatalogBuild.shared(spark, folder)
    rows = build.flagged_rows if table == "libraries" else build.table(table)
    return rows.select("name", "release_tag", "is_latest")


def release_span(spark: SparkSession, folder: str) -> DataFrame:
    return releases.release_span(CatalogBuild.shared(spark, folder).releases)


def release_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return releases.release_rollup(CatalogBuild.shared(spark, folder).flagged_rows)


def catalog_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the catalogue; returns the row count of each written table."""
    root = scratch_path(spark, "catalog")
    write_catalog(CatalogBuild.shared(spark, folder), root)
    return reports.index_totals(index.open_index(spark, root, register_views=False))


def open_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalogue, reopen it with fixed schemas and count the rows of each table."""
    root = scratch_path(spark, "catalog")
    write_catalog(CatalogBuild.shared(spark, folder), root)
    tables = index.open_index(spark, root)
    return reports.index_totals(tables)


# Example parameterised question over the catalogue tables.
LIBRARIES_BY_OS_SQL = """
SELECT l.name, COUNT(*) AS library_count, SUM(l.library_size_bytes) AS total_bytes,
       MAX(d.release_count) AS release_count
FROM libraries l JOIN drivers d ON d.name = l.name
WHERE l.os = :os
GROUP BY l.name
"""


def query_index(spark: SparkSession, folder: str, sql: str = LIBRARIES_BY_OS_SQL,
                args: dict | None = None) -> DataFrame:
    """Run Spark SQL with named parameters over the five tables."""
    tables = CatalogBuild.shared(spark, folder).tables()
    return index.query_index(spark, tables, sql, args if args is not None else {"os": "linux"})


def refresh_catalog_job(spark: SparkSession, folder: str, state: str | None = None,
                        catalog: str | None = None) -> DataFrame:
    """Refresh the catalogue; pass the ``state`` and ``catalog`` folders of the last run to reuse its results."""
    return refresh_plan.refresh_catalog(spark, folder, state or scratch_path(spark, "refresh-state"),
                                        catalog or scratch_path(spark, "catalog"))


def catalog_backfill_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Build the catalogue in yearly steps; pass the ``state`` folder of a run that was stopped to go on with it."""
    return refresh_plan.backfill_catalog(spark, folder, state or scratch_path(spark, "backfill"))


def stream_release_feed(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """When each release was first and last seen, and where; pass the ``state`` folder of the last call to go on from it."""
    return feed.stream_release_feed(spark, folder, state or scratch_path(spark, "release-feed"))


def stream_artifact_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.stream_artifact_ingest(spark, folder, scratch_path(spark, "artifact-stream"))


# ---- reports -------------------------------------------------------------------------------------


def releases_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    return reports.releases_per_driver(CatalogBuild.shared(spark, folder).releases)


def release_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver: release count, first and latest date, median and latest gap in days."""
    return reports.release_cadence(CatalogBuild.shared(spark, folder).releases)


def library_size_profile(spark: SparkSession, folder: str, unit: str = "bytes") -> DataFrame:
    return reports.library_size_profile(CatalogBuild.shared(spark, folder).flagged_rows, unit)


def symbols_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    return reports.symbols_per_driver(CatalogBuild.shared(spark, folder).symbols)


def drivers_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drivers_per_language(CatalogBuild.shared(spark, folder).drivers)


def external_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.external_dependencies(CatalogBuild.shared(spark, folder).dependencies)


def adoption_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.adoption_timeline(CatalogBuild.shared(spark, folder).driver_rows)


def index_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.index_totals(CatalogBuild.shared(spark, folder).countable())


def storage_report(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "catalog")
    write_catalog(CatalogBuild.shared(spark, folder), root)
    return index.storage_report(spark, root)


def missing_drivers(spark: SparkSession, folder: str) -> DataFrame:
    build = CatalogBuild.shared(spark, folder)
    return reports.missing_drivers(build.inputs.driver_registry, build.driver_rows)


def stub_share_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stub_share_per_driver(CatalogBuild.shared(spark, folder).symbols)


def dependency_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dependency_popularity(CatalogBuild.shared(spark, folder).dependencies)


def platform_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_coverage(CatalogBuild.shared(spark, folder).flagged_rows)


def symbol_drift(spark: SparkSession, folder: str) -> DataFrame:
    build = CatalogBuild.shared(spark, folder)
    return reports.symbol_drift(build.symbols, build.releases)


def release_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per release, what its binaries gained and lost since the driver's previous release."""
    build = CatalogBuild.shared(spark, folder)
    return changelog.release_changes(build.releases, build.flagged_rows, build.symbols, build.dependencies)


def bill_of_materials_job(spark: SparkSession, folder: str) -> DataFrame:
    """Third-party libraries and Rust crates in each release's libraries."""
    build = CatalogBuild.shared(spark, folder)
    linked = links.classify_for_libraries(build.checked_links[0], build.flagged_rows)
    return components.bill_of_materials(build.flagged_rows, linked, build.inputs.binary_strings)


def stub_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and release: API symbols and the share that are stubs."""
    build = CatalogBuild.shared(spark, folder)
    return support.stub_trend(build.releases, build.symbols)


def api_support_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Which API symbols each driver's latest release implements, stubs out or lacks."""
    build = CatalogBuild.shared(spark, folder)
    return support.api_support_matrix(build.flagged_rows, build.symbols)


def platform_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads per driver and platform, from the code-host listings."""
    return support.platform_downloads(github_assets(spark, folder))


def source_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How long each release takes to reach each of its driver's sources."""
    inputs = Inputs(spark, folder)
    listed = union_sources(spark, folder).withColumn("release_tag", tags.normalize_tag(F.col("tag_name"))[0])
    return support.source_lag(registry.registry_sources(inputs.driver_registry), listed,
                              listings.listing_rejects(inputs.api_responses))


def report_site_job(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "catalog")
    write_catalog(CatalogBuild.shared(spark, folder), root)
    return report_plan.report_site_job(spark, root, scratch_path(spark, "report-site"))


# ---- exploration ----------------------------------------------------------------------------------


def facet_counts(spark: SparkSession, folder: str, table: str = "libraries", column: str = "os",
                 k: int = 50) -> DataFrame:
    return explore.facet_counts(CatalogBuild.shared(spark, folder).table(table, column), column, k)


def option_counts(spark: SparkSession, folder: str, table: str = "libraries", column: str = "arch",
                  k: int = 50) -> DataFrame:
    return explore.option_counts(CatalogBuild.shared(spark, folder).table(table, column), column, k)


def filter_equals(spark: SparkSession, folder: str, table: str = "releases",
                  equalities: dict | None = None) -> DataFrame:
    if equalities is None:
        equalities = {"is_latest": True, "has_universal_binary": True}
    out = explore.filter_equals(CatalogBuild.shared(spark, folder).table(table), equalities)
    return out.select("name", "release_tag", "version", "is_latest", "has_universal_binary") \
        if table == "releases" else out


def filter_any_of(spark: SparkSession, folder: str, table: str = "libraries",
                  selections: dict | None = None) -> DataFrame:
    if selections is None:
        selections = {"os": ["linux", "darwin"], "arch": ["arm64"]}
    shown = ["name", "release_tag", "os", "arch", "library_sha256"] if table == "libraries" else []
    out = explore.filter_any_of(CatalogBuild.shared(spark, folder).table(table, *shown, *(selections if shown else [])), selections)
    return out.select(*shown) if shown else out


def linked_selection(spark: SparkSession, folder: str, kind: str = "language",
                     value: str = "go") -> DataFrame:
    drivers = CatalogBuild.shared(spark, folder).drivers
    return explore.linked_selection(reports.adoption_timeline(drivers), drivers, kind, value)


def order_by_version(spark: SparkSession, folder: str) -> DataFrame:
    return explore.order_by_version(CatalogBuild.shared(spark, folder).releases).select(
        "name", "release_tag", "version", "rank")


def canonical_order(spark: SparkSession, folder: str, table: str = "releases") -> DataFrame:
    out = explore.canonical_order(table, CatalogBuild.shared(spark, folder).table(table))
    return out.select("name", "release_tag", "position") if table == "releases" else out


def page(spark: SparkSession, folder: str, table: str = "releases",
         order: list | None = None, number: int = 1, size: int | None = None) -> DataFrame:
    order = order or [("published_date", "desc")]
    out = explore.page(CatalogBuild.shared(spark, folder).table(table), order, number, size, table)
    return out.select("name", "release_tag", "published_date") if table == "releases" else out
