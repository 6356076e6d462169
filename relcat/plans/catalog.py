"""The catalogue build: input tables to the five catalogue tables.

:class:`CatalogBuild` names every intermediate of the analysis as a lazy DataFrame, so a
report can ask for exactly the part it needs and Catalyst prunes the rest. The write
path (:func:`write_catalog`) materialises ``libraries`` once and derives the other four
tables from the written copy, so the scan-heavy branches run a single time and a lost
executor only repeats the stage it was running.

Partitioning: every large join in the symbol and dependency branches is keyed by
``library_sha256`` (one binary), never by driver name, so the hot driver's rows spread
over all tasks. Joins on ``name`` only meet per-driver tables (registry settings, the
latest tag), which AQE broadcasts when their measured size allows and otherwise
sort-merges with skew splitting.
"""

from __future__ import annotations

import weakref
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relcat import schemas
from relcat.functions import assets, tags
from relcat.operators import language as lang_ops
from relcat.operators import links, releases, symbols
from relcat.sources import listings, registry, store
from relcat.session import scratch_path
from relcat.sources.tables import Inputs

# Date given to releases without a usable publication date. Undated releases then rank
# as the newest of their driver, as when a run stamps them with its own start time; a
# fixed value keeps repeated runs identical. Pass ``as_of`` to use the run time instead.
DEFAULT_AS_OF = "2030-01-01 00:00:00"

LIBRARY_COLUMNS = [f.name for f in schemas.LIBRARIES.fields]
RELEASE_COLUMNS = [f.name for f in schemas.RELEASES.fields]
DRIVER_COLUMNS = [f.name for f in schemas.DRIVERS.fields]
SYMBOL_COLUMNS = [f.name for f in schemas.SYMBOLS.fields]
DEPENDENCY_COLUMNS = [f.name for f in schemas.DEPENDENCIES.fields]

# Columns of a library row that the fact tables copy.
_FACT_KEYS = ["name", "release_tag", "version", "os", "arch", "library_name", "is_latest"]


# Builds already planned per session, keyed by snapshot folder and input fingerprint.
_SHARED_BUILDS: "weakref.WeakKeyDictionary[SparkSession, dict]" = weakref.WeakKeyDictionary()


def input_fingerprint(spark: SparkSession, folder: str) -> tuple:
    """(table, bytes, files, modification time) of every input table in ``folder``.

    Two file-system calls per table: any rewritten, added or removed file changes the
    size, the file count or the modification time, so a changed snapshot never reuses
    an earlier build.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in sorted(schemas.INPUTS):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((name, None))
            continue
        summary = fs.getContentSummary(path)
        out.append((name, summary.getLength(), summary.getFileCount(),
                    fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


class CatalogBuild:
    """Lazy intermediates and outputs of one catalogue build over one input snapshot."""

    @classmethod
    def shared(cls, spark: SparkSession, folder: str) -> "CatalogBuild":
        """The default build of ``folder`` for this session, planned (and its pinned
        tables written) once and reused by every report over the same unchanged
        snapshot."""
        builds = _SHARED_BUILDS.setdefault(spark, {})
        key = (folder, input_fingerprint(spark, folder))
        if key not in builds:
            builds.clear()
            builds[key] = cls(spark, folder)
        return builds[key]

    def __init__(self, spark: SparkSession, folder: str, *, as_of: str = DEFAULT_AS_OF,
                 prefixes=symbols.DEFAULT_PREFIXES, driver: str | None = None,
                 inputs: Inputs | None = None, materialize: bool = True):
        self.spark = spark
        self.inputs = inputs or Inputs(spark, folder)
        self.as_of = as_of
        self.prefixes = tuple(prefixes or ())
        self.driver = driver
        self.materialize = materialize
        self.digests: dict[str, DataFrame] | None = None  # set to a dictionary to share them with other builds

    def _cut(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once into a Parquet table in the shared checkpoint folder and
        continue from that table.

        The library rows feed every table and report; without the cut each consumer
        would repeat the scans, classification and joins behind them, and the plan of a
        late table would hold many copies of that work. A lost executor then only
        repeats the stages after the cut. A written table (rather than an RDD
        checkpoint, which computes its input twice) is produced by a single job, and
        later reads of it get column pruning and filter pushdown.
        """
        if not self.materialize:
            return df
        path = scratch_path(self.spark, "cut")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # ---- registry ---------------------------------------------------------------------

    @cached_property
    def registry(self) -> DataFrame:
        return registry.select_driver(self.inputs.driver_registry, self.driver)

    @cached_property
    def sources(self) -> DataFrame:
        # One row per registry URL: pinned so the URL and range checks are evaluated once
        # instead of being copied into every filter and join that reads the sources.
        return self._cut(registry.registry_sources(self.registry))

    @cached_property
    def settings(self) -> DataFrame:
        return self._cut(registry.driver_settings(self.registry))

    # ---- listings -----------------------------------------------------------------------

    @cached_property
    def listed_assets(self) -> DataFrame:
        """Every listed asset of the latest pages, with its release key and version."""
        responses = self.inputs.api_responses.join(self.registry.select("name"), "name", "left_semi")
        both = listings.union_sources(listings.github_assets(responses),
                                      listings.pypi_assets(responses))
        key, version = tags.normalize_tag(F.col("tag_name"))
        return both.withColumn("release_tag", key).withColumn("version", version)

    @cached_property
    def asset_urls(self) -> DataFrame:
        return releases.listed_asset_urls(self.listed_assets)

    # ---- artifact store ---------------------------------------------------------------

    @cached_property
    def scanned(self) -> DataFrame:
        return store.scan_artifacts(self.inputs.artifact_files)

    @cached_property
    def metadata(self) -> DataFrame:
        return store.release_metadata(self.inputs.release_sidecars)

    @cached_property
    def classified_names(self) -> DataFrame:
        """os, arch, file version and format of each distinct landed file name.

        Names are classified once and pinned: the six naming rules form a large
        expression, and without the cut every filter on ``os`` or ``arch`` downstream
        would receive its own inlined copy of it. There are far fewer distinct names than
        files, so the pinned table stays small and its join is a broadcast or a cheap
        sort-merge on ``artifact_name``.
        """
        names = self.scanned.select("artifact_name").distinct()
        return self._cut(assets.classify(names))

    @cached_property
    def scanned_classified(self) -> DataFrame:
        """Scanned files with os, arch, file version and format (classified once)."""
        return self.scanned.join(self.classified_names, "artifact_name", "left").select(
            *self.scanned.columns, "os", "arch", "file_version", "file_format")

    @cached_property
    def merged(self) -> DataFrame:
        return releases.merge_releases(self.scanned, self.sources, self.metadata)

    @cached_property
    def classified(self) -> DataFrame:
        """Merged files with os, arch, file version and format."""
        return releases.merge_releases(self.scanned_classified, self.sources, self.metadata)

    @cached_property
    def indexable(self) -> DataFrame:
        c = self.classified
        return c.where(assets.is_indexable(F.col("file_format"), F.col("os"), F.col("arch")))

    @cached_property
    def versioned(self) -> DataFrame:
        """Indexable files whose release version passes the driver's range."""
        return releases.filter_versions(releases.with_release_version(self.indexable), self.settings)

    # ---- archives -------------------------------------------------------------------------

    @cached_property
    def opened_files(self) -> DataFrame:
        """Scanned files of the formats that are opened, classified."""
        return self.scanned_classified.where(assets.is_openable(F.col("file_format")))

    @cached_property
    def unpacked(self) -> DataFrame:
        return releases.unpack_libraries(self.opened_files, self.inputs.archive_members)

    @cached_property
    def library_rows(self) -> DataFrame:
        """Versioned, openable files joined to their library, before language, download URL
        and flags. Most tables and reports need no more, so they read neither the listings
        nor the strings of the binaries."""
        libs = self.versioned.where(assets.is_openable(F.col("file_format"))).join(
            self.unpacked, "artifact_sha256", "inner")
        return self._cut(libs.select(
            "file_id", "name", "source_id", "release_tag", "version",
            F.coalesce(F.col("published_at"), F.lit(self.as_of).cast("timestamp")).alias("published_date"),
            "os", "arch", "library_name", "library_size_bytes", "library_sha256", "artifact_name",
            F.coalesce(F.col("html_url"), F.lit("")).alias("html_url"), "artifact_sha256",
        ))

    # ---- language -------------------------------------------------------------------------

    @cached_property
    def indexable_libraries(self) -> DataFrame:
        """(file_id, name, library_sha256) of every indexable landed file that holds a library.

        Unlike ``library_rows`` these include files of refused drivers and of releases
        outside the driver's version range: they have a language too.
        """
        files = self.opened_files.where(assets.is_indexable(F.col("file_format"), F.col("os"), F.col("arch")))
        return self._cut(files.join(self.unpacked, "artifact_sha256").select("file_id", "name", "library_sha256"))

    @cached_property
    def configured_languages(self) -> DataFrame:
        """The language that the registry gives each driver, whether or not the driver is valid."""
        return self.registry.groupBy("name").agg(F.min("language").alias("configured_language"))

    @cached_property
    def detection_targets(self) -> DataFrame:
        """Libraries that a driver without a configured language ships: the only ones detected."""
        configured = self.configured_languages.where(F.col("configured_language").isNotNull())
        return self.indexable_libraries.join(configured, "name", "left_anti").select("library_sha256").distinct()

    @cached_property
    def detected(self) -> DataFrame:
        return lang_ops.detect_language(self.inputs.binary_strings, self.detection_targets)

    @cached_property
    def languages(self) -> DataFrame:
        """resolve_language rows: file_id, name, library_sha256, language."""
        return lang_ops.resolve_language(self.indexable_libraries, self.configured_languages, self.detected)

    @cached_property
    def primary_languages(self) -> DataFrame:
        """(name, language) of every configured driver and every driver with libraries."""
        return self.registry.select("name").distinct().join(
            releases.primary_language(self.languages), "name", "full")

    # ---- catalogue tables -----------------------------------------------------------------

    @cached_property
    def releases_unflagged(self) -> DataFrame:
        return releases.releases_table(self.library_rows)

    @cached_property
    def latest(self) -> DataFrame:
        return releases.latest_release(self.releases_unflagged)

    @cached_property
    def flagged_rows(self) -> DataFrame:
        """Library rows with ``is_latest``, without language and download URL."""
        return releases.mark_latest(self.library_rows, self.latest)

    @cached_property
    def libraries_full(self) -> DataFrame:
        """Library rows with ``is_latest``, language, URL and the internal keys (file, source, hashes)."""
        langs = self.languages.select("file_id", "language")
        libs = (self.flagged_rows.join(langs, "file_id", "left")
                .join(self.asset_urls, ["name", "source_id", "release_tag", "artifact_name"], "left")
                .withColumn("artifact_url", F.coalesce("artifact_url", F.lit(""))))
        return self._cut(libs)

    @cached_property
    def libraries(self) -> DataFrame:
        return self.libraries_full.select(*LIBRARY_COLUMNS)

    @cached_property
    def releases(self) -> DataFrame:
        return releases.mark_latest(self.releases_unflagged, self.latest).select(*RELEASE_COLUMNS)

    @cached_property
    def driver_rows(self) -> DataFrame:
        """The drivers table without its language, so that no string is read for it."""
        return releases.drivers_table(self.sources, self.releases, self.flagged_rows)

    @cached_property
    def drivers(self) -> DataFrame:
        return self.driver_rows.join(self.primary_languages, "name", "left").select(*DRIVER_COLUMNS)

    # ---- symbols ----------------------------------------------------------------------------

    @cached_property
    def darwin_libraries(self) -> DataFrame:
        """library_sha256 of libraries shipped in a darwin artifact."""
        darwin = self.opened_files.where(F.col("os") == "darwin").select("artifact_sha256")
        return self.unpacked.join(darwin, "artifact_sha256", "left_semi").select("library_sha256")

    @cached_property
    def filtered_exports(self) -> DataFrame:
        return symbols.filter_symbols(self.inputs.export_symbols, self.darwin_libraries, self.prefixes)

    @cached_property
    def verdicts(self) -> DataFrame:
        """attach_verdicts rows: one numbered symbol per (library, name) with its verdict."""
        return symbols.numbered_verdicts(self.filtered_exports)

    @cached_property
    def symbols(self) -> DataFrame:
        return symbols_from(self.flagged_rows, self.verdicts)

    # ---- dependencies -------------------------------------------------------------------

    @cached_property
    def checked_links(self) -> tuple[DataFrame, DataFrame]:
        return links.check_slices(self.inputs.link_entries)

    @cached_property
    def dependencies(self) -> DataFrame:
        return dependencies_from(self.flagged_rows, self.checked_links[0])

    # ---- refusals -------------------------------------------------------------------------

    @cached_property
    def rejects(self) -> DataFrame:
        """Every refusal of the build, with its stage and reason.

        Drivers that the registry check refuses, listing pages that don't parse, indexed
        archives that can't be read or hold no library, and libraries whose slices link
        different libraries. Each indexed file of a format that is opened is either a
        library row or a refusal.
        """
        parts = [registry.registry_rejects(self.inputs.driver_registry),
                 listings.listing_rejects(self.inputs.api_responses),
                 releases.unpack_rejects(self.versioned, self.inputs.archive_members, self.unpacked),
                 self.checked_links[1].join(self.library_rows, "library_sha256")]
        columns = [f.name for f in schemas.REJECTS.fields]
        out = self.spark.createDataFrame([], schemas.REJECTS)
        for part in parts:
            out = out.unionByName(part.select(*[c for c in columns if c in part.columns]), allowMissingColumns=True)
        return out

    def table(self, name: str, *columns: str) -> DataFrame:
        """One catalogue table. If only ``columns`` of it are needed, others may be missing or added.

        Library rows then come without language and download URL, where those aren't asked
        for, so neither strings nor listings are read.
        """
        if name not in schemas.CATALOG:
            raise ValueError(f"unknown catalogue table {name!r}")
        if columns and name == "libraries" and set(columns) <= set(self.flagged_rows.columns):
            return self.flagged_rows
        if columns and name == "drivers" and set(columns) <= set(self.driver_rows.columns):
            return self.driver_rows
        return getattr(self, name)

    def countable(self) -> dict[str, DataFrame]:
        """The rows of the five tables, for counting: some columns are left out."""
        return {name: self.table(name, "name") for name in schemas.CATALOG}

    def tables(self) -> dict[str, DataFrame]:
        return {"drivers": self.drivers, "releases": self.releases, "libraries": self.libraries,
                "symbols": self.symbols, "dependencies": self.dependencies}


def write_catalog(build: CatalogBuild, root: str, *, strict: bool = False) -> str:
    """Build and write the five tables as a new version under ``root``; return its path.

    The library rows are pinned in the shared checkpoint folder first. With ``strict``,
    a configured driver missing from the drivers table fails the run before anything is
    written. Refusals are written next to the tables as ``rejects``. The version becomes
    current only after every table is written.
    """
    from relcat.operators import reports
    from relcat.sources import index

    spark = build.spark
    if strict:
        reports.require_no_missing(reports.missing_drivers(build.registry, build.driver_rows))
    version = index.new_version_path(root)
    index.write_tables(build.tables(), version)
    build.rejects.write.mode("overwrite").parquet(f"{version}/rejects")
    index.mark_complete(spark, version)
    return version


def symbols_from(library_rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Symbols table: each library row times its numbered symbols, keyed by binary."""
    libs = library_rows.select("library_sha256", *_FACT_KEYS)
    joined = libs.join(verdicts, "library_sha256", "inner")
    return joined.select(*SYMBOL_COLUMNS)


def dependencies_from(library_rows: DataFrame, checked: DataFrame) -> DataFrame:
    """Dependencies table: each library row times its link list, classified by its os."""
    libs = library_rows.select("library_sha256", *_FACT_KEYS)
    joined = links.classify_for_libraries(checked, libs)
    return joined.select(*DEPENDENCY_COLUMNS)
