"""Incremental rebuild: analyse only new artifacts, keep their facts, recompute the rest.

Facts derived from content (the library of each archive, the numbered symbols with their
verdicts, the checked link lists and the detected language) are stored in a
:class:`FactStore`, together with a digest of the input rows they came from. A refresh
analyses only the archives and libraries whose rows have no stored facts: new ones, and
those of which further rows landed since. It then rebuilds every rollup and ``is_latest``
flag from the stored facts, because a new release can change the flags of old rows.

Appends are idempotent: a batch becomes visible only when its marker is written, and the
next run computes its work list against the visible batches. A run that stops before the
marker leaves an invisible batch that the rerun simply repeats, so no fact is stored
twice.

A backfill (:func:`backfill_catalog`) does the same in yearly steps.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from relcat import schemas
from relcat.functions import assets
from relcat.operators import language as lang_ops
from relcat.operators import links, releases, reports, symbols
from relcat.operators.membership import maybe_in
from relcat.plans.catalog import DEFAULT_AS_OF, CatalogBuild, write_catalog
from relcat.sources import index
from relcat.sources.tables import Inputs

CURRENT_VERSION = "3"
_MARKER = "_COMPLETE"


def split_by_cache(files: DataFrame, cache: DataFrame, version: str = CURRENT_VERSION) -> DataFrame:
    """One row per file: ``cached`` when the cache holds its hash at ``version``."""
    current = (cache.where(F.col("analysis_version") == F.lit(version))
               .select("artifact_sha256").distinct().withColumn("_hit", F.lit(True)))
    joined = files.select("file_id", "artifact_sha256").join(current, "artifact_sha256", "left")
    return joined.select("file_id", "artifact_sha256", F.coalesce("_hit", F.lit(False)).alias("cached"))


def analysis_cache_upsert(cache: DataFrame, misses: DataFrame, as_of: str,
                          version: str = CURRENT_VERSION) -> DataFrame:
    """The cache with repeated rows collapsed (earliest ``analyzed_at`` per artifact and
    version) plus one row per missed artifact at ``version``, stamped ``as_of``."""
    prior = cache.groupBy("artifact_sha256", "analysis_version").agg(
        F.min("analyzed_at").alias("analyzed_at"))
    fresh = (misses.select("artifact_sha256").distinct()
             .select("artifact_sha256", F.lit(version).alias("analysis_version"),
                     F.lit(as_of).cast("timestamp").alias("analyzed_at")))
    fresh = fresh.join(prior.select("artifact_sha256", "analysis_version"),
                       ["artifact_sha256", "analysis_version"], "left_anti")
    return prior.unionByName(fresh)


def digests(rows: DataFrame, key: str) -> DataFrame:
    """(key, digest) of the rows of each ``key``: how many there are and the sum of their hashes.

    The order of the rows doesn't matter, and Spark adds up most of it before the shuffle.
    """
    row_hash = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])  # hashes alone skip NULLs
    return rows.groupBy(key).agg(
        F.concat_ws(":", F.count(F.lit(1)), F.sum(row_hash.cast("decimal(20, 0)"))).alias("digest"))


class FactStore:
    """Append-only tables under ``root``, written in batches that become visible atomically.

    Rows are read back only under the analysis ``version`` that wrote them.
    """

    def __init__(self, spark: SparkSession, root: str, version: str = CURRENT_VERSION):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version

    def _batches(self) -> list[str]:
        fs, p = index._fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
        return [f"{self.root}/{n}" for n in names
                if n.startswith("batch=") and index._exists(self.spark, f"{self.root}/{n}/{_MARKER}")]

    def read(self, table: str, schema: StructType) -> DataFrame:
        paths = [f"{b}/{table}" for b in self._batches() if index._exists(self.spark, f"{b}/{table}")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        if "analysis_version" in schema.names:
            return self.spark.read.schema(schema).parquet(*paths)
        stored = StructType([*schema.fields, StructField("analysis_version", StringType())])
        return (self.spark.read.schema(stored).parquet(*paths)
                .where(F.col("analysis_version") == self.version).drop("analysis_version"))

    def append(self, **tables: DataFrame) -> None:
        batch = f"{self.root}/batch={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            if "analysis_version" not in df.columns:
                df = df.withColumn("analysis_version", F.lit(self.version))
            df.write.mode("overwrite").parquet(f"{batch}/{name}")
        index.mark_complete(self.spark, batch)

    def analysed(self, build: CatalogBuild, name: str, rows: DataFrame, targets: DataFrame,
                 analyse: Callable[[DataFrame, DataFrame], dict[str, DataFrame]]) -> dict[str, DataFrame]:
        """The tables that ``analyse`` derives from ``rows``, for each key of ``targets``.

        The first column of ``targets`` is the key; results may depend on its other ones.
        Only the rows of keys that are new or have changed are analysed; all other results
        come from the store. ``name`` is the table that lists what has been analysed. ``analyse``
        gets these rows and the rows of ``targets`` for them.

        Only digests, one row per key, are shuffled to find what to analyse. Stored results
        are joined to nothing but the keys whose results no longer hold, which are few.
        """
        key, *more = targets.columns
        digested = digests(rows, key)
        if build.digests is not None:
            digested = build.digests[name] = build.digests.get(name) or build._cut(digested)
        current = digested.join(targets, key)
        listed = self.read(name, current.schema)
        both = current.withColumn("_current", F.lit(True)).join(listed.withColumn("_listed", F.lit(True)), current.columns, "full")
        differing = build._cut(both.where("_current is null or _listed is null"))
        todo, outdated = (differing.where(side).drop("_current", "_listed") for side in ("_current", "_listed"))
        outdated = build._cut(outdated)  # mostly empty, which a table of its own lets Spark know
        changed = maybe_in(rows, key, todo).where("maybe").drop("maybe").join(todo, key, "left_semi")
        new = {table: df.join(todo, key) for table, df in analyse(changed, todo).items()}
        self.append(**new, **{name: todo})
        return {table: self.read(table, df.schema).join(outdated, outdated.columns, "left_anti").drop("digest", *more)
                for table, df in new.items()}


def detected_languages(build: CatalogBuild, store: FactStore) -> DataFrame:
    """Language and votes of the build's libraries that have strings and need detection."""
    return store.analysed(build, "read_strings", build.inputs.binary_strings, build.detection_targets, lambda strings, _: {
        "detected": lang_ops.detect_language(strings, strings)})["detected"]


def reuse_facts(build: CatalogBuild, store: FactStore) -> None:
    """Let ``build`` take its facts from ``store``, after analysing what the store lacks."""
    inputs = build.inputs
    opened = build.opened_files.select("artifact_sha256").distinct()
    build.unpacked = store.analysed(build, "opened", inputs.archive_members, opened, lambda members, _: {
        "unpacked": releases.unpack_libraries(build.opened_files, members)})["unpacked"]

    # Symbol names depend on whether a darwin artifact ships the library.
    libraries = build.unpacked.select("library_sha256").distinct()
    darwin = build.darwin_libraries.distinct().withColumn("darwin", F.lit(True))
    targets = libraries.join(darwin, "library_sha256", "left").fillna(False, ["darwin"])
    build.verdicts = store.analysed(build, "scanned", inputs.export_symbols, targets, lambda exports, some: {
        "verdicts": symbols.numbered_verdicts(symbols.filter_symbols(exports, some.where("darwin"), build.prefixes))})["verdicts"]

    linked = store.analysed(build, "linked", inputs.link_entries, libraries, lambda entries, _: dict(
        zip(("checked_links", "slice_rejects"), links.check_slices(entries))))
    build.checked_links = linked["checked_links"], linked["slice_rejects"]
    build.detected = detected_languages(build, store)


def _indexable(build: CatalogBuild) -> DataFrame:
    return build.scanned_classified.where(assets.is_indexable(F.col("file_format"), F.col("os"), F.col("arch")))


def refresh_catalog(spark: SparkSession, folder: str, state_root: str, catalog_root: str, *,
                    as_of: str = DEFAULT_AS_OF, version: str = CURRENT_VERSION) -> DataFrame:
    """Refresh the catalogue under ``catalog_root`` from the snapshot in ``folder``.

    Returns ``index_totals`` of the new version with the counts of analysed (cache
    misses) and reused (cache hits) files.
    """
    build = CatalogBuild(spark, folder, as_of=as_of)
    store = FactStore(spark, state_root, version)

    # what the cache already covers: the landed cache plus every batch this store wrote
    landed = build.inputs.analysis_cache
    split = build._cut(split_by_cache(_indexable(build), landed.unionByName(store.read("analysis_cache", landed.schema)), version))
    counts = split.agg(F.count_if(~F.col("cached")).alias("a"), F.count_if("cached").alias("r")).first()

    reuse_facts(build, store)
    store.append(analysis_cache=split.where(~F.col("cached")).select(
        "artifact_sha256", F.lit(version).alias("analysis_version"),
        F.lit(as_of).cast("timestamp").alias("analyzed_at")).distinct())
    write_catalog(build, catalog_root)

    tables = index.open_index(spark, catalog_root, register_views=False)
    return reports.index_totals(tables).select(
        "table_name", "row_count",
        F.lit(counts["a"]).cast("bigint").alias("analysed_count"),
        F.lit(counts["r"]).cast("bigint").alias("reused_count"))


def backfill_catalog(spark: SparkSession, folder: str, state_root: str, *, as_of: str = DEFAULT_AS_OF,
                     version: str = CURRENT_VERSION) -> DataFrame:
    """Build the catalogue year by year of landed files; one row per step.

    Each step sees the files landed up to the end of its (UTC) year and every other table
    whole, and writes a catalogue that equals a full build over them under
    ``{state_root}/catalog``. Facts, finished steps and their latest releases are kept in
    ``state_root``: a run that was stopped goes on with the step it was in and analyses
    nothing again. A finished step is repeated only if files of its time landed since.

    ``analysed_count`` counts the contents (distinct hashes of indexable files) that are
    new in the year, ``reused_count`` those of earlier years, and ``latest_changed`` the
    drivers whose latest release is another one than after the step before.
    """
    store = FactStore(spark, f"{state_root.rstrip('/')}/facts", version)
    catalog_root = f"{state_root.rstrip('/')}/catalog"
    inputs, whole = Inputs(spark, folder), CatalogBuild(spark, folder, as_of=as_of)
    year = F.year("modified_at").cast("bigint")
    per_year = inputs.artifact_files.groupBy(year.alias("year")).count().where("year is not null").orderBy("year").collect()  # one row a year
    whole.scanned_classified = whole._cut(whole.scanned_classified)
    arrivals = whole._cut(_indexable(whole).groupBy("artifact_sha256").agg(F.min(year).alias("year")))

    digested: dict[str, DataFrame] = {}  # of the tables that every step sees whole
    steps, landed, before = [], 0, F.lit(False)
    for this, count in per_year:
        landed += count
        step = (F.col("landed_year") == this) & (F.col("files") == landed)
        if store.read("steps", schemas.BACKFILL_STEPS).where(step).isEmpty():
            build = CatalogBuild(spark, folder, as_of=as_of, inputs=inputs.with_tables(
                artifact_files=inputs.artifact_files.where(year <= this)))
            build.sources, build.settings, build.classified_names = whole.sources, whole.settings, whole.classified_names
            build.scanned_classified = whole.scanned_classified.where(year <= this)
            build.digests = digested
            reuse_facts(build, store)
            write_catalog(build, catalog_root)
            tables = index.open_index(spark, catalog_root, register_views=False)
            mark = {"landed_year": F.lit(this).cast("bigint"), "files": F.lit(landed).cast("bigint")}
            latest = tables["releases"].where("is_latest").select("name", "release_tag")
            changed = latest.join(store.read("latest", schemas.BACKFILL_LATEST).where(before), ["name", "release_tag"], "left_anti")
            report = (arrivals.agg(F.count_if(F.col("year") == this).alias("analysed_count"), F.count_if(F.col("year") < this).alias("reused_count"))
                      .join(tables["libraries"].agg(F.count(F.lit(1)).alias("library_count")))
                      .join(tables["releases"].agg(F.count(F.lit(1)).alias("release_count")))
                      .join(changed.agg(F.count(F.lit(1)).alias("latest_changed"))))  # one row each
            store.append(steps=report.withColumns(mark), latest=latest.withColumns(mark))
        steps.append(step)
        before = step
    done = F.lit(False)
    for step in steps:
        done = done | step
    return store.read("steps", schemas.BACKFILL_STEPS).where(done).drop("files").orderBy("landed_year")


def _split_by_cache_sql() -> str:
    from relcat.operators.releases import FILTER_INDEXABLE_SQL

    return f"""
WITH files AS ({FILTER_INDEXABLE_SQL})
SELECT file_id, artifact_sha256,
       artifact_sha256 IN (SELECT artifact_sha256 FROM analysis_cache
                           WHERE analysis_version = '{CURRENT_VERSION}') AS cached
FROM files JOIN (SELECT file_id AS id, artifact_sha256 FROM artifact_files) a ON files.file_id = a.id
"""


def _analysis_cache_upsert_sql() -> str:
    return f"""
WITH split AS ({SPLIT_BY_CACHE_SQL}),
prior AS (
  SELECT artifact_sha256, analysis_version, min(analyzed_at) AS analyzed_at
  FROM analysis_cache GROUP BY artifact_sha256, analysis_version),
fresh AS (
  SELECT DISTINCT artifact_sha256, '{CURRENT_VERSION}' AS analysis_version,
         TIMESTAMP '{DEFAULT_AS_OF}' AS analyzed_at
  FROM split WHERE NOT cached)
SELECT * FROM prior
UNION ALL
SELECT * FROM fresh
WHERE (artifact_sha256, analysis_version) NOT IN (SELECT (artifact_sha256, analysis_version) FROM prior)
"""


# DuckDB forms of split_by_cache and analysis_cache_upsert (as_of left at its default).
SPLIT_BY_CACHE_SQL = _split_by_cache_sql()
ANALYSIS_CACHE_UPSERT_SQL = _analysis_cache_upsert_sql()
