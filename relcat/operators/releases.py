"""From landed files to catalogue rows: release merging, indexable files, libraries, the
latest release and the release and driver rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat.functions import assets, semver, tags

# Sort position given to files whose source is not a configured one, and to the flat layout.
_UNKNOWN_SOURCE_POS = 1 << 40
_FLAT_LAYOUT_POS = 1 << 41


def merge_releases(scanned: DataFrame, sources: DataFrame, metadata: DataFrame) -> DataFrame:
    """Pool the files of all sources under one (name, release_tag).

    Each file keeps its own columns. ``published_at`` and ``html_url`` come from the
    metadata of the source with the lowest ``source_pos`` among those having files in the
    release; flat-layout files (NULL source) rank after all sources. Only drivers with
    valid sources take part, and releases without files do not appear.
    """
    pos = sources.groupBy("name", "source_id").agg(F.min("source_pos").alias("source_pos"))
    files = scanned.join(sources.select("name").distinct(), "name", "left_semi")
    # The metadata is chosen from the few distinct sources of each release, so files are shuffled once.
    origins = files.select("name", "source_id", "release_tag").distinct().join(pos, ["name", "source_id"], "left")
    rank = (F.when(F.col("source_id").isNull(), F.lit(_FLAT_LAYOUT_POS))
             .otherwise(F.coalesce(F.col("source_pos"), F.lit(_UNKNOWN_SOURCE_POS))))
    origins = origins.withColumn("_rank", F.struct(rank.alias("p"), F.col("source_id").alias("s")))
    meta = metadata.select("name", F.col("source_id").alias("_msrc"), "release_tag",
                           F.col("published_at").alias("_mpub"), F.col("html_url").alias("_murl"))
    joined = origins.join(
        meta,
        (origins["name"] == meta["name"]) & (origins["release_tag"] == meta["release_tag"])
        & origins["source_id"].eqNullSafe(meta["_msrc"]),
        "left",
    ).drop(meta["name"]).drop(meta["release_tag"])
    chosen = joined.groupBy("name", "release_tag").agg(F.min_by(F.struct("_mpub", "_murl"), "_rank").alias("_meta"))
    return files.join(chosen, ["name", "release_tag"], "left").select(
        *scanned.columns,
        F.col("_meta._mpub").alias("published_at"),
        F.coalesce("_meta._murl", F.lit("")).alias("html_url"))


def with_release_version(files: DataFrame) -> DataFrame:
    """Add the ``version`` parsed from the release key."""
    return files.withColumn("version", tags.parse_version(F.col("release_tag")))


def filter_versions(df: DataFrame, settings: DataFrame, version_col: str = "version") -> DataFrame:
    """Keep rows whose version satisfies the driver's range; unparsable versions stay."""
    req = settings.select("name", F.col("requirement").alias("_req"))
    joined = df.join(req, "name", "left")
    return joined.where(semver.keep_version(F.col(version_col), F.col("_req"))).drop("_req")


def _base_name(path):
    return F.substring_index(path, "/", -1)


def unpack_libraries(files: DataFrame, members: DataFrame) -> DataFrame:
    """The shared library of each opened archive.

    Archives are opened only for the formats tar.gz, tgz, zip and whl. The library is the
    member with the lowest ``member_index`` whose base name ends in ``.so``, ``.dylib`` or
    ``.dll`` (case-sensitive). Listings recorded twice count once. ``files`` must carry
    ``file_format`` (see :func:`relcat.functions.assets.classify`).
    """
    opened = files.where(assets.is_openable(F.col("file_format"))).select("artifact_sha256").distinct()
    base = _base_name(F.col("member_path"))
    libs = members.where(base.rlike(r"\.(so|dylib|dll)$"))
    libs = libs.join(opened, "artifact_sha256", "left_semi")
    first = libs.groupBy("artifact_sha256").agg(
        F.min_by(F.struct(_base_name(F.col("member_path")).alias("library_name"),
                          F.col("member_size").alias("library_size_bytes"),
                          F.col("member_sha256").alias("library_sha256")),
                 F.col("member_index")).alias("m"))
    return first.select("artifact_sha256", "m.library_name", "m.library_size_bytes",
                        "m.library_sha256")


def unpack_rejects(files: DataFrame, members: DataFrame, unpacked: DataFrame) -> DataFrame:
    """Opened archives that yield no library: no listing (unreadable) or no library member."""
    opened = files.where(assets.is_openable(F.col("file_format")))
    listed = members.select("artifact_sha256").distinct()
    missing = opened.join(unpacked.select("artifact_sha256"), "artifact_sha256", "left_anti")
    with_listing = missing.join(listed.withColumn("_listed", F.lit(True)), "artifact_sha256", "left")
    return with_listing.select(
        "name", F.lit("unpack").alias("stage"), "source_id", "release_tag", "artifact_name",
        F.when(F.col("_listed"), F.lit("no_library")).otherwise(F.lit("unreadable")).alias("reason"))


def listed_asset_urls(assets_with_keys: DataFrame) -> DataFrame:
    """Download URL per listed (name, source_id, release_tag, artifact_name)."""
    return assets_with_keys.groupBy("name", "source_id", "release_tag", "artifact_name").agg(
        F.min("browser_download_url").alias("artifact_url"))


def latest_release(releases: DataFrame) -> DataFrame:
    """Newest release per driver by publication date, ties broken by the greater key."""
    best = F.max_by(F.struct("release_tag", "published_date"),
                    F.struct("published_date", "release_tag"))
    return (releases.groupBy("name").agg(best.alias("b"))
            .select("name", F.col("b.release_tag").alias("latest_tag"),
                    F.col("b.published_date").alias("latest_date")))


def mark_latest(df: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace ``is_latest``: true when the row's release is its driver's latest."""
    cols = list(df.columns) if "is_latest" in df.columns else list(df.columns) + ["is_latest"]
    lt = latest.select("name", "latest_tag")
    joined = df.drop("is_latest").join(lt, "name", "left")
    flagged = joined.withColumn(
        "is_latest", F.coalesce(F.col("release_tag") == F.col("latest_tag"), F.lit(False)))
    return flagged.select(*cols)


def _rollup_columns():
    universal = F.size("arch") > 1
    return [
        F.array_sort(F.collect_set("os")).alias("os"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("arch")))).alias("arch"),
        F.coalesce(F.bool_or(universal), F.lit(False)).alias("has_universal_binary"),
        F.collect_set(F.when(universal, F.col("arch"))).alias("_uarch"),
    ]


def _universal_archs():
    return F.when(F.size("_uarch") > 0, F.array_sort(F.array_distinct(F.flatten("_uarch"))))


def release_rollup(libraries: DataFrame) -> DataFrame:
    """Per release: sorted distinct OS and arch sets and the universal-binary facts.

    The sets are collected per release from distinct values only, so they stay as small
    as the platform lists however many libraries a release has.
    """
    return libraries.groupBy("name", "release_tag").agg(*_rollup_columns()).select(
        "name", "release_tag", "os", "arch", "has_universal_binary",
        _universal_archs().alias("universal_binary_archs"))


def releases_table(libraries: DataFrame) -> DataFrame:
    """Catalogue releases from library facts (before the latest flag is applied).

    One aggregation: the key's version, the release date and URL (equal on every row of
    a release) and the platform rollup.
    """
    out = libraries.groupBy("name", "release_tag").agg(
        F.min("version").alias("version"),
        F.max("published_date").alias("published_date"),
        F.max("html_url").alias("release_url"),
        *_rollup_columns())
    return out.select(
        "name", "release_tag", "version", "published_date",
        F.coalesce(F.col("release_url"), F.lit("")).alias("release_url"),
        "os", "arch", "has_universal_binary", _universal_archs().alias("universal_binary_archs"),
        F.lit(False).alias("is_latest"),
        tags.is_prerelease(F.col("version")).alias("is_prerelease"),
    )


def release_span(releases: DataFrame) -> DataFrame:
    """First and latest release per driver, each with that release's version (may be NULL)."""
    first = F.min_by(F.struct("published_date", "version"), F.struct("published_date", "release_tag"))
    last = F.max_by(F.struct("published_date", "version"), F.struct("published_date", "release_tag"))
    return releases.groupBy("name").agg(first.alias("f"), last.alias("l")).select(
        "name",
        F.col("f.published_date").alias("first_release_date"),
        F.col("f.version").alias("first_release_version"),
        F.col("l.published_date").alias("latest_release_date"),
        F.col("l.version").alias("latest_release_version"),
    )


def primary_language(libraries: DataFrame) -> DataFrame:
    """Most frequent non-NULL language per driver; ties go to the byte-wise first."""
    counts = (libraries.where(F.col("language").isNotNull())
              .groupBy("name", "language").agg(F.count(F.lit(1)).alias("n")))
    winner = counts.groupBy("name").agg(
        F.min_by("language", F.struct((-F.col("n")).alias("neg_n"), F.col("language"))).alias("language"))
    return winner


def drivers_table(sources: DataFrame, releases: DataFrame, libraries: DataFrame) -> DataFrame:
    """One row per driver with valid sources: counts, first and latest release."""
    heads = (sources.where(F.col("source_pos") == 0)
             .select("name", "repo_owner", "repo_name"))
    rel_counts = releases.groupBy("name").agg(F.count(F.lit(1)).alias("release_count"))
    lib_counts = libraries.groupBy("name").agg(F.count(F.lit(1)).alias("library_count"))
    span = release_span(releases)
    out = (heads.join(rel_counts, "name", "left").join(lib_counts, "name", "left")
           .join(span, "name", "left"))
    return out.select(
        "name", "repo_owner", "repo_name",
        F.coalesce("release_count", F.lit(0)).cast("bigint").alias("release_count"),
        F.coalesce("library_count", F.lit(0)).cast("bigint").alias("library_count"),
        "first_release_date", "first_release_version",
        "latest_release_date", "latest_release_version",
    )


# DuckDB form of unpack_libraries over the raw artifact_files and archive_members tables:
# the first shared-library member of each opened (tar.gz, tgz, zip, whl) landed archive.
UNPACK_LIBRARIES_SQL = """
WITH opened AS (
  SELECT DISTINCT artifact_sha256 FROM artifact_files
  WHERE NOT starts_with(artifact_name, '.') AND NOT ends_with(artifact_name, '.sha256')
    AND NOT ends_with(artifact_name, '.analysis.json')
    AND (ends_with(artifact_name, '.tar.gz') OR ends_with(artifact_name, '.tgz')
         OR ends_with(artifact_name, '.zip') OR ends_with(artifact_name, '.whl'))),
members AS (
  SELECT DISTINCT artifact_sha256, member_index, member_path, member_size, member_sha256,
         regexp_extract(member_path, '[^/]*$') AS base
  FROM archive_members WHERE artifact_sha256 IN (SELECT artifact_sha256 FROM opened))
SELECT artifact_sha256, base AS library_name, member_size AS library_size_bytes,
       member_sha256 AS library_sha256
FROM members
WHERE ends_with(base, '.so') OR ends_with(base, '.dylib') OR ends_with(base, '.dll')
QUALIFY row_number() OVER (PARTITION BY artifact_sha256 ORDER BY member_index) = 1
"""


def _merge_releases_sql() -> str:
    from relcat.sources.registry import REGISTRY_SOURCES_SQL
    from relcat.sources.store import RELEASE_METADATA_SQL, SCAN_ARTIFACTS_SQL

    return f"""
WITH src AS ({REGISTRY_SOURCES_SQL}),
files AS ({SCAN_ARTIFACTS_SQL}),
meta AS ({RELEASE_METADATA_SQL}),
ranked AS (
  SELECT files.*, CASE WHEN files.source_id IS NULL THEN 2199023255552
                       ELSE coalesce(s.source_pos, 1099511627776) END AS pos
  FROM files LEFT JOIN (SELECT name, source_id, min(source_pos) AS source_pos FROM src GROUP BY ALL) s
    ON files.name = s.name AND files.source_id = s.source_id
  WHERE files.name IN (SELECT name FROM src)),
joined AS (
  SELECT r.*, m.published_at AS meta_published, coalesce(m.html_url, '') AS meta_url
  FROM ranked r LEFT JOIN meta m
    ON r.name = m.name AND r.release_tag = m.release_tag
   AND r.source_id IS NOT DISTINCT FROM m.source_id)
SELECT file_id, name, release_tag, artifact_name,
       first_value(meta_published) OVER w AS published_at,
       first_value(meta_url) OVER w AS html_url
FROM joined
WINDOW w AS (PARTITION BY name, release_tag ORDER BY pos, source_id NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""


# DuckDB form of merge_releases, built from the registry, store-listing and release
# metadata forms: each landed file with the metadata of its release's first source.
MERGE_RELEASES_SQL = _merge_releases_sql()


def _filter_indexable_sql() -> str:
    from relcat.functions.assets import CLASSIFY_ASSETS_SQL, INDEXABLE_FORMATS
    from relcat.sources.store import SCAN_ARTIFACTS_SQL

    formats = ", ".join(f"'{f}'" for f in INDEXABLE_FORMATS)
    return f"""
WITH files AS ({SCAN_ARTIFACTS_SQL}),
classes AS ({CLASSIFY_ASSETS_SQL})
SELECT f.file_id, f.name, f.release_tag, f.artifact_name, c.os, c.arch, c.file_format
FROM files f JOIN classes c ON f.artifact_name = c.artifact_name
WHERE c.file_format IN ({formats}) AND c.os IS NOT NULL AND coalesce(len(c.arch), 0) > 0
"""


# DuckDB form of filter_indexable: landed files with an allowed format, an OS and an arch.
FILTER_INDEXABLE_SQL = _filter_indexable_sql()


def _flag_prereleases_sql() -> str:
    num = "(0|[1-9][0-9]*)"
    ident = "(0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*)"
    semver_pre = (f"^{num}\\.{num}\\.{num}-{ident}(\\.{ident})*"
                  "(\\+[0-9A-Za-z-]+(\\.[0-9A-Za-z-]+)*)?$")
    return f"""
WITH keys AS (SELECT DISTINCT release_tag FROM ({MERGE_RELEASES_SQL})),
versions AS (SELECT release_tag, {tags.version_sql("release_tag")} AS version FROM keys)
SELECT release_tag, version, coalesce(regexp_matches(version, '{semver_pre}'), false) AS is_prerelease
FROM versions
"""


# DuckDB form of flag_prereleases, per distinct release key of the merged files.
FLAG_PRERELEASES_SQL = _flag_prereleases_sql()
