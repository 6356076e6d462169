"""Dashboard figures over the catalogue tables.

Every report is one aggregation plan. Per-driver figures group by ``name``; where a
driver's rows would otherwise meet in one task before counting distinct values (symbols,
linking drivers), the plan first groups by the finer key, so the hot driver's rows are
reduced across all tasks before the per-driver step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relcat.operators.positions import quantiles, rank_by

MEBIBYTE = 1048576.0


def library_size_profile(libraries: DataFrame, unit: str = "bytes") -> DataFrame:
    """Per driver: min, quartiles (exact, linear interpolation), median and max of library
    sizes over all releases, plus the size range of the latest release's libraries.

    ``unit`` is 'bytes' or 'MB' (divides by 1,048,576). Repeated rows count. Ordered by
    median descending, then name. The quartiles come from range-sorted counts, so no task
    holds all sizes of a driver.
    """
    if unit not in ("bytes", "MB"):
        raise ValueError(f"unit must be 'bytes' or 'MB', not {unit!r}")
    size = F.col("library_size_bytes").cast("double")
    if unit == "MB":
        size = size / F.lit(MEBIBYTE)
    latest = F.when(F.col("is_latest"), size)
    ends = libraries.groupBy("name").agg(
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
        F.min(latest).alias("latest_min"),
        F.max(latest).alias("latest_max"),
    )
    middle = quantiles(libraries.select(F.col("name").alias("_name"), size.alias("_size")), "_name", "_size",
                       [0.25, 0.5, 0.75])
    return ends.join(middle, F.col("name").eqNullSafe(F.col("_name")), "left").select(
        "name", "min_size",
        F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"),
        "max_size", "latest_min", "latest_max",
    ).orderBy(F.col("median").desc_nulls_last(), F.col("name").asc())


def releases_per_driver(releases: DataFrame) -> DataFrame:
    """Release count per driver, descending, then by name."""
    return (releases.groupBy("name").agg(F.count(F.lit(1)).alias("release_count"))
            .orderBy(F.col("release_count").desc(), F.col("name").asc()))


def symbols_per_driver(symbols: DataFrame) -> DataFrame:
    """Distinct symbol names per driver over all releases (stubs included), descending."""
    distinct = symbols.select("name", "symbol").distinct()
    return (distinct.groupBy("name").agg(F.count(F.lit(1)).alias("symbol_count"))
            .orderBy(F.col("symbol_count").desc(), F.col("name").asc()))


def drivers_per_language(drivers: DataFrame) -> DataFrame:
    """Driver count per primary language, the NULL group included; NULL sorts last."""
    return (drivers.groupBy("language").agg(F.count(F.lit(1)).alias("driver_count"))
            .orderBy(F.col("driver_count").desc(), F.col("language").asc_nulls_last()))


def external_dependencies(dependencies: DataFrame) -> DataFrame:
    """Third-party link rows of each driver's latest release, counted per driver."""
    rows = dependencies.where(F.col("is_latest") & ~F.col("is_system"))
    return (rows.groupBy("name").agg(F.count(F.lit(1)).alias("dep_count"))
            .orderBy(F.col("dep_count").desc(), F.col("name").asc()))


def adoption_timeline(drivers: DataFrame) -> DataFrame:
    """Per UTC day of first release: earliest timestamp, the sorted driver names, and the
    running number of drivers started on or before that day.

    The running total is a window over the per-day rows, whose number is bounded by the
    calendar days of the catalogue, not by its size.
    """
    started = drivers.where(F.col("first_release_date").isNotNull())
    days = started.groupBy(F.to_date("first_release_date").alias("day")).agg(
        F.min("first_release_date").alias("first_ts"),
        F.array_sort(F.collect_list("name")).alias("drivers"),
        F.count(F.lit(1)).alias("_n"),
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", "first_ts", "drivers",
                       F.sum("_n").over(running).cast("bigint").alias("cumulative")).orderBy("day")


def index_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each catalogue table, repeated rows counted."""
    order = ["drivers", "releases", "libraries", "symbols", "dependencies"]
    parts = [tables[name].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in order]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stub_share_per_driver(symbols: DataFrame) -> DataFrame:
    """Per driver, distinct API symbols of its latest release, how many are stubs (in any
    row) and their share. Drivers without latest symbols are absent."""
    per_symbol = symbols.where(F.col("is_latest")).groupBy("name", "symbol").agg(
        F.bool_or("is_stub").alias("stub"))
    out = per_symbol.groupBy("name").agg(
        F.count(F.lit(1)).alias("symbol_count"),
        F.count_if("stub").alias("stub_count"))
    return out.withColumn(
        "stub_share", F.col("stub_count").cast("double") / F.col("symbol_count")).orderBy(
        F.col("stub_share").desc(), F.col("name").asc())


def dependency_popularity(dependencies: DataFrame) -> DataFrame:
    """Third-party libraries linked by the most drivers in their latest releases."""
    rows = dependencies.where(F.col("is_latest") & ~F.col("is_system"))
    per_driver = rows.groupBy("os", "dependency_basename", "name").agg(F.count(F.lit(1)).alias("_rows"))
    out = per_driver.groupBy("os", "dependency_basename").agg(
        F.count(F.lit(1)).alias("driver_count"),
        F.sum("_rows").cast("bigint").alias("link_rows"))
    return out.orderBy(F.col("driver_count").desc(), F.col("os").asc(),
                       F.col("dependency_basename").asc())


def platform_coverage(libraries: DataFrame) -> DataFrame:
    """For each driver's latest release, the (os, arch) pairs that ship a library and the
    number of library rows for each; a universal library counts for each arch."""
    latest = libraries.where(F.col("is_latest")).select("name", "os", F.explode("arch").alias("arch"))
    return latest.groupBy("name", "os", "arch").agg(F.count(F.lit(1)).alias("library_count"))


def release_sequence(releases: DataFrame) -> DataFrame:
    """Each release with the key of its driver's previous release by (date, key).

    The window runs over release rows (one per driver and release), not over facts.
    """
    w = Window.partitionBy("name").orderBy("published_date", "release_tag")
    return releases.select("name", "release_tag",
                           F.lag("release_tag").over(w).alias("previous_tag"))


def symbol_drift(symbols: DataFrame, releases: DataFrame) -> DataFrame:
    """API symbols a driver added or removed between consecutive releases.

    Releases of a driver are ordered by (published_date, release_tag); each release after
    the first is compared with the one before it. Both directions are anti-joins on
    (name, release, symbol), so the work spreads by symbol and no release's symbol set
    is gathered in one place.
    """
    present = symbols.select("name", "release_tag", "symbol").distinct()
    seq = release_sequence(releases).where(F.col("previous_tag").isNotNull())
    # added: in the release, not in its predecessor
    cur = present.join(seq, ["name", "release_tag"], "inner")
    prev_present = present.select("name", F.col("release_tag").alias("previous_tag"), "symbol")
    added = cur.join(prev_present, ["name", "previous_tag", "symbol"], "left_anti").select(
        "name", "release_tag", "symbol", F.lit("added").alias("change"))
    # removed: in the predecessor, not in the release
    before = prev_present.join(seq, ["name", "previous_tag"], "inner")
    removed = before.join(present, ["name", "release_tag", "symbol"], "left_anti").select(
        "name", "release_tag", "symbol", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def release_cadence(releases: DataFrame) -> DataFrame:
    """Per driver with releases: release count, first and latest publication date, and the
    median and latest gap in days between consecutive releases (NULL with one release).

    Releases are ordered by (published_date, release_tag); a gap is the difference of
    consecutive dates in fractional days, so two releases on one instant give 0. The
    median is the exact continuous percentile of a driver's gaps. Releases are numbered in
    one distributed sort and joined to their predecessor, so a driver's releases never gather
    in one task.
    """
    seconds = F.unix_micros("published_date") / F.lit(1_000_000.0)
    ranked = rank_by(releases.select("name", "published_date", "release_tag"),
                     [F.col("name").asc(), F.col("published_date").asc(), F.col("release_tag").asc()])
    before = ranked.select("name", (F.col("rank") + 1).alias("rank"), seconds.alias("_before"))
    gaps = ranked.join(before, ["name", "rank"], "left").withColumn(
        "gap_days", (seconds - F.col("_before")) / F.lit(86400.0))
    last = F.max_by(F.col("gap_days"), F.struct("published_date", "release_tag"))
    median = quantiles(gaps, "name", "gap_days", [0.5]).select("name", F.col("quantiles")[0].alias("median_gap_days"))
    return gaps.groupBy("name").agg(
        F.count(F.lit(1)).alias("release_count"),
        F.min("published_date").alias("first_release_date"),
        F.max("published_date").alias("latest_release_date"),
        last.alias("latest_gap_days"),
    ).join(median, "name", "left").select(
        "name", "release_count", "first_release_date", "latest_release_date", "median_gap_days", "latest_gap_days",
    ).orderBy(F.col("name").asc())


def missing_drivers(registry: DataFrame, drivers: DataFrame) -> DataFrame:
    """Configured driver names absent from the drivers table (exact comparison)."""
    return registry.select("name").subtract(drivers.select("name"))


class MissingDriversError(RuntimeError):
    """A strict run produced no drivers-table row for some configured drivers."""


def require_no_missing(missing: DataFrame) -> None:
    """Fail a strict run when any configured driver is missing (checked before writing)."""
    names = sorted(r["name"] for r in missing.collect())  # no more than the registry has drivers
    if names:
        raise MissingDriversError(f"drivers missing from the catalogue: {names}")


def _catalogue_ctes() -> str:
    """DuckDB CTEs over the input tables: ``libs`` (library rows without language),
    ``releases`` (one row per driver and release key) and ``latest`` (each driver's
    newest release), used by the report forms below."""
    from relcat.functions.assets import CLASSIFY_ASSETS_SQL, INDEXABLE_FORMATS, OPENABLE_FORMATS
    from relcat.functions.semver import range_verdicts_ctes
    from relcat.functions.tags import version_sql
    from relcat.operators.releases import MERGE_RELEASES_SQL, UNPACK_LIBRARIES_SQL
    from relcat.plans.catalog import DEFAULT_AS_OF

    indexable = ", ".join(f"'{f}'" for f in INDEXABLE_FORMATS)
    openable = ", ".join(f"'{f}'" for f in OPENABLE_FORMATS)
    return f"""
WITH merged AS ({MERGE_RELEASES_SQL}),
classes AS ({CLASSIFY_ASSETS_SQL}),
unpacked AS ({UNPACK_LIBRARIES_SQL}),
indexed AS (
  SELECT m.file_id, m.name, m.release_tag, {version_sql("m.release_tag")} AS version,
         coalesce(m.published_at, TIMESTAMP '{DEFAULT_AS_OF}') AS published_date,
         c.os, c.arch, c.file_format, f.artifact_sha256
  FROM merged m JOIN artifact_files f ON f.file_id = m.file_id
  JOIN classes c ON c.artifact_name = m.artifact_name
  WHERE c.file_format IN ({indexable}) AND c.os IS NOT NULL AND coalesce(len(c.arch), 0) > 0),
keyed AS (SELECT DISTINCT name, version FROM indexed),
{range_verdicts_ctes().strip()},
libs AS (
  SELECT i.*, u.library_name, u.library_size_bytes, u.library_sha256
  FROM indexed i LEFT JOIN verdicts v ON i.name = v.name AND i.version = v.version
  JOIN unpacked u ON u.artifact_sha256 = i.artifact_sha256
  WHERE coalesce(v.kept, true) AND i.file_format IN ({openable})),
releases AS (
  SELECT name, release_tag, max(published_date) AS published_date, min(version) AS version
  FROM libs GROUP BY name, release_tag),
latest AS (
  SELECT name, release_tag AS latest_tag, published_date AS latest_date FROM releases
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY published_date DESC, release_tag DESC) = 1)
"""


_CATALOGUE = _catalogue_ctes()

# DuckDB forms of the catalogue reports, each over the CTEs above.
LIBRARY_SIZE_PROFILE_SQL = _CATALOGUE + """
SELECT l.name,
       CAST(min(l.library_size_bytes) AS DOUBLE) AS min_size,
       CAST(quantile_cont(l.library_size_bytes, 0.25) AS DOUBLE) AS q1,
       CAST(quantile_cont(l.library_size_bytes, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(l.library_size_bytes, 0.75) AS DOUBLE) AS q3,
       CAST(max(l.library_size_bytes) AS DOUBLE) AS max_size,
       CAST(min(l.library_size_bytes) FILTER (WHERE l.release_tag = t.latest_tag) AS DOUBLE) AS latest_min,
       CAST(max(l.library_size_bytes) FILTER (WHERE l.release_tag = t.latest_tag) AS DOUBLE) AS latest_max
FROM libs l JOIN latest t ON l.name = t.name
GROUP BY l.name
ORDER BY median DESC, l.name
"""

LATEST_RELEASE_SQL = _CATALOGUE + "SELECT name, latest_tag, latest_date FROM latest"

RELEASES_PER_DRIVER_SQL = _CATALOGUE + """
SELECT name, count(*) AS release_count FROM releases GROUP BY name ORDER BY release_count DESC, name
"""

RELEASE_SPAN_SQL = _CATALOGUE + """
, firsts AS (
  SELECT name, published_date, version FROM releases
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY published_date, release_tag) = 1),
lasts AS (
  SELECT name, published_date, version FROM releases
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY published_date DESC, release_tag DESC) = 1)
SELECT f.name, f.published_date AS first_release_date, f.version AS first_release_version,
       l.published_date AS latest_release_date, l.version AS latest_release_version
FROM firsts f JOIN lasts l ON f.name = l.name
"""

PLATFORM_COVERAGE_SQL = _CATALOGUE + """
, latest_libs AS (
  SELECT l.name, l.os, unnest(l.arch) AS arch
  FROM libs l JOIN latest t ON l.name = t.name AND l.release_tag = t.latest_tag)
SELECT name, os, arch, count(*) AS library_count FROM latest_libs GROUP BY name, os, arch
"""


def _with_symbols() -> str:
    from relcat.operators.symbols import NUMBER_SYMBOLS_SQL

    return _CATALOGUE + f"""
, numbered AS ({NUMBER_SYMBOLS_SQL}),
symbol_rows AS (
  SELECT l.name, l.release_tag, n.symbol
  FROM libs l JOIN numbered n ON l.library_sha256 = n.library_sha256)
"""


SYMBOLS_PER_DRIVER_SQL = _with_symbols() + """
SELECT name, count(DISTINCT symbol) AS symbol_count FROM symbol_rows GROUP BY name
ORDER BY symbol_count DESC, name
"""

SYMBOL_DRIFT_SQL = _with_symbols() + """
, present AS (SELECT DISTINCT name, release_tag, symbol FROM symbol_rows),
sequence AS (
  SELECT name, release_tag,
         lag(release_tag) OVER (PARTITION BY name ORDER BY published_date, release_tag) AS previous_tag
  FROM releases),
pairs AS (SELECT * FROM sequence WHERE previous_tag IS NOT NULL)
SELECT p.name, p.release_tag, c.symbol, 'added' AS change
FROM pairs p JOIN present c ON c.name = p.name AND c.release_tag = p.release_tag
WHERE NOT EXISTS (SELECT 1 FROM present b WHERE b.name = p.name AND b.release_tag = p.previous_tag
                  AND b.symbol = c.symbol)
UNION ALL
SELECT p.name, p.release_tag, b.symbol, 'removed' AS change
FROM pairs p JOIN present b ON b.name = p.name AND b.release_tag = p.previous_tag
WHERE NOT EXISTS (SELECT 1 FROM present c WHERE c.name = p.name AND c.release_tag = p.release_tag
                  AND c.symbol = b.symbol)
"""

RELEASE_ROLLUP_SQL = _CATALOGUE + """
SELECT name, release_tag,
       list_sort(list_distinct(list(os))) AS os,
       list_sort(list_distinct(flatten(list(arch)))) AS arch,
       bool_or(len(arch) > 1) AS has_universal_binary,
       CASE WHEN bool_or(len(arch) > 1)
            THEN list_sort(list_distinct(flatten(list(arch) FILTER (WHERE len(arch) > 1)))) END
         AS universal_binary_archs
FROM libs GROUP BY name, release_tag
"""

MARK_LATEST_SQL = _CATALOGUE + """
SELECT l.name, l.release_tag, coalesce(l.release_tag = t.latest_tag, false) AS is_latest
FROM libs l LEFT JOIN latest t ON l.name = t.name
"""


def _index_totals_sql() -> str:
    from relcat.operators.links import CHECK_SLICES_SQL
    from relcat.sources.registry import REGISTRY_SOURCES_SQL

    return _with_symbols() + f"""
, agreed_links AS ({CHECK_SLICES_SQL}),
valid_sources AS ({REGISTRY_SOURCES_SQL})
SELECT 'drivers' AS table_name, count(DISTINCT name) AS row_count FROM valid_sources
UNION ALL SELECT 'releases', count(*) FROM releases
UNION ALL SELECT 'libraries', count(*) FROM libs
UNION ALL SELECT 'symbols', count(*) FROM symbol_rows
UNION ALL SELECT 'dependencies', count(*)
          FROM libs l JOIN agreed_links c ON l.library_sha256 = c.library_sha256
"""


INDEX_TOTALS_SQL = _index_totals_sql()

BUILD_RELEASES_TABLE_SQL = _CATALOGUE + """
, urls AS (SELECT DISTINCT m.name, m.release_tag, m.html_url FROM merged m),
rollup AS (
  SELECT name, release_tag,
         list_sort(list_distinct(list(os))) AS os,
         list_sort(list_distinct(flatten(list(arch)))) AS arch,
         bool_or(len(arch) > 1) AS has_universal_binary,
         CASE WHEN bool_or(len(arch) > 1)
              THEN list_sort(list_distinct(flatten(list(arch) FILTER (WHERE len(arch) > 1)))) END
           AS universal_binary_archs
  FROM libs GROUP BY name, release_tag)
SELECT r.name, r.release_tag, r.version, r.published_date,
       coalesce((SELECT max(u.html_url) FROM urls u WHERE u.name = r.name AND u.release_tag = r.release_tag), '')
         AS release_url,
       o.os, o.arch, o.has_universal_binary, o.universal_binary_archs,
       coalesce(r.release_tag = t.latest_tag, false) AS is_latest,
       coalesce(regexp_matches(r.version, '^(0|[1-9][0-9]*)\\.(0|[1-9][0-9]*)\\.(0|[1-9][0-9]*)-(0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*)(\\.(0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*))*(\\+[0-9A-Za-z-]+(\\.[0-9A-Za-z-]+)*)?$'), false)
         AS is_prerelease
FROM releases r JOIN rollup o ON r.name = o.name AND r.release_tag = o.release_tag
LEFT JOIN latest t ON r.name = t.name
ORDER BY r.name, r.release_tag
"""


def _with_dependencies() -> str:
    from relcat.operators.links import CHECK_SLICES_SQL, system_dependency_sql

    return _CATALOGUE + f"""
, agreed_links AS ({CHECK_SLICES_SQL}),
dependency_rows AS (
  SELECT l.name, l.release_tag, l.version, l.os, l.arch, l.library_name, c.dependency,
         regexp_extract(c.dependency, '[^/]*$') AS dependency_basename, c.dependency_index,
         {system_dependency_sql("l.os", "c.dependency")} AS is_system,
         coalesce(l.release_tag = t.latest_tag, false) AS is_latest
  FROM libs l JOIN agreed_links c ON l.library_sha256 = c.library_sha256
  LEFT JOIN latest t ON l.name = t.name)
"""


BUILD_DEPENDENCIES_TABLE_SQL = _with_dependencies() + "SELECT * FROM dependency_rows"

EXTERNAL_DEPENDENCIES_SQL = _with_dependencies() + """
SELECT name, count(*) AS dep_count FROM dependency_rows WHERE is_latest AND NOT is_system
GROUP BY name ORDER BY dep_count DESC, name
"""

DEPENDENCY_POPULARITY_SQL = _with_dependencies() + """
SELECT os, dependency_basename, count(DISTINCT name) AS driver_count, count(*) AS link_rows
FROM dependency_rows WHERE is_latest AND NOT is_system
GROUP BY os, dependency_basename ORDER BY driver_count DESC, os, dependency_basename
"""
