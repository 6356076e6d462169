"""Linked libraries: per-slice order, slice agreement and system classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relcat.functions import deps


def scan_imports(links: DataFrame) -> DataFrame:
    """Linked libraries per slice in file order with a zero-based index, repeats kept."""
    w = Window.partitionBy("library_sha256", "slice").orderBy("entry_index")
    return links.select(
        "library_sha256", "slice",
        (F.row_number().over(w) - 1).cast("bigint").alias("dependency_index"),
        "dependency",
    )


def check_slices(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dependencies, rejects).

    Each slice's list is its entries ordered by ``entry_index``, repeats kept. When all
    slices of a library agree, the first slice gives one row per entry with
    ``dependency_index`` from 0; otherwise the library gives no row and one reject
    (stage 'dependencies', reason 'slice_mismatch').

    The link rows are hash-partitioned by ``library_sha256`` once; both the per-slice
    list and the per-library comparison run on that partitioning. A list is bounded by
    one binary's link table.
    """
    per_slice = links.repartition("library_sha256").groupBy("library_sha256", "slice").agg(
        F.array_sort(F.collect_list(F.struct("entry_index", "dependency"))).alias("entries"))
    per_slice = per_slice.withColumn("deps", F.transform("entries", lambda e: e["dependency"]))
    agreement = per_slice.groupBy("library_sha256").agg(
        F.count_distinct("deps").alias("_variants"),
        F.min_by("deps", "slice").alias("deps"))
    ok = agreement.where(F.col("_variants") == 1)
    kept = ok.select("library_sha256", F.posexplode("deps").alias("dependency_index", "dependency"))
    kept = kept.withColumn("dependency_index", F.col("dependency_index").cast("bigint"))
    rejects = agreement.where(F.col("_variants") > 1).select(
        "library_sha256", F.lit("dependencies").alias("stage"),
        F.lit("slice_mismatch").alias("reason"))
    return kept, rejects


def classify_dependencies(checked: DataFrame, library_os: DataFrame) -> DataFrame:
    """Rows of :func:`check_slices` for each distinct OS of the artifacts holding the library."""
    joined = checked.join(library_os.select("library_sha256", "os").distinct(), "library_sha256", "inner")
    return joined.select(
        "library_sha256", "os", "dependency_index", "dependency",
        deps.basename(F.col("dependency")).alias("dependency_basename"),
        deps.is_system(F.col("os"), F.col("dependency")).alias("is_system"),
    )


def classify_for_libraries(checked: DataFrame, library_rows: DataFrame) -> DataFrame:
    """Each library row (any columns, with ``library_sha256`` and ``os``) times its checked
    link list, with base name and system flag for that row's OS."""
    joined = library_rows.join(checked, "library_sha256", "inner")
    return joined.withColumn("dependency_basename", deps.basename(F.col("dependency"))).withColumn(
        "is_system", deps.is_system(F.col("os"), F.col("dependency")))


# DuckDB form of scan_imports over the raw link_entries table, used to check it.
SCAN_IMPORTS_SQL = """
SELECT library_sha256, slice,
       row_number() OVER (PARTITION BY library_sha256, slice ORDER BY entry_index) - 1
         AS dependency_index,
       dependency
FROM link_entries
"""

# DuckDB form of check_slices: libraries whose slices all list the same dependencies.
CHECK_SLICES_SQL = """
WITH lists AS (
  SELECT library_sha256, slice, list(dependency ORDER BY entry_index) AS deps
  FROM link_entries GROUP BY library_sha256, slice),
agreeing AS (
  SELECT library_sha256, min(slice) AS first_slice FROM lists
  GROUP BY library_sha256 HAVING count(DISTINCT deps) = 1)
SELECT e.library_sha256,
       row_number() OVER (PARTITION BY e.library_sha256 ORDER BY e.entry_index) - 1
         AS dependency_index,
       e.dependency
FROM link_entries e JOIN agreeing a
  ON e.library_sha256 = a.library_sha256 AND e.slice = a.first_slice
"""


def system_dependency_sql(os_expr: str, dep_expr: str) -> str:
    """DuckDB form of the system-library rule of :func:`relcat.functions.deps.is_system`."""
    def any_prefix(expr: str, prefixes) -> str:
        return "(" + " OR ".join(f"starts_with({expr}, '{p}')" for p in prefixes) + ")"

    low = f"lower({dep_expr})"
    dlls = ", ".join(f"'{d}'" for d in deps.WINDOWS_SYSTEM_DLLS)
    windows = (f"({any_prefix(low, deps.WINDOWS_SYSTEM_PREFIXES)} OR {low} IN ({dlls}) "
               f"OR ({any_prefix(low, deps.WINDOWS_RUNTIME_FAMILIES)} AND ends_with({low}, '.dll')))")
    return (f"CASE WHEN {os_expr} = 'linux' THEN {any_prefix(dep_expr, deps.LINUX_SYSTEM_PREFIXES)} "
            f"WHEN {os_expr} IN ('darwin', 'macos') THEN {any_prefix(dep_expr, deps.DARWIN_SYSTEM_FOLDERS)} "
            f"WHEN {os_expr} = 'windows' THEN {windows} ELSE false END")


def _classify_dependencies_sql() -> str:
    from relcat.functions.assets import CLASSIFY_ASSETS_SQL, OPENABLE_FORMATS
    from relcat.operators.releases import UNPACK_LIBRARIES_SQL
    from relcat.sources.store import SCAN_ARTIFACTS_SQL

    formats = ", ".join(f"'{f}'" for f in OPENABLE_FORMATS)
    return f"""
WITH checked AS ({CHECK_SLICES_SQL}),
unpacked AS ({UNPACK_LIBRARIES_SQL}),
classes AS ({CLASSIFY_ASSETS_SQL}),
files AS ({SCAN_ARTIFACTS_SQL}),
library_os AS (
  SELECT DISTINCT u.library_sha256, c.os
  FROM unpacked u JOIN files f ON f.artifact_sha256 = u.artifact_sha256
  JOIN classes c ON c.artifact_name = f.artifact_name
  WHERE c.os IS NOT NULL AND c.file_format IN ({formats}))
SELECT k.library_sha256, o.os, k.dependency_index, k.dependency,
       regexp_extract(k.dependency, '[^/]*$') AS dependency_basename,
       {system_dependency_sql("o.os", "k.dependency")} AS is_system
FROM checked k JOIN library_os o ON k.library_sha256 = o.library_sha256
"""


# DuckDB form of classify_dependencies: each agreed link entry for each OS of the
# artifacts holding the library.
CLASSIFY_DEPENDENCIES_SQL = _classify_dependencies_sql()
