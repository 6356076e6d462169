"""Exported symbols: API filtering, per-library numbering and stub verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relcat.functions import stubs

DEFAULT_PREFIXES = ("Adbc",)


def filter_symbols(exports: DataFrame, darwin_libraries: DataFrame,
                   prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Exports whose name starts with any prefix (case-sensitive).

    In libraries shipped in a darwin artifact all leading underscores are removed from
    the name first. An empty prefix list keeps every export. Imports that match are kept
    too. ``darwin_libraries`` holds the ``library_sha256`` of such libraries.
    """
    prefixes = list(prefixes or [])
    if prefixes:
        # necessary condition, checked where the exports are read: the name, with or
        # without its leading underscores, starts with a prefix. Only these candidates
        # meet the join with the darwin libraries.
        loose = F.regexp_replace("symbol", "^_+", "")
        candidate = F.lit(False)
        for p in prefixes:
            candidate = candidate | F.col("symbol").startswith(p) | loose.startswith(p)
        exports = exports.where(candidate)
    flagged = exports.join(darwin_libraries.select("library_sha256").distinct()
                           .withColumn("_darwin", F.lit(True)), "library_sha256", "left")
    symbol = F.when(F.col("_darwin"), F.regexp_replace("symbol", "^_+", "")).otherwise(F.col("symbol"))
    stripped = flagged.withColumn("symbol", symbol).drop("_darwin")
    if not prefixes:
        return stripped
    keep = F.lit(False)
    for p in prefixes:
        keep = keep | F.col("symbol").startswith(p)
    return stripped.where(keep)


def union_slices(filtered: DataFrame) -> DataFrame:
    """Distinct symbol names of each library across all of its slices."""
    return filtered.select("library_sha256", "symbol").distinct()


def number_symbols(distinct_symbols: DataFrame) -> DataFrame:
    """Zero-based ``symbol_index`` per library in UTF-8 byte order of the name."""
    w = Window.partitionBy("library_sha256").orderBy("symbol")
    return distinct_symbols.withColumn("symbol_index", (F.row_number().over(w) - 1).cast("bigint"))


CODE_BYTES = 50  # most bytes of code looked at per function


def locate_code(exports: DataFrame, sections: DataFrame) -> DataFrame:
    """Where each defined symbol's code lies in its slice, found by its address.

    The section is the first one, in header order, that is loaded and spans the address;
    ``file_offset`` counts from the start of the slice. ``code_size`` is the number of code
    bytes that the file holds there: up to 50, and no more than the symbol or the section has. ``code``
    are these bytes, where they were recorded. A symbol in a gap between the sections, or
    in a slice without headers, has NULL in these columns. Copies of a row count once.

    A slice's headers are gathered in one small array and looked through for each of its
    symbols, so symbols are never multiplied by sections.
    """
    headers = (sections.where(F.col("is_loaded") & (F.col("size") > 0)).groupBy("library_sha256", "slice")
               .agg(F.array_sort(F.collect_set(F.struct(
                   "section_index", "section_name", "address", "size", "raw_size", "file_offset"))).alias("_headers")))
    symbols = (exports.where("is_defined").repartition("library_sha256", "slice")
               .dropDuplicates(["library_sha256", "slice", "ordinal"]))
    found = F.get(F.filter("_headers", lambda h: (h["address"] <= F.col("address")) & (F.col("address") - h["address"] < h["size"])), F.lit(0))
    inside = F.col("address") - F.col("_section.address")
    stored = F.least("_section.size", "_section.raw_size") - inside
    size = F.greatest(F.least(F.lit(CODE_BYTES).cast("bigint"), stored, F.col("size")), F.lit(0))  # a NULL size doesn't limit
    return (symbols.join(headers, ["library_sha256", "slice"], "left").withColumn("_section", found)
            .withColumn("code_size", F.when(F.col("_section").isNotNull(), size))
            .select("library_sha256", "slice", "ordinal", "symbol", "machine",
                    F.col("_section.section_index").alias("section_index"), F.col("_section.section_name").alias("section_name"),
                    (F.col("_section.file_offset") + inside).alias("file_offset"), "code_size",
                    F.when(F.col("code_size") > 0, F.expr("substring(code, 1, cast(code_size as int))")).alias("code")))


def classify_stubs(exports: DataFrame) -> DataFrame:
    """Constant each function head puts in the return register, per export with code."""
    return exports.where(F.col("code").isNotNull()).select(
        "library_sha256", "slice", "ordinal",
        stubs.constant_return(F.col("machine"), F.col("code")).alias("constant_return"),
        *[c for c in ("symbol",) if c in exports.columns],
    )


def decode_status(classified: DataFrame) -> DataFrame:
    """Status name of the constant, and ``is_stub`` when it means 'not implemented'."""
    c = F.col("constant_return")
    return classified.withColumn("return_status", stubs.return_status(c)).withColumn(
        "is_stub", stubs.is_stub(c))


def numbered_verdicts(filtered: DataFrame) -> DataFrame:
    """union_slices, number_symbols and attach_verdicts in one pass over the exports.

    Each export's code is decoded where it is read, and the exports (without their code
    bytes) are hash-partitioned by ``library_sha256`` once; the per-name verdict
    aggregation and the per-library numbering window both run on that partitioning, so
    the branch shuffles the (large) export rows a single time. A library's rows are
    bounded by its own symbol table, so no task holds more than one binary's symbols.
    """
    # the code bytes are decoded before the shuffle, so only the constant crosses it
    decoded = filtered.select(
        "library_sha256", "symbol", "slice", "ordinal",
        stubs.constant_return(F.col("machine"), F.col("code")).alias("_const"),
        F.col("code").isNotNull().alias("_has_code"),
    ).repartition("library_sha256")
    # the ordering is NULL for exports without code, and max_by skips NULL orderings
    best = decoded.groupBy("library_sha256", "symbol").agg(
        F.max_by(F.struct(F.col("_const").alias("c")),
                 F.when(F.col("_has_code"), F.struct("slice", "ordinal"))).alias("v"))
    w = Window.partitionBy("library_sha256").orderBy("symbol")
    c = F.col("v.c")
    return best.select(
        "library_sha256", "symbol",
        (F.row_number().over(w) - 1).cast("bigint").alias("symbol_index"),
        stubs.is_stub(c).alias("is_stub"),
        c.cast("bigint").alias("constant_return"),
        stubs.return_status(c).alias("return_status"),
    )


def attach_verdicts(numbered: DataFrame, filtered: DataFrame) -> DataFrame:
    """One verdict per numbered symbol: that of its export with the greatest
    (slice, ordinal) among those with decoded code; none gives ``is_stub`` false."""
    verdicts = decode_status(classify_stubs(filtered))
    best = verdicts.groupBy("library_sha256", "symbol").agg(
        F.max_by(F.struct("is_stub", "constant_return", "return_status"),
                 F.struct("slice", "ordinal")).alias("v"))
    joined = numbered.join(best, ["library_sha256", "symbol"], "left")
    return joined.select(
        "library_sha256", "symbol", "symbol_index",
        F.coalesce(F.col("v.is_stub"), F.lit(False)).alias("is_stub"),
        F.col("v.constant_return").cast("bigint").alias("constant_return"),
        F.col("v.return_status").alias("return_status"),
    )


def _filter_symbols_sql() -> str:
    from relcat.functions.assets import CLASSIFY_ASSETS_SQL, OPENABLE_FORMATS
    from relcat.operators.releases import UNPACK_LIBRARIES_SQL
    from relcat.sources.store import SCAN_ARTIFACTS_SQL

    formats = ", ".join(f"'{f}'" for f in OPENABLE_FORMATS)
    prefixes = " OR ".join(f"starts_with(symbol, '{p}')" for p in DEFAULT_PREFIXES)
    return f"""
WITH unpacked AS ({UNPACK_LIBRARIES_SQL}),
classes AS ({CLASSIFY_ASSETS_SQL}),
files AS ({SCAN_ARTIFACTS_SQL}),
darwin AS (
  SELECT DISTINCT u.library_sha256
  FROM unpacked u JOIN files f ON f.artifact_sha256 = u.artifact_sha256
  JOIN classes c ON c.artifact_name = f.artifact_name
  WHERE c.os = 'darwin' AND c.file_format IN ({formats})),
named AS (
  SELECT e.library_sha256, e.slice, e.ordinal,
         CASE WHEN d.library_sha256 IS NOT NULL THEN regexp_replace(e.symbol, '^_+', '')
              ELSE e.symbol END AS symbol,
         e.is_defined
  FROM export_symbols e LEFT JOIN darwin d ON e.library_sha256 = d.library_sha256)
SELECT * FROM named WHERE {prefixes}
"""


# DuckDB forms of filter_symbols (default prefix), union_slices and number_symbols.
FILTER_SYMBOLS_SQL = _filter_symbols_sql()
UNION_SLICES_SQL = f"SELECT DISTINCT library_sha256, symbol FROM ({FILTER_SYMBOLS_SQL})"
NUMBER_SYMBOLS_SQL = f"""
SELECT library_sha256, symbol,
       row_number() OVER (PARTITION BY library_sha256 ORDER BY symbol) - 1 AS symbol_index
FROM ({UNION_SLICES_SQL})
"""
