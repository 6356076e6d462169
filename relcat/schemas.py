"""Fixed schemas of the input tables and of the five catalogue tables.

Inputs are always read with these schemas, so a missing or retyped column fails at read
time instead of surfacing as wrong results later.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, B, T = StringType(), LongType(), BooleanType(), TimestampType()
ARR = ArrayType(StringType())

# ---- inputs ---------------------------------------------------------------------------

DRIVER_REGISTRY = _s(("name", S), ("urls", ARR), ("version_req", S),
                     ("artifact_filter", S), ("language", S))

API_RESPONSES = _s(("response_id", L), ("name", S), ("source_id", S), ("kind", S),
                   ("page", L), ("fetched_at", T), ("body", S))

RELEASE_SIDECARS = _s(("sidecar_id", L), ("name", S), ("source_id", S), ("folder", S),
                      ("written_at", T), ("body", S))

ARTIFACT_FILES = _s(("file_id", L), ("name", S), ("source_id", S), ("folder", S),
                    ("artifact_name", S), ("path", S), ("size_bytes", L),
                    ("modified_at", T), ("artifact_sha256", S), ("checksum_text", S))

ARCHIVE_MEMBERS = _s(("artifact_sha256", S), ("member_index", L), ("member_path", S),
                     ("member_size", L), ("member_sha256", S))

EXPORT_SYMBOLS = _s(("library_sha256", S), ("name", S), ("slice", L), ("ordinal", L),
                    ("symbol", S), ("address", L), ("size", L), ("is_defined", B),
                    ("binding", S), ("machine", S), ("code", BinaryType()))

LINK_ENTRIES = _s(("library_sha256", S), ("slice", L), ("entry_index", L), ("dependency", S))

BINARY_STRINGS = _s(("library_sha256", S), ("offset", L), ("value", S))

ANALYSIS_CACHE = _s(("artifact_sha256", S), ("analysis_version", S), ("analyzed_at", T))

LIBRARY_SECTIONS = _s(("library_sha256", S), ("slice", L), ("section_index", L), ("section_name", S),
                      ("address", L), ("size", L), ("raw_size", L), ("file_offset", L), ("is_loaded", B))

REPO_LANGUAGES = _s(("repo", S), ("name", S), ("languages", MapType(StringType(), LongType())),
                    ("expected_label", S))

INPUTS = {
    "driver_registry": DRIVER_REGISTRY,
    "api_responses": API_RESPONSES,
    "release_sidecars": RELEASE_SIDECARS,
    "artifact_files": ARTIFACT_FILES,
    "archive_members": ARCHIVE_MEMBERS,
    "export_symbols": EXPORT_SYMBOLS,
    "link_entries": LINK_ENTRIES,
    "binary_strings": BINARY_STRINGS,
    "analysis_cache": ANALYSIS_CACHE,
    "repo_languages": REPO_LANGUAGES,
    "library_sections": LIBRARY_SECTIONS,
}

# ---- landed JSON documents -------------------------------------------------------------

GITHUB_ASSET = _s(("name", S), ("browser_download_url", S), ("url", S), ("size", L),
                  ("download_count", L))
GITHUB_RELEASE = _s(("tag_name", S), ("name", S), ("published_at", S), ("html_url", S),
                    ("draft", B), ("prerelease", B), ("assets", ArrayType(GITHUB_ASSET)))
GITHUB_PAGE = ArrayType(GITHUB_RELEASE)

PYPI_FILE = _s(("filename", S), ("url", S), ("digests", _s(("sha256", S))),
               ("upload_time_iso_8601", S), ("size", L), ("packagetype", S))
PYPI_PROJECT = _s(("info", _s(("name", S), ("version", S))),
                  ("releases", MapType(StringType(), ArrayType(PYPI_FILE))))

SIDECAR_BODY = _s(("tag_name", S), ("published_at", S), ("html_url", S))

# ---- catalogue tables (column order is part of the published format) ----------------------------

DRIVERS = _s(("name", S), ("repo_owner", S), ("repo_name", S), ("release_count", L),
             ("library_count", L), ("first_release_date", T), ("first_release_version", S),
             ("latest_release_date", T), ("latest_release_version", S), ("language", S))

RELEASES = _s(("name", S), ("release_tag", S), ("version", S), ("published_date", T),
              ("release_url", S), ("os", ARR), ("arch", ARR), ("has_universal_binary", B),
              ("universal_binary_archs", ARR), ("is_latest", B), ("is_prerelease", B))

LIBRARIES = _s(("name", S), ("release_tag", S), ("version", S), ("published_date", T),
               ("os", S), ("arch", ARR), ("library_name", S), ("library_size_bytes", L),
               ("library_sha256", S), ("artifact_name", S), ("artifact_url", S),
               ("language", S), ("is_latest", B))

SYMBOLS = _s(("name", S), ("release_tag", S), ("version", S), ("os", S), ("arch", ARR),
             ("library_name", S), ("symbol", S), ("symbol_index", L), ("is_stub", B),
             ("constant_return", L), ("return_status", S), ("is_latest", B))

DEPENDENCIES = _s(("name", S), ("release_tag", S), ("version", S), ("os", S), ("arch", ARR),
                  ("library_name", S), ("dependency", S), ("dependency_basename", S),
                  ("dependency_index", L), ("is_system", B), ("is_latest", B))

CATALOG = {
    "drivers": DRIVERS,
    "releases": RELEASES,
    "libraries": LIBRARIES,
    "symbols": SYMBOLS,
    "dependencies": DEPENDENCIES,
}

REJECTS = _s(("name", S), ("stage", S), ("source_id", S), ("release_tag", S), ("artifact_name", S), ("reason", S))

# ---- steps of a backfill -----------------------------------------------------------------------

BACKFILL_STEPS = _s(("landed_year", L), ("files", L), ("analysed_count", L), ("reused_count", L),
                    ("library_count", L), ("release_count", L), ("latest_changed", L))
BACKFILL_LATEST = _s(("landed_year", L), ("files", L), ("name", S), ("release_tag", S))
