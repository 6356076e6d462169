"""The artifact store: landed files, release sidecars and checksum sidecars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relcat import schemas
from relcat.functions.time import parse_rfc3339

FILE_COLUMNS = ["file_id", "name", "source_id", "release_tag", "artifact_name", "path",
                "size_bytes", "artifact_sha256"]


def scan_artifacts(artifact_files: DataFrame) -> DataFrame:
    """Landed artifacts: hidden files, checksum sidecars and analysis sidecars are skipped.

    The release tag is the release folder; ``source_id`` is NULL in the flat layout.
    Other names (notes, checksum lists, source tarballs) are kept here and dropped later
    by the format check.
    """
    name = F.col("artifact_name")
    keep = ~name.startswith(".") & ~name.endswith(".sha256") & ~name.endswith(".analysis.json")
    return artifact_files.where(keep).withColumn("release_tag", F.col("folder"))


def reconcile(assets: DataFrame, files: DataFrame, unparsable: DataFrame) -> DataFrame:
    """One row per (name, source_id, release_tag, artifact_name) listed or landed, with the
    number of assets and files and the first status that applies.

    ``missing``: no file. ``unchecked``: not listed, but a listing of that source (in
    ``unparsable``) can't be read. ``unlisted``: not listed. ``size_mismatch`` and
    ``digest_mismatch``: sizes or SHA-256 digests are listed, and no file has one of them. Else ``ok``.

    Both sides are counted in one grouping, so repeated rows don't multiply, and files of the
    flat layout (NULL source) get a row too.
    """
    key = ["name", "source_id", "release_tag", "artifact_name"]
    both = assets.select(*key, F.lit(True).alias("listed"), "size", F.lower("sha256").alias("digest")).unionByName(
        files.select(*key, F.lit(False).alias("listed"), F.col("size_bytes").alias("size"), F.lower("artifact_sha256").alias("digest")))
    listed = F.col("listed")
    rows = both.groupBy(*key).agg(
        F.count_if(listed).alias("asset_count"), F.count_if(~listed).alias("file_count"),
        *[F.collect_set(F.when(side, F.col(c))).alias(f"{name}_{c}") for name, side in (("asset", listed), ("file", ~listed)) for c in ("size", "digest")])
    unread = unparsable.select("name", "source_id").distinct().withColumn("unread", F.lit(True))

    def differs(column: str) -> Column:
        return (F.size(f"asset_{column}") > 0) & ~F.arrays_overlap(f"asset_{column}", f"file_{column}")

    status = (F.when(F.col("file_count") == 0, "missing")
              .when((F.col("asset_count") == 0) & F.col("unread"), "unchecked")
              .when(F.col("asset_count") == 0, "unlisted")
              .when(differs("size"), "size_mismatch").when(differs("digest"), "digest_mismatch").otherwise("ok"))
    return rows.join(unread, ["name", "source_id"], "left").select(*key, "asset_count", "file_count", status.alias("status"))


def release_metadata(sidecars: DataFrame) -> DataFrame:
    """Publication date and URL per (name, source_id, folder), first written record winning.

    ``published_at`` must be RFC 3339; missing, unparsable or bad JSON gives NULL.
    ``html_url`` is '' when missing or when the body is not JSON.
    """
    w = Window.partitionBy("name", "source_id", "folder").orderBy("written_at", "sidecar_id")
    first = sidecars.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    return _metadata_columns(first)


def _metadata_columns(df: DataFrame) -> DataFrame:
    # bad JSON parses to NULL fields, which gives the same NULL date and '' URL
    parsed = df.withColumn("_b", F.from_json("body", schemas.SIDECAR_BODY))
    return parsed.select(
        "name", "source_id",
        F.col("folder").alias("release_tag"),
        parse_rfc3339(F.col("_b.published_at")).alias("published_at"),
        F.coalesce(F.col("_b.html_url"), F.lit("")).alias("html_url"),
    )


def release_metadata_upsert(existing: DataFrame | None, sidecars: DataFrame) -> DataFrame:
    """Append metadata for release folders not yet present; present keys never change.

    ``existing`` is the current metadata table (same columns as :func:`release_metadata`)
    or None for an empty table. Applying sidecars in ``written_at`` order one by one gives
    the same final table, because only the first record of a new key is inserted.
    """
    fresh = release_metadata(sidecars)
    if existing is None:
        return fresh
    keys = ["name", "source_id", "release_tag"]
    new = fresh.join(existing.select(*keys), on=[fresh[k].eqNullSafe(existing[k]) for k in keys],
                     how="left_anti")
    return existing.select(*fresh.columns).unionByName(new)


def verify_checksums(files: DataFrame) -> DataFrame:
    """Audit each landed file's SHA-256 against the text of its ``.sha256`` sidecar.

    The expected hash is the first white-space-delimited token of the trimmed sidecar,
    lower-cased. Status is ``missing`` without one, ``ok`` when it equals the file hash
    (case-insensitive), else ``mismatch``.
    """
    trimmed = F.regexp_replace(F.col("checksum_text"), r"^\s+|\s+$", "")
    token = F.lower(F.regexp_extract(trimmed, r"^(\S+)", 1))
    expected = F.when(token != "", token)
    status = (F.when(expected.isNull(), F.lit("missing"))
               .when(expected == F.lower(F.col("artifact_sha256")), F.lit("ok"))
               .otherwise(F.lit("mismatch")))
    return files.select("file_id", "path", "artifact_sha256",
                        expected.alias("expected"), status.alias("status"), "name")


def checksum_audit_summary(audit: DataFrame) -> DataFrame:
    """Per driver: files whose checksum is ok, mismatched or missing, and their total."""
    return audit.groupBy("name").agg(
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "mismatch").alias("mismatch"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count(F.lit(1)).alias("total"),
    )


# DuckDB form of scan_artifacts over the raw artifact_files table, used to check it.
SCAN_ARTIFACTS_SQL = """
SELECT file_id, name, source_id, folder AS release_tag, artifact_name, path, size_bytes,
       artifact_sha256
FROM artifact_files
WHERE NOT starts_with(artifact_name, '.') AND NOT ends_with(artifact_name, '.sha256')
  AND NOT ends_with(artifact_name, '.analysis.json')
"""

# DuckDB form of verify_checksums.
VERIFY_CHECKSUMS_SQL = """
WITH files AS (
  SELECT *, nullif(lower(regexp_extract(
           regexp_replace(checksum_text, '^\\s+|\\s+$', '', 'g'), '^(\\S+)', 1)), '') AS expected
  FROM artifact_files
  WHERE NOT starts_with(artifact_name, '.') AND NOT ends_with(artifact_name, '.sha256')
    AND NOT ends_with(artifact_name, '.analysis.json'))
SELECT file_id, path, artifact_sha256, expected,
       CASE WHEN expected IS NULL THEN 'missing'
            WHEN expected = lower(artifact_sha256) THEN 'ok' ELSE 'mismatch' END AS status
FROM files
"""

# DuckDB form of checksum_audit_summary.
CHECKSUM_AUDIT_SUMMARY_SQL = """
WITH files AS (
  SELECT *, nullif(lower(regexp_extract(
           regexp_replace(checksum_text, '^\\s+|\\s+$', '', 'g'), '^(\\S+)', 1)), '') AS expected
  FROM artifact_files
  WHERE NOT starts_with(artifact_name, '.') AND NOT ends_with(artifact_name, '.sha256')
    AND NOT ends_with(artifact_name, '.analysis.json')),
audit AS (
  SELECT name, CASE WHEN expected IS NULL THEN 'missing'
                    WHEN expected = lower(artifact_sha256) THEN 'ok' ELSE 'mismatch' END AS status
  FROM files)
SELECT name, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'mismatch') AS mismatch,
       count(*) FILTER (WHERE status = 'missing') AS missing, count(*) AS total
FROM audit GROUP BY name
"""

# DuckDB form of release_metadata: first written sidecar per release folder, RFC 3339
# dates only, '' for a missing URL or a body that is not JSON.
RELEASE_METADATA_SQL = """
WITH first AS (
  SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS doc
  FROM release_sidecars
  QUALIFY row_number() OVER (PARTITION BY name, source_id, folder
                             ORDER BY written_at, sidecar_id) = 1),
fields AS (
  SELECT name, source_id, folder, json_extract_string(doc, '$.published_at') AS published,
         json_extract_string(doc, '$.html_url') AS html_url
  FROM first)
SELECT name, source_id, folder AS release_tag,
       CASE WHEN regexp_matches(published, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
            THEN make_timestamp(epoch_us(CAST(published AS TIMESTAMPTZ))) END AS published_at,
       coalesce(html_url, '') AS html_url
FROM fields
"""
