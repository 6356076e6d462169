"""Landed release listings (code-host pages and package-index documents) as asset rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relcat import schemas
from relcat.functions.time import parse_rfc3339

ASSET_COLUMNS = ["name", "source_id", "tag_name", "published_at", "html_url", "artifact_name",
                 "browser_download_url", "api_url", "size", "download_count"]


def latest_pages(responses: DataFrame, kind: str) -> DataFrame:
    """The latest fetch of each (name, source_id, page) of one kind.

    Pages fetched twice keep the later ``fetched_at`` (ties: higher ``response_id``).
    """
    rows = responses.where(F.col("kind") == kind)
    w = Window.partitionBy("name", "source_id", "page").orderBy(
        F.col("fetched_at").desc(), F.col("response_id").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def github_page(body: Column) -> Column:
    """The releases of a code-host page; NULL unless the body is a JSON array."""
    return F.when(body.rlike(r"^\s*\["), F.from_json(body, schemas.GITHUB_PAGE))


def github_assets(responses: DataFrame) -> DataFrame:
    """One row per release asset of the latest code-host pages, drafts dropped.

    Bodies that are not a JSON array of releases are skipped (see
    :func:`listing_rejects`). A missing ``draft`` means false; pre-releases stay. Code hosts
    list no ``sha256``.
    """
    pages = latest_pages(responses, "github").select(
        "name", "source_id", github_page(F.col("body")).alias("releases"))
    releases = pages.where(F.col("releases").isNotNull()).select(
        "name", "source_id", F.explode("releases").alias("r"))
    releases = releases.where(~F.coalesce(F.col("r.draft"), F.lit(False)))
    assets = releases.select("name", "source_id", "r.tag_name",
                             parse_rfc3339(F.col("r.published_at")).alias("published_at"),
                             "r.html_url", F.explode("r.assets").alias("a"))
    return assets.select(
        "name", "source_id", "tag_name", "published_at", "html_url",
        F.col("a.name").alias("artifact_name"),
        F.col("a.browser_download_url").alias("browser_download_url"),
        F.col("a.url").alias("api_url"),
        F.col("a.size").alias("size"),
        F.col("a.download_count").alias("download_count"),
        F.lit(None).cast("string").alias("sha256"),
    )


def _is_wheel(file: Column) -> Column:
    return (file["packagetype"] == "bdist_wheel") & file["filename"].endswith(".whl")


def listed_releases(responses: DataFrame) -> DataFrame:
    """(name, source_id, tag_name, fetched_at) of every release that a response lists, once per response.

    All fetches of a page count. Drafts are left out, and so are package versions without
    a wheel; code-host releases without assets stay. Bodies that don't parse are skipped.
    """
    who = ["name", "source_id", "fetched_at"]
    releases = responses.where("kind = 'github'").select(*who, F.explode(github_page(F.col("body"))).alias("r"))
    tagged = releases.where(~F.coalesce("r.draft", F.lit(False))).select(*who, "r.tag_name")
    versions = responses.where("kind = 'pypi'").select(
        *who, F.explode(F.from_json("body", schemas.PYPI_PROJECT)["releases"]).alias("tag_name", "files"))
    built = versions.where(F.exists("files", _is_wheel)).select(*who, "tag_name")
    return tagged.unionByName(built)


def pypi_assets(responses: DataFrame) -> DataFrame:
    """One row per wheel file of each version of the latest package-index documents.

    Only ``bdist_wheel`` files named ``*.whl`` are kept. The tag is the version key; the
    date is the earliest upload among the version's kept wheels; the URL is the project
    page of that version.
    """
    docs = latest_pages(responses, "pypi").select(
        "name", "source_id", F.from_json("body", schemas.PYPI_PROJECT).alias("doc"))
    docs = docs.where(F.col("doc").isNotNull() & F.col("doc.releases").isNotNull())
    versions = docs.select("name", "source_id", F.col("doc.info.name").alias("package"),
                           F.explode("doc.releases").alias("tag_name", "files"))
    versions = versions.withColumn(
        "wheels", F.filter("files", _is_wheel))
    versions = versions.where(F.size("wheels") > 0).withColumn(
        "published_at",
        F.array_min(F.transform("wheels", lambda f: parse_rfc3339(f["upload_time_iso_8601"]))))
    files = versions.select("name", "source_id", "package", "tag_name", "published_at",
                            F.explode("wheels").alias("f"))
    return files.select(
        "name", "source_id", "tag_name", "published_at",
        F.concat(F.lit("https://pypi.org/project/"), F.col("package"), F.lit("/"),
                 F.col("tag_name"), F.lit("/")).alias("html_url"),
        F.col("f.filename").alias("artifact_name"),
        F.col("f.url").alias("browser_download_url"),
        F.lit(None).cast("string").alias("api_url"),
        F.col("f.size").alias("size"),
        F.lit(0).cast("bigint").alias("download_count"),
        F.col("f.digests.sha256").alias("sha256"),
    )


def union_sources(github: DataFrame, pypi: DataFrame) -> DataFrame:
    """Bag union of both listing kinds in one shape; nothing is deduplicated."""
    return github.select(*ASSET_COLUMNS).unionByName(pypi.select(*ASSET_COLUMNS))


def page_status(responses: DataFrame) -> DataFrame:
    """(name, source_id, parsed) of each latest listing page: whether its body parses."""
    github = latest_pages(responses, "github").select(
        "name", "source_id", github_page(F.col("body")).isNotNull().alias("parsed"))
    pypi = latest_pages(responses, "pypi").select(
        "name", "source_id", F.from_json("body", schemas.PYPI_PROJECT)["releases"].isNotNull().alias("parsed"))
    return github.unionByName(pypi)


def unparsed_pages(pages: DataFrame) -> DataFrame:
    """The pages of :func:`page_status` that don't parse, as reject rows."""
    return pages.where(~F.col("parsed")).select(
        "name", F.lit("listing").alias("stage"), "source_id", F.lit(None).cast("string").alias("artifact_name"),
        F.lit("unparsable").alias("reason"))


def listing_rejects(responses: DataFrame) -> DataFrame:
    """Latest listing pages whose body does not parse, as reject rows."""
    return unparsed_pages(page_status(responses))


# DuckDB form of github_assets over the raw api_responses table, used to check it.
GITHUB_ASSETS_SQL = """
WITH pages AS (
  SELECT name, source_id, body FROM api_responses WHERE kind = 'github'
  QUALIFY row_number() OVER (PARTITION BY name, source_id, page
                             ORDER BY fetched_at DESC, response_id DESC) = 1),
parsed AS (
  SELECT name, source_id, unnest(from_json(body,
    '[{"tag_name":"VARCHAR","published_at":"VARCHAR","html_url":"VARCHAR","draft":"BOOLEAN",
       "assets":[{"name":"VARCHAR","browser_download_url":"VARCHAR","url":"VARCHAR",
                  "size":"BIGINT","download_count":"BIGINT"}]}]')) AS r
  FROM pages WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
assets AS (
  SELECT name, source_id, r.tag_name AS tag_name, r.published_at AS published,
         r.html_url AS html_url, unnest(r.assets) AS a
  FROM parsed WHERE NOT coalesce(r.draft, false))
SELECT name, source_id, tag_name,
       CASE WHEN regexp_matches(published, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
            THEN make_timestamp(epoch_us(CAST(published AS TIMESTAMPTZ))) END AS published_at,
       html_url, a.name AS artifact_name, a.browser_download_url AS browser_download_url,
       a.url AS api_url, a.size AS size, a.download_count AS download_count
FROM assets
"""

# DuckDB form of pypi_assets.
PYPI_ASSETS_SQL = """
WITH docs AS (
  SELECT name, source_id, page, from_json(body,
    '{"info":{"name":"VARCHAR"},
      "releases":"MAP(VARCHAR, STRUCT(filename VARCHAR, url VARCHAR, upload_time_iso_8601 VARCHAR, size BIGINT, packagetype VARCHAR)[])"}') AS d
  FROM api_responses WHERE kind = 'pypi' AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY name, source_id, page
                             ORDER BY fetched_at DESC, response_id DESC) = 1),
versions AS (
  SELECT name, source_id, page, d.info.name AS package, unnest(map_entries(d.releases)) AS v
  FROM docs WHERE d.releases IS NOT NULL),
files AS (
  SELECT name, source_id, page, package, v.key AS tag_name, unnest(v.value) AS f FROM versions),
wheels AS (
  SELECT *, CASE WHEN regexp_matches(f.upload_time_iso_8601, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
                 THEN make_timestamp(epoch_us(CAST(f.upload_time_iso_8601 AS TIMESTAMPTZ))) END AS uploaded
  FROM files WHERE f.packagetype = 'bdist_wheel' AND ends_with(f.filename, '.whl'))
SELECT name, source_id, tag_name,
       min(uploaded) OVER (PARTITION BY name, source_id, page, tag_name) AS published_at,
       'https://pypi.org/project/' || package || '/' || tag_name || '/' AS html_url,
       f.filename AS artifact_name, f.url AS browser_download_url, CAST(NULL AS VARCHAR) AS api_url,
       f.size AS size, CAST(0 AS BIGINT) AS download_count
FROM wheels
"""

# DuckDB form of union_sources: both listing kinds, nothing deduplicated.
UNION_SOURCES_SQL = f"({GITHUB_ASSETS_SQL})\nUNION ALL\n({PYPI_ASSETS_SQL})"
