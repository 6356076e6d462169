"""The driver registry: validated sources per driver, refusals, and run selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat.functions import semver
from relcat.functions.expr import let
from relcat.functions.globs import filter_regex_col

GITHUB_URL = r"^https://github\.com/([^/]+)/([^/]+)$"
PYPI_URL = r"^https://pypi\.org/project/([^/]+)(?:/.*)?$"


def _url_parts(url):
    """kind, owner, repo and source id of one URL (trailing '/' removed), NULL kind if bad."""
    u = F.regexp_replace(url, "/+$", "")
    gh_ok = u.contains("github.com") & u.rlike(GITHUB_URL)
    py_ok = ~u.contains("github.com") & u.contains("pypi.org") & u.rlike(PYPI_URL)
    kind = F.when(gh_ok, F.lit("github")).when(py_ok, F.lit("pypi"))
    owner = F.when(gh_ok, F.regexp_extract(u, GITHUB_URL, 1)).when(py_ok, F.lit("pypi"))
    repo = F.when(gh_ok, F.regexp_extract(u, GITHUB_URL, 2)).when(py_ok, F.regexp_extract(u, PYPI_URL, 1))
    source_id = (F.when(gh_ok, F.concat(F.lit("github_"), owner, F.lit("_"), repo))
                  .when(py_ok, F.concat(F.lit("pypi_"), repo)))
    return kind, owner, repo, source_id


def validate(registry: DataFrame) -> DataFrame:
    """Registry rows with a refusal reason (NULL when the driver is valid).

    Reasons, first that applies: ``empty_urls``, ``bad_url`` (a URL that is neither a
    ``https://github.com/{owner}/{repo}`` nor a ``https://pypi.org/project/{package}``
    URL), ``bad_version_req`` (a range that does not parse).
    """
    req = semver.parse_requirement(F.col("version_req"))
    all_urls_ok = F.forall(F.col("urls"), lambda u: _url_parts(u)[0].isNotNull())
    reason = (F.when(F.coalesce(F.size("urls"), F.lit(0)) <= 0, F.lit("empty_urls"))
               .when(~all_urls_ok, F.lit("bad_url"))
               .when(F.col("version_req").isNotNull() & ~req["valid"], F.lit("bad_version_req")))
    return registry.withColumn("reason", reason)


def registry_rejects(registry: DataFrame) -> DataFrame:
    """One row per refused driver: name, stage 'registry', reason."""
    return (validate(registry)
            .where(F.col("reason").isNotNull())
            .select("name", F.lit("registry").alias("stage"), "reason"))


def registry_sources(registry: DataFrame) -> DataFrame:
    """One row per URL of every valid driver: name, source_pos, kind, owner, repo, id."""
    valid = validate(registry).where(F.col("reason").isNull())
    exploded = valid.select("name", F.posexplode("urls").alias("source_pos", "url"))
    kind, owner, repo, source_id = _url_parts(F.col("url"))
    return exploded.select(
        "name",
        F.col("source_pos").cast("bigint").alias("source_pos"),
        kind.alias("kind"),
        owner.alias("repo_owner"),
        repo.alias("repo_name"),
        source_id.alias("source_id"),
    )


def driver_settings(registry: DataFrame, validated: bool = True) -> DataFrame:
    """Per valid driver (every driver with ``validated=False``): parsed range, artifact
    filter regex and configured language. A range that does not parse gives no
    requirement.

    One row per driver, so joins against it are lookups; its size is the registry's.
    """
    valid = validate(registry).where(F.col("reason").isNull()) if validated else registry
    req = let(semver.parse_requirement(F.col("version_req")), lambda r: F.when(r["valid"], r))
    return valid.select(
        "name",
        F.when(F.col("version_req").isNotNull(), req).alias("requirement"),
        "artifact_filter",
        filter_regex_col(F.col("artifact_filter")).alias("filter_regex"),
        F.col("language").alias("configured_language"),
    )


class UnknownDriverError(ValueError):
    """A run was restricted to a driver that is not in the registry."""


def select_driver(registry: DataFrame, name: str | None = None) -> DataFrame:
    """Restrict a run to one named driver (exact match); no name keeps every row.

    An unknown name raises :class:`UnknownDriverError` before any job runs on the result.
    """
    if name is None:
        return registry
    chosen = registry.where(F.col("name") == F.lit(name))
    if chosen.isEmpty():
        raise UnknownDriverError(f"driver {name!r} is not in the registry")
    return chosen


# DuckDB form of the registry checks over the raw driver_registry table, used to check
# registry_sources and registry_rejects. A range is valid when every comma-separated
# comparator is an optional operator and a version of up to three parts (numbers or the
# wildcards * x X); a pre-release or build suffix needs three numeric parts, and a
# wildcard may only be followed by wildcards; one for the whole version stands alone.
_REGISTRY_CHECKS_SQL = """
WITH urls AS (
  SELECT r.name, u.pos - 1 AS source_pos, regexp_replace(u.url, '/+$', '') AS url
  FROM driver_registry r, unnest(r.urls) WITH ORDINALITY AS u(url, pos)),
parsed AS (
  SELECT name, source_pos, url,
         CASE WHEN contains(url, 'github.com')
                THEN CASE WHEN regexp_matches(url, '^https://github\\.com/[^/]+/[^/]+$') THEN 'github' END
              WHEN contains(url, 'pypi.org')
                THEN CASE WHEN regexp_matches(url, '^https://pypi\\.org/project/[^/]+(/.*)?$') THEN 'pypi' END
         END AS kind
  FROM urls),
comparators AS (
  SELECT name, trim(c, ' \t\n\r') AS c, contains(version_req, ',') AS several
  FROM driver_registry, unnest(string_split(version_req, ',')) AS t(c)
  WHERE version_req IS NOT NULL),
comparator_parts AS (
  SELECT name, c, c IN ('*', 'x', 'X') AND NOT several AS anything,
         regexp_extract(c, '^(=|>=|<=|>|<|~|\\^)?\\s*(\\*|[xX]|0|[1-9][0-9]*)(?:\\.(\\*|[xX]|0|[1-9][0-9]*))?(?:\\.(\\*|[xX]|0|[1-9][0-9]*))?(?:-((?:0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*)(?:\\.(?:0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*))*))?(?:\\+([0-9A-Za-z-]+(?:\\.[0-9A-Za-z-]+)*))?$',
                        ['op', 'major', 'minor', 'patch', 'pre', 'build']) AS p,
         regexp_matches(c, '^(=|>=|<=|>|<|~|\\^)?\\s*(\\*|[xX]|0|[1-9][0-9]*)(?:\\.(\\*|[xX]|0|[1-9][0-9]*))?(?:\\.(\\*|[xX]|0|[1-9][0-9]*))?(?:-((?:0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*)(?:\\.(?:0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*))*))?(?:\\+([0-9A-Za-z-]+(?:\\.[0-9A-Za-z-]+)*))?$') AS shaped
  FROM comparators),
comparator_ok AS (
  SELECT name,
         shaped
         AND (p.major NOT IN ('*', 'x', 'X') OR anything)
         AND NOT (p.minor IN ('*', 'x', 'X') AND p.patch <> '' AND p.patch NOT IN ('*', 'x', 'X'))
         AND ((p.pre = '' AND p.build = '')
              OR (p.major NOT IN ('', '*', 'x', 'X') AND p.minor NOT IN ('', '*', 'x', 'X')
                  AND p.patch NOT IN ('', '*', 'x', 'X'))) AS ok
  FROM comparator_parts),
checks AS (
  SELECT r.name,
         coalesce(len(r.urls), 0) = 0 AS empty_urls,
         EXISTS (SELECT 1 FROM parsed p WHERE p.name = r.name AND p.kind IS NULL) AS bad_url,
         EXISTS (SELECT 1 FROM comparator_ok c WHERE c.name = r.name AND NOT c.ok) AS bad_range
  FROM driver_registry r)
"""

# DuckDB form of registry_rejects.
REGISTRY_REJECTS_SQL = _REGISTRY_CHECKS_SQL + """
SELECT name, 'registry' AS stage,
       CASE WHEN empty_urls THEN 'empty_urls' WHEN bad_url THEN 'bad_url' ELSE 'bad_version_req' END AS reason
FROM checks WHERE empty_urls OR bad_url OR bad_range
"""

# DuckDB form of registry_sources.
REGISTRY_SOURCES_SQL = _REGISTRY_CHECKS_SQL + """
SELECT p.name, CAST(p.source_pos AS BIGINT) AS source_pos, p.kind,
       CASE WHEN p.kind = 'github' THEN regexp_extract(p.url, '^https://github\\.com/([^/]+)/([^/]+)$', 1)
            ELSE 'pypi' END AS repo_owner,
       CASE WHEN p.kind = 'github' THEN regexp_extract(p.url, '^https://github\\.com/([^/]+)/([^/]+)$', 2)
            ELSE regexp_extract(p.url, '^https://pypi\\.org/project/([^/]+)', 1) END AS repo_name,
       CASE WHEN p.kind = 'github'
            THEN 'github_' || regexp_extract(p.url, '^https://github\\.com/([^/]+)/([^/]+)$', 1) || '_'
                 || regexp_extract(p.url, '^https://github\\.com/([^/]+)/([^/]+)$', 2)
            ELSE 'pypi_' || regexp_extract(p.url, '^https://pypi\\.org/project/([^/]+)', 1) END AS source_id
FROM parsed p JOIN checks c ON p.name = c.name
WHERE NOT (c.empty_urls OR c.bad_url OR c.bad_range)
"""
