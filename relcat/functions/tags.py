"""Release tags: the cross-source release key, its version, pre-release flags and the
lenient version order used for display.

All functions return Spark column expressions; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A part is version-like when it starts with a digit, contains a dot and its first three
# tokens (split on '.' or '-') are all digits; empty tokens pass.
VERSION_LIKE = r"^[0-9]+(?:[.\-][0-9]*(?:[.\-][0-9]*(?:[.\-].*)?)?)?$"

# Strict semantic version (MAJOR.MINOR.PATCH, optional pre-release and build).
_NUM = r"(?:0|[1-9][0-9]*)"
_PRE_ID = r"(?:0|[1-9][0-9]*|[0-9]*[A-Za-z\-][0-9A-Za-z\-]*)"
_BUILD_ID = r"[0-9A-Za-z\-]+"
SEMVER = (rf"^({_NUM})\.({_NUM})\.({_NUM})"
          rf"(?:-({_PRE_ID}(?:\.{_PRE_ID})*))?"
          rf"(?:\+({_BUILD_ID}(?:\.{_BUILD_ID})*))?$")
SEMVER_PRERELEASE = (rf"^{_NUM}\.{_NUM}\.{_NUM}-{_PRE_ID}(?:\.{_PRE_ID})*"
                     rf"(?:\+{_BUILD_ID}(?:\.{_BUILD_ID})*)?$")


def strip_ws(c: Column) -> Column:
    """Trim all leading and trailing white space (not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_version_like(c: Column) -> Column:
    return c.rlike(VERSION_LIKE) & c.contains(".")


def parse_version(c: Column) -> Column:
    """Version of a single key: drop one leading v/V when the rest is version-like."""
    rest = F.substring(c, 2, 1 << 30)
    return (F.when(c.rlike("^[vV]") & is_version_like(rest), rest)
             .when(is_version_like(c), c))


def release_key(tag: Column) -> Column:
    """The release key that matches one release across sources.

    The tag is trimmed and split on '/'; scanning parts from the right, the first part
    naming a version gives the key (without its leading 'v'). Without one, the key is the
    trimmed tag with '/' replaced by '_'.
    """
    trimmed = strip_ws(tag)
    parts = F.transform(F.split(trimmed, "/"), lambda p: strip_ws(p))
    versions = F.filter(
        F.transform(parts, lambda p: parse_version(p)),
        lambda v: v.isNotNull(),
    )
    found = F.try_element_at(versions, F.lit(-1))
    return F.coalesce(found, F.replace(trimmed, F.lit("/"), F.lit("_")))


def normalize_tag(tag: Column) -> tuple[Column, Column]:
    """(release_tag, version) for a raw tag; the version is parsed from the key."""
    key = release_key(tag)
    return key, parse_version(key)


def is_prerelease(version: Column) -> Column:
    """True only for strict semver with a pre-release part; NULL gives false."""
    return F.coalesce(version.rlike(SEMVER_PRERELEASE), F.lit(False))


def version_order_key(version: Column) -> Column:
    """Sort key for the lenient numeric version order used when browsing releases.

    NULL and empty sort first. The text is trimmed, a leading v/V dropped and split at the
    first '-'. Dot parts compare by their leading integer (missing or non-numeric is 0);
    trailing zero parts are ignored so 1.0 equals 1.0.0. A pre-release sorts before its
    release and pre-releases compare as byte-wise text.
    """
    t = strip_ws(version)
    t = F.when(t.rlike("^[vV]"), F.substring(t, 2, 1 << 30)).otherwise(t)
    dash = F.instr(t, "-")
    main = F.when(dash > 0, F.substring(t, F.lit(1), dash - 1)).otherwise(t)
    pre = F.when(dash > 0, F.substring(t, dash + 1, 1 << 30))
    nums = F.transform(
        F.split(main, r"\."),
        lambda p: F.coalesce(
            F.regexp_extract(p, r"^([0-9]+)", 1).try_cast("decimal(38,0)"),
            F.lit(0).cast("decimal(38,0)")),
    )
    # drop trailing zero parts: keep the prefix up to the last non-zero number
    last_nonzero = F.aggregate(
        F.sequence(F.lit(1), F.size(nums)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(nums, i) != 0, i).otherwise(acc),
    )
    trimmed_nums = F.when(last_nonzero > 0, F.slice(nums, 1, last_nonzero)).otherwise(
        F.array().cast("array<decimal(38,0)>"))
    empty = version.isNull() | (t == "")
    return F.struct(
        F.when(empty, 0).otherwise(1).alias("present"),
        F.when(empty, F.array().cast("array<decimal(38,0)>")).otherwise(trimmed_nums).alias("nums"),
        F.when(pre.isNull(), 1).otherwise(0).alias("is_release"),
        F.coalesce(pre, F.lit("")).alias("pre"),
    )


# DuckDB form of the release key and version of one text (used in the forms below): one
# leading v/V dropped when the rest is version-like; version-like means a digit first, a
# dot somewhere and the first three '.'/'-' tokens made of digits only.
def version_sql(text: str) -> str:
    def like(s: str) -> str:
        return (f"(regexp_matches({s}, '^[0-9]') AND contains({s}, '.') AND "
                f"len(list_filter(regexp_split_to_array({s}, '[.-]')[1:3], "
                f"lambda k: NOT regexp_matches(k, '^[0-9]*$'))) = 0)")
    rest = f"substr({text}, 2)"
    return (f"CASE WHEN regexp_matches({text}, '^[vV]') AND {like(rest)} THEN {rest} "
            f"WHEN {like(text)} THEN {text} END")


def _normalize_tags_sql() -> str:
    from relcat.sources.listings import UNION_SOURCES_SQL

    return f"""
WITH assets AS ({UNION_SOURCES_SQL}),
raw AS (SELECT DISTINCT tag_name, regexp_replace(tag_name, '^\\s+|\\s+$', '', 'g') AS t FROM assets),
parts AS (
  SELECT tag_name, t,
         list_filter(list_transform(string_split(t, '/'),
                                    lambda p: {version_sql("regexp_replace(p, '^\\s+|\\s+$', '', 'g')")}),
                     lambda v: v IS NOT NULL) AS found
  FROM raw),
keys AS (SELECT tag_name, coalesce(found[-1], replace(t, '/', '_')) AS release_tag FROM parts)
SELECT tag_name, release_tag, {version_sql("release_tag")} AS version FROM keys
"""


# DuckDB form of normalize_tags, per distinct listed tag.
NORMALIZE_TAGS_SQL = _normalize_tags_sql()
