"""Semantic-version ranges as column expressions.

A range such as ``>=1.0.0, <3.0.0`` is parsed once per driver into a list of primitive
bounds (``op`` in ``= > >= < <=`` against a full MAJOR.MINOR.PATCH[-PRE]). Matching a
version is then a ``forall`` over those bounds. The grammar is the usual one for
semantic-version requirements: a comma means AND; the operators are ``= > >= < <= ~ ^``
and ``*``/``x`` wildcards; a wildcard for the whole version stands alone; a bare version means ``^``. A version with a pre-release part
matches only if some comparator names a pre-release on the same MAJOR.MINOR.PATCH.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relcat.functions.expr import let
from relcat.functions.tags import SEMVER

_NUM = r"(?:\*|[xX]|0|[1-9][0-9]*)"
_BUILD = r"[0-9A-Za-z\-]+(?:\.[0-9A-Za-z\-]+)*"
_IDENTIFIER = r"(?:0|[1-9][0-9]*|[0-9]*[A-Za-z\-][0-9A-Za-z\-]*)"  # numbers have no leading zero
_PRE = rf"{_IDENTIFIER}(?:\.{_IDENTIFIER})*"
COMPARATOR = (rf"^(=|>=|<=|>|<|~|\^)?\s*({_NUM})(?:\.({_NUM}))?(?:\.({_NUM}))?"
              rf"(?:-({_PRE}))?(?:\+({_BUILD}))?$")
WILDCARDS = ("*", "x", "X")

BOUND_TYPE = "struct<op:string,major:bigint,minor:bigint,patch:bigint,pre:string>"


def _col(x):
    return x if isinstance(x, Column) else F.lit(x)


def _bound(op, major, minor, patch, pre=None):
    return F.struct(
        F.lit(op).alias("op"),
        _col(major).cast("bigint").alias("major"),
        _col(minor).cast("bigint").alias("minor"),
        _col(patch).cast("bigint").alias("patch"),
        (pre if pre is not None else F.lit("")).alias("pre"),
    )


def _arr(*bounds):
    if not bounds:
        return F.array().cast(f"array<{BOUND_TYPE}>")
    return F.array(*bounds)


def _num(text: Column) -> Column:
    return F.when(~text.isin("", "*", "x", "X"), text.try_cast("bigint"))


def _comparator_parts(c: Column) -> Column:
    """op, major, minor, patch (NULL when absent or a wildcard) and pre of a comparator."""
    op_text = F.regexp_extract(c, COMPARATOR, 1)
    ms, mis, ps = (F.regexp_extract(c, COMPARATOR, i) for i in (2, 3, 4))
    wildcard = ms.isin("*", "x", "X") | mis.isin("*", "x", "X") | ps.isin("*", "x", "X")
    op = (F.when(op_text != "", op_text)
           .when(wildcard, F.lit("="))
           .otherwise(F.lit("^")))
    return F.struct(op.alias("op"), _num(ms).alias("major"), _num(mis).alias("minor"),
                    _num(ps).alias("patch"), F.regexp_extract(c, COMPARATOR, 5).alias("pre"))


def _comparator_bounds(c: Column) -> Column:
    """Primitive bounds of one comparator string (already trimmed and validated)."""
    return let(_comparator_parts(c), _bounds_of)


def _bounds_of(s: Column) -> Column:
    op, M, m, p, pre = s["op"], s["major"], s["minor"], s["patch"], s["pre"]
    has_p, has_m, has_M = p.isNotNull(), m.isNotNull(), M.isNotNull()

    def by_precision(full, minor_only, major_only):
        return (F.when(has_p, full).when(has_m, minor_only).when(has_M, major_only)
                .otherwise(_arr()))

    eq = by_precision(_arr(_bound("=", M, m, p, pre)),
                      _arr(_bound(">=", M, m, 0), _bound("<", M, m + 1, 0)),
                      _arr(_bound(">=", M, 0, 0), _bound("<", M + 1, 0, 0)))
    gt = by_precision(_arr(_bound(">", M, m, p, pre)),
                      _arr(_bound(">=", M, m + 1, 0)),
                      _arr(_bound(">=", M + 1, 0, 0)))
    ge = by_precision(_arr(_bound(">=", M, m, p, pre)),
                      _arr(_bound(">=", M, m, 0)),
                      _arr(_bound(">=", M, 0, 0)))
    lt = by_precision(_arr(_bound("<", M, m, p, pre)),
                      _arr(_bound("<", M, m, 0)),
                      _arr(_bound("<", M, 0, 0)))
    le = by_precision(_arr(_bound("<=", M, m, p, pre)),
                      _arr(_bound("<", M, m + 1, 0)),
                      _arr(_bound("<", M + 1, 0, 0)))
    tilde = by_precision(_arr(_bound(">=", M, m, p, pre), _bound("<", M, m + 1, 0)),
                         _arr(_bound(">=", M, m, 0), _bound("<", M, m + 1, 0)),
                         _arr(_bound(">=", M, 0, 0), _bound("<", M + 1, 0, 0)))
    caret_full = (F.when(M > 0, _arr(_bound(">=", M, m, p, pre), _bound("<", M + 1, 0, 0)))
                   .when(m > 0, _arr(_bound(">=", M, m, p, pre), _bound("<", M, m + 1, 0)))
                   .otherwise(_arr(_bound(">=", M, m, p, pre), _bound("<", M, m, p + 1))))
    caret_minor = (F.when(M > 0, _arr(_bound(">=", M, m, 0), _bound("<", M + 1, 0, 0)))
                    .otherwise(_arr(_bound(">=", M, m, 0), _bound("<", M, m + 1, 0))))
    caret = by_precision(caret_full, caret_minor,
                         _arr(_bound(">=", M, 0, 0), _bound("<", M + 1, 0, 0)))
    return (F.when(op == "=", eq).when(op == ">", gt).when(op == ">=", ge)
             .when(op == "<", lt).when(op == "<=", le).when(op == "~", tilde)
             .otherwise(caret))


def _comparator_valid(c: Column) -> Column:
    ms, mis, ps = (F.regexp_extract(c, COMPARATOR, i) for i in (2, 3, 4))
    pre, build = F.regexp_extract(c, COMPARATOR, 5), F.regexp_extract(c, COMPARATOR, 6)
    def wild(t):
        return t.isin("*", "x", "X")
    ok = c.rlike(COMPARATOR) & (~wild(ms) | c.isin(*WILDCARDS))
    ok = ok & ~(wild(mis) & (ps != "") & ~wild(ps))
    full_numeric = (ms != "") & (mis != "") & (ps != "") & ~wild(ms) & ~wild(mis) & ~wild(ps)
    ok = ok & (((pre == "") & (build == "")) | full_numeric)
    return ok


def parse_requirement(req: Column) -> Column:
    """struct(valid, bounds, pre_triples) for a range string; NULL range gives NULL."""
    comps = F.transform(F.split(req, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    alone = (F.size(comps) == 1) | ~F.exists(comps, lambda x: x.isin(*WILDCARDS))
    valid = F.forall(comps, lambda x: _comparator_valid(x)) & alone
    bounds = F.flatten(F.transform(comps, lambda x: _comparator_bounds(x)))
    pre_triples = F.transform(
        F.filter(comps, lambda x: (F.regexp_extract(x, COMPARATOR, 5) != "")),
        lambda x: F.struct(
            F.regexp_extract(x, COMPARATOR, 2).try_cast("bigint").alias("major"),
            F.regexp_extract(x, COMPARATOR, 3).try_cast("bigint").alias("minor"),
            F.regexp_extract(x, COMPARATOR, 4).try_cast("bigint").alias("patch")),
    )
    return F.when(req.isNotNull(), F.struct(
        valid.alias("valid"),
        F.when(valid, bounds).alias("bounds"),
        F.when(valid, pre_triples).alias("pre_triples"),
    ))


def parse_semver(version: Column) -> Column:
    """struct(major, minor, patch, pre) for strict semver text, else NULL."""
    M = F.regexp_extract(version, SEMVER, 1).try_cast("bigint")
    m = F.regexp_extract(version, SEMVER, 2).try_cast("bigint")
    p = F.regexp_extract(version, SEMVER, 3).try_cast("bigint")
    pre = F.regexp_extract(version, SEMVER, 4)
    ok = version.rlike(SEMVER) & M.isNotNull() & m.isNotNull() & p.isNotNull()
    return F.when(ok, F.struct(M.alias("major"), m.alias("minor"), p.alias("patch"),
                               pre.alias("pre")))


def _sign(c: Column) -> Column:
    return F.when(c > 0, 1).when(c < 0, -1).otherwise(0)


def _text_cmp(a: Column, b: Column) -> Column:
    return F.when(a < b, -1).when(a > b, 1).otherwise(0)


def _identifier_cmp(a: Column, b: Column) -> Column:
    a_num, b_num = a.rlike("^[0-9]+$"), b.rlike("^[0-9]+$")
    both = F.when(F.length(a) != F.length(b), _sign(F.length(a) - F.length(b))).otherwise(_text_cmp(a, b))
    return (F.when(a_num & b_num, both).when(a_num, -1).when(b_num, 1)
             .otherwise(_text_cmp(a, b)))


def prerelease_cmp(a: Column, b: Column) -> Column:
    """Precedence of two non-empty pre-release strings: -1, 0 or 1."""
    xa, xb = F.split(a, r"\."), F.split(b, r"\.")
    n = F.least(F.size(xa), F.size(xb))
    pairwise = F.aggregate(
        F.sequence(F.lit(1), n), F.lit(0),
        lambda acc, i: F.when(acc != 0, acc).otherwise(
            _identifier_cmp(F.element_at(xa, i), F.element_at(xb, i))),
    )
    return F.when(pairwise != 0, pairwise).otherwise(_sign(F.size(xa) - F.size(xb)))


def version_cmp(v: Column, b: Column) -> Column:
    """Compare a parsed version with a bound (both with major/minor/patch/pre)."""
    triple = (F.when(v["major"] != b["major"], _sign(v["major"] - b["major"]))
               .when(v["minor"] != b["minor"], _sign(v["minor"] - b["minor"]))
               .when(v["patch"] != b["patch"], _sign(v["patch"] - b["patch"]))
               .otherwise(0))
    pre = (F.when(v["pre"] == b["pre"], 0)
            .when(v["pre"] == "", 1)
            .when(b["pre"] == "", -1)
            .otherwise(prerelease_cmp(v["pre"], b["pre"])))
    return F.when(triple != 0, triple).otherwise(pre)


def satisfies(version: Column, requirement: Column) -> Column:
    """Whether a parsed version satisfies a parsed requirement (both non-NULL)."""
    def holds(b):
        return let(version_cmp(version, b), lambda c: (
            F.when(b["op"] == "=", c == 0).when(b["op"] == ">", c > 0)
             .when(b["op"] == ">=", c >= 0).when(b["op"] == "<", c < 0)
             .otherwise(c <= 0)))
    all_bounds = F.forall(requirement["bounds"], holds)
    pre_ok = (version["pre"] == "") | F.exists(
        requirement["pre_triples"],
        lambda t: (t["major"] == version["major"]) & (t["minor"] == version["minor"])
        & (t["patch"] == version["patch"]))
    return all_bounds & pre_ok


def keep_version(version_text: Column, requirement: Column) -> Column:
    """Range filter: drop only strict-semver versions that fail the range.

    A NULL range, a NULL version or one that is not strict semver (``nightly``, ``0.7``)
    is kept.
    """
    return let(parse_semver(version_text), lambda parsed: F.when(
        requirement.isNull() | parsed.isNull(), True).otherwise(
        F.coalesce(satisfies(parsed, requirement), F.lit(True))))


_FILTER_VERSIONS_COLUMNS = ("name, source_id, tag_name, release_tag, version, published_at, "
                            "artifact_name, size")


def range_verdicts_ctes() -> str:
    """DuckDB CTEs that decide, for each (name, version) of a relation named ``keyed``,
    whether the version passes the driver's range (``verdicts``: name, version, kept).
    Versions that are not strict semver and drivers without a valid range get no row."""
    num = "(0|[1-9][0-9]*)"
    ident = "(?:0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*)"
    semver = (f"^{num}\\.{num}\\.{num}(?:-({ident}(?:\\.{ident})*))?"
              "(?:\\+[0-9A-Za-z-]+(?:\\.[0-9A-Za-z-]+)*)?$")
    part = "(\\*|[xX]|0|[1-9][0-9]*)"
    comparator = (f"^(=|>=|<=|>|<|~|\\^)?\\s*{part}(?:\\.{part})?(?:\\.{part})?"
                  f"(?:-({ident}(?:\\.{ident})*))?(?:\\+([0-9A-Za-z-]+(?:\\.[0-9A-Za-z-]+)*))?$")

    def pre_key(pre: str) -> str:
        # precedence key of a pre-release: the empty one sorts after all others
        return (f"CASE WHEN {pre} = '' THEN {{'e': 1, 'ids': []}} ELSE {{'e': 0, 'ids': "
                f"list_transform(string_split({pre}, '.'), lambda x: CASE WHEN regexp_matches(x, '^[0-9]+$') "
                f"THEN {{'a': 0, 'n': TRY_CAST(x AS HUGEINT), 't': ''}} ELSE {{'a': 1, 'n': CAST(0 AS HUGEINT), 't': x}} END)}} END")

    wild = "IN ('*', 'x', 'X')"
    return f"""
comps AS (
  SELECT r.name, trim(c, ' \t\n\r') AS c, contains(r.version_req, ',') AS several
  FROM driver_registry r, unnest(string_split(r.version_req, ',')) AS s(c)
  WHERE r.version_req IS NOT NULL),
parts AS (
  SELECT name, regexp_matches(c, '{comparator}') AS shaped,
         regexp_extract(c, '{comparator}', ['op', 'ms', 'mis', 'ps', 'pre', 'build']) AS p,
         c {wild} AND NOT several AS anything
  FROM comps),
checked AS (
  SELECT name, p, shaped
         AND (p.ms NOT {wild} OR anything)
         AND NOT (p.mis {wild} AND p.ps <> '' AND p.ps NOT {wild})
         AND ((p.pre = '' AND p.build = '')
              OR (p.ms NOT IN ('', '*', 'x', 'X') AND p.mis NOT IN ('', '*', 'x', 'X')
                  AND p.ps NOT IN ('', '*', 'x', 'X'))) AS ok
  FROM parts),
valid_ranges AS (SELECT name FROM checked GROUP BY name HAVING bool_and(ok)),
bounds AS (
  SELECT name,
         CASE WHEN p.op <> '' THEN p.op
              WHEN p.ms {wild} OR p.mis {wild} OR p.ps {wild} THEN '='
              ELSE '^' END AS op,
         CASE WHEN p.ms NOT IN ('', '*', 'x', 'X') THEN TRY_CAST(p.ms AS BIGINT) END AS c_major,
         CASE WHEN p.mis NOT IN ('', '*', 'x', 'X') THEN TRY_CAST(p.mis AS BIGINT) END AS c_minor,
         CASE WHEN p.ps NOT IN ('', '*', 'x', 'X') THEN TRY_CAST(p.ps AS BIGINT) END AS c_patch,
         p.pre AS cpre, {pre_key('p.pre')} AS ckey
  FROM checked WHERE name IN (SELECT name FROM valid_ranges)),
versions AS (
  SELECT DISTINCT name, version, regexp_extract(version, '{semver}', ['major', 'minor', 'patch', 'pre']) AS v
  FROM keyed WHERE regexp_matches(version, '{semver}')),
parsed AS (
  SELECT name, version, TRY_CAST(v.major AS BIGINT) AS v_major, TRY_CAST(v.minor AS BIGINT) AS v_minor, TRY_CAST(v.patch AS BIGINT) AS v_patch,
         v.pre AS vpre, {pre_key('v.pre')} AS vkey
  FROM versions),
evaluated AS (
  SELECT parsed.name, version, vpre,
    CASE
      WHEN c_major IS NULL THEN true
      WHEN op IN ('=', '>=', '<=') AND v_major = c_major AND (c_minor IS NULL OR v_minor = c_minor) AND (c_patch IS NULL OR v_patch = c_patch)
           AND vpre = cpre THEN true
      WHEN op IN ('>', '>=') THEN
        CASE WHEN v_major <> c_major THEN v_major > c_major WHEN c_minor IS NULL THEN false WHEN v_minor <> c_minor THEN v_minor > c_minor
             WHEN c_patch IS NULL THEN false WHEN v_patch <> c_patch THEN v_patch > c_patch ELSE vkey > ckey END
      WHEN op IN ('<', '<=') THEN
        CASE WHEN v_major <> c_major THEN v_major < c_major WHEN c_minor IS NULL THEN false WHEN v_minor <> c_minor THEN v_minor < c_minor
             WHEN c_patch IS NULL THEN false WHEN v_patch <> c_patch THEN v_patch < c_patch ELSE vkey < ckey END
      WHEN op = '=' THEN false
      WHEN op = '~' THEN
        CASE WHEN v_major <> c_major THEN false WHEN c_minor IS NOT NULL AND v_minor <> c_minor THEN false
             WHEN c_patch IS NOT NULL AND v_patch <> c_patch THEN v_patch > c_patch ELSE vkey >= ckey END
      ELSE
        CASE WHEN v_major <> c_major THEN false WHEN c_minor IS NULL THEN true
             WHEN c_patch IS NULL THEN (CASE WHEN c_major > 0 THEN v_minor >= c_minor ELSE v_minor = c_minor END)
             WHEN c_major > 0 THEN (CASE WHEN v_minor <> c_minor THEN v_minor > c_minor WHEN v_patch <> c_patch THEN v_patch > c_patch ELSE vkey >= ckey END)
             WHEN c_minor > 0 THEN (CASE WHEN v_minor <> c_minor THEN false WHEN v_patch <> c_patch THEN v_patch > c_patch ELSE vkey >= ckey END)
             ELSE (CASE WHEN v_minor <> c_minor OR v_patch <> c_patch THEN false ELSE vkey >= ckey END) END
    END AS ok,
    cpre <> '' AND c_major = v_major AND c_minor = v_minor AND c_patch = v_patch AS pre_compatible
  FROM parsed JOIN bounds ON parsed.name = bounds.name),
verdicts AS (
  SELECT name, version, bool_and(ok) AND (min(vpre) = '' OR bool_or(pre_compatible)) AS kept
  FROM evaluated GROUP BY name, version)
"""


def filter_versions_sql(columns: str = _FILTER_VERSIONS_COLUMNS) -> str:
    """DuckDB form of the version-range filter over the listed assets, returning
    ``columns`` of the kept asset rows."""
    from relcat.functions.tags import NORMALIZE_TAGS_SQL
    from relcat.sources.listings import UNION_SOURCES_SQL

    return f"""
WITH assets AS ({UNION_SOURCES_SQL}),
tags AS ({NORMALIZE_TAGS_SQL}),
keyed AS (
  SELECT a.*, t.release_tag, t.version
  FROM assets a LEFT JOIN tags t ON a.tag_name IS NOT DISTINCT FROM t.tag_name),
{range_verdicts_ctes().strip()}
SELECT {", ".join("k." + c.strip() for c in columns.split(","))}
FROM keyed k LEFT JOIN verdicts v ON k.name = v.name AND k.version = v.version
WHERE coalesce(v.kept, true)
"""


# DuckDB form of filter_versions: listed assets whose version passes the driver's range.
FILTER_VERSIONS_SQL = filter_versions_sql()
