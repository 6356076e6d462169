"""The version-range filter against a small Python model of the range rules, over every
pair of a list of ranges and versions (partial versions, carets and tildes near zero,
wildcards, pre-releases, comma-separated bounds, versions that are not strict semver)."""

from __future__ import annotations

import re

from relcat.operators import releases
from relcat.sources import registry

WILD = {"*", "x", "X"}
SEMVER = re.compile(r"^(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)"
                    r"(?:-((?:0|[1-9]\d*|\d*[A-Za-z-][0-9A-Za-z-]*)(?:\.(?:0|[1-9]\d*|\d*[A-Za-z-][0-9A-Za-z-]*))*))?"
                    r"(?:\+[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*)?$")
COMPARATOR = re.compile(r"^(=|>=|<=|>|<|~|\^)?\s*(\*|x|X|\d+)(?:\.(\*|x|X|\d+))?(?:\.(\*|x|X|\d+))?"
                        r"(?:-([0-9A-Za-z.-]+))?$")


def pre_key(pre: str):
    """Sort key of a pre-release; the empty one sorts after every other."""
    if not pre:
        return (1,)
    parts = [(0, int(p), "") if p.isdigit() else (1, 0, p) for p in pre.split(".")]
    return (0, parts)


def parse_comparator(text: str):
    m = COMPARATOR.match(text.strip())
    op, major, minor, patch, pre = m.groups()
    nums = [None if v is None or v in WILD else int(v) for v in (major, minor, patch)]
    if op is None:
        op = "=" if any(v in WILD for v in (major, minor, patch) if v) else "^"
    return op, nums[0], nums[1], nums[2], pre or ""


def exact(c, v):
    _, M, m, p, pre = c
    return (M is None or v[0] == M) and (m is None or v[1] == m) and (p is None or v[2] == p) and v[3] == pre


def greater(c, v):
    _, M, m, p, pre = c
    if v[0] != M:
        return v[0] > M
    if m is None:
        return False
    if v[1] != m:
        return v[1] > m
    if p is None:
        return False
    if v[2] != p:
        return v[2] > p
    return pre_key(v[3]) > pre_key(pre)


def less(c, v):
    _, M, m, p, pre = c
    if v[0] != M:
        return v[0] < M
    if m is None:
        return False
    if v[1] != m:
        return v[1] < m
    if p is None:
        return False
    if v[2] != p:
        return v[2] < p
    return pre_key(v[3]) < pre_key(pre)


def tilde(c, v):
    _, M, m, p, pre = c
    if v[0] != M or (m is not None and v[1] != m):
        return False
    if p is not None and v[2] != p:
        return v[2] > p
    return pre_key(v[3]) >= pre_key(pre)


def caret(c, v):
    _, M, m, p, pre = c
    if v[0] != M:
        return False
    if m is None:
        return True
    if p is None:
        return v[1] >= m if M > 0 else v[1] == m
    if M > 0:
        if v[1] != m:
            return v[1] > m
        if v[2] != p:
            return v[2] > p
    elif m > 0:
        if v[1] != m:
            return False
        if v[2] != p:
            return v[2] > p
    elif v[1] != m or v[2] != p:
        return False
    return pre_key(v[3]) >= pre_key(pre)


def matches(c, v):
    op = c[0]
    if c[1] is None:
        return True
    return {"=": exact, ">": greater, "<": less, "~": tilde, "^": caret,
            ">=": lambda c, v: exact(c, v) or greater(c, v),
            "<=": lambda c, v: exact(c, v) or less(c, v)}[op](c, v)


def keep(version, req):
    parsed = SEMVER.match(version) if version is not None else None
    if req is None or parsed is None:
        return True
    v = (int(parsed.group(1)), int(parsed.group(2)), int(parsed.group(3)), parsed.group(4) or "")
    comps = [parse_comparator(t) for t in req.split(",")]
    if not all(matches(c, v) for c in comps):
        return False
    if not v[3]:
        return True
    return any(c[4] and (c[1], c[2], c[3]) == v[:3] for c in comps)


RANGES = [">=0.8.0", "~1.2", "^0.9", ">=1.0.0, <3.0.0", "=1.2", ">1", "<=1.2", "~1.2.3", "^0.0.3",
          "^0", "1.*", "*", ">=1.0.0-rc.1", "^1.2.3", "<2.0.0-alpha", "1.2.x", ">=1.2.3-beta.2, <1.3.0", None]
VERSIONS = ["0.7.9", "0.8.0", "0.9.5", "0.10.0", "1.0.0", "1.0.0-rc.1", "1.0.0-rc.2", "1.0.0-rc.10",
            "1.2.0", "1.2.3", "1.2.3-beta.11", "1.2.3-beta.2", "1.2.4", "1.3.0", "2.0.0", "2.0.0-alpha",
            "0.0.3", "0.0.4", "3.0.0", "nightly", "0.7", "1.2.3+build.5", None]


def test_ranges_match_model(spark):
    reg = spark.createDataFrame(
        [(f"d{i}", ["https://github.com/o/r"], r, None, None) for i, r in enumerate(RANGES)],
        "name string, urls array<string>, version_req string, artifact_filter string, language string")
    settings = registry.driver_settings(reg, validated=False)
    assets = spark.createDataFrame(
        [(f"d{i}", v, j) for i in range(len(RANGES)) for j, v in enumerate(VERSIONS)],
        "name string, version string, idx long")
    kept = {(r.name, r.idx) for r in releases.filter_versions(assets, settings).collect()}
    for i, req in enumerate(RANGES):
        for j, version in enumerate(VERSIONS):
            assert ((f"d{i}", j) in kept) == keep(version, req), (req, version)
