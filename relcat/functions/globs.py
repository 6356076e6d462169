"""Artifact-name filters of the registry, turned into Java regular expressions.

Rules: no pattern keeps everything. A pattern with ``*`` or ``?`` is a whole-name glob
(``*`` any run, ``?`` one character, ``[...]`` a class, ``[!...]`` a negated class; ``**``
must stand alone). When it does not compile as a glob, ``*x*`` means contains, ``*x``
suffix and ``x*`` prefix. Anything else is exact equality, so ``[ab].zip`` is literal.

The conversion is a small per-row helper applied to the registry (one row per driver);
the matching itself runs as a native ``rlike`` against each asset name.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _compile_glob(pattern: str) -> str | None:
    """Regex for a glob, or None when the glob is malformed."""
    out = []
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "*":
            j = i
            while j < n and pattern[j] == "*":
                j += 1
            run = j - i
            if run > 2:
                return None
            if run == 2:
                before_ok = i == 0 or pattern[i - 1] == "/"
                after_ok = j == n or pattern[j] == "/"
                if not (before_ok and after_ok):
                    return None
            out.append(".*")
            i = j
        elif ch == "?":
            out.append(".")
            i += 1
        elif ch == "[":
            j = i + 1
            negate = j < n and pattern[j] == "!"
            if negate:
                j += 1
            members = []
            if j < n and pattern[j] == "]":
                members.append("]")
                j += 1
            while j < n and pattern[j] != "]":
                members.append(pattern[j])
                j += 1
            if j >= n or not members:
                return None
            body = []
            k = 0
            while k < len(members):
                if k + 2 < len(members) and members[k + 1] == "-":
                    if members[k] <= members[k + 2]:  # a reversed range holds no character
                        body.append(re.escape(members[k]) + "-" + re.escape(members[k + 2]))
                    k += 3
                else:
                    body.append(re.escape(members[k]))
                    k += 1
            if body:
                out.append("[" + ("^" if negate else "") + "".join(body) + "]")
            else:
                out.append("." if negate else "(?!)")
            i = j + 1
        else:
            out.append(re.escape(ch))
            i += 1
    return "^" + "".join(out) + "$"


def filter_regex(pattern: str | None) -> str | None:
    """Anchored Java regex equivalent to an artifact filter; None keeps everything."""
    if pattern is None:
        return None
    if "*" in pattern or "?" in pattern:
        compiled = _compile_glob(pattern)
        if compiled is not None:
            return compiled
    if pattern.startswith("*") and pattern.endswith("*") and len(pattern) >= 2:
        return "^.*" + re.escape(pattern[1:-1]) + ".*$"
    if pattern.startswith("*"):
        return "^.*" + re.escape(pattern[1:]) + "$"
    if pattern.endswith("*"):
        return "^" + re.escape(pattern[:-1]) + ".*$"
    return "^" + re.escape(pattern) + "$"


def _filter_regex_batch(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda p: None if p is None or pd.isna(p) else filter_regex(p))


def filter_regex_col(pattern: Column) -> Column:
    """Column of regexes for a column of artifact filters (registry-sized input)."""
    return pandas_udf(_filter_regex_batch, "string")(pattern)


def matches(name: Column, regex: Column) -> Column:
    """Whether ``name`` matches; a NULL regex (no filter) keeps everything."""
    return F.when(regex.isNull(), F.lit(True)).otherwise(
        F.coalesce(F.regexp_like(name, F.concat(F.lit("(?s)"), regex)), F.lit(False)))
