"""Implementation language: string votes per library, resolution against the registry,
the per-driver primary language, repository languages and the label audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat.functions import language as lang

_VOTE_COLUMNS = {"rust": "rust_votes", "c++": "cpp_votes", "c": "c_votes", "go": "go_votes"}


def string_votes(strings: DataFrame) -> DataFrame:
    """Vote counts per library; partial aggregation happens before the shuffle."""
    v = lang.votes(F.col("value"))
    return strings.groupBy("library_sha256").agg(
        *[F.count_if(v[k]).alias(col) for k, col in _VOTE_COLUMNS.items()],
        F.count(F.lit(1)).alias("n_strings"),
    )


def decide_language(votes: DataFrame) -> DataFrame:
    """Winner of the votes: most votes, ties to the alphabetically first language.

    No strings gives NULL; a top score below ``floor(max(0.01 * n, 1))`` gives 'unknown'.
    """
    scores = F.array(*[F.struct((-F.col(_VOTE_COLUMNS[k])).alias("neg"), F.lit(k).alias("lang"))
                       for k in lang.LANGUAGES])
    top = F.array_min(scores)
    best = -top["neg"]
    threshold = F.floor(F.greatest(F.col("n_strings") * F.lit(0.01), F.lit(1.0)))
    language = (F.when(F.col("n_strings") == 0, F.lit(None).cast("string"))
                 .when((best == 0) | (best < threshold), F.lit("unknown"))
                 .otherwise(top["lang"]))
    return votes.withColumn("language", language)


def detect_language(strings: DataFrame, libraries: DataFrame, *, prefilter: bool = False) -> DataFrame:
    """Per library of ``libraries`` (distinct ``library_sha256``): votes and language.

    By default the votes of every library are counted first, with a map-side partial
    aggregation, so only a few counts per library cross the shuffle and the strings
    themselves never do; the result is then joined to ``libraries``. With ``prefilter``
    (a small set of libraries, as in an incremental refresh) the strings are first
    semi-joined to the set, which a broadcast makes cheap, so unrelated strings are not
    evaluated.
    """
    libs = libraries.select("library_sha256").distinct()
    if prefilter:
        votes = string_votes(strings.join(libs, "library_sha256", "left_semi"))
    else:
        votes = string_votes(strings)
    joined = libs.join(votes, "library_sha256", "left").fillna(
        0, subset=list(_VOTE_COLUMNS.values()) + ["n_strings"])
    decided = decide_language(joined)
    return decided.select("library_sha256", "language", "rust_votes", "cpp_votes", "c_votes",
                          "go_votes", "n_strings")


def resolve_language(library_rows: DataFrame, configured: DataFrame, detected: DataFrame) -> DataFrame:
    """The driver's ``configured_language`` verbatim when set, else the detected one."""
    conf = configured.select("name", "configured_language")
    det = detected.select("library_sha256", F.col("language").alias("_detected"))
    joined = library_rows.join(conf, "name", "left").join(det, "library_sha256", "left")
    return joined.withColumn("language", F.coalesce("configured_language", "_detected")).drop(
        "configured_language", "_detected")


def top_repo_language(repo_languages: DataFrame) -> DataFrame:
    """Language with most bytes per repository (ties: byte-wise first), 'Unknown' if empty."""
    entries = F.map_entries("languages")
    best = F.array_min(F.transform(entries, lambda e: F.struct((-e["value"]).alias("neg"),
                                                                e["key"].alias("key"))))
    return repo_languages.select(
        "repo", "name",
        F.when(F.size(entries) > 0, best["key"]).otherwise(F.lit("Unknown")).alias("language"),
        F.when(F.size(entries) > 0, -best["neg"]).cast("bigint").alias("bytes"),
    )


def _normalise(label):
    low = F.lower(label)
    return (F.when(low == "c++", F.lit("cpp"))
             .when(low == "objective-c", F.lit("objc"))
             .when(low == "objective-c++", F.lit("objcpp"))
             .otherwise(low))


def audit_labels(drivers: DataFrame, repo_languages: DataFrame, mode: str = "normalised") -> DataFrame:
    """Assigned (primary) language against the hand-written label of the driver's repo.

    ``exact`` compares case-sensitively with a missing label read as 'Unknown';
    ``normalised`` lower-cases both and maps c++, objective-c and objective-c++ to cpp,
    objc and objcpp; ``prefix`` accepts either normalised label as a prefix of the other.
    Every driver with a repository has a row; a NULL assigned language never matches. ``accuracy`` is the match rate over all rows.
    """
    first_repo = repo_languages.groupBy("name").agg(
        F.min_by("expected_label", "repo").alias("expected"))
    rows = first_repo.join(drivers.select("name", F.col("language").alias("assigned")), "name", "left")
    a, e = F.col("assigned"), F.col("expected")
    if mode == "exact":
        matched = a == F.coalesce(e, F.lit("Unknown"))
    elif mode == "prefix":
        na, ne = _normalise(a), _normalise(e)
        matched = na.startswith(ne) | ne.startswith(na)
    elif mode == "normalised":
        matched = _normalise(a) == _normalise(e)
    else:
        raise ValueError(f"unknown comparison mode {mode!r}")
    rows = rows.withColumn("matched", F.coalesce(a.isNotNull() & matched, F.lit(False)))
    # the rate is one scalar over the driver list, computed once and attached as a literal
    rate = rows.agg(F.try_divide(F.count_if("matched"), F.count(F.lit(1)))).first()[0]
    return rows.select("name", "assigned", "expected", "matched",
                       F.lit(rate).cast("double").alias("accuracy"))


# DuckDB form of top_repo_language over the raw repo_languages table, used to check it.
TOP_REPO_LANGUAGE_SQL = """
WITH entries AS (
  SELECT repo, name, unnest(map_entries(languages)) AS e FROM repo_languages),
best AS (
  SELECT repo, e.key AS language, e.value AS bytes FROM entries
  QUALIFY row_number() OVER (PARTITION BY repo ORDER BY e.value DESC, e.key) = 1)
SELECT r.repo, r.name, coalesce(b.language, 'Unknown') AS language, b.bytes
FROM repo_languages r LEFT JOIN best b ON r.repo = b.repo
"""
