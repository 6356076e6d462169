"""Reports over small catalogue tables built here, checked against brute-force Python
versions. The rows include ties, repeated rows and a driver with one release."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import functions as F

from relcat.operators import releases, reports

T = dt.datetime

RELEASES = [
    # name, release_tag, version, published_date
    ("alpha", "1.0.0", "1.0.0", T(2021, 1, 1)),
    ("alpha", "1.1.0", "1.1.0", T(2021, 1, 11)),
    ("alpha", "1.2.0", "1.2.0", T(2021, 3, 1, 12)),
    ("alpha", "go_nightly", None, T(2021, 3, 1, 12)),   # same instant as 1.2.0: key breaks the tie
    ("beta", "0.9.0", "0.9.0", T(2022, 6, 1)),
    ("gamma", "2.0.0", "2.0.0", T(2020, 5, 5)),
    ("gamma", "2.0.1", "2.0.1", T(2020, 5, 5)),         # zero gap
]


def _releases(spark):
    return spark.createDataFrame(
        RELEASES, "name string, release_tag string, version string, published_date timestamp")


def _percentile(values, q):
    values = sorted(values)
    pos = q * (len(values) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(values) - 1)
    return values[lo] + (values[hi] - values[lo]) * (pos - lo)


def test_latest_release_breaks_ties_by_key(spark):
    latest = {r.name: r.latest_tag for r in releases.latest_release(_releases(spark)).collect()}
    assert latest == {"alpha": "go_nightly", "beta": "0.9.0", "gamma": "2.0.1"}


def test_release_cadence_matches_brute_force(spark):
    got = {r.name: r for r in reports.release_cadence(_releases(spark)).collect()}
    by_name = {}
    for name, tag, _, when in RELEASES:
        by_name.setdefault(name, []).append((when, tag))
    for name, rows in by_name.items():
        rows.sort()
        gaps = [(b[0] - a[0]).total_seconds() / 86400 for a, b in zip(rows, rows[1:])]
        row = got[name]
        assert row.release_count == len(rows)
        assert row.first_release_date == rows[0][0]
        assert row.latest_release_date == rows[-1][0]
        if gaps:
            assert abs(row.median_gap_days - statistics.median(gaps)) < 1e-9
            assert abs(row.latest_gap_days - gaps[-1]) < 1e-9
        else:
            assert row.median_gap_days is None and row.latest_gap_days is None


def test_library_size_profile_matches_brute_force(spark):
    libs = [("alpha", "1.0.0", 100, False), ("alpha", "1.0.0", 100, False),   # repeated row counts
            ("alpha", "1.2.0", 300, True), ("alpha", "1.2.0", 700, True),
            ("beta", "0.9.0", 50, True)]
    df = spark.createDataFrame(libs, "name string, release_tag string, library_size_bytes long, is_latest boolean")
    got = {r.name: r for r in reports.library_size_profile(df).collect()}
    for name in ("alpha", "beta"):
        sizes = [float(s) for n, _, s, _ in libs if n == name]
        latest = [float(s) for n, _, s, flag in libs if n == name and flag]
        row = got[name]
        assert (row.min_size, row.max_size) == (min(sizes), max(sizes))
        assert abs(row.q1 - _percentile(sizes, 0.25)) < 1e-9
        assert abs(row.median - _percentile(sizes, 0.5)) < 1e-9
        assert abs(row.q3 - _percentile(sizes, 0.75)) < 1e-9
        assert (row.latest_min, row.latest_max) == (min(latest), max(latest))
    mb = reports.library_size_profile(df, "MB").where("name = 'beta'").first()
    assert mb.median == 50 / 1048576


def test_symbol_drift_matches_brute_force(spark):
    symbols = [("alpha", "1.0.0", "AdbcA"), ("alpha", "1.0.0", "AdbcB"), ("alpha", "1.0.0", "AdbcB"),
               ("alpha", "1.1.0", "AdbcB"), ("alpha", "1.1.0", "AdbcC"),
               ("alpha", "1.2.0", "AdbcC"), ("alpha", "1.2.0", "adbcc")]
    sym = spark.createDataFrame(symbols, "name string, release_tag string, symbol string")
    rel = _releases(spark).where("name = 'alpha' AND release_tag != 'go_nightly'")
    got = {tuple(r) for r in reports.symbol_drift(sym, rel).collect()}
    assert got == {("alpha", "1.1.0", "AdbcA", "removed"), ("alpha", "1.1.0", "AdbcC", "added"),
                   ("alpha", "1.2.0", "AdbcB", "removed"), ("alpha", "1.2.0", "adbcc", "added")}


def test_stub_share_counts_distinct_symbols(spark):
    rows = [("alpha", "AdbcA", True, True), ("alpha", "AdbcA", False, True),   # stub in any row
            ("alpha", "AdbcB", False, True), ("alpha", "AdbcC", True, False),  # not latest
            ("beta", "AdbcX", False, False)]
    df = spark.createDataFrame(rows, "name string, symbol string, is_stub boolean, is_latest boolean")
    got = [tuple(r) for r in reports.stub_share_per_driver(df).collect()]
    assert got == [("alpha", 2, 1, 0.5)]


def test_adoption_timeline_running_total(spark):
    drivers = [("a", T(2021, 1, 1, 9)), ("b", T(2021, 1, 1, 3)), ("c", T(2021, 2, 1)), ("d", None)]
    df = spark.createDataFrame(drivers, "name string, first_release_date timestamp")
    got = [(r.day, r.first_ts, r.drivers, r.cumulative) for r in reports.adoption_timeline(df).collect()]
    assert got == [(dt.date(2021, 1, 1), T(2021, 1, 1, 3), ["a", "b"], 2),
                   (dt.date(2021, 2, 1), T(2021, 2, 1), ["c"], 3)]


def test_mark_latest_never_null(spark):
    libs = spark.createDataFrame([("alpha", "1.0.0"), ("alpha", "go_nightly"), ("zeta", "1.0.0")],
                                 "name string, release_tag string")
    latest = releases.latest_release(_releases(spark))
    flags = {(r.name, r.release_tag): r.is_latest for r in releases.mark_latest(libs, latest).collect()}
    assert flags == {("alpha", "1.0.0"): False, ("alpha", "go_nightly"): True, ("zeta", "1.0.0"): False}
    assert releases.mark_latest(libs, latest).where(F.col("is_latest").isNull()).count() == 0
