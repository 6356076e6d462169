"""Literal input and output for the column functions: tags, asset names, stubs, status
codes, dependency classes, globs and version order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relcat.functions import assets, deps, globs, stubs, tags


def _rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_normalize_tags(spark):
    cases = {
        "go/v0.2.0": ("0.2.0", "0.2.0"),
        "0.2.0": ("0.2.0", "0.2.0"),
        "go/nightly": ("go_nightly", None),
        "v1.0-beta": ("v1.0-beta", None),
        "java/driver/v2.3.4": ("2.3.4", "2.3.4"),
        "v1.0.0-rc.1": ("1.0.0-rc.1", "1.0.0-rc.1"),
        "nightly": ("nightly", None),
        " V1.2.3 ": ("1.2.3", "1.2.3"),
        # the key scan skips empty parts; the version is then parsed from the key
        "1.2.3//nightly": ("1.2.3", "1.2.3"),
        "go/": ("go_", None),
    }
    df = _rows(spark, [(t,) for t in cases], "tag string")
    key, version = tags.normalize_tag(F.col("tag"))
    got = {r.tag: (r.k, r.v) for r in df.select("tag", key.alias("k"), version.alias("v")).collect()}
    assert got == cases


def test_prerelease_flag(spark):
    cases = {"1.0.0-rc.1": True, "1.0.0rc1": False, "v1.0-beta": False, "1.2.3": False,
             "1.0.0-alpha+build.5": True, "01.0.0-rc.1": False, None: False}
    df = _rows(spark, [(v,) for v in cases], "v string")
    got = {r.v: r.p for r in df.select("v", tags.is_prerelease(F.col("v")).alias("p")).collect()}
    assert got == cases


def test_classify_asset_names(spark):
    cases = {
        "mysql-darwin-arm64-1.0.0.zip": ("darwin", ["arm64"], "1.0.0", "zip"),
        "d_linux_x86_64.zip": ("linux", ["386"], None, "zip"),
        "adbc_driver_sqlite-1.0.0-py3-none-macosx_10_9_universal2.whl": ("darwin", None, "1.0.0", "whl"),
        "adbc_driver_pg-1.2.0-py3-none-manylinux_2_17_x86_64.whl": ("linux", ["amd64"], "1.2.0", "whl"),
        "driver_linux_amd64_1.4.0.tar.gz": ("linux", ["amd64"], "1.4.0", "tar.gz"),
        "driver-windows-amd64-2.0.1.zip": ("windows", ["amd64"], "2.0.1", "zip"),
        "checksums.txt": (None, None, None, "txt"),
    }
    df = _rows(spark, [(n,) for n in cases], "artifact_name string")
    got = {r.artifact_name: (r.os, r.arch, r.file_version, r.file_format)
           for r in assets.classify(df).collect()}
    assert got == cases


@pytest.mark.parametrize("machine,code,expected", [
    ("x86_64", "B802000000C3", 2),
    ("x86_64", "B8C3000000C3", 195),
    ("x86_64", "31C0C3", 0),
    ("arm64", "40008052C0035FD6", 2),
    ("x86_64", "B802000000", None),
    ("ppc64le", "B802000000C3", None),
])
def test_constant_return(spark, machine, code, expected):
    df = _rows(spark, [(machine, bytes.fromhex(code))], "machine string, code binary")
    got = df.select(stubs.constant_return(F.col("machine"), F.col("code")).alias("c")).first().c
    assert got == expected


def test_status_names(spark):
    df = _rows(spark, [(0,), (2,), (13,), (14,), (None,)], "c bigint")
    got = {r.c: (r.s, r.stub) for r in df.select(
        "c", stubs.return_status(F.col("c")).alias("s"), stubs.is_stub(F.col("c")).alias("stub")).collect()}
    assert got == {0: ("ADBC_STATUS_OK", False), 2: ("ADBC_STATUS_NOT_IMPLEMENTED", True),
                   13: ("ADBC_STATUS_TIMEOUT", False), 14: (None, False), None: (None, False)}


def test_dependency_classes(spark):
    cases = [("linux", "libssl.so.3", False, "libssl.so.3"),
             ("linux", "libc.so.6", True, "libc.so.6"),
             ("windows", "KERNEL32.dll", True, "KERNEL32.dll"),
             ("windows", "RstrtMgr.DLL", True, "RstrtMgr.DLL"),
             ("windows", "vcruntime140.dll", True, "vcruntime140.dll"),
             ("darwin", "@rpath/libssl.3.dylib", False, "libssl.3.dylib"),
             ("darwin", "/usr/lib/libSystem.B.dylib", True, "libSystem.B.dylib"),
             ("freebsd", "libc.so.7", False, "libc.so.7")]
    df = _rows(spark, [(o, d) for o, d, _, _ in cases], "os string, dep string")
    got = [(r.os, r.dep, r.sys, r.base) for r in df.select(
        "os", "dep", deps.is_system(F.col("os"), F.col("dep")).alias("sys"),
        deps.basename(F.col("dep")).alias("base")).collect()]
    assert sorted(got) == sorted(cases)


def test_artifact_globs():
    regex = globs.filter_regex
    import re

    def match(pattern, name):
        r = regex(pattern)
        return True if r is None else re.fullmatch(r.lstrip("^").rstrip("$"), name, re.S) is not None

    assert match(None, "anything")
    assert match("*.zip", "a.zip") and not match("*.zip", "a.tar.gz")
    assert match("lib?.so", "libx.so") and not match("lib?.so", "libxy.so")
    assert match("[ab].zip", "[ab].zip") and not match("[ab].zip", "a.zip")
