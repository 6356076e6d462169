"""Operators on small made-up tables: symbol filtering, numbering and verdicts, language
votes, slice agreement, library unpacking, repository languages and release rollups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relcat.operators import language, links, releases, symbols

EXPORT_SCHEMA = ("library_sha256 string, slice long, ordinal long, symbol string, "
                 "is_defined boolean, machine string, code binary")

RET2 = bytes.fromhex("B802000000C3")    # mov eax, 2; ret
RET0 = bytes.fromhex("31C0C3")          # xor eax, eax; ret


def test_filter_number_and_verdicts(spark):
    exports = spark.createDataFrame([
        ("mac", 0, 0, "__AdbcDriverInit", True, "arm64", None),
        ("mac", 1, 0, "_AdbcDriverInit", True, "x86_64", None),
        ("mac", 0, 1, "_AdbcStatementNew", True, "x86_64", RET2),
        ("elf", 0, 0, "AdbcZeta", True, "x86_64", RET0),
        ("elf", 0, 1, "AdbcZeta", True, "x86_64", RET2),          # later ordinal wins
        ("elf", 0, 2, "Adbc_alpha", False, "x86_64", None),       # import kept
        ("elf", 0, 3, "adbc_driver_init", True, "x86_64", RET2),  # wrong case
        ("elf", 0, 4, "MyAdbcHelper", True, "x86_64", RET2),      # prefix inside
        ("elf", 0, 5, "_AdbcNotStripped", True, "x86_64", RET2),  # not a darwin library
    ], EXPORT_SCHEMA)
    darwin = spark.createDataFrame([("mac",)], "library_sha256 string")
    filtered = symbols.filter_symbols(exports, darwin)
    kept = sorted((r.library_sha256, r.symbol) for r in filtered.collect())
    assert kept == [("elf", "AdbcZeta"), ("elf", "AdbcZeta"), ("elf", "Adbc_alpha"),
                    ("mac", "AdbcDriverInit"), ("mac", "AdbcDriverInit"), ("mac", "AdbcStatementNew")]

    verdicts = {(r.library_sha256, r.symbol): (r.symbol_index, r.is_stub, r.constant_return, r.return_status)
                for r in symbols.numbered_verdicts(filtered).collect()}
    # byte order: 'Z' (0x5A) sorts before '_' (0x5F)
    assert verdicts == {
        ("elf", "AdbcZeta"): (0, True, 2, "ADBC_STATUS_NOT_IMPLEMENTED"),
        ("elf", "Adbc_alpha"): (1, False, None, None),
        ("mac", "AdbcDriverInit"): (0, False, None, None),
        ("mac", "AdbcStatementNew"): (1, True, 2, "ADBC_STATUS_NOT_IMPLEMENTED"),
    }
    # the separate operators agree with the one-pass version
    numbered = symbols.number_symbols(symbols.union_slices(filtered))
    attached = {(r.library_sha256, r.symbol): (r.symbol_index, r.is_stub, r.constant_return, r.return_status)
                for r in symbols.attach_verdicts(numbered, filtered).collect()}
    assert attached == verdicts


@pytest.mark.parametrize("prefilter", [False, True])
def test_language_votes(spark, prefilter):
    rows = [("lib-unknown", i, "random_symbol") for i in range(199)] + [("lib-unknown", 199, "rust_panic")]
    rows += [("lib-rust", 0, "rust_panic"), ("lib-rust", 1, "_ZN4core3fmt5write17h0123456789abcdefE"),
             ("lib-go", 0, "runtime.gopanic"), ("lib-go", 1, "goroutine 1 [running]"),
             ("lib-tie", 0, "runtime.main"), ("lib-tie", 1, "Connect")]
    strings = spark.createDataFrame(rows, "library_sha256 string, offset long, value string")
    libs = spark.createDataFrame([(k,) for k in ["lib-unknown", "lib-rust", "lib-go", "lib-tie", "lib-empty"]],
                                 "library_sha256 string")
    detected = language.detect_language(strings, libs, prefilter=prefilter)
    got = {r.library_sha256: (r.language, r.n_strings) for r in detected.collect()}
    assert got["lib-unknown"] == ("unknown", 200)
    assert got["lib-rust"] == ("rust", 2)
    assert got["lib-go"] == ("go", 2)
    assert got["lib-tie"] == ("c", 2)   # one vote each for go and c: alphabetical first
    assert got["lib-empty"] == (None, 0)


def test_check_slices(spark):
    rows = [("same", 0, 0, "libssl.so.3"), ("same", 0, 1, "libc.so.6"), ("same", 0, 2, "libc.so.6"),
            ("same", 1, 1, "libc.so.6"), ("same", 1, 0, "libssl.so.3"), ("same", 1, 2, "libc.so.6"),
            ("diff", 0, 0, "libA.dylib"), ("diff", 1, 0, "libB.dylib"),
            ("one", 0, 5, "KERNEL32.dll"), ("one", 0, 3, "WS2_32.dll")]
    df = spark.createDataFrame(rows, "library_sha256 string, slice long, entry_index long, dependency string")
    kept, rejects = links.check_slices(df)
    assert sorted(tuple(r) for r in kept.collect()) == [
        ("one", 0, "WS2_32.dll"), ("one", 1, "KERNEL32.dll"),
        ("same", 0, "libssl.so.3"), ("same", 1, "libc.so.6"), ("same", 2, "libc.so.6")]
    assert [tuple(r) for r in rejects.collect()] == [("diff", "dependencies", "slice_mismatch")]


def test_unpack_libraries(spark):
    files = spark.createDataFrame([("a1", "zip"), ("a2", "tar.gz"), ("a3", "deb"), ("a4", "whl")],
                                  "artifact_sha256 string, file_format string")
    members = spark.createDataFrame([
        ("a1", 0, "pkg/libx.so.1", 10, "h-x1"), ("a1", 1, "pkg/lib/libx.so", 20, "h-x"),
        ("a1", 1, "pkg/lib/libx.so", 20, "h-x"),            # listing recorded twice
        ("a1", 2, "pkg/liby.dylib", 30, "h-y"),
        ("a2", 0, "README", 1, "h-r"), ("a2", 1, "bin/driver.DLL", 5, "h-D"),   # case matters
        ("a3", 0, "usr/lib/libz.so", 7, "h-z"),             # format not opened
        ("a4", 3, "pkg/_native.dll", 9, "h-n"), ("a4", 1, "pkg/mod.so", 8, "h-m"),
    ], "artifact_sha256 string, member_index long, member_path string, member_size long, member_sha256 string")
    got = sorted(tuple(r) for r in releases.unpack_libraries(files, members).collect())
    assert got == [("a1", "libx.so", 20, "h-x"), ("a4", "mod.so", 8, "h-m")]


def test_top_repo_language(spark):
    rows = [("o/r", "drv", {"C#": 4158738, "C++": 1955423, "Go": 1069672}),
            ("o/tie", "tie", {"Rust": 5, "C": 5}),
            ("o/empty", "empty", {})]
    df = spark.createDataFrame(rows, "repo string, name string, languages map<string, long>")
    got = {r.repo: (r.language, r.bytes) for r in language.top_repo_language(df).collect()}
    assert got == {"o/r": ("C#", 4158738), "o/tie": ("C", 5), "o/empty": ("Unknown", None)}


def test_release_rollup(spark):
    rows = [("d", "1.0.0", "linux", ["amd64"]), ("d", "1.0.0", "darwin", ["amd64", "arm64"]),
            ("d", "1.0.0", "linux", ["arm64"]), ("d", "2.0.0", "windows", ["386"])]
    df = spark.createDataFrame(rows, "name string, release_tag string, os string, arch array<string>")
    got = {r.release_tag: (r.os, r.arch, r.has_universal_binary, r.universal_binary_archs)
           for r in releases.release_rollup(df).collect()}
    assert got == {"1.0.0": (["darwin", "linux"], ["amd64", "arm64"], True, ["amd64", "arm64"]),
                   "2.0.0": (["windows"], ["386"], False, None)}
    assert releases.release_rollup(df).where(F.col("universal_binary_archs").isNotNull()).count() == 1
