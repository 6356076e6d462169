"""System or third-party: classification of a linked library by the artifact's OS."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Linux system libraries: C library, loader, kernel vDSO and compiler runtimes
# (case-sensitive prefixes of the linked name).
LINUX_SYSTEM_PREFIXES = [
    "libc.so", "libc.musl-", "libm.so", "libpthread.so", "libdl.so", "librt.so",
    "libresolv.so", "libnsl.so", "libutil.so", "libcrypt.so", "libmvec.so",
    "ld-linux-", "ld-linux.", "ld-musl-", "linux-vdso.so", "linux-gate.so",
    "libgcc_s.so", "libstdc++.so",
]

# macOS system libraries live under these folders.
DARWIN_SYSTEM_FOLDERS = ["/usr/lib/", "/System/Library/"]

# Windows system DLLs, compared lower-cased.
WINDOWS_SYSTEM_DLLS = [
    "kernel32.dll", "kernelbase.dll", "ntdll.dll", "user32.dll", "gdi32.dll",
    "advapi32.dll", "shell32.dll", "ole32.dll", "oleaut32.dll", "comctl32.dll",
    "comdlg32.dll", "combase.dll", "ws2_32.dll", "wsock32.dll", "winmm.dll",
    "winspool.drv", "imm32.dll", "msvcrt.dll", "ucrtbase.dll", "crypt32.dll",
    "secur32.dll", "bcrypt.dll", "bcryptprimitives.dll", "ncrypt.dll", "rpcrt4.dll",
    "shlwapi.dll", "version.dll", "iphlpapi.dll", "userenv.dll", "netapi32.dll",
    "setupapi.dll", "wintrust.dll", "cabinet.dll", "msi.dll", "psapi.dll",
    "dbghelp.dll", "powrprof.dll", "winhttp.dll", "wininet.dll", "urlmon.dll",
    "dnsapi.dll", "mswsock.dll", "normaliz.dll", "credui.dll", "sechost.dll",
    "cfgmgr32.dll", "nsi.dll", "wldap32.dll", "rstrtmgr.dll",
]
# Windows API-set prefixes, and runtime DLL families (prefix plus a .dll suffix).
WINDOWS_SYSTEM_PREFIXES = ["api-ms-win-", "ext-ms-"]
WINDOWS_RUNTIME_FAMILIES = ["vcruntime", "msvcp", "vcomp", "concrt", "libgcc_s",
                            "libstdc++", "libwinpthread"]


def _any_prefix(c: Column, prefixes) -> Column:
    out = F.lit(False)
    for p in prefixes:
        out = out | c.startswith(p)
    return out


def is_system(os_: Column, dependency: Column) -> Column:
    """True for a system library of the given OS; any other OS gives false."""
    low = F.lower(dependency)
    windows = (_any_prefix(low, WINDOWS_SYSTEM_PREFIXES)
               | low.isin(WINDOWS_SYSTEM_DLLS)
               | (_any_prefix(low, WINDOWS_RUNTIME_FAMILIES) & low.endswith(".dll")))
    return (F.when(os_ == "linux", _any_prefix(dependency, LINUX_SYSTEM_PREFIXES))
             .when(os_.isin("darwin", "macos"), _any_prefix(dependency, DARWIN_SYSTEM_FOLDERS))
             .when(os_ == "windows", windows)
             .otherwise(F.lit(False)))


def basename(dependency: Column) -> Column:
    """The last path component of a linked name."""
    return F.substring_index(dependency, "/", -1)
