"""Platform of an asset from its file name: OS, architecture list, file version, format.

Six naming rules are tried in order on the name without its extension; the first rule
that is accepted and yields any of OS, architecture or version wins:

0. wheels (``.whl`` with at least 5 ``-`` parts): version is part 1, the platform tag
   is parts 4 onwards;
1. ``driver_os_arch_version`` (at least 4 ``_`` parts), accepted with an OS or an arch;
2. ``driver-os-arch-version`` (at least 4 ``-`` parts), likewise;
3. ``os_arch_version`` (at least 3 ``_`` parts), accepted with both OS and arch;
4. platform keywords anywhere in the lower-cased name;
5. the first recognised token of each kind, splitting on ``_``, ``-`` and ``.``.

Everything is a native column expression, built in staged ``select`` calls by
:func:`classify` so the generated code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# OS names and their aliases (matched case-insensitively on whole tokens).
OS_ALIASES = {
    "linux": "linux",
    "darwin": "darwin", "macos": "darwin", "osx": "darwin",
    "windows": "windows", "win": "windows",
    "freebsd": "freebsd",
    "netbsd": "netbsd",
    "openbsd": "openbsd",
}

# Architecture names and their aliases; "universal" means both amd64 and arm64.
ARCH_ALIASES = {
    "universal": ["amd64", "arm64"],
    "amd64": ["amd64"], "x86_64": ["amd64"], "x64": ["amd64"],
    "arm64": ["arm64"], "aarch64": ["arm64"],
    "386": ["386"], "i386": ["386"], "x86": ["386"],
    "arm": ["arm"], "armv7": ["arm"],
    "ppc64le": ["ppc64le"],
    "s390x": ["s390x"],
}

# Formats the catalogue accepts as driver artifacts, and the subset that is opened.
INDEXABLE_FORMATS = ["tar.gz", "tar.bz2", "tar.xz", "tgz", "zip", "gz", "bz2", "xz", "so",
                     "dylib", "dll", "a", "lib", "exe", "bin", "deb", "rpm", "apk", "pkg",
                     "msi", "dmg", "whl", "egg", "jar"]
OPENABLE_FORMATS = ["tar.gz", "tgz", "zip", "whl"]


def _alias_map(aliases: dict) -> Column:
    """A literal map column; constant folding turns it into one value, so each lookup is
    a single expression rather than a chain of comparisons."""
    pairs = []
    for alias, value in aliases.items():
        pairs.append(F.lit(alias))
        pairs.append(F.array(*[F.lit(v) for v in value]) if isinstance(value, list) else F.lit(value))
    return F.create_map(*pairs)


def recognize_os(token: Column) -> Column:
    """Canonical OS name of a token (case-insensitive alias), or NULL."""
    return F.try_element_at(_alias_map(OS_ALIASES), F.lower(token))


def recognize_arch(token: Column) -> Column:
    """Architecture list of a token (case-insensitive alias), or NULL."""
    return F.try_element_at(_alias_map(ARCH_ALIASES), F.lower(token))


def _version_like(s: Column) -> Column:
    return s.rlike(r"^[0-9][0-9.\-]*$") & s.contains(".")


def extract_version(s: Column) -> Column:
    """A file version: optional leading v/V, then a digit, a dot, only digits, dots, '-'."""
    t = F.regexp_replace(s, r"^\s+|\s+$", "")
    rest = F.substring(t, 2, 1 << 30)
    return F.when(t.rlike("^[vV]") & _version_like(rest), rest).when(_version_like(t), t)


def _first(arr: Column, fn) -> Column:
    return F.try_element_at(F.filter(F.transform(arr, fn), lambda x: x.isNotNull()), F.lit(1))


def _rule(os_, arch, version, accepted):
    return F.when(accepted, F.struct(os_.alias("os"), arch.alias("arch"),
                                     version.alias("file_version")))


def classify(df: DataFrame, name_col: str = "artifact_name") -> DataFrame:
    """Add ``os``, ``arch``, ``file_version`` and ``file_format`` for ``name_col``."""
    name = F.col(name_col)
    compound = F.regexp_extract(name, r"\.(tar\.gz|tar\.bz2|tar\.xz)$", 1)
    has_dot = F.instr(name, ".") > 0
    last_dot_ext = F.substring_index(name, ".", -1)
    fmt = F.when(compound != "", compound).when(has_dot, last_dot_ext)
    base = (F.when(name.endswith(".tar.gz"), F.regexp_replace(name, r"(\.tar\.gz)+$", ""))
             .when(name.endswith(".tar.bz2"), F.regexp_replace(name, r"(\.tar\.bz2)+$", ""))
             .when(name.endswith(".tar.xz"), F.regexp_replace(name, r"(\.tar\.xz)+$", ""))
             .when(has_dot, F.regexp_replace(name, r"\.[^.]*$", ""))
             .otherwise(name))
    staged = df.withColumn("_fmt", fmt).withColumn("_base", base)

    # rule 0: wheels
    wbase = F.regexp_replace(name, r"(\.whl)+$", "")
    wparts = F.split(wbase, "-")
    platform = F.lower(F.concat_ws("-", F.slice(wparts, 5, 1 << 20)))
    w_os = (F.when(platform.startswith("linux") | platform.startswith("manylinux")
                   | platform.startswith("musllinux"), F.lit("linux"))
             .when(platform.startswith("macosx"), F.lit("darwin"))
             .when(platform.startswith("win"), F.lit("windows")))
    w_arch = (F.when(platform.contains("x86_64") | platform.contains("amd64"), F.array(F.lit("amd64")))
               .when(platform.contains("aarch64") | platform.contains("arm64"), F.array(F.lit("arm64")))
               .when(platform.contains("i686") | platform.contains("win32"), F.array(F.lit("386")))
               .when(platform.contains("armv7"), F.array(F.lit("arm"))))
    w_ver = extract_version(F.try_element_at(wparts, F.lit(2)))
    is_wheel = name.endswith(".whl") & (F.size(wparts) >= 5)
    r0 = _rule(w_os, w_arch, w_ver, is_wheel & (w_os.isNotNull() | w_arch.isNotNull() | w_ver.isNotNull()))
    staged = staged.withColumn("_r0", r0)

    b = F.col("_base")
    up = F.split(b, "_")
    dp = F.split(b, "-")

    def positional(parts, os_i, arch_i, rest_from, sep):
        os_ = recognize_os(F.try_element_at(parts, F.lit(os_i + 1)))
        arch = recognize_arch(F.try_element_at(parts, F.lit(arch_i + 1)))
        ver = extract_version(F.concat_ws(sep, F.slice(parts, rest_from + 1, 1 << 20)))
        return os_, arch, ver

    o1, a1, v1 = positional(up, 1, 2, 3, "_")
    r1 = _rule(o1, a1, v1, (F.size(up) >= 4) & (o1.isNotNull() | a1.isNotNull()))
    o2, a2, v2 = positional(dp, 1, 2, 3, "-")
    r2 = _rule(o2, a2, v2, (F.size(dp) >= 4) & (o2.isNotNull() | a2.isNotNull()))
    o3, a3, v3 = positional(up, 0, 1, 2, "_")
    r3 = _rule(o3, a3, v3, (F.size(up) >= 3) & o3.isNotNull() & a3.isNotNull())
    staged = staged.withColumn("_r1", r1).withColumn("_r2", r2).withColumn("_r3", r3)

    low = F.lower(b)
    o4 = (F.when(low.contains("linux"), F.lit("linux"))
           .when(low.contains("darwin") | low.contains("macos") | low.contains("osx"), F.lit("darwin"))
           .when(low.contains("windows") | low.contains("win"), F.lit("windows")))
    a4 = (F.when(low.contains("universal"), F.array(F.lit("amd64"), F.lit("arm64")))
           .when(low.contains("amd64") | low.contains("x86_64") | low.contains("x64"), F.array(F.lit("amd64")))
           .when(low.contains("arm64") | low.contains("aarch64"), F.array(F.lit("arm64")))
           .when(low.contains("386") | low.contains("x86"), F.array(F.lit("386")))
           .when(low.contains("arm"), F.array(F.lit("arm"))))
    v4 = _first(F.split(b, "[_-]"), extract_version)
    r4 = _rule(o4, a4, v4, o4.isNotNull() | a4.isNotNull())
    staged = staged.withColumn("_r4", r4)

    tokens = F.split(b, r"[_.\-]")
    o5 = _first(tokens, recognize_os)
    a5 = _first(tokens, recognize_arch)
    v5 = _first(tokens, extract_version)
    r5 = _rule(o5, a5, v5, o5.isNotNull() | a5.isNotNull() | v5.isNotNull())
    staged = staged.withColumn("_r5", r5)

    win = F.coalesce(*[F.col(f"_r{i}") for i in range(6)])
    out = staged.withColumn("_win", win).select(
        *[F.col(c) for c in df.columns],
        F.col("_win.os").alias("os"),
        F.col("_win.arch").alias("arch"),
        F.col("_win.file_version").alias("file_version"),
        F.col("_fmt").alias("file_format"),
    )
    return out


def is_indexable(file_format: Column, os_: Column, arch: Column) -> Column:
    """Allowed format, a known OS and a non-empty arch list."""
    return (F.coalesce(file_format.isin(INDEXABLE_FORMATS), F.lit(False))
            & os_.isNotNull() & F.coalesce(F.size(arch) > 0, F.lit(False)))


def is_openable(file_format: Column) -> Column:
    return F.coalesce(file_format.isin(OPENABLE_FORMATS), F.lit(False))


# DuckDB form of classify_assets over the distinct artifact names of artifact_files, used
# to check the column expressions above. Rules 0 to 5 as described at the top of this
# module; the first accepted rule wins.
CLASSIFY_ASSETS_SQL = r"""
WITH names AS (SELECT DISTINCT artifact_name FROM artifact_files),
split AS (
  SELECT artifact_name,
         CASE WHEN regexp_matches(artifact_name, '\.(tar\.gz|tar\.bz2|tar\.xz)$')
                THEN regexp_extract(artifact_name, '\.(tar\.gz|tar\.bz2|tar\.xz)$', 1)
              WHEN contains(artifact_name, '.') THEN regexp_extract(artifact_name, '\.([^.]*)$', 1)
         END AS file_format,
         CASE WHEN regexp_matches(artifact_name, '\.(tar\.gz|tar\.bz2|tar\.xz)$')
                THEN regexp_replace(artifact_name, '(\.(tar\.gz|tar\.bz2|tar\.xz))+$', '')
              WHEN contains(artifact_name, '.') THEN regexp_replace(artifact_name, '\.[^.]*$', '')
              ELSE artifact_name
         END AS stem
  FROM names),
lookups AS (
  SELECT *,
    MAP {'linux': 'linux', 'darwin': 'darwin', 'macos': 'darwin', 'osx': 'darwin',
         'windows': 'windows', 'win': 'windows', 'freebsd': 'freebsd', 'netbsd': 'netbsd',
         'openbsd': 'openbsd'} AS os_alias,
    MAP {'universal': ['amd64', 'arm64'], 'amd64': ['amd64'], 'x86_64': ['amd64'],
         'x64': ['amd64'], 'arm64': ['arm64'], 'aarch64': ['arm64'], '386': ['386'],
         'i386': ['386'], 'x86': ['386'], 'arm': ['arm'], 'armv7': ['arm'],
         'ppc64le': ['ppc64le'], 's390x': ['s390x']} AS arch_alias,
    string_split(regexp_replace(artifact_name, '(\.whl)+$', ''), '-') AS wheel_parts,
    string_split(stem, '_') AS up,
    string_split(stem, '-') AS dp,
    lower(stem) AS low,
    regexp_split_to_array(stem, '[_-]') AS words,
    regexp_split_to_array(stem, '[_.-]') AS tokens
  FROM split),
rules AS (
  SELECT *,
    lower(array_to_string(wheel_parts[5:], '-')) AS platform,
    -- a file version: optional leading v/V, a digit first, a dot, only digits, dots, '-'
    list_transform(list_value(
        wheel_parts[2],
        array_to_string(up[4:], '_'),
        array_to_string(dp[4:], '-'),
        array_to_string(up[3:], '_')),
      lambda s: CASE WHEN regexp_matches(trim(s), '^[vV]?[0-9][0-9.\-]*$')
                      AND contains(trim(s), '.')
                     THEN regexp_replace(trim(s), '^[vV]', '') END) AS versions,
    list_filter(list_transform(words,
      lambda s: CASE WHEN regexp_matches(trim(s), '^[vV]?[0-9][0-9.\-]*$') AND contains(trim(s), '.')
                     THEN regexp_replace(trim(s), '^[vV]', '') END), lambda v: v IS NOT NULL)[1] AS v4,
    list_filter(list_transform(tokens, lambda t: os_alias[lower(t)]), lambda v: v IS NOT NULL)[1] AS o5,
    list_filter(list_transform(tokens, lambda t: arch_alias[lower(t)]), lambda v: v IS NOT NULL)[1] AS a5
  FROM lookups),
candidates AS (
  SELECT artifact_name, file_format,
    CASE WHEN ends_with(artifact_name, '.whl') AND len(wheel_parts) >= 5 THEN {
      'os': CASE WHEN starts_with(platform, 'linux') OR starts_with(platform, 'manylinux')
                      OR starts_with(platform, 'musllinux') THEN 'linux'
                 WHEN starts_with(platform, 'macosx') THEN 'darwin'
                 WHEN starts_with(platform, 'win') THEN 'windows' END,
      'arch': CASE WHEN contains(platform, 'x86_64') OR contains(platform, 'amd64') THEN ['amd64']
                   WHEN contains(platform, 'aarch64') OR contains(platform, 'arm64') THEN ['arm64']
                   WHEN contains(platform, 'i686') OR contains(platform, 'win32') THEN ['386']
                   WHEN contains(platform, 'armv7') THEN ['arm'] END,
      'ver': versions[1]} END AS r0,
    CASE WHEN len(up) >= 4 AND (os_alias[lower(up[2])] IS NOT NULL OR arch_alias[lower(up[3])] IS NOT NULL)
         THEN {'os': os_alias[lower(up[2])], 'arch': arch_alias[lower(up[3])], 'ver': versions[2]} END AS r1,
    CASE WHEN len(dp) >= 4 AND (os_alias[lower(dp[2])] IS NOT NULL OR arch_alias[lower(dp[3])] IS NOT NULL)
         THEN {'os': os_alias[lower(dp[2])], 'arch': arch_alias[lower(dp[3])], 'ver': versions[3]} END AS r2,
    CASE WHEN len(up) >= 3 AND os_alias[lower(up[1])] IS NOT NULL AND arch_alias[lower(up[2])] IS NOT NULL
         THEN {'os': os_alias[lower(up[1])], 'arch': arch_alias[lower(up[2])], 'ver': versions[4]} END AS r3,
    {'os': CASE WHEN contains(low, 'linux') THEN 'linux'
                WHEN contains(low, 'darwin') OR contains(low, 'macos') OR contains(low, 'osx') THEN 'darwin'
                WHEN contains(low, 'win') THEN 'windows' END,
     'arch': CASE WHEN contains(low, 'universal') THEN ['amd64', 'arm64']
                  WHEN contains(low, 'amd64') OR contains(low, 'x86_64') OR contains(low, 'x64') THEN ['amd64']
                  WHEN contains(low, 'arm64') OR contains(low, 'aarch64') THEN ['arm64']
                  WHEN contains(low, '386') OR contains(low, 'x86') THEN ['386']
                  WHEN contains(low, 'arm') THEN ['arm'] END,
     'ver': v4} AS r4,
    {'os': o5, 'arch': a5, 'ver': CAST(NULL AS VARCHAR)} AS r5
  FROM rules),
chosen AS (
  SELECT artifact_name, file_format,
    coalesce(
      CASE WHEN r0.os IS NOT NULL OR r0.arch IS NOT NULL OR r0.ver IS NOT NULL THEN r0 END,
      r1, r2, r3,
      CASE WHEN r4.os IS NOT NULL OR r4.arch IS NOT NULL THEN r4 END,
      CASE WHEN r5.os IS NOT NULL OR r5.arch IS NOT NULL THEN r5 END) AS w
  FROM candidates)
SELECT artifact_name, w.os AS os, w.arch AS arch, w.ver AS file_version, file_format
FROM chosen
"""
