"""Dependency manifests and lockfiles parsed into one dependency table.

``manifests`` holds one row per landed file (``manifest_id, path, body``).  The format is
the file name after the last '/': ``package.json``, ``package-lock.json``, ``yarn.lock``,
``requirements.txt`` or ``poetry.lock``.  Each parser turns a manifest into one array of
``(package_name, spec, version)`` structs plus a readability flag, all with built-in
expressions; only the recursive layout of old npm lockfiles is walked by a small
Arrow-batched Python function.  Files of other formats, and bodies their parser cannot
read, yield no rows and are reported by :func:`quarantine`.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyline.functions.generators import explode_present
from supplyline.functions.names import NPM, PYPI, normalize_pypi_name
from supplyline.functions.versions import is_exact_npm_version

FORMATS = ["package.json", "package-lock.json", "yarn.lock", "requirements.txt", "poetry.lock"]
ECOSYSTEM_OF = {
    "package.json": NPM, "package-lock.json": NPM, "yarn.lock": NPM,
    "requirements.txt": PYPI, "poetry.lock": PYPI,
}
#: The dependency sections of a package.json, in the order they are read.
PACKAGE_JSON_SECTIONS = ["dependencies", "devDependencies", "peerDependencies", "optionalDependencies"]

DEP = T.StructType([
    T.StructField("package_name", T.StringType()),
    T.StructField("spec", T.StringType()),
    T.StructField("version", T.StringType()),
])
DEPS = T.ArrayType(DEP)

#: Control characters other than tab, newline and carriage return mark a binary body.
_BINARY = r"[\x00-\x08\x0b\x0c\x0e-\x1f]"


def file_format(path: Column) -> Column:
    """The file name after the last '/' of ``path``."""
    return F.substring_index(path, "/", -1)


def _dep(name: Column, spec: Column, version: Column) -> Column:
    return F.struct(name.alias("package_name"), spec.alias("spec"), version.alias("version"))


def _text(body: Column) -> Column:
    """The body with plain line ends and without a byte-order mark."""
    return F.regexp_replace(F.replace(body, F.lit("\r\n"), F.lit("\n")), r"^\uFEFF", "")


# Each parser maps the body column to ``struct<readable, deps, walk>``: whether the body is
# readable, its dependencies, and whether it still needs the recursive lockfile walk.
PARSED = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("deps", DEPS),
    T.StructField("walk", T.BooleanType()),
])


def _parsed(readable: Column, deps: Column, walk: Column | None = None) -> Column:
    return F.struct(
        readable.alias("readable"),
        F.when(readable, deps).cast(DEPS).alias("deps"),
        (walk if walk is not None else F.lit(False)).alias("walk"),
    )


# --- package.json ---------------------------------------------------------------------

def package_json(body: Column) -> Column:
    """Declared dependencies of a package.json, one entry per section entry."""
    doc = F.try_parse_json(body)
    readable = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    sections = F.array_compact(F.array(*[
        F.map_entries(F.try_variant_get(doc, f"$.{s}", "map<string,variant>")) for s in PACKAGE_JSON_SECTIONS
    ]))

    def to_dep(e: Column) -> Column:
        spec = F.try_variant_get(e["value"], "$", "string")
        return _dep(e["key"], spec, F.when(is_exact_npm_version(spec), spec))

    deps = F.coalesce(F.transform(F.flatten(sections), to_dep), F.array().cast(DEPS))
    return _parsed(readable, deps)


# --- package-lock.json --------------------------------------------------------------------

def _nested_lock_deps_udf():
    """An Arrow-batched function listing the entries of the nested ``dependencies`` layout
    at every depth.  Built inside a function so its code travels with the task instead of
    requiring this package on the executors.  Null bodies (all other manifests) pass
    through as null."""

    def walk(doc) -> list[dict]:
        out: list[dict] = []
        stack = [doc.get("dependencies")] if isinstance(doc, dict) else []
        while stack:
            deps = stack.pop()
            if not isinstance(deps, dict):
                continue
            for name, meta in deps.items():
                if not isinstance(meta, dict):
                    continue
                version = meta.get("version")
                version = version if isinstance(version, str) else None
                out.append({"package_name": name, "spec": version, "version": version})
                stack.append(meta.get("dependencies"))
        return out

    def one(body):
        if body is None:
            return None
        try:
            return walk(json.loads(body))
        except (ValueError, TypeError):
            return None

    @F.pandas_udf(DEPS)
    def nested_lock_deps(bodies: pd.Series) -> pd.Series:
        return bodies.map(one)

    return nested_lock_deps


def package_lock(body: Column) -> Column:
    """Resolved packages of a package-lock.json: the flat ``packages`` layout here; the older
    nested ``dependencies`` layout is marked for the recursive walk."""
    doc = F.try_parse_json(body)
    readable = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    packages = F.try_variant_get(doc, "$.packages", "map<string,variant>")
    entries = F.filter(
        F.map_entries(packages),
        lambda e: (e["key"] != "") & ~F.coalesce(F.try_variant_get(e["value"], "$.link", "boolean"), F.lit(False)),
    )

    def to_dep(e: Column) -> Column:
        version = F.try_variant_get(e["value"], "$.version", "string")
        return _dep(F.element_at(F.split(e["key"], "node_modules/"), -1), version, version)

    flat = F.filter(F.transform(entries, to_dep), lambda d: d["version"].isNotNull())
    return _parsed(readable, flat, readable & packages.isNull())


# --- yarn.lock ------------------------------------------------------------------------------

def _unquote(s: Column) -> Column:
    return F.regexp_replace(F.trim(s), r'^"|"$', "")


def yarn_lock(body: Column) -> Column:
    """Entries of a yarn.lock (classic and newer syntax), one per entry block."""
    blocks = F.split(_text(body), r"\n(?=\S)")

    def header(b: Column) -> Column:
        return F.rtrim(F.substring_index(b, "\n", 1))

    def is_entry(b: Column) -> Column:
        h = header(b)
        return h.endswith(":") & ~h.startswith("#") & (h != "__metadata:")

    def to_entry(b: Column) -> Column:
        h = header(b)
        specs = F.transform(F.split(_unquote(F.substr(h, F.lit(1), F.length(h) - 1)), ","), _unquote)
        first = specs[0]
        name = F.when(first.rlike("^.+@"), F.regexp_extract(first, r"^(.+)@", 1)).otherwise(first)
        version = F.nullif(F.regexp_extract(b, r'\n[ \t]+version:?[ \t]+"?([^"\n]*?)"?[ \t]*(\n|$)', 1), F.lit(""))
        workspace = F.exists(specs, lambda sp: sp.contains("@workspace:"))
        return F.struct(_dep(name, version, version).alias("dep"), workspace.alias("workspace"))

    entries = F.transform(F.filter(blocks, is_entry), to_entry)
    deps = F.transform(F.filter(entries, lambda e: ~e["workspace"]), lambda e: e["dep"])
    # in this format every line without indent is a comment or opens an entry
    formatted = F.forall(blocks, lambda b: (header(b) == "") | header(b).startswith("#") | header(b).endswith(":"))
    return _parsed(~body.rlike(_BINARY) & formatted, deps)


# --- requirements.txt ---------------------------------------------------------------------

_REQ_NAME = r"^([A-Za-z0-9._-]+)"


def requirements(body: Column) -> Column:
    """Requirement lines of a requirements.txt; only ``==`` pins count as versions."""
    text = F.regexp_replace(_text(body), r"\\\n", " ")
    lines = F.transform(F.split(text, "\n"), lambda ln: F.regexp_replace(ln, r"^\s+|(^|\s)#.*$|\s+$", ""))
    kept = F.filter(
        lines,
        lambda ln: (ln != "") & ~ln.startswith("-") & ~ln.startswith(".") & ~ln.startswith("/")
        & ~ln.contains("://"),
    )

    def to_dep(ln: Column) -> Column:
        raw_name = F.regexp_extract(ln, _REQ_NAME, 1)
        rest = F.substr(ln, F.length(raw_name) + 1)
        rest = F.regexp_replace(rest, r"^\s*\[[^\]]*\]", "")
        rest = F.substring_index(rest, ";", 1)
        rest = F.regexp_replace(rest, r"--hash[=\s]\S*", "")
        spec = F.nullif(F.regexp_replace(rest, r"\s+", ""), F.lit(""))
        version = F.when(spec.rlike(r"^==[^=,*]+$"), F.substr(spec, F.lit(3)))
        return F.struct(
            _dep(normalize_pypi_name(raw_name), spec, version).alias("dep"), (raw_name != "").alias("named")
        )

    parsed = F.transform(kept, to_dep)
    readable = ~body.rlike(_BINARY) & F.forall(parsed, lambda p: p["named"])
    return _parsed(readable, F.transform(parsed, lambda p: p["dep"]))


# --- poetry.lock ------------------------------------------------------------------------------

def poetry_lock(body: Column) -> Column:
    """Locked packages of a poetry.lock, one per ``[[package]]`` table."""
    tables = F.split(_text(body), r"\n(?=\[)")
    packages = F.filter(tables, lambda t: F.rtrim(F.substring_index(t, "\n", 1)) == "[[package]]")

    def to_dep(t: Column) -> Column:
        name = F.regexp_extract(t, r"""(?m)^name\s*=\s*["']([^"'\n]*)["']""", 1)
        version = F.nullif(F.regexp_extract(t, r"""(?m)^version\s*=\s*["']([^"'\n]*)["']""", 1), F.lit(""))
        return _dep(normalize_pypi_name(name), version, version)

    # in this format the first line that says anything opens a table or sets a key
    first = F.regexp_extract(_text(body), r"(?m)^[ \t]*([^\s#].*)$", 1)
    formatted = (first == "") | first.rlike(r"""^(\[|[\w."'-]+\s*=)""")
    return _parsed(~body.rlike(_BINARY) & formatted, F.transform(packages, to_dep))


PARSERS = {
    "package.json": package_json,
    "package-lock.json": package_lock,
    "yarn.lock": yarn_lock,
    "requirements.txt": requirements,
    "poetry.lock": poetry_lock,
}


def parse_manifests(manifests: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """Per manifest: ``manifest_id, path, format, ecosystem, readable, deps``.

    One scan: each row's file name selects its parser inside a single ``CASE`` (only the
    matching branch is evaluated), so the corpus is read once whatever the mix of formats.
    Only nested-layout lockfiles reach the Python walk; every other row hands it a null.
    Manifests of an unknown format are kept with ``readable`` false and no dependencies.
    """
    typed = manifests.withColumn("format", file_format(F.col("path")))
    if formats is not None:
        typed = typed.filter(F.col("format").isin(formats))
    body = F.col("body")
    unknown = F.struct(F.lit(False).alias("readable"), F.lit(None).cast(DEPS).alias("deps"),
                       F.lit(False).alias("walk"))
    choice = None
    ecosystem = None
    for fmt in formats or FORMATS:
        cond = F.col("format") == fmt
        choice = (F.when(cond, PARSERS[fmt](body)) if choice is None else choice.when(cond, PARSERS[fmt](body)))
        eco = F.lit(ECOSYSTEM_OF[fmt])
        ecosystem = F.when(cond, eco) if ecosystem is None else ecosystem.when(cond, eco)
    parsed = typed.select(
        "manifest_id", "path", "format", "body", ecosystem.alias("ecosystem"), choice.otherwise(unknown).alias("p")
    )
    deps = F.col("p.deps")
    if formats is None or "package-lock.json" in formats:
        walked = _nested_lock_deps_udf()(F.when(F.col("p.walk"), body))
        deps = F.when(F.col("p.walk"), F.coalesce(walked, F.array().cast(DEPS))).otherwise(deps)
    return parsed.select(
        "manifest_id", "path", "format", "ecosystem", F.col("p.readable").alias("readable"), deps.alias("deps"),
    )


def dependencies(parsed: DataFrame) -> DataFrame:
    """One row per dependency of every readable manifest (repeats kept).

    Unreadable manifests carry a null ``deps`` array.  ``explode_outer`` followed by a null
    filter is used instead of ``explode``: for ``explode`` Catalyst infers a
    ``size(deps) > 0`` filter below the generator, which would run the whole parse twice.
    """
    return parsed.select(
        "manifest_id", "format", "ecosystem", F.explode_outer("deps").alias("d")
    ).filter(F.col("d").isNotNull()).select(
        "manifest_id", "format", "ecosystem", "d.package_name", "d.spec", "d.version"
    )


def dependencies_with_manifests(parsed: DataFrame) -> DataFrame:
    """Dependency rows (``is_dep`` true) plus one marker row per readable manifest
    (``is_dep`` false, null package), so per-manifest totals that must include manifests
    without dependencies need only this one pass over the corpus."""
    marker = F.array(F.struct(
        F.lit(None).cast("string").alias("package_name"), F.lit(None).cast("string").alias("spec"),
        F.lit(None).cast("string").alias("version"), F.lit(False).alias("is_dep"),
    ))
    flagged = F.transform("deps", lambda d: d.withField("is_dep", F.lit(True)))
    rows = explode_present(parsed, ["manifest_id", "format", "ecosystem"],
                           F.when(F.col("readable"), F.concat(marker, flagged)), "d")
    return rows.select("manifest_id", "format", "ecosystem", "d.package_name", "d.spec", "d.version", "d.is_dep")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Manifests that yield nothing because of their name or body, with the reason."""
    return parsed.filter(~F.col("readable")).select(
        "manifest_id", "path",
        F.when(F.col("format").isin(FORMATS), F.lit("unreadable body")).otherwise(F.lit("unknown format"))
        .alias("reason"),
    )
