"""Landed registry responses, parsed into version rows.

``registry_docs`` holds one row per fetched document: ``registry`` (public or curated),
``kind`` (``npm_json``, ``pypi_json``, ``pypi_simple``, ``maven_metadata``,
``maven_search``), the package and the raw body.  When a package was fetched more than
once, only the latest fetch counts (ties: the greatest ``doc_id``).  Bodies that do not
have the expected shape yield nothing and are returned by the ``*_quarantine`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.functions.generators import explode_map_present, explode_present
from supplyline.functions.names import MAVEN, NPM, PYPI, normalize_pypi_name
from supplyline.functions.timefmt import parse_iso8601

#: npm lifecycle scripts that run when a package is installed.
INSTALL_SCRIPTS = ["preinstall", "install", "postinstall"]


def latest_docs(registry_docs: DataFrame, kind: str, per_registry: bool = True) -> DataFrame:
    """The latest fetch of each package's document of ``kind``."""
    keys = ["registry", "package_name"] if per_registry else ["package_name"]
    docs = registry_docs.filter(F.col("kind") == kind)
    if kind.startswith("pypi"):  # a project's documents may spell its name differently
        docs = docs.withColumn("package_name", normalize_pypi_name(F.col("package_name")))
    order = F.struct("fetched_at", "doc_id")
    latest = docs.groupBy(*keys).agg(
        F.max_by(F.struct("doc_id", "registry", "body"), order).alias("_d")
    )
    cols = [F.col(f"_d.{c}").alias(c) for c in ("doc_id", "registry", "body") if c not in keys]
    return latest.select(*keys, *cols)


# --- npm package documents -------------------------------------------------------------

def _npm_parsed(registry_docs: DataFrame) -> DataFrame:
    docs = latest_docs(registry_docs, "npm_json").withColumn("doc", F.try_parse_json("body"))
    return docs.select(
        "doc_id", "registry", "package_name", "body",
        F.try_variant_get("doc", "$.versions", "map<string,variant>").alias("versions"),
        F.try_variant_get("doc", "$.time", "map<string,variant>").alias("time"),
        F.try_variant_get("doc", "$['dist-tags'].latest", "string").alias("latest_tag"),
    )


def npm_quarantine(registry_docs: DataFrame) -> DataFrame:
    """npm documents whose body is not a JSON object with a ``versions`` object."""
    return _npm_parsed(registry_docs).filter(F.col("versions").isNull()).select(
        "doc_id", "registry", "package_name", "body", F.lit("no versions object").alias("reason")
    )


def npm_version_rows(registry_docs: DataFrame) -> DataFrame:
    """One row per version key, with its ``time`` entry and its version object."""
    rows = explode_map_present(
        _npm_parsed(registry_docs), ["registry", "package_name", "time", "latest_tag"],
        F.col("versions"), "version", "meta",
    )
    published = F.try_variant_get(F.try_element_at(F.col("time"), F.col("version")), "$", "string")
    return rows.select(
        "registry", F.lit(NPM).alias("ecosystem"), "package_name", "version",
        parse_iso8601(published).alias("published_at"), "latest_tag", "meta",
    )


def npm_versions(registry_docs: DataFrame) -> DataFrame:
    """Versions and publish times from npm package documents of both registries."""
    return npm_version_rows(registry_docs).select("registry", "ecosystem", "package_name", "version", "published_at")


def npm_version_flags(registry_docs: DataFrame) -> DataFrame:
    """Each npm version with ``latest`` (it is the ``latest`` dist-tag) and ``scripts``
    (its version object declares an install-time lifecycle script)."""
    rows = npm_version_rows(registry_docs)
    scripts = F.map_keys(F.try_variant_get(F.col("meta"), "$.scripts", "map<string,variant>"))
    hooks = F.array(*[F.lit(s) for s in INSTALL_SCRIPTS])
    return rows.select(
        "registry", "package_name", "version",
        F.coalesce(F.col("version") == F.col("latest_tag"), F.lit(False)).alias("latest"),
        F.coalesce(F.arrays_overlap(scripts, hooks), F.lit(False)).alias("scripts"),
    )


def npm_latest_tags(registry_docs: DataFrame, registry: str = "public") -> DataFrame:
    """The ``latest`` dist-tag of each package's document (documents without one omitted)."""
    parsed = _npm_parsed(registry_docs).filter(
        (F.col("registry") == registry) & F.col("versions").isNotNull() & F.col("latest_tag").isNotNull()
    )
    return parsed.select("package_name", F.col("latest_tag").alias("latest"))


# --- PyPI JSON and simple index ------------------------------------------------------

def _pypi_parsed(registry_docs: DataFrame) -> DataFrame:
    docs = latest_docs(registry_docs, "pypi_json").withColumn("doc", F.try_parse_json("body"))
    return docs.select(
        "doc_id", "registry", "package_name", "body",
        F.try_variant_get("doc", "$.releases", "map<string,array<variant>>").alias("releases"),
    )


def pypi_quarantine(registry_docs: DataFrame) -> DataFrame:
    """PyPI JSON documents whose body has no releases object."""
    return _pypi_parsed(registry_docs).filter(F.col("releases").isNull()).select(
        "doc_id", "registry", "package_name", "body", F.lit("no releases object").alias("reason")
    )


def pypi_versions(registry_docs: DataFrame) -> DataFrame:
    """Releases and their first upload time from PyPI JSON documents."""
    rows = explode_map_present(
        _pypi_parsed(registry_docs), ["registry", "package_name"], F.col("releases"), "version", "files"
    )
    uploads = F.transform(
        "files", lambda f: parse_iso8601(F.try_variant_get(f, "$.upload_time_iso_8601", "string"))
    )
    return rows.select(
        "registry", F.lit(PYPI).alias("ecosystem"),
        normalize_pypi_name(F.col("package_name")).alias("package_name"), "version",
        F.array_min(uploads).alias("published_at"),
    )


def _file_version(name: Column) -> Column:
    """Version of a distribution file name: a wheel's second '-' field, or an sdist's text
    after the last '-' once ``.tar.gz`` or ``.zip`` is removed."""
    wheel = F.split_part(name, F.lit("-"), F.lit(2))
    sdist_base = F.regexp_replace(name, r"(\.tar\.gz|\.zip)$", "")
    sdist = F.substring_index(sdist_base, "-", -1)
    return (
        F.when(name.endswith(".whl"), wheel)
        .when(name.endswith(".tar.gz") | name.endswith(".zip"), F.when(F.instr(sdist_base, "-") > 0, sdist))
    )


def pypi_simple_versions(registry_docs: DataFrame) -> DataFrame:
    """Versions offered by simple-index pages, read from the texts of their file links."""
    docs = latest_docs(registry_docs, "pypi_simple")
    links = F.regexp_extract_all("body", F.lit(r"<a\b[^>]*>([^<]*)</a>"), F.lit(1))
    files = explode_present(docs, ["registry", "package_name"], links, "file")
    versions = files.select(
        "registry", F.lit(PYPI).alias("ecosystem"),
        normalize_pypi_name(F.col("package_name")).alias("package_name"),
        _file_version(F.trim(F.col("file"))).alias("version"),
    ).filter(F.col("version").isNotNull() & (F.col("version") != ""))
    return versions.distinct()


# --- Maven metadata and search responses -------------------------------------------

MAVEN_METADATA_SCHEMA = (
    "versioning struct<versions: struct<version: array<string>>>, _corrupt_record string"
)


def _maven_parsed(registry_docs: DataFrame) -> DataFrame:
    docs = latest_docs(registry_docs, "maven_metadata")
    parsed = F.from_xml(
        F.col("body"), MAVEN_METADATA_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"},
    )
    # the parser stops behind the root element, where only white space and comments may follow
    ended = F.col("body").rlike(r"(?s)(</metadata\s*>|<metadata[^>]*/>)(\s|<!--((?!-->).)*-->)*\z")
    return docs.select("doc_id", "registry", "package_name", "body", F.when(ended, parsed).alias("x"))


def maven_quarantine(registry_docs: DataFrame) -> DataFrame:
    """Metadata documents that are not well-formed XML."""
    return _maven_parsed(registry_docs).filter(
        F.col("x").isNull() | F.col("x._corrupt_record").isNotNull()
    ).select("doc_id", "registry", "package_name", "body", F.lit("malformed XML").alias("reason"))


def maven_versions(registry_docs: DataFrame) -> DataFrame:
    """Distinct ``<version>`` texts of ``<versioning><versions>``, exactly as written."""
    parsed = _maven_parsed(registry_docs)
    well_formed = F.col("x").isNotNull() & F.col("x._corrupt_record").isNull()
    versions = F.when(well_formed, F.array_distinct("x.versioning.versions.version"))
    rows = explode_present(parsed, ["registry", "package_name"], versions, "version")
    return rows.select("registry", F.lit(MAVEN).alias("ecosystem"), "package_name", "version")


def maven_timestamps(registry_docs: DataFrame) -> DataFrame:
    """Publish times from search responses: ``v`` and millisecond ``timestamp`` per doc."""
    docs = latest_docs(registry_docs, "maven_search", per_registry=False)
    found = F.try_variant_get(F.try_parse_json("body"), "$.response.docs", "array<variant>")
    hits = explode_present(docs, ["package_name"], found, "d")
    rows = hits.select(
        "package_name",
        F.try_variant_get("d", "$.v", "string").alias("version"),
        F.timestamp_millis(F.try_variant_get("d", "$.timestamp", "long")).alias("published_at"),
    ).filter(F.col("version").isNotNull())
    return rows.groupBy("package_name", "version").agg(F.min("published_at").alias("published_at"))


def attach_publish_dates(registry_docs: DataFrame) -> DataFrame:
    """Public Maven metadata versions with the publish time from the search responses."""
    versions = maven_versions(registry_docs).filter(F.col("registry") == "public")
    return versions.join(maven_timestamps(registry_docs), ["package_name", "version"], "left").select(
        "package_name", "version", "published_at"
    )
