"""Jobs over landed registry documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.functions.names import MAVEN
from supplyline.operators import refresh
from supplyline.plans.common import Tables
from supplyline.plans.sql_parts import iso_ts
from supplyline.session import fresh_dir
from supplyline.sources import registry_docs as rd
from supplyline.store import Store, written

VK = ["ecosystem", "package_name", "version"]


def npm_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions and publish times from the npm package documents of both registries."""
    return rd.npm_versions(Tables(spark, data_dir).registry_docs)


def pypi_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases and first upload times from the PyPI JSON documents."""
    return rd.pypi_versions(Tables(spark, data_dir).registry_docs)


def pypi_simple_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions offered by the simple-index pages, read from their file links."""
    return rd.pypi_simple_versions(Tables(spark, data_dir).registry_docs)


def maven_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions listed in the Maven metadata documents of both registries."""
    return rd.maven_versions(Tables(spark, data_dir).registry_docs)


def maven_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maven publish times from the search-service responses."""
    return rd.maven_timestamps(Tables(spark, data_dir).registry_docs)


def attach_publish_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public Maven metadata versions with their publish times from the search responses."""
    return rd.attach_publish_dates(Tables(spark, data_dir).registry_docs)


def npm_version_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each npm version with its latest-tag and install-script flags."""
    return rd.npm_version_flags(Tables(spark, data_dir).registry_docs)


def registry_doc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed document that its parser could not read, with the reason."""
    docs = Tables(spark, data_dir).registry_docs
    return (
        rd.npm_quarantine(docs).unionByName(rd.pypi_quarantine(docs)).unionByName(rd.maven_quarantine(docs))
    )


def _doc_public_curated(docs: DataFrame):
    npm = rd.npm_versions(docs)
    public = (
        npm.filter(F.col("registry") == "public").select(*VK, "published_at")
        .unionByName(rd.pypi_versions(docs).filter(F.col("registry") == "public").select(*VK, "published_at"))
        .unionByName(rd.attach_publish_dates(docs).select(F.lit(MAVEN).alias("ecosystem"), "package_name",
                                                         "version", "published_at"))
    )
    curated = (
        npm.filter(F.col("registry") == "curated").select(*VK)
        .unionByName(rd.maven_versions(docs).filter(F.col("registry") == "curated").select(*VK))
        .unionByName(rd.pypi_simple_versions(docs).select(*VK))
    )
    return public, curated


def registry_doc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public versus curated versions straight from the landed documents."""
    public, curated = _doc_public_curated(Tables(spark, data_dir).registry_docs)
    pub = public.groupBy(*VK).agg(F.min("published_at").alias("published_at")).withColumn("in_public", F.lit(True))
    cur = curated.distinct().withColumn("in_curated", F.lit(True))
    return pub.join(cur, VK, "full_outer").select(
        *VK, F.coalesce("in_public", F.lit(False)).alias("in_public"),
        F.coalesce("in_curated", F.lit(False)).alias("in_curated"), "published_at",
    )


def refresh_registries(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Refresh the version lists kept in the folder ``store`` from the landed documents.

    The first run starts from ``public_versions`` and ``curated_versions``, each later one from
    what the last has left. Beside the new ``versions`` lie ``quarantine`` (unreadable documents
    with the reason) and ``report`` (versions added and withdrawn per registry).
    """
    t, place = Tables(spark, data_dir), Store(spark, store)
    before, folder = place.current(), place.new_folder()
    stored = refresh.version_list(t.public_versions, t.curated_versions)
    if before:
        stored = spark.read.schema(stored.schema).parquet(f"{before}/versions")
    landed = refresh.version_list(*_doc_public_curated(t.registry_docs))
    versions = written(refresh.refreshed(stored, landed), f"{folder}/versions")
    registry_doc_quarantine(spark, data_dir).write.parquet(f"{folder}/quarantine")
    refresh.changes(stored, versions).write.parquet(f"{folder}/report")
    place.switch(folder)
    return versions


def registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored version lists of both registries after one refresh, in a new store."""
    return refresh_registries(spark, data_dir, fresh_dir(spark, "registry-refresh"))


# --- Reference SQL (DuckDB) for tests -----------------------------------------------------



def _latest(kind: str, keys: str = "registry, package_name") -> str:
    return f"""(SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC, doc_id DESC) AS rk
      FROM registry_docs WHERE kind = '{kind}') WHERE rk = 1)"""


_NPM_ROWS = f"""npm_docs AS (
  SELECT registry, package_name, body FROM {_latest('npm_json')}
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.versions') = 'OBJECT'
), npm_rows AS (
  SELECT registry, package_name, body, unnest(json_keys(body, '$.versions')) AS version FROM npm_docs
)"""

NPM_VERSIONS_SQL = "WITH " + _NPM_ROWS + """
SELECT registry, 'npm' AS ecosystem, package_name, version,
       """ + iso_ts("json_extract_string(body, '$.time.\"' || version || '\"')") + """ AS published_at
FROM npm_rows
"""

NPM_VERSION_FLAGS_SQL = "WITH " + _NPM_ROWS + """
SELECT registry, package_name, version,
       coalesce(version = json_extract_string(body, '$."dist-tags".latest'), false) AS latest,
       coalesce(len(list_filter(
           coalesce(json_keys(json_extract(body, '$.versions."' || version || '".scripts')), []),
           lambda k: k IN ('preinstall', 'install', 'postinstall'))) > 0, false) AS scripts
FROM npm_rows
"""

PYPI_VERSIONS_SQL = f"""
WITH d AS (
  SELECT registry, package_name, body FROM {_latest('pypi_json')}
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.releases') = 'OBJECT'
), r AS (SELECT registry, package_name, body, unnest(json_keys(body, '$.releases')) AS version FROM d),
f AS (
  SELECT registry, package_name, version,
         from_json(json_extract(body, '$.releases."' || version || '"'),
                   '[{{"upload_time_iso_8601": "VARCHAR"}}]') AS files
  FROM r
)
SELECT registry, 'PyPI' AS ecosystem, lower(regexp_replace(package_name, '[-_.]+', '-', 'g')) AS package_name,
       version, list_min(list_transform(files, lambda x: {iso_ts('x.upload_time_iso_8601')})) AS published_at
FROM f
"""

MAVEN_TIMESTAMPS_SQL = f"""
WITH d AS (SELECT package_name, body FROM {_latest('maven_search', 'package_name')} WHERE json_valid(body)),
h AS (SELECT package_name, unnest(json_extract(body, '$.response.docs[*]')) AS doc FROM d)
SELECT package_name, json_extract_string(doc, '$.v') AS version,
       min(make_timestamptz(CAST(json_extract(doc, '$.timestamp') AS BIGINT) * 1000)) AS published_at
FROM h WHERE json_extract_string(doc, '$.v') IS NOT NULL GROUP BY 1, 2
"""

PYPI_SIMPLE_VERSIONS_SQL = f"""
WITH d AS (SELECT registry, package_name, body FROM {_latest('pypi_simple')}),
f AS (SELECT registry, package_name, trim(unnest(regexp_extract_all(body, '<a\\b[^>]*>([^<]*)</a>', 1))) AS file FROM d),
v AS (
  SELECT registry, package_name,
         CASE WHEN suffix(file, '.whl') THEN split_part(file, '-', 2)
              WHEN suffix(file, '.tar.gz') OR suffix(file, '.zip') THEN
                CASE WHEN strpos(regexp_replace(file, '(\\.tar\\.gz|\\.zip)$', ''), '-') > 0
                     THEN regexp_extract(regexp_replace(file, '(\\.tar\\.gz|\\.zip)$', ''), '[^-]*$') END
         END AS version
  FROM f
)
SELECT DISTINCT registry, 'PyPI' AS ecosystem, lower(regexp_replace(package_name, '[-_.]+', '-', 'g')) AS package_name,
       version
FROM v WHERE version IS NOT NULL AND version <> ''
"""

_NPM_ENTRIES = """ent AS (
  SELECT package_name AS pkg, version AS ever, source, blocked_at, (version IS NULL OR version = '') AS whole
  FROM blocklist_cache WHERE ecosystem = 'npm'
)"""

INSTALL_SCRIPT_BLOCKED_SQL = "WITH " + _NPM_ROWS + ", " + _NPM_ENTRIES + """,
flags AS (
  SELECT package_name, version, coalesce(version = json_extract_string(body, '$."dist-tags".latest'), false) AS latest,
         coalesce(len(list_filter(
           coalesce(json_keys(json_extract(body, '$.versions."' || version || '".scripts')), []),
           lambda k: k IN ('preinstall', 'install', 'postinstall'))) > 0, false) AS scripts
  FROM npm_rows WHERE registry = 'public'
)
SELECT f.package_name, f.version, f.latest, bool_or(e.whole) AS whole_package,
       list_sort(list_distinct(coalesce(list(e.source) FILTER (WHERE e.source IS NOT NULL), []))) AS sources,
       min(e.blocked_at) AS first_blocked_at
FROM flags f JOIN ent e ON e.pkg = f.package_name AND (e.whole OR e.ever = f.version)
WHERE f.scripts
GROUP BY f.package_name, f.version, f.latest
"""

NPM_LATEST_BLOCKED_SQL = "WITH " + _NPM_ROWS + ", " + _NPM_ENTRIES + """,
tags AS (
  SELECT DISTINCT package_name, json_extract_string(body, '$."dist-tags".latest') AS latest
  FROM npm_docs WHERE registry = 'public' AND json_type(body, '$."dist-tags".latest') = 'VARCHAR'
),
cur AS (SELECT DISTINCT package_name, version FROM npm_rows WHERE registry = 'curated')
SELECT t.package_name, t.latest, bool_or(e.whole) AS whole_package,
       list_sort(list_distinct(coalesce(list(e.source) FILTER (WHERE e.source IS NOT NULL), []))) AS sources,
       min(e.blocked_at) AS first_blocked_at,
       EXISTS (SELECT 1 FROM cur c WHERE c.package_name = t.package_name AND c.version = t.latest) AS in_curated
FROM tags t JOIN ent e ON e.pkg = t.package_name AND (e.whole OR e.ever = t.latest)
GROUP BY t.package_name, t.latest
"""
