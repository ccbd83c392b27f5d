"""Jobs comparing the public and curated registries' version tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyline.operators import versions as vs
from supplyline.operators.matching import flag
from supplyline.plans.common import Tables
from supplyline.plans.sql_parts import STABLE, pkg_key, utc_date


def _comparison_all(t: Tables) -> DataFrame:
    return vs.compare(t.public_versions, t.curated_versions, t.built_versions)


def version_comparison(spark: SparkSession, data_dir: str, n: int = 50, as_of=vs.DEFAULT_AS_OF) -> DataFrame:
    """Stable versions, newest ``n`` per package, with where each version is and its age."""
    t = Tables(spark, data_dir)
    return vs.version_comparison(t.public_versions, t.curated_versions, t.built_versions, n=n, as_of=as_of)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package: share of all public versions carried, built and mirrored."""
    return vs.coverage_summary(_comparison_all(Tables(spark, data_dir)))


def ecosystem_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated coverage rolled up per ecosystem, built and mirrored."""
    return vs.ecosystem_coverage(vs.coverage_summary(_comparison_all(Tables(spark, data_dir))))


def coverage_by_publish_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated coverage per ecosystem and UTC publish year."""
    return vs.coverage_by_year(_comparison_all(Tables(spark, data_dir)))


def coverage_gaps(spark: SparkSession, data_dir: str, n: int = 50, as_of=vs.DEFAULT_AS_OF) -> DataFrame:
    """Recent stable public versions the curated registry lacks, per package."""
    t = Tables(spark, data_dir)
    view = vs.version_comparison(t.public_versions, t.curated_versions, t.built_versions, n=n, as_of=as_of)
    return vs.coverage_gaps(view, t.curated_versions)


def curated_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the curated registry trails the public one, per carried package."""
    t = Tables(spark, data_dir)
    return vs.curated_lag(t.public_versions, t.curated_versions)


def version_age_percentiles(spark: SparkSession, data_dir: str, as_of=vs.DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile version age per ecosystem."""
    return vs.age_percentiles(Tables(spark, data_dir).public_versions, as_of)


def curated_build_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package, the mirrored versions newer than the newest built one, to plan rebuilds."""
    t = Tables(spark, data_dir)
    return vs.build_backlog(t.public_versions, t.curated_versions, t.built_versions)


def provenance_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built records the registry does not carry, and versions recorded as built twice."""
    t = Tables(spark, data_dir)
    return vs.provenance_consistency(t.built_versions, t.curated_versions)


def maven_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Maven package name split into group id and artifact id."""
    t = Tables(spark, data_dir)
    return vs.maven_coordinates(t.public_versions, t.curated_versions)


def comparison_report(spark: SparkSession, data_dir: str, n: int = 50, as_of=vs.DEFAULT_AS_OF) -> DataFrame:
    """Plain-text comparison and coverage per package, one report row per package."""
    t = Tables(spark, data_dir)
    view = vs.version_comparison(t.public_versions, t.curated_versions, t.built_versions, n=n, as_of=as_of)
    return vs.comparison_report(view, vs.coverage_summary(_comparison_all(t)))


def malware_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every public version flagged when it, or its whole package, is blocklisted."""
    t = Tables(spark, data_dir)
    return flag(t.public_versions, t.blocklist_cache).select(
        "ecosystem", "package_name", "version", "blocked", "whole_package", "sources",
        "first_blocked_at", "reasons",
    )


def curated_blocked_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carried versions the blocklist flags, with built or mirrored provenance."""
    t = Tables(spark, data_dir)
    carried = vs.curated_provenance(t.curated_versions, t.built_versions)
    return flag(carried, t.blocklist_cache, only_matched=True).select(
        "ecosystem", "package_name", "version", "provenance", "whole_package", "sources",
        "first_blocked_at", "reasons",
    )


# --- Reference SQL (DuckDB) for tests -----------------------------------------------------


_ALL_VERSIONS = f"""
pub AS (SELECT ecosystem, {pkg_key()} AS package_name, version, min(published_at) AS published_at
        FROM public_versions GROUP BY ALL),
cur AS (SELECT DISTINCT ecosystem, {pkg_key()} AS package_name, version FROM curated_versions),
blt AS (SELECT DISTINCT ecosystem, {pkg_key()} AS package_name, version FROM built_versions),
cmp AS (
  SELECT coalesce(p.ecosystem, c.ecosystem) AS ecosystem, coalesce(p.package_name, c.package_name) AS package_name,
         coalesce(p.version, c.version) AS version, p.version IS NOT NULL AS in_public,
         c.version IS NOT NULL AS in_curated, p.published_at
  FROM pub p FULL OUTER JOIN cur c
    ON p.ecosystem = c.ecosystem AND p.package_name = c.package_name AND p.version = c.version
),
allv AS (
  SELECT cmp.*, CASE WHEN in_curated AND b.version IS NOT NULL THEN 'built'
                     WHEN in_curated THEN 'mirrored' END AS provenance
  FROM cmp LEFT JOIN blt b
    ON cmp.ecosystem = b.ecosystem AND cmp.package_name = b.package_name AND cmp.version = b.version
)"""

_VIEW = _ALL_VERSIONS + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ecosystem, package_name
                               ORDER BY published_at DESC NULLS LAST, version DESC) AS rk
  FROM allv WHERE {STABLE}
),
view AS (
  SELECT ecosystem, package_name, version, in_public, in_curated, provenance, published_at,
         CAST(date_diff('day', {utc_date('published_at')}, DATE '2026-03-01') AS INTEGER) AS days_ago
  FROM ranked WHERE rk <= 50
)"""

VERSION_COMPARISON_SQL = "WITH " + _VIEW + " SELECT * FROM view"

_PER_PACKAGE = """
  SELECT ecosystem, package_name, CAST(count(*) AS BIGINT) AS n_public,
         CAST(count(*) FILTER (WHERE in_curated) AS BIGINT) AS n_covered,
         CAST(count(*) FILTER (WHERE provenance = 'built') AS BIGINT) AS n_built
  FROM allv WHERE in_public GROUP BY ecosystem, package_name"""

COVERAGE_SUMMARY_SQL = "WITH " + _ALL_VERSIONS + f", s AS ({_PER_PACKAGE})" + """
SELECT ecosystem, package_name, n_public, n_covered, n_built, n_covered - n_built AS n_mirrored,
       100.0 * n_covered / n_public AS pct_covered, 100.0 * n_built / n_public AS pct_built,
       100.0 * (n_covered - n_built) / n_public AS pct_mirrored
FROM s
"""

ECOSYSTEM_COVERAGE_SQL = "WITH " + _ALL_VERSIONS + f", s AS ({_PER_PACKAGE})" + """
SELECT ecosystem, CAST(count(*) AS BIGINT) AS n_packages,
       CAST(count(*) FILTER (WHERE n_covered > 0) AS BIGINT) AS n_carried,
       CAST(sum(n_public) AS BIGINT) AS n_public, CAST(sum(n_covered) AS BIGINT) AS n_covered,
       CAST(sum(n_built) AS BIGINT) AS n_built, CAST(sum(n_covered - n_built) AS BIGINT) AS n_mirrored,
       100.0 * sum(n_covered) / sum(n_public) AS pct_covered, 100.0 * sum(n_built) / sum(n_public) AS pct_built
FROM s GROUP BY ecosystem
"""

COVERAGE_BY_PUBLISH_YEAR_SQL = "WITH " + _ALL_VERSIONS + f"""
SELECT ecosystem, CAST(year({utc_date('published_at')}) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n_public, CAST(count(*) FILTER (WHERE in_curated) AS BIGINT) AS n_covered,
       CAST(count(*) FILTER (WHERE provenance = 'built') AS BIGINT) AS n_built,
       100.0 * count(*) FILTER (WHERE in_curated) / count(*) AS pct_covered
FROM allv WHERE in_public GROUP BY 1, 2
"""

COVERAGE_GAPS_SQL = "WITH " + _VIEW + """
SELECT v.ecosystem, v.package_name, v.version, v.published_at, v.days_ago,
       EXISTS (SELECT 1 FROM cur c WHERE c.ecosystem = v.ecosystem AND c.package_name = v.package_name)
         AS carried_package
FROM view v WHERE in_public AND NOT in_curated
"""

CURATED_LAG_SQL = "WITH " + _ALL_VERSIONS + f""",
considered AS (
  SELECT * FROM allv WHERE in_public AND published_at IS NOT NULL AND {STABLE}
    AND EXISTS (SELECT 1 FROM cur c WHERE c.ecosystem = allv.ecosystem AND c.package_name = allv.package_name)
),
np AS (
  SELECT ecosystem, package_name, version AS newest_public, published_at AS np_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ecosystem, package_name ORDER BY published_at DESC, version DESC) rk
    FROM considered) WHERE rk = 1
),
nc AS (
  SELECT ecosystem, package_name, version AS newest_carried, published_at AS nc_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ecosystem, package_name ORDER BY published_at DESC, version DESC) rk
    FROM considered WHERE in_curated) WHERE rk = 1
)
SELECT np.ecosystem, np.package_name, newest_public, newest_carried,
       CAST((SELECT count(*) FROM considered c WHERE c.ecosystem = np.ecosystem AND c.package_name = np.package_name
              AND (nc.nc_at IS NULL OR c.published_at > nc.nc_at)) AS BIGINT) AS n_missing_newer,
       CAST(date_diff('day', {utc_date('nc.nc_at')}, {utc_date('np.np_at')}) AS INTEGER) AS lag_days
FROM np LEFT JOIN nc ON np.ecosystem = nc.ecosystem AND np.package_name = nc.package_name
"""

PROVENANCE_CONSISTENCY_SQL = f"""
WITH b AS (SELECT ecosystem, {pkg_key()} AS package_name, version, count(*) AS copies FROM built_versions GROUP BY ALL),
c AS (SELECT DISTINCT ecosystem, {pkg_key()} AS package_name, version FROM curated_versions)
SELECT b.ecosystem, b.package_name, b.version, CAST(b.copies AS BIGINT) AS copies,
       c.version IS NOT NULL AS carried
FROM b LEFT JOIN c ON b.ecosystem = c.ecosystem AND b.package_name = c.package_name AND b.version = c.version
WHERE c.version IS NULL OR b.copies > 1
"""

CURATED_BUILD_BACKLOG_SQL = f"""
WITH p AS (SELECT ecosystem, {pkg_key()} AS package_name, version, min(published_at) AS published FROM public_versions GROUP BY ALL),
b AS (SELECT DISTINCT ecosystem, {pkg_key()} AS package_name, version FROM built_versions),
c AS (SELECT DISTINCT ecosystem, {pkg_key()} AS package_name, version FROM curated_versions),
v AS (
  SELECT c.*, p.published, b.version IS NOT NULL AS built
  FROM c JOIN p USING (ecosystem, package_name, version) LEFT JOIN b USING (ecosystem, package_name, version)
  WHERE p.published IS NOT NULL
), n AS (
  SELECT * FROM v WHERE built QUALIFY row_number() OVER (PARTITION BY ecosystem, package_name ORDER BY published DESC, version DESC) = 1
)
SELECT v.ecosystem, v.package_name, n.version AS newest_built, CAST(count(*) AS BIGINT) AS n_backlog,
       list(v.version ORDER BY v.published DESC, v.version DESC) AS versions
FROM v LEFT JOIN n USING (ecosystem, package_name)
WHERE NOT v.built AND (n.published IS NULL OR v.published > n.published)
GROUP BY v.ecosystem, v.package_name, n.version
"""

MAVEN_COORDINATES_SQL = """
SELECT package_name,
       CASE WHEN strpos(package_name, ':') > 0 THEN split_part(package_name, ':', 1) END AS group_id,
       CASE WHEN strpos(package_name, ':') > 0 THEN split_part(package_name, ':', 2) END AS artifact_id
FROM (SELECT package_name FROM public_versions WHERE ecosystem = 'Maven'
      UNION SELECT package_name FROM curated_versions WHERE ecosystem = 'Maven')
"""

#: Blocklist entries with their package key and whole-package flag, for the matching SQL.
_ENTRIES = f"""ent AS (
  SELECT ecosystem, {pkg_key()} AS pkg, version, source, blocked_at, reasons,
         (version IS NULL OR version = '') AS whole
  FROM blocklist_cache
)"""


def _matched(rows: str, key_cols: str) -> str:
    """Pairwise matching of ``rows`` (with ``rid``, ecosystem, pkg, version) against entries."""
    return f"""m AS (
  SELECT r.rid, bool_or(e.whole) AS whole_package,
         list_sort(list_distinct(coalesce(list(e.source) FILTER (WHERE e.source IS NOT NULL), []))) AS sources,
         min(e.blocked_at) AS first_blocked_at,
         list_sort(list_distinct(coalesce(flatten(list(e.reasons) FILTER (WHERE e.reasons IS NOT NULL)), []))) AS reasons
  FROM {rows} r JOIN ent e
    ON r.ecosystem = e.ecosystem AND r.pkg = e.pkg AND (e.whole OR r.version = e.version)
  GROUP BY r.rid
)"""


MALWARE_BADGES_SQL = f"""
WITH {_ENTRIES},
pv AS (SELECT row_number() OVER () AS rid, ecosystem, package_name, {pkg_key()} AS pkg, version FROM public_versions),
{_matched('pv', '')}
SELECT pv.ecosystem, pv.package_name, pv.version, m.rid IS NOT NULL AS blocked,
       coalesce(m.whole_package, false) AS whole_package, m.sources, m.first_blocked_at,
       list_filter(m.reasons, lambda x: x IS NOT NULL) AS reasons
FROM pv LEFT JOIN m ON pv.rid = m.rid
"""

CURATED_BLOCKED_VERSIONS_SQL = f"""
WITH {_ENTRIES},
cv AS (SELECT row_number() OVER () AS rid, * FROM (
         SELECT DISTINCT ecosystem, {pkg_key()} AS pkg, version FROM curated_versions)),
blt AS (SELECT DISTINCT ecosystem, {pkg_key()} AS pkg, version FROM built_versions),
{_matched('cv', '')}
SELECT cv.ecosystem, cv.pkg AS package_name, cv.version,
       CASE WHEN EXISTS (SELECT 1 FROM blt b WHERE b.ecosystem = cv.ecosystem AND b.pkg = cv.pkg
                         AND b.version = cv.version) THEN 'built' ELSE 'mirrored' END AS provenance,
       m.whole_package, m.sources, m.first_blocked_at, list_filter(m.reasons, lambda x: x IS NOT NULL) AS reasons
FROM cv JOIN m ON cv.rid = m.rid
"""
