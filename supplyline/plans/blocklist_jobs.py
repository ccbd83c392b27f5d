"""Jobs over the stored blocklist (``blocklist_cache``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from supplyline.operators import blocklist as bl
from supplyline.plans.common import Tables
from supplyline.plans.sql_parts import MAL_ID, pkg_key, utc_date


def blocklist_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, undated entries, block-time range (the sync high-water mark), package count."""
    return bl.status(Tables(spark, data_dir).blocklist_cache)


def blocklist_search(
    spark: SparkSession, data_dir: str, name: str | None = "loader", version: str | None = None,
    source: str | None = None, reason: str | None = "MAL-ID*",
    since: _dt.date | str | None = "2026-01-10", until: _dt.date | str | None = "2026-01-20",
    limit: int = 50, offset: int = 100,
) -> DataFrame:
    """One page of entries matching the filters, newest first, numbered from offset + 1."""
    matches = bl.search(Tables(spark, data_dir).blocklist_cache, name, version, source, reason, since, until)
    return bl.search_page(matches, limit, offset)


def blocklist_histogram(spark: SparkSession, data_dir: str, source: str | None = bl.DEFAULT_SOURCE, **filters) -> DataFrame:
    """Entries per UTC day with the peak, under the default source filter."""
    matches = bl.search(Tables(spark, data_dir).blocklist_cache, source=source, **filters)
    return bl.daily_histogram(matches).select("day", "n", "peak")


def blocklist_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason facets with MAL advisory ids folded into one bucket."""
    return bl.reason_facets(Tables(spark, data_dir).blocklist_cache)


def blocklist_weekly_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per ISO week and reason bucket, to see campaigns rise and fade."""
    return bl.weekly_reasons(Tables(spark, data_dir).blocklist_cache)


def package_block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per blocked package: entries, versions, whole-package flag, first and last block, sources."""
    return bl.package_summary(Tables(spark, data_dir).blocklist_cache)


def blocked_package_ranking(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` packages with the most entries in each ecosystem, to spot mass-published campaigns."""
    return bl.top_packages(bl.package_summary(Tables(spark, data_dir).blocklist_cache), k)


def daily_histogram_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per UTC day and detection source."""
    return bl.daily_by(Tables(spark, data_dir).blocklist_cache, "source").select("day", "source", "n")


def daily_histogram_by_ecosystem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and whole-package entries per UTC day and ecosystem."""
    return bl.daily_by(Tables(spark, data_dir).blocklist_cache, "ecosystem").select(
        "day", "ecosystem", "n", "whole_package"
    )


def daily_new_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: dated entries and packages blocked for the first time."""
    return bl.daily_new_packages(Tables(spark, data_dir).blocklist_cache)


def blocklist_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored entries with how many times each is stored."""
    return bl.dedup(Tables(spark, data_dir).blocklist_cache)


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages and entries per combination of detection sources."""
    return bl.source_overlap(Tables(spark, data_dir).blocklist_cache)


def approx_distinct_blocked_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact entry count and a sketch estimate of distinct blocked packages."""
    return bl.approx_daily_packages(Tables(spark, data_dir).blocklist_cache)


# --- Reference SQL (DuckDB) for tests -----------------------------------------------------


_KEYED = f"(SELECT *, {pkg_key()} AS pkg FROM blocklist_cache)"

BLOCKLIST_STATUS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_entries,
       CAST(count(*) FILTER (WHERE blocked_at IS NULL) AS BIGINT) AS n_undated,
       min(blocked_at) AS min_blocked_at, max(blocked_at) AS max_blocked_at,
       CAST((SELECT count(*) FROM (SELECT DISTINCT ecosystem, pkg FROM {_KEYED})) AS BIGINT) AS n_packages
FROM blocklist_cache
"""

BLOCKLIST_SEARCH_SQL = f"""
WITH m AS (
  SELECT * FROM blocklist_cache
  WHERE strpos(lower(package_name), 'loader') > 0
    AND len(list_filter(coalesce(reasons, []), lambda r: regexp_full_match(r, {MAL_ID}))) > 0
    AND {utc_date('blocked_at')} BETWEEN DATE '2026-01-10' AND DATE '2026-01-20'
), o AS (
  SELECT *, row_number() OVER (ORDER BY blocked_at DESC NULLS LAST, ecosystem ASC NULLS LAST,
      package_name ASC NULLS LAST, version ASC NULLS LAST, scope ASC NULLS LAST, source ASC NULLS LAST,
      coalesce(array_to_string(reasons, '; '), '') ASC, reasons IS NULL) AS rn
  FROM m
)
SELECT CAST(rn AS BIGINT) AS row_no, ecosystem, package_name, version, scope, source, blocked_at, reasons
FROM o WHERE rn > 100 AND rn <= 150
"""

BLOCKLIST_HISTOGRAM_SQL = f"""
WITH d AS (
  SELECT {utc_date('blocked_at')} AS day, CAST(count(*) AS BIGINT) AS n
  FROM blocklist_cache WHERE source = 'vendor' AND blocked_at IS NOT NULL GROUP BY 1
)
SELECT day, n, max(n) OVER () AS peak FROM d
"""

BLOCKLIST_REASONS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, reasons FROM blocklist_cache),
e AS (SELECT rid, unnest(reasons) AS reason FROM r)
SELECT reason, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT DISTINCT rid, CASE WHEN regexp_full_match(reason, {MAL_ID}) THEN 'MAL-ID*' ELSE reason END AS reason
  FROM e WHERE reason IS NOT NULL
) GROUP BY reason
"""

BLOCKLIST_WEEKLY_REASON_TREND_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS rid, {utc_date('blocked_at')} AS day, reasons FROM blocklist_cache WHERE blocked_at IS NOT NULL
), e AS (SELECT rid, day - CAST(isodow(day) - 1 AS INTEGER) AS week, unnest(reasons) AS reason FROM r)
SELECT week, CASE WHEN regexp_full_match(reason, {MAL_ID}) THEN 'MAL-ID*' ELSE reason END AS reason,
       CAST(count(DISTINCT rid) AS BIGINT) AS n
FROM e WHERE reason IS NOT NULL GROUP BY ALL
"""

PACKAGE_BLOCK_SUMMARY_SQL = f"""
SELECT ecosystem, pkg AS package_name, CAST(count(*) AS BIGINT) AS n_entries,
       CAST(count(DISTINCT version) FILTER (WHERE version <> '') AS BIGINT) AS n_versions,
       bool_or(version IS NULL OR version = '') AS whole_package,
       min(blocked_at) AS first_blocked_at, max(blocked_at) AS last_blocked_at,
       list_sort(list_distinct(coalesce(list(source) FILTER (WHERE source IS NOT NULL), []))) AS sources
FROM {_KEYED} GROUP BY ecosystem, pkg
"""

BLOCKED_PACKAGE_RANKING_SQL = f"""
WITH s AS (SELECT ecosystem, pkg AS package_name, CAST(count(*) AS BIGINT) AS n_entries FROM {_KEYED} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ecosystem ORDER BY n_entries DESC, package_name ASC) AS rk FROM s)
SELECT ecosystem, CAST(rk AS INTEGER) AS rank, package_name, n_entries FROM r WHERE rk <= 20
"""

DAILY_HISTOGRAM_BY_SOURCE_SQL = f"""
SELECT {utc_date('blocked_at')} AS day, source, CAST(count(*) AS BIGINT) AS n
FROM blocklist_cache WHERE blocked_at IS NOT NULL GROUP BY 1, 2
"""

DAILY_HISTOGRAM_BY_ECOSYSTEM_SQL = f"""
SELECT {utc_date('blocked_at')} AS day, ecosystem, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE version IS NULL OR version = '') AS BIGINT) AS whole_package
FROM blocklist_cache WHERE blocked_at IS NOT NULL GROUP BY 1, 2
"""

DAILY_NEW_PACKAGES_SQL = f"""
WITH b AS (SELECT ecosystem, pkg, blocked_at FROM {_KEYED} WHERE blocked_at IS NOT NULL),
days AS (SELECT {utc_date('blocked_at')} AS day, count(*) AS n FROM b GROUP BY 1),
firsts AS (SELECT {utc_date('min(blocked_at)')} AS day FROM b GROUP BY ecosystem, pkg)
SELECT d.day, CAST(d.n AS BIGINT) AS n_entries,
       CAST((SELECT count(*) FROM firsts f WHERE f.day = d.day) AS BIGINT) AS n_new_packages
FROM days d
"""

BLOCKLIST_DEDUP_SQL = """
SELECT ecosystem, package_name, version, scope, source, blocked_at, reasons, CAST(count(*) AS BIGINT) AS copies
FROM blocklist_cache GROUP BY ALL
"""

SOURCE_OVERLAP_SQL = f"""
WITH p AS (
  SELECT ecosystem, pkg,
         list_sort(list_distinct(coalesce(list(source) FILTER (WHERE source IS NOT NULL), []))) AS sources,
         count(*) AS n
  FROM {_KEYED} GROUP BY ecosystem, pkg
)
SELECT sources, CAST(count(*) AS BIGINT) AS n_packages, CAST(sum(n) AS BIGINT) AS n_entries FROM p GROUP BY sources
"""
