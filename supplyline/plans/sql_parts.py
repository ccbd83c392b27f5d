"""Shared fragments of the DuckDB reference SQL that tests run beside the Spark jobs.

The reference SQL states what each job returns in plain SQL over the input tables
(registered as views under their table names), written independently of the Spark plans.
"""

def pkg_key(eco: str = "ecosystem", name: str = "package_name") -> str:
    """Package key: PyPI names lower-cased, runs of '-', '_', '.' turned into one '-'."""
    return f"(CASE WHEN {eco} = 'PyPI' THEN lower(regexp_replace({name}, '[-_.]+', '-', 'g')) ELSE {name} END)"


def utc_date(col: str) -> str:
    """UTC calendar date of a timestamp column."""
    return f"CAST(({col} AT TIME ZONE 'UTC') AS DATE)"


MAL_ID = "'MAL-[0-9]{4}-[0-9]+'"

#: Stable-version test per ecosystem (pre-release patterns).
STABLE = """NOT (CASE ecosystem
  WHEN 'npm' THEN regexp_matches(version, '^v?[0-9]+\\.[0-9]+\\.[0-9]+-')
  WHEN 'PyPI' THEN regexp_matches(version, '^[^+]*[0-9][._-]?(a|b|c|rc|alpha|beta|pre|preview|dev)[._-]?[0-9]*([._+-]|$)', 'i')
  WHEN 'Maven' THEN regexp_matches(version, '[0-9._-]((alpha|beta|milestone|rc|cr|snapshot|preview|ea)[._-]?[0-9]*|[abm][0-9]+)([._-]|$)', 'i')
  ELSE false END)"""

def iso_ts(s: str) -> str:
    """ISO 8601 text to a UTC timestamp cut to microseconds (NULL when unreadable)."""
    frac = f"rpad(coalesce(regexp_extract({s}, '^.{{19}}\\.([0-9]+)', 1), ''), 6, '0')"
    off_sign = f"(CASE WHEN regexp_extract({s}, '([+-])[0-9]{{2}}:[0-9]{{2}}$', 1) = '-' THEN -1 ELSE 1 END)"
    off_min = (f"coalesce(TRY_CAST(regexp_extract({s}, '([0-9]{{2}}):[0-9]{{2}}$', 1) AS INTEGER) * 60"
               f" + TRY_CAST(regexp_extract({s}, '[0-9]{{2}}:([0-9]{{2}})$', 1) AS INTEGER), 0)")
    has_off = f"regexp_matches({s}, '[+-][0-9]{{2}}:[0-9]{{2}}$')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
        f"(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') THEN "
        f"timezone('UTC', CAST(try_strptime(substr({s}, 1, 19), '%Y-%m-%dT%H:%M:%S') "
        f"+ to_microseconds(CAST(substr({frac}, 1, 6) AS BIGINT)) "
        f"- to_minutes(CASE WHEN {has_off} THEN {off_sign} * {off_min} ELSE 0 END) AS TIMESTAMP)) END)"
    )


#: Current (latest-fetch) pages with validity, as CTEs ``cur`` and ``pg``.
PAGES_CTE = """cur AS (
  SELECT ecosystem, page_no, arg_max(body, fetched_at) AS body FROM feed_pages GROUP BY ecosystem, page_no
), pg AS (
  SELECT ecosystem, page_no, body,
         coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN json_type(body, '$.items') IN ('ARRAY', 'NULL') END, false) AS valid
  FROM cur
)"""

#: Items of valid current pages as CTE ``scan`` (needs ``PAGES_CTE`` first).
SCAN_CTE = PAGES_CTE + """, it AS (
  SELECT ecosystem, page_no, CAST(pos AS INTEGER) AS pos,
         json_extract(body, '$.items[' || pos || ']') AS item
  FROM (SELECT ecosystem, page_no, body,
               unnest(range(CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT))) AS pos
        FROM pg WHERE valid)
), scan AS (
  SELECT ecosystem, page_no, pos,
         json_extract_string(item, '$.packageName') AS package_name,
         json_extract_string(item, '$.version') AS version,
         json_extract_string(item, '$.scope') AS scope,
         json_extract_string(item, '$.source') AS source,
         json_extract_string(item, '$.blockedAt') AS blocked_at_text,
         """ + iso_ts("json_extract_string(item, '$.blockedAt')") + """ AS blocked_at,
         from_json(json_extract(item, '$.reason'), '["VARCHAR"]') AS reasons,
         item
  FROM it
)"""

#: Distinct feed entries (``fe``) and ecosystems with an invalid page (``bad``).
FEED_ENTRIES_CTE = SCAN_CTE + """, fe AS (
  SELECT DISTINCT ecosystem, package_name, version, scope, source, blocked_at, reasons FROM scan
), bad AS (SELECT DISTINCT ecosystem FROM pg WHERE NOT valid)"""

ENTRY_COLS = "ecosystem, package_name, version, scope, source, blocked_at, reasons"


def same_entry(a: str, b: str) -> str:
    """SQL condition: two aliases hold the same entry (seven columns, nulls equal)."""
    cols = ["ecosystem", "package_name", "version", "scope", "source", "blocked_at", "reasons"]
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)
