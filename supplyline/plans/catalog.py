"""Every job by name, and the DuckDB reference SQL of the jobs that have one."""

from __future__ import annotations

from supplyline.plans import (
    blocklist_jobs as bj, dependency_jobs as dj, feed_jobs as fj, registry_jobs as rj, stream_jobs as sj,
    version_jobs as vj,
)

JOBS = {
    # stored blocklist
    "blocklist_status": bj.blocklist_status,
    "blocklist_search": bj.blocklist_search,
    "blocklist_histogram": bj.blocklist_histogram,
    "blocklist_reasons": bj.blocklist_reasons,
    "blocklist_weekly_reason_trend": bj.blocklist_weekly_reason_trend,
    "package_block_summary": bj.package_block_summary,
    "blocked_package_ranking": bj.blocked_package_ranking,
    "daily_histogram_by_source": bj.daily_histogram_by_source,
    "daily_histogram_by_ecosystem": bj.daily_histogram_by_ecosystem,
    "daily_new_packages": bj.daily_new_packages,
    "blocklist_dedup": bj.blocklist_dedup,
    "source_overlap": bj.source_overlap,
    "approx_distinct_blocked_packages": bj.approx_distinct_blocked_packages,
    # registries' version tables
    "version_comparison": vj.version_comparison,
    "coverage_summary": vj.coverage_summary,
    "ecosystem_coverage": vj.ecosystem_coverage,
    "coverage_by_publish_year": vj.coverage_by_publish_year,
    "coverage_gaps": vj.coverage_gaps,
    "curated_lag": vj.curated_lag,
    "version_age_percentiles": vj.version_age_percentiles,
    "provenance_consistency": vj.provenance_consistency,
    "curated_build_backlog": vj.curated_build_backlog,
    "maven_coordinates": vj.maven_coordinates,
    "comparison_report": vj.comparison_report,
    "malware_badges": vj.malware_badges,
    "curated_blocked_versions": vj.curated_blocked_versions,
    # landed feed
    "blocklist_scan": fj.blocklist_scan,
    "feed_page_validation": fj.feed_page_validation,
    "feed_export_json": fj.feed_export_json,
    "feed_duplicate_items": fj.feed_duplicate_items,
    "malware_check": fj.malware_check,
    "malware_check_json": fj.malware_check_json,
    "malware_check_table": fj.malware_check_table,
    "blocklist_report": fj.blocklist_report,
    "blocklist_incremental_sync": fj.blocklist_incremental_sync,
    "blocklist_full_resync": fj.blocklist_full_resync,
    "sync_gap_audit": fj.sync_gap_audit,
    "stale_cache_entries": fj.stale_cache_entries,
    "feed_completeness": fj.feed_completeness,
    "feed_page_quarantine": fj.feed_page_quarantine,
    "lookup_quarantine": fj.lookup_quarantine,
    # registry documents
    "npm_versions": rj.npm_versions,
    "pypi_versions": rj.pypi_versions,
    "pypi_simple_versions": rj.pypi_simple_versions,
    "maven_versions": rj.maven_versions,
    "maven_timestamps": rj.maven_timestamps,
    "attach_publish_dates": rj.attach_publish_dates,
    "npm_version_flags": rj.npm_version_flags,
    "registry_doc_comparison": rj.registry_doc_comparison,
    "install_script_blocked": rj.install_script_blocked,
    "npm_latest_blocked": rj.npm_latest_blocked,
    "registry_doc_quarantine": rj.registry_doc_quarantine,
    "registry_refresh": rj.registry_refresh,
    # manifests
    "package_json_deps": dj.package_json_deps,
    "package_lock_deps": dj.package_lock_deps,
    "yarn_lock_deps": dj.yarn_lock_deps,
    "requirements_deps": dj.requirements_deps,
    "poetry_lock_deps": dj.poetry_lock_deps,
    "manifest_dependencies": dj.manifest_dependencies,
    "manifest_quarantine": dj.manifest_quarantine,
    "bulk_check": dj.bulk_check,
    "bulk_check_summary": dj.bulk_check_summary,
    "bulk_check_drilldown": dj.bulk_check_drilldown,
    "dependency_popularity": dj.dependency_popularity,
    "approx_dependency_heavy_hitters": dj.approx_dependency_heavy_hitters,
    "uncovered_dependency_ranking": dj.uncovered_dependency_ranking,
    "pinned_versions_unknown": dj.pinned_versions_unknown,
    "dependency_version_drift": dj.dependency_version_drift,
    "manifest_malware_exposure": dj.manifest_malware_exposure,
    "manifest_exposure_summary": dj.manifest_exposure_summary,
    "npm_range_resolution": dj.npm_range_resolution,
    "dependency_action_plan": dj.dependency_action_plan,
    "unclaimed_dependency_names": dj.unclaimed_dependency_names,
    "typosquat_suspects": dj.typosquat_suspects,
    # streams
    "blocklist_stream_sync": sj.blocklist_stream_sync,
    "stream_daily_histogram": sj.stream_daily_histogram,
    "stream_reason_facets": sj.stream_reason_facets,
    "stream_curated_alerts": sj.stream_curated_alerts,
    "stream_manifest_alerts": sj.stream_manifest_alerts,
    "stream_page_state": sj.stream_page_state,
}


def _sql_constants() -> dict[str, str]:
    found = {}
    for module in (bj, vj, fj, rj, sj, dj):
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[: -len("_SQL")].lower()] = value
    return found


#: Reference SQL by job name (a constant ``<NAME>_SQL`` beside the job's code).
REFERENCE_SQL = {name: sql for name, sql in _sql_constants().items() if name in JOBS}

#: The input tables, registered as views under these names for the reference SQL.
INPUT_TABLES = [
    "feed_pages", "blocklist_cache", "public_versions", "curated_versions", "built_versions",
    "registry_docs", "manifests", "lookup_requests",
]
