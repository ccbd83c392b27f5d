"""Jobs over the manifest corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyline.operators import advice
from supplyline.operators import dependencies as dp
from supplyline.operators import versions as vs
from supplyline.operators.ranges import resolve_npm_ranges
from supplyline.plans.common import Tables
from supplyline.session import ensure_checkpoint_dir
from supplyline.sources import manifests as mf


def _deps_of(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    parsed = mf.parse_manifests(Tables(spark, data_dir).manifests, formats=[fmt])
    return mf.dependencies(parsed)


def package_json_deps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared dependencies of every package.json, exact pins told from ranges."""
    return _deps_of(spark, data_dir, "package.json")


def package_lock_deps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved packages of every package-lock.json, both layouts, nested copies included."""
    return _deps_of(spark, data_dir, "package-lock.json")


def yarn_lock_deps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved packages of every yarn.lock, classic and newer syntax."""
    return _deps_of(spark, data_dir, "yarn.lock")


def requirements_deps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requirements of every requirements.txt; only == pins are versions."""
    return _deps_of(spark, data_dir, "requirements.txt")


def poetry_lock_deps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locked packages of every poetry.lock."""
    return _deps_of(spark, data_dir, "poetry.lock")


def _parsed(t: Tables) -> DataFrame:
    return mf.parse_manifests(t.manifests)


def manifest_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest of a mixed corpus routed to its parser; one row per dependency."""
    return mf.dependencies(_parsed(Tables(spark, data_dir)))


def manifest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifests of unknown format or with an unreadable body, with the reason."""
    return mf.quarantine(_parsed(Tables(spark, data_dir)))


def bulk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dependency checked against the curated registry: exact, package only or missing."""
    t = Tables(spark, data_dir)
    return dp.bulk_check(mf.dependencies(_parsed(t)), t.curated_versions)


def bulk_check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable manifest: dependency counts by status and the covered shares."""
    t = Tables(spark, data_dir)
    rows = mf.dependencies_with_manifests(_parsed(t))
    return dp.bulk_summary(dp.bulk_check(rows, t.curated_versions))


def bulk_check_drilldown(spark: SparkSession, data_dir: str, n: int = 50, as_of=vs.DEFAULT_AS_OF) -> DataFrame:
    """The version comparison of every package the manifests depend on."""
    t = Tables(spark, data_dir)
    view = vs.version_comparison(t.public_versions, t.curated_versions, t.built_versions, n=n, as_of=as_of)
    return dp.drilldown(view, mf.dependencies(_parsed(t)))


def dependency_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package named in the corpus: manifests, rows, pins, pinned versions and formats."""
    return dp.popularity(mf.dependencies(_parsed(Tables(spark, data_dir))))


def approx_dependency_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Packages that at least ``share`` of all readable manifests depend on, with their counts."""
    return dp.heavy_hitters(_parsed(Tables(spark, data_dir)), share)


def uncovered_dependency_ranking(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most depended-on packages the curated registry lacks entirely."""
    t = Tables(spark, data_dir)
    return dp.uncovered_ranking(dp.bulk_check(mf.dependencies(_parsed(t)), t.curated_versions), k)


def pinned_versions_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pins of versions the public registry does not list for a package it knows."""
    t = Tables(spark, data_dir)
    return dp.pinned_unknown(mf.dependencies(_parsed(t)), t.public_versions)


def dependency_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package, the pinned versions in use and how far the oldest trails the newest release."""
    t = Tables(spark, data_dir)
    return dp.version_drift(mf.dependencies(_parsed(t)), t.public_versions)


def manifest_malware_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependencies that pin a blocklisted version or name a wholly blocked package."""
    t = Tables(spark, data_dir)
    return dp.exposure(mf.dependencies(_parsed(t)), t.blocklist_cache)


def manifest_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exposed manifest: rows, packages, whole-package flag and first block time."""
    t = Tables(spark, data_dir)
    return dp.exposure_summary(dp.exposure(mf.dependencies(_parsed(t)), t.blocklist_cache))


def npm_range_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every npm range declared in a package.json resolves to, and whether it lets malware in."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    return resolve_npm_ranges(_deps_of(spark, data_dir, "package.json"), t.public_versions, t.curated_versions, t.blocklist_cache)


def dependency_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every dependency: keep it, move to a safe version, request it, or remove it."""
    t = Tables(spark, data_dir)
    return advice.action_plan(mf.dependencies(_parsed(t)), t.public_versions, t.curated_versions, t.blocklist_cache)


def unclaimed_dependency_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency names that no public registry knows, with how many manifests use them."""
    t = Tables(spark, data_dir)
    return advice.unclaimed_names(mf.dependencies(_parsed(t)), t.public_versions, t.blocklist_cache)


def typosquat_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependencies whose name is one typing slip away from a more widely used one."""
    t = Tables(spark, data_dir)
    return advice.lookalike_names(mf.dependencies(_parsed(t)), t.blocklist_cache)
