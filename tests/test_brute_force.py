"""Jobs without reference SQL, checked against plain-Python versions of the same rules."""

import json
from collections import Counter

import pytest

from supplyline.plans import dependency_jobs, registry_jobs
from tests import brute
from tests.helpers import rows_of, assert_same

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_manifest_dependencies(spark, data_root, dataset):
    folder = str(data_root / dataset)
    expected, readable = brute.dependencies(folder)
    actual = dependency_jobs.manifest_dependencies(spark, folder)
    assert_same(rows_of(actual), Counter(expected), dataset)
    summary = dependency_jobs.bulk_check_summary(spark, folder)
    assert {r["manifest_id"]: r["format"] for r in summary.collect()} == readable


@pytest.mark.parametrize("fmt,job", [
    ("package.json", dependency_jobs.package_json_deps), ("package-lock.json", dependency_jobs.package_lock_deps),
    ("yarn.lock", dependency_jobs.yarn_lock_deps), ("requirements.txt", dependency_jobs.requirements_deps),
    ("poetry.lock", dependency_jobs.poetry_lock_deps),
])
def test_each_format(spark, odd, fmt, job):
    expected = Counter(r for r in brute.dependencies(odd)[0] if r[1] == fmt)
    assert sum(expected.values()) > 0
    assert_same(rows_of(job(spark, odd)), expected, fmt)


@pytest.mark.parametrize("dataset", DATASETS)
def test_maven_and_simple_index_versions(spark, data_root, dataset):
    folder = str(data_root / dataset)
    assert_same(rows_of(registry_jobs.maven_versions(spark, folder)), Counter(brute.maven_versions(folder)), "maven")
    assert_same(rows_of(registry_jobs.pypi_simple_versions(spark, folder)),
                Counter(brute.pypi_simple_versions(folder)), "simple")


def test_heavy_hitters_bounds(spark, sf001):
    deps, readable = brute.dependencies(sf001)
    m = len(readable)
    true = brute.group_counts(((d[2], d[3]), d[0]) for d in deps)
    got = {(r["ecosystem"], r["package_name"]): r["n_manifests"]
           for r in dependency_jobs.approx_dependency_heavy_hitters(spark, sf001).collect()}
    for key, n in true.items():
        if n >= 0.01 * m:
            assert key in got
    for key, est in got.items():
        assert true[key] >= 0.009 * m and abs(est - true[key]) <= 0.001 * m
