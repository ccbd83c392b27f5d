"""Jobs built on parsed dependencies and documents, checked with plain Python, plus the
error bounds of the approximate jobs."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from supplyline.plans import blocklist_jobs, dependency_jobs, registry_jobs, version_jobs
from tests import brute
from tests.helpers import assert_same, rows_of

DATASETS = ["sf0.01", "odd"]


def _key(eco, name):
    return brute.norm(name) if eco == "PyPI" else name


def _curated(folder):
    vk = {(r["ecosystem"], _key(r["ecosystem"], r["package_name"]), r["version"])
          for r in brute.table(folder, "curated_versions")}
    return vk, {(e, p) for e, p, _ in vk}


@pytest.mark.parametrize("dataset", DATASETS)
def test_bulk_check_and_rankings(spark, data_root, dataset):
    folder = str(data_root / dataset)
    deps, _ = brute.dependencies(folder)
    vk, pk = _curated(folder)

    def status(d):
        key = (d[2], _key(d[2], d[3]))
        if d[5] is not None and (*key, d[5]) in vk:
            return "exact"
        return "package_only" if key in pk else "missing"

    checked = [(*d, status(d)) for d in deps]
    assert_same(rows_of(dependency_jobs.bulk_check(spark, folder)), Counter(checked), "bulk_check")

    missing = defaultdict(lambda: [set(), 0])
    for d in checked:
        if d[6] == "missing":
            missing[(d[2], d[3])][0].add(d[0])
            missing[(d[2], d[3])][1] += 1
    ranked = sorted(((-len(m), -n, e, p) for (e, p), (m, n) in missing.items()))[:100]
    expected = [(i + 1, e, p, -a, -b) for i, (a, b, e, p) in enumerate(ranked)]
    got = [tuple(r) for r in dependency_jobs.uncovered_dependency_ranking(spark, folder).orderBy("rank").collect()]
    assert got == expected

    pop = defaultdict(lambda: [set(), 0, 0, set(), set()])
    for d in deps:
        p = pop[(d[2], d[3])]
        p[0].add(d[0])
        p[1] += 1
        p[2] += d[5] is not None
        if d[5] is not None:
            p[3].add(d[5])
        p[4].add(d[1])
    expected_pop = Counter((e, n, len(a), b, c, len(v), len(f)) for (e, n), (a, b, c, v, f) in pop.items())
    assert_same(rows_of(dependency_jobs.dependency_popularity(spark, folder)), expected_pop, "popularity")


@pytest.mark.parametrize("dataset", DATASETS)
def test_exposure_and_unknown_pins(spark, data_root, dataset):
    folder = str(data_root / dataset)
    deps, _ = brute.dependencies(folder)
    entries = defaultdict(list)
    for e in brute.table(folder, "blocklist_cache"):
        entries[(e["ecosystem"], _key(e["ecosystem"], e["package_name"]))].append(e)
    expected = []
    for d in deps:
        hits = [e for e in entries.get((d[2], _key(d[2], d[3])), [])
                if not e["version"] or (d[5] is not None and e["version"] == d[5])]
        if hits:
            times = [e["blocked_at"].replace(tzinfo=None) for e in hits if e["blocked_at"] is not None]
            expected.append((d[0], d[1], d[2], d[3], d[5], any(not e["version"] for e in hits),
                             tuple(sorted({e["source"] for e in hits if e["source"] is not None})),
                             min(times) if times else None))
    assert_same(rows_of(dependency_jobs.manifest_malware_exposure(spark, folder)), Counter(expected), "exposure")

    public = defaultdict(set)
    for r in brute.table(folder, "public_versions"):
        public[(r["ecosystem"], _key(r["ecosystem"], r["package_name"]))].add(r["version"])
    unknown = defaultdict(set)
    for d in deps:
        key = (d[2], _key(d[2], d[3]))
        if d[5] is not None and key in public and d[5] not in public[key]:
            unknown[(*key, d[5])].add(d[0])
    expected_unknown = Counter((*k, len(v)) for k, v in unknown.items())
    assert_same(rows_of(dependency_jobs.pinned_versions_unknown(spark, folder)), expected_unknown, "unknown pins")


def test_drilldown_is_view_restricted_to_dependencies(spark, sf001):
    deps, _ = brute.dependencies(sf001)
    wanted = {(d[2], _key(d[2], d[3])) for d in deps}
    view = version_jobs.version_comparison(spark, sf001)
    expected = Counter(r for r in rows_of(view).elements() if (r[0], r[1]) in wanted)
    assert_same(rows_of(dependency_jobs.bulk_check_drilldown(spark, sf001)), expected, "drilldown")


@pytest.mark.parametrize("dataset", DATASETS)
def test_registry_compositions(spark, data_root, dataset):
    folder = str(data_root / dataset)
    npm = rows_of(registry_jobs.npm_versions(spark, folder))
    pypi = rows_of(registry_jobs.pypi_versions(spark, folder))
    ts = {(r[0], r[1]): r[2] for r in rows_of(registry_jobs.maven_timestamps(spark, folder))}
    maven = brute.maven_versions(folder)
    dates = Counter((p, v, ts.get((p, v))) for reg, _, p, v in maven if reg == "public")
    assert_same(rows_of(registry_jobs.attach_publish_dates(spark, folder)), dates, "dates")

    public, curated = defaultdict(list), set()
    for reg, eco, p, v, t in list(npm.elements()) + list(pypi.elements()):
        if reg == "public":
            public[(eco, p, v)].append(t)
        else:
            curated.add((eco, p, v))
    for p, v, t in dates.elements():
        public[("Maven", p, v)].append(t)
    curated |= {(eco, p, v) for reg, eco, p, v in maven if reg == "curated"}
    curated |= {(eco, p, v) for _, eco, p, v in brute.pypi_simple_versions(folder)}
    keys = set(public) | curated
    expected = Counter(
        (*k, k in public, k in curated, min((t for t in public.get(k, []) if t is not None), default=None))
        for k in keys
    )
    assert_same(rows_of(registry_jobs.registry_doc_comparison(spark, folder)), expected, "doc comparison")


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_jobs_within_bounds(spark, data_root, dataset):
    folder = str(data_root / dataset)
    per_day = defaultdict(lambda: [0, set()])
    for e in brute.table(folder, "blocklist_cache"):
        if e["blocked_at"] is not None:
            day = e["blocked_at"].astimezone(dt.timezone.utc).date()
            per_day[day][0] += 1
            per_day[day][1].add((e["ecosystem"], _key(e["ecosystem"], e["package_name"])))
    got = {r["day"]: r for r in blocklist_jobs.approx_distinct_blocked_packages(spark, folder).collect()}
    assert got.keys() == per_day.keys()
    for day, (n, pkgs) in per_day.items():
        assert got[day]["n_entries"] == n
        exact = len(pkgs)
        est = got[day]["n_packages"]
        assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact

    ages = defaultdict(list)
    for r in brute.table(folder, "public_versions"):
        if r["published_at"] is not None:
            day = r["published_at"].astimezone(dt.timezone.utc).date()
            ages[r["ecosystem"]].append((dt.date(2026, 3, 1) - day).days)
    for r in version_jobs.version_age_percentiles(spark, folder).collect():
        values = ages[r["ecosystem"]]
        n = len(values)
        assert r["n"] == n
        for q, v, lo, hi in ((0.5, r["p50_days"], 0.49, 0.51), (0.9, r["p90_days"], 0.89, 0.91)):
            assert v in values
            assert sum(a < v for a in values) <= hi * n and sum(a <= v for a in values) >= lo * n


def test_comparison_report_covers_every_package(spark, sf001):
    reports = {(r["ecosystem"], r["package_name"]): r["report"]
               for r in version_jobs.comparison_report(spark, sf001).collect()}
    summary = {(r["ecosystem"], r["package_name"]): r for r in version_jobs.coverage_summary(spark, sf001).collect()}
    view = Counter((r["ecosystem"], r["package_name"]) for r in version_jobs.version_comparison(spark, sf001).collect())
    assert set(reports) == set(summary) | set(view)
    for key, text in reports.items():
        if key not in summary or not view[key]:
            continue
        s = summary[key]
        assert f"Coverage: {s['n_covered']} of {s['n_public']} public versions" in text
        assert len(text.split("\n")) == 3 + view[key]
