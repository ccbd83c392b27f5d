"""npm ranges: known results of npm's rules, and resolution against a plain search."""

from __future__ import annotations


from pyspark.sql import functions as F

from supplyline.functions.npm_ranges import npm_intervals, semver_key
from supplyline.operators.ranges import highest_allowed, resolve_npm_ranges
from supplyline.session import ensure_checkpoint_dir

#: Versions in order of precedence; equal ones differ in build metadata only.
ORDERED = [
    "0.0.1", "0.0.3", "0.1.0", "0.2.3", "0.2.9", "1.0.0-alpha", "1.0.0-alpha.1", "1.0.0-alpha.beta", "1.0.0-beta", "1.0.0-beta.2",
    "1.0.0-beta.11", "1.0.0-rc.1", "1.0.0", "1.2.2", "1.2.3-beta.1", "1.2.3-beta.4", "1.2.3", "1.2.9", "1.9.0", "1.10.0", "2.0.0-0", "2.0.0", "2.3.4", "10.0.0",
]
#: The highest and lowest of these that npm allows for a range; None for nothing.
RANGES = {
    "": ("10.0.0", "0.0.1"), "*": ("10.0.0", "0.0.1"), "x": ("10.0.0", "0.0.1"), "1": ("1.10.0", "1.0.0"), "1.x": ("1.10.0", "1.0.0"),
    "1.2": ("1.2.9", "1.2.2"), "1.2.*": ("1.2.9", "1.2.2"), "=1.2.3": ("1.2.3", "1.2.3"), "v1.2.3": ("1.2.3", "1.2.3"), "^1.2.3": ("1.10.0", "1.2.3"),
    "^0.2.3": ("0.2.9", "0.2.3"), "^0.0.3": ("0.0.3", "0.0.3"), "^0.0": ("0.0.3", "0.0.1"), "^0": ("0.2.9", "0.0.1"), "^1.2.3-beta.2": ("1.10.0", "1.2.3-beta.4"),
    "~1.2.3": ("1.2.9", "1.2.3"), "~1": ("1.10.0", "1.0.0"), "~> 1.2": ("1.2.9", "1.2.2"), ">1": ("10.0.0", "2.0.0"), ">1.2": ("10.0.0", "1.9.0"),
    ">= 1.2.3": ("10.0.0", "1.2.3"), ">1.2.3 <2": ("1.10.0", "1.2.9"), "<1.2": ("1.0.0", "0.0.1"), "<=1.2": ("1.2.9", "0.0.1"), "<=1": ("1.10.0", "0.0.1"),
    "1.2.3 - 2.3.4": ("2.3.4", "1.2.3"), "1.2 - 2": ("2.3.4", "1.2.2"), "0.1.0 || 1.2.2": ("1.2.2", "0.1.0"), "1.2.3-beta.1": ("1.2.3-beta.1", "1.2.3-beta.1"),
    ">1.0.0-alpha <1.0.0": ("1.0.0-rc.1", "0.0.1"), "<0.0.1": None, ">*": None, "3.x": None, "<2.0.0": ("1.10.0", "0.0.1"),
}
RANGES[">1.0.0-alpha <1.0.0"] = ("1.0.0-rc.1", "1.0.0-alpha.1")
NOT_RANGES = ["latest", "next || 1", "file:../x", "git+https://example.org/x.git", "npm:other@1", "01.2.3", "1.2.3.4", "1,2", None, "https://example.org/x.tgz"]


def test_keys_sort_by_precedence(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ORDERED)], "i int, v string")
    assert [r["v"] for r in df.orderBy(semver_key(F.col("v"))).collect()] == ORDERED
    odd = spark.createDataFrame([("1.2",), ("01.2.3",), ("1.2.3-",), ("1.2.3-01",), ("x",), (None,), ("1.2.3\n",)], "v string")
    assert {r[0] for r in odd.select(semver_key(F.col("v"))).collect()} == {None}
    same = spark.createDataFrame([("1.2.3+a",), ("v1.2.3",)], "v string").select(semver_key(F.col("v")).alias("k")).distinct()
    assert same.count() == 1


def test_ranges_allow_what_npm_allows(spark):
    specs = spark.createDataFrame([("p", s) for s in [*RANGES, *NOT_RANGES]], "package_name string, spec string")
    parsed = specs.withColumn("intervals", npm_intervals(F.col("spec"))).cache()
    assert {r["spec"] for r in parsed.where("intervals IS NULL").collect()} == set(NOT_RANGES)
    # every stretch of the versions from one on: the highest allowed one must not change until the lowest is gone
    versions = spark.createDataFrame([("p", v, i) for i, v in enumerate(ORDERED)], "package_name string, version string, i int")
    lists = {f"{i:02d}": versions.where(f"i <= {i}") for i in range(len(ORDERED))}
    found = highest_allowed(parsed.where("intervals IS NOT NULL"), lists).collect()
    by_spec = {s: {r["list"]: r["version"] for r in found if r["spec"] == s} for s in RANGES}
    for spec, expected in RANGES.items():
        got = by_spec[spec]
        assert (got.get(f"{len(ORDERED) - 1:02d}"), got.get(min(got, default=""))) == (expected or (None, None)), spec


def test_resolution_counts_manifests_and_blocked_versions(spark):
    ensure_checkpoint_dir(spark)
    deps = [(1, "a", "^1.0.0"), (2, "a", "^1.0.0"), (2, "a", "^1.0.0"), (3, "a", "latest"), (3, "a", "1.0.0"), (3, "b", "*"), (4, "c", "*"), (4, "A", "*")]
    deps = spark.createDataFrame(deps, "manifest_id long, package_name string, spec string")
    versions = lambda *rows: spark.createDataFrame(rows, "ecosystem string, package_name string, version string")
    public = versions(("npm", "a", "1.0.0"), ("npm", "a", "1.1.0+1"), ("npm", "a", "1.1.0+2"), ("npm", "a", "2.0.0"), ("PyPI", "c", "1.0.0"))
    rows = resolve_npm_ranges(deps, public, versions(("npm", "a", "1.0.0")), versions(("npm", "a", "1.0.5"), ("npm", "b", ""), ("npm", "b", "x"))).collect()
    assert {tuple(r) for r in rows} == {
        ("a", "^1.0.0", 2, "1.1.0+2", "1.0.0", True), ("a", "1.0.0", 1, "1.0.0", "1.0.0", False),
        ("b", "*", 1, None, None, True), ("c", "*", 1, None, None, False), ("A", "*", 1, None, None, False),
    }
