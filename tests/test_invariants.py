"""Relations that must hold between jobs, and the guards of the lookups."""

import pytest
from pyspark.sql import functions as F

from supplyline.functions import normalize_ecosystem
from supplyline.operators import blocklist as bl
from supplyline.plans import blocklist_jobs, version_jobs
from supplyline.sources.tables import read_table


def test_built_plus_mirrored_is_covered(spark, sf001):
    for r in version_jobs.coverage_summary(spark, sf001).collect():
        assert r["n_built"] + r["n_mirrored"] == r["n_covered"] <= r["n_public"]
        assert abs(r["pct_built"] + r["pct_mirrored"] - r["pct_covered"]) < 1e-9


def test_histogram_sums_to_dated_matches(spark, sf001):
    stored = read_table(spark, sf001, "blocklist_cache")
    for source in ("vendor", None):
        hist = bl.daily_histogram(bl.search(stored, source=source))
        dated = bl.search(stored, source=source).filter(F.col("blocked_at").isNotNull()).count()
        assert hist.agg(F.sum("n")).first()[0] == dated
        assert bl.histogram_peak(hist).first()["peak"] == hist.first()["peak"]


def test_facet_counts_equal_their_filters(spark, sf001):
    stored = read_table(spark, sf001, "blocklist_cache")
    facets = {r["reason"]: r["n"] for r in bl.reason_facets(stored).collect()}
    for reason in ["MAL-ID*"] + sorted(k for k in facets if k != "MAL-ID*")[:5]:
        assert bl.search(stored, reason=reason).count() == facets[reason]


def test_pages_partition_the_search_result(spark, sf001):
    stored = read_table(spark, sf001, "blocklist_cache")
    matches = bl.search(stored, name="cache", since="2025-12-01", until="2026-01-31")
    total = matches.count()
    seen = []
    for offset in range(0, total + 40, 40):
        seen += [r["row_no"] for r in bl.search_page(matches, limit=40, offset=offset).collect()]
    assert sorted(seen) == list(range(1, total + 1))


def test_sources_split_the_all_sources_histogram(spark, sf001):
    by_source = blocklist_jobs.daily_histogram_by_source(spark, sf001).groupBy("day").agg(F.sum("n").alias("n"))
    all_sources = blocklist_jobs.blocklist_histogram(spark, sf001, source=None).select("day", "n")
    assert sorted(by_source.collect()) == sorted(all_sources.collect())


def test_strict_ecosystem_rejects_unknown(spark):
    good = spark.createDataFrame([("Python",), ("java",), (None,)], "e string")
    assert [r[0] for r in good.select(normalize_ecosystem(F.col("e"))).collect()] == ["PyPI", "Maven", "npm"]
    bad = spark.createDataFrame([("Python",), ("cargo",)], "e string")
    with pytest.raises(Exception, match="unknown ecosystem: cargo"):
        bad.select(normalize_ecosystem(F.col("e"))).collect()
