"""Registry document parsers on hand-written documents."""

import datetime as dt

from supplyline.schemas import REGISTRY_DOCS
from supplyline.sources import registry_docs as rd

T0 = dt.datetime(2026, 3, 1)


def docs(spark, rows):
    data = [(i, reg, kind, eco, name, T0 + dt.timedelta(seconds=s), body)
            for i, (reg, kind, eco, name, s, body) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, REGISTRY_DOCS)


NPM_DOC = ('{"dist-tags":{"latest":"1.0.0"},"time":{"created":"2025-01-01T00:00:00Z",'
           '"1.0.0":"2026-01-01T00:00:00Z"},"versions":{"1.0.0":{"scripts":{"postinstall":"x"}},'
           '"0.9.0":{"scripts":{"test":"jest"}}}}')


def test_npm_versions_and_flags(spark):
    df = docs(spark, [("public", "npm_json", "npm", "a", 0, NPM_DOC)])
    rows = {r["version"]: r for r in rd.npm_versions(df).collect()}
    assert set(rows) == {"1.0.0", "0.9.0"}
    assert rows["1.0.0"]["published_at"] == dt.datetime(2026, 1, 1)
    assert rows["0.9.0"]["published_at"] is None
    flags = {r["version"]: (r["latest"], r["scripts"]) for r in rd.npm_version_flags(df).collect()}
    assert flags == {"1.0.0": (True, True), "0.9.0": (False, False)}


def test_npm_latest_fetch_and_quarantine(spark):
    old = '{"versions":{"1.0.0":{}}}'
    new = '{"versions":{"1.0.0":{},"1.1.0":{}}}'
    df = docs(spark, [
        ("public", "npm_json", "npm", "a", 0, old), ("public", "npm_json", "npm", "a", 9, new),
        ("curated", "npm_json", "npm", "a", 0, "Internal Server Error"),
    ])
    assert sorted(r["version"] for r in rd.npm_versions(df).collect()) == ["1.0.0", "1.1.0"]
    q = rd.npm_quarantine(df).collect()
    assert [(r["registry"], r["package_name"]) for r in q] == [("curated", "a")]


def test_pypi_versions(spark):
    body = ('{"releases":{"1.0":[{"upload_time_iso_8601":"2026-01-02T00:00:00Z"},'
            '{"upload_time_iso_8601":"2026-01-01T00:00:00Z"}],"1.1":[]}}')
    rows = {r["version"]: r for r in rd.pypi_versions(docs(spark, [("public", "pypi_json", "PyPI", "My_Pkg", 0, body)])).collect()}
    assert rows["1.0"]["published_at"] == dt.datetime(2026, 1, 1)
    assert rows["1.1"]["published_at"] is None
    assert rows["1.0"]["package_name"] == "my-pkg"


def test_pypi_simple_versions(spark):
    body = ('<a href="x">my_pkg-1.0-py3-none-any.whl</a><a href="y">my-pkg-1.0.tar.gz</a>'
            '<a href="z">my-pkg-2.0rc1.zip</a>')
    rows = rd.pypi_simple_versions(docs(spark, [("curated", "pypi_simple", "PyPI", "my-pkg", 0, body)])).collect()
    assert sorted(r["version"] for r in rows) == ["1.0", "2.0rc1"]


def test_maven_versions_keep_text_and_quarantine_bad_xml(spark):
    good = ("<metadata><versioning><latest>9</latest><versions><version>1.10</version>"
            "<version>1.1</version></versions></versioning></metadata>")
    df = docs(spark, [
        ("public", "maven_metadata", "Maven", "g:a", 0, good),
        ("curated", "maven_metadata", "Maven", "g:a", 0, "<metadata><versioning><versions><version>1.0"),
    ])
    assert sorted(r["version"] for r in rd.maven_versions(df).collect()) == ["1.1", "1.10"]
    assert [r["registry"] for r in rd.maven_quarantine(df).collect()] == ["curated"]


def test_maven_timestamps_and_dates(spark):
    search = '{"response":{"docs":[{"v":"1.10","timestamp":1767225600000},{"v":"1.10","timestamp":1767312000000}]}}'
    meta = "<metadata><versioning><versions><version>1.10</version><version>2.0</version></versions></versioning></metadata>"
    df = docs(spark, [("public", "maven_search", "Maven", "g:a", 0, search),
                      ("public", "maven_metadata", "Maven", "g:a", 0, meta)])
    ts = rd.maven_timestamps(df).collect()
    assert [(r["version"], r["published_at"]) for r in ts] == [("1.10", dt.datetime(2026, 1, 1))]
    dates = {r["version"]: r["published_at"] for r in rd.attach_publish_dates(df).collect()}
    assert dates == {"1.10": dt.datetime(2026, 1, 1), "2.0": None}
