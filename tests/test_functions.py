"""Column expressions on hand-written values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supplyline.functions import (
    canonical_ecosystem, is_exact_npm_version, is_prerelease,
    maven_artifact_id, maven_group_id, normalize_pypi_name, parse_iso8601, reason_bucket,
)


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2026-01-12T07:40:28Z", dt.datetime(2026, 1, 12, 7, 40, 28)),
    ("2026-01-10T03:34:32.000Z", dt.datetime(2026, 1, 10, 3, 34, 32)),
    ("2026-01-01T23:59:59.123456789-02:00", dt.datetime(2026, 1, 2, 1, 59, 59, 123456)),
    ("2026-01-12T12:06:43+05:30", dt.datetime(2026, 1, 12, 6, 36, 43)),
    ("2026-01-12T12:06:43", dt.datetime(2026, 1, 12, 12, 6, 43)),
    ("not-a-date", None),
    ("2026-13-45T00:00:00Z", None),
    ("", None),
    ("2026-01-12T07:40:28Z\n", None),
    (" 2026-01-12T07:40:28Z", None),
    (None, None),
])
def test_parse_iso8601(spark, text, expected):
    assert one(spark, parse_iso8601, text) == expected


@pytest.mark.parametrize("reason,bucket", [
    ("MAL-2026-7", "MAL-ID*"), ("MAL-2025-123456", "MAL-ID*"), (" MAL-2026-7", " MAL-2026-7"),
    ("mal-2026-7", "mal-2026-7"), ("MAL-26-7", "MAL-26-7"), ("typosquat", "typosquat"), (None, None),
])
def test_reason_bucket(spark, reason, bucket):
    assert one(spark, reason_bucket, reason) == bucket


@pytest.mark.parametrize("eco,version,pre", [
    ("npm", "1.0.0-rc.1", True), ("npm", "2.0.0-0", True), ("npm", "1.0.0", False),
    ("npm", "1.0.0+build-1", False),
    ("PyPI", "1.0rc1", True), ("PyPI", "2.0b3", True), ("PyPI", "1.0.dev2", True),
    ("PyPI", "1.0.post1.dev2", True), ("PyPI", "1.0", False), ("PyPI", "1.0.post1", False),
    ("PyPI", "1.0+local1a", False),
    ("Maven", "1.0-SNAPSHOT", True), ("Maven", "5.0.0.M1", True), ("Maven", "2.0.0.Beta1", True),
    ("Maven", "3.0-rc-1", True), ("Maven", "31.1-jre", False), ("Maven", "4.1.0.Final", False),
    ("Maven", "5.3.0.RELEASE", False),
])
def test_prerelease(spark, eco, version, pre):
    df = spark.createDataFrame([(eco, version)], "e string, v string")
    assert df.select(is_prerelease(F.col("e"), F.col("v"))).first()[0] is pre


@pytest.mark.parametrize("name,norm", [
    ("Data_Kit", "data-kit"), ("data.kit", "data-kit"), ("Data-Kit", "data-kit"), ("a__-.b", "a-b"),
])
def test_normalize_pypi_name(spark, name, norm):
    assert one(spark, normalize_pypi_name, name) == norm


@pytest.mark.parametrize("typed,canonical", [
    ("npm", "npm"), ("NPM", "npm"), ("maven", "Maven"), ("Java", "Maven"), ("pypi", "PyPI"),
    ("PYTHON", "PyPI"), (None, "npm"), ("cargo", None), (" npm", None), ("npm ", None),
])
def test_canonical_ecosystem(spark, typed, canonical):
    assert one(spark, canonical_ecosystem, typed) == canonical


@pytest.mark.parametrize("name,group,artifact", [
    ("org.example:art", "org.example", "art"), ("g:a:extra", "g", "a"), ("noColon", None, None),
    (":a", "", "a"), ("g:", "g", ""),
])
def test_maven_coordinates(spark, name, group, artifact):
    assert one(spark, maven_group_id, name) == group
    assert one(spark, maven_artifact_id, name) == artifact


@pytest.mark.parametrize("spec,exact", [
    ("1.2.0", True), ("1.0.0-rc.1", True), ("1.0.0+build.5", True), ("1.0.0-beta.2+exp.sha", True),
    ("^1.0.0", False), ("~1.0.0", False), (">=1.0.0", False), ("*", False), ("latest", False),
    ("file:../x", False), ("npm:a@^1", False), ("1.0", False), ("1.2.0\n", False),
])
def test_exact_npm_version(spark, spec, exact):
    assert one(spark, is_exact_npm_version, spec) is exact
