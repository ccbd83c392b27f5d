"""Input that is unusual but readable counts; error pages in place of files do not."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from supplyline.session import ensure_utc
from supplyline.sources import manifests, registry_docs


def _parsed(spark, path, body):
    ensure_utc(spark)
    row = manifests.parse_manifests(spark.createDataFrame([(1, path, body)], "manifest_id long, path string, body string"))
    found = row.select("readable", F.transform("deps", lambda d: F.concat_ws("=", d["package_name"], d["version"])).alias("deps")).first()
    return found["readable"], found["deps"]


def test_repeated_json_keys_keep_the_last_value(spark):
    assert _parsed(spark, "package.json", '{"dependencies": {"a": "1.0.0", "a": "2.0.0"}}') == (True, ["a=2.0.0"])


def test_requirements_with_tabs_and_byte_order_mark(spark):
    assert _parsed(spark, "requirements.txt", "﻿a==1\n\t\n\tb==2\t\n") == (True, ["a=1", "b=2"])


def test_error_pages_saved_as_lockfiles_are_unreadable(spark):
    # error pages made up for this test
    assert not _parsed(spark, "yarn.lock", "<html>\n<body>Not found</body>\n</html>")[0]
    assert not _parsed(spark, "poetry.lock", '{"error": "not found"}')[0]
    assert _parsed(spark, "yarn.lock", '# yarn lockfile v1\n\n"a@^1":\n  version "1.2"\n') == (True, ["a=1.2"])
    assert _parsed(spark, "poetry.lock", '# made\n[[package]]\nname = "a"\nversion = "1"\n') == (True, ["a=1"])


def _docs(spark, rows):
    return spark.createDataFrame(
        [(i, "public", kind, eco, name, None, body) for i, (kind, eco, name, body) in enumerate(rows)],
        "doc_id long, registry string, kind string, ecosystem string, package_name string, fetched_at timestamp, body string",
    )


def test_maven_versions_keep_spaces_and_refuse_text_behind_the_root(spark):
    good = "<metadata><versioning><versions><version> 1.0 </version></versions></versioning></metadata>"
    docs = _docs(spark, [("maven_metadata", "Maven", "g:a", good + "\n<!-- end -->"), ("maven_metadata", "Maven", "g:b", good + "<oops")])
    assert [(r["package_name"], r["version"]) for r in registry_docs.maven_versions(docs).collect()] == [("g:a", " 1.0 ")]


def test_spellings_of_one_project_give_one_list(spark):
    ensure_utc(spark)
    docs = _docs(spark, [("pypi_json", "PyPI", name, '{"releases": {"1.0": []}}') for name in ("My_Pkg", "my-pkg")])
    assert [(r["package_name"], r["version"]) for r in registry_docs.pypi_versions(docs).collect()] == [("my-pkg", "1.0")]
