"""Physical plans have the intended shape: no pairwise joins, pruned scans, bounded top-k."""

from supplyline.plans import blocklist_jobs, dependency_jobs, version_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = version_jobs.version_comparison(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text
    ranked = blocklist_jobs.blocked_package_ranking(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in ranked


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    text = plan(blocklist_jobs.blocklist_status(spark, sf001))
    assert "ReadSchema: struct<ecosystem:string,package_name:string,blocked_at:timestamp>" in text
    hist = plan(blocklist_jobs.blocklist_histogram(spark, sf001))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,vendor)" in hist


def test_python_runs_only_for_nested_lockfiles(spark, sf001):
    mixed = plan(dependency_jobs.manifest_dependencies(spark, sf001))
    python_nodes = [line for line in mixed.split("\n") if "ArrowEvalPython" in line]
    assert len(python_nodes) == 1
    # The walker is handed a body only where the lockfile needs the recursive walk.
    assert "CASE WHEN p" in mixed and "walk" in mixed
    for df in (dependency_jobs.package_json_deps(spark, sf001), dependency_jobs.yarn_lock_deps(spark, sf001),
               dependency_jobs.requirements_deps(spark, sf001), blocklist_jobs.blocklist_reasons(spark, sf001),
               version_jobs.version_comparison(spark, sf001)):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_manifests_are_scanned_once(spark, sf001):
    text = plan(dependency_jobs.bulk_check_summary(spark, sf001))
    scans = [line for line in text.split("\n") if "FileScan parquet" in line and "manifests" in line]
    assert len(scans) == 1
