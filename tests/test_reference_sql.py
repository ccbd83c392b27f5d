"""Each job with reference SQL returns exactly what DuckDB returns for that SQL.

The SQL is written independently of the Spark plans (pairwise matching, plain window
functions, DuckDB's own JSON functions), on the clean and on the odd data.
"""

import pytest

from supplyline.plans import blocklist_jobs
from supplyline.plans.catalog import INPUT_TABLES, JOBS, REFERENCE_SQL
from tests.helpers import assert_same, duck, rows_of

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    folder = str(data_root / dataset)
    columns, expected = duck(folder, REFERENCE_SQL[name], INPUT_TABLES)
    result = JOBS[name](spark, folder)
    assert result.columns == columns
    assert_same(rows_of(result, columns), expected, f"{name}@{dataset}")


@pytest.mark.parametrize("offset,limit", [(0, 50), (20, 7)])
def test_search_pages(spark, sf001, offset, limit):
    sql = blocklist_jobs.BLOCKLIST_SEARCH_SQL.replace(
        "rn > 100 AND rn <= 150", f"rn > {offset} AND rn <= {offset + limit}"
    )
    columns, expected = duck(sf001, sql, INPUT_TABLES)
    result = blocklist_jobs.blocklist_search(spark, sf001, offset=offset, limit=limit)
    assert sum(expected.values()) > 0
    assert_same(rows_of(result, columns), expected, "search page")
