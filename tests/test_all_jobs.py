"""Every job runs on the odd data (nulls, repeated rows, repeated keys) and keeps its schema."""

import pytest

from supplyline.plans.catalog import JOBS


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_data(spark, odd, name):
    df = JOBS[name](spark, odd)
    schema = df.schema
    df.write.format("noop").mode("overwrite").save()
    assert JOBS[name](spark, odd).schema == schema
