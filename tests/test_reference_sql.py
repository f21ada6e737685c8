"""Every job that has reference SQL returns the same rows as DuckDB on sf0.01."""

import pytest

from tests.rows import diff
from tidyhouse import jobs
from tidyhouse.plans.reference_sql import reference_sql, reference_sql_names


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(name, spark, sf001, duck001):
    df = getattr(jobs, name)(spark, sf001)
    got = df.collect()
    cur = duck001.execute(reference_sql(name))
    want = cur.fetchall()
    assert [d[0] for d in cur.description] == df.columns
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (len(got), len(want), only_spark, only_duck)
