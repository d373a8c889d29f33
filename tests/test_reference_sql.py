"""Each job with a reference SQL file returns what the SQL returns, on two table sets."""

import pytest

from jobmarket import jobs
from jobmarket.sql import load_all

from .conftest import duck_rows, spark_rows

SQL = load_all()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(root, SQL[name])
    assert got == want
