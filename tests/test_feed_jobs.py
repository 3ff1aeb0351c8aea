"""Each feed job against an independent DuckDB statement of its result."""

import pytest

from strata.jobs import FEED_JOBS
from strata.plans import reference_sql, reference_sql_names

from helpers import assert_same_rows

ORACLE_JOBS = [n for n in reference_sql_names() if n in FEED_JOBS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_job_matches_oracle(spark, root, name, folder):
    path = f"{root}/{folder}"
    assert_same_rows(FEED_JOBS[name](spark, path), reference_sql(name), path)
