"""Check that every job with a reference SQL query matches DuckDB's result on the same tables."""

import pytest

from panelcast.catalog import JOBS
from tests.comparison import assert_same_rows, run_sql, get_reference_sql

# Variances of daily returns are very small, so these jobs use a tighter absolute tolerance.
ABSOLUTE_TOLERANCES = {"trailing_return_moments": 1e-14, "rolling_covariance": 1e-14}


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(get_reference_sql(job), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        JOBS[job](spark, data_dir), expected, atol=ABSOLUTE_TOLERANCES.get(job, 1e-9)
    )
