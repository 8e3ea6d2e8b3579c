"""Tests that every job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from tests.comparing import DuckDBOracle, assert_same_rows
from tillhouse.jobs import sql
from tillhouse.jobs.catalogue import JOBS


@pytest.mark.parametrize("name", [name for name in JOBS if sql.is_stated(name)])
@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_job_matches_reference_sql(job_rows, request, folder, name):
    folder = request.getfixturevalue(folder)
    assert_same_rows(job_rows(name, folder), DuckDBOracle(folder).stated(name))
