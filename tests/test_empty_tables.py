"""Tests that every job handles empty input tables."""

import pytest

from tests.comparing import DuckDBOracle, assert_same_rows
from tillhouse.jobs import sql
from tillhouse.jobs.catalogue import JOBS

FULL_RUN_JOBS = (
    "daily_run",
    "daily_run_repeated",
    "daily_run_next_day",
    "warehouse_backfill",
)
EMPTY_INPUT_ROW_COUNTS = dict.fromkeys(FULL_RUN_JOBS, 16) | {"load_metrics": 5}


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(job_rows, empty_dir, name):
    rows = job_rows(name, empty_dir)
    if sql.is_stated(name):
        assert_same_rows(rows, DuckDBOracle(empty_dir).stated(name))
    else:
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
