"""Every job with reference SQL returns exactly the rows the SQL states, on the test tables."""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows, duckdb_rows

JOB_BY_NAME = {
    "snapshot_scan": jobs.snapshot_scan_job,
}
ORDERED = {"cumulative_outcomes", "cumulative_outcomes_partial", "daily_cumulative_outcomes", "top_months",
           "top_months_partial"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    job = JOB_BY_NAME.get(name) or getattr(jobs, name)
    actual = job(spark, tables_dir).collect()
    expected = duckdb_rows(tables_dir, REFERENCE_SQL[name])
    assert_same_rows(actual, expected, ordered=name in ORDERED)
