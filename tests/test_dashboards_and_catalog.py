"""Approximate dashboards against exact counts, and the declared warehouse tables."""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.plans.reference_sql import STAGED_CTES, _cleaned
from starmart.schemas import WAREHOUSE_TABLES
from tests.conftest import duckdb_rows

EXACT_ANIMALS = f"""WITH clean AS ({_cleaned('outcome_export')})
SELECT animal_type, count(DISTINCT animal_id) FROM clean GROUP BY animal_type"""

EXACT_MONTHS = f"""WITH {STAGED_CTES}
SELECT month, count(*) FROM (SELECT DISTINCT ts, month, year, monthyear FROM (
  SELECT s.ts, s.month, s.year, c.monthyear FROM staged s JOIN clean c USING (seq))) GROUP BY month"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_animals_per_type_error_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = dict(duckdb_rows(folder, EXACT_ANIMALS))
    est = dict(jobs.approx_animals_per_type(spark, folder).collect())
    assert set(est) == set(exact)
    errors = [abs(est[k] - n) / max(n, 1) for k, n in exact.items()]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    for k, n in exact.items():
        if n < 1000:
            assert abs(est[k] - n) <= 0.02 * max(n, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_top_months_error_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = dict(duckdb_rows(folder, EXACT_MONTHS))
    top = [tuple(r) for r in jobs.approx_top_months(spark, folder).collect()]
    assert len(top) == min(5, len(exact))
    for month, estimate in top:
        assert abs(estimate - exact[month]) <= 0.03 * exact[month]
    fifth = sorted(exact.values(), reverse=True)[len(top) - 1]
    returned = {m for m, _ in top}
    for month, n in exact.items():
        if n > 1.06 * fifth:
            assert month in returned
    assert [e for _, e in top] == sorted((e for _, e in top), reverse=True)


def test_create_warehouse_tables(spark, small_dir):
    listing = jobs.create_warehouse_tables(spark, small_dir).collect()
    tables = {r["table_name"] for r in listing}
    assert tables == set(WAREHOUSE_TABLES) and len(tables) == 13
    counts = {r["table_name"]: r["row_count"] for r in listing}
    stored = dict(duckdb_rows(small_dir, "SELECT 'dim_animals', count(*) FROM stored_animals UNION ALL "
                                         "SELECT 'dim_dates', count(*) FROM stored_dates"))
    assert counts["dim_animals"] == stored["dim_animals"] and counts["dim_dates"] == stored["dim_dates"]
    keys = {(r["table_name"], r["column_name"]) for r in listing if r["primary_key"]}
    assert ("dim_animals", "animal_id") in keys and ("outcomes_fact", "outcomesfact_key") in keys
