"""Random snapshots: daily loads, merges, backfill, stream and probes equal their reference SQL.

Snapshots and stored dimensions are generated (made up for the test) over
three run dates with missing-value tokens, a hot placeholder id, repeated
lines, over-long ids, unknown labels and impossible dates.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from starmart import jobs
from starmart.plans import reference_sql
from starmart.schemas import RAW_COLUMNS
from tests.conftest import assert_same_rows, duckdb_rows

DAYS = [dt.date(2023, 11, 1), dt.date(2023, 11, 2), dt.date(2023, 11, 3)]

line = st.tuples(
    st.sampled_from(DAYS),
    st.sampled_from(["A000000", "A000000", "A000001", "A000002", "a000003", "A0000041", "B000009", None]),
    st.sampled_from(["*Rex", "Rex", "Mia", "", None]),
    st.one_of(
        st.builds(lambda d, h: f"2023-10-{d:02d}T{h:02d}:15:00.000", st.integers(1, 31), st.integers(0, 23)),
        st.sampled_from(["2023-02-30T10:00:00.000", "06/01/2023 10:00:00 AM", None]),
    ),
    st.sampled_from(["Oct 2023", None]),
    st.sampled_from(["2019-10-14T00:00:00.000", "2020-02-29T00:00:00.000", None]),
    st.sampled_from(["Adoption", "adoption", "Transfer", "Lost", "N/A", None]),
    st.sampled_from(["Foster", None]),
    st.sampled_from(["Cat", "Dog", "Livestock", "cat", None]),
    st.sampled_from(["Neutered Male", "Spayed Female", "Intact Female", "Unknown", "Male", None]),
    st.sampled_from(["1 year", None]),
    st.sampled_from(["Manx", "Pug"]),
    st.sampled_from(["Black", "White"]),
)
snapshots = st.lists(line, min_size=3, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=8).map(lambda extra: rows + extra)
)

QUERIES = [
    "daily_star_load", "merge_dim_type", "merge_dim_sex", "merge_dim_animals", "merge_dim_dates",
    "build_fct_outcomes", "check_not_null", "check_foreign_keys", "build_dim_sex", "build_dim_type",
    "snapshot_backfill", "snapshot_stream_load", "snapshot_delta", "conflicting_animal_versions",
    "late_arrivals", "quarantined_lines", "load_history",
]


def _write(folder, rows):
    # Every run date must have a snapshot, so each date gets at least one line.
    for i, d in enumerate(DAYS):
        if not any(r[0] == d for r in rows):
            rows = rows + [(d,) + rows[0][1:]]
    rows = sorted(rows, key=lambda r: r[0])
    cols = {"ds": pa.array([r[0] for r in rows], pa.date32())}
    cols.update({c: pa.array([r[i + 1] for r in rows], pa.string()) for i, c in enumerate(RAW_COLUMNS)})
    cols["seq"] = pa.array(range(1, len(rows) + 1), pa.int64())
    pq.write_table(pa.table(cols), os.path.join(folder, "outcome_snapshots.parquet"))
    pq.write_table(pa.table({
        "animal_id": pa.array(["A000001", "A000009"]), "name": pa.array(["Old", None]),
        "dob": pa.array([dt.date(2019, 1, 1), None], pa.date32()), "breed": pa.array(["Pug", "Manx"]),
        "color": pa.array(["Tan", None]),
    }), os.path.join(folder, "stored_animals.parquet"))
    pq.write_table(pa.table({"type_id": pa.array([1, 2, 5], pa.int32()), "animal_type": pa.array(["Dog", "Cat", None])}),
                   os.path.join(folder, "stored_types.parquet"))
    pq.write_table(pa.table({"sex_id": pa.array([1, 3], pa.int32()), "sex": pa.array(["M", "F"]),
                             "sterilization": pa.array([False, True])}), os.path.join(folder, "stored_sex.parquet"))
    pq.write_table(pa.table({
        "date_id": pa.array(["20231001"]), "date": pa.array([dt.date(2023, 10, 1)], pa.date32()),
        "year": pa.array([2023], pa.int16()), "month": pa.array([10], pa.int16()), "day": pa.array([1], pa.int16()),
    }), os.path.join(folder, "stored_dates.parquet"))
    pq.write_table(pa.table({"seq": pa.array([], pa.int64())}), os.path.join(folder, "outcome_export.parquet"))


# Each example runs the daily loads on Spark, so examples are few and failures are not shrunk.
@settings(
    max_examples=2,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(rows=snapshots)
def test_daily_jobs_equal_reference_sql(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, rows)
    ordered = {"daily_cumulative_outcomes"}
    for name in QUERIES:
        actual = getattr(jobs, name)(spark, folder).collect()
        expected = duckdb_rows(folder, reference_sql.REFERENCE_SQL[name])
        try:
            assert_same_rows(actual, expected, ordered=name in ordered)
        except AssertionError as err:
            raise AssertionError(f"{name}: {err}") from None
