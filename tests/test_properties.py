"""Random feeds: the staged star's reports equal their reference SQL, and its keys are sound.

Feeds are generated (made up for the test) with missing-value tokens, a hot
placeholder id, repeated lines, impossible dates, mixed case labels and both
date dialects.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from starmart.plans import staged_reports
from starmart.plans.reference_sql import (
    ADOPTED_CATS_BY_AGE_PARTIAL_SQL,
    ADOPTED_CATS_BY_AGE_SQL,
    ANIMALS_PER_TYPE_PARTIAL_SQL,
    ANIMALS_PER_TYPE_SQL,
    CUMULATIVE_OUTCOMES_PARTIAL_SQL,
    CUMULATIVE_OUTCOMES_SQL,
    MULTI_OUTCOME_ANIMALS_PARTIAL_SQL,
    MULTI_OUTCOME_ANIMALS_SQL,
    TOP_MONTHS_PARTIAL_SQL,
    TOP_MONTHS_SQL,
)
from starmart.plans.staged import DIMENSIONS, StagedStar
from starmart.schemas import RAW_COLUMNS
from starmart.session import new_run_dir
from starmart.sources.warehouse import TableStore
from tests.conftest import assert_same_rows, duckdb_rows

MONTHS = ["Jan", "Feb", "Mar", "Dec"]
ids = st.sampled_from(["A000000", "A000000", "A000000", "A000001", "A000002", "a000002", "A0000021", None])
names = st.sampled_from(["*Rex", "Rex", "Mia", "", "NULL", None])
datetimes = st.one_of(
    st.builds(
        lambda m, d, y, h, mi, ap: f"{m:02d}/{d:02d}/{y} {h:02d}:{mi:02d}:00 {ap}",
        st.integers(1, 12), st.integers(1, 31), st.sampled_from([2019, 2020, 2021]),
        st.integers(1, 12), st.sampled_from([0, 30]), st.sampled_from(["AM", "PM"]),
    ),
    st.builds(
        lambda y, m, d: f"{y}-{m:02d}-{d:02d}T10:00:00", st.sampled_from([2019, 2020]),
        st.integers(1, 12), st.integers(1, 28),
    ),
    st.sampled_from(["02/30/2020 10:00:00 AM", "N/A", None]),
)
dobs = st.one_of(
    st.builds(lambda m, d, y: f"{m:02d}/{d:02d}/{y}", st.integers(1, 12), st.integers(1, 29),
              st.sampled_from([2008, 2009, 2019, 2020, 2021])),
    st.sampled_from(["02/29/2020", "", None]),
)
line = st.tuples(
    ids, names, datetimes,
    st.one_of(st.builds(lambda m, y: f"{m} {y}", st.sampled_from(MONTHS), st.sampled_from([2019, 2020])),
              st.sampled_from(["Mar", None])),
    dobs,
    st.sampled_from(["Adoption", "adoption", "Transfer", "Lost", "", None]),
    st.sampled_from(["Foster", None]),
    st.sampled_from(["Cat", "cat", "Dog", None]),
    st.sampled_from(["Neutered Male", "Spayed Female", "Intact Female", "Unknown", "NULL", None]),
    st.sampled_from(["1 year", None]),
    st.sampled_from(["Manx", "Pug"]),
    st.sampled_from(["Black", "White"]),
)
feeds = st.lists(line, min_size=1, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), min_size=0, max_size=10).map(lambda extra: rows + extra)
)


# Each example builds a star on Spark, so examples are few and failures are not shrunk.
@settings(
    max_examples=4,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(rows=feeds)
def test_reports_equal_reference_sql(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = {c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(RAW_COLUMNS)}
    cols["seq"] = pa.array(range(1, len(rows) + 1), pa.int64())
    pq.write_table(pa.table(cols), os.path.join(folder, "outcome_export.parquet"))
    for t in ["outcome_snapshots", "stored_animals", "stored_types", "stored_sex", "stored_dates"]:
        pq.write_table(pa.table({"x": pa.array([], pa.int64())}), os.path.join(folder, f"{t}.parquet"))

    star = StagedStar(TableStore(spark, new_run_dir(spark, "prop")))
    star.load(spark.read.parquet(os.path.join(folder, "outcome_export.parquet")))
    t = {n: star.table(n) for n in StagedStar.TABLES}
    fact, s = t["outcomes_fact"], t["outcomes"]

    assert fact.count() == len(rows)
    for name, key, _, _ in DIMENSIONS:
        keys = sorted(r[0] for r in t[name].select(key).collect())
        assert keys == list(range(1, len(keys) + 1))

    checks = [
        (staged_reports.animals_per_type(fact, t["type_dim"]), ANIMALS_PER_TYPE_SQL, False),
        (staged_reports.multi_outcome_animals(fact, t["animal_dim"]), MULTI_OUTCOME_ANIMALS_SQL, False),
        (staged_reports.top_months(fact, t["date_dim"]), TOP_MONTHS_SQL, True),
        (staged_reports.adopted_cats_by_age(fact, t["animal_dim"], t["date_dim"], t["outcome_dim"], t["type_dim"]),
         ADOPTED_CATS_BY_AGE_SQL, False),
        (staged_reports.cumulative_outcomes(fact, t["date_dim"], t["outcome_dim"]), CUMULATIVE_OUTCOMES_SQL, True),
        (staged_reports.animals_per_type_partial(s, t["animal_dim"]), ANIMALS_PER_TYPE_PARTIAL_SQL, False),
        (staged_reports.multi_outcome_animals_partial(s), MULTI_OUTCOME_ANIMALS_PARTIAL_SQL, False),
        (staged_reports.top_months_partial(s, t["date_dim"]), TOP_MONTHS_PARTIAL_SQL, True),
        (staged_reports.adopted_cats_by_age_partial(s, t["animal_dim"], t["date_dim"], t["sex_dim"]),
         ADOPTED_CATS_BY_AGE_PARTIAL_SQL, False),
        (staged_reports.cumulative_outcomes_partial(s, t["animal_dim"], t["date_dim"], t["sex_dim"]),
         CUMULATIVE_OUTCOMES_PARTIAL_SQL, True),
    ]
    for df, sql, ordered in checks:
        assert_same_rows(df.collect(), duckdb_rows(folder, sql), ordered=ordered)
