"""The staged star on the golden lines, in both match modes, and its incremental reload."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starmart.plans import staged, staged_reports
from starmart.plans.staged import StagedStar
from starmart.session import new_run_dir
from starmart.sources.warehouse import TableStore
from tests.golden import export_lines


@pytest.fixture(scope="module")
def full_star(spark):
    star = StagedStar(TableStore(spark, new_run_dir(spark, "golden-full")))
    star.load(export_lines(spark))
    return star


@pytest.fixture(scope="module")
def partial_star(spark):
    star = StagedStar(TableStore(spark, new_run_dir(spark, "golden-partial")), match="partial")
    star.load(export_lines(spark))
    return star


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_table_sizes(full_star):
    counts = dict(full_star.row_counts().collect())
    assert counts == {
        "outcomes": 12, "animal_dim": 10, "date_dim": 10, "type_dim": 3,
        "outcome_dim": 4, "sex_dim": 4, "outcomes_fact": 12,
    }


def test_partial_fact_fans_out(partial_star):
    assert partial_star.table("outcomes_fact").count() == 19


def test_keys_are_dense_and_unique(full_star):
    for name, key, _, _ in staged.DIMENSIONS:
        keys = sorted(r[0] for r in full_star.table(name).select(key).collect())
        assert keys == list(range(1, len(keys) + 1)), name
    fact_keys = sorted(r[0] for r in full_star.table("outcomes_fact").select("outcomesfact_key").collect())
    assert fact_keys == list(range(1, 13))


def test_fact_keys_join_back_to_each_lines_values(full_star, spark):
    t = {n: full_star.table(n) for n in StagedStar.TABLES}
    joined = (
        full_star.fact_with_lines()
        .join(t["animal_dim"], "animal_dim_key")
        .join(t["sex_dim"], "sex_id")
        .join(t["type_dim"], "type_id")
        .select("seq", "animal_name", "color", "sex", "sterilization", "animal_type")
    )
    got = {r["seq"]: tuple(r)[1:] for r in joined.collect()}
    assert got[3] == ("*Mia", "White", "Female", "Spayed", "Cat")
    assert got[7] == (None, "White", None, None, "Bird")
    assert got[11] == ("Zed", "Gray", "Female", "Spayed", "Cat")


def test_reports_full(full_star):
    t = {n: full_star.table(n) for n in StagedStar.TABLES}
    fact = t["outcomes_fact"]
    assert _rows(staged_reports.animals_per_type(fact, t["type_dim"])) == [("Bird", 1), ("Cat", 6), ("Dog", 3)]
    assert _rows(staged_reports.multi_outcome_animals(fact, t["animal_dim"])) == [("A000001", 2), ("A000008", 2)]
    months = [tuple(r) for r in staged_reports.top_months(fact, t["date_dim"]).collect()]
    assert months == [("Feb", 2), ("Jun", 2), ("Aug", 1), ("Jan", 1), ("Jul", 1)]
    ages = dict(
        staged_reports.adopted_cats_by_age(
            fact, t["animal_dim"], t["date_dim"], t["outcome_dim"], t["type_dim"]
        ).collect()
    )
    assert ages == {"Kitten": 2, "Adult": 2, "Senior": 1, None: 2}
    running = staged_reports.cumulative_outcomes(fact, t["date_dim"], t["outcome_dim"]).collect()
    by_type = {}
    for r in running:
        by_type.setdefault(r["outcome_type"], []).append(r["cumulative_total"])
    assert by_type == {
        "Adoption": [1, 3, 5, 6, 7, 8], "Transfer": [1, 2], "Euthanasia": [1], None: [1],
    }
    dates = [r["date"] for r in running]
    assert dates == sorted(dates)


def test_reports_partial(full_star):
    t = {n: full_star.table(n) for n in StagedStar.TABLES}
    s = t["outcomes"]
    assert _rows(staged_reports.animals_per_type_partial(s, t["animal_dim"])) == [("Cat", 6), ("Dog", 2)]
    assert _rows(staged_reports.multi_outcome_animals_partial(s)) == [("A000001", 2), ("A000008", 2)]
    months = [tuple(r) for r in staged_reports.top_months_partial(s, t["date_dim"]).collect()]
    assert months == [("Feb", 2), ("Aug", 1), ("Jan", 1), ("Jul", 1), ("Mar", 1)]
    ages = dict(
        staged_reports.adopted_cats_by_age_partial(s, t["animal_dim"], t["date_dim"], t["sex_dim"]).collect()
    )
    assert ages == {"Kitten": 3, "Adult": 3, "Senior": 1, None: 2}
    running = staged_reports.cumulative_outcomes_partial(s, t["animal_dim"], t["date_dim"], t["sex_dim"]).collect()
    by_type = {}
    for r in running:
        by_type.setdefault(r["outcome_type"], []).append(r["cumulative_total"])
    assert by_type == {"Adoption": [4, 7, 9, 11, 12, 13], "Transfer": [4, 6]}


def test_partial_reports_match_materialised_partial_fact(partial_star, full_star):
    """The multiplicity algebra gives the same counts as the fanned-out fact itself."""
    p = {n: partial_star.table(n) for n in StagedStar.TABLES}
    ages = dict(
        staged_reports.adopted_cats_by_age(
            p["outcomes_fact"], p["animal_dim"], p["date_dim"], p["outcome_dim"], p["type_dim"]
        ).collect()
    )
    assert ages == {"Kitten": 3, "Adult": 3, "Senior": 1, None: 2}
    assert _rows(staged_reports.animals_per_type(p["outcomes_fact"], p["type_dim"])) == [("Cat", 6), ("Dog", 2)]


def test_rerun_adds_no_dimension_members(spark):
    star = StagedStar(TableStore(spark, new_run_dir(spark, "golden-rerun")))
    star.load(export_lines(spark))
    before = {n: sorted(tuple(r) for r in star.table(n).collect()) for n, *_ in staged.DIMENSIONS}
    star.load(export_lines(spark))
    counts = dict(star.row_counts().collect())
    assert counts["outcomes"] == 24 and counts["outcomes_fact"] == 24
    for n, *_ in staged.DIMENSIONS:
        assert sorted(tuple(r) for r in star.table(n).collect()) == before[n]
    keys = sorted(r[0] for r in star.table("outcomes_fact").select("outcomesfact_key").collect())
    assert keys == list(range(1, 25))


def test_stage_parses_and_splits(spark):
    s = {r["seq"]: r for r in staged.stage_outcomes(export_lines(spark)).collect()}
    assert s[3]["ts"] == dt.datetime(2021, 2, 28, 0, 30) and s[3]["dob"] == dt.date(2020, 2, 29)
    assert (s[1]["month"], s[1]["year"], s[1]["sex"], s[1]["sterilization"]) == ("Jan", 2020, "Male", "Intact")
    assert s[7]["sex"] is None and s[7]["sterilization"] is None and s[7]["animal_name"] is None
    assert s[8]["outcome_type"] is None and s[8]["sex"] is None
    assert s[5]["animal_name"] == 'Sir "Tom", Jr' and s[6]["animal_name"] == "Old*Bo*"


def _shuffled_columns(df, capsys):
    """The columns that each shuffle of a plan moves."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_key_lookups_shuffle_no_descriptions(full_star, spark, capsys, no_broadcast):
    lines = staged.stage_outcomes(export_lines(spark)).withColumn("outcomesfact_key", F.col("seq"))
    fact = staged.full_fact(lines, staged.dimension_tables(full_star.store), {})
    moved = _shuffled_columns(fact, capsys)
    assert moved and not [m for m in moved if "breed" in m or "animal_name" in m]
    assert fact.count() == 12


def test_single_column_lookups_shuffle_no_fanned_out_rows(full_star, spark, capsys, no_broadcast):
    lines = staged.stage_outcomes(export_lines(spark))
    fact = staged.partial_fact(lines, staged.dimension_tables(full_star.store), {})
    moved = _shuffled_columns(fact, capsys)
    assert moved and not [m for m in moved if "breed" in m and "seq" in m]
    assert fact.count() == 19


def test_members_that_differ_only_in_nulls_or_column_borders_stay_apart(spark):
    columns = ["animal_id", "animal_name", "breed", "color", "dob", "outcome_subtype"]
    rows = [("A1", "ab", "c", None, None, ""), ("A1", "a", "bc", None, None, ""), ("A1", "a", None, "bc", None, ""),
            ("A1", "a", None, "bc", None, None), (None, None, None, None, None, None)]
    stored = spark.createDataFrame(rows[:2], ", ".join(f"{c} string" for c in columns))
    batch = spark.createDataFrame(rows + rows, stored.schema)
    new, n = staged.build_dimension(batch, columns, "key", stored, start=2)
    assert n == 3 and {tuple(r)[1:] for r in new.collect()} == set(rows[2:])
    assert sorted(r.key for r in new.collect()) == [3, 4, 5]
