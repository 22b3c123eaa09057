"""The daily star on the golden lines: hand-offs, merges, fact, reruns and late dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import daily
from starmart.plans.daily import DailyStar
from starmart.session import new_run_dir
from starmart.sources.warehouse import TableStore
from tests.golden import snapshot_lines

D1 = dt.date(2023, 11, 1)


def _empty_star(spark, label):
    return DailyStar(TableStore(spark, new_run_dir(spark, label)))


@pytest.fixture(scope="module")
def loaded(spark):
    star = _empty_star(spark, "golden-daily")
    star.load_snapshots(snapshot_lines(spark, D1))
    return star


def test_prepare(spark):
    p = {r["seq"]: r for r in daily.prepare_outcomes(snapshot_lines(spark)).collect()}
    assert (p[3]["date_id"], p[3]["time"], p[3]["name"]) == ("20210228", "00:30:00", "Mia")
    assert p[6]["name"] == "OldBo"
    assert p[8]["outcome_type_id"] == 10
    assert (p[1]["sex"], p[1]["sterilization"]) == ("M", False)
    assert (p[7]["sex"], p[7]["sterilization"]) == (None, None)


def test_handoffs(loaded):
    s = loaded.store
    assert s.read_handoff("dim_animals", D1).count() == 9
    assert s.read_handoff("dim_dates", D1).count() == 10
    assert s.read_handoff("dim_outcome_types", D1).count() == 11
    types = sorted((r["type_id"], r["animal_type"]) for r in s.read_handoff("dim_type", D1).collect())
    assert types == [(1, "Dog"), (2, "Cat"), (3, "Bird")]
    sexes = sorted(tuple(r) for r in s.read_handoff("dim_sex", D1).select("sex_id", "sex", "sterilization").collect())
    assert sexes == [(1, "M", False), (2, "M", True), (3, "F", True), (4, None, None)]
    assert s.read_handoff("fct_outcomes", D1).count() == 12


def test_merged_animals_first_version_wins(loaded):
    animals = {r["animal_id"]: r for r in loaded.table("dim_animals").collect()}
    assert len(animals) == 8 and animals["A000008"]["color"] == "Black"


def test_fact_ids_join_back_to_labels(loaded):
    fact = loaded.store.read_handoff("fct_outcomes", D1)
    joined = fact.join(loaded.table("dim_type"), "type_id").join(loaded.table("dim_sex"), "sex_id")
    got = {r["seq"]: (r["animal_type"], r["sex"], r["sterilization"]) for r in joined.collect()}
    assert got[1] == ("Dog", "M", False) and got[3] == ("Cat", "F", True) and got[7] == ("Bird", None, None)


def test_rerun_changes_nothing(spark):
    star = _empty_star(spark, "golden-rerun")
    star.load_snapshots(snapshot_lines(spark, D1))
    snap = {n: sorted(map(tuple, star.table(n).collect()), key=str) for n in DailyStar.DIMENSIONS}
    fact = sorted(map(tuple, star.table("fct_outcomes").collect()), key=str)
    star.load_snapshots(snapshot_lines(spark, D1))
    for n in DailyStar.DIMENSIONS:
        assert sorted(map(tuple, star.table(n).collect()), key=str) == snap[n]
    assert sorted(map(tuple, star.table("fct_outcomes").collect()), key=str) == fact


def test_new_labels_numbered_after_stored_ids(spark):
    star = _empty_star(spark, "golden-types")
    star.seed(
        spark.createDataFrame([], "animal_id string, name string, dob date, breed string, color string"),
        spark.createDataFrame([(1, "Dog"), (2, "Cat"), (7, "Other")], "type_id int, animal_type string"),
        spark.createDataFrame([(1, "M", False)], "sex_id int, sex string, sterilization boolean"),
        spark.createDataFrame([], "date_id string, date date, year smallint, month smallint, day smallint"),
    )
    # A made-up second snapshot whose first line is a new label.
    first = snapshot_lines(spark, D1).where("seq = 1").withColumn("Animal Type", F.lit("Livestock")).withColumn("seq", F.lit(0).cast("long"))
    star.load_snapshots(first.unionByName(snapshot_lines(spark, D1)))
    types = sorted((r["type_id"], r["animal_type"]) for r in star.table("dim_type").collect())
    assert types == [(1, "Dog"), (2, "Cat"), (7, "Other"), (8, "Livestock"), (9, "Bird")]


def test_late_older_snapshot_keeps_newest_fact(spark):
    star = _empty_star(spark, "golden-late")
    newer = snapshot_lines(spark, dt.date(2023, 11, 3)).where("seq <= 6")
    older = snapshot_lines(spark, dt.date(2023, 11, 2))
    star.load_snapshots(newer)
    fact = sorted(r["seq"] for r in star.table("fct_outcomes").collect())
    star.load_snapshots(older)
    assert sorted(r["seq"] for r in star.table("fct_outcomes").collect()) == fact
    assert star.table("dim_animals").count() == 8


def test_batch_of_days_equals_day_by_day(spark):
    a = _empty_star(spark, "golden-days-a")
    b = _empty_star(spark, "golden-days-b")
    day1 = snapshot_lines(spark, dt.date(2023, 11, 1)).where("seq > 6")
    day2 = snapshot_lines(spark, dt.date(2023, 11, 2)).where("seq <= 8")
    a.load_snapshots(day1)
    a.load_snapshots(day2)
    b.load_snapshots(day1.unionByName(day2))
    for n in list(DailyStar.DIMENSIONS) + ["fct_outcomes"]:
        assert sorted(map(tuple, a.table(n).collect()), key=str) == sorted(map(tuple, b.table(n).collect()), key=str), n


def test_quarantine_reasons(spark):
    star = _empty_star(spark, "golden-quarantine")
    # Made-up bad lines: an 8-character id, an impossible date and an unknown label.
    bad = snapshot_lines(spark, D1).where("seq in (1, 2, 3)").withColumn(
        "Animal ID", F.when(F.col("seq") == 1, F.lit("A0000011")).otherwise(F.col("Animal ID"))
    ).withColumn(
        "DateTime", F.when(F.col("seq") == 2, F.lit("02/30/2020 10:00:00 AM")).otherwise(F.col("DateTime"))
    ).withColumn("Outcome Type", F.when(F.col("seq") == 3, F.lit("Lost")).otherwise(F.col("Outcome Type")))
    star.load_snapshots(bad)
    q = {r["seq"]: r["reason"] for r in star.store.read_handoff("quarantine", D1).collect()}
    assert q[1] == "animal_id longer than 7"
    assert q[2] == "date_id is null; time is null"
    assert q[3] == "outcome_type_id is null"
    assert star.table("fct_outcomes").count() == 0


def test_corrected_rerun_of_several_days_clears_old_quarantine(spark):
    star = _empty_star(spark, "golden-corrected")
    days = snapshot_lines(spark, D1).unionByName(snapshot_lines(spark, dt.date(2023, 11, 2)))
    # A made-up unknown label on the first day, corrected in the second run.
    wrong = (F.col("seq") == 1) & (F.col("ds") == F.lit(D1))
    star.load_snapshots(days.withColumn("Outcome Type", F.when(wrong, F.lit("Lost")).otherwise(F.col("Outcome Type"))))
    assert [r.quarantined for r in star.load_history().orderBy("ds").collect()] == [1, 0]
    star.load_snapshots(days)
    assert [(r.kept, r.quarantined) for r in star.load_history().orderBy("ds").collect()] == [(12, 0), (12, 0)]


def test_categorical_code_and_zipped_views(spark):
    prep = daily.prepare_outcomes(snapshot_lines(spark))
    codes = dict(daily.sorted_type_codes(prep).collect())
    assert codes == {"Bird": 1, "Cat": 2, "Dog": 3}
    sex_codes = {r["seq"]: r["sex_id"] for r in daily.reference_fct_codes(prep).collect()}
    assert (sex_codes[1], sex_codes[3], sex_codes[7]) == (2, 1, 0)
    zipped = sorted(map(tuple, daily.reference_dim_sex(prep).collect()))
    assert zipped == [(1, "M", False), (2, "F", True), (3, None, None)]
