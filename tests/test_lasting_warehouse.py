"""Warehouses that outlive a run: whole-or-nothing changes, continued runs, restored facts."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import weekly_animals
from starmart.session import new_run_dir
from starmart.sources.feeds import snapshot_scan
from starmart.sources.warehouse import TableStore

D1, D2 = dt.date(2023, 11, 1), dt.date(2023, 11, 2)


def _ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_failed_write_keeps_the_old_table(spark):
    store = TableStore(spark, new_run_dir(spark, "whole"))
    store.replace("t", spark.range(3))
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"), store.run():
        store.append("t", spark.range(10, 12))
        assert _ids(store.read("t")) == [0, 1, 2, 10, 11]
        assert _ids(TableStore(spark, store.root).read("t")) == [0, 1, 2]
        store.replace("t", broken)
    assert _ids(store.read("t")) == [0, 1, 2]
    store.replace("t", store.read("t").where("id > 0"))
    assert _ids(TableStore(spark, store.root).read("t")) == [1, 2]


def test_overlapping_runs_do_not_lose_changes(spark):
    root = new_run_dir(spark, "overlap")
    one, other = TableStore(spark, root), TableStore(spark, root)
    with pytest.raises(RuntimeError, match="run again"), one.run():
        one.append("t", spark.range(1))
        other.append("t", spark.range(5, 6))
    assert _ids(one.read("t")) == [5]


def test_runs_continue_and_facts_come_back(spark, small_dir):
    path = f"{small_dir}/outcome_snapshots.parquet"
    root = new_run_dir(spark, "continued")
    first = jobs.kept_warehouse_runs(spark, small_dir, root, D1).collect()
    star = jobs.continued_daily_star(TableStore(spark, root), small_dir)
    fact = Counter(star.table("fct_outcomes").collect())
    sizes = {name: star.table(name).count() for name in star.DIMENSIONS}
    jobs.kept_warehouse_runs(spark, small_dir, root, D2)
    second = jobs.kept_warehouse_runs(spark, small_dir, root, D1)  # an older date again adds nothing
    rows = {r.ds: r for r in second.collect()}
    assert rows.keys() == {D1, D2} and rows[D1] == first[0]
    assert star.table("dim_animals").count() == sizes["dim_animals"] + rows[D2].new_animals
    newest = Counter(star.table("fct_outcomes").collect())
    assert newest != fact and star.fact_date() == D2

    with pytest.raises(ValueError, match="no run"):
        star.restore_fact("2020-01-01")
    assert Counter(star.table("fct_outcomes").collect()) == newest
    for day, wanted in ((D1, fact), (D1, fact), (D2, newest)):
        star.restore_fact(day)
        assert Counter(star.table("fct_outcomes").collect()) == wanted and star.fact_date() == day
    assert star.table("dim_animals").count() == sizes["dim_animals"] + rows[D2].new_animals
    assert snapshot_scan(spark, path, D1).count() > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weekly_estimates(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    lines = jobs.snapshot_scan_job(spark, tables_dir).select("ds", "animal_type", "animal_id").distinct().collect()
    want = {}
    for ds in {r.ds for r in lines}:
        for r in lines:
            if 0 <= (ds - r.ds).days < 7:
                want.setdefault((ds, r.animal_type), set()).add(r.animal_id)
    got = {(r.ds, r.animal_type): r.animal_estimate for r in jobs.weekly_animals(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - len(want[k] - {None})) <= 0.05 * len(want[k] - {None}) for k in want)


def test_a_date_loaded_again_replaces_its_sketches(spark):
    store = TableStore(spark, new_run_dir(spark, "sketches"))

    def lines(*ids, day=D1):
        return spark.createDataFrame([(day, i, "Cat") for i in ids], "ds date, animal_id string, animal_type string")

    weekly_animals.store_sketches(store, lines("A", "B", None, "NULL"), [D1])
    weekly_animals.store_sketches(store, lines("A", "C", day=D2), [D2])
    weekly_animals.store_sketches(store, lines("A"), [D1])
    assert weekly_animals.stored_dates(store) == {D1, D2}
    got = {r.ds: r.animal_estimate for r in weekly_animals.animals_in_window(store).collect()}
    assert got == {D1: 1, D2: 2}
