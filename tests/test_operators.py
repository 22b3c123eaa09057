"""Operators checked against brute-force versions on small inputs built here."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.calendar import age_in_years, parse_date, parse_timestamp
from starmart.operators.aggregates import running_total
from starmart.operators.checks import check_foreign_keys, check_not_null, check_primary_key
from starmart.operators.keys import dense_keys, first_seen_ids
from starmart.operators.quality import conflicting_versions, day_over_day_new, exact_copies


def test_dense_keys_dense_unique_under_any_partitioning(spark):
    df = spark.range(0, 1000).repartition(13).withColumn("v", F.col("id") % 37)
    keyed, n = dense_keys(df, "k", start=100)
    keys = sorted(r[0] for r in keyed.select("k").collect())
    assert n == 1000 and keys == list(range(101, 1101))


def test_dense_keys_follow_order(spark):
    random.seed(1)
    vals = random.sample(range(100000), 500)
    df = spark.createDataFrame([(v,) for v in vals], "v long").repartition(7)
    keyed, _ = dense_keys(df, "k", order_by=["v"], num_partitions=5)
    pairs = sorted((r["v"], r["k"]) for r in keyed.collect())
    assert [k for _, k in pairs] == list(range(1, 501))


def test_first_seen_ids_null_is_a_value(spark):
    df = spark.createDataFrame([(3, "b"), (1, None), (2, "a"), (5, "b"), (4, None)], "seq long, t string")
    ids, n = first_seen_ids(df, ["t"], "seq", "id")
    assert n == 3
    assert sorted((r["id"], r["t"]) for r in ids.collect()) == [(1, None), (2, "a"), (3, "b")]


def test_running_total_equals_plain_window(spark):
    random.seed(2)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for _ in range(400):
        t = None if random.random() < 0.05 else base + dt.timedelta(minutes=random.randint(0, 60 * 24 * 20))
        rows.append((random.choice(["a", "b", None]), t, random.randint(1, 5)))
    df = spark.createDataFrame(rows, "p string, t timestamp_ntz, n long").groupBy("p", "t").agg(F.sum("n").alias("n"))
    ours = running_total(df, ["p"], "t", "n", F.to_date("t"))
    w = Window.partitionBy("p").orderBy(F.asc_nulls_last("t"))
    plain = df.withColumn("cumulative_total", F.sum("n").over(w))
    key = lambda r: (str(r["p"]), str(r["t"]))
    assert sorted(map(tuple, ours.select("p", "t", "cumulative_total").collect()), key=str) == sorted(
        map(tuple, plain.select("p", "t", "cumulative_total").collect()), key=str
    )


def test_age_in_years_brute_force(spark):
    def brute(dob, ts):
        if dob is None or ts is None:
            return None
        if dt.datetime.combine(dob, dt.time()) <= ts:
            years = 0
            while True:
                y = dob.year + years + 1
                try:
                    anniversary = dob.replace(year=y)
                except ValueError:
                    anniversary = dt.date(y, 3, 1)
                if dt.datetime.combine(anniversary, dt.time()) <= ts:
                    years += 1
                else:
                    return years
        years = 0
        while True:
            y = ts.year + years + 1
            try:
                anniversary = ts.replace(year=y)
            except ValueError:
                anniversary = dt.datetime(y, 3, 1, ts.hour, ts.minute, ts.second)
            if anniversary <= dt.datetime.combine(dob, dt.time()):
                years += 1
            else:
                return -years

    random.seed(3)
    rows = [(dt.date(2020, 2, 29), dt.datetime(2021, 2, 28, 23, 59)), (dt.date(2020, 2, 29), dt.datetime(2021, 3, 1)),
            (dt.date(2009, 6, 1), dt.datetime(2020, 5, 31, 23)), (dt.date(2009, 5, 31), dt.datetime(2020, 5, 31, 23)),
            (dt.date(2020, 9, 1), dt.datetime(2020, 8, 1, 15)), (None, dt.datetime(2020, 1, 1)),
            (dt.date(2021, 3, 1), dt.datetime(2020, 3, 1, 0, 0)), (dt.date(2021, 3, 1), dt.datetime(2020, 3, 1, 0, 1))]
    for _ in range(300):
        dob = dt.date(2000, 1, 1) + dt.timedelta(days=random.randint(0, 9000))
        ts = dt.datetime(2000, 1, 1) + dt.timedelta(minutes=random.randint(0, 9000 * 1440))
        rows.append((dob, ts))
    df = spark.createDataFrame(rows, "dob date, ts timestamp_ntz")
    got = [(r["dob"], r["ts"], r["age"]) for r in df.select("dob", "ts", age_in_years("dob", "ts").alias("age")).collect()]
    for dob, ts, age in got:
        assert age == brute(dob, ts), (dob, ts)


def test_parsers_accept_only_the_declared_layouts(spark):
    cases = [
        ("05/31/2020 11:00:00 PM", dt.datetime(2020, 5, 31, 23)),
        ("02/28/2021 12:30:00 AM", dt.datetime(2021, 2, 28, 0, 30)),
        ("12/01/2020 12:05:09 PM", dt.datetime(2020, 12, 1, 12, 5, 9)),
        ("2023-10-30T03:37:00.000", dt.datetime(2023, 10, 30, 3, 37)),
        ("2023-06-30T07:28:44", dt.datetime(2023, 6, 30, 7, 28, 44)),
        ("02/30/2020 11:26:00 AM", None),
        ("13/01/2020 11:26:00 AM", None),
        ("5/31/2020 11:00:00 PM", None),
        ("05/31/2020 13:00:00 PM", None),
        ("2023-10-30 03:37:00", None),
        ("garbage", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [e for _, e in cases]
    dates = spark.createDataFrame([("06/01/2009",), ("2014-08-21T00:00:00.000",), ("2019-10-14",), ("02/30/2020",), ("",)], "s string")
    assert [r[0] for r in dates.select(parse_date("s")).collect()] == [
        dt.date(2009, 6, 1), dt.date(2014, 8, 21), dt.date(2019, 10, 14), None, None
    ]


def test_checks_report_planted_violations(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, v string")
    pk = sorted(map(tuple, check_primary_key({"dim": (dim, "k")}).collect()), key=str)
    assert pk == sorted([("dim", "1", 2), ("dim", None, 1)], key=str)
    fact = spark.createDataFrame([(1, 1), (2, 3), (3, 3), (4, None)], "seq long, k int")
    fk = [tuple(r) for r in check_foreign_keys(fact, [("k", dim, "k")]).collect()]
    assert fk == [("k", "3", 2)]
    nn = sorted(map(tuple, check_not_null(fact.withColumn("j", F.lit(None).cast("int")), "seq", ["k", "j"]).collect()))
    assert nn == [(1, "j"), (2, "j"), (3, "j"), (4, "j"), (4, "k")]


def test_feed_quality_probes(spark):
    rows = [(1, "A", "x"), (2, "A", "x"), (3, "A", None), (4, "A", None), (5, "B", "y"), (6, None, "z"), (7, None, "q")]
    df = spark.createDataFrame(rows, "seq long, id string, v string")
    assert sorted(map(tuple, exact_copies(df, ["id", "v"]).collect())) == [(1, 2), (3, 2)]
    assert [tuple(r) for r in conflicting_versions(df, "id", ["v"]).collect()] == [("A", 2, 4)]
    snaps = spark.createDataFrame(
        [(dt.date(2023, 11, 1), 1, "a"), (dt.date(2023, 11, 2), 2, "a"), (dt.date(2023, 11, 2), 3, "b"),
         (dt.date(2023, 11, 2), 4, "b"), (dt.date(2023, 11, 3), 5, None), (dt.date(2023, 11, 3), 6, "a")],
        "ds date, seq long, v string",
    )
    new = sorted(r["seq"] for r in day_over_day_new(snaps, "ds", ["v"], ["ds", "seq"]).collect())
    assert new == [3, 4, 5]


def test_exact_copies_move_no_texts(spark, capsys):
    df = spark.createDataFrame([(1, "a", None), (2, None, "a"), (3, "a", None), (4, "a ", None)], "seq long, v string, w string")
    copies = exact_copies(df, ["v", "w"])
    assert [tuple(r) for r in copies.collect()] == [(1, 2)]
    copies.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not [m for m in moved if re.search(r"\b[vw]#", m)]
