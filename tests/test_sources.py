"""Sources and sinks: exact CSV round trips, landed files, snapshot scans and the stream."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import flat
from starmart.plans.daily import DailyStar
from starmart.schemas import RAW_COLUMNS
from starmart.session import new_run_dir
from starmart.sources.feeds import CSV_WRITE_OPTIONS, read_landed_snapshots, snapshot_scan
from starmart.sources.warehouse import TableStore
from starmart.streaming import snapshot_stream_load
from tests.golden import export_lines, snapshot_lines


def _odd_export(spark):
    # Made-up awkward text: spaces at both ends, quotes, commas, tabs and Unicode.
    df = export_lines(spark)
    return df.withColumn(
        "Name",
        F.when(F.col("seq") == 1, F.lit("  Zoë, \"the\"\tgreat  ")).when(F.col("seq") == 2, F.lit("NULL")).otherwise(F.col("Name")),
    )


def test_flat_clean_round_trip_is_exact(spark):
    raw = _odd_export(spark)
    back = flat.flat_clean_export(spark, raw, new_run_dir(spark, "flat") + "/out.csv")
    expected = flat.flat_clean(raw).select(*flat.FLAT_COLUMNS).collect()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected), key=str)
    names = {r["name"] for r in back.collect()}
    assert '  Zoë, "the"\tgreat  ' in names
    assert back.columns[-3:] == ["month", "year", "sex"]


def test_flat_clean_index_follows_arrival_order(spark):
    back = flat.flat_clean_export(spark, export_lines(spark), new_run_dir(spark, "flat-index") + "/out.csv", index=True)
    assert back.columns[0] == "index"
    by_index = sorted((int(r["index"]), r["datetime"]) for r in back.collect())
    assert [i for i, _ in by_index] == list(range(12))
    assert by_index[0][1] == "01/05/2020 09:00:00 AM" and by_index[2][1] == "02/28/2021 12:30:00 AM"


def _land(spark, df, root):
    (
        df.repartition("ds").sortWithinPartitions("ds", "seq").drop("seq")
        .write.mode("overwrite").options(**CSV_WRITE_OPTIONS).partitionBy("ds").csv(root)
    )


def test_landed_csv_line_numbers_and_values(spark):
    raw = _odd_export(spark).withColumn("ds", F.when(F.col("seq") <= 6, F.lit(dt.date(2023, 11, 1))).otherwise(F.lit(dt.date(2023, 11, 2))))
    renamed = raw.select("ds", "seq", *[F.col(f"`{h}`").alias(c) for h, c in zip(
        ["Animal ID", "Name", "DateTime", "MonthYear", "Date of Birth", "Outcome Type", "Outcome Subtype",
         "Animal Type", "Sex upon Outcome", "Age upon Outcome", "Breed", "Color"], RAW_COLUMNS)])
    root = new_run_dir(spark, "landed")
    _land(spark, renamed, root)
    back = read_landed_snapshots(spark, root).collect()
    got = {(r["ds"], r["line_no"]): r for r in back}
    assert sorted(got) == [(dt.date(2023, 11, 1), i) for i in range(1, 7)] + [(dt.date(2023, 11, 2), i) for i in range(1, 7)]
    assert got[(dt.date(2023, 11, 1), 1)]["name"] == '  Zoë, "the"\tgreat  '
    assert got[(dt.date(2023, 11, 1), 2)]["name"] is None
    assert got[(dt.date(2023, 11, 2), 6)]["animal_id"] == "A000007"


def test_snapshot_scan_requires_every_date(spark):
    root = new_run_dir(spark, "snaps")
    df = snapshot_lines(spark, dt.date(2023, 11, 1)).unionByName(snapshot_lines(spark, dt.date(2023, 11, 3)))
    df.write.parquet(root)
    assert snapshot_scan(spark, root, "2023-11-01").count() == 12
    with pytest.raises(ValueError, match="2023-11-02"):
        snapshot_scan(spark, root, "2023-11-01", "2023-11-03")


def test_stream_restart_equals_backfill(spark):
    landing = new_run_dir(spark, "landing")
    days = [dt.date(2023, 11, 1), dt.date(2023, 11, 2), dt.date(2023, 11, 3)]
    parts = [snapshot_lines(spark, d).where(f"seq % 3 != {i}") for i, d in enumerate(days)]
    streamed = DailyStar(TableStore(spark, new_run_dir(spark, "streamed")))
    checkpoint = streamed.store.root + "/_stream"
    parts[0].write.mode("append").parquet(landing)
    parts[1].write.mode("append").parquet(landing)
    snapshot_stream_load(spark, landing, streamed, checkpoint)
    loaded_once = streamed.loaded_dates()
    parts[2].write.mode("append").parquet(landing)
    snapshot_stream_load(spark, landing, streamed, checkpoint)  # restart: only the new file
    snapshot_stream_load(spark, landing, streamed, checkpoint)  # nothing new: no change
    assert loaded_once == set(days[:2]) and streamed.loaded_dates() == set(days)

    batch = DailyStar(TableStore(spark, new_run_dir(spark, "batch")))
    batch.load_snapshots(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    for n in list(DailyStar.DIMENSIONS) + ["fct_outcomes"]:
        assert sorted(map(tuple, streamed.table(n).collect()), key=str) == sorted(
            map(tuple, batch.table(n).collect()), key=str
        ), n


def test_lines_of_one_date_are_parsed_by_many_tasks(spark):
    path = new_run_dir(spark, "dated-feed")
    first = dt.date(2024, 1, 1)
    lines = spark.range(800).select(
        F.date_add(F.lit(first), (F.col("id") / 100).cast("int")).alias("ds"),
        F.col("id").alias("seq"),
        *[F.lit("x").alias(c) for c in RAW_COLUMNS],
    )
    lines.repartitionByRange(8, "ds").write.parquet(path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = snapshot_scan(spark, path, first).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 100
