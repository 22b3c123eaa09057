"""Header dialects, ISO dates and degenerate CSV input."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from starmart.plans import daily, flat
from starmart.plans.daily import DailyStar
from starmart.schemas import DISPLAY_HEADERS, RAW_COLUMNS
from starmart.session import new_run_dir
from starmart.sources import feeds
from starmart.sources.feeds import read_csv, write_csv
from starmart.sources.warehouse import TableStore
from tests.golden import snapshot_lines


def _api_dialect(df):
    """The golden snapshot with snake-case headers and ISO date text."""
    renamed = df.withColumnsRenamed(DISPLAY_HEADERS)
    us_ts = F.to_timestamp_ntz(F.col("datetime"), F.lit("MM/dd/yyyy hh:mm:ss a"))
    us_dob = F.to_date(F.col("date_of_birth"), "MM/dd/yyyy")
    return renamed.withColumns({
        "datetime": F.date_format(us_ts, "yyyy-MM-dd'T'HH:mm:ss.SSS"),
        "date_of_birth": F.when(
            F.col("date_of_birth") != "", F.concat(F.date_format(us_dob, "yyyy-MM-dd"), F.lit("T00:00:00.000"))
        ).otherwise(F.col("date_of_birth")),
    })


def test_api_dialect_gives_the_same_daily_star(spark):
    display = snapshot_lines(spark)
    api = _api_dialect(display)
    assert set(RAW_COLUMNS) <= set(api.columns)
    a = DailyStar(TableStore(spark, new_run_dir(spark, "dialect-display")))
    b = DailyStar(TableStore(spark, new_run_dir(spark, "dialect-api")))
    a.load_snapshots(display)
    b.load_snapshots(api)
    for n in list(DailyStar.DIMENSIONS) + ["fct_outcomes"]:
        assert sorted(map(tuple, a.table(n).collect()), key=str) == sorted(map(tuple, b.table(n).collect()), key=str), n
    prepared = {r["seq"]: r for r in daily.prepare_outcomes(api).collect()}
    assert prepared[3]["ts"] == dt.datetime(2021, 2, 28, 0, 30) and prepared[3]["dob"] == dt.date(2020, 2, 29)


def test_header_only_csv_reads_as_no_rows(spark):
    root = new_run_dir(spark, "header-only")
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    write_csv(empty, root)
    back = flat.flat_clean(read_csv(spark, root))
    assert back.count() == 0 and back.columns[-3:] == ["month", "year", "sex"]


def test_name_with_line_break_round_trips_with_multiline(spark):
    # A made-up name holding a line break, and a line whose sex is Unknown.
    rows = [("A000001", "Rex\nJunior", "Unknown"), ("A000002", "Mia", "Spayed Female")]
    df = spark.createDataFrame(rows, "animal_id string, name string, sex_upon_outcome string")
    root = new_run_dir(spark, "multiline")
    write_csv(df, root)
    back = {r["animal_id"]: r for r in read_csv(spark, root, multiline=True).collect()}
    assert back["A000001"]["name"] == "Rex\nJunior" and back["A000002"]["name"] == "Mia"


def test_long_csv_output_is_split_into_files(spark, monkeypatch):
    monkeypatch.setattr(feeds, "LINES_PER_FILE", 3)
    root = new_run_dir(spark, "split-csv")
    rows = spark.range(10).coalesce(1).selectExpr("concat('two\n', id) AS name")
    write_csv(rows, root)
    back = read_csv(spark, root, multiline=True).withColumn("file", F.input_file_name()).collect()
    assert sorted(r.name for r in back) == [f"two\n{i}" for i in range(10)]
    assert max(Counter(r.file for r in back).values()) == 3
