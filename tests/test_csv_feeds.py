"""Headed CSV files whose columns come in any order, and landed run dates."""

import datetime as dt
import random

import pytest

from starmart.schemas import RAW_COLUMNS
from starmart.session import new_run_dir
from starmart.sources.feeds import landed_dates, read_csv_export, read_landed_snapshots

# Made-up names that a CSV file must bring back exactly.
NAMES = ["plain", 'say "hi", you', "two\nlines", "back\\slash", " spaced ", "tab\there", "Zoë ½", None]


def _write(path, columns, names, header=None):
    path.mkdir(parents=True)
    rows = [[f'"{n.replace(chr(34), chr(34) * 2)}"' if c == "name" and n else "" if c == "name" else c for c in columns] for n in names]
    text = "\n".join(",".join(r) for r in [header or columns, *rows]) + "\n"
    (path / "part.csv").write_text(text, encoding="utf-8", newline="")


def test_columns_bind_by_each_files_header(spark, tmp_path):
    _write(tmp_path / "a", RAW_COLUMNS, NAMES)
    turned = [*RAW_COLUMNS[5:], "remark", *RAW_COLUMNS[:5]]
    _write(tmp_path / "b", turned, NAMES, [c if c != "animal_id" else "Animal ID" for c in turned])
    rows = read_csv_export(spark, [str(tmp_path / "a"), str(tmp_path / "b")]).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, 17))
    assert [r.name for r in rows] == NAMES * 2
    assert all(r[c] == c for r in rows for c in RAW_COLUMNS if c != "name")


def test_missing_column_is_an_error(spark, tmp_path):
    _write(tmp_path / "a", RAW_COLUMNS, NAMES)
    _write(tmp_path / "b", [c for c in RAW_COLUMNS if c != "breed"], NAMES)
    with pytest.raises(ValueError, match="lacks columns breed"):
        read_csv_export(spark, [str(tmp_path / "a"), str(tmp_path / "b")])


def test_only_wanted_run_dates_are_read(spark, tmp_path):
    root = tmp_path / "landing"
    for day, columns in (("01", RAW_COLUMNS), ("02", RAW_COLUMNS[::-1]), ("04", ["broken"])):
        _write(root / f"ds=2023-11-{day}", columns, NAMES)
    (root / "ds=2023-11-05").mkdir()
    assert [d.day for d in landed_dates(spark, str(root))] == [1, 2, 4]
    rows = read_landed_snapshots(spark, str(root), "2023-11-01", "2023-11-02").orderBy("ds", "line_no").collect()
    assert [(r.ds.day, r.line_no, r.seq, r.name) for r in rows] == [
        (day, i, i, n) for day in (1, 2) for i, n in enumerate(NAMES, 1)
    ]
    for start, end in (("2023-11-02", "2023-11-04"), ("2023-11-05", "2023-11-05"), ("2023-11-02", "2023-11-01")):
        with pytest.raises(ValueError, match="missing snapshot"):
            read_landed_snapshots(spark, str(root), dt.date.fromisoformat(start), end)
    with pytest.raises(ValueError, match="no snapshots"):
        read_landed_snapshots(spark, new_run_dir(spark, "none").rpartition("/")[0])
