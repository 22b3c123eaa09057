"""Raw outcome feeds: Parquet tables, landed CSV files and CSV output."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.cleaning import normalize_headers, with_missing_as_null
from starmart.schemas import DISPLAY_HEADERS, RAW_COLUMNS, raw_schema
from starmart.session import file_system, written
from starmart.sources.csv_records import judged_lines, whole_records

# CSV options that keep text exactly: doubled quotes inside quoted fields, no
# trimming of leading or trailing spaces, empty unquoted fields read as null.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


WIDEST = 32  # columns of a headed file at most
# Lines of a written CSV file at most. One task reads a file whose fields may hold line breaks.
LINES_PER_FILE = 500_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw feed (Parquet), spread over the cores for the parsing that follows."""
    return spread(spark.read.parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Give a thinly split scan one partition per core before per-row parsing.

    A feed stored as one large row group is scanned by a single task; parsing
    dates and recoding labels is CPU work worth spreading. Scans that already
    have at least one split per core (any large feed) pass through unchanged.
    Call it on a bare file scan: its split count is known without running it.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to split counts read the scan as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def spread_lines(df: DataFrame) -> DataFrame:
    """Deal lines evenly over the cores by ``seq`` before per-row parsing.

    For a part of a feed, such as one run date: its lines lie close together, in few of
    the scan's splits, so few tasks would parse them however large the cluster is.
    """
    return df.repartition("seq")


def clean_feed(df: DataFrame) -> DataFrame:
    """Normalise headers, hold raw columns as text and turn missing-value tokens into null.

    Raw feed columns are declared all-text; a column a writer stored with
    another type (for example one that was entirely empty) is read as text.
    """
    df = normalize_headers(df)
    raw = [c for c in RAW_COLUMNS if c in df.columns]
    df = df.withColumns({c: F.col(c).cast("string") for c in raw})
    return with_missing_as_null(df, raw)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The bulk export as stored (raw text, header dialect normalised, tokens kept)."""
    return normalize_headers(spark.read.parquet(path))


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def snapshot_scan(
    spark: SparkSession, path: str, start=None, end=None
) -> DataFrame:
    """Snapshot rows with ``start <= ds <= end`` (end defaults to start), tokens nulled.

    Without ``start`` the whole landed range is read. The ``ds`` predicate
    reaches the Parquet scan (row groups or ``ds=`` folders are skipped). Every
    date in the range must have a snapshot; a missing one raises ``ValueError``.
    """
    one_date = start is not None and (end is None or _as_date(end) == _as_date(start))
    snaps = spark.read.parquet(path) if one_date else read_feed(spark, path)
    if start is None:
        bounds = snaps.agg(F.min("ds"), F.max("ds")).first()
        if bounds[0] is None:
            raise ValueError(f"no snapshots under {path}")
        start, end = bounds[0], bounds[1]
    start = _as_date(start)
    end = _as_date(end) if end is not None else start
    if end < start:
        raise ValueError(f"snapshot range ends before it starts: {start} .. {end}")
    rows = snaps.where(F.col("ds").between(F.lit(start), F.lit(end)))
    present = {r[0] for r in rows.select("ds").distinct().collect()}
    wanted = {start + dt.timedelta(days=i) for i in range((end - start).days + 1)}
    missing = sorted(wanted - present)
    if missing:
        raise ValueError(f"missing snapshot for run date(s): {', '.join(map(str, missing))}")
    if one_date:
        rows = spread_lines(rows)
    return clean_feed(rows).select("ds", "seq", *RAW_COLUMNS)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder that reads back exactly with ``read_csv``.

    Its files grow in number, not in length: each holds at most ``LINES_PER_FILE`` lines.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=LINES_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a headed CSV folder; columns are named by the header and all text.

    ``multiline`` allows quoted fields with line breaks, at the cost of reading
    each file in one task.
    """
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .option("enforceSchema", "false")
        .csv(path)
    )


def read_headed_files(spark: SparkSession, paths: Sequence[str], base: str | None = None) -> DataFrame:
    """Raw feed columns of headed CSV files whose headers and column orders may differ.

    Each file's columns bind by the names in its own first record, in either header
    dialect; all values are text and further columns are ignored. ``file`` is the file's path
    and ``line_no`` the 1-based position of the record in it, header excluded. Quoted
    fields may hold line breaks; records end in ``\\n`` or ``\\r\\n``. Many tasks share a long
    file. With ``base``, ``name=value`` folders below it become columns.

    A file without one of the feed's columns raises ``ValueError``, as does one with more
    than ``WIDEST`` columns.
    """
    cells = [f"_c{i}" for i in range(WIDEST + 1)]
    options = CSV_READ_OPTIONS | {"header": "false", "multiLine": "true", "lineSep": "\n"}
    schema = ", ".join(f"{c} string" for c in cells)

    records = whole_records(written(judged_lines(spark, paths, base), "csv-lines"))

    unended = F.regexp_replace("value", r"\r\z", "")
    firsts = records.where("record = 1").select(
        "file", F.col("value").endswith("\r").alias("__cr"), F.from_csv(unended, schema, options).alias("__cells")
    ).withColumn("names", F.array(*[f"__cells.{c}" for c in cells]))
    dialect = F.create_map(*[F.lit(x) for pair in DISPLAY_HEADERS.items() for x in pair])
    names = F.transform("names", lambda n: F.coalesce(F.try_element_at(dialect, n), n))
    places = F.struct(*[F.array_position(names, F.lit(c)).cast("int").alias(c) for c in RAW_COLUMNS])
    headers = written(firsts.select("file", "__cr", F.get("names", F.lit(WIDEST)).alias("__beyond"), places.alias("__at")), "csv-headers")
    lacking = F.concat_ws(", ", *[F.when(F.col(f"__at.{c}") == 0, F.lit(c)) for c in RAW_COLUMNS])
    unfit = headers.where((lacking != "") | F.col("__beyond").isNotNull()).select("file", lacking.alias("lacks")).first()
    if unfit:
        raise ValueError(f"{unfit.file} lacks columns {unfit.lacks}" if unfit.lacks else f"{unfit.file} has over {WIDEST} columns")

    rest = [c for c in records.columns if c not in ("value", "file", "record")]
    lines = records.where("record > 1").join(F.broadcast(headers), "file")
    lines = lines.withColumn("__cells", F.from_csv(F.when(F.col("__cr"), unended).otherwise(F.col("value")), schema, options))
    return lines.select(
        *rest,
        "file",
        (F.col("record") - 1).alias("line_no"),
        *[F.get(F.array(*[f"__cells.{c}" for c in cells]), F.col(f"__at.{c}") - 1).alias(c) for c in RAW_COLUMNS],
    )


def read_csv_export(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Exports of the outcome register as one batch of raw lines, numbered by ``seq`` in (file, line) order."""
    lines = read_headed_files(spark, paths)
    return _numbered_across_files(lines, []).select("seq", *RAW_COLUMNS)


def _numbered_across_files(lines: DataFrame, within: list[str]) -> DataFrame:
    """Add ``seq``: line_no plus the lines of all earlier files (of the same ``within`` values)."""
    files = lines.groupBy(*within, "file").agg(F.max("line_no").alias("__lines"))
    # One row per file.
    earlier = Window.partitionBy(*within or [F.lit(0)]).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("__lines").over(earlier), F.lit(0)).alias("__before"))
    return lines.join(F.broadcast(before), "file").withColumn("seq", F.col("__before") + F.col("line_no")).drop("__before")


def landed_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Run dates with at least one file under ``root/ds=YYYY-MM-DD``, in order; no file is read."""
    fs, path = file_system(spark, root)
    found = []
    for folder in fs.listStatus(path):
        name = folder.getPath().getName()
        if name.startswith("ds=") and any(
            not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(folder.getPath())
        ):
            found.append(dt.date.fromisoformat(name.removeprefix("ds=")))
    return sorted(found)


def read_landed_snapshots(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Snapshot CSV files landed as ``root/ds=YYYY-MM-DD/*.csv`` for the run dates ``start`` to ``end``.

    The defaults are the first and last landed date. Folders of other dates are never
    read; a date in the range without a file raises ``ValueError``. ``line_no`` is the record's
    position in its file and ``seq`` its position among all records of its date.
    Missing-value tokens become null.
    """
    landed = landed_dates(spark, root)
    if not landed:
        raise ValueError(f"no snapshots under {root}")
    start = _as_date(start) if start is not None else landed[0]
    end = _as_date(end) if end is not None else landed[-1]
    wanted = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    missing = sorted(set(wanted) - set(landed))
    if missing or not wanted:
        raise ValueError(f"missing snapshot for run date(s): {', '.join(map(str, missing)) or f'{start} .. {end}'}")
    lines = read_headed_files(spark, [f"{root}/ds={day}" for day in wanted], base=root)
    lines = _numbered_across_files(lines.withColumn("ds", F.col("ds").cast("date")), ["ds"])
    return with_missing_as_null(lines.select("ds", "seq", "line_no", *RAW_COLUMNS), RAW_COLUMNS)


__all__ = [
    "clean_feed",
    "landed_dates",
    "raw_schema",
    "read_csv",
    "read_csv_export",
    "read_export",
    "read_feed",
    "read_headed_files",
    "read_landed_snapshots",
    "read_table",
    "snapshot_scan",
    "spread_lines",
    "table_path",
    "write_csv",
]
