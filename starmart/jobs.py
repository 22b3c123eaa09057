"""Ready-to-run jobs: each takes a SparkSession and a folder of Parquet tables.

The folder holds ``outcome_export``, ``outcome_snapshots``, ``stored_animals``,
``stored_types``, ``stored_sex`` and ``stored_dates`` as ``<name>.parquet``.
Jobs that build a warehouse write it under the session's checkpoint folder
(``spark.checkpoint.dir``). A warehouse built once in a session (the staged
star of an export, or the daily run of a date) is reused by the reports that
read it for as long as its input files stay unchanged.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import age_in_years, parse_date, parse_timestamp
from starmart.functions.cleaning import normalize_headers as rename_headers
from starmart.functions.cleaning import strip_literal, word
from starmart.operators.aggregates import running_total, sort_rows
from starmart.operators.checks import check_not_null as find_nulls
from starmart.operators.checks import check_primary_key as find_key_clashes
from starmart.operators.checks import check_values
from starmart.operators.quality import conflicting_versions, day_over_day_new, exact_copies
from starmart.plans import daily, dashboards, flat, history, staged, staged_reports
from starmart.plans import weekly_animals as weekly
from starmart.plans.daily import DailyStar
from starmart.plans.running_totals import RunningTotals
from starmart.plans.staged import StagedStar
from starmart.schemas import ANIMAL_ID_WIDTH, RAW_COLUMNS, WAREHOUSE_TABLES
from starmart.session import checkpoint_root, file_system, new_run_dir, written
from starmart.sources.feeds import (
    clean_feed,
    read_csv_export,
    read_feed,
    read_landed_snapshots,
    read_table,
    snapshot_scan,
    spread_lines,
    table_path,
)
from starmart.sources.warehouse import TableStore, create_warehouse_tables as declare_tables
from starmart.streaming.snapshot_stream import snapshot_stream_load as run_snapshot_stream

EXPORT = "outcome_export"
SNAPSHOTS = "outcome_snapshots"
STORED = ("stored_animals", "stored_types", "stored_sex", "stored_dates")
BEFORE_SNAPSHOTS = dt.date(1970, 1, 1)  # the run date of history loaded before daily runs start

_built: dict[tuple, str] = {}


def _files(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> tuple:
    """Path, length and time of each input file."""
    files = []
    for table in tables:
        fs, path = file_system(spark, table_path(tables_dir, table))
        listing = fs.listFiles(path, True)
        while listing.hasNext():
            f = listing.next()
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(files))


def _key(spark: SparkSession, tables_dir: str, tables: tuple[str, ...], *parts) -> tuple:
    """What a warehouse built once per session depends on."""
    return (spark.sparkContext.applicationId, _files(spark, tables_dir, tables), *parts)


def lasting_warehouse(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    """The warehouse that later sessions continue: one per table folder, stored dimension rows and label."""
    start = hashlib.sha256(repr(_files(spark, tables_dir, STORED)).encode()).hexdigest()[:16]
    return TableStore(spark, f"{checkpoint_root(spark)}/starmart/kept/{label}-{start}")


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, EXPORT))


# ------------------------------------------------------------ staged star


def staged_star(spark: SparkSession, tables_dir: str) -> StagedStar:
    """The staged star of the export (match="full"), built once per session."""
    key = _key(spark, tables_dir, (EXPORT,), "staged")
    if key not in _built:
        root = new_run_dir(spark, "staged-star")
        StagedStar(TableStore(spark, root)).load(_export(spark, tables_dir))
        _built[key] = root
    return StagedStar(TableStore(spark, _built[key]))


def stage_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of the export, one per line."""
    return staged.stage_outcomes(_export(spark, tables_dir)).select("seq", *staged.STAGED_COLUMNS)


def _dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    _, key, cols, _ = staged.DIM_BY_NAME[name]
    return staged_star(spark, tables_dir).table(name).select(key, *cols)


def build_animal_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Animal dimension of the export's staged star: distinct animal variants with dense keys."""
    return _dimension(spark, tables_dir, "animal_dim")


def build_date_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension of the staged star: one keyed row per distinct (timestamp, month, year)."""
    return _dimension(spark, tables_dir, "date_dim")


def build_type_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Animal-type dimension of the staged star; null is a member."""
    return _dimension(spark, tables_dir, "type_dim")


def build_outcome_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome-type dimension of the staged star; null and unlisted labels are members."""
    return _dimension(spark, tables_dir, "outcome_dim")


def build_sex_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex dimension of the staged star: distinct (sex, sterilization) word pairs."""
    return _dimension(spark, tables_dir, "sex_dim")


def build_outcomes_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with the seq of the line behind each row."""
    return staged_star(spark, tables_dir).fact_with_lines().select("seq", *staged.FACT_KEYS)


def build_outcomes_fact_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-column-join fact, one row per match, with the matched natural values."""
    star = staged_star(spark, tables_dir)
    dims = staged.dimension_tables(star.store)
    sizes = {name: star.store.count(name) for name in ("outcome_dim", "type_dim", "sex_dim")}
    matches = staged.partial_fact(staged.stage_outcomes(_export(spark, tables_dir)), dims, sizes)
    return matches.select(
        "seq", "animal_id", "animal_name", "breed", "color", "dob", "outcome_subtype",
        "ts", "outcome_type", "animal_type", "sex", "sterilization",
    )


def staged_star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the staged star tables after loading the export into empty tables."""
    return staged_star(spark, tables_dir).row_counts()


def staged_star_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after loading the export twice: dimensions unchanged, staging and fact doubled."""
    star = StagedStar(TableStore(spark, new_run_dir(spark, "staged-rerun")))
    raw = _export(spark, tables_dir)
    star.load(raw)
    star.load(raw)
    return star.row_counts()


def _star_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    star = staged_star(spark, tables_dir)
    return {name: star.table(name) for name in StagedStar.TABLES}


def animals_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct animal-dimension rows with outcomes, per animal type."""
    t = _star_tables(spark, tables_dir)
    return staged_reports.animals_per_type(t["outcomes_fact"], t["type_dim"])


def multi_outcome_animals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Animal ids whose facts cover more than one distinct outcome type."""
    t = _star_tables(spark, tables_dir)
    return staged_reports.multi_outcome_animals(t["outcomes_fact"], t["animal_dim"])


def top_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five month names with the most distinct outcome timestamps, years pooled."""
    t = _star_tables(spark, tables_dir)
    return staged_reports.top_months(t["outcomes_fact"], t["date_dim"])


def adopted_cats_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cat adoptions by age band at the outcome: Kitten, Adult, Senior (null for no birth date)."""
    t = _star_tables(spark, tables_dir)
    return staged_reports.adopted_cats_by_age(
        t["outcomes_fact"], t["animal_dim"], t["date_dim"], t["outcome_dim"], t["type_dim"]
    )


def cumulative_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of outcomes per outcome type at each event timestamp, in time order."""
    t = _star_tables(spark, tables_dir)
    return staged_reports.cumulative_outcomes(t["outcomes_fact"], t["date_dim"], t["outcome_dim"])


def animals_per_type_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """animals_per_type over the single-column lookup fact (fan-out and dropped events)."""
    t = _star_tables(spark, tables_dir)
    return staged_reports.animals_per_type_partial(t["outcomes"], t["animal_dim"])


def multi_outcome_animals_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """multi_outcome_animals over the single-column lookup fact."""
    t = _star_tables(spark, tables_dir)
    return staged_reports.multi_outcome_animals_partial(t["outcomes"])


def top_months_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """top_months over the single-column lookup fact."""
    t = _star_tables(spark, tables_dir)
    return staged_reports.top_months_partial(t["outcomes"], t["date_dim"])


def adopted_cats_by_age_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """adopted_cats_by_age counting the single-column lookup fact's rows."""
    t = _star_tables(spark, tables_dir)
    return staged_reports.adopted_cats_by_age_partial(
        t["outcomes"], t["animal_dim"], t["date_dim"], t["sex_dim"]
    )


def cumulative_outcomes_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cumulative_outcomes counting the single-column lookup fact's rows."""
    t = _star_tables(spark, tables_dir)
    return staged_reports.cumulative_outcomes_partial(
        t["outcomes"], t["animal_dim"], t["date_dim"], t["sex_dim"]
    )


# ------------------------------------------------------------ export probes


def outcome_age_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed calendar years from birth to outcome for every export line."""
    s = staged.stage_outcomes(_export(spark, tables_dir))
    return s.select("seq", age_in_years("dob", "ts").alias("age_years"))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export with display headers mapped to snake case, values unchanged."""
    return rename_headers(_export(spark, tables_dir)).select("seq", *RAW_COLUMNS)


def flat_clean_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat clean of the export written as one CSV folder, returned as read back."""
    target = new_run_dir(spark, "flat-clean") + "/outcomes_clean.csv"
    return flat.flat_clean_export(spark, _export(spark, tables_dir), target)


def check_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export values that do not fit the declared types and widths."""
    r = clean_feed(_export(spark, tables_dir))
    year = word("monthyear", 1)
    rules = {
        "animal_id": F.length("animal_id") > ANIMAL_ID_WIDTH,
        "datetime": F.col("datetime").isNotNull() & parse_timestamp("datetime").isNull(),
        "date_of_birth": F.col("date_of_birth").isNotNull() & parse_date("date_of_birth").isNull(),
        "monthyear": F.col("monthyear").isNotNull() & (year.isNull() | year.try_cast("int").isNull()),
    }
    return check_values(r, "seq", rules)


def exact_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of export lines equal in all twelve raw columns."""
    return exact_copies(rename_headers(_export(spark, tables_dir)), RAW_COLUMNS, "seq")


def approx_animals_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct animal ids per animal type over the whole export (HyperLogLog)."""
    return dashboards.approx_animals_per_type(_export(spark, tables_dir))


def approx_top_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated top five months by distinct outcome timestamps (HyperLogLog)."""
    return dashboards.approx_top_months(_export(spark, tables_dir))


# ------------------------------------------------------------- daily star


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, SNAPSHOTS))


def _greatest_ds(spark: SparkSession, tables_dir: str) -> dt.date:
    return _snapshots(spark, tables_dir).agg(F.max("ds")).first()[0]


def _least_ds(spark: SparkSession, tables_dir: str) -> dt.date:
    return _snapshots(spark, tables_dir).agg(F.min("ds")).first()[0]


def seeded_daily_star(spark: SparkSession, tables_dir: str, label: str) -> DailyStar:
    """A new daily star holding the stored dimension rows of the table folder."""
    return continued_daily_star(TableStore(spark, new_run_dir(spark, label)), tables_dir)


def continued_daily_star(store: TableStore, tables_dir: str) -> DailyStar:
    """The daily star in ``store`` as the last run left it; a new one starts with the stored dimension rows."""
    star, spark = DailyStar(store), store.spark
    if store.version():
        return star
    return star.seed(
        read_table(spark, tables_dir, "stored_animals"),
        read_table(spark, tables_dir, "stored_types"),
        read_table(spark, tables_dir, "stored_sex"),
        read_table(spark, tables_dir, "stored_dates"),
    )


def daily_run(spark: SparkSession, tables_dir: str, ds=None) -> tuple[DailyStar, dt.date]:
    """The daily star after the run for ``ds`` (default: the greatest), built once per session."""
    ds = ds or _greatest_ds(spark, tables_dir)
    key = _key(spark, tables_dir, (SNAPSHOTS, *STORED), "daily", str(ds))
    if key not in _built:
        star = seeded_daily_star(spark, tables_dir, f"daily-{ds}")
        star.load_snapshots(snapshot_scan(spark, table_path(tables_dir, SNAPSHOTS), ds))
        _built[key] = star.store.root
    return DailyStar(TableStore(spark, _built[key])), ds


def snapshot_scan_job(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Snapshot lines of a run-date range (default: every landed date), tokens nulled."""
    return snapshot_scan(spark, table_path(tables_dir, SNAPSHOTS), start, end)


def prepare_outcomes(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Typed, cleaned lines of the snapshot for run date ``ds`` (default: the greatest)."""
    ds = ds or _greatest_ds(spark, tables_dir)
    rows = snapshot_scan(spark, table_path(tables_dir, SNAPSHOTS), ds)
    return daily.prepare_outcomes(rows).select(*daily.PREPARED_COLUMNS)


def build_dim_animals(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Hand-off animal rows of run date ``ds``: distinct tuples with their first seq."""
    star, ds = daily_run(spark, tables_dir, ds)
    return star.store.read_handoff("dim_animals", ds).select(*daily.ANIMAL_COLUMNS, "first_seq")


def build_dim_dates(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Hand-off day rows of run date ``ds``: one row per observed event day."""
    star, ds = daily_run(spark, tables_dir, ds)
    return star.store.read_handoff("dim_dates", ds).select(*daily.DATE_COLUMNS)


def build_dim_sex(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Hand-off (sex, sterilization) pairs of run date ``ds``, numbered by first appearance."""
    star, ds = daily_run(spark, tables_dir, ds)
    return star.store.read_handoff("dim_sex", ds).select("sex_id", "sex", "sterilization")


def build_dim_type(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Hand-off animal types of run date ``ds``, numbered by first appearance."""
    star, ds = daily_run(spark, tables_dir, ds)
    return star.store.read_handoff("dim_type", ds).select("type_id", "animal_type")


def build_fct_outcomes(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Hand-off fact rows of run date ``ds``: one per line, ids from the merged dimensions."""
    star, ds = daily_run(spark, tables_dir, ds)
    return star.store.read_handoff("fct_outcomes", ds).select(*daily.FACT_COLUMNS)


def merge_dim_animals(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Stored animal dimension after the run for ``ds``: new ids appended, first version wins."""
    star, _ = daily_run(spark, tables_dir, ds)
    return star.table("dim_animals")


def merge_dim_dates(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Stored date dimension after the run for ``ds``: new event days appended."""
    star, _ = daily_run(spark, tables_dir, ds)
    return star.table("dim_dates")


def merge_dim_type(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Stored type dimension after the run for ``ds``: new labels numbered after the maximum."""
    star, _ = daily_run(spark, tables_dir, ds)
    return star.table("dim_type")


def merge_dim_sex(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Stored sex dimension after the run for ``ds``: new pairs numbered after the maximum."""
    star, _ = daily_run(spark, tables_dir, ds)
    return star.table("dim_sex")


def daily_star_load(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """The stored fact after the daily run for ``ds``."""
    star, _ = daily_run(spark, tables_dir, ds)
    return star.table("fct_outcomes")


def out_of_order_snapshot_load(spark: SparkSession, tables_dir: str, older=None) -> DataFrame:
    """Load the greatest date, then an older one: the stored fact stays with the greatest."""
    path = table_path(tables_dir, SNAPSHOTS)
    newest = _greatest_ds(spark, tables_dir)
    older = older or _least_ds(spark, tables_dir)
    star = seeded_daily_star(spark, tables_dir, "late-snapshot")
    star.load_snapshots(snapshot_scan(spark, path, newest))
    star.load_snapshots(snapshot_scan(spark, path, older))
    return star.table("fct_outcomes")


def snapshot_backfill(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Catch up every date of a range in one batch; returns the final type dimension."""
    path = table_path(tables_dir, SNAPSHOTS)
    start = start or _least_ds(spark, tables_dir)
    end = end or _greatest_ds(spark, tables_dir)
    star = seeded_daily_star(spark, tables_dir, "backfill")
    star.load_snapshots(snapshot_scan(spark, path, start, end))
    return star.table("dim_type")


def snapshot_stream_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream the snapshots that arrived since the last call into a lasting daily star; returns its animals.

    ``warehouse`` is its folder (default: one kept for the table folder).
    """
    store = TableStore(spark, warehouse) if warehouse else lasting_warehouse(spark, tables_dir, "stream")
    star = continued_daily_star(store, tables_dir)
    # A file stream watches a folder or a glob; the bracket matches the one table file.
    source = f"{tables_dir.rstrip('/')}/{SNAPSHOTS[:-1]}[{SNAPSHOTS[-1]}].parquet"
    run_snapshot_stream(spark, source, star, star.store.root + "/_stream_checkpoint")
    return star.table("dim_animals")


def kept_warehouse_runs(spark: SparkSession, tables_dir: str, warehouse: str | None = None, ds=None) -> DataFrame:
    """Daily runs on one lasting warehouse; returns per run date the rows it added to each dimension.

    Runs the date ``ds``, or every landed date that has had no run, in order. ``warehouse`` is
    its folder (default: one kept for the table folder); a later session continues it.
    """
    store = TableStore(spark, warehouse) if warehouse else lasting_warehouse(spark, tables_dir, "daily")
    star = continued_daily_star(store, tables_dir)
    landed = {r.ds for r in read_table(spark, tables_dir, SNAPSHOTS).select("ds").distinct().collect()}
    for day in [ds] if ds else sorted(landed - star.loaded_dates()):
        star.load_snapshots(snapshot_scan(spark, table_path(tables_dir, SNAPSHOTS), day))
    return star.additions()


def restore_fact(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Load every snapshot, then put the fact back to what the run for ``ds`` left (default: the last but one)."""
    star = seeded_daily_star(spark, tables_dir, "restored")
    days = star.load_snapshots(snapshot_scan(spark, table_path(tables_dir, SNAPSHOTS)))
    star.restore_fact(ds or days[-2:][0])
    return star.table("fct_outcomes")


def load_csv_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Load CSV exports as one batch into a new staged star; returns the fact with its dimension values."""
    star = StagedStar(TableStore(spark, new_run_dir(spark, "staged-csv")))
    star.load(read_csv_export(spark, paths))
    return star.labelled_fact()


def load_landed_csv(spark: SparkSession, tables_dir: str, landing: str, start=None, end=None) -> DataFrame:
    """Load the CSV snapshots landed for a range of run dates into a new daily star.

    Returns the final fact with its labels. ``line_no`` is the line's position among the
    records of its date. ``landing`` holds ``ds=YYYY-MM-DD`` folders; the defaults
    are its first and last date, and a date without a file is an error.
    """
    star = seeded_daily_star(spark, tables_dir, "daily-csv")
    star.load_snapshots(read_landed_snapshots(spark, landing, start, end).drop("line_no"))
    return star.labelled_fact().withColumnRenamed("seq", "line_no")


def animal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every animal with the run dates it held, as a written table."""
    versions = history.animal_history(
        read_table(spark, tables_dir, "stored_animals"), daily.prepare_outcomes(_snapshots(spark, tables_dir))
    )
    return written(versions, "animal-history")


def restated_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running outcome totals after a run per snapshot date, with those that late events changed."""
    totals = RunningTotals(TableStore(spark, new_run_dir(spark, "running-totals")))
    totals.add(_export(spark, tables_dir))
    snapshots = read_table(spark, tables_dir, SNAPSHOTS)
    for day in sorted(r.ds for r in snapshots.select("ds").distinct().collect()):
        totals.add(spread_lines(snapshots.where(F.col("ds") == F.lit(day))), day)
    return totals.current()


def weekly_animals(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Estimated animals served in the ``days`` up to each run date, per animal type, from stored daily sketches."""
    store = TableStore(spark, new_run_dir(spark, "weekly-animals"))
    snapshots = _snapshots(spark, tables_dir)
    landed = sorted(r.ds for r in snapshots.select("ds").distinct().collect())
    weekly.store_sketches(store, snapshots, landed)
    return weekly.animals_in_window(store, days)


def initial_history_load(spark: SparkSession, tables_dir: str, ds: dt.date = BEFORE_SNAPSHOTS) -> DataFrame:
    """Seed an empty daily star from the whole export as one batch; returns the animals.

    The batch is dated ``ds``, before any snapshot, so the first daily run replaces its fact.
    """
    star = DailyStar(TableStore(spark, new_run_dir(spark, "history")))
    star.load_snapshots(rename_headers(_export(spark, tables_dir)).withColumn("ds", F.lit(ds)))
    return star.table("dim_animals")


def outcome_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of the export and all snapshots once, in its latest wording, as a written table."""
    path = new_run_dir(spark, "outcome-history")
    history.outcome_history(_export(spark, tables_dir), _snapshots(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def monthly_outcome_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each outcome type per month and animal type, beside the same month a year before."""
    return history.monthly_outcome_mix(outcome_history(spark, tables_dir))


def adoption_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adopted animals that came back into care, by adoption year and animal type."""
    return history.adoption_returns(_export(spark, tables_dir), _snapshots(spark, tables_dir))


def quarantined_lines(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Lines of a run date the daily load refused, with every reason, for feed repair."""
    star, ds = daily_run(spark, tables_dir, ds)
    return star.store.read_handoff("quarantine", ds, schema="seq bigint, reason string, ds date").select(
        "seq", "reason"
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: lines served, lines whose event is over two days older, and the worst delay.

    A snapshot serves an event on its day and the two following days, so an
    older event arrived late and may change reports already published.
    """
    return daily.late_arrivals(clean_feed(_snapshots(spark, tables_dir)))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every landed date, then report per date what was served, kept and refused.

    Loads in date order replace the fact each time, so every date shows ``fact_replaced``.
    """
    path = table_path(tables_dir, SNAPSHOTS)
    star = seeded_daily_star(spark, tables_dir, "history-audit")
    star.load_snapshots(snapshot_scan(spark, path))
    return star.load_history()


def check_primary_key(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Null or repeated keys in the hand-off dimension tables of a run date."""
    star, ds = daily_run(spark, tables_dir, ds)
    tables = {name: (star.store.read_handoff(name, ds), key) for name, key in DailyStar.DIMENSIONS.items()}
    return find_key_clashes(tables)


def check_foreign_keys(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Fact key values of a run date with no row in their merged dimension."""
    star, ds = daily_run(spark, tables_dir, ds)
    return star.foreign_key_violations(star.store.read_handoff("fct_outcomes", ds))


def check_not_null(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Fact rows of a run date missing a required value."""
    star, ds = daily_run(spark, tables_dir, ds)
    required = [c for c, _, _, req in WAREHOUSE_TABLES["fct_outcomes"] if req and c != "seq"]
    return find_nulls(star.store.read_handoff("fct_outcomes", ds), "seq", required)


def daily_cumulative_outcomes(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Facts per outcome type and day with their running total over days."""
    star, ds = daily_run(spark, tables_dir, ds)
    fact = star.store.read_handoff("fct_outcomes", ds)
    per_day = (
        fact.where(F.col("date_id").isNotNull() & F.col("outcome_type_id").isNotNull())
        .groupBy("date_id", "outcome_type_id")
        .agg(F.count(F.lit(1)).alias("daily_total"))
        .join(F.broadcast(daily.outcome_codes(spark)), "outcome_type_id")
    )
    totals = running_total(
        per_day, ["outcome_type"], "date_id", "daily_total", F.substring("date_id", 1, 6)
    )
    return sort_rows(
        totals.select("date_id", "outcome_type", "daily_total", "cumulative_total"),
        ["date_id", "outcome_type"],
    )


def reference_dim_sex(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """First-seen sex values zipped with first-seen sterilization values (fails if lengths differ)."""
    return daily.reference_dim_sex(prepare_outcomes(spark, tables_dir, ds))


def reference_fct_codes(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Per line, sorted categorical codes of animal type and sex (null coded 0)."""
    return daily.reference_fct_codes(prepare_outcomes(spark, tables_dir, ds))


def sorted_type_codes(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Distinct animal types with their sorted categorical code (null coded 0)."""
    return daily.sorted_type_codes(prepare_outcomes(spark, tables_dir, ds))


def conflicting_animal_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Animals whose (clean name, birth date, breed, color) differ across snapshot lines."""
    r = clean_feed(_snapshots(spark, tables_dir)).select(
        "animal_id",
        strip_literal("name").alias("name"),
        parse_date("date_of_birth").alias("dob"),
        "breed",
        "color",
    )
    return conflicting_versions(r, "animal_id", ["name", "dob", "breed", "color"])


def snapshot_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines not served the day before: new, late or edited events."""
    return day_over_day_new(rename_headers(_snapshots(spark, tables_dir)), "ds", RAW_COLUMNS, ["ds", "seq", "animal_id"])


def create_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare both stars' tables, seed the daily dimensions from the stored rows.

    Returns one row per declared column with its type, key and required flags
    and the table's row count after seeding.
    """
    import uuid

    database = f"starmart_{uuid.uuid4().hex[:8]}"
    location = new_run_dir(spark, "catalog")
    declare_tables(spark, database, location)
    seeds = {
        "dim_animals": "stored_animals",
        "dim_type": "stored_types",
        "dim_sex": "stored_sex",
        "dim_dates": "stored_dates",
    }
    for table, source in seeds.items():
        read_table(spark, tables_dir, source).write.insertInto(f"{database}.{table}")
    rows = []
    for name, cols in WAREHOUSE_TABLES.items():
        n = spark.table(f"{database}.{name}").count()
        rows += [(name, i + 1, c, t, key, req, n) for i, (c, t, key, req) in enumerate(cols)]
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, "
        "primary_key boolean, required boolean, row_count bigint",
    )
