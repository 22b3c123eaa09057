"""The daily star: snapshot pulls -> hand-off tables -> merged dimensions -> replaced fact.

One daily run for date D:

1. prepare the snapshot's lines (clean name, M/F sex, sterilization flag, day
   key, clock time, outcome code);
2. add new animal types and (sex, sterilization) pairs to the stored
   dimensions, numbered after the stored maximum in order of first appearance,
   so a stored id never moves and never gets a second label;
3. write six hand-off tables under ``ds=D`` (a rerun overwrites only D);
4. insert animals (first version wins), days and the outcome codes that are
   not stored yet;
5. quarantine lines that break a fact constraint, check the remaining fact
   rows' foreign keys, and replace the stored fact, unless a newer date's
   fact is already stored;
6. log what the run added. All stored tables change together at the end, so a
   run that fails leaves the warehouse as it was.

``load_snapshots`` runs several dates in one batch with the same result as
running them one by one in date order: new members are numbered by their
first (ds, seq), animals take their first (ds, seq) line, and the fact follows
the newest date. The daily run, a backfill and each streaming micro-batch are
all this one function.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key, date_parts, parse_date, parse_timestamp, time_of_day
from starmart.functions.cleaning import (
    encode_outcome_type,
    recode_sex,
    recode_sterilization,
    strip_literal,
)
from starmart.operators.checks import assert_empty, check_foreign_keys
from starmart.operators.keys import (
    BROADCAST_ROW_LIMIT,
    categorical_codes,
    dense_keys,
    first_row_per_key,
    first_seen_ids,
)
from starmart.operators.star import key_lookup, new_keys, new_members
from starmart.schemas import ANIMAL_ID_WIDTH, OUTCOME_CODES
from starmart.sources.feeds import clean_feed
from starmart.sources.warehouse import TableStore
from starmart.session import run_concurrently, written

PREPARED_COLUMNS = [
    "seq",
    "animal_id",
    "name",
    "dob",
    "breed",
    "color",
    "ts",
    "date_id",
    "time",
    "outcome_type_id",
    "animal_type",
    "sex",
    "sterilization",
    "outcome_subtype",
]
FACT_COLUMNS = [
    "seq",
    "animal_id",
    "date_id",
    "time",
    "outcome_type_id",
    "type_id",
    "sex_id",
    "outcome_subtype",
]
ANIMAL_COLUMNS = ["animal_id", "name", "dob", "breed", "color"]
DATE_COLUMNS = ["date_id", "date", "year", "month", "day"]

def fact_rules() -> list[tuple[str, Column]]:
    """Fact constraints: (reason, test that is true for a line breaking it)."""
    return [
        ("animal_id is null", F.col("animal_id").isNull()),
        ("animal_id longer than 7", F.length("animal_id") > ANIMAL_ID_WIDTH),
        ("date_id is null", F.col("date_id").isNull()),
        ("time is null", F.col("time").isNull()),
        ("outcome_type_id is null", F.col("outcome_type_id").isNull()),
    ]


def prepare_outcomes(rows: DataFrame) -> DataFrame:
    """Clean snapshot (or export) lines into typed rows, one per line, keyed by seq.

    Works on either header dialect; a ``ds`` column, when present, is kept.
    """
    r = clean_feed(rows)
    ts = parse_timestamp("datetime")
    keep = ["ds"] if "ds" in r.columns else []
    return r.select(
        *keep,
        "seq",
        "animal_id",
        strip_literal("name").alias("name"),
        parse_date("date_of_birth").alias("dob"),
        "breed",
        "color",
        ts.alias("ts"),
        date_key(ts).alias("date_id"),
        time_of_day(ts).alias("time"),
        encode_outcome_type("outcome_type").alias("outcome_type_id"),
        "animal_type",
        recode_sex("sex_upon_outcome").alias("sex"),
        recode_sterilization("sex_upon_outcome").alias("sterilization"),
        "outcome_subtype",
    )


# ------------------------------------------------------------ hand-off tables


def handoff_dim_animals(prep: DataFrame) -> DataFrame:
    """Distinct animal tuples of a snapshot (ids may repeat), with their first seq."""
    keys = (["ds"] if "ds" in prep.columns else []) + ANIMAL_COLUMNS
    return prep.groupBy(*keys).agg(F.min("seq").alias("first_seq"))


def handoff_dim_dates(prep: DataFrame) -> DataFrame:
    """One row per observed event day (no gap filling)."""
    keys = ["ds"] if "ds" in prep.columns else []
    parts = date_parts("ts")
    return (
        prep.where(F.col("date_id").isNotNull())
        .select(*keys, "date_id", *[parts[c].alias(c) for c in ["date", "year", "month", "day"]])
        .distinct()
    )


def _first_seen_per_day(prep: DataFrame, cols: list[str], name: str) -> DataFrame:
    # One window per run date over that date's distinct values (a handful of labels).
    firsts = prep.groupBy("ds", *cols).agg(F.min("seq").alias("first_seq"))
    w = Window.partitionBy("ds").orderBy("first_seq")
    return firsts.withColumn(name, F.row_number().over(w)).select(name, *cols, "ds")


def handoff_dim_type(prep: DataFrame) -> DataFrame:
    """Animal types of a snapshot (null included) numbered 1..n by first appearance."""
    if "ds" in prep.columns:
        return _first_seen_per_day(prep, ["animal_type"], "type_id")
    ids, _ = first_seen_ids(prep, ["animal_type"], "seq", "type_id")
    return ids.select(F.col("type_id").cast("int"), "animal_type")


def handoff_dim_sex(prep: DataFrame) -> DataFrame:
    """Observed (sex, sterilization) pairs of a snapshot numbered 1..n by first appearance."""
    if "ds" in prep.columns:
        return _first_seen_per_day(prep, ["sex", "sterilization"], "sex_id")
    ids, _ = first_seen_ids(prep, ["sex", "sterilization"], "seq", "sex_id")
    return ids.select(F.col("sex_id").cast("int"), "sex", "sterilization")


def outcome_codes(spark: SparkSession) -> DataFrame:
    """The fixed outcome code table (whatever the input holds)."""
    rows = [(code, label) for label, code in OUTCOME_CODES.items()]
    return spark.createDataFrame(rows, "outcome_type_id int, outcome_type string")


def outcome_codes_per_day(prep: DataFrame) -> DataFrame:
    """The fixed outcome code table repeated for each run date of ``prep``."""
    codes = F.array(
        *[F.struct(F.lit(code).alias("outcome_type_id"), F.lit(label).alias("outcome_type"))
          for label, code in OUTCOME_CODES.items()]
    )
    return (
        prep.select("ds").distinct()
        .select("ds", F.explode(codes).alias("code"))
        .select("code.outcome_type_id", "code.outcome_type", "ds")
    )


def fact_rows(prep: DataFrame, dim_type: DataFrame, dim_sex: DataFrame) -> DataFrame:
    """One fact row per line: ids looked up by value in the merged dimensions.

    The type id matches the exact animal type text (null matches null) and the
    sex id the (sex, sterilization) pair, so ids always join back to the line's
    own labels.
    """
    keep = ["ds"] if "ds" in prep.columns else []
    n_types, n_sex = dim_type.count(), dim_sex.count()
    types = F.broadcast(dim_type) if n_types <= BROADCAST_ROW_LIMIT else dim_type
    sexes = F.broadcast(dim_sex) if n_sex <= BROADCAST_ROW_LIMIT else dim_sex
    with_type = key_lookup(prep, types, ["animal_type"], ["type_id"], how="left")
    with_sex = key_lookup(with_type, sexes, ["sex", "sterilization"], ["sex_id"], how="left")
    return with_sex.select(*keep, *FACT_COLUMNS)


def fact_violations(fact: DataFrame) -> DataFrame:
    """Lines breaking a fact constraint, with every reason that applies."""
    reasons = F.concat_ws("; ", *[F.when(test, F.lit(reason)) for reason, test in fact_rules()])
    broken = reduce(lambda a, b: a | b, [F.coalesce(test, F.lit(False)) for _, test in fact_rules()])
    keep = ["ds"] if "ds" in fact.columns else []
    return fact.where(broken).select(*keep, "seq", reasons.alias("reason"))


def valid_fact(fact: DataFrame) -> DataFrame:
    ok = reduce(lambda a, b: a & b, [~F.coalesce(test, F.lit(False)) for _, test in fact_rules()])
    return fact.where(ok)


# ------------------------------------------------------------------ merges


def new_numbered_members(
    prep: DataFrame, stored: DataFrame, cols: list[str], key: str
) -> DataFrame:
    """Values of ``cols`` not stored yet, numbered after the stored maximum by first appearance.

    ``first_ds`` is the run date that first held them.
    """
    firsts = prep.groupBy(*cols).agg(F.min(F.struct("ds", "seq")).alias("__first"))
    fresh = new_members(firsts, stored, cols)
    start = stored.agg(F.max(key)).first()[0] or 0
    numbered, _ = dense_keys(fresh, key, start=int(start), order_by=["__first"])
    return numbered.select(F.col(key).cast("int").alias(key), *cols, F.col("__first.ds").alias("first_ds"))


def new_animals(prep: DataFrame, stored: DataFrame) -> DataFrame:
    """Animals (non-null id of at most 7 characters) not stored yet, from their first line.

    ``first_ds`` is that line's run date.
    """
    candidates = prep.where(
        F.col("animal_id").isNotNull() & (F.length("animal_id") <= ANIMAL_ID_WIDTH)
    )
    candidates = candidates.withColumn("first_ds", F.col("ds"))
    firsts = first_row_per_key(candidates, ["animal_id"], F.struct("ds", "seq"), [*ANIMAL_COLUMNS[1:], "first_ds"])
    return new_keys(firsts, stored, "animal_id")


def new_days(prep: DataFrame, stored: DataFrame) -> DataFrame:
    """Event days not stored yet, with the first run date that holds them."""
    seen = handoff_dim_dates(prep).groupBy(*DATE_COLUMNS).agg(F.min("ds").alias("first_ds"))
    return new_keys(seen, stored, "date_id")


# ------------------------------------------------------------------ the star

# Dimensions whose growth the load log records, and the log's column for each.
COUNTED_DIMENSIONS = {
    "dim_animals": "new_animals",
    "dim_dates": "new_dates",
    "dim_type": "new_types",
    "dim_sex": "new_sex_pairs",
}
LOG_SCHEMA = "ds date, fact_replaced boolean, run bigint, " + ", ".join(f"{c} bigint" for c in COUNTED_DIMENSIONS.values())


class DailyStar:
    """The daily star's stored tables, hand-offs, quarantine and load log in a ``TableStore``."""

    DIMENSIONS = {
        "dim_animals": "animal_id",
        "dim_dates": "date_id",
        "dim_type": "type_id",
        "dim_outcome_types": "outcome_type_id",
        "dim_sex": "sex_id",
    }

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def seed(self, animals: DataFrame, types: DataFrame, sexes: DataFrame, dates: DataFrame) -> "DailyStar":
        """Start from dimension rows already stored elsewhere (e.g. the current warehouse)."""
        with self.store.run():
            self.store.replace("dim_animals", animals)
            self.store.replace("dim_type", types)
            self.store.replace("dim_sex", sexes)
            self.store.replace("dim_dates", dates)
        return self

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def _log(self) -> DataFrame:
        return self.store.read("load_log") if self.store.exists("load_log") else self.spark.createDataFrame([], LOG_SCHEMA)

    def fact_date(self) -> dt.date | None:
        """Run date of the stored fact: the last one that replaced it."""
        return self._log().where("fact_replaced").agg(F.max_by("ds", F.struct("run", "ds"))).first()[0]

    def loaded_dates(self) -> set[dt.date]:
        return {r[0] for r in self._log().select("ds").distinct().collect()}

    def load_snapshots(self, rows: DataFrame, verify: bool = True) -> list[dt.date]:
        """Run the daily load for every ``ds`` in ``rows`` as if each date ran in order.

        ``rows`` are raw snapshot lines with ``ds`` and ``seq``. Returns the run
        dates loaded.
        """
        prep = written(prepare_outcomes(rows), "prepared")
        days = sorted(r[0] for r in prep.select("ds").distinct().collect())
        if days:
            with self.store.run():
                self._load(prep, days, verify)
        return days

    def _load(self, prep: DataFrame, days: list[dt.date], verify: bool) -> None:
        one_day = len(days) == 1
        added: dict[str, dict[dt.date, int]] = {}

        def merge(name: str, new: DataFrame) -> None:
            """Append new members, which carry the run date that first held them, and count them by it."""
            new = written(new, f"new-{name}")
            added[name] = {r.first_ds: r["count"] for r in new.groupBy("first_ds").count().collect()}
            self.store.append(name, new.drop("first_ds"))

        # Types and sex pairs first: the fact looks its ids up in the merged tables.
        run_concurrently(
            {
                name: (lambda n=name, c=cols, k=key: merge(n, new_numbered_members(prep, self.store.read(n), c, k)))
                for name, cols, key in (("dim_type", ["animal_type"], "type_id"), ("dim_sex", ["sex", "sterilization"], "sex_id"))
            }
        )
        fact = written(fact_rows(prep, self.store.read("dim_type"), self.store.read("dim_sex")), "fact")
        handoffs = {
            "dim_animals": handoff_dim_animals(prep),
            "dim_dates": handoff_dim_dates(prep),
            "dim_type": handoff_dim_type(prep),
            "dim_sex": handoff_dim_sex(prep),
            "fct_outcomes": fact,
            "quarantine": fact_violations(fact),
            "dim_outcome_types": outcome_codes_per_day(prep),
        }

        def write_handoff(name: str, df: DataFrame) -> None:
            if one_day:
                self.store.write_handoff(name, df.drop("ds"), days[0])
            else:
                self.store.write_handoffs(name, df, days)

        # Hand-offs and the three remaining merges are independent jobs.
        stored_codes = self.store.read("dim_outcome_types")
        tasks = {f"handoff {n}": (lambda n=n, df=df: write_handoff(n, df)) for n, df in handoffs.items()}
        tasks["animals"] = lambda: merge("dim_animals", new_animals(prep, self.store.read("dim_animals")))
        tasks["dates"] = lambda: merge("dim_dates", new_days(prep, self.store.read("dim_dates")))
        tasks["codes"] = lambda: self.store.append(
            "dim_outcome_types", new_keys(outcome_codes(self.spark), stored_codes, "outcome_type_id")
        )
        run_concurrently(tasks)

        # Day by day, a date replaces the fact unless a newer date's fact is stored.
        current, log = self.fact_date(), []
        for day in days:
            replaces = current is None or day >= current
            current = day if replaces else current
            log.append((day, replaces, self.store.version(), *[added[n].get(day, 0) for n in COUNTED_DIMENSIONS]))
        if log[-1][1]:
            newest_fact = valid_fact(fact.where(F.col("ds") == F.lit(days[-1]))).select(*FACT_COLUMNS)
            if verify:
                assert_empty(self.foreign_key_violations(newest_fact), "fct_outcomes foreign keys")
            self.store.replace("fct_outcomes", newest_fact)
        self.store.append("load_log", self.spark.createDataFrame(log, LOG_SCHEMA))

    def restore_fact(self, ds) -> None:
        """Put the stored fact back to what the last run for ``ds`` handed over, without the feed.

        Dimensions keep all their members. A date never loaded raises ``ValueError``. The next
        daily run replaces the fact if its date is ``ds`` or later.
        """
        ds = ds if isinstance(ds, dt.date) else dt.date.fromisoformat(str(ds))
        if ds not in self.loaded_dates():
            raise ValueError(f"no run for {ds} in {self.store.root}")
        with self.store.run():
            self.store.replace("fct_outcomes", valid_fact(self.store.read_handoff("fct_outcomes", ds)).select(*FACT_COLUMNS))
            entry = (ds, True, self.store.version(), *[0] * len(COUNTED_DIMENSIONS))
            self.store.append("load_log", self.spark.createDataFrame([entry], LOG_SCHEMA))

    def additions(self) -> DataFrame:
        """Per loaded run date, the rows its runs added to the dimensions: ds, new_animals, new_dates, new_types, new_sex_pairs."""
        return self._log().groupBy("ds").agg(*[F.sum(c).alias(c) for c in COUNTED_DIMENSIONS.values()])

    def labelled_fact(self) -> DataFrame:
        """The stored fact with the values of its dimension rows instead of their ids."""
        animals, dates = self.store.read("dim_animals"), self.store.read("dim_dates").select("date_id", "date")
        fact = self.store.read("fct_outcomes").join(animals, "animal_id").join(dates, "date_id")
        for name, key in (("dim_outcome_types", "outcome_type_id"), ("dim_type", "type_id"), ("dim_sex", "sex_id")):
            fact = fact.join(self.store.read(name), key, "left")
        return fact.select(
            "seq", *ANIMAL_COLUMNS, "date", "time", "outcome_type", "animal_type", "sex", "sterilization", "outcome_subtype"
        )

    def load_history(self) -> DataFrame:
        """Per loaded run date: lines served, fact rows kept, lines quarantined, fact replaced.

        Reruns of a date count once; a date replaced the fact if any of its runs did.
        """
        log = self.store.read("load_log").groupBy("ds").agg(F.max("fact_replaced").alias("fact_replaced"))
        served = self.store.read_handoff("fct_outcomes", schema="seq bigint, ds date")
        refused = self.store.read_handoff("quarantine", schema="seq bigint, reason string, ds date")
        served = served.groupBy("ds").agg(F.count(F.lit(1)).alias("lines"))
        refused = refused.groupBy("ds").agg(F.count(F.lit(1)).alias("quarantined"))
        return (
            log.join(served, "ds", "left")
            .join(refused, "ds", "left")
            .select(
                "ds",
                F.coalesce("lines", F.lit(0)).alias("lines"),
                (F.coalesce("lines", F.lit(0)) - F.coalesce("quarantined", F.lit(0))).alias("kept"),
                F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
                "fact_replaced",
            )
        )

    def foreign_key_violations(self, fact: DataFrame) -> DataFrame:
        """Non-null fact keys absent from the stored dimensions."""
        refs = [
            ("animal_id", self.store.read("dim_animals"), "animal_id"),
            ("date_id", self.store.read("dim_dates"), "date_id"),
            ("outcome_type_id", self.store.read("dim_outcome_types"), "outcome_type_id"),
            ("type_id", self.store.read("dim_type"), "type_id"),
            ("sex_id", self.store.read("dim_sex"), "sex_id"),
        ]
        return check_foreign_keys(fact, refs)


# ------------------------------------------------------------ feed health

# Days a snapshot keeps serving an event after the day it happened.
SERVED_DAYS_AFTER_EVENT = 2


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Per run date: lines, late lines (event more than two days before ds) and the worst delay.

    Lines whose event time does not parse count as lines but never as late.
    """
    delay = F.datediff(F.col("ds"), F.to_date(parse_timestamp("datetime")))
    return rows.groupBy("ds").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay > SERVED_DAYS_AFTER_EVENT, 1)).alias("late_lines"),
        F.max(delay).alias("max_days_late"),
    )


# ------------------------------------------- categorical-code and zipped views


def reference_fct_codes(prep: DataFrame) -> DataFrame:
    """Per line, the sorted categorical codes of animal type and sex (null -> 0)."""
    typed = categorical_codes(prep.select("seq", "animal_type", "sex"), "animal_type", "type_id")
    coded = categorical_codes(typed, "sex", "sex_id")
    return coded.select("seq", "type_id", "sex_id")


def sorted_type_codes(prep: DataFrame) -> DataFrame:
    """Distinct animal types (null included) with their sorted categorical code."""
    values = prep.select("animal_type").distinct()
    return categorical_codes(values, "animal_type", "code").select("animal_type", "code")


def reference_dim_sex(prep: DataFrame) -> DataFrame:
    """First-seen sex values zipped by position with first-seen sterilization values.

    Both lists include null. If their lengths differ the pairing is undefined
    and ``ValueError`` is raised.
    """
    sexes, n_sex = first_seen_ids(prep, ["sex"], "seq", "sex_id")
    sterils, n_steril = first_seen_ids(prep, ["sterilization"], "seq", "sex_id")
    if n_sex != n_steril:
        raise ValueError(
            f"{n_sex} distinct sex values but {n_steril} sterilization values; cannot pair them"
        )
    return (
        sexes.select("sex_id", "sex")
        .join(sterils.select("sex_id", "sterilization"), "sex_id")
        .select(F.col("sex_id").cast("int"), "sex", "sterilization")
    )
