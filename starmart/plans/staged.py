"""The staged star: a raw export -> typed staging table -> five keyed dimensions -> fact.

``match="full"`` (the default) gives one fact row per staged event: every
dimension key is found by a null-safe match on all of the dimension's columns.
``match="partial"`` uses single-column lookup joins, as a loader that matches
each dimension on one natural column does: events fan out over every variant of their animal id, date rows of
their timestamp and sex rows of their sex word, and events with a null id,
timestamp, outcome type, animal type or sex disappear.

Loads are incremental: staging appends; a dimension gains only members it does
not hold yet, numbered after its largest key; fact keys continue after the
stored maximum. Loading the same export twice leaves the dimensions unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import parse_date, parse_timestamp
from starmart.functions.cleaning import sentinel_to_null, word
from starmart.operators.checks import assert_empty, check_foreign_keys
from starmart.operators.keys import POSITION, dense_keys, maybe_broadcast
from starmart.operators.star import DIGEST, key_lookup, new_members, tuple_digest
from starmart.sources.feeds import clean_feed
from starmart.sources.warehouse import TableStore
from starmart.session import run_concurrently, written

STAGED_COLUMNS = [
    "animal_id",
    "animal_name",
    "ts",
    "dob",
    "outcome_type",
    "outcome_subtype",
    "animal_type",
    "age",
    "breed",
    "color",
    "month",
    "year",
    "sex",
    "sterilization",
]

# (table, surrogate key, natural columns, column the partial loader joins on)
DIMENSIONS = [
    ("animal_dim", "animal_dim_key",
     ["animal_id", "animal_name", "breed", "color", "dob", "outcome_subtype"], "animal_id"),
    ("date_dim", "date_id", ["ts", "month", "year"], "ts"),
    ("outcome_dim", "outcome_id", ["outcome_type"], "outcome_type"),
    ("type_dim", "type_id", ["animal_type"], "animal_type"),
    ("sex_dim", "sex_id", ["sex", "sterilization"], "sex"),
]
DIM_BY_NAME = {d[0]: d for d in DIMENSIONS}
LONG_MEMBER = 4  # dimensions of at least so many columns are matched by the digest of their values
FACT_KEYS = ["outcomesfact_key", "animal_dim_key", "date_id", "outcome_id", "type_id", "sex_id"]


def stage_outcomes(raw: DataFrame) -> DataFrame:
    """Raw export lines -> typed staging rows (one per line, keyed by ``seq``).

    Missing-value tokens become null. ``month``/``year`` are the first and
    second words of monthyear (year as int, null when absent or not a number);
    a sex of ``Unknown`` becomes null, then its first word is the sterilization
    and its second the sex. Names keep their ``*``.
    """
    r = clean_feed(raw)
    sex_text = sentinel_to_null("sex_upon_outcome")
    return r.select(
        "seq",
        F.col("animal_id"),
        F.col("name").alias("animal_name"),
        parse_timestamp("datetime").alias("ts"),
        parse_date("date_of_birth").alias("dob"),
        "outcome_type",
        "outcome_subtype",
        "animal_type",
        F.col("age_upon_outcome").alias("age"),
        "breed",
        "color",
        word("monthyear", 0).alias("month"),
        word("monthyear", 1).try_cast("int").alias("year"),
        word(sex_text, 1).alias("sex"),
        word(sex_text, 0).alias("sterilization"),
    )


def build_dimension(
    staged: DataFrame,
    cols: list[str],
    key: str,
    stored: DataFrame | None = None,
    start: int = 0,
) -> tuple[DataFrame, int]:
    """Distinct member tuples (nulls equal) not stored yet, keyed ``start+1 ..``.

    Returns the new members with their keys and how many there are.
    """
    members = staged.select(*cols)
    if stored is not None and len(cols) >= LONG_MEMBER:
        # A batch mostly repeats stored members. Only digests move to find the others.
        digest = tuple_digest(cols)
        unseen = members.select(*digest).distinct().join(stored.select(*digest), DIGEST, "left_anti")
        unseen = written(unseen, "unseen-members")
        unseen = maybe_broadcast(unseen, unseen.count())
        members = members.select("*", *digest).join(unseen, DIGEST, "left_semi").select(*cols)
    members = members.distinct()
    if stored is not None and len(cols) < LONG_MEMBER:
        members = new_members(members, stored, cols)
    return dense_keys(members, key, start=start)


def full_fact(staged: DataFrame, dims: dict[str, DataFrame], sizes: dict[str, int]) -> DataFrame:
    """One row per staged row: each dimension key by a null-safe match on all its columns.

    ``staged`` carries ``outcomesfact_key``. Small dimensions (by known row
    count) are broadcast and come first, so the shuffles of the others move ids instead of labels;
    animals travel as digests of their values. Adaptive execution splits skewed partitions.
    """
    size = {name: sizes.get(name, 1 << 62) for name, *_ in DIMENSIONS}
    on = {name: cols if len(cols) < LONG_MEMBER else [f"{name}{d}" for d in DIGEST] for name, _, cols, _ in DIMENSIONS}

    def matched(name: str, cols: list[str]) -> list[Column]:
        values = [F.col(c) for c in cols] if on[name] == cols else tuple_digest(cols)
        return [v.alias(c) for v, c in zip(values, on[name], strict=True)]

    fact = staged.select("seq", "outcomesfact_key", *[c for name, _, cols, _ in DIMENSIONS for c in matched(name, cols)])
    for name, key, cols, _ in sorted(DIMENSIONS, key=lambda d: size[d[0]]):
        dim = maybe_broadcast(dims[name].select(key, *matched(name, cols)), size[name])
        fact = key_lookup(fact, dim, on[name], [key], null_safe=len(cols) < LONG_MEMBER).drop(*on[name])
    return fact


def partial_fact(staged: DataFrame, dims: dict[str, DataFrame], sizes: dict[str, int]) -> DataFrame:
    """The single-column lookup fact: plain equality joins on one column per dimension.

    Output is one row per join match, carrying the matched rows' keys and
    natural values. Its size is the product of the fan-outs by definition. The animal
    join, which makes most of them, comes last, so no shuffle moves its matches;
    its hot ids are split by adaptive skew-join handling.
    """
    events = staged.select("seq", "animal_id", "ts", "outcome_type", "animal_type", "sex")
    fact = events
    for name, key, cols, join_col in sorted(DIMENSIONS, key=lambda d: d[0] == "animal_dim"):
        dim = dims[name].select(key, *cols)
        dim = maybe_broadcast(dim, sizes.get(name, 1 << 62))
        fact = fact.join(dim, join_col, "inner")
    return fact


@dataclass
class StagedStar:
    """The staged star's tables in a ``TableStore``."""

    store: TableStore
    match: str = "full"
    sizes: dict[str, int] = field(default_factory=dict)

    TABLES = ["outcomes", "animal_dim", "date_dim", "type_dim", "outcome_dim", "sex_dim", "outcomes_fact"]

    def fact_with_lines(self) -> DataFrame:
        """The fact with the ``seq`` of the export line behind each row."""
        return self.store.read("outcomes_fact", extra="seq bigint")

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def load(self, raw: DataFrame, verify: bool = True) -> None:
        """Load one export batch, whole or not at all: staging rows, new dimension members, facts."""
        if self.match not in ("full", "partial"):
            raise ValueError(f"match must be 'full' or 'partial', not {self.match!r}")
        with self.store.run():
            self._load(raw, verify)

    def _load(self, raw: DataFrame, verify: bool) -> None:
        fact_start = self.store.max_value("outcomes_fact", "outcomesfact_key")
        staged, n_staged = dense_keys(
            stage_outcomes(raw),
            "outcomesfact_key",
            start=fact_start,
            write=lambda rows: self.store.append("outcomes", rows, extra=["seq", *POSITION]),
        )

        def add_members(name: str, key: str, cols: list[str]) -> int:
            stored = self.store.read(name) if self.store.exists(name) else None
            start = self.store.max_value(name, key) if stored is not None else 0
            new, n_new = build_dimension(staged, cols, key, stored, start)
            self.store.append(name, new.select(key, *cols))
            return (self.store.count(name) if stored is not None else 0) + n_new

        # The five dimensions are independent: build them as concurrent jobs.
        self.sizes.update(
            run_concurrently(
                {name: (lambda n=name, k=key, c=cols: add_members(n, k, c)) for name, key, cols, _ in DIMENSIONS}
            )
        )
        dims = {name: self.store.read(name) for name, *_ in DIMENSIONS}

        if self.match == "full":
            fact = full_fact(staged, dims, self.sizes).select("seq", *FACT_KEYS)
        else:
            matches = partial_fact(staged, dims, self.sizes)
            fact, _ = dense_keys(
                matches.select("seq", *FACT_KEYS[1:]), "outcomesfact_key", start=fact_start
            )
        # Each fact row keeps the seq of the export line behind it, for audits and reconciliation.
        fact = self.store.append("outcomes_fact", fact, extra=["seq"])
        if verify:
            if self.match == "full":
                # Keys come from inner joins with the dimensions just written, so
                # one fact row per staged row proves every key resolved.
                n_fact = fact.count()
                if n_fact != n_staged:
                    raise ValueError(f"outcomes_fact has {n_fact} rows for {n_staged} staged lines")
            else:
                refs = [(key, dims[name], key) for name, key, _, _ in DIMENSIONS]
                assert_empty(check_foreign_keys(fact, refs), "outcomes_fact foreign keys")

    def labelled_fact(self) -> DataFrame:
        """The fact read back through its five keys, with the values of its dimension rows."""
        fact = self.store.read("outcomes_fact")
        for name, key, _, _ in DIMENSIONS:
            fact = fact.join(self.store.read(name), key)
        return fact.select(*[c for _, _, cols, _ in DIMENSIONS for c in cols])

    def row_counts(self) -> DataFrame:
        """One row per table with its row count."""
        spark = self.store.spark
        rows = [(name, self.store.count(name)) for name in self.TABLES]
        return spark.createDataFrame(rows, "table_name string, row_count bigint")


def dimension_tables(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name) for name, *_ in DIMENSIONS}
