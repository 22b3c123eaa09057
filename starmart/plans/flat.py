"""Flat clean: one pass from the raw export to a cleaned CSV folder.

Splits monthyear into month and year, nulls a sex of ``Unknown`` and drops the
two source columns. It is a single scan -> project -> write stage with no
shuffle, so it scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cleaning import sentinel_to_null, word
from starmart.operators.keys import dense_keys
from starmart.schemas import RAW_COLUMNS
from starmart.sources.feeds import clean_feed, read_csv, write_csv

FLAT_COLUMNS = [c for c in RAW_COLUMNS if c not in ("monthyear", "sex_upon_outcome")] + [
    "month",
    "year",
    "sex",
]


def flat_clean(raw: DataFrame) -> DataFrame:
    """Cleaned rows: ten raw columns unchanged, then month, year and sex (all text).

    ``seq`` is kept in front when the input has it, so callers can order lines.
    """
    r = clean_feed(raw)
    keep = ["seq"] if "seq" in r.columns else []
    return r.select(
        *keep,
        *[c for c in RAW_COLUMNS if c not in ("monthyear", "sex_upon_outcome")],
        word("monthyear", 0).alias("month"),
        word("monthyear", 1).alias("year"),
        sentinel_to_null("sex_upon_outcome").alias("sex"),
    )


def flat_clean_export(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    multiline: bool = True,
    index: bool = False,
) -> DataFrame:
    """Write the flat clean of ``raw`` as one headed CSV folder and return what reads back.

    By default no index column is written. With ``index`` a first column
    ``index`` numbers the lines 0.. in arrival (``seq``) order, computed with
    distributed dense keys. Leading and trailing spaces, quotes, commas, tabs
    and Unicode survive the round trip, as do line breaks unless ``multiline``
    is off; empty fields read back as null.
    """
    rows = flat_clean(raw)
    columns = FLAT_COLUMNS
    if index:
        numbered, _ = dense_keys(rows, "index", start=-1, order_by=["seq"])
        rows, columns = numbered, ["index", *FLAT_COLUMNS]
    write_csv(rows.select(*columns), target)
    back = read_csv(spark, target, multiline)
    return back.select(*[F.col(c).cast("string") for c in columns])
