"""Integrity checks that return offending rows (no rows means the check passes).

Parquet tables do not enforce primary keys, foreign keys or NOT NULL, so the
loads run these queries before writing and refuse to write when rows come back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table, key values that are null or held by more than one row.

    Columns: table_name, key_value (the key as text, null for a null key), row_count.
    """
    frames = []
    for table_name, (df, key) in tables.items():
        counted = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            counted.where(F.col("__key").isNull() | (F.col("row_count") > 1)).select(
                F.lit(table_name).alias("table_name"),
                F.col("__key").cast("string").alias("key_value"),
                "row_count",
            )
        )
    return _union(frames)


def check_foreign_keys(fact: DataFrame, refs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-null fact key values with no row in their dimension.

    ``refs`` holds (fact column, dimension, dimension key). Columns: fk_column,
    key_value (as text), row_count (fact rows holding that value). Each fact
    column is counted per value before the anti-join, so a hot key costs one row.
    """
    frames = []
    for fk, dim, dim_key in refs:
        counted = (
            fact.where(F.col(fk).isNotNull())
            .groupBy(F.col(fk).alias("__key"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        missing = counted.join(dim.select(F.col(dim_key).alias("__key")), "__key", "left_anti")
        frames.append(
            missing.select(
                F.lit(fk).alias("fk_column"), F.col("__key").cast("string").alias("key_value"), "row_count"
            )
        )
    return _union(frames)


def check_not_null(df: DataFrame, row_key: str, required: Sequence[str]) -> DataFrame:
    """One row per (row key, required column) whose value is null, in a single pass."""
    flagged = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return df.select(row_key, F.explode(flagged).alias("column_name"))


def check_values(df: DataFrame, row_key: str, rules: Mapping[str, Column]) -> DataFrame:
    """One row per (row key, column) where the column's rule flags the value.

    ``rules`` maps a column name to a boolean Column that is true for a bad
    value. Columns: row key, column_name, value (the value exactly as stored).
    """
    entries = [
        F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, bad in rules.items()
    ]
    flagged = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return df.select(row_key, F.explode(flagged).alias("__bad")).select(
        row_key, "__bad.column_name", "__bad.value"
    )


def assert_empty(violations: DataFrame, what: str) -> None:
    """Raise when a check returns rows; shows a few of them in the message."""
    sample = violations.limit(5).collect()
    if sample:
        raise ValueError(f"{what} failed; first offending rows: {sample}")
