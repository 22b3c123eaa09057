"""Aggregation building blocks: group counts, running totals and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.star import key_lookup


def running_total(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    bucket: Column,
    out: str = "cumulative_total",
) -> DataFrame:
    """Running sum of ``value_col`` per partition in ``order_col`` order (nulls last).

    Same result as ``SUM(value) OVER (PARTITION BY p ORDER BY o)`` with its
    default RANGE frame (rows with an equal order value are peers), without
    putting a whole partition into one task: ``bucket`` coarsens ``order_col``
    monotonically (for timestamps, the day). Bucket totals get a prefix sum over
    the small bucket table, rows get a running sum inside their bucket, and the
    two add up. A null order value falls in the null bucket, which sorts last.
    """
    b = df.withColumn("__bucket", bucket)
    totals = b.groupBy(*partition_cols, "__bucket").agg(F.sum(value_col).alias("__bucket_total"))
    before = Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_last("__bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.withColumn(
        "__before", F.coalesce(F.sum("__bucket_total").over(before), F.lit(0))
    ).drop("__bucket_total")
    inside = Window.partitionBy(*partition_cols, "__bucket").orderBy(F.asc_nulls_last(order_col))
    within = b.withColumn("__within", F.sum(value_col).over(inside))
    joined = key_lookup(within, offsets, [*partition_cols, "__bucket"], ["__before"])
    return joined.withColumn(out, (F.col("__before") + F.col("__within")).cast("long")).drop(
        "__bucket", "__before", "__within"
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a distributed take-ordered)."""
    return df.orderBy(*order).limit(k)


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort with nulls last on every column."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def case_buckets(value: Column, bands: Sequence[tuple[str, Column]]) -> Column:
    """Label by the first matching condition; no match (e.g. null) stays null."""
    label = None
    for name, cond in bands:
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label
