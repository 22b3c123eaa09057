"""Feed-quality probes: exact copies, conflicting versions and day-over-day deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.star import DIGEST, new_members, tuple_digest


def exact_copies(df: DataFrame, value_cols: Sequence[str], order_col: str = "seq") -> DataFrame:
    """Groups of rows equal in every value column (null equals null), with more than one row.

    Columns: first_<order_col> (smallest in the group), copies (rows in the group).
    Rows are grouped by the digest of their values, so a task holds and moves a few
    bytes per row however long its texts are. Grouping aggregates partially per map task,
    so a very common line costs one row per task before the shuffle.
    """
    return (
        df.select(order_col, *tuple_digest(value_cols))
        .groupBy(*DIGEST)
        .agg(F.min(order_col).alias(f"first_{order_col}"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(f"first_{order_col}", "copies")
    )


def conflicting_versions(df: DataFrame, id_col: str, version_cols: Sequence[str]) -> DataFrame:
    """Ids (non-null) with more than one distinct version tuple.

    Columns: id, version_count (distinct tuples, nulls equal), line_count (rows of the id).
    Two aggregations, both combining map-side, so a hot id never sends its raw
    rows to one reducer.
    """
    versions = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(id_col, *version_cols)
        .agg(F.count(F.lit(1)).alias("__lines"))
    )
    return (
        versions.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("version_count"), F.sum("__lines").cast("long").alias("line_count"))
        .where(F.col("version_count") > 1)
    )


def day_over_day_new(
    df: DataFrame, day_col: str, value_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Rows whose values were not served on the previous day (null equals null).

    The first day has no previous day and is left out. Every copy of a new row
    is returned.
    """
    first_day = df.select(F.min(day_col)).scalar()
    previous = df.select(F.date_add(F.col(day_col), 1).alias(day_col), *value_cols)
    later = df.where(F.col(day_col) > first_day)
    return new_members(later, previous, [day_col, *value_cols]).select(*keep)
