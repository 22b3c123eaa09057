"""Key generation: dense surrogate keys, first-seen ids and categorical codes.

A global ``row_number()`` without a partition moves every row into one task.
``dense_keys`` instead writes the input once, each row with its partition and
its position in it, counts rows per partition, and adds the position to the
running count of earlier partitions. Only one number per partition travels to
the driver. When the numbering must follow
an order, the input is first range-partitioned and sorted on that order, so
partition index order is key order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import written

_PID = "__part"
_ROW = "__row"
POSITION = [_PID, _ROW]
_OFF = "__off"

# Largest row count of a dimension we send to every executor as a broadcast.
BROADCAST_ROW_LIMIT = 200_000


def _row_in_partition() -> Column:
    # monotonically_increasing_id() is documented as (partition index << 33) +
    # record number within the partition, so subtracting the partition part
    # leaves the 0-based position of the row in its partition.
    return F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )


def dense_keys(
    df: DataFrame,
    name: str,
    start: int = 0,
    order_by: Sequence[str | Column] | None = None,
    num_partitions: int | None = None,
    write: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` densely as ``start + 1 .. start + n`` in column ``name``.

    Without ``order_by`` the assignment order is whatever the partitions hold;
    with it, numbers follow that order (ties broken arbitrarily). Returns the
    numbered DataFrame and ``n``.

    ``write`` writes the rows with their ``POSITION`` columns and returns them as read
    back, for rows that a table keeps anyway; by default they go to a scratch folder.
    """
    spark = df.sparkSession
    if order_by:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = df.select("*", F.spark_partition_id().alias(_PID), _row_in_partition().alias(_ROW))
    tagged = write(tagged) if write else written(tagged, "keys")
    counts = sorted(
        (r[0], r[1]) for r in tagged.groupBy(_PID).agg(F.count(F.lit(1))).collect()
    )
    offsets, total = [], 0
    for pid, n_rows in counts:
        offsets.append((pid, total))
        total += n_rows
    off_df = spark.createDataFrame(offsets, f"{_PID} int, {_OFF} long")
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = (
        tagged.join(F.broadcast(off_df), _PID)
        .withColumn(name, (F.lit(start) + F.col(_OFF) + F.col(_ROW) + 1).cast("long"))
        .drop(_PID, _ROW, _OFF)
    )
    return numbered.select(name, *df.columns), total


def first_seen_ids(
    df: DataFrame,
    value_cols: Sequence[str],
    order_col: str,
    name: str,
    start: int = 0,
) -> tuple[DataFrame, int]:
    """Distinct value tuples (null is a value) numbered by their first appearance.

    Returns columns ``name``, the value columns and ``first_<order_col>``.
    """
    first = f"first_{order_col}"
    firsts = df.groupBy(*value_cols).agg(F.min(order_col).alias(first))
    return dense_keys(firsts, name, start=start, order_by=[first])


def categorical_codes(df: DataFrame, col: str, name: str = "code") -> DataFrame:
    """Code every row's ``col`` by its 1-based rank among the sorted distinct non-null values.

    Null gets 0. Strings sort by Unicode code point (case-sensitive).
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked, n = dense_keys(values, name, order_by=[col])
    ranked = ranked.withColumn(name, F.col(name).cast("int"))
    lookup = F.broadcast(ranked) if n <= BROADCAST_ROW_LIMIT else ranked
    return df.join(lookup, col, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def first_row_per_key(
    df: DataFrame, key: Sequence[str], order_col: str | Column, cols: Sequence[str]
) -> DataFrame:
    """For each key, the values of ``cols`` from its row with the smallest ``order_col``.

    ``min_by`` aggregates partially before the shuffle, so a hot key sends one
    row per map task rather than all of its rows to one reducer.
    """
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("__first")
    return df.groupBy(*key).agg(picked).select(*key, *[F.col(f"__first.{c}").alias(c) for c in cols])


def maybe_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a side whose row count is known to be at most ``limit``; else leave it to the planner."""
    return F.broadcast(df) if rows <= limit else df
