"""Star-schema joins: key lookups, dimension joins and new-member detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Null-safe matches on at least this many columns join on one 64-bit hash. For fewer, the
# hash would add more to what the join moves than it saves in comparing.
HASHED_MATCH_MIN_COLUMNS = 4
DIGEST = ["__digest_a", "__digest_b"]


def tuple_hash(cols: Sequence[str]) -> Column:
    """64-bit hash of a tuple in which null differs from every value (null flags are hashed too)."""
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def tuple_digest(cols: Sequence[str]) -> list[Column]:
    """Two bigint columns that stand for a tuple in which null differs from every value: a 128-bit hash.

    Matching on them moves 16 bytes a row, however long the texts of the tuple are. With a
    billion tuples, the chance that any two of them share a digest is below 1 in 10^20.
    """
    return [tuple_hash(cols).alias(DIGEST[0]), tuple_hash([*reversed(cols)]).alias(DIGEST[1])]


def _same(a: Column, b: Column) -> Column:
    # Null-safe equality written so the planner keeps it as a residual test
    # instead of turning each column into two more join keys.
    return F.coalesce(a == b, a.isNull() & b.isNull())


def _match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], null_safe: bool) -> Column:
    tests = [
        left[lc].eqNullSafe(right[rc]) if null_safe else left[lc] == right[rc]
        for lc, rc in pairs
    ]
    return reduce(lambda a, b: a & b, tests)


def _hashed_match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], lh: str, rh: str) -> Column:
    """Equality on the tuple hashes, then an exact null-safe check of every column."""
    exact = reduce(lambda a, b: a & b, [_same(left[lc], right[rc]) for lc, rc in pairs])
    return (left[lh] == right[rh]) & exact


def key_lookup(
    rows: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    take: Sequence[str],
    null_safe: bool = True,
    how: str = "inner",
) -> DataFrame:
    """Attach the ``take`` columns of the dimension row whose ``on`` columns equal the row's.

    With ``null_safe`` a null matches a null (one dimension member stands for
    "missing"); without it the join is a plain equality join and rows with a
    null key drop out. Spark turns ``<=>`` keys into hashable join keys, so this
    is an ordinary shuffle or broadcast equi-join.
    """
    renamed = dim.select(
        *[F.col(c).alias(f"__dim_{c}") for c in on],
        *[F.col(c) for c in take if c not in on],
    )
    pairs = [(c, f"__dim_{c}") for c in on]
    if null_safe and len(on) >= HASHED_MATCH_MIN_COLUMNS:
        rows = rows.withColumn("__rows_h", tuple_hash(on))
        renamed = renamed.withColumn("__dim_h", tuple_hash([f"__dim_{c}" for c in on]))
        cond = _hashed_match(rows, renamed, pairs, "__rows_h", "__dim_h")
        return rows.join(renamed, cond, how).drop(*[f"__dim_{c}" for c in on], "__rows_h", "__dim_h")
    cond = _match(rows, renamed, pairs, null_safe)
    return rows.join(renamed, cond, how).drop(*[f"__dim_{c}" for c in on])


def dimension_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a fact to one dimension on its surrogate key."""
    return fact.join(dim, key, how)


def new_members(candidates: DataFrame, stored: DataFrame, on: Sequence[str]) -> DataFrame:
    """Candidate rows whose ``on`` values are not stored yet (null matches null)."""
    renamed = stored.select(*[F.col(c).alias(f"__stored_{c}") for c in on])
    pairs = [(c, f"__stored_{c}") for c in on]
    if len(on) >= HASHED_MATCH_MIN_COLUMNS:
        keep = candidates.columns
        left = candidates.withColumn("__cand_h", tuple_hash(on))
        right = renamed.withColumn("__stored_h", tuple_hash([f"__stored_{c}" for c in on]))
        cond = _hashed_match(left, right, pairs, "__cand_h", "__stored_h")
        return left.join(right, cond, "left_anti").select(*keep)
    cond = _match(candidates, renamed, pairs, True)
    return candidates.join(renamed, cond, "left_anti")


def new_keys(candidates: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose (non-null) key is not stored yet: insert-if-absent's test."""
    return candidates.join(stored.select(key), key, "left_anti")
