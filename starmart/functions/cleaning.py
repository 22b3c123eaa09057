"""Cleaning and recoding of raw feed text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import (
    DISPLAY_HEADERS,
    NULL_TOKENS,
    OUTCOME_CODES,
    SEX_CODES,
    STERILIZATION_CODES,
    UNKNOWN,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """A value equal to one of the missing-value tokens becomes null."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def with_missing_as_null(
    df: DataFrame, columns: Iterable[str] | None = None, tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Null out missing-value tokens in the given (default: all string) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    tokens = list(tokens)
    return df.withColumns({c: missing_to_null(c, tokens) for c in columns})


def normalize_headers(df: DataFrame, mapping: Mapping[str, str] = DISPLAY_HEADERS) -> DataFrame:
    """Rename display-style headers to snake case; absent names are ignored.

    Applying it twice changes nothing, so jobs can call it on either dialect.
    """
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def sentinel_to_null(c: Column | str, sentinel: str = UNKNOWN) -> Column:
    """A whole value equal to the sentinel becomes null."""
    return F.nullif(_col(c), F.lit(sentinel))


def fill_null(c: Column | str, value: str) -> Column:
    """Null becomes the given value."""
    return F.coalesce(_col(c), F.lit(value))


def strip_literal(c: Column | str, text: str = "*") -> Column:
    """Remove every occurrence of a literal text (not a pattern)."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def word(c: Column | str, i: int, sep: str = " ") -> Column:
    """The i-th (0-based) word of a text split on a single separator; null if absent."""
    return F.get(F.split(_col(c), sep), i)


def _lookup(mapping: Mapping, c: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def recode_sex(c: Column | str) -> Column:
    """Neutered/Intact Male -> M, Spayed/Intact Female -> F, Unknown -> null.

    Any other text passes through unchanged so unexpected labels stay visible.
    """
    c = _col(c)
    return F.when(c != F.lit(UNKNOWN), F.coalesce(_lookup(SEX_CODES, c), c))


def recode_sterilization(c: Column | str) -> Column:
    """Neutered/Spayed -> true, Intact -> false, anything else -> null."""
    return _lookup(STERILIZATION_CODES, _col(c)).cast("boolean")


def encode_outcome_type(c: Column | str) -> Column:
    """Outcome label -> fixed outcome_type_id; null counts as N/A, unknown labels give null."""
    return _lookup(OUTCOME_CODES, fill_null(c, "N/A")).cast("int")
