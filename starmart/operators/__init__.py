"""DataFrame-level operators shared by the star builders, loads and reports."""

from starmart.operators.aggregates import case_buckets, running_total, sort_rows, top_k
from starmart.operators.checks import (
    assert_empty,
    check_foreign_keys,
    check_not_null,
    check_primary_key,
    check_values,
)
from starmart.operators.keys import (
    categorical_codes,
    dense_keys,
    first_row_per_key,
    first_seen_ids,
    maybe_broadcast,
)
from starmart.operators.quality import conflicting_versions, day_over_day_new, exact_copies
from starmart.operators.star import dimension_join, key_lookup, new_keys, new_members

__all__ = [
    "assert_empty",
    "case_buckets",
    "categorical_codes",
    "check_foreign_keys",
    "check_not_null",
    "check_primary_key",
    "check_values",
    "conflicting_versions",
    "day_over_day_new",
    "dense_keys",
    "dimension_join",
    "exact_copies",
    "first_row_per_key",
    "first_seen_ids",
    "key_lookup",
    "maybe_broadcast",
    "new_keys",
    "new_members",
    "running_total",
    "sort_rows",
    "top_k",
]
