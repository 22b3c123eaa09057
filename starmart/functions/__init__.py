"""Column-level functions: cleaning, recoding and calendar arithmetic.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; none of them calls Python per row.
"""

from starmart.functions.cleaning import (
    encode_outcome_type,
    fill_null,
    missing_to_null,
    normalize_headers,
    recode_sex,
    recode_sterilization,
    sentinel_to_null,
    strip_literal,
    with_missing_as_null,
    word,
)
from starmart.functions.calendar import (
    age_in_years,
    date_key,
    date_parts,
    parse_date,
    parse_timestamp,
    time_of_day,
)

__all__ = [
    "age_in_years",
    "date_key",
    "date_parts",
    "encode_outcome_type",
    "fill_null",
    "missing_to_null",
    "normalize_headers",
    "parse_date",
    "parse_timestamp",
    "recode_sex",
    "recode_sterilization",
    "sentinel_to_null",
    "strip_literal",
    "time_of_day",
    "with_missing_as_null",
    "word",
]
