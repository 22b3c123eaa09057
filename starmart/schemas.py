"""Schemas, header dialects and the fixed code tables of the outcome warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve raw columns of an outcome feed, in feed order (snake-case dialect).
RAW_COLUMNS = [
    "animal_id",
    "name",
    "datetime",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "outcome_subtype",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
]

# Display-style export headers and the snake-case names they map to.
DISPLAY_HEADERS = {
    "Animal ID": "animal_id",
    "Name": "name",
    "DateTime": "datetime",
    "MonthYear": "monthyear",
    "Date of Birth": "date_of_birth",
    "Outcome Type": "outcome_type",
    "Outcome Subtype": "outcome_subtype",
    "Animal Type": "animal_type",
    "Sex upon Outcome": "sex_upon_outcome",
    "Age upon Outcome": "age_upon_outcome",
    "Breed": "breed",
    "Color": "color",
}

# Text values a CSV feed uses for "missing": the default missing-value markers of
# common CSV tooling. A raw value equal to one of these is read as null.
NULL_TOKENS = [
    "",
    "NULL",
    "null",
    "None",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Outcome type label -> fixed outcome_type_id of the daily star.
OUTCOME_CODES = {
    "Rto-Adopt": 1,
    "Adoption": 2,
    "Euthanasia": 3,
    "Transfer": 4,
    "Return to Owner": 5,
    "Died": 6,
    "Disposal": 7,
    "Missing": 8,
    "Relocate": 9,
    "N/A": 10,
    "Stolen": 11,
}

# Sex-upon-outcome text -> sex letter of the daily star (Unknown means no value).
SEX_CODES = {
    "Neutered Male": "M",
    "Intact Male": "M",
    "Intact Female": "F",
    "Spayed Female": "F",
}

# Sex-upon-outcome text -> sterilization flag of the daily star.
STERILIZATION_CODES = {
    "Neutered Male": True,
    "Intact Male": False,
    "Intact Female": False,
    "Spayed Female": True,
}

# Sentinel meaning "no value" in the sex column.
UNKNOWN = "Unknown"

# Widest animal id the daily star accepts (VARCHAR(7) in the warehouse DDL).
ANIMAL_ID_WIDTH = 7
DATE_ID_WIDTH = 8


def raw_schema(with_ds: bool = False, with_seq: bool = False) -> T.StructType:
    """All-text schema of a raw feed, optionally with the run date and arrival order."""
    fields = []
    if with_ds:
        fields.append(T.StructField("ds", T.DateType(), True))
    fields += [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    if with_seq:
        fields.append(T.StructField("seq", T.LongType(), True))
    return T.StructType(fields)


# Warehouse tables of both stars: (column, Spark SQL type, primary key, required).
# The staged star widens its serial keys to bigint; the daily star keeps the
# declared widths, which check_column_types enforces on load.
WAREHOUSE_TABLES: dict[str, list[tuple[str, str, bool, bool]]] = {
    "outcomes": [
        ("animal_id", "string", False, False),
        ("animal_name", "string", False, False),
        ("ts", "timestamp_ntz", False, False),
        ("dob", "date", False, False),
        ("outcome_type", "string", False, False),
        ("outcome_subtype", "string", False, False),
        ("animal_type", "string", False, False),
        ("age", "string", False, False),
        ("breed", "string", False, False),
        ("color", "string", False, False),
        ("month", "string", False, False),
        ("year", "int", False, False),
        ("sex", "string", False, False),
        ("sterilization", "string", False, False),
    ],
    "animal_dim": [
        ("animal_dim_key", "bigint", True, True),
        ("animal_id", "string", False, False),
        ("animal_name", "string", False, False),
        ("breed", "string", False, False),
        ("color", "string", False, False),
        ("dob", "date", False, False),
        ("outcome_subtype", "string", False, False),
    ],
    "date_dim": [
        ("date_id", "bigint", True, True),
        ("ts", "timestamp_ntz", False, False),
        ("month", "string", False, False),
        ("year", "int", False, False),
    ],
    "type_dim": [
        ("type_id", "bigint", True, True),
        ("animal_type", "string", False, False),
    ],
    "outcome_dim": [
        ("outcome_id", "bigint", True, True),
        ("outcome_type", "string", False, False),
    ],
    "sex_dim": [
        ("sex_id", "bigint", True, True),
        ("sex", "string", False, False),
        ("sterilization", "string", False, False),
    ],
    "outcomes_fact": [
        ("outcomesfact_key", "bigint", True, True),
        ("animal_dim_key", "bigint", False, False),
        ("date_id", "bigint", False, False),
        ("outcome_id", "bigint", False, False),
        ("type_id", "bigint", False, False),
        ("sex_id", "bigint", False, False),
    ],
    "dim_animals": [
        ("animal_id", "string", True, True),
        ("name", "string", False, False),
        ("dob", "date", False, False),
        ("breed", "string", False, False),
        ("color", "string", False, False),
    ],
    "dim_dates": [
        ("date_id", "string", True, True),
        ("date", "date", False, True),
        ("year", "smallint", False, True),
        ("month", "smallint", False, True),
        ("day", "smallint", False, True),
    ],
    "dim_type": [
        ("type_id", "int", True, True),
        ("animal_type", "string", False, False),
    ],
    "dim_outcome_types": [
        ("outcome_type_id", "int", True, True),
        ("outcome_type", "string", False, True),
    ],
    "dim_sex": [
        ("sex_id", "int", True, True),
        ("sex", "string", False, False),
        ("sterilization", "boolean", False, False),
    ],
    "fct_outcomes": [
        ("seq", "bigint", True, True),
        ("animal_id", "string", False, True),
        ("date_id", "string", False, True),
        ("time", "string", False, True),
        ("outcome_type_id", "int", False, True),
        ("type_id", "int", False, False),
        ("sex_id", "int", False, False),
        ("outcome_subtype", "string", False, False),
    ],
}

# Foreign keys of the two facts: (fact, column, dimension, dimension key).
FOREIGN_KEYS = [
    ("outcomes_fact", "animal_dim_key", "animal_dim", "animal_dim_key"),
    ("outcomes_fact", "date_id", "date_dim", "date_id"),
    ("outcomes_fact", "outcome_id", "outcome_dim", "outcome_id"),
    ("outcomes_fact", "type_id", "type_dim", "type_id"),
    ("outcomes_fact", "sex_id", "sex_dim", "sex_id"),
    ("fct_outcomes", "animal_id", "dim_animals", "animal_id"),
    ("fct_outcomes", "date_id", "dim_dates", "date_id"),
    ("fct_outcomes", "outcome_type_id", "dim_outcome_types", "outcome_type_id"),
    ("fct_outcomes", "type_id", "dim_type", "type_id"),
    ("fct_outcomes", "sex_id", "dim_sex", "sex_id"),
]


def table_schema(name: str) -> T.StructType:
    """StructType of a warehouse table."""
    return T.StructType(
        [
            T.StructField(c, T._parse_datatype_string(t), not required)
            for c, t, _, required in WAREHOUSE_TABLES[name]
        ]
    )
