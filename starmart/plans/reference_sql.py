"""DuckDB SQL that states what the jobs return, for testing them.

Each constant is standalone SQL over the raw tables registered as views under
their names (``outcome_export``, ``outcome_snapshots``, ``stored_*``). The SQL
states results directly from the raw lines (no surrogate keys), so it checks
the Spark plans independently of how they are built.
"""

from __future__ import annotations

from starmart.schemas import NULL_TOKENS, OUTCOME_CODES, RAW_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _cleaned(table: str, extra: str = "") -> str:
    cols = ",\n    ".join(
        f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in RAW_COLUMNS
    )
    return f"SELECT {extra}seq,\n    {cols}\n  FROM {table}"


_TS = (
    "CASE WHEN regexp_full_match(datetime, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} [AP]M') "
    "THEN try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p') "
    "WHEN regexp_full_match(datetime, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?') "
    "THEN try_cast(replace(datetime, 'T', ' ') AS TIMESTAMP) END"
)
_DOB = (
    "CASE WHEN regexp_full_match(date_of_birth, '\\d{2}/\\d{2}/\\d{4}') "
    "THEN try_strptime(date_of_birth, '%m/%d/%Y')::DATE "
    "WHEN regexp_full_match(date_of_birth, '\\d{4}-\\d{2}-\\d{2}(T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?)?') "
    "THEN try_cast(substr(date_of_birth, 1, 10) AS DATE) END"
)
_SEX_TEXT = "nullif(sex_upon_outcome, 'Unknown')"


def _word(expr: str, i: int) -> str:
    # list indexing is 1-based and gives NULL past the end
    return f"string_split({expr}, ' ')[{i + 1}]"


# Typed staging rows, as CTEs ``clean`` and ``staged``.
STAGED_CTES = f"""clean AS (
  {_cleaned('outcome_export')}
), staged AS (
  SELECT seq, animal_id, name AS animal_name, {_TS} AS ts, {_DOB} AS dob,
    outcome_type, outcome_subtype, animal_type, age_upon_outcome AS age, breed, color,
    {_word('monthyear', 0)} AS month, try_cast({_word('monthyear', 1)} AS INTEGER) AS year,
    {_word(_SEX_TEXT, 1)} AS sex, {_word(_SEX_TEXT, 0)} AS sterilization
  FROM clean
)"""

# Completed years from dob to ts (negative when dob is after ts).
_AGE = (
    "CASE WHEN dob IS NULL OR ts IS NULL THEN NULL "
    "WHEN dob::TIMESTAMP <= ts THEN date_part('year', age(ts, dob::TIMESTAMP)) "
    "ELSE -date_part('year', age(dob::TIMESTAMP, ts)) END"
)
_BAND = (
    "CASE WHEN age_years < 1 THEN 'Kitten' "
    "WHEN age_years >= 1 AND age_years <= 10 THEN 'Adult' "
    "WHEN age_years > 10 THEN 'Senior' END"
)

STAGE_OUTCOMES_SQL = f"""WITH {STAGED_CTES}
SELECT seq, animal_id, animal_name, ts, dob, outcome_type, outcome_subtype, animal_type, age,
  breed, color, month, year, sex, sterilization FROM staged"""

OUTCOME_AGE_YEARS_SQL = f"""WITH {STAGED_CTES}
SELECT seq, CAST({_AGE} AS INTEGER) AS age_years FROM staged"""

# One fact row per staged line in the full-match star: reports group staged rows.
ANIMALS_PER_TYPE_SQL = f"""WITH {STAGED_CTES}
SELECT animal_type, count(*)::BIGINT AS animal_count FROM (
  SELECT DISTINCT animal_type, animal_id, animal_name, breed, color, dob, outcome_subtype FROM staged
) GROUP BY animal_type"""

MULTI_OUTCOME_ANIMALS_SQL = f"""WITH {STAGED_CTES}
SELECT animal_id, count(*)::BIGINT AS outcome_count FROM (
  SELECT DISTINCT animal_id, outcome_type FROM staged
) GROUP BY animal_id HAVING count(*) > 1"""

TOP_MONTHS_SQL = f"""WITH {STAGED_CTES}
SELECT month AS month_name, count(*)::BIGINT AS outcome_count FROM (
  SELECT DISTINCT ts, month, year FROM staged
) GROUP BY month ORDER BY outcome_count DESC, month_name ASC NULLS LAST LIMIT 5"""

ADOPTED_CATS_BY_AGE_SQL = f"""WITH {STAGED_CTES}, aged AS (
  SELECT {_AGE} AS age_years FROM staged WHERE outcome_type = 'Adoption' AND animal_type = 'Cat'
)
SELECT {_BAND} AS cat_age_group, count(*)::BIGINT AS outcome_count FROM aged GROUP BY 1"""

CUMULATIVE_OUTCOMES_SQL = f"""WITH {STAGED_CTES}, per_ts AS (
  SELECT ts, outcome_type, count(*) AS n FROM staged GROUP BY ts, outcome_type
)
SELECT ts AS date, outcome_type,
  CAST(sum(n) OVER (PARTITION BY outcome_type ORDER BY ts ASC NULLS LAST) AS BIGINT) AS cumulative_total
FROM per_ts ORDER BY date ASC NULLS LAST, outcome_type ASC NULLS LAST"""

# The single-column-join fact: fan-out factors per surviving event.
_PARTIAL_CTES = f"""{STAGED_CTES}, animal_dim AS (
  SELECT DISTINCT animal_id, animal_name, breed, color, dob, outcome_subtype FROM staged
), date_dim AS (
  SELECT DISTINCT ts, month, year FROM staged
), sex_dim AS (
  SELECT DISTINCT sex, sterilization FROM staged
), events AS (
  SELECT * FROM staged WHERE animal_id IS NOT NULL AND ts IS NOT NULL
    AND outcome_type IS NOT NULL AND animal_type IS NOT NULL AND sex IS NOT NULL
), fact AS (
  SELECT e.seq, a.animal_id, a.animal_name, a.breed, a.color, a.dob, a.outcome_subtype,
    d.ts, d.month, e.outcome_type, e.animal_type, s.sex, s.sterilization
  FROM events e JOIN animal_dim a ON e.animal_id = a.animal_id
  JOIN date_dim d ON e.ts = d.ts JOIN sex_dim s ON e.sex = s.sex
)"""

BUILD_OUTCOMES_FACT_PARTIAL_SQL = f"""WITH {_PARTIAL_CTES}
SELECT seq, animal_id, animal_name, breed, color, dob, outcome_subtype, ts, outcome_type,
  animal_type, sex, sterilization FROM fact"""

ANIMALS_PER_TYPE_PARTIAL_SQL = f"""WITH {_PARTIAL_CTES}
SELECT animal_type, count(*)::BIGINT AS animal_count FROM (
  SELECT DISTINCT animal_type, animal_id, animal_name, breed, color, dob, outcome_subtype FROM fact
) GROUP BY animal_type"""

MULTI_OUTCOME_ANIMALS_PARTIAL_SQL = f"""WITH {_PARTIAL_CTES}
SELECT animal_id, count(*)::BIGINT AS outcome_count FROM (
  SELECT DISTINCT animal_id, outcome_type FROM fact
) GROUP BY animal_id HAVING count(*) > 1"""

TOP_MONTHS_PARTIAL_SQL = f"""WITH {_PARTIAL_CTES}
SELECT month AS month_name, count(*)::BIGINT AS outcome_count FROM (
  SELECT DISTINCT d.ts, d.month, d.year FROM date_dim d WHERE d.ts IN (SELECT ts FROM events)
) GROUP BY month ORDER BY outcome_count DESC, month_name ASC NULLS LAST LIMIT 5"""

ADOPTED_CATS_BY_AGE_PARTIAL_SQL = f"""WITH {_PARTIAL_CTES}, aged AS (
  SELECT {_AGE} AS age_years FROM fact WHERE outcome_type = 'Adoption' AND animal_type = 'Cat'
)
SELECT {_BAND} AS cat_age_group, count(*)::BIGINT AS outcome_count FROM aged GROUP BY 1"""

CUMULATIVE_OUTCOMES_PARTIAL_SQL = f"""WITH {_PARTIAL_CTES}, per_ts AS (
  SELECT ts, outcome_type, count(*) AS n FROM fact GROUP BY ts, outcome_type
)
SELECT ts AS date, outcome_type,
  CAST(sum(n) OVER (PARTITION BY outcome_type ORDER BY ts) AS BIGINT) AS cumulative_total
FROM per_ts ORDER BY date, outcome_type"""

STAGED_STAR_BUILD_SQL = f"""WITH {STAGED_CTES}
SELECT 'outcomes' AS table_name, count(*)::BIGINT AS row_count FROM staged
UNION ALL SELECT 'animal_dim', count(*) FROM (SELECT DISTINCT animal_id, animal_name, breed, color, dob, outcome_subtype FROM staged)
UNION ALL SELECT 'date_dim', count(*) FROM (SELECT DISTINCT ts, month, year FROM staged)
UNION ALL SELECT 'type_dim', count(*) FROM (SELECT DISTINCT animal_type FROM staged)
UNION ALL SELECT 'outcome_dim', count(*) FROM (SELECT DISTINCT outcome_type FROM staged)
UNION ALL SELECT 'sex_dim', count(*) FROM (SELECT DISTINCT sex, sterilization FROM staged)
UNION ALL SELECT 'outcomes_fact', count(*) FROM staged"""

STAGED_STAR_RERUN_SQL = f"""WITH {STAGED_CTES}
SELECT 'outcomes' AS table_name, 2 * count(*)::BIGINT AS row_count FROM staged
UNION ALL SELECT 'animal_dim', count(*) FROM (SELECT DISTINCT animal_id, animal_name, breed, color, dob, outcome_subtype FROM staged)
UNION ALL SELECT 'date_dim', count(*) FROM (SELECT DISTINCT ts, month, year FROM staged)
UNION ALL SELECT 'type_dim', count(*) FROM (SELECT DISTINCT animal_type FROM staged)
UNION ALL SELECT 'outcome_dim', count(*) FROM (SELECT DISTINCT outcome_type FROM staged)
UNION ALL SELECT 'sex_dim', count(*) FROM (SELECT DISTINCT sex, sterilization FROM staged)
UNION ALL SELECT 'outcomes_fact', 2 * count(*) FROM staged"""

NORMALIZE_HEADERS_SQL = f"SELECT seq, {', '.join(RAW_COLUMNS)} FROM outcome_export"

EXACT_DUPLICATE_LINES_SQL = f"""SELECT min(seq) AS first_seq, count(*)::BIGINT AS copies
FROM outcome_export GROUP BY {', '.join(RAW_COLUMNS)} HAVING count(*) > 1"""

CHECK_COLUMN_TYPES_SQL = f"""WITH clean AS ({_cleaned('outcome_export')}), flagged AS (
  SELECT seq, 'animal_id' AS column_name, animal_id AS value FROM clean WHERE length(animal_id) > 7
  UNION ALL SELECT seq, 'datetime', datetime FROM clean WHERE datetime IS NOT NULL AND ({_TS}) IS NULL
  UNION ALL SELECT seq, 'date_of_birth', date_of_birth FROM clean
    WHERE date_of_birth IS NOT NULL AND ({_DOB}) IS NULL
  UNION ALL SELECT seq, 'monthyear', monthyear FROM clean
    WHERE monthyear IS NOT NULL AND try_cast({_word('monthyear', 1)} AS INTEGER) IS NULL
)
SELECT * FROM flagged"""

FLAT_CLEAN_EXPORT_SQL = f"""WITH clean AS ({_cleaned('outcome_export')})
SELECT animal_id, name, datetime, date_of_birth, outcome_type, outcome_subtype, animal_type,
  age_upon_outcome, breed, color, {_word('monthyear', 0)} AS month, {_word('monthyear', 1)} AS year,
  nullif(sex_upon_outcome, 'Unknown') AS sex
FROM clean"""

# ------------------------------------------------------------ daily star

_CODES = " ".join(
    f"WHEN '{label}' THEN {code}" for label, code in OUTCOME_CODES.items()
)
_LATEST = "(SELECT max(ds) FROM outcome_snapshots)"


def _prepared(where: str) -> str:
    return f"""clean AS (
  {_cleaned('outcome_snapshots', 'ds, ')} WHERE {where}
), prepared AS (
  SELECT ds, seq, animal_id, replace(name, '*', '') AS name, {_DOB} AS dob, breed, color,
    {_TS} AS ts, strftime({_TS}, '%Y%m%d') AS date_id, strftime({_TS}, '%H:%M:%S') AS time,
    CASE coalesce(outcome_type, 'N/A') {_CODES} END AS outcome_type_id,
    animal_type,
    CASE sex_upon_outcome WHEN 'Neutered Male' THEN 'M' WHEN 'Intact Male' THEN 'M'
      WHEN 'Spayed Female' THEN 'F' WHEN 'Intact Female' THEN 'F' WHEN 'Unknown' THEN NULL
      ELSE sex_upon_outcome END AS sex,
    CASE sex_upon_outcome WHEN 'Neutered Male' THEN true WHEN 'Spayed Female' THEN true
      WHEN 'Intact Male' THEN false WHEN 'Intact Female' THEN false END AS sterilization,
    outcome_subtype
  FROM clean
)"""


PREPARE_OUTCOMES_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}
SELECT seq, animal_id, name, dob, breed, color, ts, date_id, time,
  CAST(outcome_type_id AS INTEGER) AS outcome_type_id, animal_type, sex, sterilization, outcome_subtype
FROM prepared"""

SNAPSHOT_SCAN_SQL = f"""SELECT ds, seq, * EXCLUDE (ds, seq) FROM (
  {_cleaned('outcome_snapshots', 'ds, ')}
)"""

SORTED_TYPE_CODES_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}, types AS (SELECT DISTINCT animal_type FROM prepared)
SELECT animal_type, CAST(dense_rank() OVER (ORDER BY animal_type COLLATE "C") AS INTEGER) AS code
FROM types WHERE animal_type IS NOT NULL
UNION ALL SELECT NULL, 0 FROM types WHERE animal_type IS NULL"""

REFERENCE_FCT_CODES_SQL = f"""WITH {_prepared('ds = ' + _LATEST)},
types AS (SELECT animal_type, dense_rank() OVER (ORDER BY animal_type COLLATE "C") AS code
          FROM (SELECT DISTINCT animal_type FROM prepared WHERE animal_type IS NOT NULL)),
sexes AS (SELECT sex, dense_rank() OVER (ORDER BY sex COLLATE "C") AS code
          FROM (SELECT DISTINCT sex FROM prepared WHERE sex IS NOT NULL))
SELECT p.seq, CAST(coalesce(t.code, 0) AS INTEGER) AS type_id, CAST(coalesce(s.code, 0) AS INTEGER) AS sex_id
FROM prepared p LEFT JOIN types t ON p.animal_type = t.animal_type LEFT JOIN sexes s ON p.sex = s.sex"""

BUILD_DIM_DATES_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}
SELECT DISTINCT date_id, CAST(ts AS DATE) AS date, CAST(year(ts) AS SMALLINT) AS year,
  CAST(month(ts) AS SMALLINT) AS month, CAST(day(ts) AS SMALLINT) AS day
FROM prepared WHERE date_id IS NOT NULL"""

BUILD_DIM_ANIMALS_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}
SELECT animal_id, name, dob, breed, color, min(seq) AS first_seq
FROM prepared GROUP BY animal_id, name, dob, breed, color"""

BUILD_DIM_TYPE_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}
SELECT CAST(row_number() OVER (ORDER BY min(seq)) AS INTEGER) AS type_id, animal_type
FROM prepared GROUP BY animal_type"""

BUILD_DIM_SEX_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}
SELECT CAST(row_number() OVER (ORDER BY min(seq)) AS INTEGER) AS sex_id, sex, sterilization
FROM prepared GROUP BY sex, sterilization"""

MERGE_DIM_TYPE_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}, fresh AS (
  SELECT animal_type, min(seq) AS first_seq FROM prepared p
  WHERE NOT EXISTS (SELECT 1 FROM stored_types s WHERE s.animal_type IS NOT DISTINCT FROM p.animal_type)
  GROUP BY animal_type
)
SELECT type_id, animal_type FROM stored_types
UNION ALL
SELECT CAST((SELECT coalesce(max(type_id), 0) FROM stored_types)
  + row_number() OVER (ORDER BY first_seq) AS INTEGER), animal_type FROM fresh"""

MERGE_DIM_SEX_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}, fresh AS (
  SELECT sex, sterilization, min(seq) AS first_seq FROM prepared p
  WHERE NOT EXISTS (SELECT 1 FROM stored_sex s WHERE s.sex IS NOT DISTINCT FROM p.sex
                    AND s.sterilization IS NOT DISTINCT FROM p.sterilization)
  GROUP BY sex, sterilization
)
SELECT sex_id, sex, sterilization FROM stored_sex
UNION ALL
SELECT CAST((SELECT coalesce(max(sex_id), 0) FROM stored_sex)
  + row_number() OVER (ORDER BY first_seq) AS INTEGER), sex, sterilization FROM fresh"""

MERGE_DIM_ANIMALS_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}, firsts AS (
  SELECT animal_id, arg_min(struct_pack(name := name, dob := dob, breed := breed, color := color), seq) AS v
  FROM prepared WHERE animal_id IS NOT NULL AND length(animal_id) <= 7 GROUP BY animal_id
)
SELECT animal_id, name, dob, breed, color FROM stored_animals
UNION ALL
SELECT animal_id, v.name, v.dob, v.breed, v.color FROM firsts
WHERE animal_id NOT IN (SELECT animal_id FROM stored_animals)"""

MERGE_DIM_DATES_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}
SELECT date_id, date, year, month, day FROM stored_dates
UNION ALL
SELECT DISTINCT date_id, CAST(ts AS DATE), CAST(year(ts) AS SMALLINT), CAST(month(ts) AS SMALLINT),
  CAST(day(ts) AS SMALLINT)
FROM prepared WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM stored_dates)"""

BUILD_FCT_OUTCOMES_SQL = f"""WITH {_prepared('ds = ' + _LATEST)},
fresh_types AS (
  SELECT animal_type, min(seq) AS first_seq FROM prepared p
  WHERE NOT EXISTS (SELECT 1 FROM stored_types s WHERE s.animal_type IS NOT DISTINCT FROM p.animal_type)
  GROUP BY animal_type
), types AS (
  SELECT type_id, animal_type FROM stored_types UNION ALL
  SELECT CAST((SELECT coalesce(max(type_id), 0) FROM stored_types) + row_number() OVER (ORDER BY first_seq) AS INTEGER),
    animal_type FROM fresh_types
), fresh_sex AS (
  SELECT sex, sterilization, min(seq) AS first_seq FROM prepared p
  WHERE NOT EXISTS (SELECT 1 FROM stored_sex s WHERE s.sex IS NOT DISTINCT FROM p.sex
                    AND s.sterilization IS NOT DISTINCT FROM p.sterilization)
  GROUP BY sex, sterilization
), sexes AS (
  SELECT sex_id, sex, sterilization FROM stored_sex UNION ALL
  SELECT CAST((SELECT coalesce(max(sex_id), 0) FROM stored_sex) + row_number() OVER (ORDER BY first_seq) AS INTEGER),
    sex, sterilization FROM fresh_sex
), fct AS (
  SELECT p.seq, p.animal_id, p.date_id, p.time, CAST(p.outcome_type_id AS INTEGER) AS outcome_type_id,
    t.type_id, s.sex_id, p.outcome_subtype
  FROM prepared p
  LEFT JOIN types t ON t.animal_type IS NOT DISTINCT FROM p.animal_type
  LEFT JOIN sexes s ON s.sex IS NOT DISTINCT FROM p.sex AND s.sterilization IS NOT DISTINCT FROM p.sterilization
)"""

DAILY_STAR_LOAD_SQL = BUILD_FCT_OUTCOMES_SQL + """
SELECT * FROM fct WHERE animal_id IS NOT NULL AND length(animal_id) <= 7 AND date_id IS NOT NULL
  AND time IS NOT NULL AND outcome_type_id IS NOT NULL"""

CHECK_NOT_NULL_SQL = BUILD_FCT_OUTCOMES_SQL + """
SELECT seq, 'animal_id' AS column_name FROM fct WHERE animal_id IS NULL
UNION ALL SELECT seq, 'date_id' FROM fct WHERE date_id IS NULL
UNION ALL SELECT seq, 'time' FROM fct WHERE time IS NULL
UNION ALL SELECT seq, 'outcome_type_id' FROM fct WHERE outcome_type_id IS NULL"""

BUILD_FCT_OUTCOMES_ROWS_SQL = BUILD_FCT_OUTCOMES_SQL + "\nSELECT * FROM fct"

_CODE_TABLE = " UNION ALL ".join(
    f"SELECT {code} AS outcome_type_id, '{label}' AS outcome_type" for label, code in OUTCOME_CODES.items()
)

DAILY_CUMULATIVE_OUTCOMES_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}, codes AS ({_CODE_TABLE}),
per_day AS (
  SELECT date_id, c.outcome_type, count(*) AS daily_total
  FROM prepared p JOIN codes c ON c.outcome_type_id = p.outcome_type_id
  WHERE date_id IS NOT NULL GROUP BY date_id, c.outcome_type
)
SELECT date_id, outcome_type, CAST(daily_total AS BIGINT) AS daily_total,
  CAST(sum(daily_total) OVER (PARTITION BY outcome_type ORDER BY date_id) AS BIGINT) AS cumulative_total
FROM per_day ORDER BY date_id, outcome_type"""

CONFLICTING_ANIMAL_VERSIONS_SQL = f"""WITH clean AS ({_cleaned('outcome_snapshots')}), v AS (
  SELECT animal_id, replace(name, '*', '') AS name, {_DOB} AS dob, breed, color FROM clean
  WHERE animal_id IS NOT NULL
)
SELECT animal_id, count(DISTINCT (name, dob, breed, color))::BIGINT AS version_count,
  count(*)::BIGINT AS line_count
FROM v GROUP BY animal_id HAVING count(DISTINCT (name, dob, breed, color)) > 1"""

SNAPSHOT_DELTA_SQL = f"""SELECT s.ds, s.seq, s.animal_id FROM outcome_snapshots s
WHERE s.ds > (SELECT min(ds) FROM outcome_snapshots)
AND NOT EXISTS (
  SELECT 1 FROM outcome_snapshots p WHERE p.ds = s.ds - INTERVAL 1 DAY
  AND {' AND '.join(f'p.{c} IS NOT DISTINCT FROM s.{c}' for c in RAW_COLUMNS)}
)"""

CHECK_PRIMARY_KEY_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}, animals AS (
  SELECT DISTINCT animal_id, name, dob, breed, color FROM prepared
)
SELECT 'dim_animals' AS table_name, animal_id AS key_value, count(*)::BIGINT AS row_count
FROM animals GROUP BY animal_id HAVING animal_id IS NULL OR count(*) > 1"""

CHECK_FOREIGN_KEYS_SQL = f"""WITH {_prepared('ds = ' + _LATEST)}
SELECT 'animal_id' AS fk_column, animal_id AS key_value, count(*)::BIGINT AS row_count
FROM prepared WHERE animal_id IS NOT NULL AND length(animal_id) > 7
  AND animal_id NOT IN (SELECT animal_id FROM stored_animals)
GROUP BY animal_id"""

OUT_OF_ORDER_SNAPSHOT_LOAD_SQL = DAILY_STAR_LOAD_SQL

SNAPSHOT_BACKFILL_SQL = f"""WITH {_prepared('true')}, fresh AS (
  SELECT animal_type, min((ds, seq)) AS first_line FROM prepared p
  WHERE NOT EXISTS (SELECT 1 FROM stored_types s WHERE s.animal_type IS NOT DISTINCT FROM p.animal_type)
  GROUP BY animal_type
)
SELECT type_id, animal_type FROM stored_types
UNION ALL
SELECT CAST((SELECT coalesce(max(type_id), 0) FROM stored_types)
  + row_number() OVER (ORDER BY first_line) AS INTEGER), animal_type FROM fresh"""

SNAPSHOT_STREAM_LOAD_SQL = f"""WITH {_prepared('true')}, firsts AS (
  SELECT animal_id, arg_min(struct_pack(name := name, dob := dob, breed := breed, color := color), (ds, seq)) AS v
  FROM prepared WHERE animal_id IS NOT NULL AND length(animal_id) <= 7 GROUP BY animal_id
)
SELECT animal_id, name, dob, breed, color FROM stored_animals
UNION ALL
SELECT animal_id, v.name, v.dob, v.breed, v.color FROM firsts
WHERE animal_id NOT IN (SELECT animal_id FROM stored_animals)"""

INITIAL_HISTORY_LOAD_SQL = f"""WITH clean AS ({_cleaned('outcome_export')}), firsts AS (
  SELECT animal_id, arg_min(struct_pack(name := replace(name, '*', ''), dob := {_DOB}, breed := breed,
    color := color), seq) AS v
  FROM clean WHERE animal_id IS NOT NULL AND length(animal_id) <= 7 GROUP BY animal_id
)
SELECT animal_id, v.name, v.dob, v.breed, v.color FROM firsts"""

REFERENCE_DIM_SEX_SQL = f"""WITH {_prepared('ds = ' + _LATEST)},
sexes AS (SELECT row_number() OVER (ORDER BY min(seq)) AS i, sex FROM prepared GROUP BY sex),
sterils AS (SELECT row_number() OVER (ORDER BY min(seq)) AS i, sterilization FROM prepared GROUP BY sterilization)
SELECT CAST(i AS INTEGER) AS sex_id, sex, sterilization FROM sexes JOIN sterils USING (i)"""

LANDED_CSV_INGEST_SQL = f"""WITH clean AS ({_cleaned('outcome_snapshots', 'ds, ')})
SELECT ds, row_number() OVER (PARTITION BY ds ORDER BY seq) AS line_no, {', '.join(RAW_COLUMNS)}
FROM clean"""

QUARANTINED_LINES_SQL = BUILD_FCT_OUTCOMES_SQL + """
SELECT seq, concat_ws('; ',
  CASE WHEN animal_id IS NULL THEN 'animal_id is null' END,
  CASE WHEN length(animal_id) > 7 THEN 'animal_id longer than 7' END,
  CASE WHEN date_id IS NULL THEN 'date_id is null' END,
  CASE WHEN time IS NULL THEN 'time is null' END,
  CASE WHEN outcome_type_id IS NULL THEN 'outcome_type_id is null' END) AS reason
FROM fct WHERE animal_id IS NULL OR length(animal_id) > 7 OR date_id IS NULL OR time IS NULL
  OR outcome_type_id IS NULL"""

LATE_ARRIVALS_SQL = f"""WITH clean AS ({_cleaned('outcome_snapshots', 'ds, ')}),
d AS (SELECT ds, date_diff('day', CAST(({_TS}) AS DATE), ds) AS delay FROM clean)
SELECT ds, count(*)::BIGINT AS lines, count(CASE WHEN delay > 2 THEN 1 END)::BIGINT AS late_lines,
  CAST(max(delay) AS INTEGER) AS max_days_late
FROM d GROUP BY ds"""

LOAD_HISTORY_SQL = f"""WITH {_prepared('true')}
SELECT ds, count(*)::BIGINT AS lines,
  count(CASE WHEN animal_id IS NOT NULL AND length(animal_id) <= 7 AND date_id IS NOT NULL
    AND time IS NOT NULL AND outcome_type_id IS NOT NULL THEN 1 END)::BIGINT AS kept,
  count(CASE WHEN animal_id IS NULL OR length(animal_id) > 7 OR date_id IS NULL
    OR time IS NULL OR outcome_type_id IS NULL THEN 1 END)::BIGINT AS quarantined,
  true AS fact_replaced
FROM prepared GROUP BY ds"""

# Query name -> SQL, for the queries whose result the SQL states exactly.
KEPT_WAREHOUSE_RUNS_SQL = f"""WITH {_prepared('true')}, animals AS (
  SELECT animal_id, min(ds) AS ds FROM prepared
  WHERE length(animal_id) <= 7 AND animal_id NOT IN (SELECT animal_id FROM stored_animals) GROUP BY 1
), dates AS (
  SELECT date_id, min(ds) AS ds FROM prepared
  WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM stored_dates) GROUP BY 1
), types AS (
  SELECT animal_type, min(ds) AS ds FROM prepared p WHERE NOT EXISTS (
    SELECT 1 FROM stored_types s WHERE s.animal_type IS NOT DISTINCT FROM p.animal_type) GROUP BY 1
), pairs AS (
  SELECT sex, sterilization, min(ds) AS ds FROM prepared p WHERE NOT EXISTS (
    SELECT 1 FROM stored_sex s WHERE s.sex IS NOT DISTINCT FROM p.sex
      AND s.sterilization IS NOT DISTINCT FROM p.sterilization) GROUP BY 1, 2
)
SELECT ds, (SELECT count(*) FROM animals a WHERE a.ds = d.ds) AS new_animals,
  (SELECT count(*) FROM dates a WHERE a.ds = d.ds) AS new_dates,
  (SELECT count(*) FROM types a WHERE a.ds = d.ds) AS new_types,
  (SELECT count(*) FROM pairs a WHERE a.ds = d.ds) AS new_sex_pairs
FROM (SELECT DISTINCT ds FROM outcome_snapshots) d"""

ANIMAL_HISTORY_SQL = f"""WITH {_prepared('true')}, versions AS (
  SELECT animal_id, NULL::DATE AS ds, name, dob, breed, color FROM stored_animals
  UNION ALL SELECT animal_id, ds, name, dob, breed, color FROM prepared WHERE length(animal_id) <= 7
  QUALIFY row_number() OVER (PARTITION BY animal_id, ds ORDER BY seq) = 1
), started AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY animal_id ORDER BY ds NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR dob IS DISTINCT FROM lag(dob) OVER w
    OR breed IS DISTINCT FROM lag(breed) OVER w OR color IS DISTINCT FROM lag(color) OVER w
)
SELECT animal_id, name, dob, breed, color, ds AS valid_from,
  lead(ds) OVER (PARTITION BY animal_id ORDER BY ds NULLS FIRST) AS valid_to
FROM started"""

# Counted afresh from all lines: since is the run date that first held the event.
RESTATED_RUNNING_TOTALS_SQL = f"""WITH lines AS (
  {_cleaned('outcome_export', "DATE '0001-01-01' AS ds, ")} UNION ALL {_cleaned('outcome_snapshots', 'ds, ')}
), events AS (
  SELECT ts::DATE AS day, outcome_type, since FROM (
    SELECT animal_id, name, {_TS} AS ts, {_DOB} AS dob, outcome_type, animal_type, sex_upon_outcome,
      age_upon_outcome, breed, min(ds) AS since
    FROM lines GROUP BY ALL
  ) WHERE ts IS NOT NULL
), daily AS (
  SELECT day, outcome_type, count(*) AS daily_total, min(since) AS published FROM events GROUP BY ALL
)
SELECT d.day, d.outcome_type, any_value(d.daily_total) AS daily_total, count(*) AS cumulative_total,
  count(*) FILTER (e.since <= d.published) AS first_total,
  max(e.since) FILTER (e.since > d.published) AS last_restated
FROM daily d JOIN events e ON e.outcome_type IS NOT DISTINCT FROM d.outcome_type AND e.day <= d.day
GROUP BY d.day, d.outcome_type"""

REFERENCE_SQL = {
    "stage_outcomes": STAGE_OUTCOMES_SQL,
    "outcome_age_years": OUTCOME_AGE_YEARS_SQL,
    "animals_per_type": ANIMALS_PER_TYPE_SQL,
    "multi_outcome_animals": MULTI_OUTCOME_ANIMALS_SQL,
    "top_months": TOP_MONTHS_SQL,
    "adopted_cats_by_age": ADOPTED_CATS_BY_AGE_SQL,
    "cumulative_outcomes": CUMULATIVE_OUTCOMES_SQL,
    "build_outcomes_fact_partial": BUILD_OUTCOMES_FACT_PARTIAL_SQL,
    "animals_per_type_partial": ANIMALS_PER_TYPE_PARTIAL_SQL,
    "multi_outcome_animals_partial": MULTI_OUTCOME_ANIMALS_PARTIAL_SQL,
    "top_months_partial": TOP_MONTHS_PARTIAL_SQL,
    "adopted_cats_by_age_partial": ADOPTED_CATS_BY_AGE_PARTIAL_SQL,
    "cumulative_outcomes_partial": CUMULATIVE_OUTCOMES_PARTIAL_SQL,
    "staged_star_build": STAGED_STAR_BUILD_SQL,
    "staged_star_rerun": STAGED_STAR_RERUN_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "exact_duplicate_lines": EXACT_DUPLICATE_LINES_SQL,
    "check_column_types": CHECK_COLUMN_TYPES_SQL,
    "flat_clean_export": FLAT_CLEAN_EXPORT_SQL,
    "prepare_outcomes": PREPARE_OUTCOMES_SQL,
    "snapshot_scan": SNAPSHOT_SCAN_SQL,
    "sorted_type_codes": SORTED_TYPE_CODES_SQL,
    "reference_fct_codes": REFERENCE_FCT_CODES_SQL,
    "build_dim_dates": BUILD_DIM_DATES_SQL,
    "build_dim_animals": BUILD_DIM_ANIMALS_SQL,
    "build_dim_type": BUILD_DIM_TYPE_SQL,
    "build_dim_sex": BUILD_DIM_SEX_SQL,
    "merge_dim_type": MERGE_DIM_TYPE_SQL,
    "merge_dim_sex": MERGE_DIM_SEX_SQL,
    "merge_dim_animals": MERGE_DIM_ANIMALS_SQL,
    "merge_dim_dates": MERGE_DIM_DATES_SQL,
    "build_fct_outcomes": BUILD_FCT_OUTCOMES_ROWS_SQL,
    "daily_star_load": DAILY_STAR_LOAD_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "daily_cumulative_outcomes": DAILY_CUMULATIVE_OUTCOMES_SQL,
    "conflicting_animal_versions": CONFLICTING_ANIMAL_VERSIONS_SQL,
    "snapshot_delta": SNAPSHOT_DELTA_SQL,
    "check_primary_key": CHECK_PRIMARY_KEY_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "out_of_order_snapshot_load": OUT_OF_ORDER_SNAPSHOT_LOAD_SQL,
    "snapshot_backfill": SNAPSHOT_BACKFILL_SQL,
    "snapshot_stream_load": SNAPSHOT_STREAM_LOAD_SQL,
    "initial_history_load": INITIAL_HISTORY_LOAD_SQL,
    "reference_dim_sex": REFERENCE_DIM_SEX_SQL,
    "quarantined_lines": QUARANTINED_LINES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "load_history": LOAD_HISTORY_SQL,
    "kept_warehouse_runs": KEPT_WAREHOUSE_RUNS_SQL,
    "animal_history": ANIMAL_HISTORY_SQL,
    "restated_running_totals": RESTATED_RUNNING_TOTALS_SQL,
}
