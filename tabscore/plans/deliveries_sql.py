"""DuckDB reference queries for :mod:`tabscore.plans.deliveries`."""

from tabscore.plans.common_sql import ATTRIBUTES, ALL_PASSENGERS
from tabscore.sources.tables import PASSENGER_COLUMNS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_INTEGER = "'-?[0-9]+'"
_DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"
_FIELD_POSITIONS = {
    name: position for position, name in enumerate(PASSENGER_COLUMNS, start=1)
}

_SPLIT_LINES = f"""(
    SELECT *, CASE WHEN has_label THEN texts ELSE list_concat(texts[:1], [NULL], texts[2:]) END AS fields,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN line = '' THEN 'blank'
                WHEN NOT regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'quotes'
                WHEN len(texts) <> 11 + has_label::INT THEN 'field_count' END AS fault
    FROM (
        SELECT *, starts_with(file_name, 'train_') AS has_label,
               list_transform(regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1), lambda piece:
                   nullif(CASE WHEN starts_with(piece, '"') THEN replace(piece[2:-2], '""', '"') ELSE piece END, '')
               ) AS texts
        FROM manifest_lines))"""

_HAS_INVALID_NUMBER = " OR ".join(
    f"""NOT regexp_full_match(fields[{_FIELD_POSITIONS[name]}], {_DECIMAL if dtype == "double" else _INTEGER})
        OR fields[{_FIELD_POSITIONS[name]}] IS NOT NULL AND NOT coalesce(isfinite({name}), false)"""
    for name, dtype in PASSENGER_COLUMNS.items()
    if dtype != "string"
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast(fields[{_FIELD_POSITIONS[name]}] AS {dtype}) AS {name}"
    for name, dtype in PASSENGER_COLUMNS.items()
)
CHECKED_LINES = f"""(
    SELECT *, coalesce(fault, CASE WHEN fields[1] IS NULL THEN 'missing_id'
                                   WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' END) AS reason
    FROM (SELECT *, {_TYPED_COLUMNS} FROM {_SPLIT_LINES}))"""

CSV_SCAN = f"SELECT line_id, passenger_id, {ATTRIBUTES} FROM {CHECKED_LINES} WHERE reason IS NULL"

CSV_QUARANTINE = f"SELECT line_id, file_name, line_no, reason, line FROM {CHECKED_LINES} WHERE reason <> 'header'"

CSV_INFER_TYPES = f"""
WITH cells AS (
    SELECT file_name, has_label, fault, unnest({list(PASSENGER_COLUMNS)}) AS column_name,
           unnest(CASE WHEN fault IS NULL THEN fields END) AS cell
    FROM {_SPLIT_LINES})
SELECT file_name, column_name,
       CASE WHEN count(cell) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(cell, {_INTEGER})) AND count(try_cast(cell AS BIGINT)) = count(cell)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, {_DECIMAL})) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled, count(*) FILTER (fault IS NULL AND cell IS NULL) AS empty
FROM cells WHERE has_label OR column_name <> 'survived' GROUP BY file_name, column_name"""

MANIFEST_UPSERT = f"""
WITH stored_rows AS {ALL_PASSENGERS},
winners AS (
    SELECT * FROM {CHECKED_LINES} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY received_at DESC, line_id DESC) = 1)
SELECT passenger_id, {ATTRIBUTES}, line_id,
       CASE WHEN passenger_id IN (SELECT passenger_id FROM stored_rows) THEN 'updated' ELSE 'inserted' END AS action
FROM winners
UNION ALL
SELECT passenger_id, {ATTRIBUTES}, NULL, 'kept' FROM stored_rows ANTI JOIN winners USING (passenger_id)"""

PREDICTION_SINK = """
SELECT passenger_id, coalesce(sex = 'female', false)::INT AS survived,
       row_number() OVER (ORDER BY passenger_id) AS position
FROM passengers_test"""
