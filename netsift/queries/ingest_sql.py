"""DuckDB SQL equivalents of the ingestion queries."""

from netsift.queries.common_sql import (
    ALL_CLASSES,
    DEDUPLICATED_LIVE,
    MAPPED_CONNECTIONS,
    ALL_CONNECTIONS,
    IS_VALID_ROW,
    count_where,
    is_valid,
    unpivot,
)
from netsift.schema import LABELLED_COLUMNS, NUMERIC_FEATURES, get_column_type

_TYPES = {name: get_column_type(name).simpleString() for name in LABELLED_COLUMNS}
_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'


def _parse_csv_lines(lines: str) -> str:
    return f"""(
    SELECT *, CASE WHEN line <> '' AND regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*') THEN
        [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '({_FIELD}),', 1)] END AS fields
    FROM {lines})"""


_RECORDS = _parse_csv_lines("capture_lines")
_HEADERS = f"(SELECT file_id, fields AS header FROM {_RECORDS} WHERE line_no = 1)"
_BODY = (
    f"(SELECT * FROM {_RECORDS} LEFT JOIN {_HEADERS} USING (file_id) WHERE line_no > 1)"
)


def _is_parseable(name: str) -> str:
    pattern = "-?[0-9]+([.][0-9]+)?" if _TYPES[name] == "double" else "-?[0-9]+"
    integer_part_in_range = (
        f"""try_cast(split_part("{name}", '.', 1) AS BIGINT) IS NOT NULL"""
    )
    return f"""("{name}" IS NULL OR regexp_full_match("{name}", '{pattern}') AND {integer_part_in_range})"""


_BY_NAME = ", ".join(
    f"""nullif(fields[list_position(header, '{name}')], '') AS "{name}" """
    for name in _TYPES
)
_OUTCOMES = f"""(
    SELECT *, CASE
        WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN list_sort([name FOR name IN header IF name IN {LABELLED_COLUMNS}])
            IS DISTINCT FROM {sorted(LABELLED_COLUMNS)} THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'malformed'
        WHEN NOT ({" AND ".join(_is_parseable(name) for name, dtype in _TYPES.items() if dtype != "string")}) THEN 'bad_number'
        WHEN attack_class IS NULL THEN 'unmapped_label'
        ELSE 'loaded' END AS outcome
    FROM (SELECT *, {_BY_NAME} FROM {_BODY}) LEFT JOIN attack_taxonomy USING (label))"""

_TYPED = ", ".join(
    f'try_cast("{name}" AS {dtype}) AS "{name}"' for name, dtype in _TYPES.items()
)
INGEST_CSV_CAPTURES = f"""
SELECT file_id, line_no, split, {_TYPED}, attack_class FROM {_OUTCOMES} WHERE outcome = 'loaded'"""

_UNMARKED = _parse_csv_lines(
    "(SELECT * REPLACE (if(line_no = 1 AND line[1] = chr(65279), line[2:], line) AS line) FROM capture_lines)"
)
_ANY_NUMBER = """if(regexp_full_match("{0}", ' *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *'),
    try_cast("{0}" AS DOUBLE), NULL) AS "{0}" """
_AS_DOUBLES = ", ".join(
    name if dtype == "string" else _ANY_NUMBER.format(name)
    for name, dtype in _TYPES.items()
)
TOLERANT_STUDY_INPUT = f"""
SELECT * FROM (
    SELECT file_id, line_no, split, {_AS_DOUBLES}, attack_class
    FROM (
        SELECT file_id, line_no, split, {_BY_NAME}
        FROM {_UNMARKED} JOIN (SELECT file_id, fields AS header FROM {_UNMARKED} WHERE line_no = 1) USING (file_id)
        WHERE line_no > 1 AND len(fields) = len(header)
            AND list_sort([name FOR name IN header IF name IN {LABELLED_COLUMNS}]) = {sorted(LABELLED_COLUMNS)})
    JOIN attack_taxonomy USING (label))
WHERE {IS_VALID_ROW}"""

CSV_INGEST_AUDIT = f"""
SELECT file_id, outcome, count(*) AS n_lines, min(line_no) AS first_line_no FROM {_OUTCOMES} GROUP BY ALL"""

CSV_TYPE_INFERENCE = f"""
SELECT file_id, column_no::INT AS column_no, column_name,
    {count_where("value <> ''")} AS n_values, {count_where("value = ''")} AS n_empty,
    CASE WHEN n_values = 0 THEN NULL
        WHEN n_values = {count_where("regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL")}
            THEN 'bigint'
        WHEN n_values = {count_where("regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')")} THEN 'double'
        ELSE 'string' END AS inferred_type
FROM (SELECT file_id, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name FROM {_HEADERS})
LEFT JOIN (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS value
    FROM {_BODY} WHERE len(fields) = len(header)) USING (file_id, column_no)
GROUP BY file_id, column_no, column_name"""

_UNLESS_BLANK = {
    "string": "nullif({0}, '')",
    "double": "if(isnan({0}), NULL, {0})",
    "bigint": '"{0}"',
}
_WITHOUT_BLANKS = ", ".join(
    f'{_UNLESS_BLANK[dtype].format(name)} AS "{name}"' for name, dtype in _TYPES.items()
)
CSV_ROUND_TRIP = f"SELECT split, conn_id, {_WITHOUT_BLANKS} FROM {ALL_CONNECTIONS}"

_FAULTS = ", ".join(
    f"if({is_valid(name)}, NULL, '{name}')" for name in NUMERIC_FEATURES
)
QUARANTINE_CONNECTIONS = f"""
SELECT * FROM (
    SELECT split, conn_id, label, attack_class IS NOT NULL AS label_ok,
        [name FOR name IN [{_FAULTS}] IF name IS NOT NULL] AS bad_columns
    FROM {ALL_CONNECTIONS} LEFT JOIN attack_taxonomy USING (label))
WHERE NOT label_ok OR len(bad_columns) > 0"""

_SOURCES = f"(SELECT * FROM {ALL_CONNECTIONS} UNION ALL BY NAME SELECT 'live' AS split, * FROM {DEDUPLICATED_LIVE})"
_SPELLINGS = unpivot(
    _SOURCES, {name: f'"{name}"::VARCHAR' for name in NUMERIC_FEATURES}
)
COLUMN_QUALITY_REPORT = f"""
SELECT split AS source, feature, count(*) AS n_rows, {count_where("value IS NULL")} AS n_null,
    {count_where("NOT isfinite(value)")} AS n_not_finite, {count_where("isfinite(value) AND value < 0")} AS n_negative,
    min(value) FILTER (WHERE isfinite(value)) AS min_value, max(value) FILTER (WHERE isfinite(value)) AS max_value,
    count(DISTINCT if(value = 0, '0', spelling)) FILTER (WHERE isfinite(value)) = 1 AS is_constant
FROM (SELECT split, feature, value AS spelling, value::DOUBLE AS value FROM {_SPELLINGS})
GROUP BY split, feature"""

MAP_ATTACK_LABELS = f"""
SELECT split, conn_id, label, coalesce(attack_class, 'Other') AS attack_class, code AS y
FROM {ALL_CONNECTIONS} LEFT JOIN attack_taxonomy USING (label) LEFT JOIN {ALL_CLASSES} USING (attack_class)"""

DROP_UNMAPPED_ROWS = f"""
SELECT split, conn_id, attack_class, row_number() OVER (PARTITION BY split ORDER BY conn_id) - 1 AS ordinal
FROM {MAPPED_CONNECTIONS}"""

LABEL_INVENTORY = f"""
SELECT label, coalesce(any_value(attack_class), 'Other') AS attack_class,
    {count_where("split = 'train'")} AS n_train, {count_where("split = 'test'")} AS n_test,
    n_train = 0 AND n_test > 0 AS test_only
FROM {ALL_CONNECTIONS} FULL JOIN attack_taxonomy USING (label) GROUP BY label"""

DATASET_SHAPE = " UNION ALL ".join(
    f"""
    SELECT '{split}' AS split, count(*) AS n_raw, count(attack_class) AS n_rows,
        count(attack_class) FILTER (WHERE {IS_VALID_ROW}) AS n_usable,
        (SELECT count(*) - 1 FROM (DESCRIBE {split}_connections))::INT AS n_cols
    FROM {split}_connections LEFT JOIN attack_taxonomy USING (label)"""
    for split in ("train", "test")
)
