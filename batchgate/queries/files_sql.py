"""DuckDB SQL equivalents of the queries on raw CSV lines."""

from batchgate.queries.shared_sql import (
    FIELDS,
    HEADERS,
    SPLIT_LINES,
    count_if,
    admission_outcomes,
)

_LINES_CTE = f"lines AS ({SPLIT_LINES}), headers AS (SELECT file_id, fields AS names FROM lines WHERE line_no = 1)"
_HEADER_POSITIONS = [f"list_position(names, '{header}')" for header in HEADERS]
_HEADER_POSITIONS[-1] = (
    f"coalesce({_HEADER_POSITIONS[-1]}, list_position(names, 'Volume Sold'))"
)
_SELECT_BY_HEADER = f"""
SELECT file_id, line_no, {", ".join(f"fields[{pos}] AS {field}" for pos, field in zip(_HEADER_POSITIONS, FIELDS))}
FROM lines LEFT JOIN headers USING (file_id) WHERE is_row"""
_SELECT_HEADER_AUDIT = f"""
SELECT file_id,
    CASE WHEN len(missing_columns) > 0 THEN 'missing' WHEN names IS NOT DISTINCT FROM {HEADERS} THEN 'exact'
        ELSE 'rearranged' END AS status,
    missing_columns, extra_columns, n_rows
FROM (
    SELECT *, list_filter({HEADERS}, lambda h: NOT list_contains(coalesce(names, []), h)) AS missing_columns,
        list_filter(coalesce(names, []), lambda n: NOT list_contains({HEADERS}, n)) AS extra_columns
    FROM (SELECT file_id, {count_if("is_row")} AS n_rows FROM lines GROUP BY file_id)
    LEFT JOIN headers USING (file_id)
)"""

CSV_READ_BY_HEADER = f"WITH {_LINES_CTE} {_SELECT_BY_HEADER}"

CSV_HEADER_AUDIT = f"WITH {_LINES_CTE} {_SELECT_HEADER_AUDIT}"

CSV_MALFORMED_LINES = """
WITH pieces AS (SELECT *, string_split(line_text, '"') AS parts FROM csv_lines),
counted AS (
    SELECT *, (1 + list_sum(list_transform(parts,
        lambda p, i: CASE WHEN i % 2 = 1 THEN length(p) - length(replace(p, ',', '')) ELSE 0 END
    )))::INTEGER AS n_fields FROM pieces
)
SELECT * FROM (
    SELECT l.file_id, l.line_no,
        CASE WHEN trim(l.line_text, ' ') = '' THEN 'blank' WHEN h.file_id IS NULL THEN 'no_header'
            WHEN l.line_text = h.line_text THEN 'repeated_header' WHEN len(l.parts) % 2 = 0 THEN 'open_quote'
            WHEN l.n_fields < h.n_fields THEN 'too_few' WHEN l.n_fields > h.n_fields THEN 'too_many' END AS fault,
        l.n_fields, l.line_text
    FROM counted l LEFT JOIN (SELECT * FROM counted WHERE line_no = 1) h ON h.file_id = l.file_id
    WHERE l.line_no <> 1
) WHERE fault IS NOT NULL"""

CSV_ADMISSION_OUTCOMES = f"""
WITH {_LINES_CTE}
SELECT file_id, a.n_rows,
    CASE WHEN status = 'missing' THEN 'missing_column' ELSE coalesce(outcome, 'failed_checks') END AS outcome
FROM ({_SELECT_HEADER_AUDIT}) a
LEFT JOIN ({admission_outcomes(f"SELECT file_id AS batch_id, * FROM ({_SELECT_BY_HEADER})", "bottles_sold")}) ON batch_id = file_id"""
