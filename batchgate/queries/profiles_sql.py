"""DuckDB SQL equivalents of the profiling queries that have exact results."""

from batchgate.queries.shared_sql import (
    WAREHOUSE_FIELDS,
    unpivot_fields,
    count_if,
    union,
)

PROFILE_TYPES = f"""
SELECT batch_id, field_name, {count_if("class = 'null'")} AS n_null, {count_if("class = 'b'")} AS n_boolean,
    {count_if("class = 'i'")} AS n_integral, {count_if("class = 'f'")} AS n_fractional,
    {count_if("class = 's'")} AS n_string,
    CASE WHEN count(v) = 0 THEN 'Unknown' WHEN n_boolean = count(v) THEN 'Boolean'
        WHEN n_integral = count(v) THEN 'Integral' WHEN n_boolean + n_string = 0 THEN 'Fractional'
        ELSE 'String' END AS inferred_type
FROM (
    SELECT *, CASE WHEN v IS NULL THEN 'null' WHEN v IN ('true', 'false') THEN 'b'
        WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN 'i'
        WHEN regexp_full_match(v, '[+-]?[0-9]*\\.[0-9]+') THEN 'f' ELSE 's' END AS class
    FROM ({unpivot_fields("sales_feed")})
) GROUP BY batch_id, field_name"""

PROFILE_HISTOGRAMS = f"""
SELECT *, n_rows / sum(n_rows) OVER w AS ratio
FROM (SELECT batch_id, field_name, v AS field_value, count(*) AS n_rows FROM ({unpivot_fields("sales_feed")}) GROUP BY ALL)
WINDOW w AS (PARTITION BY batch_id, field_name) QUALIFY count(field_value) OVER w <= 100"""


def _column_profile(table, field):
    is_numeric = field in WAREHOUSE_FIELDS[table][1] and field not in (
        "o_orderdate",
        "l_shipdate",
        "ts",
    )
    value_expr = (
        f"CASE WHEN isfinite({field}::DOUBLE) THEN {field}::DOUBLE END"
        if is_numeric
        else "NULL::DOUBLE"
    )
    return f"""SELECT '{table}' AS table_name, '{field}' AS field_name, count(*) AS n_rows,
        count({field}) AS n_present, count(DISTINCT {field}) AS n_distinct,
        min({value_expr}) AS minimum, max({value_expr}) AS maximum, avg({value_expr}) AS mean FROM {table}"""


PROFILE_WAREHOUSE = union(
    _column_profile(table, field)
    for table in ("orders", "lineitem", "customer", "part", "events")
    for field in sum(WAREHOUSE_FIELDS[table], [])
)
