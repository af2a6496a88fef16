"""DuckDB reference SQL for the suggestion queries."""

from itertools import combinations

from batchgate.queries.shared_sql import (
    FIELDS,
    FIELDS_SQL,
    NUMERIC_FIELDS,
    TEXT_FIELDS,
    WAREHOUSE_FIELDS,
    unpivot_fields,
    completeness_bound,
    ratio_where,
    union,
)

_RULE_CONDITIONS = {
    "complete": "p = 1",
    "completeness_bound": "p > 0 AND p < 1",
    "type": "text_type IS NOT NULL",
    "value_set": "n_distinct BETWEEN 1 AND 100 AND 10 * n_distinct <= n",
    "non_negative": f"least_value >= 0 AND (field_name IN {tuple(NUMERIC_FIELDS)} "
    "OR text_type IN ('Integral', 'Fractional'))",
    "unique": "n_distinct = n",
}
_APPLICABLE_RULES = union(
    f"SELECT *, '{name}' AS rule_name FROM profiles WHERE {condition}"
    for name, condition in _RULE_CONDITIONS.items()
)
SUGGEST_CONSTRAINTS = f"""
WITH profiles AS (
    SELECT batch_id, field_name, count(*) AS n, count(v) / count(*) AS p, count(DISTINCT v) AS n_distinct,
        min(TRY_CAST(v AS DOUBLE)) AS least_value,
        CASE WHEN field_name NOT IN {tuple(TEXT_FIELDS)} THEN NULL
            WHEN bool_and(v IN ('true', 'false')) THEN 'Boolean'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) THEN 'Integral'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]*\\.?[0-9]+')) THEN 'Fractional' END AS text_type
    FROM ({unpivot_fields("sales_ledger")}) GROUP BY batch_id, field_name
)
SELECT batch_id, field_name, rule_name,
    CASE WHEN rule_name = 'completeness_bound' THEN {completeness_bound("p", "n")} END AS lower_bound,
    CASE WHEN rule_name = 'type' THEN text_type END AS type_name,
    CASE WHEN rule_name = 'value_set' THEN n_distinct END AS n_values
FROM ({_APPLICABLE_RULES})"""

SUGGEST_COMPLETENESS = f"""
SELECT *, CASE WHEN completeness = 1 THEN 'complete' ELSE 'completeness_bound' END AS rule_name,
    CASE WHEN completeness = 1 THEN 1 ELSE {completeness_bound("completeness", "n_rows")} END AS lower_bound
FROM (
    SELECT store_name, field_name, count(*) AS n_rows, count(v) / count(*) AS completeness
    FROM ({unpivot_fields("sales_feed", keys="store_name")})
    WHERE store_name IS NOT NULL AND field_name <> 'store_name' GROUP BY ALL
) WHERE completeness > 0"""

SUGGEST_VALUE_SETS = union(
    f"""SELECT '{table}' AS table_name, '{field}' AS field_name, count(*) AS n_rows,
        count(DISTINCT {field}) AS n_values, list_sort(list(DISTINCT {field}) FILTER ({field} IS NOT NULL))
        AS allowed_values
    FROM {table} HAVING n_values BETWEEN 1 AND 100 AND 10 * n_values <= n_rows"""
    for table in ("sales_ledger", "orders", "lineitem", "customer", "part", "events")
    for field in WAREHOUSE_FIELDS[table][0]
)

SUGGEST_UNIQUE = union(
    f"""SELECT '{table}' AS table_name, '{field}' AS field_name, count(*) AS n_rows, count({field}) AS n_present,
        count(DISTINCT {field}) AS n_distinct, n_distinct = n_rows AS suggested
    FROM {table} HAVING n_rows > 0 AND 5 * n_distinct >= 4 * n_rows"""
    for table in (
        "sales_ledger",
        "orders",
        "lineitem",
        "customer",
        "events",
        "documents",
    )
    for field in sum(WAREHOUSE_FIELDS[table], [])
)

_FIELD_SETS = union(
    f"SELECT {list(names)} AS names, count(*) AS n_distinct FROM (SELECT DISTINCT {', '.join(names)} FROM lines)"
    for size in (1, 2, 3)
    for names in combinations(FIELDS, size)
)
COMPOSITE_KEYS = f"""
WITH lines AS MATERIALIZED (SELECT DISTINCT {FIELDS_SQL} FROM sales_ledger),
near AS MATERIALIZED (
    SELECT *, (SELECT count(*) FROM lines) AS n_rows FROM ({_FIELD_SETS})
    WHERE n_rows > 0 AND 10 * n_distinct >= 9 * n_rows
)
SELECT array_to_string(names, ',') AS field_names, len(names)::INTEGER AS n_fields, n_rows, n_distinct,
    n_distinct = n_rows AS is_key
FROM near a
WHERE NOT EXISTS (SELECT 1 FROM near b WHERE len(b.names) < len(a.names) AND list_has_all(a.names, b.names))"""

# With x in integer cents, x is within three standard deviations of the mean if
# (n * x - sum)^2 <= 9 * (n * sum_of_squares - sum^2).
_CLIPPING_PASSES = ", ".join(
    f"""kept{i + 1} AS MATERIALIZED (
        SELECT store_name, x FROM kept{i} JOIN (
            SELECT store_name, count(*) AS n, sum(x) AS s, sum(x * x) AS q FROM kept{i} GROUP BY 1
        ) USING (store_name) WHERE (n * x - s) * (n * x - s) <= 9 * (n * q - s * s))"""
    for i in range(10)
)
CLIPPED_SALE_BOUNDS = f"""
WITH kept0 AS MATERIALIZED (
    SELECT store_name, (sale_amount * 100)::HUGEINT AS x FROM sales_ledger
    WHERE store_name IS NOT NULL AND sale_amount IS NOT NULL
), {_CLIPPING_PASSES}
SELECT store_name, n_values, count(*) AS n_kept, n_rounds,
    (min(x)::DECIMAL(20, 0) * 0.01)::DECIMAL(12, 2) AS lower_bound,
    (max(x)::DECIMAL(20, 0) * 0.01)::DECIMAL(12, 2) AS upper_bound,
    avg(x::DOUBLE) / 100 AS mean, stddev_pop(x::DOUBLE) / 100 AS stddev
FROM kept10 JOIN (
    SELECT store_name, max(n) AS n_values, (count(DISTINCT n) - 1)::INTEGER AS n_rounds
    FROM ({union(f"SELECT store_name, count(*) AS n FROM kept{i} GROUP BY 1" for i in range(11))}) GROUP BY 1
) USING (store_name) GROUP BY store_name, n_values, n_rounds"""

SUGGESTIONS_HOLDOUT = f"""
WITH all_cells AS (
    SELECT *, batch_id = (SELECT max(batch_id) FROM sales_ledger) AS is_test FROM ({unpivot_fields("sales_ledger")})
),
learned AS (
    SELECT field_name, count(*) AS n, count(v) / count(*) AS p, count(DISTINCT v) AS n_distinct,
        min(TRY_CAST(v AS DOUBLE)) AS least_value
    FROM all_cells WHERE NOT is_test GROUP BY 1
),
tested AS (
    SELECT field_name, {ratio_where("v IS NOT NULL")} AS present, {ratio_where("v IS NULL OR known")} AS in_set,
        {ratio_where("v IS NULL OR TRY_CAST(v AS DOUBLE) >= 0")} AS not_negative
    FROM all_cells LEFT JOIN (SELECT DISTINCT field_name, v, true AS known FROM all_cells WHERE NOT is_test)
    USING (field_name, v) WHERE is_test GROUP BY 1
),
joined AS (SELECT * FROM learned JOIN tested USING (field_name))
SELECT *, CASE WHEN metric_value >= lower_bound THEN 'Success' ELSE 'Failure' END AS status FROM (
    SELECT field_name, 'complete' AS rule_name, 1::DOUBLE AS lower_bound, present AS metric_value
    FROM joined WHERE p = 1
    UNION ALL SELECT field_name, 'completeness_bound', {completeness_bound("p", "n")}, present
    FROM joined WHERE p > 0 AND p < 1
    UNION ALL SELECT field_name, 'value_set', 1, in_set FROM joined WHERE {_RULE_CONDITIONS["value_set"]}
    UNION ALL SELECT field_name, 'non_negative', 1, not_negative
    FROM joined WHERE field_name IN {tuple(NUMERIC_FIELDS)} AND least_value >= 0
)"""
