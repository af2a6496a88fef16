"""DuckDB reference SQL for the validation queries."""

from batchgate.queries.shared_sql import (
    CLEAN_ZIP,
    FIELDS_SQL,
    TYPED_COLUMNS,
    parse_calendar_date,
    unpivot_fields,
    count_if,
    contract_violations,
    is_invalid,
    matches_pattern,
    union,
)

CONTRACT_VALID_ROWS = f"""
SELECT batch_id, folder_year, {TYPED_COLUMNS} FROM (SELECT * FROM sales_feed WHERE NOT {is_invalid("bottles_sold")})"""

_REJECT_REASONS = ", ".join(
    f"CASE WHEN {condition} THEN '{field}:{reason}' END"
    for field, reason, condition in contract_violations("volume_sold")
)
CONTRACT_REJECTS = f"""
SELECT batch_id, {FIELDS_SQL}, list_filter([{_REJECT_REASONS}], lambda r: r IS NOT NULL) AS reasons
FROM sales_feed WHERE {is_invalid("volume_sold")}"""

_VIOLATION_ROWS = union(
    f"SELECT batch_id, '{field}' AS field_name, '{reason}' AS reason FROM sales_feed WHERE {condition}"
    for field, reason, condition in contract_violations("bottles_sold")
)
CONTRACT_REJECT_COUNTS = f"""
SELECT batch_id, field_name, reason, count(*) AS n_rejected, n_invalid, n_rows
FROM ({_VIOLATION_ROWS}) JOIN (
    SELECT batch_id, {count_if(is_invalid("bottles_sold"))} AS n_invalid, count(*) AS n_rows
    FROM sales_feed GROUP BY batch_id
) USING (batch_id) GROUP BY ALL"""

CONTRACT_CHANGE_IMPACT = f"""
SELECT store_name, {count_if("s AND i")} AS n_both, {count_if("s AND NOT i")} AS n_snapshot_only,
    {count_if("i AND NOT s")} AS n_incremental_only, {count_if("NOT s AND NOT i")} AS n_neither
FROM (SELECT store_name, NOT {is_invalid("volume_sold")} AS s, NOT {is_invalid("bottles_sold")} AS i FROM sales_feed)
GROUP BY store_name"""

ZIP_CLEAN = f"""
SELECT zip_code, {CLEAN_ZIP} AS clean_zip,
    CASE WHEN zip_code IS NULL THEN 'missing' WHEN clean_zip = '' THEN 'lost'
        WHEN clean_zip = zip_code THEN 'unchanged' ELSE 'repaired' END AS outcome,
    count(*) AS n_rows
FROM sales_feed GROUP BY zip_code"""

DATE_PLAUSIBILITY = f"""
SELECT batch_id,
    CASE WHEN sale_date IS NULL THEN 'missing' WHEN NOT {matches_pattern("sale_date")} THEN 'bad_shape'
        WHEN d IS NULL THEN 'impossible' WHEN received_at IS NULL THEN 'unregistered'
        WHEN d > received_at::DATE THEN 'future' WHEN d < received_at::DATE - 60 THEN 'late'
        ELSE 'ok' END AS verdict,
    count(*) AS n_rows, min(d) AS first_date, max(d) AS last_date
FROM (SELECT batch_id, sale_date, {parse_calendar_date("sale_date")} AS d FROM sales_feed)
LEFT JOIN feed_batches USING (batch_id) GROUP BY ALL"""

SPELLING_VARIANTS = f"""
SELECT field_name, regexp_replace(trim(lower(v), ' '), ' +', ' ', 'g') AS normal_form,
    count(*) AS n_spellings, sum(n)::BIGINT AS n_rows, first(v ORDER BY n DESC, v) AS top_spelling,
    max(n) AS top_rows
FROM (
    SELECT field_name, v, count(*) AS n FROM ({unpivot_fields("sales_feed", ["store_name", "vendor_name"])})
    WHERE v IS NOT NULL GROUP BY ALL
) GROUP BY 1, 2 HAVING count(*) > 1"""

CONFLICTING_VALUES = union(
    f"""SELECT '{key}' AS key_field, key_value, '{field}' AS field_name, sum(n)::BIGINT AS n_rows,
        count(*) AS n_values, first(v ORDER BY n DESC, v) AS usual_value, n_rows - max(n) AS n_conflicting
    FROM (
        SELECT {key}::VARCHAR AS key_value, regexp_replace(trim(lower({field}), ' '), ' +', ' ', 'g') AS v,
            count(*) AS n
        FROM sales_ledger WHERE {key} IS NOT NULL AND {field} IS NOT NULL GROUP BY ALL
    ) GROUP BY key_value HAVING count(*) > 1"""
    for key, field in [("store_name", "zip_code"), ("item_number", "vendor_name")]
)
