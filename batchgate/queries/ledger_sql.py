"""DuckDB SQL equivalents of the ledger queries that have exact results."""

from batchgate.queries.shared_sql import (
    FIELDS_SQL,
    CLEANED_TYPED_COLUMNS,
    count_if,
    is_invalid,
    admission_outcomes,
    parsed,
)

_HARMONISED = rf"""
SELECT * REPLACE (
    CASE WHEN converted THEN regexp_replace(sale_date, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})$', '\3-\1-\2')
        ELSE sale_date END AS sale_date
), CASE WHEN converted THEN TRY_CAST(round(volume::DECIMAL(24, 2) * 3.785411784, 2) AS DECIMAL(12, 2))
    ELSE volume END AS volume_liters
FROM (SELECT *, folder_year <= 2020 AS converted, {parsed("volume_sold")} AS volume FROM sales_feed)"""

LEGACY_BACKFILL = f"SELECT batch_id, invoice_no, sale_date, volume_liters, converted FROM ({_HARMONISED})"

LEGACY_ADMISSION_OUTCOMES = f"""
SELECT batch_id, n_rows,
    CASE WHEN outcome = 'published' AND NOT all_fit THEN 'failed_checks' ELSE outcome END AS outcome,
    CASE WHEN outcome = 'published' AND all_fit THEN litres END AS published_liters
FROM ({admission_outcomes(_HARMONISED, "bottles_sold")}) JOIN (
    SELECT batch_id, sum(volume_liters)::DECIMAL(22, 2) AS litres, count(volume_liters) = count(*) AS all_fit
    FROM ({_HARMONISED}) GROUP BY batch_id
) USING (batch_id)"""


def _plain_decimal(field):
    amount_expr = rf"regexp_replace({field}, '^\$', '')"
    return rf"""CASE WHEN regexp_full_match({amount_expr}, '-?\d{{1,3}}(,\d{{3}})+\.\d+') THEN replace({amount_expr}, ',', '')
        ELSE regexp_replace({amount_expr}, '^(-?\d+),(\d\d?)$', '\1.\2') END AS {field}"""


REPAIRED_REJECTS = rf"""
SELECT batch_id, count(*) AS n_invalid, {count_if(f"NOT {is_invalid('bottles_sold')}")} AS n_repaired,
    n_repaired = n_invalid AS recoverable
FROM (
    SELECT * REPLACE (
        regexp_replace(item_number, '\.(0{{1,2}}|0{{4,}})$', '') AS item_number,
        regexp_replace(bottles_sold, '\.(0{{1,2}}|0{{4,}})$', '') AS bottles_sold,
        {_plain_decimal("sale_amount")}, {_plain_decimal("volume_sold")}
    ) FROM sales_feed WHERE {is_invalid("bottles_sold")}
) GROUP BY batch_id"""

UPSERTED_LEDGER = f"""
WITH latest AS (
    SELECT DISTINCT {FIELDS_SQL} FROM (
        SELECT batch_id, {CLEANED_TYPED_COLUMNS} FROM (SELECT * FROM sales_feed WHERE NOT {is_invalid("bottles_sold")})
    ) QUALIFY batch_id = max(batch_id) OVER (PARTITION BY invoice_no)
)
SELECT CASE WHEN EXISTS (SELECT 1 FROM sales_ledger l WHERE l.invoice_no = latest.invoice_no) THEN 'updated'
    ELSE 'inserted' END AS origin, {FIELDS_SQL} FROM latest
UNION ALL SELECT 'kept', {FIELDS_SQL} FROM sales_ledger ANTI JOIN latest USING (invoice_no)"""

SCREENED_INVOICES = f"""
WITH received AS (
    SELECT batch_id, invoice_no FROM sales_feed UNION ALL SELECT NULL, invoice_no FROM sales_ledger
),
so_far AS (
    SELECT b.batch_id, count(invoice_no) AS n, count(invoice_no) FILTER (r.batch_id = b.batch_id) AS own
    FROM (SELECT DISTINCT batch_id FROM sales_feed) b JOIN received r ON coalesce(r.batch_id <= b.batch_id, true)
    GROUP BY b.batch_id, invoice_no
)
SELECT batch_id, sum(own)::BIGINT AS n_numbered_rows, {count_if("own > 0 AND n > own")} AS n_seen_before,
    {count_if("n > 0")} AS total_invoices, {count_if("n = 1")} / nullif(sum(n), 0) AS total_uniqueness
FROM so_far GROUP BY batch_id"""
