"""DuckDB reference SQL for the exact state queries, computed directly rather than by merging."""

from batchgate.queries.shared_sql import (
    MEASURES,
    FIELDS_SQL,
    NUMERIC_FIELDS,
    unpivot_fields,
    count_if,
    ratio,
    union,
    uniqueness,
)

BATCH_STATES = f"""
SELECT batch_id, field_name, count(*) AS n_rows, count(v) AS n_present, {count_if("v < 0")} AS n_negative,
    min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, var_pop(v) * count(v) AS m2
FROM ({unpivot_fields("sales_ledger", NUMERIC_FIELDS, data_type="DOUBLE")}) GROUP BY ALL"""

_REPAIRED_METRICS = union(
    f"""SELECT '{field}' AS field_name, count(DISTINCT batch_id) FILTER (n > 1) AS n_replaced, count(*) AS n_rows,
        count({field}) AS n_present, min({field})::DOUBLE AS minimum, max({field})::DOUBLE AS maximum,
        avg({field}) AS mean, stddev_pop({field}) AS stddev FROM repaired"""
    for field in MEASURES
)
METRICS_AFTER_REPAIR = f"""
WITH repaired AS (SELECT batch_id, {FIELDS_SQL}, count(*) AS n FROM sales_ledger GROUP BY ALL) {_REPAIRED_METRICS}"""

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}"
    for c in ("min_value", "max_value", "mean_value", "m2")
)
_DEDUPLICATED_STATES = f"SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS}) FROM (SELECT DISTINCT * FROM scalar_states)"


def _merge_states_sql(group_keys):
    """Return a query that merges states per group, offsetting means by their minimum to keep large ones precise."""
    return f"""
    WITH weighted AS (
        SELECT *, date_trunc('month', batch_time)::DATE AS month,
            CASE WHEN n_present > 0 AND mean_value IS NOT NULL AND m2 IS NOT NULL THEN n_present END AS w
        FROM ({_DEDUPLICATED_STATES})
    ),
    based AS (SELECT *, min(mean_value) FILTER (w > 0) OVER (PARTITION BY {group_keys}) AS base FROM weighted),
    centred AS (
        SELECT *, sum(w * (mean_value - base)) OVER g / sum(w) OVER g AS shift FROM based
        WINDOW g AS (PARTITION BY {group_keys})
    )
    SELECT {group_keys}, count(*) AS n_batches, sum(n_rows)::BIGINT AS n_rows, sum(n_present)::BIGINT AS n_present,
        sum(n_negative)::BIGINT AS n_negative, min(min_value) AS min_value, max(max_value) AS max_value,
        max(base + shift) AS mean_value, sum(m2 + w * pow(mean_value - base - shift, 2)) AS m2, sum(w) AS weight
    FROM centred GROUP BY {group_keys}"""


MERGED_STATES = f"""
SELECT dataset_id, field_name, n_batches, n_rows, n_present, {ratio("n_present", "n_rows")} AS completeness,
    min_value AS minimum, max_value AS maximum, mean_value AS mean, sqrt(m2 / weight) AS stddev
FROM ({_merge_states_sql("dataset_id, field_name")})"""

MONTHLY_STATES = f"SELECT * EXCLUDE (weight) FROM ({_merge_states_sql('dataset_id, field_name, month')})"

MERGED_FREQUENCIES = f"""
SELECT dataset_id, field_name, sum(n)::BIGINT AS n_present, count(*) AS n_distinct, {count_if("n = 1")} AS n_once,
    {count_if("n_batches > 1")} AS n_shared, {ratio("n_once", "n_present")} AS uniqueness
FROM (
    SELECT dataset_id, field_name, field_value, sum(n_rows) AS n, count(*) AS n_batches
    FROM (SELECT DISTINCT * FROM frequency_states) GROUP BY ALL
) GROUP BY dataset_id, field_name"""

_HAS_MEAN_FILTER = "FILTER (n_present > 0 AND mean_value IS NOT NULL)"
ROLLING_STATES = f"""
WITH states AS ({_DEDUPLICATED_STATES})
SELECT dataset_id, field_name, batch_day, count(*) AS n_batches, sum(n_rows)::BIGINT AS n_rows,
    {ratio("sum(n_present)", "sum(n_rows)")} AS completeness, min(min_value) AS minimum, max(max_value) AS maximum,
    sum(n_present * mean_value) {_HAS_MEAN_FILTER} / sum(n_present) {_HAS_MEAN_FILTER} AS mean
FROM (SELECT DISTINCT dataset_id, field_name, batch_time::DATE AS batch_day FROM states)
JOIN states USING (dataset_id, field_name)
WHERE batch_time::DATE BETWEEN batch_day - 27 AND batch_day GROUP BY dataset_id, field_name, batch_day"""

DATASET_CHECK_RESULTS = f"""
WITH metrics AS (
    SELECT dataset_id, coalesce(n, 0)::DOUBLE AS size, {ratio("present", "n")} AS complete,
        {ratio("n - negative", "n")} AS non_negative, uniqueness AS "unique"
    FROM (SELECT dataset_id FROM scalar_states UNION SELECT dataset_id FROM frequency_states)
    LEFT JOIN (
        SELECT dataset_id, sum(n_rows) AS n, sum(n_present) AS present, sum(n_negative) AS negative
        FROM ({_DEDUPLICATED_STATES}) WHERE field_name = 'sale_amount' GROUP BY 1
    ) USING (dataset_id)
    LEFT JOIN (SELECT * FROM ({MERGED_FREQUENCIES}) WHERE field_name = 'invoice_no') USING (dataset_id)
)
SELECT *, CASE WHEN bool_or(status = 'Failure') OVER (PARTITION BY dataset_id) THEN 'Error'
    ELSE 'Success' END AS dataset_status
FROM (
    SELECT dataset_id, rule_kind, metric_value,
        CASE WHEN metric_value = 1 OR (rule_kind = 'size' AND metric_value >= 0) THEN 'Success'
            ELSE 'Failure' END AS status
    FROM metrics UNPIVOT INCLUDE NULLS (metric_value FOR rule_kind IN (size, complete, non_negative, "unique"))
)"""

CUMULATIVE_METRICS = """
SELECT b.batch_id, count(*) AS n_rows, count(bottles_sold) / count(*) AS bottles_completeness,
    min(sale_amount)::DOUBLE AS sale_min, max(sale_amount)::DOUBLE AS sale_max, avg(sale_amount) AS sale_mean,
    stddev_pop(sale_amount) AS sale_stddev, count(DISTINCT store_name) AS n_stores,
    count(DISTINCT vendor_name) AS n_vendors
FROM (SELECT DISTINCT batch_id FROM sales_ledger) b JOIN sales_ledger l ON l.batch_id <= b.batch_id
GROUP BY b.batch_id"""

CUMULATIVE_UNIQUENESS = f"""
SELECT batch_id, {uniqueness("sales_feed", "invoice_no", "batch_id = b.batch_id")} AS batch_uniqueness,
    {uniqueness("sales_feed", "invoice_no", "batch_id <= b.batch_id")} AS total_uniqueness,
    (SELECT count(DISTINCT invoice_no) FROM sales_feed JOIN (
        SELECT invoice_no, min(batch_id) AS first_batch FROM sales_feed GROUP BY 1
    ) USING (invoice_no) WHERE batch_id = b.batch_id AND first_batch < batch_id) AS n_seen_before,
    (SELECT count(DISTINCT invoice_no) FROM sales_feed WHERE batch_id <= b.batch_id) AS total_distinct
FROM (SELECT DISTINCT batch_id FROM sales_feed) b"""
