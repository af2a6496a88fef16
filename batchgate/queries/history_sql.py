"""DuckDB SQL equivalents of the metric history and anomaly detection queries."""

from batchgate.queries.shared_sql import (
    LATEST_METRIC_RECORDS,
    SERIES_KEY,
    unpivot_fields,
    count_if,
    parsed,
    rate_verdict,
)

_FINITE_POINTS = f"SELECT * FROM ({LATEST_METRIC_RECORDS}) WHERE isfinite(metric_value)"
_BATCH_SIZES = f"""SELECT dataset_id, batch_time, metric_value AS batch_size, accepted FROM ({_FINITE_POINTS})
    WHERE field_name = '*' AND metric_name = 'Size'"""

SAVED_HISTORY = f"""
SELECT dataset_id, batch_time, field_name, metric_name, metric_value, accepted, saved_at FROM ({LATEST_METRIC_RECORDS})"""

HISTORY_BY_BATCH = f"""
SELECT dataset_id, batch_time, max(v) FILTER (metric = '*/Size') AS batch_size,
    max(v) FILTER (metric = 'bottles_sold/Completeness') AS bottles_completeness,
    max(v) FILTER (metric = 'sale_amount/Mean') AS sale_mean,
    max(v) FILTER (metric = 'volume_sold/Mean') AS volume_mean
FROM (
    SELECT *, field_name || '/' || metric_name AS metric, CASE WHEN isfinite(metric_value) THEN metric_value END AS v
    FROM ({LATEST_METRIC_RECORDS})
)
WHERE accepted AND batch_time >= TIMESTAMP '2022-10-01' AND batch_time < TIMESTAMP '2023-01-01'
    AND metric IN ('*/Size', 'bottles_sold/Completeness', 'sale_amount/Mean', 'volume_sold/Mean')
GROUP BY dataset_id, batch_time"""

ANOMALY_RELATIVE_RATE = f"""
SELECT *, metric_value / nullif(previous_value, 0) AS rate, {rate_verdict("metric_value", "previous_value")} AS verdict
FROM (
    SELECT {SERIES_KEY}, batch_time, metric_value,
        lag(metric_value) OVER (PARTITION BY {SERIES_KEY} ORDER BY batch_time) AS previous_value
    FROM ({_FINITE_POINTS})
)"""

ANOMALY_SIZE_CHECK = f"""
WITH sizes AS ({_BATCH_SIZES})
SELECT p.dataset_id, p.batch_time, p.batch_size, b.batch_time AS baseline_time, b.batch_size AS baseline_size,
    CASE WHEN b.batch_size IS NULL THEN 'Skipped' WHEN p.batch_size > 2 * b.batch_size THEN 'Warning'
        ELSE 'Success' END AS status
FROM sizes p ASOF LEFT JOIN (SELECT * FROM sizes WHERE accepted) b
    ON p.dataset_id = b.dataset_id AND p.batch_time > b.batch_time"""

ANOMALY_GATE_REPLAY = f"""
WITH RECURSIVE sizes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY batch_time) AS i FROM ({_BATCH_SIZES})
),
replay AS (
    SELECT dataset_id, batch_time, batch_size, NULL::DOUBLE AS baseline_size, batch_size > 0 AS admitted, i
    FROM sizes WHERE i = 1
    UNION ALL
    SELECT s.dataset_id, s.batch_time, s.batch_size, r.baseline,
        coalesce(s.batch_size BETWEEN r.baseline / 2 AND r.baseline * 2, s.batch_size > 0), s.i
    FROM (SELECT dataset_id, i, CASE WHEN admitted THEN batch_size ELSE baseline_size END AS baseline FROM replay) r
    JOIN sizes s ON s.dataset_id = r.dataset_id AND s.i = r.i + 1
)
SELECT * EXCLUDE (i) FROM replay"""

LEARNED_METRIC_BOUNDS = f"""
WITH points AS (
    SELECT *, batch_time > max(batch_time) OVER (PARTITION BY {SERIES_KEY}) - INTERVAL 336 HOUR AS recent FROM ({_FINITE_POINTS})
),
bounds AS (
    SELECT {SERIES_KEY}, count(*) AS n_train, min(metric_value) = max(metric_value) AS equal,
        CASE WHEN equal THEN min(metric_value) ELSE avg(metric_value) - 3 * stddev_pop(metric_value) END AS lower_bound,
        CASE WHEN equal THEN min(metric_value) ELSE avg(metric_value) + 3 * stddev_pop(metric_value) END AS upper_bound
    FROM points WHERE accepted AND NOT recent GROUP BY {SERIES_KEY} HAVING count(*) >= 10
)
SELECT {SERIES_KEY}, batch_time, metric_value, n_train, lower_bound, upper_bound,
    metric_value < lower_bound OR metric_value > upper_bound AS is_anomaly
FROM points JOIN bounds USING ({SERIES_KEY}) WHERE recent"""

ANOMALY_STORE_SIZES = """
WITH counts AS (SELECT store_name, batch_id, count(*) AS n FROM sales_ledger WHERE store_name IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT store_name, batch_id, coalesce(n, 0) AS n_rows,
        lag(coalesce(n, 0)) OVER (PARTITION BY store_name ORDER BY batch_id) AS previous_rows
    FROM (SELECT store_name, min(batch_id) AS first_batch FROM counts GROUP BY 1)
    JOIN (SELECT DISTINCT batch_id FROM sales_ledger) ON batch_id >= first_batch
    LEFT JOIN counts USING (store_name, batch_id)
)
SELECT *, CASE WHEN n_rows = 0 AND previous_rows > 0 THEN 'silent' WHEN n_rows > 0 AND previous_rows = 0 THEN 'resumed'
    WHEN n_rows > 2 * previous_rows THEN 'increase' WHEN 2 * n_rows < previous_rows THEN 'decrease' END AS verdict
FROM grid WHERE verdict IS NOT NULL"""

ANOMALY_UNIT_CHANGE = f"""
SELECT batch_id, n_rows, per_bottle, per_bottle / previous AS rate, {rate_verdict("per_bottle", "previous")} AS verdict
FROM (
    SELECT batch_id, count(*) AS n_rows, avg(volume::DOUBLE / bottles) AS per_bottle,
        lag(avg(volume::DOUBLE / bottles)) OVER (ORDER BY batch_id) AS previous
    FROM (SELECT batch_id, {parsed("bottles_sold")} AS bottles, {parsed("volume_sold")} AS volume FROM sales_feed)
    WHERE bottles > 0 AND volume > 0 GROUP BY batch_id
)"""

HISTOGRAM_DRIFT = f"""
WITH shares AS (
    SELECT batch_id, field_name, v, count(*) / sum(count(*)) OVER (PARTITION BY batch_id, field_name) AS s
    FROM ({unpivot_fields("sales_ledger", ["store_name", "zip_code", "vendor_name", "item_number"])})
    GROUP BY batch_id, field_name, v
),
pairs AS (
    SELECT batch_id AS later, lag(batch_id) OVER (ORDER BY batch_id) AS earlier
    FROM (SELECT DISTINCT batch_id FROM sales_ledger) QUALIFY earlier IS NOT NULL
),
both_shares AS (
    SELECT later, earlier, field_name, v, coalesce(max(s) FILTER (batch_id = later), 0) AS now,
        coalesce(max(s) FILTER (batch_id = earlier), 0) AS before
    FROM pairs JOIN shares ON batch_id IN (later, earlier) GROUP BY later, earlier, field_name, v
)
SELECT later AS batch_id, field_name, earlier AS previous_batch_id, max(abs(now - before)) AS max_shift,
    sum(abs(now - before)) / 2 AS total_shift, {count_if("before = 0")} AS n_new, {count_if("now = 0")} AS n_gone
FROM both_shares GROUP BY later, earlier, field_name"""

MISSED_RUNS = """
SELECT dataset_id, next_time AS batch_time, batch_time AS previous_time, gap / 3600 AS gap_hours,
    total / n_gaps / 3600 AS mean_gap_hours
FROM (
    SELECT *, lead(batch_time) OVER (w ORDER BY batch_time) AS next_time,
        date_sub('second', batch_time, coalesce(next_time, max(batch_time) OVER ())) AS gap,
        count(*) OVER w - 1 AS n_gaps, date_sub('second', min(batch_time) OVER w, max(batch_time) OVER w) AS total
    FROM (SELECT DISTINCT dataset_id, batch_time FROM metric_history) WINDOW w AS (PARTITION BY dataset_id)
) WHERE gap * n_gaps > 2 * total"""
