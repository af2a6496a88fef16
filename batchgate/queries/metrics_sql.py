"""DuckDB SQL equivalents of the metric queries."""

from batchgate.queries.shared_sql import (
    FIELDS,
    MEASURES,
    PATTERNS,
    unpivot_fields,
    count_if,
    matches_pattern,
    parsed,
    ratio,
    ratio_where,
    union,
    uniqueness,
)

_METRIC_SPECS = [
    ("*", "Size", "count(*)"),
    *((field, "Completeness", ratio_where(f"{field} IS NOT NULL")) for field in FIELDS),
    (
        "invoice_no",
        "Uniqueness",
        uniqueness("sales_ledger", "invoice_no", "batch_id = b.batch_id"),
    ),
    *(
        (field, "PatternMatch", ratio_where(matches_pattern(field)))
        for field in PATTERNS
    ),
    *(
        (field, "CountDistinct", f"count(DISTINCT {field})")
        for field in ("store_name", "vendor_name")
    ),
    *(
        (field, "Compliance", ratio_where(f"coalesce({field} >= 0, true)"))
        for field in MEASURES
    ),
    *(
        (field, name, f"{agg_func}({field})")
        for field in MEASURES
        for name, agg_func in dict(
            Minimum="min", Maximum="max", Mean="avg", StandardDeviation="stddev_pop"
        ).items()
    ),
]
_METRIC_ROWS = union(
    f"""SELECT batch_id, '{field}' AS field_name, '{name}' AS metric_name,
        '{"Dataset" if field == "*" else "Column"}' AS entity, ({sql})::DOUBLE AS metric_value
    FROM sales_ledger b GROUP BY batch_id""" for field, name, sql in _METRIC_SPECS
)
METRICS_REPORT = f"SELECT * FROM ({_METRIC_ROWS}) WHERE metric_value IS NOT NULL"

METRIC_COMPLETENESS = f"""
SELECT batch_id, field_name, count(*) AS n_rows, count(v) AS n_present, count(v) / count(*) AS completeness
FROM ({unpivot_fields("sales_feed")}) GROUP BY ALL"""

NUMERIC_METRICS = f"""
SELECT batch_id, field_name, count(v) AS n_values, min(v) AS minimum, max(v) AS maximum, avg(v) AS mean,
    stddev_pop(v) AS stddev
FROM ({union(f"SELECT batch_id, '{f}' AS field_name, {parsed(f)}::DOUBLE AS v FROM sales_feed" for f in MEASURES)})
GROUP BY ALL"""

CATEGORICAL_METRICS = f"""
SELECT batch_id, field_name, count(v) AS n_present, count(DISTINCT v) AS n_distinct
FROM ({unpivot_fields("sales_feed", ["store_name", "vendor_name"])}) GROUP BY ALL"""

METRIC_UNIQUENESS = union(
    f"""SELECT '{field}' AS field_name, coalesce(sum(n), 0)::BIGINT AS n_present, count(*) AS n_distinct,
        {count_if("n = 1")} AS n_once, {ratio("n_once", "n_present")} AS uniqueness
    FROM (SELECT count(*) AS n FROM sales_feed WHERE {field} IS NOT NULL GROUP BY {field})"""
    for field in FIELDS
)

METRIC_PATTERN_MATCH = union(
    f"""SELECT batch_id, '{field}' AS field_name, count(*) AS n_rows, {count_if(matches_pattern(field))} AS n_matching,
        n_matching / n_rows AS match_share FROM sales_feed GROUP BY batch_id"""
    for field in PATTERNS
)

METRIC_COMPLIANCE = union(
    f"""SELECT batch_id, '{name}' AS predicate_name, count(*) AS n_rows, {count_if(predicate)} AS n_complying,
        n_complying / n_rows AS compliance FROM sales_ledger GROUP BY batch_id"""
    for name, predicate in {
        "bottles_non_negative": "coalesce(bottles_sold, 0) >= 0",
        "sale_non_negative": "coalesce(sale_amount, 0) >= 0",
        "volume_non_negative": "coalesce(volume_sold, 0) >= 0",
        "sale_positive": "sale_amount > 0",
        "volume_fits_bottles": "bottles_sold >= 0 AND 100 * volume_sold::DECIMAL(20, 2) "
        "BETWEEN 5 * bottles_sold::BIGINT AND 175 * bottles_sold::BIGINT",
    }.items()
)

STORE_SCORECARD = f"""
SELECT store_name, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
    count(bottles_sold) / count(*) AS bottles_completeness,
    {ratio(count_if("n = 1 AND invoice_no IS NOT NULL"), "count(invoice_no)")} AS invoice_uniqueness,
    {ratio_where(matches_pattern("sale_date"))} AS date_match, count(DISTINCT vendor_name) AS n_vendors,
    avg({parsed("sale_amount")}) AS mean_sale
FROM (SELECT *, count(*) OVER (PARTITION BY store_name, invoice_no) AS n FROM sales_feed)
GROUP BY store_name"""
