"""DuckDB SQL equivalents of the data quality check queries."""

from batchgate.queries.shared_sql import (
    FIELDS,
    MEASURES,
    FIELDS_SQL,
    NUMERIC_FIELDS,
    PATTERNS,
    TEXT_FIELDS,
    CLEANED_TYPED_COLUMNS,
    unpivot_fields,
    count_if,
    is_invalid,
    matches_pattern,
    ratio,
    ratio_where,
    union,
    uniqueness,
)


def _build_constraint_specs(nullable_field, uniqueness_sql):
    """Yield the check name, rule kind, field and metric SQL for each constraint."""
    yield "Dataset checks", "size", "*", "count(*)"
    for field in FIELDS:
        if field != nullable_field:
            yield "Completeness checks", "complete", field, ratio_where(
                f"{field} IS NOT NULL"
            )
    yield "Uniqueness checks", "unique", "invoice_no", uniqueness_sql
    for field in PATTERNS:
        yield "Validity checks", "pattern", field, ratio_where(matches_pattern(field))
    for field in MEASURES:
        yield "Validity checks", "non_negative", field, ratio_where(
            f"coalesce({field} >= 0, true)"
        )


def _with_status(metrics_sql, partition_col, status_col="check_status"):
    return f"""
    SELECT *, CASE WHEN bool_or(status = 'Failure') OVER (PARTITION BY {partition_col}) THEN 'Error'
        ELSE 'Success' END AS {status_col}
    FROM (
        SELECT *, CASE WHEN rule_kind = 'size' OR metric_value = 1 THEN 'Success' ELSE 'Failure' END AS status
        FROM ({metrics_sql})
    )"""


_SNAPSHOT_ROWS = union(
    f"""SELECT '{kind}' AS rule_kind, '{field}' AS field_name, '{check_name}' AS check_name,
        (SELECT ({sql})::DOUBLE FROM valid HAVING count(*) >= 0) AS metric_value"""
    for check_name, kind, field, sql in _build_constraint_specs(
        "volume_sold", uniqueness("valid", "invoice_no")
    )
)
SNAPSHOT_CHECK_REPORT = f"""
WITH valid AS (SELECT {CLEANED_TYPED_COLUMNS} FROM (SELECT * FROM sales_feed WHERE NOT {is_invalid("volume_sold")}))
{_with_status(_SNAPSHOT_ROWS, "check_name")}"""

_BATCH_UNIQUENESS = uniqueness("sales_ledger", "invoice_no", "batch_id = b.batch_id")
INCREMENTAL_CHECK_REPORT = _with_status(
    union(
        f"""SELECT batch_id, '{kind}' AS rule_kind, '{field}' AS field_name, ({sql})::DOUBLE AS metric_value
        FROM sales_ledger b GROUP BY batch_id"""
        for _, kind, field, sql in _build_constraint_specs(
            "bottles_sold", _BATCH_UNIQUENESS
        )
    ),
    "batch_id",
)

CHECK_BATCH_SIZE = """
SELECT batch_id, received_at IS NOT NULL AS registered, coalesce(n, 0) AS n_rows,
    CASE WHEN n > 0 THEN 'Success' ELSE 'Failure' END AS status,
    CASE WHEN n IS NULL THEN 'Dataset should not be empty' END AS message
FROM feed_batches FULL JOIN (SELECT batch_id, count(*) AS n FROM sales_feed GROUP BY 1) USING (batch_id)"""

_RULE_RESULTS = f"""
WITH counts AS (SELECT batch_id, field_name, v, count(*) AS n FROM ({unpivot_fields("sales_ledger")}) GROUP BY ALL),
numbers AS ({unpivot_fields("sales_ledger", NUMERIC_FIELDS, data_type="DECIMAL(14, 2)")}),
batches AS (SELECT batch_id, count(*) AS n_rows FROM sales_ledger GROUP BY 1),
measured AS (
    SELECT batch_id, rule_id, n_rows::DOUBLE AS metric_value FROM batches, check_rules WHERE rule_kind = 'size'
    UNION ALL
    SELECT batch_id, rule_id, CASE rule_kind
        WHEN 'completeness' THEN coalesce(sum(n) FILTER (v IS NOT NULL), 0) / sum(n)
        WHEN 'uniqueness' THEN {ratio(count_if("v IS NOT NULL AND n = 1"), "sum(n) FILTER (v IS NOT NULL)")}
        ELSE count(v) END
    FROM counts JOIN check_rules USING (field_name)
    WHERE rule_kind IN ('completeness', 'uniqueness', 'distinct') GROUP BY batch_id, rule_id, rule_kind
    UNION ALL
    SELECT batch_id, rule_id, coalesce(sum(n) FILTER (regexp_full_match(v, regex_text)), 0) / sum(n)
    FROM counts JOIN check_rules USING (field_name)
    WHERE rule_kind = 'pattern' AND field_name IN {tuple(TEXT_FIELDS)}
        AND TRY(regexp_full_match('', regex_text)) IS NOT NULL
    GROUP BY batch_id, rule_id
    UNION ALL
    SELECT batch_id, rule_id, CASE rule_kind WHEN 'non_negative' THEN {ratio_where("coalesce(v >= 0, true)")}
        WHEN 'minimum' THEN min(v) WHEN 'maximum' THEN max(v) ELSE avg(v) END
    FROM numbers JOIN check_rules USING (field_name)
    WHERE rule_kind IN ('non_negative', 'minimum', 'maximum', 'mean') GROUP BY batch_id, rule_id, rule_kind
),
results AS (
    SELECT *, NOT coalesce(metric_value >= coalesce(lower_bound, '-inf'::DOUBLE)
        AND metric_value <= coalesce(upper_bound, 'inf'::DOUBLE), false) AS failed
    FROM (SELECT * FROM batches, check_rules) LEFT JOIN measured USING (batch_id, rule_id)
)"""

DECLARED_RULE_RESULTS = f"""{_RULE_RESULTS}
SELECT batch_id, rule_id, check_name, metric_value, CASE WHEN failed THEN 'Failure' ELSE 'Success' END AS status,
    CASE WHEN bool_or(failed AND check_level = 'Error') OVER w THEN 'Error'
        WHEN bool_or(failed) OVER w THEN 'Warning' ELSE 'Success' END AS check_status
FROM results WINDOW w AS (PARTITION BY batch_id, check_name)"""

DECLARED_RULE_GATE = f"""{_RULE_RESULTS}
SELECT batch_id, {count_if("failed AND check_level = 'Error'")} AS n_errors,
    {count_if("failed AND check_level <> 'Error'")} AS n_warnings,
    CASE WHEN n_errors > 0 THEN 'Error' WHEN n_warnings > 0 THEN 'Warning' ELSE 'Success' END AS suite_status,
    CASE WHEN n_errors > 0 THEN 0 ELSE max(batches.n_rows) END AS published_rows
FROM batches LEFT JOIN results USING (batch_id) GROUP BY batch_id"""

_ROW_FAILURE_CONDITIONS = [
    *(
        (f"{field}:complete", f"{field} IS NULL")
        for field in FIELDS
        if field != "bottles_sold"
    ),
    (
        "invoice_no:unique",
        "count(invoice_no) OVER (PARTITION BY batch_id, invoice_no) > 1",
    ),
    *((f"{field}:pattern", f"NOT {matches_pattern(field)}") for field in PATTERNS),
    *((f"{field}:non_negative", f"{field} < 0") for field in MEASURES),
]
_ROW_FAILURE_LABELS = ", ".join(
    f"CASE WHEN {cond} THEN '{label}' END" for label, cond in _ROW_FAILURE_CONDITIONS
)
ROW_LEVEL_FAILURES = f"""
SELECT batch_id, invoice_no, store_name, list_sort(list_filter(labels, lambda l: l IS NOT NULL)) AS failures
FROM (SELECT *, [{_ROW_FAILURE_LABELS}] AS labels FROM sales_ledger) WHERE len(failures) > 0"""

DUPLICATE_INVOICES = f"""
SELECT invoice_no, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches, min(batch_id) AS first_batch_id,
    max(batch_id) AS last_batch_id, count(DISTINCT [{FIELDS_SQL}]) AS n_versions, max(n) > 1 AS within_batch
FROM (SELECT *, count(*) OVER (PARTITION BY invoice_no, batch_id) AS n FROM sales_feed)
WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(*) > 1"""


def _warehouse_metric(table, kind, field):
    if kind == "unique":
        first_col, *other_cols = field.split(",")
        all_not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in [first_col, *other_cols]
        )
        counts_sql = (
            f"SELECT count(*) AS n FROM {table} WHERE {all_not_null} GROUP BY {field}"
        )
        return f"(SELECT {ratio(count_if('n = 1'), 'sum(n)')} FROM ({counts_sql}))"
    predicates = {
        "complete": f"{field} IS NOT NULL",
        "non_negative": f"{field} IS NULL OR isnan({field}) OR {field} >= 0",
        "pattern": f"regexp_full_match({field}, '[1-5]-[A-Z ]+')",
    }
    return f"(SELECT {ratio_where(predicates[kind])} FROM {table})"


WAREHOUSE_VERIFICATION = _with_status(
    union(
        f"""SELECT '{table}' AS table_name, '{kind}' AS rule_kind, '{field}' AS field_name,
            {_warehouse_metric(table, kind, field)} AS metric_value"""
        for table, kind, field in [
            ("orders", "unique", "o_orderkey"),
            ("orders", "complete", "o_custkey"),
            ("orders", "non_negative", "o_totalprice"),
            ("orders", "pattern", "o_orderpriority"),
            ("lineitem", "unique", "l_orderkey,l_linenumber"),
            ("lineitem", "complete", "l_shipdate"),
            ("lineitem", "non_negative", "l_quantity"),
            ("customer", "unique", "c_name"),
            ("customer", "complete", "c_mktsegment"),
            ("customer", "non_negative", "c_acctbal"),
            ("documents", "unique", "text"),
            ("documents", "complete", "lang"),
        ]
    ),
    "table_name",
    "table_status",
)
