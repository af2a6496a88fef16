"""DuckDB SQL that several queries' SQL equivalents share.

It is written from the definitions rather than generated from the plans, so that the tests
compare two independent statements of each result.
"""

TEXT_FIELDS = ["invoice_no", "sale_date", "store_name", "zip_code", "vendor_name"]
NUMERIC_FIELDS = ["item_number", "bottles_sold", "sale_amount", "volume_sold"]
FIELDS = TEXT_FIELDS + NUMERIC_FIELDS
MEASURES = NUMERIC_FIELDS[1:]
FIELDS_SQL = ", ".join(FIELDS)

HEADERS = [
    "Invoice/Item Number",
    "Date",
    "Store Name",
    "Zip Code",
    "Vendor Name",
    "Item Number",
    "Bottles Sold",
    "Sale",
    "Volume Sold (Liters)",
]
PATTERNS = {
    "invoice_no": "INV-[0-9]{11}",
    "sale_date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "zip_code": "[0-9]{5}",
}
CLEAN_ZIP = "regexp_extract(zip_code, '[0-9]{5}')"

# The columns of the warehouse tables, as their text columns and all others.
WAREHOUSE_FIELDS = {
    "sales_ledger": (TEXT_FIELDS, ["batch_id", *NUMERIC_FIELDS]),
    "orders": (
        ["o_orderstatus", "o_orderpriority"],
        ["o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"],
    ),
    "lineitem": (
        ["l_returnflag", "l_linestatus"],
        ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity"]
        + ["l_extendedprice", "l_discount", "l_tax", "l_shipdate"],
    ),
    "customer": (["c_name", "c_mktsegment"], ["c_custkey", "c_nationkey", "c_acctbal"]),
    "part": (["p_name", "p_brand", "p_type"], ["p_partkey", "p_size", "p_retailprice"]),
    "events": (["event_type", "props"], ["event_id", "ts", "user_id", "value"]),
    "documents": (["text", "lang", "source"], ["doc_id", "n_chars"]),
}


def union(selects):
    return "\nUNION ALL ".join(f"({select})" for select in selects)


def count_if(condition):
    return f"count(*) FILTER ({condition})"


def ratio(part, whole):
    return f"(({part})::DOUBLE / nullif({whole}, 0))"


def ratio_where(condition):
    return ratio(count_if(condition), "count(*)")


def matches_pattern(field):
    return f"coalesce(regexp_full_match({field}, '{PATTERNS[field]}'), false)"


def parsed(field):
    """A number field of the feed in its declared type, null if it does not parse."""
    if field in ("item_number", "bottles_sold"):
        shape, data_type = "[+-]?[0-9]+", "INTEGER"
    else:
        shape = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        data_type = "DECIMAL(12, 2)"
    return f"(CASE WHEN regexp_full_match({field}, ' *{shape} *') THEN TRY_CAST(trim({field}) AS {data_type}) END)"


def contract_violations(nullable):
    """Field, reason and condition of each rule of the contract in which one field may be null."""
    for field in FIELDS:
        if field != nullable:
            yield field, "null", f"{field} IS NULL"
        if field in NUMERIC_FIELDS:
            yield field, "type", f"({field} IS NOT NULL AND {parsed(field)} IS NULL)"


def is_invalid(nullable):
    return (
        "("
        + " OR ".join(condition for _, _, condition in contract_violations(nullable))
        + ")"
    )


TYPED_COLUMNS = ", ".join(
    TEXT_FIELDS + [f"{parsed(field)} AS {field}" for field in NUMERIC_FIELDS]
)
CLEANED_TYPED_COLUMNS = TYPED_COLUMNS.replace("zip_code", f"{CLEAN_ZIP} AS zip_code")

# The feed as it reads from CSV, where empty text is null.
DELIVERED_ROWS = (
    "SELECT batch_id, "
    + ", ".join(f"nullif({f}, '') AS {f}" for f in FIELDS)
    + " FROM sales_feed"
)


def admission_outcomes(rows, nullable):
    """Per batch of raw rows: n_rows, n_invalid, n_failed and outcome."""
    failures = ["count(DISTINCT invoice_no) < count(*)"]
    failures += [
        f"bool_or(NOT {matches_pattern(field)})"
        for field in ("invoice_no", "sale_date")
    ]
    failures += [f"bool_or({CLEAN_ZIP} = '')"]
    failures += [f"bool_or(coalesce({parsed(field)} < 0, false))" for field in MEASURES]
    n_failed = " + ".join(f"({failure})::INTEGER" for failure in failures)
    return f"""
        SELECT batch_id, count(*) AS n_rows, {count_if(is_invalid(nullable))} AS n_invalid,
            CASE WHEN n_invalid = 0 THEN {n_failed} END AS n_failed,
            CASE WHEN n_invalid > 0 THEN 'invalid_rows' WHEN n_failed > 0 THEN 'failed_checks'
                ELSE 'published' END AS outcome
        FROM ({rows}) GROUP BY batch_id"""


def unpivot_fields(table, fields=FIELDS, keys="batch_id", data_type="VARCHAR"):
    """One row per row and field, with field_name and v."""
    return union(
        f"SELECT {keys}, '{f}' AS field_name, {f}::{data_type} AS v FROM {table}"
        for f in fields
    )


def uniqueness(table, field, where="true"):
    """A scalar subquery: values seen once over non-null rows."""
    counts = f"SELECT count(*) AS n FROM {table} WHERE {field} IS NOT NULL AND {where} GROUP BY {field}"
    return f"(SELECT {ratio(count_if('n = 1'), 'sum(n)')} FROM ({counts}))"


def parse_calendar_date(field):
    shaped = f"regexp_full_match({field}, '{PATTERNS['sale_date']}') AND NOT starts_with({field}, '0000')"
    return f"(CASE WHEN {shaped} THEN TRY_CAST({field} AS DATE) END)"


def completeness_bound(p, n):
    return f"greatest(floor(({p} - 1.96::DOUBLE * sqrt({p} * (1 - {p}) / {n}) + 1e-12) * 100) / 100, 0)"


def rate_verdict(value, previous):
    return f"""CASE WHEN {value} IS NULL OR {previous} IS NULL THEN 'skipped'
        WHEN {previous} = 0 THEN
            CASE WHEN {value} > 0 THEN 'increase' WHEN {value} < 0 THEN 'decrease' ELSE 'pass' END
        WHEN {value} / {previous} > 2 THEN 'increase' WHEN {value} / {previous} < 0.5 THEN 'decrease'
        ELSE 'pass' END"""


SERIES_KEY = "dataset_id, field_name, metric_name"
LATEST_METRIC_RECORDS = f"""
    SELECT * FROM metric_history
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY}, batch_time ORDER BY saved_at DESC) = 1"""

# Every CSV line with its fields as a list, in which an empty field is null.
SPLIT_LINES = """
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda f: nullif(CASE WHEN starts_with(f, '"')
            THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END, '')
    ) AS fields, line_no <> 1 AND trim(line_text, ' ') <> '' AS is_row
    FROM csv_lines"""
