"""Value cleaning, and data quality checks for issues that pattern matching alone cannot detect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.parsing import ISO_DATE, parse_date
from batchgate.functions.sql import literal, quote, quote_identifiers, explode_rows
from batchgate.functions.text import full_match, normalize_text
from batchgate.operators.frequencies import count_values


def apply_cleaners(df: DataFrame, cleaners: Mapping[str, str]) -> DataFrame:
    """Replace each column in ``cleaners`` with its SQL expression, in a single projection."""
    return df.selectExpr(
        *(f"{cleaners.get(c, quote(c))} AS {quote(c)}" for c in df.columns)
    )


def classify_cleaning_outcomes(df: DataFrame, field: str, cleaner: str) -> DataFrame:
    """Classify a cleaner's effect on each raw value as ``missing``, ``lost``, ``unchanged`` or ``repaired``."""
    raw_col = quote(field)
    counts = df.groupBy(raw_col).agg(expr("count(1) AS n_rows"))
    outcome_expr = f"""CASE WHEN {raw_col} IS NULL THEN 'missing' WHEN cleaned = '' THEN 'lost'
        WHEN cleaned = {raw_col} THEN 'unchanged' ELSE 'repaired' END"""
    cleaned_df = counts.selectExpr("*", f"{cleaner} AS cleaned")
    return cleaned_df.selectExpr(
        raw_col, "cleaned", f"{outcome_expr} AS outcome", "n_rows"
    )


def find_spelling_variants(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find values that differ only in case and whitespace, and report their most common spelling.

    Values are counted first, so each spelling is normalized once rather than once per row.
    """
    counts = count_values(df, fields).filter("field_value IS NOT NULL")
    variants_df = counts.groupBy(
        "field_name", expr(f"{normalize_text('field_value')} AS normal_form")
    ).agg(
        expr("count(1) AS n_spellings"),
        expr("sum(n_rows) AS n_rows"),
        expr("min(struct(-n_rows, field_value)).field_value AS top_spelling"),
        expr("max(n_rows) AS top_rows"),
    )
    return variants_df.filter("n_spellings > 1")


def find_conflicting_values(
    df: DataFrame, dependencies: Mapping[str, str]
) -> DataFrame:
    """Find keys, such as zip codes, that violate a functional dependency by mapping to multiple values.

    ``dependencies`` maps each key field to its dependent field. Values are normalized before comparison,
    and rows with a null key or value are ignored. ``n_conflicting`` counts the rows that differ from the
    most common value.
    """
    pairs_expr = explode_rows(
        {
            "key_field": literal(key),
            "key_value": f"string({quote(key)})",
            "field_name": literal(field),
            "_raw": f"string({quote(field)})",
        }
        for key, field in dependencies.items()
    )
    group_cols = ["key_field", "key_value", "field_name"]
    raw_counts = df.selectExpr(pairs_expr).dropna().groupBy(*group_cols, "_raw").count()
    value_counts = raw_counts.groupBy(
        *group_cols, expr(f"{normalize_text('_raw')} AS _value")
    ).agg(expr("sum(`count`) AS _n"))
    key_stats = value_counts.groupBy(*group_cols).agg(
        expr("sum(_n) AS n_rows"),
        expr("count(1) AS n_values"),
        expr("min(struct(-_n, _value))._value AS usual_value"),
        expr("sum(_n) - max(_n) AS n_conflicting"),
    )
    return key_stats.filter("n_values > 1")


def check_date_plausibility(
    df: DataFrame, field: str, receipts: DataFrame, batch_col: str, late_days: int
) -> DataFrame:
    """Count the rows per batch whose date is missing, malformed, impossible, in the future, late or ok.

    ``receipts`` provides each batch's ``received_at``. Rows are pre-aggregated by day before the join.
    """
    date_col = quote(field)
    error_expr = f"""CASE WHEN {date_col} IS NULL THEN 'missing'
        WHEN NOT {full_match(date_col, ISO_DATE)} THEN 'bad_shape' ELSE 'impossible' END"""
    parsed_df = df.selectExpr(
        quote(batch_col), date_col, f"{parse_date(date_col)} AS _day"
    )
    daily_counts = parsed_df.groupBy(
        quote(batch_col),
        "_day",
        expr(f"if(_day IS NULL, {error_expr}, NULL) AS _fault"),
    ).count()
    received_df = receipts.selectExpr(
        quote(batch_col), "date(received_at) AS _received"
    )
    verdict_expr = f"""CASE WHEN _fault IS NOT NULL THEN _fault WHEN _received IS NULL THEN 'unregistered'
        WHEN _day > _received THEN 'future' WHEN datediff(_received, _day) > {late_days} THEN 'late'
        ELSE 'ok' END"""
    return (
        daily_counts.join(received_df, batch_col, "left")
        .groupBy(*quote_identifiers([batch_col]), expr(f"{verdict_expr} AS verdict"))
        .agg(
            expr("sum(`count`) AS n_rows"),
            expr("min(_day) AS first_date"),
            expr("max(_day) AS last_date"),
        )
    )
