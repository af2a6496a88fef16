"""Drift detection that compares each batch's value distribution with that of the previous batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.sql import array_of, over, quote, struct_of
from batchgate.operators.anomalies import DOUBLING_OR_HALVING, RateOfChange
from batchgate.operators.frequencies import count_values
from batchgate.operators.lookup import Lookup


def compute_value_changes(
    df: DataFrame, fields: Sequence[str], batch_col: str
) -> DataFrame:
    """Compute each value's row count and share in every batch and in the previous batch.

    A row is emitted only if the value occurs in either batch, which avoids cross joining values with
    batches. ``is_new`` flags a value's first batch. The earliest batch has no baseline and produces no rows.
    """
    batch_window = over([], [batch_col])
    batch_sizes = df.groupBy(quote(batch_col)).agg(expr("count(1) AS _size"))
    adjacent_batches = batch_sizes.selectExpr(
        "*",
        f"lag({quote(batch_col)}) {batch_window} AS _before",
        f"lead({quote(batch_col)}) {batch_window} AS _after",
    )
    counts = Lookup(adjacent_batches, [batch_col]).attach(
        count_values(df, fields, [batch_col])
    )

    value_window = over(["field_name", "field_value"], [batch_col])
    windowed_df = counts.selectExpr(
        "*",
        "n_rows / _size AS _share",
        f"lag(struct({quote(batch_col)} AS batch, n_rows, n_rows / _size AS share)) {value_window} AS _last",
        f"lead({quote(batch_col)}) {value_window} AS _next",
    )
    in_previous_batch = "_last.batch = _before"
    present_row = {
        batch_col: quote(batch_col),
        "previous_batch_id": "_before",
        "n_rows": "n_rows",
        "share": "_share",
        "previous_rows": f"if({in_previous_batch}, _last.n_rows, 0L)",
        "previous_share": f"if({in_previous_batch}, _last.share, 0D)",
        "is_new": "_last IS NULL",
    }
    absent_row = dict(
        zip(
            present_row,
            ["_after", quote(batch_col), "0L", "0D", "n_rows", "_share", "FALSE"],
        )
    )
    changes_expr = array_of(
        [
            f"if(_before IS NOT NULL, {struct_of(present_row)}, NULL)",
            f"if(_after IS DISTINCT FROM _next, {struct_of(absent_row)}, NULL)",
        ]
    )
    changes_df = windowed_df.selectExpr(
        "field_name", "field_value", f"inline({changes_expr})"
    )
    return changes_df.filter("n_rows IS NOT NULL")


def compute_distribution_shift(
    df: DataFrame, fields: Sequence[str], batch_col: str
) -> DataFrame:
    """Measure each field's distribution shift from the previous batch, treating null as a distinct value.

    ``total_shift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    shift_expr = "abs(share - previous_share)"
    return (
        compute_value_changes(df, fields, batch_col)
        .groupBy(quote(batch_col), "field_name", "previous_batch_id")
        .agg(
            expr(f"max({shift_expr}) AS max_shift"),
            expr(f"sum({shift_expr}) / 2 AS total_shift"),
            expr("count_if(previous_rows = 0) AS n_new"),
            expr("count_if(n_rows = 0) AS n_gone"),
        )
    )


def detect_size_anomalies(
    df: DataFrame,
    field: str,
    batch_col: str,
    bounds: RateOfChange = DOUBLING_OR_HALVING,
) -> DataFrame:
    """Find field values whose row count spikes, drops, falls to zero (``silent``) or rises from zero (``resumed``)."""
    verdict_expr = (
        "CASE WHEN n_rows = 0 THEN 'silent' WHEN previous_rows = 0 THEN 'resumed' "
        f"ELSE {bounds.verdict('n_rows', 'previous_rows')} END"
    )
    known_values_df = compute_value_changes(df, [field], batch_col).filter(
        "field_value IS NOT NULL AND NOT is_new"
    )
    verdicts_df = known_values_df.selectExpr(
        f"field_value AS {quote(field)}",
        quote(batch_col),
        "n_rows",
        "previous_rows",
        f"{verdict_expr} AS verdict",
    )
    return verdicts_df.filter("verdict != 'pass'")
