"""Continuously updated quality metrics and checks over a stream of typed sales records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.parsing import parse_date
from batchgate.operators import metrics
from batchgate.operators.checks import Check
from batchgate.streaming.metrics import StreamingMetrics

STORE_METRICS = {
    "n_rows": metrics.size(),
    "last_batch_id": metrics.max_id("batch_id"),
    "bottles_completeness": metrics.completeness("bottles_sold"),
    "sale_non_negative": metrics.non_negative("sale_amount"),
    "sale_min": metrics.minimum("sale_amount"),
    "sale_max": metrics.maximum("sale_amount"),
    "sale_mean": metrics.mean("sale_amount"),
    "sale_stddev": metrics.standard_deviation("sale_amount"),
}
DAILY_METRICS = {
    "n_rows": metrics.size(),
    "sale_completeness": metrics.completeness("sale_amount"),
    "sale_non_negative": metrics.non_negative("sale_amount"),
    "invoice_uniqueness": metrics.uniqueness("invoice_no"),
}
DAILY_CHECK = (
    Check("Daily checks")
    .is_complete("sale_day", "sale_amount")
    .is_non_negative("sale_amount")
    .is_unique("invoice_no")
)


def start_store_metrics(
    sales_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains cumulative quality metrics for each store."""
    return StreamingMetrics(["store_name"], STORE_METRICS, path).start(
        sales_df, interval
    )


def read_store_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the current metrics for each store."""
    return StreamingMetrics(["store_name"], STORE_METRICS, path).current(spark)


def start_daily_checks(
    sales_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that checks each sale day and re-evaluates it when late rows arrive.

    Rows with invalid dates are grouped under a null ``sale_day``.
    """
    with_sale_day_df = sales_df.selectExpr(
        "*", f"{parse_date('sale_date')} AS sale_day"
    )
    return StreamingMetrics(["sale_day"], DAILY_METRICS, path, [DAILY_CHECK]).start(
        with_sale_day_df, interval
    )


def read_daily_checks(spark: SparkSession, path: str) -> DataFrame:
    """Read the current metrics and check ``status`` for each day."""
    current_df = StreamingMetrics(
        ["sale_day"], DAILY_METRICS, path, [DAILY_CHECK]
    ).current(spark)
    return current_df.selectExpr("sale_day", *DAILY_METRICS, "suite_status AS status")
