"""Data quality metrics for the raw feed and the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.operators import metrics
from batchgate.operators.checks import verify
from batchgate.operators.profiling import profile
from batchgate.plans.sales import (
    CATEGORICAL_FIELDS,
    FIELDS,
    INCREMENTAL_PLAN,
    MEASURES,
    PATTERNS,
    SALES_CONTRACT,
)
from batchgate.runtime.workspace import new_scratch_path
from batchgate.sources.tables import load_table, write_report

BY_BATCH = ["batch_id"]
QUANTILE_RANKS = (0.05, 0.25, 0.5, 0.75, 0.95)

# Bottles hold from 50 ml to 1.75 litres.
SALES_PREDICATES = {
    "bottles_non_negative": "bottles_sold IS NULL OR bottles_sold >= 0",
    "sale_non_negative": "sale_amount IS NULL OR sale_amount >= 0",
    "volume_non_negative": "volume_sold IS NULL OR volume_sold >= 0",
    "sale_positive": "sale_amount > 0",
    "volume_fits_bottles": "volume_sold BETWEEN 0.05 * bottles_sold AND 1.75 * bottles_sold",
}


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of all verification metrics per batch, and return only the exact metrics."""
    plan = INCREMENTAL_PLAN
    verification = verify(
        load_table(spark, data_dir, "sales_ledger"), plan.checks, plan.metrics, BY_BATCH
    )
    report_df = write_report(
        verification.metrics(), f"{new_scratch_path(spark, 'reports')}/metrics.json"
    )
    exact_metrics_df = report_df.filter("metric_name != 'ApproxQuantile'")
    return exact_metrics_df.select(
        "batch_id", "field_name", "metric_name", "entity", "metric_value"
    )


def metric_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and per-field completeness of each raw batch."""
    feed_df = load_table(spark, data_dir, "sales_feed")
    return profile(
        feed_df, ["n_rows", "n_present", "completeness"], BY_BATCH, FIELDS
    ).drop("data_type")


def numeric_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of each measure per raw batch, ignoring unparseable values."""
    typed_df = SALES_CONTRACT.parse(load_table(spark, data_dir, "sales_feed"))
    stats_df = profile(
        typed_df,
        ["n_present", "minimum", "maximum", "mean", "stddev"],
        BY_BATCH,
        MEASURES,
    )
    return stats_df.drop("data_type").withColumnRenamed("n_present", "n_values")


def metric_approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of each measure per store, using sketches built before the shuffle."""
    ledger_df = load_table(spark, data_dir, "sales_ledger")
    medians_df = profile(
        ledger_df, ["n_present", "approx_median"], ["store_name"], MEASURES
    )
    return medians_df.drop("data_type").withColumnRenamed("n_present", "n_values")


def metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of each measure per batch, using one sketch per measure."""
    quantile_metrics = [
        metrics.approx_quantile(field, rank)
        for field in MEASURES
        for rank in QUANTILE_RANKS
    ]
    quantiles_df = metrics.compute_metrics(
        load_table(spark, data_dir, "sales_ledger"), quantile_metrics, BY_BATCH
    )
    return quantiles_df.selectExpr(
        "batch_id",
        "field_name",
        "double(detail) AS rank",
        "metric_value AS approx_value",
    )


def categorical_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of stores and vendors in each batch."""
    feed_df = load_table(spark, data_dir, "sales_feed")
    return profile(
        feed_df, ["n_present", "n_distinct"], BY_BATCH, CATEGORICAL_FIELDS
    ).drop("data_type")


def metric_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact uniqueness of each field across all batches."""
    feed_df = load_table(spark, data_dir, "sales_feed")
    return profile(
        feed_df, ["n_present", "n_distinct", "n_once", "uniqueness"], fields=FIELDS
    ).drop("data_type")


def metric_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of invoice numbers, dates and zip codes that match their regex in each raw batch."""
    pattern_metrics = [
        metrics.pattern_match(field, pattern) for field, pattern in PATTERNS.items()
    ]
    counts_df = metrics.count_passing(
        load_table(spark, data_dir, "sales_feed"), pattern_metrics, BY_BATCH
    )
    return counts_df.toDF(
        "batch_id", "field_name", "n_rows", "n_matching", "match_share"
    )


def metric_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of rows per batch that satisfy each single-field or cross-field predicate."""
    compliance_metrics = [
        metrics.compliance(name, predicate)
        for name, predicate in SALES_PREDICATES.items()
    ]
    counts_df = metrics.count_passing(
        load_table(spark, data_dir, "sales_ledger"), compliance_metrics, BY_BATCH
    )
    return counts_df.toDF(
        "batch_id", "predicate_name", "n_rows", "n_complying", "compliance"
    )


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main quality metrics per store across all batches, to trace bad data to its source."""
    feed_df = load_table(spark, data_dir, "sales_feed")
    scorecard_metrics = {
        "n_rows": metrics.size(),
        "n_batches": metrics.count_distinct("batch_id"),
        "bottles_completeness": metrics.completeness("bottles_sold"),
        "invoice_uniqueness": metrics.uniqueness("invoice_no"),
        "date_match": metrics.pattern_match("sale_date", PATTERNS["sale_date"]),
        "n_vendors": metrics.count_distinct("vendor_name"),
        "mean_sale": metrics.mean("sale_amount"),
    }
    return metrics.compute_scorecard(
        SALES_CONTRACT.parse(feed_df, ["sale_amount"]),
        scorecard_metrics,
        ["store_name"],
    )
