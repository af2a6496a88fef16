"""Column profiling queries for the feed and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.functions.sql import literal
from batchgate.operators import profiling
from batchgate.operators.cleaning import apply_cleaners
from batchgate.operators.profiling import NUMERIC_MEASURES, profile
from batchgate.plans.sales import CLEANERS, FIELDS, INCREMENTAL_CONTRACT
from batchgate.runtime.frames import union_all
from batchgate.runtime.workspace import new_scratch_path
from batchgate.sources.tables import load_table, write_report

BY_BATCH = ["batch_id"]
PROFILED_TABLES = ("orders", "lineitem", "customer", "part", "events")


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's valid rows and write the report. The written report also includes types and histograms."""
    cleaned_df = apply_cleaners(
        INCREMENTAL_CONTRACT.valid_rows(load_table(spark, data_dir, "sales_feed")),
        CLEANERS,
    )
    profiles_df = profiling.full_profile(cleaned_df, fields=FIELDS, read_numbers=False)
    report_df = write_report(
        profiles_df, f"{new_scratch_path(spark, 'reports')}/profiles.json"
    )
    exact_measures = ["n_rows", "completeness", "minimum", "maximum", "mean", "stddev"]
    return report_df.select(
        "field_name", *exact_measures, "approx_distinct", "approx_median"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a basic profile of each raw batch: row count, completeness and approximate distinct counts."""
    feed_df = load_table(spark, data_dir, "sales_feed")
    return profile(
        feed_df, ["n_rows", "completeness", "approx_distinct"], BY_BATCH, FIELDS
    ).drop("data_type")


def profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each string column per batch, with value counts by type to explain the result."""
    feed_df = load_table(spark, data_dir, "sales_feed")
    return profile(feed_df, profiling.TYPE_MEASURES, BY_BATCH, FIELDS).drop("data_type")


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for string columns that contain only numeric values within a batch."""
    feed_df = load_table(spark, data_dir, "sales_feed")
    stats_df = profile(
        feed_df, ["n_present", *NUMERIC_MEASURES], BY_BATCH, FIELDS, read_numbers=True
    )
    return (
        stats_df.filter("minimum IS NOT NULL")
        .drop("data_type")
        .withColumnRenamed("n_present", "n_values")
    )


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full histogram of each column that has at most 100 distinct values in a batch."""
    feed_df = load_table(spark, data_dir, "sales_feed")
    return profiling.find_histograms(
        feed_df, profile(feed_df, ["approx_distinct"], BY_BATCH, FIELDS), BY_BATCH
    )


def profile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of several typed warehouse tables in one report, with exact distinct counts."""
    measures = ["n_rows", "n_present", "n_distinct", "minimum", "maximum", "mean"]
    return union_all(
        profile(load_table(spark, data_dir, table_name), measures).selectExpr(
            f"{literal(table_name)} AS table_name", "field_name", *measures
        )
        for table_name in PROFILED_TABLES
    )
