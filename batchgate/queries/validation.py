"""Row-level contract validation and cleaning queries for the sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from batchgate.operators import cleaning
from batchgate.plans.sales import (
    CATEGORICAL_FIELDS,
    CLEANERS,
    FIELDS,
    INCREMENTAL_CONTRACT,
    SNAPSHOT_CONTRACT,
)
from batchgate.runtime.workspace import new_scratch_path
from batchgate.sources.tables import load_table, overwrite_table


def contract_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that satisfy the incremental contract, with numeric fields cast to their types."""
    feed = load_table(spark, data_dir, "sales_feed").select(
        "batch_id", "folder_year", *FIELDS
    )
    return INCREMENTAL_CONTRACT.valid_rows(feed)


def contract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that violate the snapshot contract, with their raw values and all rejection reasons."""
    feed = load_table(spark, data_dir, "sales_feed").select("batch_id", *FIELDS)
    return overwrite_table(
        SNAPSHOT_CONTRACT.invalid_rows(feed), new_scratch_path(spark, "quarantine")
    )


def contract_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incremental contract violations by batch, field and reason."""
    return INCREMENTAL_CONTRACT.count_rejects(
        load_table(spark, data_dir, "sales_feed"), ["batch_id"]
    )


def contract_reject_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten invalid rows per batch, with all their fields and the batch's invalid row count."""
    feed = load_table(spark, data_dir, "sales_feed").select("batch_id", *FIELDS)
    sample = INCREMENTAL_CONTRACT.sample_invalid(feed, ["batch_id"])
    return sample.select("batch_id", "sample_no", "n_invalid", *FIELDS)


def contract_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each store would gain or lose by switching between the snapshot and incremental contracts."""
    feed = load_table(spark, data_dir, "sales_feed")
    comparison = SNAPSHOT_CONTRACT.compare(INCREMENTAL_CONTRACT, feed)
    return comparison.groupBy("store_name").agg(
        expr("count_if(is_valid AND other_is_valid) AS n_both"),
        expr("count_if(is_valid AND NOT other_is_valid) AS n_snapshot_only"),
        expr("count_if(NOT is_valid AND other_is_valid) AS n_incremental_only"),
        expr("count_if(NOT is_valid AND NOT other_is_valid) AS n_neither"),
    )


def zip_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first five-digit sequence from each distinct raw zip code and classify the outcome."""
    feed = load_table(spark, data_dir, "sales_feed")
    outcomes = cleaning.classify_cleaning_outcomes(
        feed, "zip_code", CLEANERS["zip_code"]
    )
    return outcomes.withColumnRenamed("cleaned", "clean_zip")


def date_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each batch's sale dates are valid calendar dates and plausible given when it was received."""
    feed, batch_metadata = (
        load_table(spark, data_dir, name) for name in ("sales_feed", "feed_batches")
    )
    return cleaning.check_date_plausibility(
        feed, "sale_date", batch_metadata, "batch_id", late_days=60
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and vendor names with multiple spellings, which inflate distinct counts."""
    return cleaning.find_spelling_variants(
        load_table(spark, data_dir, "sales_feed"), CATEGORICAL_FIELDS
    )


def conflicting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores with multiple zip codes and products with multiple vendors, which row-level checks miss."""
    dependencies = {"store_name": "zip_code", "item_number": "vendor_name"}
    return cleaning.find_conflicting_values(
        load_table(spark, data_dir, "sales_ledger"), dependencies
    )
