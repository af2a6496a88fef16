"""Dataset-level metrics computed from mergeable per-batch states, without rescanning rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from batchgate.functions.sql import literal
from batchgate.jobs.ledger import compact_states, repair_duplicate_rows
from batchgate.operators import metrics, state
from batchgate.operators.checks import Check
from batchgate.operators.cumulative import (
    running_frequencies,
    running_scalars,
    running_statistics,
)
from batchgate.operators.frequencies import count_values, compute_frequency_statistics
from batchgate.operators.state import State, compute_state
from batchgate.operators.statistics import Operand, StatisticsByOperand, derive_measures
from batchgate.plans.sales import CATEGORICAL_FIELDS, FIELDS, MEASURES, NUMERIC_FIELDS
from batchgate.runtime.workspace import materialize, new_scratch_path
from batchgate.sources.state_store import StateStore
from batchgate.sources.tables import (
    load_table,
    overwrite_table,
    replace_table,
    write_report,
)

BY_BATCH = ["batch_id"]
BY_DATASET = ["dataset_id"]
NUMERIC_STATE_STATISTICS = (
    "n_rows",
    "n_present",
    "n_negative",
    "min_value",
    "max_value",
    "mean_value",
    "m2",
)

DATASET_CHECK = (
    Check("Whole dataset")
    .has(metrics.size(counted_in="sale_amount"), "value >= 0")
    .is_complete("sale_amount")
    .is_non_negative("sale_amount")
    .is_unique("invoice_no")
)
CUMULATIVE_METRICS = {
    "n_rows": metrics.size(),
    "bottles_completeness": metrics.completeness("bottles_sold"),
    "sale_min": metrics.minimum("sale_amount"),
    "sale_max": metrics.maximum("sale_amount"),
    "sale_mean": metrics.mean("sale_amount"),
    "sale_stddev": metrics.standard_deviation("sale_amount"),
    "n_stores": metrics.count_distinct("store_name"),
    "n_vendors": metrics.count_distinct("vendor_name"),
}


def _request_statistics(fields: Sequence[str], *statistics: str) -> StatisticsByOperand:
    return {Operand.of(field): statistics for field in fields}


def _build_state_store(
    batches: DataFrame, required_stats: StatisticsByOperand
) -> StateStore:
    store = StateStore(
        batches.sparkSession, new_scratch_path(batches.sparkSession, "states")
    )
    store.save(compute_state(batches, required_stats, BY_BATCH))
    return store


def state_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each batch's moments and value counts, and return the states of the numeric fields."""
    required_stats = _request_statistics(
        NUMERIC_FIELDS, *NUMERIC_STATE_STATISTICS
    ) | _request_statistics(["invoice_no", *CATEGORICAL_FIELDS], "n_once")
    scalars = (
        _build_state_store(load_table(spark, data_dir, "sales_ledger"), required_stats)
        .load()
        .scalars
    )
    return scalars.filter(col("field_name").isin(*NUMERIC_FIELDS)).select(
        "batch_id", "field_name", *NUMERIC_STATE_STATISTICS
    )


def state_replace_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the states of batches that contain duplicate rows, and return the updated ledger metrics."""
    ledger = load_table(spark, data_dir, "sales_ledger")
    required_stats = _request_statistics(MEASURES, *NUMERIC_STATE_STATISTICS)
    store = _build_state_store(ledger, required_stats)
    n_replaced = repair_duplicate_rows(ledger, FIELDS, required_stats, store)
    # An empty state does not affect the merge, but ensures one row per field even if the ledger is empty.
    states = store.load().scalars.unionByName(
        compute_state(ledger.limit(0), required_stats).scalars, allowMissingColumns=True
    )
    merged = state.merge_scalars(states).selectExpr(
        "*", f"{literal(n_replaced)} AS n_replaced"
    )
    return derive_measures(
        merged,
        ["n_rows", "n_present", "minimum", "maximum", "mean", "stddev"],
        ["field_name", "n_replaced"],
    )


def state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each dataset using only its stored states."""
    merged = state.merge_saved_scalars(
        load_table(spark, data_dir, "scalar_states"), BY_DATASET
    )
    measures = [
        "n_rows",
        "n_present",
        "completeness",
        "minimum",
        "maximum",
        "mean",
        "stddev",
    ]
    return derive_measures(merged, measures, ["dataset_id", "field_name", "n_batches"])


def state_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact per-batch states into one state per dataset, field and month to keep merges cheap."""
    states_path = new_scratch_path(spark, "stored-states")
    replace_table(load_table(spark, data_dir, "scalar_states"), states_path)
    compacted = compact_states(spark, states_path, BY_DATASET)
    return compacted.selectExpr(
        "dataset_id",
        "field_name",
        "date(batch_time) AS month",
        "n_batches",
        *NUMERIC_STATE_STATISTICS,
    )


def state_merge_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts and uniqueness per dataset from stored value counts."""
    counts = state.merge_frequencies(
        load_table(spark, data_dir, "frequency_states").distinct(), BY_DATASET
    )
    measures = ["n_present", "n_distinct", "n_once", "n_shared", "uniqueness"]
    return derive_measures(
        compute_frequency_statistics(counts, BY_DATASET),
        measures,
        ["dataset_id", "field_name"],
    )


def state_rolling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for each dataset over a trailing 28-day window."""
    saved_states = load_table(spark, data_dir, "scalar_states").drop("m2", "n_negative")
    windows = state.merge_trailing_days(
        state.normalize_saved_scalars(saved_states), BY_DATASET, "batch_time", days=28
    )
    measures = ["n_rows", "completeness", "minimum", "maximum", "mean"]
    return derive_measures(
        windows, measures, ["dataset_id", "field_name", "batch_day", "n_batches"]
    )


def verify_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and save each dataset's states, then run checks, including uniqueness, using only those states."""
    output_dir = new_scratch_path(spark, "merged-states")
    merged_state = State(
        state.normalize_saved_scalars(load_table(spark, data_dir, "scalar_states")),
        load_table(spark, data_dir, "frequency_states").distinct(),
    ).merge(BY_DATASET)
    saved_state = State(
        overwrite_table(merged_state.scalars, f"{output_dir}/scalars"),
        overwrite_table(merged_state.frequencies, f"{output_dir}/frequencies"),
    )
    verification = saved_state.verify([DATASET_CHECK], by=BY_DATASET).materialized()
    write_report(verification.metrics(), f"{output_dir}/cumulative_metrics.json")
    return verification.results().selectExpr(
        "dataset_id",
        "rule_kind",
        "metric_value",
        "status",
        "check_status AS dataset_status",
    )


def cumulative_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative ledger metrics as of each batch, and write the latest ones to a report."""
    ledger = load_table(spark, data_dir, "sales_ledger")
    states = compute_state(
        ledger, metrics.get_required_statistics(CUMULATIVE_METRICS.values()), BY_BATCH
    )
    running_metrics = materialize(
        metrics.to_metric_columns(
            running_statistics(states, "batch_id"), CUMULATIVE_METRICS, BY_BATCH
        )
    )
    latest_metrics = running_metrics.orderBy(desc("batch_id")).limit(1)
    write_report(
        latest_metrics, f"{new_scratch_path(spark, 'reports')}/cumulative_metrics.json"
    )
    return running_metrics


def cumulative_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch and cumulative invoice uniqueness to catch duplicates that per-batch checks miss."""
    counts = count_values(
        load_table(spark, data_dir, "sales_feed"), ["invoice_no"], BY_BATCH
    )
    return running_frequencies(counts, "batch_id").selectExpr(
        "batch_id",
        "try_divide(batch_once, batch_present) AS batch_uniqueness",
        "try_divide(n_once, n_present) AS total_uniqueness",
        "n_seen_before",
        "n_distinct AS total_distinct",
    )


def _estimate_from_stored_sketches(
    batches: DataFrame, fields: Sequence[str], sketch_col: str, measure: str
) -> DataFrame:
    stored_states = (
        _build_state_store(
            batches, _request_statistics(fields, "n_present", sketch_col)
        )
        .load()
        .scalars
    )
    running_states = running_scalars(
        stored_states.select("batch_id", "field_name", "n_present", sketch_col),
        "batch_id",
    )
    estimates = derive_measures(
        running_states, ["n_present", measure], ["batch_id", "field_name"]
    )
    return estimates.withColumnRenamed("n_present", "n_values")


def cumulative_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative median of each measure as of each batch, from one stored sketch per batch."""
    ledger = load_table(spark, data_dir, "sales_ledger")
    return _estimate_from_stored_sketches(
        ledger, MEASURES, "quantile_sketch", "approx_median"
    )


def cumulative_distinct_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts as of each batch, from stored fixed-size sketches."""
    feed = load_table(spark, data_dir, "sales_feed")
    fields = ["invoice_no", *CATEGORICAL_FIELDS, "item_number"]
    return _estimate_from_stored_sketches(
        feed, fields, "distinct_sketch", "approx_distinct"
    )
