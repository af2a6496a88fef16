"""Queries for metric history, anomaly detection and drift between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from batchgate.functions.sql import literal, over
from batchgate.operators import anomalies, drift, expectations
from batchgate.operators.anomalies import DOUBLING, DOUBLING_OR_HALVING
from batchgate.operators.gate_replay import replay_gate
from batchgate.operators.series import Series
from batchgate.plans.sales import SALES_CONTRACT
from batchgate.runtime.workspace import new_scratch_path
from batchgate.sources.history import MetricHistory, pivot_metrics_by_batch
from batchgate.sources.tables import load_table

METRIC_SERIES = Series(("dataset_id", "field_name", "metric_name"))
SIZE_SERIES = Series(("dataset_id",))
RECENT_DAYS = 14

TREND_METRICS = {
    "batch_size": ("*", "Size"),
    "bottles_completeness": ("bottles_sold", "Completeness"),
    "sale_mean": ("sale_amount", "Mean"),
    "volume_mean": ("volume_sold", "Mean"),
}
TREND_PERIOD = "batch_time >= TIMESTAMP_NTZ '2022-10-01 00:00' AND batch_time < TIMESTAMP_NTZ '2023-01-01 00:00'"


def _load_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = load_table(spark, data_dir, "metric_history").filter(
        "field_name = '*' AND metric_name = 'Size'"
    )
    return history_df.drop("field_name", "metric_name")


def history_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a metric repository from a write log, keeping the latest record for each data point.

    The newer half of the log is applied first, to simulate a backfill that follows live runs.
    """
    log_df = load_table(spark, data_dir, "metric_history")
    history = MetricHistory(
        spark, new_scratch_path(spark, "history"), log_df.schema.toDDL(), METRIC_SERIES
    )
    midpoint_expr = "string(min(saved_at) + (max(saved_at) - min(saved_at)) / 2)"
    is_newer = col("saved_at") > lit(log_df.selectExpr(midpoint_expr).first()[0]).cast(
        "timestamp_ntz"
    )
    history.save(log_df.filter(is_newer))
    history.save(log_df.filter(~is_newer))
    return history.load()


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot four metrics from the last quarter's accepted runs into one row per batch, for trend charts."""
    history_df = load_table(spark, data_dir, "metric_history")
    return pivot_metrics_by_batch(
        history_df, METRIC_SERIES, TREND_METRICS, TREND_PERIOD
    )


def anomaly_relative_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data points, flagging those above double or below half the previous value in their series."""
    log_df = load_table(spark, data_dir, "metric_history")
    points_df = METRIC_SERIES.with_previous(
        METRIC_SERIES.points(log_df).drop("accepted", "saved_at"), sized_by=log_df
    )
    flagged_df = anomalies.with_rate_verdict(points_df, DOUBLING_OR_HALVING)
    return flagged_df.select(
        *METRIC_SERIES.point_key, "metric_value", "previous_value", "rate", "verdict"
    )


def anomaly_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn about each batch that is more than twice the size of its dataset's last accepted batch."""
    history_df = _load_size_history(spark, data_dir)
    points_df = SIZE_SERIES.with_previous(
        SIZE_SERIES.points(history_df).drop("saved_at"), "accepted", sized_by=history_df
    )
    status_expr = f"""CASE WHEN previous_value IS NULL THEN 'Skipped'
        WHEN {DOUBLING.outside("metric_value", "previous_value")} THEN 'Warning' ELSE 'Success' END"""
    return points_df.selectExpr(
        *SIZE_SERIES.point_key,
        "metric_value AS batch_size",
        "previous_time AS baseline_time",
        "previous_value AS baseline_size",
        f"{status_expr} AS status",
    )


def anomaly_gate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a quality gate that rejects batches above double or below half the last admitted size."""
    points_df = SIZE_SERIES.points(_load_size_history(spark, data_dir))
    sizes_df = points_df.selectExpr(
        *SIZE_SERIES.point_key, "metric_value AS batch_size"
    )
    return replay_gate(
        sizes_df, "dataset_id", "batch_time", "batch_size"
    ).withColumnRenamed("baseline", "baseline_size")


def anomaly_missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between runs that exceed twice the dataset's mean gap, since a missing batch fails no check.

    A gap that is still open as of the latest batch across all datasets has a null ``batch_time``.
    """
    runs_df = load_table(spark, data_dir, "metric_history").select(
        *SIZE_SERIES.point_key
    )
    as_of = f"cast({literal(runs_df.selectExpr('string(max(batch_time))').first()[0])} AS timestamp_ntz)"
    return expectations.find_long_gaps(
        runs_df.distinct().selectExpr("*", "1D AS metric_value"), SIZE_SERIES, 2, as_of
    )


def learned_metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' last two weeks, flagging outliers.

    An outlier is more than three standard deviations from the mean of the earlier accepted values.
    """
    points_df = METRIC_SERIES.points(
        load_table(spark, data_dir, "metric_history")
    ).drop("saved_at")
    flagged_df = expectations.check_normal_range(
        points_df, METRIC_SERIES, RECENT_DAYS, min_points=10, deviations=3
    )
    return flagged_df.select(
        *METRIC_SERIES.point_key,
        "metric_value",
        "n_train",
        "lower_bound",
        "upper_bound",
        "is_anomaly",
    )


def learned_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two weeks' batch sizes, flagging those above double or below half the day-of-week forecast."""
    points_df = SIZE_SERIES.points(_load_size_history(spark, data_dir)).drop(
        "accepted", "saved_at"
    )
    return expectations.forecast_by_weekday(
        points_df, SIZE_SERIES, RECENT_DAYS, min_points=28
    ).selectExpr(
        *SIZE_SERIES.point_key,
        "metric_value AS batch_size",
        "expected_value AS expected_size",
        f"{DOUBLING_OR_HALVING.outside('metric_value', 'expected_value')} AS is_anomaly",
    )


def anomaly_store_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores whose row count more than doubles or halves, drops to zero or resumes between batches."""
    return drift.detect_size_anomalies(
        load_table(spark, data_dir, "sales_ledger"), "store_name", "batch_id"
    )


def anomaly_unit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag jumps in the mean volume per bottle between batches, which indicate a change of unit."""
    typed_df = SALES_CONTRACT.parse(
        load_table(spark, data_dir, "sales_feed"), ["bottles_sold", "volume_sold"]
    )
    per_bottle_expr = "if(bottles_sold > 0 AND volume_sold > 0, double(volume_sold) / bottles_sold, NULL)"
    ratios_df = typed_df.selectExpr("batch_id", f"{per_bottle_expr} AS ratio")
    means_df = ratios_df.groupBy("batch_id").agg(
        expr("count(ratio) AS n_rows"), expr("avg(ratio) AS metric_value")
    )
    points_df = means_df.filter("n_rows > 0").selectExpr(
        "*", f"lag(metric_value) {over([], ['batch_id'])} AS previous_value"
    )
    flagged_df = anomalies.with_rate_verdict(points_df, DOUBLING_OR_HALVING)
    return flagged_df.selectExpr(
        "batch_id", "n_rows", "metric_value AS per_bottle", "rate", "verdict"
    )


def histogram_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in stores, zip codes, vendors and products between consecutive batches."""
    fields = ["store_name", "zip_code", "vendor_name", "item_number"]
    return drift.compute_distribution_shift(
        load_table(spark, data_dir, "sales_ledger"), fields, "batch_id"
    )
