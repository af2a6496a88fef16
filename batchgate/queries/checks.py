"""Data quality checks and gates for the feed, ledger and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.jobs.ledger import publish_passing_batches
from batchgate.operators.checks import Check, find_failing_rows, verify
from batchgate.operators.cleaning import apply_cleaners
from batchgate.operators.keys import find_duplicate_keys
from batchgate.operators.rules import evaluate_rules
from batchgate.plans.sales import EMPTY_HINT, FIELDS, INCREMENTAL_PLAN, SNAPSHOT_PLAN
from batchgate.runtime.frames import union_all
from batchgate.runtime.workspace import new_scratch_path
from batchgate.sources.tables import load_table, write_report

BY_BATCH = ["batch_id"]

WAREHOUSE_CHECKS = (
    Check("orders")
    .is_unique("o_orderkey")
    .is_complete("o_custkey")
    .is_non_negative("o_totalprice")
    .has_pattern("o_orderpriority", "[1-5]-[A-Z ]+"),
    Check("lineitem")
    .is_unique("l_orderkey", "l_linenumber")
    .is_complete("l_shipdate")
    .is_non_negative("l_quantity"),
    Check("customer")
    .is_unique("c_name")
    .is_complete("c_mktsegment")
    .is_non_negative("c_acctbal"),
    Check("documents").is_unique("text").is_complete("lang"),
)


def snapshot_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot job's checks on the feed's valid, cleaned rows to see if it can be published."""
    plan = SNAPSHOT_PLAN
    cleaned_df = apply_cleaners(
        plan.contract.valid_rows(load_table(spark, data_dir, "sales_feed")),
        plan.cleaners,
    )
    report_df = write_report(
        verify(cleaned_df, plan.checks).results(),
        f"{new_scratch_path(spark, 'reports')}/checks.json",
    )
    return report_df.select(
        "rule_kind",
        "field_name",
        "check_name",
        "metric_value",
        "status",
        "check_status",
    )


def incremental_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the incremental job's constraints on each stored batch and report the batch status."""
    results_df = verify(
        load_table(spark, data_dir, "sales_ledger"),
        INCREMENTAL_PLAN.checks,
        by=BY_BATCH,
    ).results()
    report_df = write_report(
        results_df, f"{new_scratch_path(spark, 'reports')}/checks.json"
    )
    return report_df.select(
        "batch_id", "rule_kind", "field_name", "metric_value", "status", "check_status"
    )


def check_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each batch, flagging empty registered batches and unregistered batches."""
    registered_df = load_table(spark, data_dir, "feed_batches").selectExpr(
        "batch_id", "TRUE AS registered"
    )
    non_empty_check = Check("Size").has_size("value > 0", EMPTY_HINT)
    verification = verify(
        load_table(spark, data_dir, "sales_feed"), [non_empty_check], by=BY_BATCH
    )
    results_df = (
        verification.expecting(registered_df)
        .results()
        .join(registered_df, "batch_id", "left")
    )
    return results_df.selectExpr(
        "batch_id",
        "registered IS NOT NULL AS registered",
        "bigint(metric_value) AS n_rows",
        "status",
        "message",
    )


def _evaluate_declared_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger_df, rules_df = (
        load_table(spark, data_dir, name) for name in ("sales_ledger", "check_rules")
    )
    return evaluate_rules(ledger_df, rules_df, FIELDS, BY_BATCH)


def declared_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a table of user-defined rules on every batch."""
    results_df = _evaluate_declared_rules(spark, data_dir)
    return results_df.select(
        "batch_id", "rule_id", "check_name", "metric_value", "status", "check_status"
    )


def declared_rule_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batches that pass the user-defined rules. Errors block a batch; warnings do not."""
    ledger_df = load_table(spark, data_dir, "sales_ledger")
    results_df = _evaluate_declared_rules(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "rule-gate")
    return publish_passing_batches(
        ledger_df, results_df, f"{scratch_dir}/output", f"{scratch_dir}/checks.json"
    )


def row_level_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that cause a batch to fail its checks, with the constraints each one violates."""
    failing_df = find_failing_rows(
        load_table(spark, data_dir, "sales_ledger"), INCREMENTAL_PLAN.checks, BY_BATCH
    )
    return failing_df.select("batch_id", "invoice_no", "store_name", "failures")


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice numbers, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_keys(
        load_table(spark, data_dir, "sales_feed"), "invoice_no", FIELDS, "batch_id"
    )


def warehouse_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run checks on the typed warehouse tables, including a composite key and long text values."""
    results_df = union_all(
        verify(load_table(spark, data_dir, check.name), [check]).results()
        for check in WAREHOUSE_CHECKS
    )
    return results_df.selectExpr(
        "check_name AS table_name",
        "rule_kind",
        "field_name",
        "metric_value",
        "status",
        "check_status AS table_status",
    )
