"""Queries that upsert sales into the ledger, normalise legacy formats and impute missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from batchgate.functions.sql import literal
from batchgate.jobs.dataset import Dataset
from batchgate.jobs.deliveries import Deliveries
from batchgate.jobs.incremental import read_output, run_incremental
from batchgate.jobs.key_index import KeyIndex
from batchgate.jobs.ledger import backfill_legacy, repair_rejects, upsert_sales
from batchgate.operators.imputation import predict_count
from batchgate.plans.sales import (
    BACKFILL_PLAN,
    FIELDS,
    INCREMENTAL_CONTRACT,
    LITRES_PER_GALLON,
    REPAIRS,
)
from batchgate.runtime.workspace import new_scratch_path
from batchgate.sources.tables import load_table, replace_table


def legacy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed, converting legacy US dates to ISO and gallons to litres so all years are comparable."""
    backfilled_df = backfill_legacy(
        load_table(spark, data_dir, "sales_feed"), new_scratch_path(spark, "harmonised")
    )
    return backfilled_df.selectExpr(
        "batch_id",
        "invoice_no",
        "sale_date",
        "volume_sold AS volume_liters",
        "converted",
    )


def legacy_admission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental job with legacy formats normalised first, so historical batches can pass validation.

    Returns each batch's outcome and its total published volume in litres.
    """
    base_path = new_scratch_path(spark, "backfill")
    dataset = Dataset(spark, f"{base_path}/output", f"{base_path}/metrics")
    runs_df = run_incremental(
        Deliveries(load_table(spark, data_dir, "sales_feed")),
        BACKFILL_PLAN,
        dataset,
        "backfill",
    )
    volume_df = (
        read_output(dataset)
        .groupBy("batch_id")
        .agg(expr("sum(volume_sold) AS published_liters"))
    )
    return runs_df.join(volume_df, "batch_id", "left").select(
        "batch_id", "n_rows", "outcome", "published_liters"
    )


def reject_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid rows in each batch that can be repaired by normalising their number format."""
    feed_df = load_table(spark, data_dir, "sales_feed")
    return repair_rejects(
        feed_df,
        INCREMENTAL_CONTRACT,
        REPAIRS,
        new_scratch_path(spark, "repaired-rejects"),
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the ledger by invoice number, so corrections replace existing rows."""
    ledger_path = new_scratch_path(spark, "ledger")
    replace_table(
        load_table(spark, data_dir, "sales_ledger").select(*FIELDS), ledger_path
    )
    return upsert_sales(load_table(spark, data_dir, "sales_feed"), ledger_path)


def key_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's invoice numbers already seen in the ledger or an earlier batch, using a key index.

    The totals are cumulative over all invoice numbers received up to and including the batch.
    """
    index = KeyIndex(spark, new_scratch_path(spark, "invoice-index"), "invoice_no")
    index.seed(load_table(spark, data_dir, "sales_ledger"))
    index.screen(load_table(spark, data_dir, "sales_feed"))
    return index.findings().selectExpr(
        "batch_id",
        "batch_present AS n_numbered_rows",
        "n_seen_before",
        "n_distinct AS total_invoices",
        "try_divide(n_once, n_present) AS total_uniqueness",
    )


def learned_bottles_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bottle counts, and predict counts for the latest batch as a holdout set."""
    ledger_df = load_table(spark, data_dir, "sales_ledger")
    is_holdout = f"batch_id <=> {literal(ledger_df.agg(F.max('batch_id')).first()[0])}"
    predictions_df = predict_count(
        training=ledger_df.filter(f"NOT ({is_holdout}) AND bottles_sold IS NOT NULL"),
        rows=ledger_df.filter(f"{is_holdout} OR bottles_sold IS NULL"),
        count="bottles_sold",
        key="item_number",
        quantity="volume_sold",
        cross_check="sale_amount",
        unit_factors=[LITRES_PER_GALLON],
    )
    return predictions_df.selectExpr(
        "batch_id",
        "invoice_no",
        "item_number",
        "bottles_sold",
        "predicted AS predicted_bottles",
    )
