"""Queries on batches stored as raw CSV lines, whose headers are subject to schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.jobs.admission import admit_files
from batchgate.jobs.dataset import Dataset
from batchgate.operators import csv_lines
from batchgate.plans.sales import INCREMENTAL_PLAN, SALES_CONTRACT
from batchgate.runtime.workspace import new_scratch_path
from batchgate.sources.tables import load_table, overwrite_table


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files into one table of the nine contract fields, mapping columns by each file's header."""
    return csv_lines.read_by_header(
        load_table(spark, data_dir, "csv_lines"), SALES_CONTRACT
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the expected header, before any row-level validation."""
    return csv_lines.audit_headers(
        load_table(spark, data_dir, "csv_lines"), SALES_CONTRACT
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines that a permissive read would silently skip, pad or truncate."""
    malformed_df = csv_lines.find_malformed_lines(
        load_table(spark, data_dir, "csv_lines")
    )
    return overwrite_table(malformed_df, new_scratch_path(spark, "malformed-lines"))


def csv_admission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run header validation, row validation and quality checks on each file, and publish those that pass."""
    base_path = new_scratch_path(spark, "admission")
    dataset = Dataset(spark, f"{base_path}/output", f"{base_path}/metrics")
    runs_df = admit_files(
        load_table(spark, data_dir, "csv_lines"), INCREMENTAL_PLAN, dataset
    )
    return runs_df.selectExpr("batch_id AS file_id", "n_rows", "outcome")
