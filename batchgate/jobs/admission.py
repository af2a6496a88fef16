"""Ingest CSV files with schema drift by validating their headers before the incremental job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.functions.sql import literal, quote_identifiers
from batchgate.jobs.dataset import Dataset, raise_if_blocked
from batchgate.jobs.deliveries import MISSING_COLUMN, Deliveries
from batchgate.jobs.incremental import run_incremental
from batchgate.operators.contract import RowContract
from batchgate.operators.csv_lines import audit_headers, read_by_header
from batchgate.operators.lookup import IdSet, Lookup
from batchgate.plans.plan import QualityPlan
from batchgate.plans.sales import INCREMENTAL_PLAN
from batchgate.runtime.frames import collected, empty_table, create_local_df
from batchgate.runtime.workspace import freeing_checkpoints
from batchgate.sources.csv_files import numbered_lines
from batchgate.sources.csv_scan import scan_csv
from batchgate.sources.state_store import BATCH_ID_COLUMN
from batchgate.sources.text_blocks import read_text, with_blocks


def admission_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    metrics_path: str,
    plan: QualityPlan = INCREMENTAL_PLAN,
) -> DataFrame:
    """Process each file under ``input_path`` as a separate delivery and return the run log.

    Raises :class:`~batchgate.jobs.dataset.DeliveryBlockedError` if any file was rejected.
    """
    text_df = with_blocks(read_text(spark, input_path, recursiveFileLookup=True))
    with Dataset(spark, output_path, metrics_path).appending() as dataset, scan_csv(
        text_df
    ) as scan:
        batch_ids = dataset.register.number(
            {file.identity: None for file in scan.files}
        )
        file_id_rows = [(file.uri, batch_ids[file.identity]) for file in scan.files]
        file_id_lookup = Lookup(
            create_local_df(spark, "uri string, file_id bigint", file_id_rows), ["uri"]
        )
        runs = admit_files(
            file_id_lookup.attach(numbered_lines(scan), "inner"), plan, dataset
        )
    return raise_if_blocked(runs)


def admit_files(lines_df: DataFrame, plan: QualityPlan, dataset: Dataset) -> DataFrame:
    """Validate each ``file_id`` in ``lines_df`` using its own header and return one run log row per file.

    Columns may appear in any order, and extra columns are allowed. A file missing any of the
    contract's header names is rejected as ``missing_column`` before its rows are parsed.
    """
    with dataset.writing() as dataset, freeing_checkpoints(dataset.spark):
        return run_incremental(
            build_deliveries_from_lines(lines_df, plan.contract, dataset),
            plan,
            dataset,
            "admission",
        )


def build_deliveries_from_lines(
    lines_df: DataFrame,
    contract: RowContract,
    dataset: Dataset,
    files_df: DataFrame | None = None,
) -> Deliveries:
    """Write the header audit report and build deliveries from a DataFrame of lines.

    ``files_df`` lists each ``file_id`` to include even if it has no lines, with ``stopped_by`` set if already rejected.
    """
    if files_df is None:
        files_df = empty_table(dataset.spark, "file_id bigint, stopped_by string")
    audit_df = collected(
        audit_headers(lines_df, contract).join(files_df, "file_id", "full")
    )
    dataset.report("headers", audit_df.drop("stopped_by"))
    stopped_by = f"coalesce(stopped_by, if(status != 'missing', NULL, {literal(MISSING_COLUMN)}))"
    status_df = audit_df.selectExpr(
        f"file_id AS {BATCH_ID_COLUMN}",
        "coalesce(n_rows, 0) AS n_rows",
        f"{stopped_by} AS stopped_by",
    )
    accepted_ids_df = status_df.filter("stopped_by IS NULL").select(BATCH_ID_COLUMN)
    rows_df = read_by_header(
        IdSet(accepted_ids_df.toDF("file_id")).matching(lines_df), contract
    )
    return Deliveries(
        rows_df.selectExpr(
            f"file_id AS {BATCH_ID_COLUMN}", *quote_identifiers(contract.names)
        ),
        ids=accepted_ids_df,
        refused=status_df.filter("stopped_by IS NOT NULL"),
    )
