"""The snapshot job: each delivery is a full load that replaces the dataset only if it passes its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from batchgate.functions.sql import CUMULATIVE_FRAME, literal, over
from batchgate.jobs.dataset import IS_PUBLISHED, Dataset, raise_if_blocked
from batchgate.jobs.deliveries import Deliveries, read_deliveries
from batchgate.jobs.inspection import InspectionResult, inspect
from batchgate.plans.plan import QualityPlan
from batchgate.plans.sales import SNAPSHOT_PLAN
from batchgate.runtime.concurrency import run_concurrently
from batchgate.runtime.frames import collected
from batchgate.runtime.workspace import freeing_checkpoints
from batchgate.sources.state_store import BATCH_ID_COLUMN
from batchgate.sources.tables import overwrite_table
from batchgate.sources.versioned_table import VersionedTable


def snapshot_job(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    output_path: str,
    metrics_path: str,
    plan: QualityPlan = SNAPSHOT_PLAN,
    batch_id: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Run the snapshot job on CSV files with a header row and return the run log.

    Raises :class:`~batchgate.jobs.dataset.DeliveryBlockedError` if any delivery was blocked.
    """
    with (
        Dataset(spark, output_path, metrics_path).writing() as dataset,
        read_deliveries(
            dataset, input_path, plan.contract, batch_id, multi_line
        ) as deliveries,
    ):
        return raise_if_blocked(run_snapshot(deliveries, plan, dataset, job_name))


def run_snapshot(
    deliveries: Deliveries,
    plan: QualityPlan,
    dataset: Dataset,
    job_name: str = "snapshot",
) -> DataFrame:
    """Validate deliveries, publish the latest one that passes, and return one log row per delivery.

    Reports are written before publishing, for all deliveries except those with invalid rows.
    The delivery is first committed as a new version of the table from :func:`get_snapshot_table`, which
    stays readable throughout. It is then copied over the output, a plain Parquet folder for all other readers.
    """
    with (
        dataset.writing() as dataset,
        freeing_checkpoints(dataset.spark),
        inspect(deliveries, plan) as inspection,
    ):
        results = None
        if inspection.statistics is not None:
            results, *_ = run_concurrently(
                dataset.spark,
                lambda: _report_checks(inspection, dataset),
                lambda: inspection.report_profiles(dataset),
                lambda: dataset.report("metrics", inspection.verification.metrics()),
            )
        outcomes = collected(inspection.outcomes(results))
        if (
            passing_batches := outcomes.filter(IS_PUBLISHED)
            .select(BATCH_ID_COLUMN)
            .collect()
        ):
            snapshot_df = inspection.rows.filter(
                col(BATCH_ID_COLUMN) == max(passing_batches)[BATCH_ID_COLUMN]
            ).drop(BATCH_ID_COLUMN)
            dataset.lease.confirm()
            overwrite_table(
                get_snapshot_table(dataset).replace(
                    plan.contract.to_headers(snapshot_df)
                ),
                dataset.output_path,
            )

        last_version = (
            dataset.versions()
            .select("finished_at", BATCH_ID_COLUMN)
            .orderBy("finished_at", BATCH_ID_COLUMN, ascending=False)
            .first()
        )
        latest_published_expr = f"max(if({IS_PUBLISHED}, {BATCH_ID_COLUMN}, NULL)) {over([], [BATCH_ID_COLUMN], CUMULATIVE_FRAME)}"
        live_batch_expr = f"coalesce({latest_published_expr}, {literal(last_version and last_version[BATCH_ID_COLUMN])}) AS live_batch_id"
        return dataset.commit(
            outcomes.coalesce(1).selectExpr("*", live_batch_expr), job_name
        )


def get_snapshot_table(dataset: Dataset) -> VersionedTable:
    """Return the versioned table that holds the current and previous snapshots."""
    return VersionedTable(dataset.spark, f"{dataset.metrics_path}/snapshots")


def read_snapshot(dataset: Dataset, plan: QualityPlan = SNAPSHOT_PLAN) -> DataFrame:
    """Read the published snapshot with the contract's field names as columns.

    Safe to call while a run replaces the snapshot. Returns no rows if none has been published yet.
    """
    return plan.contract.from_headers(
        get_snapshot_table(dataset).read(plan.contract.stored_schema)
    )


def _report_checks(inspection: InspectionResult, dataset: Dataset) -> DataFrame:
    results = collected(
        inspection.verification.results().selectExpr("*", "'batch' AS gate")
    )
    dataset.report("checks", results)
    return results
