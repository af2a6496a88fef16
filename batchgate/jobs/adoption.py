"""Register an existing Parquet table with the incremental job without copying its data."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame

from batchgate.jobs.dataset import RUN_SCHEMA, Dataset
from batchgate.jobs.decision import Past
from batchgate.jobs.incremental import read_output, settle
from batchgate.jobs.inspection import inspect_output
from batchgate.plans.plan import QualityPlan
from batchgate.plans.sales import INCREMENTAL_PLAN
from batchgate.runtime.frames import empty_table
from batchgate.runtime.workspace import freeing_checkpoints
from batchgate.sources.ownership import OutputMismatchError
from batchgate.sources.state_store import BATCH_ID_COLUMN

# Match Spark's partition directory names exactly: a later delivery with the same ID must map to the same directory.
_BATCH_FOLDER = re.compile(f"{BATCH_ID_COLUMN}=(0|-?[1-9][0-9]*)")


def adopt_existing_batches(
    dataset: Dataset, plan: QualityPlan = INCREMENTAL_PLAN, take_over: bool = False
) -> DataFrame:
    """Publish the output's existing ``batch_id=N`` partitions in place and return one run log row per partition.

    Their schema must match the contract's header names and types. State and metrics are computed from them, so later
    deliveries are validated as if the job had ingested these batches. The plan's checks run as warnings only; use
    ``n_failed`` to find batches that need review. If the table fails a cumulative check, that check may block every
    later delivery until the offending batches are withdrawn. The logged fingerprint is based on typed values, so a
    resubmitted file that formats them differently is reported as ``changed_after_publishing``.

    Rerun to recover from an interrupted adoption. This is a no-op once anything has been published.
    An output owned by another dataset is rejected unless ``take_over`` is set, e.g. after its metrics directory is lost.
    The previous owner can then no longer publish, and any deliveries it had withdrawn are republished.
    """
    with dataset.writing() as dataset, freeing_checkpoints(dataset.spark):
        if dataset.manifest().version_no or not dataset.ownership.contents():
            dataset.verify_output()
            return empty_table(dataset.spark, RUN_SCHEMA)
        _validate_adoptable(dataset, plan, take_over)
        plan = replace(plan.only_warning(), profile=False)
        with inspect_output(read_output(dataset, plan), plan) as inspection:
            runs, state = settle(inspection, Past(dataset, plan), dataset)
        return dataset.commit(runs, "adopt", state)


def _validate_adoptable(dataset: Dataset, plan: QualityPlan, take_over: bool) -> None:
    if dataset.ownership.held_by_another() and not take_over:
        raise OutputMismatchError(
            f"{dataset.output_path} belongs to another dataset, and would have to be taken over"
        )
    if unexpected := [
        name
        for name in dataset.ownership.contents()
        if not _BATCH_FOLDER.fullmatch(name)
    ]:
        raise OutputMismatchError(
            f"Only {BATCH_ID_COLUMN}=N folders can be adopted, but {dataset.output_path} holds {min(unexpected)}"
        )
    plan.contract.from_headers(dataset.spark.read.parquet(dataset.output_path))
