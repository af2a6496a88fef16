"""Handling of re-uploaded deliveries: corrections, retries, and changes that arrive after publishing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from batchgate.jobs.dataset import RUN_SCHEMA, Dataset, raise_if_blocked
from batchgate.jobs.deliveries import get_partition_id, build_deliveries
from batchgate.jobs.incremental import run_incremental
from batchgate.plans.plan import QualityPlan
from batchgate.plans.sales import INCREMENTAL_PLAN
from batchgate.runtime.frames import empty_table, create_local_df, union_all
from batchgate.sources.csv_scan import CsvScan, scan_csv
from batchgate.sources.state_store import BATCH_ID_COLUMN
from batchgate.sources.text_blocks import read_text, with_blocks

ATTEMPT = "attempt_no"


def upload_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    metrics_path: str,
    plan: QualityPlan = INCREMENTAL_PLAN,
    multi_line: bool = False,
) -> DataFrame:
    """Run the incremental job on every upload in ``batch_id=N/attempt_no=K`` partitions, and log each one.

    A batch's attempts are processed in ascending order, and the first that passes is published. Later
    attempts are ``already_published`` if their rows are identical, and ``changed_after_publishing`` otherwise.
    Attempts are processed in rounds: one run for every batch's first attempt, one for the second, and so on.

    Raises :class:`~batchgate.jobs.dataset.DeliveryBlockedError` after the last round if any upload was
    blocked or changed after publishing.
    """
    text_df = with_blocks(read_text(spark, input_path))
    with Dataset(spark, output_path, metrics_path).appending() as dataset, scan_csv(
        text_df, multi_line
    ) as scan:
        return raise_if_blocked(
            union_all(
                [
                    empty_table(spark, RUN_SCHEMA),
                    *_run_upload_rounds(scan, plan, dataset),
                ]
            )
        )


def _run_upload_rounds(
    scan: CsvScan, plan: QualityPlan, dataset: Dataset
) -> Iterator[DataFrame]:
    uploads = defaultdict(lambda: defaultdict(list))
    for file in scan.files:
        uploads[get_partition_id(file)][get_partition_id(file, ATTEMPT)].append(file)
    for upload_round in zip_longest(
        *(
            [(batch_id, attempt) for attempt in sorted(uploads[batch_id])]
            for batch_id in uploads
        )
    ):
        pending_uploads = [upload for upload in upload_round if upload is not None]
        attempts = create_local_df(
            dataset.spark, f"{BATCH_ID_COLUMN} bigint, {ATTEMPT} int", pending_uploads
        )
        batch_id_by_file = {
            file: batch_id
            for batch_id, attempt in pending_uploads
            for file in uploads[batch_id][attempt]
        }
        deliveries = build_deliveries(scan, batch_id_by_file, plan.contract)
        deliveries = replace(
            deliveries, rows=deliveries.rows.drop(ATTEMPT), attempts=attempts
        )
        yield run_incremental(deliveries, plan, dataset, "uploads")
