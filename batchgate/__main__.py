"""Run a job on sales deliveries: ``python -m batchgate JOB INPUT OUTPUT METRICS``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from batchgate.jobs.admission import admission_job
from batchgate.jobs.adoption import adopt_existing_batches
from batchgate.jobs.convert import convert_job, trace_job
from batchgate.jobs.dataset import Dataset, DeliveryBlockedError, logger
from batchgate.jobs.decision import IncompleteState
from batchgate.jobs.incremental import incremental_job, rebuild_state
from batchgate.jobs.snapshot import snapshot_job
from batchgate.jobs.uploads import upload_job
from batchgate.jobs.versions import withdraw
from batchgate.operators.contract import MissingColumns
from batchgate.plans.sales import INCREMENTAL_PLAN, STRICT_INCREMENTAL_PLAN
from batchgate.runtime.lease import LeaseConflictError
from batchgate.sources.ownership import OutputMismatchError
from batchgate.streaming.deliveries import CompletionMarkerConfig, start_delivery_stream
from batchgate.streaming.multipart import start_multipart_stream

JOBS = {
    "convert": "CSV to Parquet, unchecked",
    "trace": "the same for values with line breaks, with the file, line and byte offset of each record",
    "snapshot": "replace the output with a delivery that passes its gates",
    "incremental": "add the deliveries that pass their gates to the output",
    "admit": "the same for a folder of files whose headers differ",
    "uploads": "the same for batch_id=N/attempt_no=K folders of deliveries that were sent again",
    "stream": "the same for each new file in a folder, setting blocked ones aside",
    "multipart": "the same for deliveries that arrive as numbered lines in Parquet parts",
    "withdraw": "take published deliveries out of the output again",
    "adopt": "publish the batch_id=N folders that the output has already, without copying them",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="batchgate", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True)
    for name, help_text in JOBS.items():
        command = commands.add_parser(name, help=help_text, description=help_text)
        if name == "withdraw":
            command.add_argument(
                "input",
                type=_parse_batch_ids,
                metavar="batch_ids",
                help="their numbers, such as 4,7",
            )
        elif name == "adopt":
            command.add_argument(
                "--take-over",
                action="store_true",
                help="also if the output is another dataset's",
            )
            command.set_defaults(input=None)
        else:
            command.add_argument("input", help="a delivered file, or a folder of them")
        command.add_argument("output", help="the Parquet table")
        command.add_argument(
            "metrics", help="the folder for reports, history, state and the run log"
        )
        if name == "snapshot":
            command.add_argument(
                "--job-name", default=name, help="recorded in the run log"
            )
        if name in ("snapshot", "incremental"):
            command.add_argument(
                "--batch-id",
                type=int,
                help="the delivery's number; by default the next free one",
            )
        if name in (
            "incremental",
            "admit",
            "uploads",
            "stream",
            "multipart",
            "withdraw",
            "adopt",
        ):
            command.add_argument(
                "--strict",
                action="store_true",
                help="refuse invoice numbers published before",
            )
            command.add_argument(
                "--rebuild-state",
                action="store_true",
                help="first summarise the output anew",
            )
        if name in ("snapshot", "incremental", "uploads", "stream"):
            command.add_argument(
                "--multi-line", action="store_true", help="allow line breaks in values"
            )
        if name == "stream":
            command.add_argument(
                "--marker",
                help="hold each folder back until a file of this name has counted it",
            )
        if name in ("stream", "multipart"):
            command.add_argument(
                "--every",
                help="keep running and look for files this often, such as '5 minutes'",
            )
            command.add_argument(
                "--patience",
                type=_parse_hours,
                help="give a delivery up after so many hours of silence",
            )
    return parser


def _parse_batch_ids(text: str) -> list[int]:
    return [int(batch_id) for batch_id in text.split(",")]


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. Return exit code 1 if a delivery was blocked or could not be validated, otherwise 0."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = (
        SparkSession.builder.appName(f"batchgate {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    paths = args.input, args.output, args.metrics
    plan = (
        STRICT_INCREMENTAL_PLAN if getattr(args, "strict", False) else INCREMENTAL_PLAN
    )
    dataset = Dataset(spark, args.output, args.metrics)
    try:
        if getattr(args, "rebuild_state", False):
            rebuild_state(dataset, plan)
        match args.job:
            case "convert":
                convert_job(spark, *paths)
            case "trace":
                trace_job(spark, args.input, args.output)
            case "snapshot":
                snapshot_job(
                    spark,
                    args.job_name,
                    *paths,
                    batch_id=args.batch_id,
                    multi_line=args.multi_line,
                )
            case "incremental":
                incremental_job(spark, *paths, plan, args.batch_id, args.multi_line)
            case "admit":
                admission_job(spark, *paths, plan)
            case "uploads":
                upload_job(spark, *paths, plan, args.multi_line)
            case "stream":
                marker_config = (
                    CompletionMarkerConfig(args.marker, args.patience)
                    if args.marker
                    else None
                )
                start_delivery_stream(
                    spark, *paths, plan, args.every, args.multi_line, marker_config
                ).awaitTermination()
            case "multipart":
                start_multipart_stream(
                    spark, *paths, plan, args.every, args.patience
                ).awaitTermination()
            case "withdraw":
                withdraw(dataset, args.input, plan)
            case "adopt":
                adopt_existing_batches(dataset, plan, args.take_over)
    except (
        DeliveryBlockedError,
        MissingColumns,
        IncompleteState,
        LeaseConflictError,
        OutputMismatchError,
    ) as exc:
        logger.error("%s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
