"""Streaming file ingestion for the incremental job, with checkpointing and quarantine."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.sql import quote
from batchgate.jobs.dataset import Dataset, log_blocked_deliveries
from batchgate.jobs.deliveries import build_deliveries
from batchgate.jobs.incremental import read_published, run_incremental
from batchgate.operators.lookup import Lookup
from batchgate.plans.plan import QualityPlan
from batchgate.plans.sales import INCREMENTAL_PLAN
from batchgate.runtime.frames import create_local_df
from batchgate.runtime.workspace import freeing_checkpoints
from batchgate.sources.arrivals import list_arriving_files, read_arriving_files
from batchgate.sources.csv_files import as_paths
from batchgate.sources.csv_scan import IS_ROW, CsvFile, CsvScan, folder_number, scan_csv
from batchgate.sources.state_store import BATCH_ID_COLUMN
from batchgate.sources.text_blocks import FILE, LINE_OPTIONS, read_text, with_blocks
from batchgate.streaming.micro_batches import get_epoch_token, start
from batchgate.streaming.quarantine import quarantine_blocked, read_quarantine
from batchgate.streaming.waiting import (
    INCOMPLETE,
    DELIVERY_PART_SCHEMA,
    WAITING,
    PendingDeliveryBuffer,
)


@dataclass(frozen=True)
class CompletionMarkerConfig:
    """Producers write a marker file called ``name`` to each ``batch_id=N`` directory, containing the data file count.

    ``patience`` is an inactivity timeout. A timed-out delivery is rejected as ``incomplete`` when any file next arrives.
    """

    name: str = "COMPLETE"
    patience: timedelta | None = None

    def __post_init__(self):
        if self.name.startswith(("_", ".")):
            raise ValueError(f"Spark does not list files named like {self.name}")


def start_delivery_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    metrics_path: str,
    plan: QualityPlan = INCREMENTAL_PLAN,
    interval: str | None = None,
    multi_line: bool = False,
    marker_config: CompletionMarkerConfig | None = None,
) -> StreamingQuery:
    """Run each new delivery under ``input_path`` through the quality gates exactly once. Each file is read once.

    A delivery is one CSV file with a header, or a ``batch_id=N`` directory of such files. With ``marker_config``,
    a directory's files may arrive at any time, and it is validated once all are present. Otherwise, the complete
    directory must be moved into place atomically.

    Deliveries are validated independently, even when they arrive together. All lines of a blocked delivery are
    quarantined and the stream continues. The same applies to a delivery whose header differs from the contract's
    (``missing_column`` or ``unexpected_header``; use the admission job for such files), and to files added to an
    already validated directory (``late_part``). Every non-empty file belongs to a delivery with a log row.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        session = batch_df.sparkSession
        with Dataset(
            session, output_path, metrics_path
        ).appending() as dataset, freeing_checkpoints(session):
            lines_df, rejections = (
                (batch_df, {})
                if marker_config is None
                else _collect_ready_lines(batch_df, epoch_id, marker_config, dataset)
            )
            if lines_df is not None:
                with scan_csv(lines_df, multi_line) as scan:
                    _process_deliveries(scan, rejections, epoch_id, plan, dataset)

    if marker_config is None:
        stream_df = with_blocks(
            read_arriving_files(
                spark, input_path, "value string", "text", **LINE_OPTIONS
            )
        )
    else:
        stream_df = list_arriving_files(spark, input_path)
    return start(stream_df, process_batch, f"{metrics_path}/bookmark", interval)


def summarize_destinations(
    dataset: Dataset, field: str, plan: QualityPlan = INCREMENTAL_PLAN
) -> DataFrame:
    """Count rows and distinct values of ``field`` per delivery and destination (published or quarantine)."""
    value_expr = f"string({quote(field)}) AS _value"
    published_df = read_published(dataset, plan).selectExpr(
        BATCH_ID_COLUMN, "'published' AS destination", value_expr
    )
    quarantined_df = read_quarantine(dataset, plan).selectExpr(
        BATCH_ID_COLUMN, "'quarantine' AS destination", value_expr
    )
    return (
        published_df.unionByName(quarantined_df)
        .groupBy(BATCH_ID_COLUMN, "destination")
        .agg(expr("count(1) AS n_rows"), expr("count(DISTINCT _value) AS n_distinct"))
    )


def _process_deliveries(
    scan: CsvScan,
    rejections: Mapping[int, str],
    epoch_id: int,
    plan: QualityPlan,
    dataset: Dataset,
) -> None:
    registry = dataset.register
    expected_headers = plan.contract.headers
    batch_id_by_source = registry.number(
        {file.identity: folder_number(file.uri, BATCH_ID_COLUMN) for file in scan.files}
    )
    batch_id_by_file = {file: batch_id_by_source[file.identity] for file in scan.files}
    header_mismatch_ids = (
        batch_id
        for file, batch_id in batch_id_by_file.items()
        if not file.lacks(expected_headers) and [*file.header] != expected_headers
    )
    rejection_reasons = {
        **dict.fromkeys(header_mismatch_ids, "unexpected_header"),
        **dict.fromkeys(registry.begun_by_others(batch_id_by_source), "late_part"),
        **rejections,
    }
    deliveries = build_deliveries(
        scan, batch_id_by_file, plan.contract, rejection_reasons
    )
    runs = run_incremental(
        deliveries, plan, dataset, "stream", get_epoch_token(dataset.spark, epoch_id)
    )
    if log_blocked_deliveries(runs):
        quarantine_blocked(
            dataset, _read_raw_lines(scan, batch_id_by_file), runs, epoch_id
        )


def _read_raw_lines(
    scan: CsvScan, batch_id_by_file: Mapping[CsvFile, int]
) -> DataFrame:
    lines_df = scan.records.selectExpr(
        "uri", "first_line AS line_no", "value AS line_text", f"{IS_ROW} AS is_row"
    )
    lookup_rows = [(file.uri, batch_id) for file, batch_id in batch_id_by_file.items()]
    return Lookup(
        create_local_df(
            lines_df.sparkSession, f"uri string, {BATCH_ID_COLUMN} bigint", lookup_rows
        ),
        ["uri"],
    ).attach(lines_df)


def _collect_ready_lines(
    new_files_df: DataFrame,
    epoch_id: int,
    marker_config: CompletionMarkerConfig,
    dataset: Dataset,
) -> tuple[DataFrame | None, dict[int, str]]:
    """Return the lines of files that are no longer pending, if any, and rejection reasons for incomplete deliveries."""
    spark = dataset.spark
    marker_suffix = f"/{marker_config.name}"
    batch_id_by_uri = {
        row.uri: folder_number(row.uri, BATCH_ID_COLUMN)
        for row in new_files_df.collect()
    }
    expected_counts = _read_markers(
        spark, [uri for uri in batch_id_by_uri if uri.endswith(marker_suffix)]
    )
    parts = [
        (batch_id, uri, int(not uri.endswith(marker_suffix)), expected_counts.get(uri))
        for uri, batch_id in batch_id_by_uri.items()
    ]
    pending_buffer = PendingDeliveryBuffer(
        spark, f"{dataset.metrics_path}/waiting", marker_config.patience
    )
    status_df = pending_buffer.take_in(
        create_local_df(spark, DELIVERY_PART_SCHEMA, parts).dropna(
            subset=BATCH_ID_COLUMN
        ),
        epoch_id,
        dataset.runs(),
    )
    ready_parts = status_df.filter(col("status") != WAITING).collect()
    uris = [
        *(part.uri for part in ready_parts),
        *(uri for uri, batch_id in batch_id_by_uri.items() if batch_id is None),
    ]
    if not uris:
        return None, {}
    lines_df = with_blocks(read_text(spark, as_paths(uris))).filter(
        ~col("uri").endswith(marker_suffix)
    )
    return lines_df, {
        part[BATCH_ID_COLUMN]: INCOMPLETE
        for part in ready_parts
        if part.status == INCOMPLETE
    }


def _read_markers(spark: SparkSession, uris: list[str]) -> dict[str, int]:
    """Return the expected file count by marker URI, skipping markers that contain no valid integer."""
    if not uris:
        return {}
    return dict(
        spark.read.text(as_paths(uris))
        .selectExpr(FILE, "try_cast(value AS bigint) AS n")
        .dropna()
        .collect()
    )
