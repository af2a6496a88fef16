"""Streaming validation of CSV deliveries that arrive as numbered lines, in any number of parts and in any order.

Parts are Parquet files with ``file_id``, ``line_no`` and ``line_text`` columns. One file may contain lines from many
deliveries. A delivery's *marker* is a row with its ``file_id`` and its expected line count in ``n_lines``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.sql import literal, quote
from batchgate.jobs.admission import build_deliveries_from_lines
from batchgate.jobs.dataset import (
    IS_BLOCKED,
    IS_PUBLISHED,
    Dataset,
    log_blocked_deliveries,
)
from batchgate.jobs.incremental import read_published, run_incremental
from batchgate.operators.csv_lines import IS_DATA_LINE
from batchgate.operators.lookup import IdSet
from batchgate.plans.plan import QualityPlan
from batchgate.plans.sales import INCREMENTAL_PLAN
from batchgate.runtime.frames import collected, empty_table, union_all
from batchgate.runtime.workspace import freeing_checkpoints
from batchgate.sources.arrivals import read_arriving_files
from batchgate.sources.csv_files import as_paths
from batchgate.sources.state_store import BATCH_ID_COLUMN
from batchgate.sources.tables import read_table
from batchgate.sources.text_blocks import FILE
from batchgate.streaming.micro_batches import EpochTable, get_epoch_token, start
from batchgate.streaming.quarantine import quarantine_blocked, read_quarantined_lines
from batchgate.streaming.waiting import (
    COMPLETE,
    INCOMPLETE,
    LATE,
    PendingDeliveryBuffer,
)

_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
PART_SCHEMA = f"{_LINE_SCHEMA}, n_lines bigint"


def start_multipart_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    metrics_path: str,
    plan: QualityPlan = INCREMENTAL_PLAN,
    interval: str | None = None,
    patience: timedelta | None = None,
) -> StreamingQuery:
    """Validate each delivery once, as soon as its marker and all its lines have arrived under ``input_path``.

    As in the admission job, line 1 of each delivery is its header. A delivery is either published in full or
    quarantined as raw lines, and its part files must remain in place until then. Pending deliveries do not block
    other deliveries and survive restarts.

    Identical duplicate lines are deduplicated. A line number with differing texts blocks its delivery as
    ``conflicting_parts``. A delivery that receives no data within the ``patience`` timeout is blocked as
    ``incomplete`` the next time any part arrives. Lines that arrive after validation do not change the outcome and
    are available from :func:`late_lines`. Null text is treated as a blank line, and rows without a ``file_id`` are
    ignored.
    """

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        session = batch_df.sparkSession
        parts_df = batch_df.groupBy(BATCH_ID_COLUMN, "uri").agg(
            expr("count(line_no) AS n_units"), expr("max(n_lines) AS n_promised")
        )
        with Dataset(
            session, output_path, metrics_path
        ).appending() as dataset, freeing_checkpoints(session):
            buffer = PendingDeliveryBuffer(session, f"{metrics_path}/waiting", patience)
            parts_df = buffer.take_in(
                parts_df, epoch, dataset.runs(), _count_distinct_lines
            )
            if not (
                ready_df := parts_df.filter(col("status").isin(COMPLETE, INCOMPLETE))
            ).isEmpty():
                _gate(ready_df, epoch, plan, dataset)
            if not (late_df := parts_df.filter(col("status") == LATE)).isEmpty():
                EpochTable(session, _late_lines_path(dataset)).write(
                    _read_part_lines(late_df), epoch
                )

    # Counting lines does not require their text, so the stream reads only the metadata columns.
    source_df = read_arriving_files(spark, input_path, PART_SCHEMA)
    metadata_df = source_df.selectExpr(
        f"file_id AS {BATCH_ID_COLUMN}", f"{FILE} AS uri", "line_no", "n_lines"
    ).dropna(subset=BATCH_ID_COLUMN)
    return start(metadata_df, process_batch, f"{metrics_path}/bookmark", interval)


def late_lines(dataset: Dataset) -> DataFrame:
    """Return the lines that arrived after their delivery was validated, with their arrival ``epoch``."""
    return read_table(
        dataset.spark, _late_lines_path(dataset), f"{_LINE_SCHEMA}, epoch bigint"
    )


def summarize_multipart_destinations(
    dataset: Dataset, amount_column: str, plan: QualityPlan = INCREMENTAL_PLAN
) -> DataFrame:
    """Return the ``destination`` of each published or blocked delivery, with output and quarantine statistics.

    ``output_rows`` and ``total`` (the sum of ``amount_column``) describe the output. ``raw_lines`` and ``raw_bytes``
    describe the quarantine.
    """
    outcomes_df = dataset.runs().filter(f"{IS_PUBLISHED} OR {IS_BLOCKED}")
    output_stats_df = (
        read_published(dataset, plan)
        .groupBy(BATCH_ID_COLUMN)
        .agg(
            expr("count(1) AS output_rows"),
            expr(f"sum({quote(amount_column)}) AS total"),
        )
    )
    quarantine_stats_df = (
        read_quarantined_lines(dataset)
        .groupBy(BATCH_ID_COLUMN)
        .agg(
            expr("count(1) AS raw_lines"),
            expr("sum(octet_length(line_text)) AS raw_bytes"),
        )
    )
    destinations_df = outcomes_df.selectExpr(
        BATCH_ID_COLUMN, f"if({IS_PUBLISHED}, 'published', 'quarantine') AS destination"
    )
    return (
        destinations_df.join(output_stats_df, BATCH_ID_COLUMN, "left")
        .join(quarantine_stats_df, BATCH_ID_COLUMN, "left")
        .fillna(0)
    )


def _gate(ready_df: DataFrame, epoch: int, plan: QualityPlan, dataset: Dataset) -> None:
    """Deduplicate and validate the ready deliveries, then publish or quarantine them.

    Duplicate detection shuffles only line numbers and hashes. Text is shuffled only for deliveries with duplicates.
    """
    lines_df = _read_part_lines(ready_df)
    line_counts_df = lines_df.groupBy("file_id", "line_no").agg(
        expr("count(1) AS n"),
        expr("min(xxhash64(line_text)) != max(xxhash64(line_text)) AS conflicts"),
    )
    block_reason_expr = f"""CASE WHEN bool_or(status = {literal(INCOMPLETE)}) THEN {literal(INCOMPLETE)}
        WHEN bool_or(conflicts) THEN 'conflicting_parts' END"""
    grouped_by_file = union_all(
        [
            ready_df.selectExpr(f"{BATCH_ID_COLUMN} AS file_id", "status"),
            line_counts_df.filter("n > 1"),
        ]
    ).groupBy("file_id")
    files_df = collected(
        grouped_by_file.agg(
            expr(f"{block_reason_expr} AS stopped_by"),
            expr("count(n) > 0 AS has_repeats"),
        )
    )
    if ids_with_duplicates := IdSet(files_df.filter("has_repeats").select("file_id")):
        lines_df = ids_with_duplicates.not_matching(lines_df).union(
            ids_with_duplicates.matching(lines_df).distinct()
        )

    deliveries = build_deliveries_from_lines(
        lines_df, plan.contract, dataset, files_df.drop("has_repeats")
    )
    runs_df = run_incremental(
        deliveries, plan, dataset, "multipart", get_epoch_token(dataset.spark, epoch)
    )
    if log_blocked_deliveries(runs_df):
        quarantine_blocked(
            dataset,
            lines_df.selectExpr(
                "*", f"file_id AS {BATCH_ID_COLUMN}", f"{IS_DATA_LINE} AS is_row"
            ),
            runs_df,
            epoch,
        )


def _count_distinct_lines(parts_df: DataFrame) -> DataFrame:
    line_numbers_df = _read_part_lines(parts_df).selectExpr(
        f"file_id AS {BATCH_ID_COLUMN}", "line_no"
    )
    return line_numbers_df.groupBy(BATCH_ID_COLUMN).agg(
        expr("count(DISTINCT line_no) AS n_units")
    )


def _read_part_lines(parts_df: DataFrame) -> DataFrame:
    """Read the lines of the given parts from their source files."""
    spark = parts_df.sparkSession
    uris, batch_ids = (
        parts_df.filter("n_units > 0")
        .agg(collect_set("uri"), collect_set(BATCH_ID_COLUMN))
        .first()
    )
    if not uris:
        return empty_table(spark, _LINE_SCHEMA)
    lines_df = (
        spark.read.schema(_LINE_SCHEMA)
        .parquet(*as_paths(uris))
        .dropna(subset="line_no")
        .fillna("")
    )
    return IdSet.of(spark, "file_id", batch_ids).matching(lines_df)


def _late_lines_path(dataset: Dataset) -> str:
    return f"{dataset.metrics_path}/late_lines"
