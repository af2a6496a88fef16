"""Quarantine storage for the raw lines of blocked deliveries, so they can be inspected, fixed and resubmitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from batchgate.functions.csv import strip_carriage_return
from batchgate.jobs.dataset import IS_BLOCKED, Dataset
from batchgate.operators.csv_lines import extract_leading_fields
from batchgate.operators.lookup import IdSet
from batchgate.plans.plan import QualityPlan
from batchgate.plans.sales import INCREMENTAL_PLAN
from batchgate.runtime.frames import conform_to_schema
from batchgate.sources.state_store import BATCH_ID_COLUMN
from batchgate.sources.tables import overwrite_partitions, read_table

_SCHEMA = f"uri string, line_no bigint, line_text string, is_row boolean, {BATCH_ID_COLUMN} bigint, epoch bigint"


def quarantine_blocked(
    dataset: Dataset, lines_df: DataFrame, runs_df: DataFrame, epoch: int
) -> None:
    """Quarantine the lines of deliveries blocked in this micro-batch. A replay overwrites its own partitions."""
    blocked_df = (
        IdSet(runs_df.filter(IS_BLOCKED).select(BATCH_ID_COLUMN))
        .matching(lines_df)
        .withColumn("epoch", lit(epoch))
    )
    overwrite_partitions(
        conform_to_schema(blocked_df, _SCHEMA),
        _quarantine_path(dataset),
        BATCH_ID_COLUMN,
        "epoch",
    )


def read_quarantined_lines(dataset: Dataset) -> DataFrame:
    """Read each raw ``line_text`` with its ``line_no``, ``batch_id`` and the ``epoch`` in which it was blocked.

    Headers and blank lines are included, with ``is_row`` set to false. A record with quoted line breaks is stored as
    a single ``line_text``. ``uri`` is the source file for lines delivered in a standalone CSV file.
    """
    return read_table(dataset.spark, _quarantine_path(dataset), _SCHEMA)


def read_quarantine(
    dataset: Dataset, plan: QualityPlan = INCREMENTAL_PLAN
) -> DataFrame:
    """Parse quarantined rows by position into the contract's fields, as strings, with ``batch_id`` and ``epoch``."""
    data_lines_df = read_quarantined_lines(dataset).filter("is_row")
    return extract_leading_fields(
        data_lines_df,
        strip_carriage_return("line_text"),
        plan.contract.names,
        {BATCH_ID_COLUMN: BATCH_ID_COLUMN, "epoch": "epoch"},
    )


def _quarantine_path(dataset: Dataset) -> str:
    return f"{dataset.metrics_path}/quarantine"
