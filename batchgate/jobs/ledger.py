"""Maintenance jobs for stored sales: upserting corrections, backfilling legacy years, and repairing rows and states."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_trunc, expr

from batchgate.functions.sql import quote_identifiers
from batchgate.operators.checks import suite_status
from batchgate.operators.cleaning import apply_cleaners
from batchgate.operators.contract import RowContract
from batchgate.operators.lookup import IdSet
from batchgate.operators.state import compute_state, merge_saved_scalars
from batchgate.operators.statistics import StatisticsByOperand
from batchgate.operators.upsert import upsert
from batchgate.plans import sales
from batchgate.runtime.frames import union_all
from batchgate.runtime.workspace import (
    freeing_checkpoints,
    materialize,
    scratch_folder,
    stage,
)
from batchgate.sources.state_store import BATCH_ID_COLUMN, StateStore
from batchgate.sources.tables import overwrite_table, write_report
from batchgate.sources.versioned_table import VersionedTable


def upsert_sales(raw_df: DataFrame, table_path: str) -> DataFrame:
    """Upsert a raw feed's valid rows into a sales table by invoice number, and return the table.

    The existing rows stay readable until the merge completes. Upserting the same feed again changes no field.
    """
    spark = raw_df.sparkSession
    valid_df = apply_cleaners(
        sales.INCREMENTAL_CONTRACT.valid_rows(
            raw_df.select(BATCH_ID_COLUMN, *sales.FIELDS)
        ),
        sales.CLEANERS,
    )
    with freeing_checkpoints(spark), scratch_folder(spark, "changes") as scratch_path:
        changes_df = stage(valid_df, scratch_path)
        schema = valid_df.select(*sales.FIELDS).schema
        return VersionedTable(spark, table_path).update(
            lambda target_df: upsert(
                target_df, changes_df, "invoice_no", BATCH_ID_COLUMN
            ),
            schema,
        )


def compact_states(
    spark: SparkSession,
    table_path: str,
    group_cols: Sequence[str],
    period: str = "MONTH",
) -> DataFrame:
    """Compact stored scalar states to one per group, field and period, and return the table.

    Each compacted state is timestamped at the start of its period. The compacted states merge to the
    same metrics as the originals, including ``n_batches``, so compaction is idempotent.
    """

    def compact(states_df: DataFrame) -> DataFrame:
        period_start = date_trunc(period, "batch_time").cast(
            states_df.schema["batch_time"].dataType
        )
        merged_df = merge_saved_scalars(
            states_df.withColumn("_start", period_start), [*group_cols, "_start"]
        )
        return merged_df.withColumnRenamed("_start", "batch_time")

    return VersionedTable(spark, table_path).update(compact)


def backfill_legacy(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Normalize a raw feed to ISO dates and litres for all years, write it, and return the stored table.

    ``volume_sold`` becomes numeric, or null if it fails to parse or overflows. No rows are
    dropped, and ``converted`` flags the rows from legacy-format years.
    """
    converted_df = apply_cleaners(
        sales.SALES_CONTRACT.parse(raw_df, ["volume_sold"]), sales.LEGACY_CONVERSIONS
    )
    return overwrite_table(
        converted_df.selectExpr("*", f"{sales.IS_LEGACY} AS converted"), output_path
    )


def repair_rejects(
    raw_df: DataFrame,
    contract: RowContract,
    repairs: Mapping[str, str],
    output_path: str,
) -> DataFrame:
    """Apply safe repairs to a raw feed's invalid rows, and write them with any remaining validation errors.

    Returns the number of repaired rows for each delivery that has invalid rows. A ``recoverable``
    delivery would pass row validation if it were resent with the repairs applied.
    """
    invalid_df = contract.invalid_rows(raw_df).withColumnRenamed(
        "reasons", "original_reasons"
    )
    revalidated_df = overwrite_table(
        contract.judge(apply_cleaners(invalid_df, repairs)), output_path
    )
    return revalidated_df.groupBy(BATCH_ID_COLUMN).agg(
        expr("count(1) AS n_invalid"),
        expr("count_if(reasons IS NULL) AS n_repaired"),
        expr("every(reasons IS NULL) AS recoverable"),
    )


def publish_passing_batches(
    batches: DataFrame, results: DataFrame, output_path: str, report_path: str
) -> DataFrame:
    """Write the typed batches that have no blocking check failures, in full and unchanged.

    The check report is written first. Returns each batch's status and published row count.
    """
    report_df = write_report(results, report_path)
    status_df = materialize(
        suite_status(
            union_all([report_df, batches.select(BATCH_ID_COLUMN)]), [BATCH_ID_COLUMN]
        )
    )
    passing_ids = IdSet(
        status_df.filter("suite_status != 'Error'").select(BATCH_ID_COLUMN)
    )
    published_df = overwrite_table(passing_ids.matching(batches), output_path)
    row_counts = published_df.groupBy(BATCH_ID_COLUMN).agg(
        expr("count(1) AS published_rows")
    )
    return status_df.join(row_counts, BATCH_ID_COLUMN, "left").fillna(
        0, ["published_rows"]
    )


def repair_duplicate_rows(
    batches: DataFrame,
    fields: Sequence[str],
    required_stats: StatisticsByOperand,
    store: StateStore,
) -> int:
    """Recompute the state of each batch that contains duplicates from its deduplicated rows.

    Only the states of those batches are replaced. Returns the number of repaired batches.
    """
    # Duplicate rows share a hash, so only batches with a repeated hash need an exact comparison.
    hash_counts = batches.groupBy(
        BATCH_ID_COLUMN, expr(f"xxhash64({', '.join(quote_identifiers(fields))})")
    ).count()
    candidate_ids = IdSet(
        hash_counts.filter("`count` > 1").select(BATCH_ID_COLUMN).distinct()
    )
    with scratch_folder(batches.sparkSession, "repair") as scratch_path:
        deduplicated_df = stage(
            candidate_ids.matching(batches)
            .groupBy(BATCH_ID_COLUMN, *quote_identifiers(fields))
            .count(),
            scratch_path,
        )
        affected_ids = (
            deduplicated_df.filter("`count` > 1").select(BATCH_ID_COLUMN).distinct()
        )
        store.save(
            compute_state(
                IdSet(affected_ids).matching(deduplicated_df),
                required_stats,
                [BATCH_ID_COLUMN],
            )
        )
        return affected_ids.count()
