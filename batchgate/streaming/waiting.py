"""Buffering of deliveries until all their parts have arrived."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit

from batchgate.functions.sql import literal
from batchgate.runtime.frames import conform_to_schema, empty_table, union_all
from batchgate.runtime.workspace import exists, materialize
from batchgate.sources.state_store import BATCH_ID_COLUMN

WAITING = "waiting"
COMPLETE = "complete"
INCOMPLETE = "incomplete"
LATE = "late"
DELIVERY_PART_SCHEMA = (
    f"{BATCH_ID_COLUMN} bigint, uri string, n_units bigint, n_promised bigint"
)
_SCHEMA = f"{DELIVERY_PART_SCHEMA}, arrived_at timestamp, status string"


@dataclass(frozen=True)
class PendingDeliveryBuffer:
    """Tracks the files that belong to pending deliveries, with state stored under ``path``.

    Each *part* record describes one file's contribution to one delivery: ``n_units`` is the number of parts or lines
    it contains, and ``n_promised`` is the expected total, taken from a marker. Only this metadata is stored; the data
    stays in the source files until the delivery is ready. Ready deliveries are evicted, so state size depends on the
    pending deliveries and not on the age of the stream.

    A delivery that receives no data within the ``patience`` timeout is marked incomplete in the next micro-batch.
    """

    spark: SparkSession
    path: str
    patience: timedelta | None = None

    def take_in(
        self,
        new_parts_df: DataFrame,
        epoch: int,
        processed_df: DataFrame,
        recount_units: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add a micro-batch's parts and return them and the pending parts, each with its delivery's ``status``.

        The status is ``late`` if the ``batch_id`` is in ``processed_df``, and otherwise ``complete``, ``incomplete``
        or ``waiting``. If units can be duplicated, pass ``recount_units``: it receives the parts of deliveries that
        appear complete and returns their deduplicated ``n_units``. The result is persisted before it is returned, so
        a replayed micro-batch gets the same result.
        """
        if not all(
            exists(self.spark, f"{self._folder(epoch)}/{name}")
            for name in ("_SUCCESS", f"epoch={epoch}")
        ):
            timestamped_df = new_parts_df.withColumn("arrived_at", current_timestamp())
            pending_df = (
                self._stored(epoch - 1).filter(col("status") == WAITING).drop("status")
            )
            parts_df = materialize(pending_df.unionByName(timestamped_df))
            with_status_df = conform_to_schema(
                parts_df.join(
                    self._statuses(parts_df, processed_df, recount_units),
                    BATCH_ID_COLUMN,
                ),
                _SCHEMA,
            )
            writer = with_status_df.withColumn("epoch", lit(epoch)).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("epoch").parquet(self._folder(epoch), mode="overwrite")
        return self._stored(epoch)

    def _statuses(
        self,
        parts_df: DataFrame,
        processed_df: DataFrame,
        recount_units: Callable[[DataFrame], DataFrame] | None,
    ) -> DataFrame:
        totals_df = (
            union_all(
                [
                    parts_df,
                    processed_df.selectExpr(BATCH_ID_COLUMN, "TRUE AS is_judged"),
                ]
            )
            .groupBy(BATCH_ID_COLUMN)
            .agg(
                expr("sum(n_units) AS n_units"),
                expr("max(n_promised) AS n_promised"),
                expr("max(arrived_at) AS arrived_at"),
                expr("count(is_judged) > 0 AS is_judged"),
            )
        )
        is_complete = "n_units >= n_promised"
        if recount_units is not None:
            candidates_df = materialize(
                parts_df.join(
                    totals_df.filter(f"{is_complete} AND NOT is_judged"),
                    BATCH_ID_COLUMN,
                    "left_semi",
                )
            )
            totals_df = (
                totals_df.drop("n_units")
                .join(recount_units(candidates_df), BATCH_ID_COLUMN, "left")
                .fillna(0, ["n_units"])
            )
        timeout_seconds = (
            None if self.patience is None else self.patience.total_seconds()
        )
        status_expr = f"""CASE WHEN is_judged THEN {literal(LATE)} WHEN {is_complete} THEN {literal(COMPLETE)}
            WHEN double(current_timestamp()) - double(arrived_at) > {literal(timeout_seconds)} THEN {literal(INCOMPLETE)}
            ELSE {literal(WAITING)} END"""
        return totals_df.selectExpr(BATCH_ID_COLUMN, f"{status_expr} AS status")

    def _stored(self, epoch: int) -> DataFrame:
        if epoch < 0:
            return empty_table(self.spark, _SCHEMA)
        return (
            self.spark.read.schema(_SCHEMA).parquet(self._folder(epoch)).drop("epoch")
        )

    def _folder(self, epoch: int) -> str:
        """Return the epoch's state directory. Two directories alternate so a replay can still read the prior state."""
        return f"{self.path}/side-{epoch % 2}"
