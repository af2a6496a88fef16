"""Row-level stream validation, so invalid rows never block valid ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.sql import quote_identifiers
from batchgate.operators.cleaning import apply_cleaners
from batchgate.plans.plan import QualityPlan
from batchgate.streaming.micro_batches import EpochTable, cached, start


@dataclass(frozen=True)
class RowRouter:
    """Routes valid rows, typed and cleaned, to ``output`` and invalid rows to ``quarantine``, both under ``path``."""

    plan: QualityPlan
    path: str

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start routing a stream of raw string rows. Quarantined rows keep their raw values and gain ``reasons``."""
        contract = self.plan.contract

        def process_batch(batch_df: DataFrame, epoch: int) -> None:
            with cached(contract.judge(batch_df)) as validated_df:
                valid_df = apply_cleaners(
                    contract.passed(validated_df), self.plan.cleaners
                )
                self.output(batch_df.sparkSession).write(valid_df, epoch)
                self.quarantine(batch_df.sparkSession).write(
                    contract.rejected(validated_df), epoch
                )

        return start(raw_df, process_batch, f"{self.path}/checkpoint", interval)

    def output(self, spark: SparkSession) -> EpochTable:
        return EpochTable(spark, f"{self.path}/output")

    def quarantine(self, spark: SparkSession) -> EpochTable:
        return EpochTable(spark, f"{self.path}/quarantine")

    def trace(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Return the given columns of every routed row, with its ``destination`` and error count (``n_faults``)."""
        quoted_columns = quote_identifiers(columns)
        valid_df = (
            self.output(spark)
            .read()
            .selectExpr("'output' AS destination", *quoted_columns, "0 AS n_faults")
        )
        invalid_df = self.quarantine(spark).read()
        return valid_df.unionByName(
            invalid_df.selectExpr(
                "'quarantine' AS destination",
                *quoted_columns,
                "size(reasons) AS n_faults",
            )
        )
