"""Cumulative per-group metrics and checks, updated incrementally from a stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.sql import quote_identifiers
from batchgate.operators.checks import Check, VerificationSuite, get_required_metrics
from batchgate.operators.frequencies import find_duplicate_value_keys
from batchgate.operators.metrics import (
    Metric,
    to_metric_columns,
    size,
    get_required_statistics,
)
from batchgate.operators.statistics import Operand, split_scalar_and_frequency
from batchgate.operators.summaries import combine_statistics, build_scalar_aggregate
from batchgate.streaming.micro_batches import UpsertLog, start


@dataclass(frozen=True)
class StreamingMetrics:
    """Computes named metrics and checks grouped by the ``by`` columns, and stores the results under ``path``.

    One state store holds each group's running statistics. If a metric requires it, a second holds a
    count per value. A micro-batch updates only the groups and values it contains, and upserts their
    new totals into a log that is compacted as it grows. Only duplicated values are logged: together
    with the non-null row count, they determine uniqueness and the distinct count.
    """

    by: Sequence[str]
    metrics: Mapping[str, Metric]
    path: str
    checks: Sequence[Check] = ()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of typed rows."""
        scalar_stats, frequency_operands = self._wanted()
        operands_df, agg_expr = build_scalar_aggregate(stream_df, scalar_stats)
        totals_df = operands_df.groupBy(*quote_identifiers(self.by)).agg(
            expr(f"inline({agg_expr})")
        )
        if frequency_operands:
            totals_df = totals_df.unionByName(
                find_duplicate_value_keys(stream_df, frequency_operands, self.by),
                allowMissingColumns=True,
            )

        def process_batch(updates_df: DataFrame, epoch_id: int) -> None:
            self._log(updates_df.sparkSession).write(updates_df, epoch_id)

        return start(
            totals_df,
            process_batch,
            f"{self.path}/checkpoint",
            interval,
            "update",
            large_state=bool(frequency_operands),
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the current statistics for every group."""
        log_df, (_, frequency_operands) = self._log(spark).read(), self._wanted()
        if not frequency_operands:
            return log_df

        totals_df = log_df.filter("value_key IS NULL").drop("value_key")
        duplicates_df = (
            log_df.filter("value_key IS NOT NULL")
            .groupBy(*quote_identifiers(self.by), "field_name")
            .agg(
                expr("sum(n_rows) AS _repeated_rows"),
                expr("count(1) AS _repeated_values"),
            )
        )
        n_once_expr = "n_present - coalesce(_repeated_rows, 0)"
        return combine_statistics([totals_df, duplicates_df], self.by).selectExpr(
            "*",
            f"{n_once_expr} AS n_once",
            f"{n_once_expr} + coalesce(_repeated_values, 0) AS n_distinct",
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """Return one row per group with its metrics and, if checks are configured, their ``suite_status``."""
        stats_df = self.statistics(spark)
        if not self.checks:
            return to_metric_columns(stats_df, self.metrics, self.by)
        verification = VerificationSuite(
            stats_df, self.checks, by=self.by
        ).materialized()
        metrics_df = to_metric_columns(verification.statistics, self.metrics, self.by)
        status_df = verification.status()
        combined_df = metrics_df.unionByName(status_df, allowMissingColumns=True)
        agg_exprs = (
            expr(f"max({c}) AS {c}")
            for c in quote_identifiers(
                c for c in combined_df.columns if c not in self.by
            )
        )
        return combined_df.groupBy(*quote_identifiers(self.by)).agg(*agg_exprs)

    def _wanted(self) -> tuple[dict[Operand, set[str]], list[Operand]]:
        scalar_stats, frequency_operands = split_scalar_and_frequency(
            get_required_statistics(
                [size(), *self.metrics.values(), *get_required_metrics(self.checks)]
            )
        )
        for operand in frequency_operands:
            scalar_stats[operand] |= {"n_rows", "n_present"}
        return scalar_stats, frequency_operands

    def _log(self, spark: SparkSession) -> UpsertLog:
        value_key_columns = ["value_key"] if self._wanted()[1] else []
        return UpsertLog(
            spark, f"{self.path}/totals", [*self.by, "field_name", *value_key_columns]
        )
