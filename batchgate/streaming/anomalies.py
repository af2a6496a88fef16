"""Streaming anomaly detection for metric series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.parsing import finite_or_null
from batchgate.functions.sql import quote, quote_identifiers
from batchgate.operators.anomalies import DOUBLING_OR_HALVING, RateOfChange
from batchgate.operators.lookup import Lookup
from batchgate.operators.series import Series
from batchgate.runtime.frames import union_all
from batchgate.runtime.workspace import freeing_checkpoints
from batchgate.streaming.micro_batches import UpsertLog, start


@dataclass(frozen=True)
class StreamingAnomalyDetector:
    """Compares the latest point of each series with the previous one and stores the result under ``path``.

    Records may arrive out of order and may correct earlier ones. Only the last two points of a series can
    affect future results, so no other state is kept. A micro-batch shuffles and writes only the series
    it has records for, and pre-aggregates hot keys before the shuffle.
    """

    series: Series
    path: str
    bounds: RateOfChange = DOUBLING_OR_HALVING

    def start(
        self, records_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of metric records."""
        columns = quote_identifiers(
            [*self.series.point_key, "metric_value", "saved_at"]
        )

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            log = self._log(batch_df.sparkSession)
            with freeing_checkpoints(batch_df.sparkSession):
                if (state_df := log.versions(before=epoch_id)) is not None:
                    updated_series = Lookup(
                        batch_df.select(
                            *quote_identifiers(self.series.keys)
                        ).distinct(),
                        self.series.keys,
                    )
                    state_df = updated_series.matching(state_df)
                log.write(
                    self._last_two(union_all([batch_df, state_df]).select(*columns)),
                    epoch_id,
                )

        return start(
            records_df.select(*columns),
            process_batch,
            f"{self.path}/checkpoint",
            interval,
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """Return the latest point of each series with its ``previous_value`` and ``verdict``."""
        latest_df = (
            self._log(spark).read().filter("_recency = 1").drop("_recency", "saved_at")
        )
        return latest_df.withColumn(
            "metric_value", expr(finite_or_null("metric_value"))
        )

    def _last_two(self, records_df: DataFrame) -> DataFrame:
        partition_keys = ", ".join(quote_identifiers(self.series.keys))
        window_clause = f"OVER (PARTITION BY {partition_keys} ORDER BY {quote(self.series.time)} DESC)"
        ranked_df = self.series.latest_saves(records_df).selectExpr(
            "*", f"row_number() {window_clause} AS _recency"
        )
        last_two_df = ranked_df.filter("_recency <= 2").selectExpr(
            "*",
            f"lead({finite_or_null('metric_value')}) {window_clause} AS previous_value",
        )
        return last_two_df.selectExpr(
            "*",
            f"{self.bounds.verdict(finite_or_null('metric_value'), 'previous_value')} AS verdict",
        )

    def _log(self, spark: SparkSession) -> UpsertLog:
        return UpsertLog(spark, f"{self.path}/status", [*self.series.keys, "_recency"])
