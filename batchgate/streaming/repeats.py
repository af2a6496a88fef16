"""Streaming alerts for keys that are duplicated across batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.sql import over, quote
from batchgate.operators.lookup import Lookup
from batchgate.sources.state_store import BATCH_ID_COLUMN
from batchgate.streaming.micro_batches import EpochTable, cached, start


@dataclass(frozen=True)
class DuplicateKeyAlerts:
    """Writes one alert under ``path`` for each ``key`` value and each later batch in which it reappears.

    Batches must arrive complete and in ascending order, one or more per micro-batch. Keys never
    expire. They are kept in the state store, so the cost of a micro-batch does not depend on how many
    keys were seen before. Hot keys are partially aggregated in each task before the shuffle.
    """

    key: str
    path: str

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start monitoring a stream for duplicate keys. The stream must have a ``batch_id`` column."""
        key = quote(self.key)
        keys_df = stream_df.filter(f"{key} IS NOT NULL").select(key, BATCH_ID_COLUMN)
        totals_df = keys_df.groupBy(key).agg(
            expr("count(1) AS n_total"),
            expr(f"min({BATCH_ID_COLUMN}) AS first_batch_id"),
            expr(f"max({BATCH_ID_COLUMN}) AS last_batch_id"),
        )
        # Each micro-batch contains its input rows plus the updated totals of keys that span multiple batches.
        combined_df = keys_df.unionByName(
            totals_df.filter("first_batch_id < last_batch_id"), allowMissingColumns=True
        )

        def process_batch(batch_df: DataFrame, epoch: int) -> None:
            with cached(batch_df):
                self._table(batch_df.sparkSession).write(self._alerts(batch_df), epoch)

        return start(
            combined_df,
            process_batch,
            f"{self.path}/checkpoint",
            interval,
            "update",
            large_state=True,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all alerts written so far."""
        return self._table(spark).read().drop("epoch")

    def _alerts(self, batch_df: DataFrame) -> DataFrame:
        key = quote(self.key)
        duplicate_keys = Lookup(
            batch_df.filter("n_total IS NOT NULL").select(
                key, "n_total", "first_batch_id"
            ),
            [self.key],
        )
        duplicates_df = duplicate_keys.matching(batch_df.filter("n_total IS NULL"))
        counts_df = duplicate_keys.attach(
            duplicates_df.groupBy(key, BATCH_ID_COLUMN).agg(expr("count(1) AS n_rows"))
        )
        forward_window = over(
            [self.key],
            [BATCH_ID_COLUMN],
            "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING",
        )
        alerts_df = counts_df.selectExpr(
            key,
            BATCH_ID_COLUMN,
            "first_batch_id",
            "n_rows",
            f"n_total - sum(n_rows) {forward_window} AS n_earlier",
        )
        return alerts_df.filter(f"{BATCH_ID_COLUMN} > first_batch_id")

    def _table(self, spark: SparkSession) -> EpochTable:
        return EpochTable(spark, f"{self.path}/alerts")
