"""Helpers for starting streaming queries and writing their output with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.sql import literal
from batchgate.operators.series import get_latest_by_key
from batchgate.runtime.workspace import exists, list_directory

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None = None,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The query triggers every ``interval``. Without one, it processes the available input and stops.
    ``large_state`` stores state in RocksDB instead of on the heap, unless the session already
    configures a state store provider.
    """
    conf = stream.sparkSession.conf
    missing_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if conf.get(key, None) is None
    }
    defaults = (
        missing_conf
        if large_state and _STATE_STORE_PROVIDER_KEY in missing_conf
        else {}
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    for key, value in defaults.items():
        conf.set(key, value)
    try:
        return writer.option("checkpointLocation", checkpoint_path).start()
    finally:
        for key in defaults:
            conf.unset(key)


def get_epoch_token(spark: SparkSession, epoch: int) -> str:
    """Return an idempotency token for the micro-batch, stable across restarts and unique across checkpoints.

    Must be called inside the ``foreachBatch`` callback.
    """
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{epoch}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across actions. Lineage is preserved, so lost blocks can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class EpochTable:
    """A Parquet table with one ``epoch=N`` partition per micro-batch.

    Writes are idempotent. After a failure, Spark replays the micro-batch with the same epoch and
    rows, which overwrites its own partition, so no rows are lost or duplicated.
    """

    spark: SparkSession
    path: str

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Write a micro-batch to its epoch partition."""
        rows.write.parquet(self._folder(epoch), mode="overwrite")

    def read(self) -> DataFrame:
        """Read all micro-batches, including the ``epoch`` partition column."""
        return self.spark.read.parquet(self.path)

    def _folder(self, epoch: int) -> str:
        return f"{self.path}/epoch={epoch}"


@dataclass(frozen=True)
class UpsertLog:
    """A merge-on-read table of the latest row per key, stored as a base table plus recent updates.

    Each micro-batch writes only its changed rows. After ``max_updates`` micro-batches, the base and updates
    are compacted into a new base, alternating between two directories (sides). Read cost and storage therefore
    do not grow with the age of the stream, and a replayed micro-batch sees the same state as its first attempt.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_updates: int = 16

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Upsert the rows changed by a micro-batch, compacting first if needed."""
        side, epochs = self._newest_side(epoch)
        if len(epochs) >= self.max_updates:
            side = 1 - side
            get_latest_by_key(self.versions(epoch), self.keys, "epoch").write.parquet(
                self._base(side), mode="overwrite"
            )
        updates_df = rows.selectExpr("*", f"{literal(epoch)} AS epoch")
        updates_df.write.parquet(
            f"{self._base(side)}/_updates/{epoch}", mode="overwrite"
        )

    def versions(self, before: float = math.inf) -> DataFrame | None:
        """Return the stored rows with their ``epoch``, including superseded ones, or ``None`` before the first write."""
        side, epochs = self._newest_side(before)
        paths = [f"{self._base(side)}/_updates/{epoch}" for epoch in epochs]
        paths += (
            [self._base(side)]
            if epochs and exists(self.spark, f"{self._base(side)}/_SUCCESS")
            else []
        )
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        if (versions := self.versions()) is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet")
        return get_latest_by_key(versions, self.keys, "epoch").drop("epoch")

    def _newest_side(self, before: float) -> tuple[int, list[int]]:
        """Return the side with the latest committed update prior to epoch ``before``, and its update epochs."""
        sides = []
        for side in (0, 1):
            updates_path = f"{self._base(side)}/_updates"
            epochs = (
                epoch
                for epoch in map(int, list_directory(self.spark, updates_path))
                if epoch < before
            )
            sides.append(
                (
                    side,
                    [
                        epoch
                        for epoch in epochs
                        if exists(self.spark, f"{updates_path}/{epoch}/_SUCCESS")
                    ],
                )
            )
        return max(sides, key=lambda candidate: max(candidate[1], default=-1))

    def _base(self, side: int) -> str:
        return f"{self.path}/side-{side}"
