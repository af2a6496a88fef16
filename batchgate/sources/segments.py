"""An append-only log table that uses tiered compaction to avoid accumulating small files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from batchgate.runtime.frames import empty_table

FAN_IN = 8


class Segment(NamedTuple):
    """A Parquet directory and the number of appends it contains."""

    folder: str
    n_appends: int


@dataclass(frozen=True)
class SegmentedLog:
    """A log stored as ``segments`` under ``path``. Callers should record the segments in a manifest.

    Each append writes one new segment. If that would leave ``FAN_IN`` segments of the same size, they are compacted
    into it. A million appends therefore leave fewer than 50 segments and write each row at most seven times. Segments
    are immutable and randomly named, so neither compaction nor a failed commit affects readers.
    """

    spark: SparkSession
    path: str
    schema: str
    segments: tuple[Segment, ...] = ()

    def read(self) -> DataFrame:
        """Return all rows, in no particular order."""
        return self._rows_of(self.segments)

    def append(self, rows: DataFrame) -> SegmentedLog:
        """Write the rows and return a new log that includes them, leaving this one unchanged."""
        retained_segments, n_appends = self.segments, 1
        while (
            sum(segment.n_appends == n_appends for segment in retained_segments)
            == FAN_IN - 1
        ):
            retained_segments, n_appends = (
                retained_segments[: 1 - FAN_IN],
                n_appends * FAN_IN,
            )
        new_segment = Segment(uuid.uuid4().hex, n_appends)
        compacted_df = rows.unionByName(
            self._rows_of(self.segments[len(retained_segments) :])
        )
        compacted_df.coalesce(1).write.parquet(f"{self.path}/{new_segment.folder}")
        return replace(self, segments=(*retained_segments, new_segment))

    def _rows_of(self, segments: Sequence[Segment]) -> DataFrame:
        if not segments:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{segment.folder}" for segment in segments)
        )
