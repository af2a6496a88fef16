"""Idempotent assignment of batch IDs to delivered files."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from batchgate.functions.sql import literal
from batchgate.runtime.frames import create_local_df, union_all
from batchgate.sources.tables import append_table, read_table

_SCHEMA = "source string, batch_id bigint"


@dataclass(frozen=True)
class DeliveryRegistry:
    """A mapping from source to batch ID, stored as a table under ``path``.

    ``used_elsewhere`` holds the ``batch_id`` of deliveries that supplied their own IDs.
    """

    spark: SparkSession
    path: str
    used_elsewhere: DataFrame

    def number(self, requested_ids: Mapping[str, int | None]) -> dict[str, int]:
        """Return the ``batch_id`` of each source, given its requested ID or ``None``.

        New sources without a requested ID are assigned IDs above the highest ever used, in name order.
        Assignments are persisted before use, so a retry after a failure gets the same IDs.
        """
        existing_ids, max_id = self._look_up(requested_ids)
        new_ids = {
            source: requested_id
            for source, requested_id in sorted(requested_ids.items())
            if source not in existing_ids
        }
        if None in new_ids.values():
            id_sequence = itertools.count(
                max(batch_id or 0 for batch_id in (max_id, *new_ids.values())) + 1
            )
            new_ids = {
                source: next(id_sequence) if requested_id is None else requested_id
                for source, requested_id in new_ids.items()
            }
        if new_ids:
            append_table(self._table(new_ids).coalesce(1), self.path)
        return existing_ids | new_ids

    def begun_by_others(self, batch_ids: Mapping[str, int]) -> set[int]:
        """Return the given batch IDs that are also registered to other sources."""
        assignments_df = self._table(batch_ids)
        other_sources_df = (
            self._known()
            .join(assignments_df, "batch_id", "left_semi")
            .join(assignments_df, "source", "left_anti")
        )
        return {
            row.batch_id
            for row in other_sources_df.select("batch_id").distinct().collect()
        }

    def _look_up(self, sources: Iterable[str]) -> tuple[dict[str, int], int | None]:
        """Fetch the existing IDs of these sources and the highest ID ever used, in a single Spark job."""
        registry_df = self._known()
        matched_df = registry_df.filter(
            f"source IN ({', '.join(map(literal, [None, *sources]))})"
        )
        used_ids_df = registry_df.select("batch_id").union(
            self.used_elsewhere.select("batch_id")
        )
        batch_ids = dict(
            union_all(
                [matched_df, used_ids_df.orderBy("batch_id", ascending=False).limit(1)]
            ).collect()
        )
        max_id = batch_ids.pop(None, None)
        return batch_ids, max_id

    def _known(self) -> DataFrame:
        return read_table(self.spark, self.path, _SCHEMA)

    def _table(self, batch_ids: Mapping[str, int | None]) -> DataFrame:
        return create_local_df(self.spark, _SCHEMA, batch_ids.items())
