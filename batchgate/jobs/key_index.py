"""A scalable index for checking deliveries against all previously received keys.

The index is seeded once from an existing table. Each later run reads only the Bloom filters and the few buckets
that may contain its keys, and writes only its own keys. The totals in the manifest are updated incrementally,
so they stay exact without recounting the other keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from batchgate.operators.cumulative import running_frequencies
from batchgate.operators.frequencies import count_values, compute_frequency_statistics
from batchgate.operators.lookup import IdSet
from batchgate.runtime.frames import (
    collected,
    conform_to_schema,
    empty_table,
    create_local_df,
    union_all,
)
from batchgate.runtime.lease import Lease
from batchgate.runtime.workspace import (
    freeing_checkpoints,
    scratch_folder,
    stage_and_count,
)
from batchgate.sources.commits import CommitLog
from batchgate.sources.count_runs import ValueCountStore, RunMetadata
from batchgate.sources.state_store import BATCH_ID_COLUMN
from batchgate.sources.tables import overwrite_table

_TOTALS = ("n_present", "n_distinct", "n_once")
_TOTALS_SCHEMA = ", ".join(f"{name} bigint" for name in _TOTALS)
FINDINGS_SCHEMA = f"{BATCH_ID_COLUMN} bigint, batch_present bigint, n_seen_before bigint, {_TOTALS_SCHEMA}"


@dataclass(frozen=True)
class KeyIndex:
    """Occurrence counts for each value of the ``key`` column, stored under ``path``.

    Keys are compared as exact strings. Nulls are ignored, and duplicate rows each count. A run takes effect only
    when its manifest is committed, so an interrupted run can be retried. Concurrent writers are rejected.
    """

    spark: SparkSession
    path: str
    key: str

    def seed(self, df: DataFrame) -> bool:
        """Initialize the index from an existing table. Return False and change nothing if already initialized."""
        with (
            self._commits.lease() as lease,
            scratch_folder(self.spark, "keys") as scratch_path,
        ):
            if self._commits.last_number():
                return False
            counts, n_counts = stage_and_count(
                count_values(df, [self.key]), scratch_path, "TRUE"
            )
            totals = compute_frequency_statistics(counts).select(*_TOTALS).first()
            count_store, zero_totals = self._state()
            self._commit(
                count_store.add(counts, n_counts),
                totals or zero_totals,
                empty_table(self.spark, FINDINGS_SCHEMA),
                lease,
            )
            return True

    def screen(self, deliveries: DataFrame) -> DataFrame:
        """Index each new ``batch_id`` in ascending order and return the :meth:`findings` for those batches."""
        with (
            self._commits.lease() as lease,
            scratch_folder(self.spark, "keys") as scratch_path,
            freeing_checkpoints(self.spark),
        ):
            new_df = IdSet(self.findings().select(BATCH_ID_COLUMN)).not_matching(
                deliveries.dropna(subset=BATCH_ID_COLUMN)
            )
            counts, n_counts = stage_and_count(
                count_values(new_df, [self.key], [BATCH_ID_COLUMN]),
                scratch_path,
                "TRUE",
            )
            if not n_counts:
                return empty_table(self.spark, FINDINGS_SCHEMA)
            count_store, totals = self._state()
            previous_totals = create_local_df(
                self.spark,
                f"field_name string, {_TOTALS_SCHEMA}",
                [(self.key, *totals)],
            )
            running_stats = running_frequencies(
                union_all([counts, count_store.rows_for(counts)]),
                BATCH_ID_COLUMN,
                totals=previous_totals,
            )
            findings = collected(conform_to_schema(running_stats, FINDINGS_SCHEMA))
            _, *totals = max(findings.select(BATCH_ID_COLUMN, *_TOTALS).collect())
            self._commit(count_store.add(counts, n_counts), totals, findings, lease)
            return findings

    def findings(self) -> DataFrame:
        """Return one row per screened delivery. Input rows with a null ``batch_id`` are ignored.

        Columns:
            batch_present: Number of rows in the delivery with a non-null key.
            n_seen_before: Number of distinct keys in the delivery that were already indexed.
            n_present, n_distinct, n_once: Number of indexed rows, distinct keys and keys seen exactly once,
                after adding the delivery.
        """
        paths = [
            self._findings_folder(commit_no)
            for commit_no in range(1, self._commits.last_number() + 1)
        ]
        if not paths:
            return empty_table(self.spark, FINDINGS_SCHEMA)
        return self.spark.read.schema(FINDINGS_SCHEMA).parquet(*paths)

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/commits")

    def _state(self) -> tuple[ValueCountStore, list[int]]:
        """Return the value count store and its totals as of the latest commit."""
        commit_no = self._commits.last_number()
        manifest = (
            self._commits.read(commit_no)
            if commit_no
            else {"key": self.key, "runs": [], "totals": [0, 0, 0]}
        )
        if manifest["key"] != self.key:
            raise ValueError(
                f"{self.path} is an index of {manifest['key']}, not of {self.key}"
            )
        runs = tuple(RunMetadata(*run) for run in manifest["runs"])
        return (
            ValueCountStore(self.spark, f"{self.path}/counts", runs),
            manifest["totals"],
        )

    def _commit(
        self,
        count_store: ValueCountStore,
        totals: list[int],
        findings: DataFrame,
        lease: Lease,
    ) -> None:
        commit_no = self._commits.last_number() + 1
        lease.confirm()
        overwrite_table(findings.coalesce(1), self._findings_folder(commit_no))
        self._commits.add(
            commit_no,
            {"key": self.key, "runs": count_store.runs, "totals": list(totals)},
            lease,
        )

    def _findings_folder(self, commit_no: int) -> str:
        return f"{self.path}/findings/{commit_no:010d}"
