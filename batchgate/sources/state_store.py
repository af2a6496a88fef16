"""Parquet storage for per-batch states, which can be overwritten individually, and for the merged state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from batchgate.operators.state import (
    HISTOGRAM,
    MERGE_FUNCTIONS,
    MOMENTS,
    State,
    with_merge_dependencies,
)
from batchgate.operators.statistics import (
    FREQUENCY_STATISTICS,
    SCALAR_STATISTICS,
    StatisticsByOperand,
)
from batchgate.operators.summaries import collapse_field_rows
from batchgate.runtime.concurrency import run_concurrently
from batchgate.runtime.frames import conform_to_schema, empty_table
from batchgate.sources.count_runs import ValueCountStore, RunMetadata
from batchgate.sources.tables import overwrite_partitions, overwrite_table, read_table

BATCH_ID_COLUMN = "batch_id"

_STORED_STATISTICS_SCHEMA = ", ".join(
    f"{n} {t}"
    for n, (t, _) in SCALAR_STATISTICS.items()
    if n in {*MERGE_FUNCTIONS, *MOMENTS, HISTOGRAM}
)
SCALARS_SCHEMA = (
    f"field_name string, {_STORED_STATISTICS_SCHEMA}, {BATCH_ID_COLUMN} bigint"
)
FREQUENCIES_SCHEMA = (
    f"field_name string, field_value string, n_rows bigint, {BATCH_ID_COLUMN} bigint"
)
MERGED_SCHEMA = f"{SCALARS_SCHEMA}, n_distinct bigint, n_once bigint"


@dataclass(frozen=True)
class StatePointer:
    """The manifest entry for a merged state: its version, the statistics captured per field, and its count runs."""

    state_no: int = 0
    captured: Mapping[str, Sequence[str]] = field(default_factory=dict)
    runs: Sequence[Sequence[int]] = ()

    def covers(self, required_stats: StatisticsByOperand) -> bool:
        """Return whether the state contains all the required statistics."""
        return all(
            set(stat_names) <= set(self.captured.get(name, ()))
            for name, stat_names in _get_required_statistics_by_field(
                required_stats
            ).items()
        )


@dataclass(frozen=True)
class StateStore:
    """Stores one dataset's states under ``path``. A missing or empty directory is treated as an empty store."""

    spark: SparkSession
    path: str

    def save(self, state: State) -> None:
        """Save the state of each batch in ``state``, overwriting any existing state for that batch."""
        write_tasks = [lambda: self._write(state.scalars, "scalars", SCALARS_SCHEMA)]
        if state.frequencies is not None:
            write_tasks.append(
                lambda: self._write(
                    state.frequencies, "frequencies", FREQUENCIES_SCHEMA
                )
            )
        run_concurrently(self.spark, *write_tasks)

    def load(self) -> State:
        """Load the states of all batches. Statistics that were not captured are null."""
        return State(
            read_table(self.spark, f"{self.path}/scalars", SCALARS_SCHEMA),
            read_table(self.spark, f"{self.path}/frequencies", FREQUENCIES_SCHEMA),
        )

    def save_merged(
        self,
        stats_df: DataFrame,
        count_store: ValueCountStore,
        required_stats: StatisticsByOperand,
        previous: StatePointer,
    ) -> StatePointer:
        """Save the next merged state and return the pointer to commit. The ``previous`` state stays readable.

        ``stats_df`` may have several rows per field, each with different statistics.
        """
        pointer = StatePointer(
            previous.state_no + 1,
            _get_required_statistics_by_field(required_stats),
            count_store.runs,
        )
        field_stats_df = collapse_field_rows(stats_df.drop(BATCH_ID_COLUMN).coalesce(1))
        overwrite_table(
            conform_to_schema(field_stats_df, MERGED_SCHEMA), self._merged_path(pointer)
        )
        return pointer

    def load_merged(self, pointer: StatePointer) -> DataFrame:
        """Load one row of statistics per field, with a null batch ID. Fields with value counts include their totals."""
        if not pointer.state_no:
            return empty_table(self.spark, MERGED_SCHEMA)
        return self.spark.read.schema(MERGED_SCHEMA).parquet(self._merged_path(pointer))

    def merged_counts(self, pointer: StatePointer) -> ValueCountStore:
        """Return the value count store for the merged state."""
        return ValueCountStore(
            self.spark,
            f"{self.path}/merged-counts",
            tuple(RunMetadata(*run) for run in pointer.runs),
        )

    def _merged_path(self, pointer: StatePointer) -> str:
        return f"{self.path}/merged-{pointer.state_no % 2}"

    def _write(self, df: DataFrame, table_name: str, schema: str) -> None:
        overwrite_partitions(
            conform_to_schema(df, schema), f"{self.path}/{table_name}", BATCH_ID_COLUMN
        )


def _get_required_statistics_by_field(
    required_stats: StatisticsByOperand,
) -> dict[str, list[str]]:
    return {
        operand.name: sorted(
            {
                "value_counts" if name in FREQUENCY_STATISTICS else name
                for name in stat_names
            }
        )
        for operand, stat_names in with_merge_dependencies(required_stats).items()
    }
