"""Replay a size gate in which only admitted batches update the baseline.

Each decision depends on the previous one, which window functions cannot express. To avoid processing
a long series in a single task, the points are range-partitioned, sorted and replayed in two passes:

1. Each partition is summarized as a mapping from *any* incoming baseline to its outgoing baseline.
2. Chaining these summaries gives each partition its actual incoming baseline, from which it is replayed.

Summaries stay small regardless of partition size. Two baselines converge once they admit the same point,
so the remaining ones differ by more than the gate's ratio, and the range of a double allows few such values.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchgate.functions.sql import quote, quote_identifiers
from batchgate.runtime.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BaselineTransition(NamedTuple):
    """Maps a partition's incoming baselines from ``low`` to ``high`` to the outgoing baseline ``exit``."""

    low: float
    high: float
    exit: float


def is_admitted(baseline: float | None, size: float, ratio: float) -> bool:
    """Return whether ``size`` is positive and within a factor of ``ratio`` of the baseline, if there is one."""
    return size > 0 and (baseline is None or size / ratio <= baseline <= size * ratio)


def advance_transitions(
    transitions: list[BaselineTransition], size: float, ratio: float
) -> list[BaselineTransition]:
    """Return the transitions after one more point. Baselines not covered by any have admitted no points yet."""
    if size <= 0:
        return transitions
    low = size / ratio
    high = size * ratio
    unchanged = []
    for transition in transitions:
        if is_admitted(transition.exit, size, ratio):
            low = min(low, transition.low)
            high = max(high, transition.high)
        else:
            unchanged.append(transition)
    # The gate preserves baseline order, so each interval that rejects this point lies entirely on one side.
    for transition in unchanged:
        if transition.exit < size:
            low = max(low, math.nextafter(transition.high, math.inf))
        else:
            high = min(high, math.nextafter(transition.low, -math.inf))
    return (
        [*unchanged, BaselineTransition(low, high, size)] if low <= high else unchanged
    )


def replay_gate(
    points: DataFrame, key: str, time_col: str, value_col: str, ratio: float = 2.0
) -> DataFrame:
    """Add ``baseline`` and ``admitted`` to points, which must be finite and unique by ``key`` and ``time_col``."""
    sort_cols = [quote(key), quote(time_col)]
    partitioned_df = points.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    # Range boundaries are sampled, so materialize to ensure both passes read the same partitions.
    partitioned_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _range")
    )
    columns = ["_range", key, value_col]

    key_type = points.schema[key].dataType.simpleString()
    summary_schema = StructType.fromDDL(
        f"number int, first {key_type}, last {key_type}, outcomes array<array<double>>, fresh_exit double"
    )
    summarize = partial(
        _summarize_partition,
        columns=columns,
        ratio=ratio,
        schema=to_arrow_schema(summary_schema),
    )
    incoming_baselines = _propagate_baselines(
        partitioned_df.select(*quote_identifiers(columns))
        .mapInArrow(summarize, summary_schema)
        .collect()
    )

    output_schema = StructType(
        [
            *partitioned_df.schema,
            *StructType.fromDDL("baseline double, admitted boolean"),
        ]
    )
    return partitioned_df.mapInArrow(
        partial(
            _replay_partition, columns=columns, ratio=ratio, entering=incoming_baselines
        ),
        output_schema,
    ).drop("_range")


def _iter_points(batch: pa.RecordBatch, columns: list[str]) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in columns))


def _get_boundary_series(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """Return the points of a record batch's first and last series. The others cannot cross a partition boundary."""
    return batch.filter(pc.is_in(batch[key], batch[key].take([0, len(batch) - 1])))


def _summarize_partition(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    ratio: float,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield one summary row for a non-empty partition.

    It holds the first series' transitions and the last series' outgoing baseline, assuming no incoming baseline.
    """
    summary = None
    boundary_batches = (
        _get_boundary_series(batch, key=columns[1]) for batch in batches
    )
    for partition_id, series_key, size in (
        point for batch in boundary_batches for point in _iter_points(batch, columns)
    ):
        if summary is None:
            summary = {
                "number": partition_id,
                "first": series_key,
                "last": series_key,
                "outcomes": [],
                "fresh_exit": None,
            }
        if series_key == summary["first"]:
            summary["outcomes"] = advance_transitions(summary["outcomes"], size, ratio)
        elif series_key != summary["last"]:
            summary.update(last=series_key, fresh_exit=None)
        if is_admitted(summary["fresh_exit"], size, ratio):
            summary["fresh_exit"] = size
    if summary is not None:
        yield pa.RecordBatch.from_pylist([summary], schema)


def _propagate_baselines(summaries: list[Row]) -> dict[int, float | None]:
    """Return the incoming baseline of each partition's first series, keyed by partition ID."""
    incoming_baselines, previous_key, baseline = {}, None, None
    for partition_id, first_key, last_key, transitions, cold_start_baseline in sorted(
        summaries, key=lambda summary: summary.number
    ):
        baseline = baseline if first_key == previous_key else None
        incoming_baselines[partition_id] = baseline
        if baseline is None or first_key != last_key:
            baseline = cold_start_baseline
        else:
            baseline = next(
                (
                    outgoing
                    for low, high, outgoing in transitions
                    if low <= baseline <= high
                ),
                baseline,
            )
        previous_key = last_key
    return incoming_baselines


def _replay_partition(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    ratio: float,
    entering: dict[int, float | None],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's record batches with ``baseline`` and ``admitted`` columns appended."""
    is_first, current_key, baseline = True, None, None
    for batch in batches:
        baselines, decisions = [], []
        for partition_id, series_key, size in _iter_points(batch, columns):
            if is_first or series_key != current_key:
                baseline = entering[partition_id] if is_first else None
                is_first, current_key = False, series_key
            baselines.append(baseline)
            decisions.append(is_admitted(baseline, size, ratio))
            if decisions[-1]:
                baseline = size
        with_baselines = batch.append_column(
            "baseline", pa.array(baselines, pa.float64())
        )
        yield with_baselines.append_column("admitted", pa.array(decisions, pa.bool_()))
