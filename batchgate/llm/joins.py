"""Join helpers that tolerate heavy skew, such as a single key holding a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgate.operators.lookup import Lookup


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to its source rows on the grouping keys.

    Otherwise Spark reuses the aggregate's partitioning for the join and cannot split a hot key across tasks.
    """
    return aggregated_df.hint("rebalance")


def unbounded_side(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus and must not be broadcast.

    Spark would otherwise estimate its size from the compressed files, which can be 20x smaller than in memory.
    """
    return table.hint("merge")


def measured_side(table: DataFrame) -> DataFrame:
    """Materialize and measure a typically small table, and broadcast it only if it fits the ``Lookup`` broadcast limit."""
    lookup = Lookup(table, on=[])
    return (
        lookup.table.hint("broadcast")
        if lookup.fits_broadcast
        else unbounded_side(lookup.table)
    )
