"""A metric repository with last-write-wins semantics for each data point."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from batchgate.functions.parsing import finite_or_null
from batchgate.functions.sql import literal, quote
from batchgate.operators.series import Series
from batchgate.sources.tables import append_table, overwrite_partitions, read_table


@dataclass(frozen=True)
class MetricHistory:
    """All versions of each metric data point, in a Parquet table under ``path`` partitioned by ``period``.

    Writes are append-only, and reads deduplicate to the latest record per point. ``period`` is an integer SQL
    expression that must depend only on the point's time. ``schema`` is the schema of the saved records.
    """

    spark: SparkSession
    path: str
    schema: str
    series: Series
    period: str = "year(batch_time) * 100 + month(batch_time)"

    def load(self, max_tasks: int | None = None) -> DataFrame:
        """Return the latest record per point, or no rows if none were saved. Point key filters are pushed down.

        Set ``max_tasks`` if the history is known to be small. A single task avoids a shuffle.
        """
        records_df = self._stored().drop("period")
        return self.series.latest_saves(
            records_df if max_tasks is None else records_df.coalesce(max_tasks)
        )

    def save(self, records_df: DataFrame) -> None:
        """Append records to the table. Ordering, batching and duplicates do not affect what is loaded."""
        append_table(
            records_df.selectExpr("*", f"bigint({self.period}) AS period"),
            self.path,
            "period",
        )

    def compact(self, period_filter: str = "TRUE") -> None:
        """Rewrite the partitions matching a SQL predicate into fewer files, dropping superseded records.

        Load results are unchanged. Those partitions must not be read or written concurrently.
        """
        latest_df = self.series.latest_saves(self._stored().filter(period_filter))
        overwrite_partitions(latest_df.hint("rebalance", "period"), self.path, "period")

    def _stored(self) -> DataFrame:
        return read_table(self.spark, self.path, f"{self.schema}, period bigint")


def pivot_metrics_by_batch(
    records_df: DataFrame,
    series: Series,
    columns: Mapping[str, tuple[str, str]],
    time_filter: str = "TRUE",
) -> DataFrame:
    """Pivot selected metrics of accepted runs to one row per batch and one column per metric.

    ``columns`` maps a column name to a field and metric name, and ``time_filter`` is a SQL predicate on
    the time. Both are pushed down to the scan. ``accepted`` is checked after deduplication, so an earlier
    accepted record never replaces a later rejected one.
    """
    metric_predicates = {
        name: f"(field_name = {literal(field)} AND metric_name = {literal(metric)})"
        for name, (field, metric) in columns.items()
    }
    filtered_df = records_df.filter(time_filter).filter(
        " OR ".join(metric_predicates.values())
    )
    batch_keys = [
        quote(c) for c in series.point_key if c not in ("field_name", "metric_name")
    ]
    agg_exprs = (
        expr(
            f"max(if({predicate}, {finite_or_null('metric_value')}, NULL)) AS {quote(name)}"
        )
        for name, predicate in metric_predicates.items()
    )
    return (
        series.latest_saves(filtered_df)
        .filter("accepted")
        .groupBy(*batch_keys)
        .agg(*agg_exprs)
    )
