"""Metric time series with one value per batch, allowing for late and duplicate writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.parsing import finite_or_null
from batchgate.functions.sql import PRECEDING_FRAME, over, quote, quote_identifiers
from batchgate.operators.lookup import Lookup
from batchgate.operators.skew import HotKeys
from batchgate.runtime.workspace import materialize


@dataclass(frozen=True)
class Series:
    """The key and time columns that identify and order the series in a history table.

    Points have a ``metric_value``, and history records also have a ``saved_at``. ``span`` is a SQL expression
    that buckets ``time``, by minute by default; a series too large for one task is partitioned by it.
    """

    keys: tuple[str, ...]
    time: str = "batch_time"
    span: str = (
        "1440L * unix_date(date(batch_time)) + 60 * hour(batch_time) + minute(batch_time)"
    )

    @property
    def point_key(self) -> list[str]:
        return [*self.keys, self.time]

    def latest_saves(self, history_df: DataFrame) -> DataFrame:
        """Deduplicate to the most recently saved record per point, even if its value is null."""
        return get_latest_by_key(history_df, self.point_key, "saved_at")

    def points(self, history_df: DataFrame) -> DataFrame:
        """Return the latest record per point, dropping those without a finite value."""
        return self.latest_saves(history_df).filter(
            f"{finite_or_null('metric_value')} IS NOT NULL"
        )

    def with_previous(
        self,
        points_df: DataFrame,
        eligible: str = "TRUE",
        sized_by: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``previous_time`` and ``previous_value`` from the most recent preceding eligible point.

        Skewed series are partitioned into spans, each seeded with the last eligible point of earlier spans.
        ``sized_by`` is a table with the same keys, used to detect skew if cheaper to count than ``points_df``.
        """
        hot_keys = HotKeys.of(points_df if sized_by is None else sized_by, self.keys)
        is_valid = f"({eligible}) AND metric_value IS NOT NULL"
        bucketed_df = points_df.selectExpr(
            "*",
            f"if({hot_keys.pieces_for(self.keys)} > 1, {self.span}, NULL) AS _span",
            f"if({is_valid}, {quote(self.time)}, NULL) AS _time",
            f"if({is_valid}, metric_value, NULL) AS _value",
        )
        if hot_keys:
            bucketed_df = bucketed_df.unionByName(
                self._carried_into_spans(bucketed_df), allowMissingColumns=True
            )
        preceding_window = over([*self.keys, "_span"], [self.time], PRECEDING_FRAME)
        return bucketed_df.selectExpr(
            *quote_identifiers(points_df.columns),
            f"last(_time, TRUE) {preceding_window} AS previous_time",
            f"last(_value, TRUE) {preceding_window} AS previous_value",
        ).filter(f"{quote(self.time)} IS NOT NULL")

    def _carried_into_spans(self, bucketed_df: DataFrame) -> DataFrame:
        """Return a seed row per span holding the last eligible point before it. Its null time sorts first."""
        grouped_by_span = bucketed_df.filter("_span IS NOT NULL").groupBy(
            *quote_identifiers(self.keys), "_span"
        )
        last_points_df = grouped_by_span.agg(
            expr("max(_time) AS _time"), expr("max_by(_value, _time) AS _value")
        )
        preceding_window = over(self.keys, ["_span"], PRECEDING_FRAME)
        return last_points_df.selectExpr(
            *quote_identifiers(self.keys),
            "_span",
            f"last(_time, TRUE) {preceding_window} AS _time",
            f"last(_value, TRUE) {preceding_window} AS _value",
        )

    def recent_with_model(
        self, points_df: DataFrame, days: int, fit: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the points less than ``days`` days before their series' latest point, joined to its model.

        ``fit`` is trained only on the older points, and returns one row for each series that it can model.
        """
        points_df = materialize(points_df)
        time_column = quote(self.time)
        cutoffs_df = points_df.groupBy(*quote_identifiers(self.keys)).agg(
            expr(f"max({time_column}) - INTERVAL {24 * days} HOURS AS _cutoff")
        )
        cutoff_lookup = Lookup(cutoffs_df, self.keys)
        models_df = materialize(
            fit(
                cutoff_lookup.attach(points_df)
                .filter(f"{time_column} <= _cutoff")
                .drop("_cutoff")
            )
        )
        joined_df = Lookup(cutoff_lookup.attach(models_df), self.keys).attach(
            points_df, "inner"
        )
        return joined_df.filter(f"{time_column} > _cutoff").drop("_cutoff")


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest ``version_column`` for each key; tied rows must be identical.

    Uses an aggregation rather than a window, so partial aggregation removes duplicates before the shuffle.
    """
    latest_exprs = (
        expr(f"max_by({quote(c)}, {quote(version_column)}) AS {quote(c)}")
        for c in df.columns
        if c not in keys
    )
    return (
        df.groupBy(*quote_identifiers(keys))
        .agg(*latest_exprs)
        .select(*quote_identifiers(df.columns))
    )
