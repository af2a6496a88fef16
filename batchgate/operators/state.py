"""Mergeable batch summaries for validating a growing dataset without rescanning it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from batchgate.functions import log_histogram
from batchgate.functions.sql import literal, over, quote, quote_identifiers
from batchgate.operators.checks import Check, VerificationSuite
from batchgate.operators.frequencies import count_values, compute_frequency_statistics
from batchgate.operators.metrics import Metric
from batchgate.operators.skew import HotKeys
from batchgate.operators.statistics import (
    FREQUENCY_STATISTICS,
    SCALAR_STATISTICS,
    Operand,
    StatisticsByOperand,
    split_scalar_and_frequency,
)
from batchgate.operators.summaries import compute_scalar_statistics
from batchgate.runtime.frames import union_all

# Aggregate function used to merge each statistic. The mean and m2 need several; see _pool_moments.
MERGE_FUNCTIONS = {
    "n_batches": "sum",
    "n_rows": "sum",
    "n_present": "sum",
    "n_numbers": "sum",
    "n_negative": "sum",
    "min_value": "min",
    "max_value": "max",
    "max_id": "max",
    "quantile_sketch": "kll_merge_agg_double",
    "distinct_sketch": "hll_union_agg",
}
MOMENTS = frozenset({"n_numbers", "mean_value", "m2"})
HISTOGRAM = "log_histogram"
_NUM_MERGE_SALTS = 1024


@dataclass(frozen=True)
class State:
    """Scalar statistics per group and field, plus exact value counts for selected fields.

    ``frequencies`` is ``None`` if no metric requires value counts.
    """

    scalars: DataFrame
    frequencies: DataFrame | None = None

    def select(self, row_filter: Callable[[DataFrame], DataFrame]) -> State:
        """Apply the same row filter to the scalar and frequency tables."""
        return State(
            row_filter(self.scalars),
            None if self.frequencies is None else row_filter(self.frequencies),
        )

    def union(self, other: State) -> State:
        """Union two states computed for the same metrics, without merging their rows."""
        counts_df = (
            None
            if self.frequencies is None
            else self.frequencies.unionByName(other.frequencies)
        )
        return State(self.scalars.unionByName(other.scalars), counts_df)

    def only(self, required_stats: StatisticsByOperand) -> State:
        """Restrict this state to what :func:`compute_state` would return for ``required_stats``."""
        scalar_stats, frequency_operands = split_scalar_and_frequency(
            with_merge_dependencies(required_stats)
        )
        unused_stats = {*SCALAR_STATISTICS, *FREQUENCY_STATISTICS}.difference(
            *scalar_stats.values()
        )
        scalars_df = self.scalars.filter(_operand_predicate(scalar_stats)).drop(
            *unused_stats
        )
        if not frequency_operands or self.frequencies is None:
            return State(scalars_df)
        return State(
            scalars_df, self.frequencies.filter(_operand_predicate(frequency_operands))
        )

    def merge(self, by: Sequence[str] = ()) -> State:
        """Merge into one state per group. Merging is commutative and associative."""
        counts_df = (
            None
            if self.frequencies is None
            else merge_frequencies(self.frequencies, by)
        )
        return State(merge_scalars(self.scalars, by), counts_df)

    def statistics(self, by: Sequence[str] = ()) -> DataFrame:
        """Return the statistics table. The state must already have one summary per group."""
        if self.frequencies is None:
            return self.scalars
        # Saved value counts may exclude nulls, so the row count must come from the scalars.
        return union_all(
            [
                self.scalars,
                compute_frequency_statistics(self.frequencies, by).drop("n_rows"),
            ]
        )

    def verify(
        self,
        checks: Sequence[Check],
        extra_metrics: Sequence[Metric] = (),
        by: Sequence[str] = (),
    ) -> VerificationSuite:
        """Run checks on a merged state, giving the same results as on the source rows."""
        return VerificationSuite(self.statistics(by), checks, extra_metrics, by)


def _operand_predicate(operands: Iterable[Operand]) -> str:
    return f"field_name IN ({', '.join(literal(operand.name) for operand in operands)})"


def with_merge_dependencies(required_stats: StatisticsByOperand) -> StatisticsByOperand:
    """Return the required statistics plus those needed to merge them."""
    return {
        operand: {
            "n_rows",
            *names,
            *(MOMENTS if {"mean_value", "m2"} & set(names) else ()),
        }
        for operand, names in required_stats.items()
    }


def compute_state(
    df: DataFrame, required_stats: StatisticsByOperand, by: Sequence[str] = ()
) -> State:
    """Compute the state of each group, with value counts only for fields that require them."""
    scalar_stats, frequency_operands = split_scalar_and_frequency(
        with_merge_dependencies(required_stats)
    )
    return State(
        compute_scalar_statistics(df, scalar_stats, by),
        count_values(df, frequency_operands, by) if frequency_operands else None,
    )


def normalize_saved_scalars(saved_df: DataFrame) -> DataFrame:
    """Normalize externally saved scalar states so that they can be merged.

    Deduplicates rows from retried writes and converts NaN to null. A state with a missing mean
    or m2 contributes to the row count but has zero weight in the merged moments. Previously
    merged states keep their ``n_batches`` and ``n_numbers``.
    """
    measure_cols = [
        c
        for c in ("min_value", "max_value", "mean_value", "m2")
        if c in saved_df.columns
    ]
    states_df = saved_df.distinct().withColumns(
        {c: expr(f"nanvl({c}, NULL)") for c in measure_cols}
    )
    moment_cols = [c for c in ("mean_value", "m2") if c in saved_df.columns]
    has_moments = " AND ".join(
        ["n_present > 0", *(f"{c} IS NOT NULL" for c in moment_cols)]
    )
    default_counts = {
        "n_batches": "1L",
        "n_numbers": f"if({has_moments}, n_present, 0L)",
    }
    return states_df.withColumns(
        {
            name: expr(sql)
            for name, sql in default_counts.items()
            if name not in saved_df.columns
        }
        | {c: expr(f"if({has_moments}, {c}, NULL)") for c in moment_cols}
    )


def merge_saved_scalars(saved_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Combine :func:`normalize_saved_scalars` and :func:`merge_scalars`, sharing one shuffle of the states.

    Only hot keys are salted, and only their partial aggregates are shuffled a second time.
    """
    keys = [*by, "field_name"]
    hot_keys = HotKeys.of(saved_df, keys)
    salted_df = saved_df.selectExpr(
        "*", f"pmod({_row_hash_sql(saved_df)}, {hot_keys.pieces_for(keys)}) AS _salt"
    )
    states_df = normalize_saved_scalars(
        salted_df.repartition(*quote_identifiers(keys), "_salt")
    ).selectExpr("*", "0D AS _residual")
    pooled_df = _pool_moments(states_df, [*keys, "_salt"])
    return _recenter_moments(
        _pool_moments(pooled_df, keys) if hot_keys else pooled_df.drop("_salt")
    )


def merge_scalars(states_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge scalar states into one row per group and field."""
    keys = [*by, "field_name"]
    if not MOMENTS <= set(states_df.columns):
        return states_df.groupBy(*quote_identifiers(keys)).agg(
            *_simple_merge_exprs(states_df)
        )

    # Salt and aggregate in two stages so that a dataset with many batches is spread across tasks.
    salted_df = states_df.selectExpr(
        "*",
        f"pmod({_row_hash_sql(states_df)}, {_NUM_MERGE_SALTS}) AS _salt",
        "0D AS _residual",
    )
    return _recenter_moments(
        _pool_moments(_pool_moments(salted_df, [*keys, "_salt"]), keys)
    )


def _row_hash_sql(states_df: DataFrame) -> str:
    return f"xxhash64({', '.join(quote_identifiers(states_df.columns))})"


def _recenter_moments(pooled_df: DataFrame) -> DataFrame:
    """Recenter pooled moments on their true mean using the residual."""
    correction = "try_divide(_residual, n_numbers)"
    return pooled_df.withColumns(
        {
            "mean_value": expr(f"mean_value + {correction}"),
            "m2": expr(
                f"if(n_numbers > 0, greatest(m2 - _residual * {correction}, 0D), NULL)"
            ),
        }
    ).drop("_residual")


def _simple_merge_exprs(states_df: DataFrame) -> list[Column]:
    merge_exprs = {
        name: f"{agg_func}({name})" for name, agg_func in MERGE_FUNCTIONS.items()
    }
    merge_exprs[HISTOGRAM] = log_histogram.merge_histograms(
        f"collect_list({HISTOGRAM})"
    )
    return [
        expr(f"{sql} AS {name}")
        for name, sql in merge_exprs.items()
        if name in states_df.columns
    ]


def _pool_moments(states_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shift the moments of each group's states to a common center and sum them.

    Summing squared deviations from a nearby center is numerically stable when the mean is large
    relative to the spread. ``_residual``, the sum of deviations, tracks the center's rounding error.
    """
    center = f"try_divide(sum(n_numbers * mean_value) {over(keys)}, sum(n_numbers) {over(keys)})"
    shift = "(mean_value - _centre)"
    return (
        states_df.selectExpr("*", f"{center} AS _centre")
        .groupBy(*quote_identifiers(keys))
        .agg(
            *_simple_merge_exprs(states_df),
            expr("max(_centre) AS mean_value"),
            expr(
                f"sum(m2 + 2 * {shift} * _residual + n_numbers * {shift} * {shift}) AS m2"
            ),
            expr(f"sum(_residual + n_numbers * {shift}) AS _residual"),
        )
    )


def merge_frequencies(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge value counts. ``n_batches`` is the number of states that contained each value."""
    batch_count_sql = (
        "sum(n_batches)" if "n_batches" in counts_df.columns else "count(1)"
    )
    return counts_df.groupBy(*quote_identifiers(by), "field_name", "field_value").agg(
        expr("sum(n_rows) AS n_rows"), expr(f"{batch_count_sql} AS n_batches")
    )


def merge_trailing_days(
    states_df: DataFrame, by: Sequence[str], time_col: str, days: int
) -> DataFrame:
    """Merge states over a rolling window of ``days`` days ending on each ``batch_day`` that has a state.

    States are pre-aggregated by day, so a window holds at most one row per calendar day.
    """
    keys = [*by, "field_name"]
    daily_df = states_df.groupBy(
        *quote_identifiers(keys), expr(f"date({quote(time_col)}) AS batch_day")
    ).agg(
        *_simple_merge_exprs(states_df), expr("sum(n_numbers * mean_value) AS _total")
    )
    window = over(keys, ["_day"], f"RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW")
    return daily_df.selectExpr("*", "unix_date(batch_day) AS _day").selectExpr(
        *quote_identifiers(keys),
        "batch_day",
        *(
            f"{agg_func}({c}) {window} AS {c}"
            for c, agg_func in MERGE_FUNCTIONS.items()
            if c in daily_df.columns
        ),
        f"try_divide(sum(_total) {window}, sum(n_numbers) {window}) AS mean_value",
    )
