"""Scalar metrics that describe a column or a whole table.

A metric is a formula over :mod:`~batchgate.operators.statistics`, so it gives the same value on
raw rows, persisted state and streams. On empty input, sizes and distinct counts are 0 and every
other metric is null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions import log_histogram
from batchgate.functions.sql import (
    literal,
    quote,
    quote_identifiers,
    explode_rows,
    struct_of,
)
from batchgate.functions.text import full_match
from batchgate.operators.statistics import (
    FORMULAS,
    Operand,
    quantile_formula,
    get_referenced_statistics,
)
from batchgate.operators.summaries import compute_field_statistics

WHOLE_TABLE = "*"
METRIC_KEY = ("field_name", "metric_name", "detail")


@dataclass(frozen=True)
class Metric:
    """A named formula over the statistics of one operand.

    ``default`` is the value for empty input. ``detail`` distinguishes metrics with the same name
    and field. ``row_test`` is set for ratio metrics and holds the row-level SQL predicate.
    """

    name: str
    field: str
    operand: Operand
    formula: str
    default: int | None = None
    detail: str = ""
    row_test: str | None = None

    @property
    def key(self) -> tuple[str, str, str]:
        """The metric's values in the ``METRIC_KEY`` columns."""
        return self.field, self.name, self.detail

    @property
    def sql(self) -> str:
        """The SQL aggregate expression that computes the metric from a group's statistics."""
        operand_filter = f"field_name = {literal(self.operand.name)}"
        return f"coalesce(max(if({operand_filter}, {self.formula}, NULL)), {literal(self.default)})"


def size(counted_in: str | None = None) -> Metric:
    """The row count. ``counted_in`` names a field whose state holds that count."""
    operand = Operand.of(counted_in) if counted_in else Operand(WHOLE_TABLE, "1")
    return Metric("Size", WHOLE_TABLE, operand, "n_rows", default=0)


def completeness(field: str) -> Metric:
    """The fraction of rows in which the field is not null."""
    is_not_null = f"{quote(field)} IS NOT NULL"
    return Metric(
        "Completeness",
        field,
        Operand.of(field),
        FORMULAS["completeness"],
        row_test=is_not_null,
    )


def count_present(field: str) -> Metric:
    """The number of rows in which the field is not null."""
    return Metric("CountPresent", field, Operand.of(field), "n_present", default=0)


def minimum(field: str) -> Metric:
    """The minimum non-null value."""
    return Metric("Minimum", field, Operand.of(field), FORMULAS["minimum"])


def maximum(field: str) -> Metric:
    """The maximum non-null value."""
    return Metric("Maximum", field, Operand.of(field), FORMULAS["maximum"])


def max_id(field: str) -> Metric:
    """The maximum of an integer field, exact even where a double would lose precision."""
    return Metric("HighestId", field, Operand.of(field), "max_id")


def mean(field: str) -> Metric:
    """The mean of the non-null values."""
    return Metric("Mean", field, Operand.of(field), FORMULAS["mean"])


def standard_deviation(field: str) -> Metric:
    """The population standard deviation of the non-null values."""
    return Metric("StandardDeviation", field, Operand.of(field), FORMULAS["stddev"])


def approx_quantile(field: str, rank: float = 0.5) -> Metric:
    """An approximate quantile: a non-null input value whose rank is within about 0.3% of ``rank``.

    The sketch is randomized, so results may differ on retry. Use :func:`repeatable_quantile` in checks.
    """
    return Metric(
        "ApproxQuantile",
        field,
        Operand.of(field),
        quantile_formula(_validate_rank(rank)),
        detail=str(rank),
    )


def repeatable_quantile(field: str, rank: float = 0.5) -> Metric:
    """A deterministic approximate quantile of the non-null values, with a relative error of at most 0.55%."""
    formula = log_histogram.quantile("log_histogram", _validate_rank(rank))
    return Metric(
        "ApproxQuantile",
        field,
        Operand.of(field),
        formula,
        detail=f"{rank}, repeatable",
    )


def _validate_rank(rank: float) -> float:
    if not 0 <= rank <= 1:
        raise ValueError(f"A quantile's rank lies from 0 to 1, not at {rank}")
    return rank


def count_distinct(field: str) -> Metric:
    """The exact number of distinct non-null values."""
    return Metric("CountDistinct", field, Operand.of(field), "n_distinct", default=0)


def approx_count_distinct(field: str) -> Metric:
    """The approximate number of distinct non-null values, from a fixed-size sketch."""
    formula = FORMULAS["approx_distinct"]
    return Metric("ApproxCountDistinct", field, Operand.of(field), formula, default=0)


def uniqueness(*fields: str) -> Metric:
    """Among rows with no nulls in ``fields``, the fraction whose value or combination occurs exactly once."""
    operand = Operand.of(fields[0])
    if len(fields) > 1:
        all_not_null = " AND ".join(
            f"{column} IS NOT NULL" for column in quote_identifiers(fields)
        )
        composite_key = struct_of(
            {f"c{i}": column for i, column in enumerate(quote_identifiers(fields))}
        )
        operand = Operand(
            ",".join(fields), f"if({all_not_null}, {composite_key}, NULL)"
        )
    return Metric("Uniqueness", operand.name, operand, FORMULAS["uniqueness"])


def count_seen_before(field: str) -> Metric:
    """The number of values in a batch that also occur in earlier batches. Only for cumulative checks."""
    return Metric("SeenBefore", field, Operand.of(field), "n_seen_before", default=0)


def pattern_match(field: str, pattern: str) -> Metric:
    """The fraction of rows in which the field fully matches the regex; nulls do not match."""
    return _ratio_metric(
        "PatternMatch", field, full_match(quote(field), pattern), pattern
    )


def compliance(name: str, predicate: str) -> Metric:
    """The fraction of rows that satisfy a SQL predicate; null counts as false."""
    return _ratio_metric("Compliance", name, predicate, predicate)


def non_negative(field: str) -> Metric:
    """The fraction of rows in which the field is null or non-negative."""
    row_predicate = f"coalesce({quote(field)} >= 0, TRUE)"
    formula = FORMULAS["non_negative"]
    return Metric(
        "Compliance",
        field,
        Operand.of(field),
        formula,
        detail="non-negative",
        row_test=row_predicate,
    )


def _ratio_metric(name: str, field: str, predicate: str, detail: str) -> Metric:
    # The pass rate equals the completeness of an expression that is null for failing rows.
    operand = Operand(f"{field}: {detail}", f"if({predicate}, 1, NULL)")
    row_predicate = f"coalesce({predicate}, FALSE)"
    return Metric(
        name,
        field,
        operand,
        FORMULAS["completeness"],
        detail=detail,
        row_test=row_predicate,
    )


def numeric_metrics(*fields: str) -> tuple[Metric, ...]:
    """Return minimum, maximum, mean, standard deviation and deterministic median metrics for each field."""
    factories = (minimum, maximum, mean, standard_deviation, repeatable_quantile)
    return tuple(factory(field) for field in fields for factory in factories)


def categorical_metrics(*fields: str) -> tuple[Metric, ...]:
    """Return an exact distinct count metric for each field."""
    return tuple(count_distinct(field) for field in fields)


def get_required_statistics(metrics: Iterable[Metric]) -> dict[Operand, set[str]]:
    """Return the statistics required for each operand, deduplicated across metrics."""
    required_statistics: dict[Operand, set[str]] = {}
    for metric in metrics:
        required_statistics.setdefault(metric.operand, set()).update(
            get_referenced_statistics(metric.formula)
        )
    return required_statistics


def to_metric_rows(
    statistics: DataFrame, metrics: Iterable[Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Convert statistics to metrics in long format: one row per group and metric."""
    rows_sql = explode_rows(
        {
            "entity": literal("Dataset" if metric.field == WHOLE_TABLE else "Column"),
            "field_name": literal(metric.field),
            "metric_name": literal(metric.name),
            "detail": literal(metric.detail),
            "metric_value": f"double({metric.sql})",
        }
        for metric in {metric.key: metric for metric in metrics}.values()
    )
    return statistics.groupBy(*quote_identifiers(by)).agg(expr(rows_sql))


def to_metric_columns(
    statistics: DataFrame, metrics: Mapping[str, Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Convert statistics to wide format: one row per group, one column per metric. Counts are ``bigint``."""
    columns = (
        expr(f"{metric.sql} AS {quote(name)}") for name, metric in metrics.items()
    )
    return statistics.groupBy(*quote_identifiers(by)).agg(*columns)


def compute_metrics(
    df: DataFrame, metrics: Sequence[Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics on ``df`` in the long format of :func:`to_metric_rows`."""
    return to_metric_rows(
        compute_field_statistics(df, get_required_statistics(metrics), by), metrics, by
    )


def compute_scorecard(
    df: DataFrame, metrics: Mapping[str, Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics on ``df`` in the wide format of :func:`to_metric_columns`."""
    return to_metric_columns(
        compute_field_statistics(df, get_required_statistics(metrics.values()), by),
        metrics,
        by,
    )


def count_passing(
    df: DataFrame, ratio_metrics: Sequence[Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_passing`` and ``share`` for each group and ratio metric."""
    rows_sql = explode_rows(
        {
            "field_name": literal(metric.field),
            "n_rows": "count(1)",
            "n_passing": f"count_if({metric.row_test})",
        }
        for metric in ratio_metrics
    )
    counts_df = df.groupBy(*quote_identifiers(by)).agg(expr(rows_sql))
    return counts_df.selectExpr("*", "try_divide(n_passing, n_rows) AS share")
