"""Detect anomalies by comparing a metric with its previous value or with a cumulative baseline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.sql import (
    PRECEDING_FRAME,
    literal,
    over,
    quote,
    quote_identifiers,
    explode_rows,
)
from batchgate.operators.checks import ERROR, WARNING
from batchgate.operators.metrics import METRIC_KEY, Metric
from batchgate.runtime.frames import union_all


@dataclass(frozen=True)
class RateOfChange:
    """Inclusive bounds on the ratio of a value to its previous value."""

    min_ratio: float | None = 0.5
    max_ratio: float | None = 2.0

    def verdict(self, value: str, previous: str) -> str:
        """Return a SQL expression that evaluates to ``skipped``, ``increase``, ``decrease`` or ``pass``.

        If the previous value is 0, another 0 passes and any other value counts as an infinite change
        with the sign of that value.
        """
        ratio_from_zero = f"if({value} = 0, 1D, signum({value}) * double('inf'))"
        ratio = f"coalesce(try_divide({value}, {previous}), {ratio_from_zero})"
        return (
            f"CASE WHEN {value} IS NULL OR {previous} IS NULL THEN 'skipped' "
            f"WHEN {ratio} > {_bound_literal(self.max_ratio)} THEN 'increase' "
            f"WHEN {ratio} < {_bound_literal(self.min_ratio)} THEN 'decrease' ELSE 'pass' END"
        )

    def outside(self, value: str, baseline: str) -> str:
        """Return a SQL predicate that is true when ``value`` is out of bounds relative to ``baseline``."""
        above_max = f"{value} > {_bound_literal(self.max_ratio)} * {baseline}"
        below_min = f"{value} < {_bound_literal(self.min_ratio)} * {baseline}"
        return f"coalesce({above_max} OR {below_min}, FALSE)"


def _bound_literal(ratio: float | None) -> str:
    return literal(None if ratio is None else float(ratio))


DOUBLING_OR_HALVING = RateOfChange(min_ratio=0.5, max_ratio=2.0)
DOUBLING = RateOfChange(min_ratio=None, max_ratio=2.0)


def with_rate_verdict(df: DataFrame, bounds: RateOfChange) -> DataFrame:
    """Add ``rate`` and ``verdict`` columns by comparing ``metric_value`` with ``previous_value``."""
    return df.selectExpr(
        "*",
        "try_divide(metric_value, previous_value) AS rate",
        f"{bounds.verdict('metric_value', 'previous_value')} AS verdict",
    )


@dataclass(frozen=True)
class AnomalyCheck:
    """A check that compares a metric with its value in the previous accepted batch."""

    name: str
    metric: Metric
    bounds: RateOfChange = DOUBLING_OR_HALVING
    level: str = WARNING


def check_anomalies(
    history: DataFrame, checks: Sequence[AnomalyCheck], batch_col: str
) -> DataFrame:
    """Evaluate anomaly checks for every batch in one dataset's history, in the standard check result schema.

    ``history`` has one row per batch and metric, and an ``accepted`` column. A batch without a baseline
    is ``Skipped``.
    """
    baseline_expr = f"last(if(accepted, metric_value, NULL), TRUE) {over(METRIC_KEY, [batch_col], PRECEDING_FRAME)}"
    monitored_df = history.filter(
        " OR ".join(_metric_predicate(check.metric) for check in checks)
    )
    baseline_df = monitored_df.selectExpr("*", f"{baseline_expr} AS baseline_value")
    check_rows_expr = explode_rows(
        {
            "_applies": _metric_predicate(check.metric),
            "check_name": literal(check.name),
            "check_level": literal(check.level),
            "constraint": literal(
                f"{check.metric.name}({check.metric.field}): {check.bounds}"
            ),
            "_verdict": check.bounds.verdict("metric_value", "baseline_value"),
        }
        for check in checks
    )
    is_anomaly = "_verdict IN ('increase', 'decrease')"
    return (
        baseline_df.selectExpr("*", check_rows_expr)
        .filter("_applies")
        .selectExpr(
            *quote_identifiers(
                [batch_col, "check_name", "check_level", "field_name", "constraint"]
            ),
            "'anomaly' AS rule_kind",
            "metric_value",
            "baseline_value",
            f"CASE WHEN {is_anomaly} THEN 'Failure' WHEN _verdict = 'pass' THEN 'Success' ELSE 'Skipped' END AS status",
            f"if({is_anomaly}, concat('Anomalous ', _verdict, ' from ', baseline_value), NULL) AS message",
            f"if({is_anomaly}, check_level, 'Success') AS check_status",
        )
    )


@dataclass(frozen=True)
class BaselineCheck:
    """A check that compares a batch's metric with the same metric over all previously accepted rows."""

    name: str
    metric: Metric
    bounds: RateOfChange = DOUBLING_OR_HALVING
    level: str = ERROR


def check_baselines(
    batch_metrics: DataFrame,
    cumulative_metrics: DataFrame,
    checks: Sequence[BaselineCheck],
    batch_col: str,
) -> DataFrame:
    """Evaluate baseline checks for every batch in ``batch_metrics``, in the standard check result schema.

    ``cumulative_metrics`` holds the metrics over all accepted rows as of each accepted batch; a null batch sorts
    first. A check is ``Skipped`` if the batch has no value, or if the baseline is missing or not positive.
    """
    combined_df = union_all(
        [
            batch_metrics.selectExpr("*", "FALSE AS _is_total"),
            cumulative_metrics.selectExpr("*", "TRUE AS _is_total"),
        ]
    )
    pivoted_df = (
        combined_df.coalesce(1)
        .groupBy(quote(batch_col), "_is_total")
        .agg(
            *(
                expr(
                    f"max(if({_metric_predicate(c.metric)}, metric_value, NULL)) AS _value{i}"
                )
                for i, c in enumerate(checks)
            )
        )
    )
    preceding_window = over([], [batch_col, "_is_total"], PRECEDING_FRAME)
    baseline_exprs = (
        f"last(if(_is_total, _value{i}, NULL), TRUE) {preceding_window} AS _baseline{i}"
        for i in range(len(checks))
    )
    check_rows_expr = explode_rows(
        {
            "check_name": literal(check.name),
            "check_level": literal(check.level),
            "rule_kind": literal("baseline"),
            "field_name": literal(check.metric.field),
            "constraint": literal(
                f"{check.metric.name}({check.metric.field}): {check.bounds}"
            ),
            "metric_value": f"_value{i}",
            "baseline_value": f"_baseline{i}",
            "status": f"""CASE WHEN _value{i} IS NULL OR coalesce(_baseline{i}, 0) <= 0 THEN 'Skipped'
                WHEN {check.bounds.outside(f"_value{i}", f"_baseline{i}")} THEN 'Failure' ELSE 'Success' END""",
        }
        for i, check in enumerate(checks)
    )
    results = (
        pivoted_df.selectExpr("*", *baseline_exprs)
        .filter("NOT _is_total")
        .selectExpr(quote(batch_col), check_rows_expr)
    )
    message_expr = "concat(field_name, ' is at ', metric_value, ' against ', baseline_value, ' so far')"
    return results.selectExpr(
        "*",
        f"if(status = 'Failure', {message_expr}, NULL) AS message",
        "if(status = 'Failure', check_level, 'Success') AS check_status",
    )


def _metric_predicate(metric: Metric) -> str:
    return f"({' AND '.join(f'{column} = {literal(value)}' for column, value in zip(METRIC_KEY, metric.key))})"
