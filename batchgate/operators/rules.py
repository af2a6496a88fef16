"""Data quality checks declared in a rules table instead of in code."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType, StructType

from batchgate.functions.sql import (
    literal,
    quote_identifiers,
    explode_rows,
    text_literal,
)
from batchgate.functions.text import is_valid_pattern
from batchgate.operators import metrics
from batchgate.operators.checks import ERROR, WARNING, with_group_status
from batchgate.operators.metrics import Metric
from batchgate.operators.summaries import compute_field_statistics
from batchgate.runtime.frames import empty_table, union_all

# Maximum number of distinct metrics per pass over the data. Only distinct regex patterns can exceed it.
METRICS_PER_PASS = 200
_METRIC_COLUMNS = ("rule_kind", "field_name", "regex_text")

_GENERIC_METRICS = {
    "completeness": metrics.completeness,
    "uniqueness": metrics.uniqueness,
    "distinct": metrics.count_distinct,
}
_NUMERIC_METRICS = {
    "non_negative": metrics.non_negative,
    "minimum": metrics.minimum,
    "maximum": metrics.maximum,
    "mean": metrics.mean,
}


def evaluate_rules(
    df: DataFrame, rules_df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and rule, with its ``metric_value``, ``status`` and ``check_status``.

    A rule has ``rule_id``, ``check_name``, ``check_level``, ``rule_kind``, ``field_name``,
    ``regex_text`` and inclusive ``lower_bound`` and ``upper_bound``, where null means unbounded. Any
    level other than ``Error`` is a warning. An invalid rule, such as one with a field that is not
    in ``fields`` or a malformed regex, is reported as a failure without aborting the other rules.

    Each distinct metric is computed once and joined to the rules, so the number of rules is unlimited.
    """
    is_supported_kind = f"rule_kind IN ({', '.join(map(literal, [*_GENERIC_METRICS, *_NUMERIC_METRICS, 'pattern']))})"
    is_field_rule = (
        f"{is_supported_kind} AND field_name IN ({', '.join(map(literal, fields))})"
    )
    rules_df = rules_df.selectExpr(
        "*",
        f"""named_struct(
            'rule_kind', if({is_field_rule} OR rule_kind = 'size', rule_kind, NULL),
            'field_name', if({is_field_rule}, field_name, NULL),
            'regex_text', if({is_field_rule} AND rule_kind = 'pattern', regex_text, NULL)) AS _metric""",
    )
    specs_df = rules_df.select("_metric.*").distinct()
    specs_df = specs_df.selectExpr(
        "*", f"{is_valid_pattern('regex_text')} AS regex_is_valid"
    )
    metric_dfs = [
        _compute_rule_metrics(df, specs, by)
        for specs in batched(specs_df.collect(), METRICS_PER_PASS)
    ]
    schema = (
        df.select(*quote_identifiers(by))
        .schema.add(rules_df.schema["_metric"])
        .add("metric_value", "double")
    )
    is_within_bounds = "metric_value BETWEEN coalesce(lower_bound, metric_value) AND coalesce(upper_bound, metric_value)"
    results_df = (
        union_all([empty_table(df.sparkSession, schema), *metric_dfs])
        .join(rules_df, "_metric")
        .selectExpr(
            *quote_identifiers([*by, "rule_id", "check_name"]),
            f"if(check_level = {literal(ERROR)}, {literal(ERROR)}, {literal(WARNING)}) AS check_level",
            *quote_identifiers(
                [
                    "rule_kind",
                    "field_name",
                    "lower_bound",
                    "upper_bound",
                    "metric_value",
                ]
            ),
            f"if({is_within_bounds}, 'Success', 'Failure') AS status",
        )
    )
    return with_group_status(results_df, [*by, "check_name"], "check_status")


def _compute_rule_metrics(
    df: DataFrame, specs: Sequence[Row], by: Sequence[str]
) -> DataFrame:
    """Return the value of each metric in ``specs`` per group, or null if it cannot be computed."""
    metrics_by_spec = {spec: _metric(spec, df.schema) for spec in specs}
    statistics = compute_field_statistics(
        df,
        metrics.get_required_statistics(
            [metrics.size(), *filter(None, metrics_by_spec.values())]
        ),
        by,
    )
    rows_sql = explode_rows(
        {
            "_metric": f"named_struct({', '.join(f'{literal(c)}, {text_literal(spec[c])}' for c in _METRIC_COLUMNS)})",
            "metric_value": f"double({metric.sql if metric else 'NULL'})",
        }
        for spec, metric in metrics_by_spec.items()
    )
    return statistics.groupBy(*quote_identifiers(by)).agg(expr(rows_sql))


def _metric(rule: Row, fields: StructType) -> Metric | None:
    kind, field = rule.rule_kind, rule.field_name
    if kind == "size":
        return metrics.size()
    if field not in fields.names:
        return None
    data_type = fields[field].dataType
    if kind in _GENERIC_METRICS:
        return _GENERIC_METRICS[kind](field)
    if kind in _NUMERIC_METRICS and isinstance(data_type, NumericType):
        return _NUMERIC_METRICS[kind](field)
    if kind == "pattern" and isinstance(data_type, StringType) and rule.regex_is_valid:
        return metrics.pattern_match(field, rule.regex_text)
    return None
