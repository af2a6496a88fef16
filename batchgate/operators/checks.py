"""Data quality constraints on metrics, grouped into warning-level or blocking checks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.sql import (
    matching_labels,
    literal,
    over,
    quote,
    quote_identifiers,
    explode_rows,
    text_literal,
)
from batchgate.operators import metrics
from batchgate.operators.lookup import Lookup
from batchgate.operators.metrics import Metric
from batchgate.operators.summaries import compute_field_statistics
from batchgate.runtime.frames import union_all
from batchgate.runtime.workspace import materialize

ERROR = "Error"
WARNING = "Warning"
ALL_ROWS_ASSERTION = "value = 1"

_IS_FAILURE = "status = 'Failure'"
_IS_BLOCKING_FAILURE = f"{_IS_FAILURE} AND check_level = {literal(ERROR)}"


@dataclass(frozen=True)
class Constraint:
    """A SQL assertion on one metric, referenced as ``value``. A null metric value fails.

    ``metric`` is ``None`` if the constraint cannot be measured. ``label`` is a caller-defined
    identifier that is passed through to the results.
    """

    kind: str
    metric: Metric | None
    assertion: str = ALL_ROWS_ASSERTION
    hint: str | None = None
    label: str | None = None

    @property
    def description(self) -> str:
        if self.metric is None:
            return f"{self.kind}: cannot be measured"
        arguments = ", ".join(filter(None, [self.metric.field, self.metric.detail]))
        return f"{self.metric.name}({arguments}): {self.assertion}"


@dataclass(frozen=True)
class Check:
    """A named group of constraints with one severity level. Each builder method returns a new check."""

    name: str
    level: str = ERROR
    constraints: tuple[Constraint, ...] = ()

    def __post_init__(self):
        if self.level not in (ERROR, WARNING):
            raise ValueError(
                f"A check's level is {ERROR} or {WARNING}, not {self.level}"
            )

    def add(self, *constraints: Constraint) -> Check:
        """Add prebuilt constraints."""
        return replace(self, constraints=self.constraints + constraints)

    def has(self, metric: Metric, assertion: str, hint: str | None = None) -> Check:
        """Require the metric to satisfy an assertion such as ``value BETWEEN 4.5 AND 40``."""
        kind = re.sub("(?<!^)(?=[A-Z])", "_", metric.name).lower()
        return self.add(Constraint(kind, metric, assertion, hint))

    def has_size(self, assertion: str, hint: str | None = None) -> Check:
        """Require the row count to satisfy an assertion such as ``value > 0``."""
        return self.has(metrics.size(), assertion, hint)

    def is_complete(self, *fields: str) -> Check:
        """Require each field to have no nulls."""
        return self.add(
            *(Constraint("complete", metrics.completeness(f)) for f in fields)
        )

    def is_unique(self, *key_cols: str) -> Check:
        """Require the key, which may be composite, to have no duplicates."""
        return self.add(Constraint("unique", metrics.uniqueness(*key_cols)))

    def has_pattern(self, field: str, pattern: str) -> Check:
        """Require every value to fully match the pattern; nulls fail."""
        return self.add(Constraint("pattern", metrics.pattern_match(field, pattern)))

    def is_non_negative(self, *fields: str) -> Check:
        """Require each field to be non-negative; nulls pass."""
        return self.add(
            *(Constraint("non_negative", metrics.non_negative(f)) for f in fields)
        )

    def satisfies(
        self, name: str, predicate: str, assertion: str = ALL_ROWS_ASSERTION
    ) -> Check:
        """Require a SQL predicate to hold for every row, or for the fraction of rows given by ``assertion``."""
        return self.add(
            Constraint("satisfies", metrics.compliance(name, predicate), assertion)
        )


class CheckFailed(RuntimeError):
    """Raised when an ``Error``-level check fails."""


def get_required_metrics(checks: Iterable[Check]) -> list[Metric]:
    """Return the metrics referenced by the checks' constraints."""
    return [
        c.metric for check in checks for c in check.constraints if c.metric is not None
    ]


def evaluate_checks(
    statistics: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate checks against precomputed statistics, returning one row per group and constraint."""
    check_constraints = [
        (check, constraint) for check in checks for constraint in check.constraints
    ]
    if not check_constraints:
        return evaluate_checks(
            statistics, [Check("").add(Constraint("", None))], by
        ).limit(0)

    assertions = list(
        dict.fromkeys(constraint.assertion for _, constraint in check_constraints)
    )
    constraint_rows_expr = explode_rows(
        {
            "check_name": literal(check.name),
            "check_level": literal(check.level),
            "rule_kind": literal(constraint.kind),
            "field_name": text_literal(constraint.metric and constraint.metric.field),
            "label": text_literal(constraint.label),
            "constraint": literal(constraint.description),
            "value": f"double({constraint.metric.sql if constraint.metric else 'NULL'})",
            "_assertion": str(assertions.index(constraint.assertion)),
            "_hint": text_literal(constraint.hint),
        }
        for check, constraint in check_constraints
    )
    when_clauses = " ".join(
        f"WHEN {i} THEN ({assertion})" for i, assertion in enumerate(assertions)
    )
    passed_expr = f"value IS NOT NULL AND CASE _assertion {when_clauses} END"
    message_expr = "coalesce(_hint, concat(`constraint`, ' does not hold for ', value), 'No value')"
    results = (
        statistics.groupBy(*quote_identifiers(by))
        .agg(expr(constraint_rows_expr))
        .selectExpr(
            *quote_identifiers(
                [
                    *by,
                    "check_name",
                    "check_level",
                    "rule_kind",
                    "field_name",
                    "label",
                    "constraint",
                ]
            ),
            "value AS metric_value",
            f"if({passed_expr}, 'Success', 'Failure') AS status",
            f"if({passed_expr}, NULL, {message_expr}) AS message",
        )
    )
    return with_group_status(results, [*by, "check_name"], "check_status")


def with_group_status(
    results: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a column with the most severe status in each group: ``Success``, ``Warning`` or ``Error``."""
    status_expr = _worst_status_sql(
        f"bool_or({_IS_BLOCKING_FAILURE}) {over(by)}",
        f"bool_or({_IS_FAILURE}) {over(by)}",
    )
    return results.selectExpr("*", f"{status_expr} AS {quote(output_col)}")


def suite_status(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the error count, warning count and overall status for each group."""
    counts = results.groupBy(*quote_identifiers(by)).agg(
        expr(f"count_if({_IS_BLOCKING_FAILURE}) AS n_errors"),
        expr(
            f"count_if({_IS_FAILURE}) - count_if({_IS_BLOCKING_FAILURE}) AS n_warnings"
        ),
    )
    return counts.selectExpr(
        "*", f"{_worst_status_sql('n_errors > 0', 'n_warnings > 0')} AS suite_status"
    )


def _worst_status_sql(has_error: str, has_failure: str) -> str:
    return f"CASE WHEN {has_error} THEN 'Error' WHEN {has_failure} THEN 'Warning' ELSE 'Success' END"


@dataclass(frozen=True)
class VerificationSuite:
    """Checks and extra metrics, together with the statistics needed to evaluate them."""

    statistics: DataFrame
    checks: Sequence[Check]
    extra_metrics: Sequence[Metric] = ()
    by: Sequence[str] = ()

    def materialized(self) -> VerificationSuite:
        """Return a copy with materialized statistics, to avoid recomputing them when several outputs are used."""
        return replace(self, statistics=materialize(self.statistics))

    def expecting(self, groups: DataFrame) -> VerificationSuite:
        """Return a copy that also verifies the given groups, treating those with no rows as empty."""
        return replace(
            self,
            statistics=union_all(
                [self.statistics, groups.select(*quote_identifiers(self.by))]
            ),
        )

    def results(self) -> DataFrame:
        """Return one result row per group and constraint."""
        return evaluate_checks(self.statistics, self.checks, self.by)

    def metrics(self) -> DataFrame:
        """Return one row per group and non-null metric, including metrics that no check uses."""
        all_metrics = [*get_required_metrics(self.checks), *self.extra_metrics]
        return metrics.to_metric_rows(self.statistics, all_metrics, self.by).filter(
            "metric_value IS NOT NULL"
        )

    def status(self) -> DataFrame:
        """Return one status row per group; see :func:`suite_status`."""
        groups = self.statistics.select(*quote_identifiers(self.by))
        return suite_status(union_all([self.results(), groups]), self.by)

    def raise_on_error(self) -> None:
        """Raise :class:`CheckFailed` if any ``Error``-level check fails. Warnings do not raise."""
        if failure := self.results().filter(_IS_BLOCKING_FAILURE).first():
            raise CheckFailed(f"{failure.check_name}: {failure.message}")


def verify(
    df: DataFrame,
    checks: Sequence[Check],
    extra_metrics: Sequence[Metric] = (),
    by: Sequence[str] = (),
) -> VerificationSuite:
    """Build a verification suite for ``df``. All constraints and metrics are computed in at most two scans."""
    reported_metrics = [metrics.size(), *extra_metrics]
    required_statistics = metrics.get_required_statistics(
        [*get_required_metrics(checks), *reported_metrics]
    )
    return VerificationSuite(
        compute_field_statistics(df, required_statistics, by),
        checks,
        reported_metrics,
        by,
    )


def find_failing_rows(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that violate a constraint, with sorted ``failures`` labels such as ``zip_code:pattern``.

    Only row-level and uniqueness constraints are evaluated. Every row with a duplicate key fails,
    including the first occurrence; only the keys are shuffled to find duplicates.
    """
    annotated_df, predicates_by_label = df, {}
    for i, constraint in enumerate(
        c for check in checks for c in check.constraints if c.metric
    ):
        metric = constraint.metric
        if metric.row_test:
            predicate = f"NOT ({metric.row_test})"
        elif metric.name == "Uniqueness":
            key_expr = f"{metric.operand.sql} AS _candidate{i}"
            join_keys = [*by, f"_candidate{i}"]
            grouped = (
                df.selectExpr(*quote_identifiers(by), key_expr)
                .dropna(subset=join_keys[-1])
                .groupBy(*quote_identifiers(join_keys))
            )
            duplicate_keys_df = grouped.agg(
                expr(f"count(1) > 1 AS _repeated{i}")
            ).filter(f"_repeated{i}")
            annotated_df = Lookup(duplicate_keys_df, join_keys).attach(
                annotated_df.selectExpr("*", key_expr)
            )
            predicate = f"_repeated{i} IS NOT NULL"
        else:
            continue
        predicates_by_label.setdefault(f"{metric.field}:{constraint.kind}", []).append(
            predicate
        )

    failure_predicates = [
        (label, " OR ".join(predicates_by_label[label]))
        for label in sorted(predicates_by_label)
    ]
    failing_df = annotated_df.filter(
        " OR ".join(predicate for _, predicate in failure_predicates) or "FALSE"
    )
    return failing_df.selectExpr(
        *quote_identifiers(df.columns),
        f"{matching_labels(failure_predicates)} AS failures",
    )
