"""Suggest constraints from a table's profile and convert them into a check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import collect_list, expr

from batchgate.functions.parsing import INTEGRAL, PLAIN_NUMBER, parse_double
from batchgate.functions.sql import (
    array_of,
    literal,
    quote,
    quote_identifiers,
    struct_of,
)
from batchgate.functions.text import full_match
from batchgate.operators import metrics
from batchgate.operators.checks import WARNING, Check, Constraint
from batchgate.operators.frequencies import count_values, compute_frequency_statistics
from batchgate.operators.keys import SKETCH_MARGIN
from batchgate.operators.lookup import Lookup
from batchgate.operators.metrics import Metric
from batchgate.operators.profiling import (
    get_field_types,
    histograms,
    may_have_histogram,
    profile,
    with_histograms,
)
from batchgate.operators.statistics import Operand
from batchgate.operators.summaries import combine_statistics
from batchgate.runtime.frames import empty_table, union_all
from batchgate.runtime.workspace import materialize

_TYPE_PATTERNS = {
    "Boolean": "true|false",
    "Integral": INTEGRAL,
    "Fractional": PLAIN_NUMBER,
}
_HISTOGRAM_VALUES = "array_compact(histogram.field_value)"
_N_VALUES = f"size({_HISTOGRAM_VALUES})"
# Lower bound of the 95% confidence interval for completeness, floored to two decimal places. The
# epsilon prevents floating-point error from flooring a bound such as 0.57 to 0.56.
_MARGIN_OF_ERROR = "1.96D * sqrt(completeness * (1 - completeness) / n_rows)"
_COMPLETENESS_BOUND = (
    f"greatest(floor((completeness - {_MARGIN_OF_ERROR} + 1e-12) * 100) / 100, 0D)"
)


@dataclass(frozen=True)
class SuggestionRule:
    """A rule that suggests a constraint. ``applies`` and the constraint parameters are SQL on a profile row."""

    name: str
    meaning: str
    applies: str
    lower_bound: str = "1D"
    type_name: str = "string(NULL)"
    allowed_values: str = "cast(NULL AS array<string>)"


COMPLETE = SuggestionRule("complete", "is never null", "completeness = 1")
COMPLETENESS_BOUND = SuggestionRule(
    "completeness_bound",
    "is present in at least lower_bound of the rows",
    "completeness > 0 AND completeness < 1",
    lower_bound=_COMPLETENESS_BOUND,
)
TYPE = SuggestionRule(
    "type",
    "holds only values of type_name",
    "inferred_type IN ('Boolean', 'Integral', 'Fractional')",
    type_name="inferred_type",
)
VALUE_SET = SuggestionRule(
    "value_set",
    "holds only allowed_values",
    f"{_N_VALUES} > 0 AND 10 * {_N_VALUES} <= n_rows",
    allowed_values=_HISTOGRAM_VALUES,
)
NON_NEGATIVE = SuggestionRule(
    "non_negative", "is never below 0", "minimum >= 0 AND n_numbers = n_present"
)
UNIQUE = SuggestionRule(
    "unique", "has no value twice", "n_rows > 0 AND n_distinct = n_rows"
)

DEFAULT_RULES = (COMPLETE, COMPLETENESS_BOUND, TYPE, VALUE_SET, NON_NEGATIVE, UNIQUE)
# Profile measures required by the default rules, in addition to n_distinct and histogram.
RULE_MEASURES = (
    "n_rows",
    "n_present",
    "n_numbers",
    "completeness",
    "inferred_type",
    "minimum",
)


def suggest(
    profiles_df: DataFrame,
    rules: Sequence[SuggestionRule] = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, field and applicable rule, with the supporting profile columns."""
    candidates = array_of(
        f"if({rule.applies}, {struct_of(_rule_parameters(rule))}, NULL)"
        for rule in rules
    )
    profile_cols = [*by, "field_name", "data_type", "n_rows", "completeness"]
    return profiles_df.selectExpr(
        *quote_identifiers(profile_cols), f"inline(array_compact({candidates}))"
    )


def _rule_parameters(rule: SuggestionRule) -> dict[str, str]:
    return {
        "rule_name": literal(rule.name),
        "constraint": f"concat_ws(' ', field_name, {literal(rule.meaning)})",
        "lower_bound": rule.lower_bound,
        "type_name": rule.type_name,
        "allowed_values": rule.allowed_values,
    }


def suggest_constraints(
    df: DataFrame, by: Sequence[str] = (), fields: Sequence[str] | None = None
) -> DataFrame:
    """Profile a table and apply the default rules. The input satisfies every suggested constraint.

    Uniqueness and value set rules need exact value counts, which are computed once and only for candidate fields.
    """
    field_names = list(get_field_types(df, by, fields))
    profiles_df = materialize(
        profile(
            df, [*RULE_MEASURES, "approx_distinct"], by, field_names, read_numbers=True
        )
    )
    counts_df = materialize(
        count_for_suggestions(df, shortlist_fields(profiles_df, by), field_names, by)
    )
    profiles_df = combine_statistics(
        [
            profiles_df,
            compute_frequency_statistics(counts_df, by).select(
                *quote_identifiers(by), "field_name", "n_distinct"
            ),
        ],
        by,
    )
    return suggest(
        with_histograms(profiles_df, histograms(counts_df, by), by), DEFAULT_RULES, by
    )


def shortlist_fields(profiles_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each group's candidate key and histogram fields into ``_fields``.

    ``profiles_df`` must contain ``n_rows``, ``n_present`` and ``approx_distinct``.
    """
    is_candidate_key = (
        f"n_present = n_rows AND approx_distinct >= {SKETCH_MARGIN} * n_rows"
    )
    fields_sql = f"collect_set(if({may_have_histogram()} OR {is_candidate_key}, field_name, NULL)) AS _fields"
    return (
        profiles_df.selectExpr("*", "0 AS _all")
        .groupBy("_all", *quote_identifiers(by))
        .agg(expr(fields_sql))
    )


def count_for_suggestions(
    df: DataFrame,
    shortlist_df: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    extra_operands: Sequence[Operand] = (),
) -> DataFrame:
    """Count values of the fields :func:`shortlist_fields` selected per group, and of ``extra_operands`` in all groups."""
    optional_fields = [
        name
        for name in fields
        if name not in {operand.name for operand in extra_operands}
    ]
    field_filters = {
        name: f"array_contains(_fields, {literal(name)})" for name in optional_fields
    }
    joined_df = Lookup(shortlist_df, ["_all", *by]).attach(
        df.selectExpr("*", "0 AS _all")
    )
    return count_values(
        joined_df, [*extra_operands, *optional_fields], by, field_filters
    )


def value_sets(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Suggest value sets for the string columns of several tables, labeled by ``table_name``."""
    string_cols = {
        name: [c for c, data_type in df.dtypes if data_type == "string"]
        for name, df in tables.items()
    }
    by = ["table_name"]
    labeled_tables = {
        name: df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
        if string_cols[name]
    }
    measures = ["n_rows", "completeness", "approx_distinct"]
    profiles_df = materialize(
        union_all(
            profile(df, measures, by, string_cols[name])
            for name, df in labeled_tables.items()
        )
    )
    shortlist_df = (
        profiles_df.filter(may_have_histogram())
        .groupBy("table_name")
        .agg(collect_list("field_name"))
    )
    count_dfs = [
        count_values(labeled_tables[name], fields, by)
        for name, fields in shortlist_df.collect()
    ]
    empty_df = empty_table(
        profiles_df.sparkSession,
        "table_name string, field_name string, field_value string, n_rows bigint",
    )
    return suggest(
        with_histograms(
            profiles_df, histograms(union_all([empty_df, *count_dfs]), by), by
        ),
        [VALUE_SET],
        by,
    )


def to_check(
    suggestions_df: DataFrame, name: str = "Suggested", level: str = WARNING
) -> Check:
    """Convert one table's suggestions (at most one per field and rule) into a check for other data."""
    rows = sorted(
        suggestions_df.collect(), key=lambda row: (row.field_name, row.rule_name)
    )
    constraints = (
        Constraint(row.rule_name, _metric(row), f"value >= {literal(row.lower_bound)}")
        for row in rows
    )
    return Check(name, level).add(*constraints)


def _metric(suggestion: Row) -> Metric:
    field = suggestion.field_name
    column = quote(suggestion.field_name)
    match suggestion.rule_name:
        case COMPLETE.name | COMPLETENESS_BOUND.name:
            return metrics.completeness(field)
        case UNIQUE.name:
            return metrics.uniqueness(field)
        case NON_NEGATIVE.name if suggestion.data_type != "string":
            return metrics.non_negative(field)
        case NON_NEGATIVE.name:
            predicate = f"{parse_double(column)} >= 0"
        case TYPE.name:
            predicate = full_match(column, _TYPE_PATTERNS[suggestion.type_name])
        case VALUE_SET.name:
            values = (
                f"cast({literal(v)} AS {suggestion.data_type})"
                for v in suggestion.allowed_values
            )
            predicate = f"{column} IN ({', '.join(values)})"
        case unknown_rule:
            raise ValueError(f"No constraint is known for the rule {unknown_rule}")
    return metrics.compliance(field, f"{column} IS NULL OR {predicate}")
